"""Shared scratch space for intermediate tables.

A result reused by several steps is materialized once as Parquet under `spark.checkpoint.dir`. This
truncates its lineage, survives executor loss and gives the optimizer accurate size statistics.
"""

import json
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, inline, lit, zeroifnull
from pyspark.sql.types import ArrayType, StructType

from stallwatch import files

T = TypeVar("T")

_scratch_roots: dict[str, str] = {}
_scratch_roots_lock = threading.Lock()
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors; it must be set unless running locally."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stallwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    with _scratch_roots_lock:
        if app_id not in _scratch_roots:
            _scratch_roots[app_id] = (
                f"{get_shared_folder(spark)}/stallwatch-{uuid.uuid4().hex}"
            )
        return f"{_scratch_roots[app_id]}/{prefix}-{uuid.uuid4().hex[:12]}"


def resolve_output_location(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Where a job stores `name`: in its output folder or, for a trial run, in scratch space."""
    if output_dir is None:
        return new_scratch_path(spark, name)
    if not output_dir.strip():
        raise ValueError("the output folder is blank")
    return f"{output_dir}/{name}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory, invalidating any DataFrames that read from it."""
    with _scratch_roots_lock:
        scratch_root = _scratch_roots.pop(spark.sparkContext.applicationId, None)
    if scratch_root:
        _delete_scratch_folder(spark, scratch_root)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to shared storage and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(files.escape_glob(path))
    _materialized_paths[materialized_df] = path
    return materialized_df


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files of `materialize` results that will not be read again; ignore other DataFrames."""
    for df in tables:
        if path := _materialized_paths.pop(df, None):
            _delete_scratch_folder(df.sparkSession, path)


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        tables[0].sparkSession, [partial(materialize, df) for df in tables]
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with its row count, computed in the same pass."""
    observed_df, get_count = observe_row_count(rows)
    return materialize(observed_df), get_count()


def observe_sums(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the observed DataFrame and a getter for the sums of `metrics`, available after a write."""
    observation = Observation()
    sums = [zeroifnull(F.sum(column)).alias(name) for name, column in metrics.items()]
    return rows.observe(observation, *sums), cache(lambda: observation.get)


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a getter for its row count, available after a write."""
    observed_df, get_sums = observe_sums(rows, count=lit(1))
    return observed_df, lambda: get_sums()["count"]


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Embed small data, such as settings or file metadata, in the plan to avoid a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )


def run_concurrently(spark: SparkSession, steps: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently, wait for all of them, and raise the first failure."""
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    fs, path = files.resolve_path(spark, folder)
    fs.delete(path, True)
