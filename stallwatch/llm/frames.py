"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
)

from stallwatch import files
from stallwatch.functions.text import quoted
from stallwatch.llm.arrays import CHUNK_BYTES, as_bytes, iter_chunks
from stallwatch.operators.joins import lookup
from stallwatch.operators.ranking import top_n_per_group
from stallwatch.workspace import materialize

DOCUMENT_KEY_COLUMNS = ["id", "text_hash"]
MAX_ID = (1 << 63) - 1
BATCH_BYTES = 1 << 22

_ROW_GROUP_BYTES = 1 << 27
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, repartitioning small inputs to use all cores."""
    location = f"{data_dir}/{name}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(files.escape_glob(location))
    if len(df.inputFiles()) >= parallelism:
        return df
    fs, path = files.resolve_path(spark, location)
    is_small = fs.getContentSummary(path).getLength() < parallelism * _ROW_GROUP_BYTES
    return df.repartition(parallelism) if is_small else df


def materialize_with_cleanup(df: DataFrame) -> DataFrame:
    """Materialize `df` and have Spark delete its shuffle files as soon as the query finishes."""
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at `BATCH_BYTES`, unless a limit is already set.

    Spark's default batches hold up to 64 MB of text, and each task keeps several off-heap copies.
    The operators process at most a megabyte at a time, so they do not benefit from larger batches.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def document_key() -> list[Column]:
    """Return the non-null `DOCUMENT_KEY_COLUMNS`, which identify and totally order documents."""
    return [
        coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("id"),
        xxhash64("text").alias("text_hash"),
    ]


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into the struct `row` to avoid name collisions with temporary columns."""
    return struct(*map(quoted, df.columns)).alias("row")


def utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("binary"), lit(b""))


def hash128(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash."""
    return unhex(substring(sha2(utf8(text), 256), 1, 32))


def map_texts(
    text: Column | str,
    mapper_factory: Callable[[], Callable[[list[bytes]], pa.Array]],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Map each text to one value with an Arrow UDF, calling `mapper_factory` once per task.

    The mapper receives chunks of whole texts as UTF-8 bytes; nulls are passed as empty bytes.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes):
                yield mapper(as_bytes(batch[chunk]))

    return arrow_udf(apply, result_type)(utf8(text))


def bounded_sample(df: DataFrame, size: int, group_col: str | None = None) -> DataFrame:
    """Sample at most `size` distinct rows by content hash, overall or per `group_col` value."""
    hashed = df.select(
        row_as_struct(df),
        (col(group_col) if group_col else lit("all")).alias("group"),
        (xxhash64(*map(quoted, df.columns)) / 2.0**64 + 0.5).alias("draw"),
    )
    group_counts = hashed.groupBy("group").count().collect()
    fractions = {group: 2 * size / count for group, count in group_counts}
    if not fractions:
        return df.limit(0)
    fraction = map_from_arrays(lit(list(fractions)), lit(list(fractions.values())))[
        col("group")
    ]
    candidates = hashed.filter(col("draw") <= fraction).distinct()
    if group_col is None:
        return candidates.orderBy("draw").limit(size).select("row.*")
    return top_n_per_group(candidates, "group", ["draw"], size, "place").select("row.*")


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `end`) intervals into one `spans` array per key."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def total_span_length(spans: Column | str) -> Column:
    """Sum the lengths of an array of spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def in_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by `key` in tiles, so each matching left/right pair is in exactly one `func` call.

    Both sides need a `salt`, a uniformly distributed integer, and a `load`, the fraction of one
    call's capacity that the row uses. A key that exceeds that capacity is salted into a grid of
    tiles. Both sides are read twice.
    """
    loads = left.selectExpr(key, "load AS l", "0 AS r").union(
        right.selectExpr(key, "0", "load")
    )
    grid_sizes = materialize(
        loads.groupBy(key)
        .agg(ceil(F.sum("l")).alias("rows"), ceil(F.sum("r")).alias("columns"))
        .filter("rows > 0 AND columns > 0")
    )

    def group_by_tile(df: DataFrame, salted_axis: str, replicated_axis: str):
        replicated = lookup(df, grid_sizes, key).select(
            *(col(name).alias(name) for name in df.drop("salt", "load").columns),
            pmod("salt", f"{salted_axis}s").alias(salted_axis),
            explode(sequence(lit(0), col(f"{replicated_axis}s") - 1)).alias(
                replicated_axis
            ),
        )
        return replicated.groupBy(key, "row", "column")

    tiles = group_by_tile(left, "row", "column").cogroup(
        group_by_tile(right, "column", "row")
    )
    return tiles.applyInArrow(func, schema)
