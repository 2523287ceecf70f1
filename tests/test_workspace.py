"""Test that intermediate tables go to the shared directory and cleanup deletes only those."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from stallwatch.workspace import (
    run_concurrently,
    drop_materialized,
    materialize,
    get_shared_folder,
)


def list_local_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materializes_to_checkpoint_dir_and_cleanup_preserves_source(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    materialized_df = materialize(source_df)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.is_relative_to(checkpoint_dir)
        for path in list_local_files(materialized_df)
    )

    drop_materialized(source_df, materialized_df)
    assert not any(path.exists() for path in list_local_files(materialized_df))
    assert all(path.exists() for path in list_local_files(source_df))


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed_results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            [lambda: 1 / 0, lambda: completed_results.append(spark.range(5).count())],
        )
    assert completed_results == [5]
