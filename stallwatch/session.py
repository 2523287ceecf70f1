"""Spark session configuration tuned for the jobs. None of these settings affects results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Split skewed partitions early, and prefer hash joins to sort-merge joins for small partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The jobs build many query plans that share the same data cleaning code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run unattended.
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}

# Streaming state has one row per key and never expires, so store it on disk instead of the heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. The master and `spark.checkpoint.dir` are left to `spark-submit`."""
    builder = SparkSession.builder.appName("stallwatch")
    return builder.config(map={**SETTINGS, **(overrides or {})}).getOrCreate()
