"""Approximate distinct doctor counts using HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
)

from stallwatch.functions.codes import has_reader
from stallwatch.functions.times import day_of, month_of, week_of
from stallwatch.operators.rows import select_non_null
from stallwatch.sinks.tables import Table
from stallwatch.sources.catalog import DOCTOR_CHATS, REP_CHATS
from stallwatch.sources.tables import load
from stallwatch.workspace import resolve_output_location

# 2^14 registers: at most 16 KB, a standard error of 0.8%, and nearly exact at low cardinality.
SKETCH_LG_CONFIG_K = 14


def estimate_distinct_readers(rep_chats: DataFrame) -> DataFrame:
    """Count read chats and estimate distinct readers for each rep with at least one read chat."""
    approx_readers = hll_sketch_estimate(
        hll_sketch_agg("reader_id", SKETCH_LG_CONFIG_K)
    )
    return (
        rep_chats.filter(isnotnull("rep_id") & has_reader())
        .groupBy("rep_id")
        .agg(count("*").alias("read_rows"), approx_readers.alias("approx_readers"))
    )


def build_daily_sketches(doctor_chats: DataFrame) -> DataFrame:
    """Return the chat count and an HLL sketch of the sending doctors for each day with chats."""
    return (
        select_non_null(doctor_chats, "doctor_id", "updated_at")
        .groupBy(day_of("updated_at").alias("day"))
        .agg(
            count("*").alias("chat_rows"),
            hll_sketch_agg("doctor_id", SKETCH_LG_CONFIG_K).alias("doctors"),
        )
    )


def roll_up_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into chat and distinct doctor counts by day, week, month and overall."""
    periods = daily_sketches.withColumns(
        {"week": week_of("day"), "month": month_of("day")}
    ).selectExpr(
        "*",
        "stack(4, 'day', day, 'week', week, 'month', month, 'all', NULL) AS (period_kind, start)",
    )
    return (
        periods.groupBy("period_kind", "start")
        .agg(
            coalesce("start", F.min("day")).alias("period_start"),
            F.sum("chat_rows").alias("chat_rows"),
            hll_sketch_estimate(hll_union_agg("doctors")).alias("approx_doctors"),
        )
        .drop("start")
    )


def approx_rep_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct doctors who have read each rep's chats."""
    return estimate_distinct_readers(load(spark, data_dir, REP_CHATS))


def approx_active_doctor_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate the distinct doctors sending chats per period."""
    sketch_table = Table(
        spark, resolve_output_location(spark, output_dir, "daily_doctor_sketches")
    )
    sketch_table.replace(build_daily_sketches(load(spark, data_dir, DOCTOR_CHATS)))
    return roll_up_sketches(sketch_table.read())
