"""Approximate rep chat statistics: quantiles of the gaps between chats, and heavy hitters."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    percentile_approx,
    spark_partition_id,
    try_divide,
)

from stallwatch.functions.times import month_of, seconds_between
from stallwatch.operators.rows import select_non_null, append_null_row
from stallwatch.operators.timeline import with_previous_time
from stallwatch.sources.catalog import REP_CHATS
from stallwatch.sources.tables import load

QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
QUANTILE_ACCURACY = 2000
HEAVY_HITTER_SHARE = 0.001
MERGE_GROUPS = 256


def estimate_gap_quantiles(rep_chats: DataFrame) -> DataFrame:
    """Return the monthly count and approximate quantiles of gaps between a rep's consecutive chats.

    A gap belongs to the month in which it ends. Each quantile is an observed gap with a relative
    rank error of at most 1/`QUANTILE_ACCURACY`.
    """
    valid_chats = select_non_null(rep_chats, "rep_id", "updated_at")
    gap_seconds = seconds_between("previous_at", "updated_at")
    monthly_gaps = (
        with_previous_time(valid_chats, "rep_id", "updated_at", "previous_at")
        .groupBy(month_of("updated_at").alias("gap_month"))
        .agg(
            count("*").alias("gap_count"),
            percentile_approx(
                gap_seconds, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("gaps"),
        )
    )
    quantile_cols = [col("gaps")[i].alias(name) for i, name in enumerate(QUANTILES)]
    return monthly_gaps.select("gap_month", "gap_count", *quantile_cols)


def find_heavy_senders(
    rep_chats: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return every rep with at least `share` of all chats, and no rep below `share / 2`.

    Each task builds one frequent-items sketch instead of a count per rep, and the sketches are
    merged in two stages. Counts are never underestimated, and are overestimated by less than
    `share / 2` of all chats.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(8 / share)
    return (
        append_null_row(rep_chats.select("rep_id"))
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(
            count("rep_id").alias("chats"),
            expr(f"approx_top_k_accumulate(rep_id, {max_items_tracked}) AS sketch"),
        )
        .agg(
            F.sum("chats").alias("total_rows"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows")
        .filter(isnotnull("item") & (try_divide("count", "total_rows") >= share))
        .selectExpr("item AS rep_id", "count AS approx_rows", "total_rows")
    )


def approx_chat_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical gaps between rep chats, as a baseline for evaluating the stall threshold."""
    return estimate_gap_quantiles(load(spark, data_dir, REP_CHATS))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reps who send a disproportionate share of all chats, such as bulk senders."""
    return find_heavy_senders(load(spark, data_dir, REP_CHATS))
