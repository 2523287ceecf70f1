"""Onboarding funnel: how quickly buyers reach each milestone after a purchase."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, when

from stallwatch.functions.codes import is_requested_by_rep, has_reader, is_fixed
from stallwatch.functions.times import day_of, month_of
from stallwatch.operators.joins import stack
from stallwatch.operators.rows import select_non_null
from stallwatch.operators.timeline import accumulate_as_of
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sources.catalog import MEETINGS, PURCHASES, REP_CHATS
from stallwatch.sources.tables import load_sources

MILESTONES = ["chat_sent", "chat_read", "meeting_requested", "meeting_fixed"]


def count_milestones(
    purchases: DataFrame, rep_chats: DataFrame, meetings: DataFrame, rules: Rules
) -> DataFrame:
    """Count starts, and those reaching each milestone within `purchase_days`, by purchase month.

    A start is a distinct (rep, purchase date) pair at least `purchase_days` old. A milestone is
    dated by when its chat or request was sent, and counts only on or after the purchase date.
    """
    starts = (
        select_non_null(purchases, "rep_id", "purchased_at")
        .filter(rules.age("purchased_at") >= rules.purchase_days)
        .select("rep_id", day_of("purchased_at").alias("day"))
        .distinct()
    )
    day = col("day")
    chats = (
        select_non_null(rep_chats, "rep_id", "updated_at", keep=["reader_id"])
        .withColumn("day", day_of("updated_at"))
        .withColumns({"chat_sent": day, "chat_read": when(has_reader(), day)})
    )
    requests = (
        select_non_null(
            meetings.filter(is_requested_by_rep()),
            "rep_id",
            "requested_at",
            keep=["status"],
        )
        .withColumn("day", day_of("requested_at"))
        .withColumns({"meeting_requested": day, "meeting_fixed": when(is_fixed(), day)})
    )
    events = stack([chats, requests]).select("rep_id", "day", *MILESTONES)
    days_to_milestone = datediff("reached_on", "day")
    days_if_on_time = when(days_to_milestone <= rules.purchase_days, days_to_milestone)
    return (
        accumulate_as_of(starts, events, ["rep_id"], "day", F.min, forward=True)
        .unpivot("day", MILESTONES, "milestone", "reached_on")
        .groupBy(month_of("day").alias("purchase_month"), "milestone")
        .agg(
            count("*").alias("starts"),
            count(days_if_on_time).alias("reached"),
            avg(days_if_on_time).alias("mean_days"),
        )
    )


def onboarding_milestones(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report funnel drop-off for new buyers: chat sent and read, meeting requested and fixed."""
    return count_milestones(
        *load_sources(spark, data_dir, PURCHASES, REP_CHATS, MEETINGS), rules
    )
