"""Usage metrics: rep chat sessions and rolling active doctor counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    datediff,
    explode,
    expr,
    floor,
    lag,
    lead,
    least,
    lit,
    zeroifnull,
)

from stallwatch.functions.codes import has_reader
from stallwatch.functions.times import to_epoch_seconds, day_of, seconds_between
from stallwatch.operators.calendar import build_daily_series
from stallwatch.operators.rows import select_non_null
from stallwatch.plans.doctors import select_fixed_meetings
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sources.catalog import DOCTOR_CHATS, MEETINGS, REP_CHATS
from stallwatch.sources.tables import load, load_sources

SESSION_GAP_SECONDS = 30 * 60
TRAILING_DAYS = (1, 7, 30)


def sessionize_chats(
    rep_chats: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per rep chat session, splitting on gaps longer than `gap_seconds`.

    Chats in the same `gap_seconds` time bucket always share a session, so they are pre-aggregated
    before the shuffle. With the default gap, the window then processes at most 48 rows per rep and
    day, even for a bulk sender.
    """
    chats = select_non_null(
        rep_chats, "rep_id", "updated_at", keep=["reader_id", "unread"]
    )
    buckets = chats.groupBy(
        "rep_id", floor(to_epoch_seconds("updated_at") / gap_seconds)
    ).agg(
        F.min("updated_at").alias("started_at"),
        F.max("updated_at").alias("ended_at"),
        count("*").alias("chat_rows"),
        count_if(has_reader()).alias("read_rows"),
        zeroifnull(F.sum("unread")).alias("unread_total"),
    )
    rep_window = Window.partitionBy("rep_id").orderBy("started_at")
    running_window = rep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    idle_seconds = seconds_between(lag("ended_at").over(rep_window), "started_at")
    return (
        buckets.withColumn("follows_break", idle_seconds > gap_seconds)
        .withColumn("session_no", count_if("follows_break").over(running_window))
        .groupBy("rep_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(
                F.sum(name).alias(name)
                for name in ("chat_rows", "read_rows", "unread_total")
            ),
        )
        .drop("session_no")
    )


def count_engaged_doctors(
    doctor_chats: DataFrame, meetings: DataFrame, rules: Rules
) -> DataFrame:
    """Compute the exact daily distinct count of engaged doctors for each trailing window.

    Each engagement day opens an interval that ends after the window length or on the doctor's next
    engagement day. A doctor's intervals never overlap, so a sum can replace the distinct count.
    """
    events = doctor_chats.select("doctor_id", "updated_at").union(
        select_fixed_meetings(meetings)
    )
    engaged_days = select_non_null(events, "doctor_id", "updated_at").select(
        "doctor_id", day_of("updated_at").alias("day")
    )
    next_day = lead("day").over(Window.partitionBy("doctor_id").orderBy("day"))
    intervals = (
        engaged_days.distinct()
        .withColumn("lasts", least(datediff(next_day, "day"), lit(max(TRAILING_DAYS))))
        .groupBy("day", "lasts")
        .agg(count("*").alias("doctors"))
    )
    columns = {width: f"doctors_{width}d" for width in TRAILING_DAYS}
    deltas = (
        intervals.withColumn("width", explode(lit(list(TRAILING_DAYS))))
        .selectExpr(
            "width",
            "stack(2, day, doctors, day + least(lasts, width), -doctors) AS (calendar_day, change)",
        )
        .withColumns(
            {name: expr(f"if(width = {w}, change, 0)") for w, name in columns.items()}
        )
    )
    return build_daily_series(deltas, rules.run_date, list(columns.values()))


def rep_chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each rep's chats and count how many were read."""
    return sessionize_chats(load(spark, data_dir, REP_CHATS))


def rolling_active_doctors(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count doctors with a chat or fixed meeting over rolling 1-, 7- and 30-day windows."""
    return count_engaged_doctors(
        *load_sources(spark, data_dir, DOCTOR_CHATS, MEETINGS), rules
    )
