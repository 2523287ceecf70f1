"""Rep stall periods and doctor response times, derived from the meeting status change log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from stallwatch.functions.codes import (
    is_requested_by_rep,
    is_answered,
    is_closed,
    is_open,
)
from stallwatch.functions.text import clean_id
from stallwatch.functions.times import to_epoch_seconds, day_of, read_time
from stallwatch.operators.joins import lookup, stack
from stallwatch.operators.ranking import number_rows_and_groups
from stallwatch.operators.rows import select_non_null
from stallwatch.plans.doctors import get_primary_hospitals
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sources.catalog import DOCTORS, MEETINGS
from stallwatch.sources.tables import load, load_sources, read_table
from stallwatch.workspace import materialize

REQUEST_KEY = ["rep_id", "doctor_id", "requested_at"]


def load_meeting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean `meeting_changes`, which records when each request status was set."""
    return read_table(spark, data_dir, "meeting_changes").select(
        *(clean_id(name).alias(name) for name in ("rep_id", "doctor_id", "status")),
        *(read_time(name).alias(name) for name in ("requested_at", "changed_at")),
    )


def find_stall_periods(
    meetings: DataFrame, changes: DataFrame, rules: Rules
) -> DataFrame:
    """Find each contiguous period in which a rep's latest open request was stale, and how it ended.

    A request is open until the date of its first closing status change. Without one, it is open
    only if its status is still NEW. A rep is stalled while at least one request is open and none is
    fresh. Both counts are running sums of daily deltas, so rows per rep are bounded by the date
    range.

    `ended_by` is `cleared` if all open requests were closed, `hidden` if a fresh request masked one
    that stayed open, and `ongoing` if the rep is still stalled on the run date.
    """
    day_after_run = date_add(lit(rules.run_date), 1)
    closed_day = coalesce(day_of("changed_at"), when(col("is_new"), day_after_run))
    intervals = (
        _requests_with_first_change(meetings, changes.filter(is_closed()))
        .select(
            "rep_id", day_of("requested_at").alias("opened"), closed_day.alias("closed")
        )
        .filter("opened < closed")
        .withColumn("stale", least("closed", date_add("opened", rules.stall_days)))
    )
    deltas_sql = "stack(3, opened, 1, 1, 0, stale, 0, -1, 0, closed, -1, 0, 1)"
    running_window = Window.partitionBy("rep_id").orderBy("day")
    open_count = F.sum("open").over(running_window)
    transitions = (
        intervals.selectExpr("rep_id", f"{deltas_sql} AS (day, open, fresh, shut)")
        .filter(col("day") < day_after_run)
        .groupBy("rep_id", "day")
        .agg(*(F.sum(name).alias(name) for name in ("open", "fresh", "shut")))
        .withColumn(
            "is_stalled", (open_count > 0) & (F.sum("fresh").over(running_window) == 0)
        )
        .withColumn("all_shut", open_count - col("open") == col("shut"))
        .withColumn("was_stalled", lag("is_stalled", 1, False).over(running_window))
        .filter("is_stalled != was_stalled")
        .withColumn("end", lead(struct("day", "all_shut")).over(running_window))
    )
    ended_by = when(isnull("end"), "ongoing").when(col("end.all_shut"), "cleared")
    return transitions.filter("is_stalled").select(
        "rep_id",
        col("day").alias("first_day"),
        date_sub(coalesce("end.day", day_after_run), 1).alias("last_day"),
        ended_by.otherwise("hidden").alias("ended_by"),
    )


def measure_response_times(
    meetings: DataFrame, changes: DataFrame, doctors: DataFrame, rules: Rules
) -> DataFrame:
    """Compute request counts, answer counts and exact response time quantiles per hospital.

    Only requests old enough to be stale are included. An answer is the first change to FIXED or
    CANCELED between the request time and the run date. Response times are ranked across range
    partitions, so a skewed hospital does not end up in a single task.
    """
    is_valid_change = (col("changed_at") >= col("requested_at")) & (
        rules.age("changed_at") >= 0
    )
    requests = _requests_with_first_change(
        meetings, changes.filter(is_answered()), is_valid_change
    )
    response_days = datediff(day_of("changed_at"), day_of("requested_at"))
    response_times = materialize(
        lookup(
            requests.filter(rules.is_stale("requested_at")),
            get_primary_hospitals(doctors),
            "doctor_id",
        )
        .withColumn(
            "wait", to_epoch_seconds("changed_at") - to_epoch_seconds("requested_at")
        )
        .withColumn("in_time", response_days <= rules.stall_days)
    )
    counts = response_times.groupBy("hospital_id").agg(
        count("*").alias("requests"),
        count("wait").alias("answered"),
        count_if("in_time").alias("answered_in_time"),
    )
    answered = response_times.filter(isnotnull("wait"))
    ranked = number_rows_and_groups(
        answered, "hospital_id", ["wait", *REQUEST_KEY], "number", "rank"
    )
    quantiles = lookup(ranked, counts, "hospital_id").groupBy("hospital_id")
    quantiles = quantiles.agg(
        expr("min(if(2 * rank >= answered, wait, NULL)) AS median_seconds"),
        expr("min(if(10 * rank >= 9 * answered, wait, NULL)) AS p90_seconds"),
    )
    return counts.join(quantiles, "hospital_id", "left")


def _requests_with_first_change(
    meetings: DataFrame, changes: DataFrame, condition: Column | str = "true"
) -> DataFrame:
    """Return distinct rep requests with `is_new` and the earliest change matching `condition`."""
    requests = select_non_null(
        meetings.filter(is_requested_by_rep()),
        *REQUEST_KEY,
        keep=[is_open().alias("is_new")],
    )
    return (
        stack(
            [
                requests,
                select_non_null(changes, *REQUEST_KEY, "changed_at").filter(condition),
            ]
        )
        .groupBy(REQUEST_KEY)
        .agg(F.max("is_new").alias("is_new"), F.min("changed_at").alias("changed_at"))
        .filter(isnotnull("is_new"))
    )


def meeting_stall_spells(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconstruct every period in which a rep was stalled on unanswered requests."""
    return find_stall_periods(
        load(spark, data_dir, MEETINGS), load_meeting_changes(spark, data_dir), rules
    )


def hospital_response_times(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure doctor response times per hospital to identify where slow responses are typical."""
    meetings, doctors = load_sources(spark, data_dir, MEETINGS, DOCTORS)
    return measure_response_times(
        meetings, load_meeting_changes(spark, data_dir), doctors, rules
    )
