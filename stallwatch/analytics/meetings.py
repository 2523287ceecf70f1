"""Meeting attribution and answer rates by plan, assignment and doctor activity."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    when,
)

from stallwatch.analytics.subscriptions import compute_plan_intervals
from stallwatch.functions.codes import is_requested_by_rep, is_answered, is_fixed
from stallwatch.functions.times import day_of, month_of
from stallwatch.operators.joins import (
    lookup,
    prefilter_by_keys,
    split_links,
    stack,
    tiled_join,
    find_triangles,
)
from stallwatch.operators.rows import select_non_null
from stallwatch.operators.timeline import accumulate_as_of
from stallwatch.plans.doctors import get_doctor_hospital_pairs
from stallwatch.sources.catalog import (
    ASSIGNMENTS,
    DOCTOR_CHATS,
    DOCTORS,
    MEETINGS,
    PURCHASES,
)
from stallwatch.sources.tables import load_sources
from stallwatch.workspace import run_concurrently, materialize, materialize_all

MIN_TIMESTAMP = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def find_first_meetings(
    purchases: DataFrame, meetings: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Find the rep's first FIXED request at the hospital, at or after each distinct purchase."""
    keys = ["rep_id", "hospital_id"]
    rep_fixed_meetings = meetings.filter(is_requested_by_rep() & is_fixed())
    fixed_requests = select_non_null(
        rep_fixed_meetings, "rep_id", "doctor_id", "requested_at"
    ).selectExpr(
        "rep_id", "doctor_id", "requested_at AS at", "requested_at AS first_meeting_at"
    )
    purchase_events = (
        select_non_null(purchases, *keys, "purchased_at").distinct().toDF(*keys, "at")
    )
    low_degree, high_degree = split_links(
        get_doctor_hospital_pairs(doctors), "doctor_id"
    )

    hospital_requests = lookup(fixed_requests, low_degree, "doctor_id").drop(
        "doctor_id"
    )
    first_meetings = accumulate_as_of(
        purchase_events,
        prefilter_by_keys(hospital_requests, purchase_events, *keys),
        keys,
        "at",
        F.min,
        forward=True,
    )
    if high_degree is not None:
        # Join doctors listed at many hospitals from the purchase side to limit request fan-out.
        purchase_doctors = tiled_join(
            materialize(purchase_events), high_degree, "hospital_id"
        )
        rep_doctor_keys = ["rep_id", "doctor_id"]
        lookup_points = purchase_doctors.select(*rep_doctor_keys, "at").distinct()
        first_by_doctor = accumulate_as_of(
            lookup_points, fixed_requests, rep_doctor_keys, "at", F.min, forward=True
        )
        first_meetings = (
            stack(
                [
                    first_meetings,
                    lookup(purchase_doctors, first_by_doctor, [*rep_doctor_keys, "at"]),
                ]
            )
            .groupBy(*keys, "at")
            .agg(F.min("first_meeting_at").alias("first_meeting_at"))
        )
    return first_meetings.select(
        *keys,
        col("at").alias("purchased_at"),
        "first_meeting_at",
        datediff(day_of("first_meeting_at"), day_of("at")).alias("days_to_meeting"),
    )


def attribute_requests(
    meetings: DataFrame,
    doctors: DataFrame,
    purchases: DataFrame,
    assignments: DataFrame,
) -> DataFrame:
    """Compute monthly answer rates for requests under a plan, at an assigned hospital, or neither.

    Rep-hospital links (plans and assignments) are joined to the rep-doctor pairs with requests.
    A request is attributed to a plan if it precedes the latest end of the plans started by then.
    """
    rep_doctor_keys = ["rep_id", "doctor_id"]
    rep_hospital_keys = ["rep_id", "hospital_id"]
    plans = compute_plan_intervals(purchases).withColumnRenamed("purchased_at", "at")
    assigned = assignments.selectExpr(
        *rep_hospital_keys, f"{MIN_TIMESTAMP} AS at", "true AS is_assigned"
    )
    rep_hospitals = (
        stack([plans, assigned])
        .dropna(subset=rep_hospital_keys)
        .groupBy(*rep_hospital_keys, "ends_at", "is_assigned")
        .agg(F.min("at").alias("at"))
    )
    (requests, rep_hospitals), doctor_hospital_splits = run_concurrently(
        meetings.sparkSession,
        [
            partial(
                materialize_all,
                _count_requests(meetings, rep_doctor_keys),
                rep_hospitals,
            ),
            partial(split_links, get_doctor_hospital_pairs(doctors), "doctor_id"),
        ],
    )
    shared_hospitals = find_triangles(
        requests.select(rep_doctor_keys).distinct(),
        rep_hospitals.select(rep_hospital_keys).distinct(),
        *doctor_hospital_splits,
    )
    events = lookup(shared_hospitals, rep_hospitals, rep_hospital_keys).drop(
        "hospital_id"
    )
    category = (
        when(col("ends_at") > col("at"), "plan")
        .when(col("is_assigned"), "assigned")
        .otherwise("outside")
    )
    return _compute_answer_rates(
        accumulate_as_of(requests, events, rep_doctor_keys, "at"),
        category.alias("category"),
    )


def compute_answer_rates_by_recency(
    meetings: DataFrame, doctor_chats: DataFrame
) -> DataFrame:
    """Compute monthly answer rates, bucketed by days since the requested doctor's last chat.

    Only the chat date matters, so chats are deduplicated to the earliest per doctor and day.
    """
    requests = _count_requests(meetings.filter(isnotnull("doctor_id")), ["doctor_id"])
    chat_days = (
        select_non_null(doctor_chats, "doctor_id", "updated_at")
        .groupBy("doctor_id", day_of("updated_at").alias("chat_day"))
        .agg(F.min("updated_at").alias("at"))
    )
    idle_days = datediff(day_of("at"), "chat_day")
    recency = (
        when(isnull("chat_day"), "never")
        .when(idle_days <= 7, "0-7")
        .when(idle_days <= 30, "8-30")
        .when(idle_days <= 90, "31-90")
        .otherwise("91+")
    )
    requests_with_last_chat = accumulate_as_of(requests, chat_days, ["doctor_id"], "at")
    return _compute_answer_rates(requests_with_last_chat, recency.alias("recency"))


def _count_requests(meetings: DataFrame, keys: list[str]) -> DataFrame:
    return (
        select_non_null(
            meetings.filter(is_requested_by_rep()),
            "requested_at",
            keep=[*keys, "status"],
        )
        .groupBy(*keys, col("requested_at").alias("at"))
        .agg(count("*").alias("requests"), count_if(is_answered()).alias("answered"))
    )


def _compute_answer_rates(requests: DataFrame, group_col: Column) -> DataFrame:
    return (
        requests.groupBy(month_of("at").alias("request_month"), group_col)
        .agg(F.sum("requests").alias("requests"), F.sum("answered").alias("answered"))
        .withColumn("answer_rate", col("answered") / col("requests"))
    )


def time_to_first_meeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the days from each purchase to the rep's first FIXED request at that hospital."""
    return find_first_meetings(
        *load_sources(spark, data_dir, PURCHASES, MEETINGS, DOCTORS)
    )


def meeting_plan_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare answer rates under an active plan, at assigned hospitals, and elsewhere."""
    return attribute_requests(
        *load_sources(spark, data_dir, MEETINGS, DOCTORS, PURCHASES, ASSIGNMENTS)
    )


def answer_rate_by_doctor_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare answer rates by how recently the requested doctor chatted."""
    return compute_answer_rates_by_recency(
        *load_sources(spark, data_dir, MEETINGS, DOCTOR_CHATS)
    )
