"""Subscription metrics: active plan counts, cohort retention and survival curves."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    month,
    sequence,
    when,
    year,
)

from stallwatch.functions.codes import is_live
from stallwatch.functions.times import day_of, month_of, read_time
from stallwatch.operators.calendar import build_daily_series
from stallwatch.operators.joins import lookup
from stallwatch.operators.rows import select_non_null
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sources.catalog import DOCTORS, PURCHASES
from stallwatch.sources.tables import load, load_sources

MAX_TIMESTAMP = "TIMESTAMP_NTZ'+10000-01-01 00:00:00'"


def compute_plan_intervals(purchases: DataFrame) -> DataFrame:
    """Return each purchase with its plan's `ends_at`, using `MAX_TIMESTAMP` for live plans.

    Rows with an unparseable purchase time or completed cancellation time are dropped.
    """
    ends_at = when(is_live(), expr(MAX_TIMESTAMP)).otherwise(read_time("cancel_done"))
    intervals = purchases.withColumn("ends_at", ends_at)
    return select_non_null(
        intervals, "purchased_at", "ends_at", keep=["rep_id", "hospital_id"]
    )


def compute_cohort_retention(purchases: DataFrame, rules: Rules) -> DataFrame:
    """Count the plans in each monthly cohort retained at the end of each month since purchase."""
    cohort_counts = (
        compute_plan_intervals(purchases)
        .withColumns(
            {"cohort_month": month_of("purchased_at"), "end_month": month_of("ends_at")}
        )
        .groupBy("cohort_month", "end_month")
        .agg(count("*").alias("plans"))
    )
    run_month = rules.run_date.year * 12 + rules.run_date.month
    months_elapsed = run_month - year("cohort_month") * 12 - month("cohort_month")
    retained_plans = expr(
        "if(end_month > add_months(cohort_month, months_since), plans, 0)"
    )
    return (
        cohort_counts.filter(months_elapsed >= 0)
        .withColumn("months_since", explode(sequence(lit(0), months_elapsed)))
        .groupBy("cohort_month", "months_since")
        .agg(
            F.sum("plans").alias("cohort_size"), F.sum(retained_plans).alias("retained")
        )
        .withColumn("retention", col("retained") / col("cohort_size"))
    )


def count_active_plans(purchases: DataFrame, rules: Rules) -> DataFrame:
    """Count started plans, active plans and distinct paying reps per day.

    To avoid exploding plans into one row per day, each plan emits +1 on its start date and -1 on
    its end date. A rep counts as paying while their own running sum is positive.
    """
    intervals = compute_plan_intervals(purchases).select(
        "rep_id",
        day_of("purchased_at").alias("first_day"),
        day_of("ends_at").alias("end_day"),
    )
    deltas = (
        intervals.selectExpr(
            "rep_id",
            "stack(2, first_day, 1, 1, greatest(first_day, end_day), 0, -1)"
            " AS (calendar_day, started, running)",
        )
        .filter(col("calendar_day") <= lit(rules.run_date))
        .groupBy("rep_id", "calendar_day")
        .agg(F.sum("started").alias("started"), F.sum("running").alias("running"))
    )
    rep_plan_count = F.sum("running").over(
        Window.partitionBy("rep_id").orderBy("calendar_day")
    )
    paying_delta = expr(
        "if(rep_id IS NULL, 0, int(own_plans > 0) - int(own_plans - running > 0))"
    )
    deltas = deltas.withColumn("own_plans", rep_plan_count).withColumn(
        "paying_reps", paying_delta
    )
    return build_daily_series(
        deltas, rules.run_date, ["running", "paying_reps"], flows=["started"]
    )


def estimate_survival(
    purchases: DataFrame, doctors: DataFrame, rules: Rules
) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate at each plan age with a cancellation.

    Active plans are right-censored at their current age. Plans are pre-aggregated to one row per
    age in days, so window partition size is bounded by the date range.
    """
    staffed_hospitals = (
        doctors.select("hospital_id").distinct().withColumn("has_doctors", lit(True))
    )
    days_since_start = rules.age("purchased_at")
    days_since_end = rules.age("ends_at")
    age_days = greatest(days_since_start - greatest(days_since_end, lit(0)), lit(0))
    group_window = Window.partitionBy("has_doctors")
    conditional_survival = 1 - col("cancelled") / col("at_risk")
    cumulative_survival = exp(
        F.sum(log(conditional_survival)).over(group_window.orderBy("age_days"))
    )
    return (
        lookup(
            compute_plan_intervals(purchases).filter(days_since_start >= 0),
            staffed_hospitals,
            "hospital_id",
            "left",
        )
        .fillna({"has_doctors": False})
        .groupBy("has_doctors", age_days.alias("age_days"))
        .agg(
            count("*").alias("at_risk"),
            count_if(days_since_end >= 0).alias("cancelled"),
        )
        .withColumn(
            "at_risk", F.sum("at_risk").over(group_window.orderBy(desc("age_days")))
        )
        .filter("cancelled > 0")
        .withColumn(
            "survival",
            when(conditional_survival > 0, cumulative_survival).otherwise(0.0),
        )
    )


def plan_retention_cohorts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report monthly plan retention for each purchase cohort."""
    return compute_cohort_retention(load(spark, data_dir, PURCHASES), rules)


def running_contracts_daily(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count active plans and distinct paying reps for every calendar day."""
    return count_active_plans(load(spark, data_dir, PURCHASES), rules)


def plan_survival_curve(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare plan survival at hospitals with and without doctors on the service."""
    return estimate_survival(*load_sources(spark, data_dir, PURCHASES, DOCTORS), rules)
