"""Count metrics for sanity-checking a run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
    zeroifnull,
)

from stallwatch.functions.codes import is_live
from stallwatch.operators.joins import stack
from stallwatch.plans.doctors import select_active_doctors
from stallwatch.plans.engagement import get_recently_contacted_reps
from stallwatch.plans.masters import build_rep_master, count_hospital_occurrences
from stallwatch.plans.opportunities import (
    build_buyer_recommendations,
    get_doctors_at_purchased_hospitals,
    get_candidate_hospitals,
)
from stallwatch.plans.outputs import load_with_contacts
from stallwatch.plans.priority import build_priority_list_with_counts
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sources.tables import Inputs
from stallwatch.workspace import run_concurrently, materialize, create_literal_df


def count_patterns(recommendations: DataFrame) -> DataFrame:
    """Count priority list rows and reps per pattern and reason (at most twelve groups)."""
    counts = recommendations.groupBy("pattern", "reason").agg(
        F.sum("registrations").alias("row_count"), count("*").alias("rep_count")
    )
    return (
        counts.agg(
            collect_list(struct("*")).alias("cells"), F.sum("row_count").alias("total")
        )
        .select(inline("cells"), "total")
        .selectExpr(*counts.columns, "row_count / total AS share")
    )


def count_stages(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return row counts per stage, match counts per rule, and the sizes of cases 1 and 2."""
    spark = inputs.doctors.sparkSession
    doctors_per_hospital = (
        select_active_doctors(inputs, rules).groupBy("hospital_id").count()
    )
    (listed_reps, step_counts), active_counts = run_concurrently(
        spark,
        [
            lambda: build_priority_list_with_counts(inputs, rules),
            lambda: materialize(doctors_per_hospital),
        ],
    )
    assignment_counts = inputs.assignments.groupBy("hospital_id").count()
    coverage = assignment_counts.join(
        count_hospital_occurrences(inputs.hospitals), "hospital_id", "left"
    )
    row_count = count("*")
    return stack(
        [
            _aggregate_metrics(
                build_rep_master(inputs.reps, inputs.assignments), rep_master=row_count
            ),
            _aggregate_metrics(
                coverage, coverage_master=expr("sum(count * coalesce(listings, 1))")
            ),
            _aggregate_metrics(
                inputs.purchases.filter(is_live()), purchase_labels=row_count
            ),
            _aggregate_metrics(
                get_recently_contacted_reps(inputs.contact_log, rules),
                recent_contacts=row_count,
            ),
            create_literal_df(
                spark, step_counts.items(), "metric string, metric_value bigint"
            ),
            _aggregate_metrics(active_counts, active_doctors=F.sum("count")),
            _aggregate_metrics(
                get_doctors_at_purchased_hospitals(active_counts, listed_reps),
                doctors_at_purchased=F.sum("count"),
                case1_hospitals=row_count,
            ),
            _aggregate_metrics(
                get_candidate_hospitals(listed_reps, inputs),
                doctors_at_other=F.sum("doctor_rows"),
                case2_reps=count_distinct("rep_id"),
                case2_hospitals=count_distinct("hospital_id"),
            ),
        ]
    )


def _aggregate_metrics(df: DataFrame, **aggregates: Column) -> DataFrame:
    entries = [
        struct(lit(name).alias("metric"), zeroifnull(value).alias("metric_value"))
        for name, value in aggregates.items()
    ]
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))


def run_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the metrics of a run without publishing anything."""
    return count_stages(load_with_contacts(spark, data_dir, output_dir), rules)


def pattern_distribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the daily priority list by opportunity pattern and stall reason."""
    inputs = load_with_contacts(spark, data_dir, output_dir)
    return count_patterns(build_buyer_recommendations(inputs, rules))
