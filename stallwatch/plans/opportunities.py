"""Opportunity patterns and hospital suggestions for the reps on the priority list.

Case 1 is an active doctor at the purchased hospital. Case 2 is any doctor at another hospital that
the rep covers. Only the case 2 report joins reps to individual doctors; patterns and suggestions
multiply pre-aggregated counts instead, so they need only one row per rep and hospital.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from stallwatch.functions.text import quoted
from stallwatch.operators.joins import (
    lookup,
    prefilter_by_keys,
    tiled_join,
    update_columns,
)
from stallwatch.operators.ranking import top_n_per_group
from stallwatch.plans.doctors import select_active_doctors, summarize_hospitals
from stallwatch.plans.masters import build_coverage_master, count_hospital_occurrences
from stallwatch.plans.outputs import Outputs, load_with_contacts
from stallwatch.plans.priority import (
    LIST_COLUMNS,
    LIST_SOURCES,
    select_listed_buyers,
    expand_by_registration,
)
from stallwatch.rules import (
    PATTERN_BOTH,
    PATTERN_OTHER_HOSPITAL,
    PATTERN_PURCHASED_HOSPITAL,
    DEFAULT_RULES,
    PATTERN_NO_OPPORTUNITY,
    Rules,
)
from stallwatch.sinks.reports import Report
from stallwatch.sources.catalog import ASSIGNMENTS, DOCTORS, HOSPITALS
from stallwatch.sources.tables import Inputs
from stallwatch.workspace import run_concurrently, materialize

OTHER_HOSPITAL_SOURCES = (*LIST_SOURCES, HOSPITALS, DOCTORS)
SUGGESTION_COLUMN_MAP = {
    "suggested_names": "hospital_name",
    "suggested_ids": "hospital_id",
}
RECOMMENDATION_COLUMNS = ["pattern", *SUGGESTION_COLUMN_MAP]


def get_listed_reps_and_active_doctors(inputs: Inputs, rules: Rules) -> list[DataFrame]:
    """Compute the listed reps and the active doctors concurrently."""
    return run_concurrently(
        inputs.doctors.sparkSession,
        [
            lambda: select_listed_buyers(inputs, rules),
            lambda: materialize(select_active_doctors(inputs, rules)),
        ],
    )


def get_doctors_at_purchased_hospitals(
    active_doctors: DataFrame, listed_reps: DataFrame
) -> DataFrame:
    """Return the active doctor rows at any listed rep's purchased hospital (case 1)."""
    purchased_hospitals = listed_reps.select("hospital_id").distinct()
    matched_doctors = lookup(
        active_doctors, purchased_hospitals, "hospital_id", "left_semi"
    )
    return matched_doctors.select(*map(quoted, active_doctors.columns))


def get_other_assignments(listed_reps: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the listed reps' assignments, excluding each rep's own purchased hospital."""
    purchased_hospitals = listed_reps.selectExpr(
        "rep_id", "hospital_id AS purchased_id"
    )
    rep_assignments = lookup(
        prefilter_by_keys(assignments, listed_reps, "rep_id"),
        purchased_hospitals,
        "rep_id",
    )
    return rep_assignments.filter("NOT hospital_id <=> purchased_id").drop(
        "purchased_id"
    )


def get_assignments_with_doctors(listed_reps: DataFrame, inputs: Inputs) -> DataFrame:
    """Return the reps' other assignments at hospitals with doctors, with hospital name and counts."""
    other_assignments = get_other_assignments(
        listed_reps, inputs.assignments.select(*ASSIGNMENTS.headers)
    )
    occurrence_counts = count_hospital_occurrences(inputs.hospitals)
    hospitals = summarize_hospitals(inputs.doctors).join(
        occurrence_counts, "hospital_id", "left"
    )
    return lookup(other_assignments, hospitals, "hospital_id")


def get_doctors_at_other_hospitals(
    listed_reps: DataFrame, inputs: Inputs, other_assignments: DataFrame | None = None
) -> DataFrame:
    """Join the listed reps' other assignments to every doctor row at those hospitals (case 2).

    Duplicate input rows fan out the result. Pass `other_assignments` to reuse a precomputed result
    of `get_assignments_with_doctors`.
    """
    if other_assignments is None:
        other_assignments = get_assignments_with_doctors(listed_reps, inputs)
    coverage = materialize(
        build_coverage_master(
            other_assignments, inputs.hospitals, keep=["hospital_name"]
        )
    )
    doctors = inputs.doctors.select("hospital_id", "doctor_id", "row_seq")
    return tiled_join(coverage, doctors, "hospital_id").select(
        *coverage.drop("hospital_name").columns, "doctor_id", "hospital_name"
    )


def get_candidate_hospitals(
    listed_reps: DataFrame, inputs: Inputs, other_assignments: DataFrame | None = None
) -> DataFrame:
    """Return one row per rep and case 2 hospital, with its case 2 row count as `doctor_rows`.

    Pass `other_assignments` to reuse a precomputed result of `get_assignments_with_doctors`.
    """
    if other_assignments is None:
        other_assignments = get_assignments_with_doctors(listed_reps, inputs)
    return other_assignments.groupBy("rep_id", "hospital_id", "hospital_name").agg(
        expr("sum(coalesce(listings, 1) * doctor_rows) AS doctor_rows")
    )


def select_top_hospitals(
    candidates: DataFrame,
    score_col: str,
    limit: int,
    column_map: Mapping[str, str] = SUGGESTION_COLUMN_MAP,
) -> DataFrame:
    """Return the top-scoring named hospitals per rep with candidates, as comma-separated lists.

    `column_map` maps each output list to its source column; all lists share the same order. Ties
    are broken by ascending hospital id. A rep whose candidates all lack a name gets empty lists.
    """
    order_by = [isnull("hospital_name"), desc(score_col), "hospital_id"]
    top_hospitals = top_n_per_group(candidates, "rep_id", order_by, limit, "place")
    entry = when(isnotnull("hospital_name"), struct("place", *column_map.values()))
    ranked = sort_array(collect_list(entry))
    return top_hospitals.groupBy("rep_id").agg(
        *(
            array_join(ranked[column], ", ").alias(name)
            for name, column in column_map.items()
        )
    )


def pattern() -> Column:
    """Derive the opportunity pattern label from the `has_case1` and `has_case2` flags."""
    case1 = col("has_case1")
    case2 = col("has_case2")
    return (
        when(case1 & case2, PATTERN_BOTH)
        .when(case1, PATTERN_PURCHASED_HOSPITAL)
        .when(case2, PATTERN_OTHER_HOSPITAL)
        .otherwise(PATTERN_NO_OPPORTUNITY)
    )


def add_recommendations(
    listed_reps: DataFrame,
    active_doctors: DataFrame,
    inputs: Inputs,
    rules: Rules,
    other_assignments: DataFrame | None = None,
) -> DataFrame:
    """Add the two case flags, the pattern and the suggested hospitals to each listed rep.

    Pass `other_assignments` to reuse a precomputed result of `get_assignments_with_doctors`.
    """
    active_hospitals = (
        active_doctors.select("hospital_id")
        .distinct()
        .withColumn("has_case1", lit(True))
    )
    suggestions = select_top_hospitals(
        get_candidate_hospitals(listed_reps, inputs, other_assignments),
        "doctor_rows",
        rules.max_suggestions,
    ).withColumn("has_case2", lit(True))
    return (
        lookup(listed_reps, active_hospitals, "hospital_id", "left")
        .join(suggestions, "rep_id", "left")
        .fillna(
            {
                "has_case1": False,
                "has_case2": False,
                **dict.fromkeys(SUGGESTION_COLUMN_MAP, ""),
            }
        )
        .withColumn("pattern", pattern())
    )


def build_buyer_recommendations(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return one row per listed rep, with the pattern and suggested hospitals."""
    return add_recommendations(
        *get_listed_reps_and_active_doctors(inputs, rules), inputs, rules
    )


def write_back_recommendations(report: Report, recommendations: DataFrame) -> int:
    """Add or replace the pattern and suggestion columns of a published priority report."""
    updates = recommendations.select("rep_id", *RECOMMENDATION_COLUMNS)
    return report.update(lambda df: update_columns(df, updates, "rep_id"))


def doctors_at_purchased(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the active doctors at the listed reps' purchased hospitals; return the typed rows."""
    outputs = Outputs(spark, output_dir)
    inputs = load_with_contacts(spark, data_dir, output_dir)
    listed_reps, active_doctors = get_listed_reps_and_active_doctors(inputs, rules)
    df = get_doctors_at_purchased_hospitals(active_doctors, listed_reps)
    outputs.doctors_at_purchased.replace(df)
    return df


def doctors_at_other(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish every doctor at the listed reps' other hospitals; return the typed rows."""
    outputs = Outputs(spark, output_dir)
    inputs = load_with_contacts(spark, data_dir, output_dir, OTHER_HOSPITAL_SOURCES)
    df = materialize(
        get_doctors_at_other_hospitals(select_listed_buyers(inputs, rules), inputs)
    )
    outputs.doctors_at_other.replace(df)
    return df


def opportunity_pattern(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Label each row of the priority list by where its rep can approach doctors."""
    inputs = load_with_contacts(spark, data_dir, output_dir)
    return expand_by_registration(
        build_buyer_recommendations(inputs, rules), inputs.reps
    ).select("rep_id", "hospital_id", "reason", "has_case1", "has_case2", "pattern")


def suggested_hospitals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Suggest other hospitals to each listed rep, and write them into the priority report.

    The priority report is published first if it does not exist yet.
    """
    outputs = Outputs(spark, output_dir)
    inputs = load_with_contacts(spark, data_dir, output_dir)
    report = outputs.priority_list
    listed_reps, active_doctors = get_listed_reps_and_active_doctors(inputs, rules)
    steps = [
        lambda: materialize(
            add_recommendations(listed_reps, active_doctors, inputs, rules)
        )
    ]
    if not report.exists():
        priority_rows = expand_by_registration(listed_reps, inputs.reps).select(
            LIST_COLUMNS
        )
        steps.append(lambda: report.replace(priority_rows))
    recommendations, *_ = run_concurrently(spark, steps)
    write_back_recommendations(report, recommendations)
    return expand_by_registration(recommendations, inputs.reps).select(
        "rep_id", "hospital_id", *RECOMMENDATION_COLUMNS
    )
