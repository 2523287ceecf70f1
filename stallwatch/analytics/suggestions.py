"""Alternative strategies for ranking candidate hospitals and allocating them to reps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, isnotnull, struct

from stallwatch.functions.codes import is_live
from stallwatch.operators.joins import lookup, stack
from stallwatch.operators.matching import greedy_matching
from stallwatch.operators.ranking import number_rows_and_groups
from stallwatch.plans.doctors import count_active_doctors, summarize_hospitals
from stallwatch.plans.masters import covered_hospitals
from stallwatch.plans.opportunities import (
    OTHER_HOSPITAL_SOURCES,
    SUGGESTION_COLUMN_MAP,
    select_top_hospitals,
    get_candidate_hospitals,
)
from stallwatch.plans.outputs import load_with_contacts
from stallwatch.plans.priority import select_listed_buyers
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sinks.reports import Report
from stallwatch.sources.catalog import ASSIGNMENTS, DOCTORS, PURCHASES
from stallwatch.sources.tables import Inputs, load_sources
from stallwatch.workspace import run_concurrently, materialize, resolve_output_location

REPS_PER_HOSPITAL = 2


def rank_candidates(assignments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Assign a global row number and a per-rep rank to each assigned hospital that has doctors."""
    doctor_counts = summarize_hospitals(doctors).select("hospital_id", "doctor_rows")
    candidates = lookup(covered_hospitals(assignments), doctor_counts, "hospital_id")
    sort_cols = [desc("doctor_rows"), "hospital_id"]
    return number_rows_and_groups(
        candidates, "rep_id", sort_cols, "export_no", "rep_rank"
    ).selectExpr(
        "export_no", "rep_id", "hospital_id", "doctor_rows", "int(rep_rank) AS rep_rank"
    )


def suggest_upsells(
    purchases: DataFrame, assignments: DataFrame, doctors: DataFrame, rules: Rules
) -> DataFrame:
    """Return each paying rep's upsell candidate count and top suggestions.

    Candidates are assigned hospitals that have a non-null name and no live plan for that rep.
    """
    live_plans = purchases.filter(is_live()).selectExpr(
        "rep_id", "hospital_id", "true AS has_plan"
    )
    pairs_without_plan = (
        stack([assignments.select("rep_id", "hospital_id"), live_plans])
        .groupBy("rep_id", "hospital_id")
        .agg(count("has_plan").alias("plans"))
        .filter("plans = 0")
    )
    named_hospitals = summarize_hospitals(doctors).filter(isnotnull("hospital_name"))
    candidates = lookup(pairs_without_plan, named_hospitals, "hospital_id")
    candidate_counts = candidates.groupBy("rep_id").agg(
        count("doctor_rows").alias("candidate_count")
    )
    return (
        live_plans.select("rep_id")
        .dropna()
        .distinct()
        .join(candidate_counts, "rep_id", "left")
        .join(
            select_top_hospitals(candidates, "doctor_rows", rules.max_suggestions),
            "rep_id",
            "left",
        )
        .fillna({"candidate_count": 0, **dict.fromkeys(SUGGESTION_COLUMN_MAP, "")})
    )


def compare_with_active_ranking(inputs: Inputs, rules: Rules) -> DataFrame:
    """Compare each listed rep's published suggestions with a ranking by active doctor count."""
    active_counts = count_active_doctors(inputs, rules)
    listed_buyers, materialized_counts = run_concurrently(
        active_counts.sparkSession,
        [
            lambda: select_listed_buyers(inputs, rules),
            lambda: materialize(active_counts),
        ],
    )
    candidates = materialize(get_candidate_hospitals(listed_buyers, inputs))
    limit = rules.max_suggestions
    published = select_top_hospitals(
        candidates, "doctor_rows", limit, {"published_ids": "hospital_id"}
    )
    by_activity = select_top_hospitals(
        lookup(candidates, materialized_counts, "hospital_id"),
        "active_doctors",
        limit,
        {"active_ids": "hospital_id"},
    )
    return (
        listed_buyers.select("rep_id")
        .join(published, "rep_id", "left")
        .join(by_activity, "rep_id", "left")
        .fillna("", ["published_ids", "active_ids"])
        .withColumn("differs", col("published_ids") != col("active_ids"))
    )


def allocate_candidates(
    candidates: DataFrame, max_per_rep: int, max_per_hospital: int = REPS_PER_HOSPITAL
) -> DataFrame:
    """Greedily match reps to named hospitals by doctor count, within each side's capacity."""
    named_candidates = candidates.filter(isnotnull("hospital_name")).drop(
        "hospital_name"
    )
    matches = greedy_matching(
        named_candidates.withColumn(
            "priority", struct(-col("doctor_rows"), "hospital_id", "rep_id")
        ),
        ("rep_id", max_per_rep),
        ("hospital_id", max_per_hospital),
    )
    return matches.selectExpr(
        "rep_id", "hospital_id", "doctor_rows", "place AS rep_rank"
    )


def ranked_candidates_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every rep's ranked hospitals as globally sorted CSV files."""
    ranked = rank_candidates(*load_sources(spark, data_dir, ASSIGNMENTS, DOCTORS))
    report = Report(
        spark, resolve_output_location(spark, output_dir, "ranked_candidates")
    )
    report.replace(ranked.orderBy("export_no"))
    return ranked


def upsell_top_hospitals(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Suggest to each paying rep the top assigned hospitals where they have no live plan."""
    return suggest_upsells(
        *load_sources(spark, data_dir, PURCHASES, ASSIGNMENTS, DOCTORS), rules
    )


def suggestions_by_active_doctors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Flag the listed reps whose suggestions would change if only active doctors were counted."""
    return compare_with_active_ranking(
        load_with_contacts(spark, data_dir, output_dir), rules
    )


def suggestion_allocation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Allocate suggestions with a per-hospital cap, so no hospital goes to every listed rep."""
    inputs = load_with_contacts(spark, data_dir, output_dir, OTHER_HOSPITAL_SOURCES)
    candidates = get_candidate_hospitals(select_listed_buyers(inputs, rules), inputs)
    return allocate_candidates(candidates, rules.max_suggestions)
