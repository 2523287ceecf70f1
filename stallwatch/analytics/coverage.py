"""Hospital and doctor coverage of rep assignments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stallwatch.functions.codes import is_requested_by_rep, is_fixed, is_live
from stallwatch.operators.joins import (
    lookup,
    split_links,
    stack,
    tiled_join,
    find_triangles,
)
from stallwatch.operators.rows import append_null_row
from stallwatch.plans.doctors import (
    DOCTOR_SOURCES,
    count_active_doctors,
    get_doctor_hospital_pairs,
)
from stallwatch.plans.masters import covered_hospitals
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sources.catalog import (
    ASSIGNMENTS,
    DOCTORS,
    HOSPITALS,
    MEETINGS,
    PURCHASES,
)
from stallwatch.sources.tables import Inputs, load_sources, load_inputs
from stallwatch.workspace import run_concurrently, materialize, materialize_all


def measure_reach(
    assignments: DataFrame, doctors: DataFrame, meetings: DataFrame
) -> DataFrame:
    """Count each assigned rep's hospitals and the distinct doctors reachable, asked and met there."""
    assigned = (
        assignments.select("rep_id", "hospital_id").dropna(subset=["rep_id"]).distinct()
    )
    assigned, (low_degree, high_degree) = run_concurrently(
        assignments.sparkSession,
        [
            partial(materialize, assigned),
            partial(split_links, get_doctor_hospital_pairs(doctors), "doctor_id"),
        ],
    )
    rep_hospitals = assigned.dropna()
    doctor_hospitals = (
        low_degree if high_degree is None else low_degree.union(high_degree)
    )
    requested_pairs = (
        meetings.filter(is_requested_by_rep())
        .groupBy("rep_id", "doctor_id")
        .agg(F.max(is_fixed()).alias("has_met"))
    )
    covered_pairs = find_triangles(
        requested_pairs, rep_hospitals, low_degree, high_degree
    ).drop("hospital_id")
    partial_counts = [
        assigned.selectExpr(
            "rep_id", "bigint(hospital_id IS NOT NULL) AS hospital_count"
        ),
        _count_reachable_doctors(rep_hospitals, doctor_hospitals),
        covered_pairs.distinct().selectExpr(
            "rep_id", "1L AS asked_doctors", "bigint(has_met) AS met_doctors"
        ),
    ]
    count_cols = ("hospital_count", "reachable_doctors", "asked_doctors", "met_doctors")
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in count_cols]
    return stack(partial_counts).groupBy("rep_id").agg(*sum_exprs)


def _count_reachable_doctors(
    rep_hospitals: DataFrame, doctor_hospitals: DataFrame
) -> DataFrame:
    """Return partial `reachable_doctors` counts that sum to each rep's distinct doctor count.

    Joining each hospital's reps to its doctors would be quadratic. Instead, each doctor is counted
    at one main hospital (the one with the most reps), which makes per-hospital counts additive.
    That leaves doctors a rep can reach only through a secondary hospital. Doctors with the same set
    of hospitals form a group, keyed by two XOR-aggregated hashes, and each group is joined only to
    the reps of its secondary hospitals who do not cover its main hospital.
    """
    rep_counts = rep_hospitals.groupBy("hospital_id").agg(count("*").alias("reps"))
    doctor_hospitals = lookup(doctor_hospitals, rep_counts, "hospital_id")
    main_hospitals = doctor_hospitals.groupBy("doctor_id").agg(
        F.max(struct("reps", "hospital_id"))["hospital_id"].alias("main_id"),
        struct(*(bit_xor(xxhash64(lit(n), "hospital_id")) for n in (1, 2))).alias(
            "group"
        ),
    )
    main_counts = main_hospitals.groupBy(col("main_id").alias("hospital_id")).agg(
        count("*").alias("reachable_doctors")
    )
    secondary_counts = (
        lookup(doctor_hospitals, main_hospitals, "doctor_id")
        .filter("hospital_id != main_id")
        .groupBy("hospital_id", "main_id", "group")
        .agg(count("*").alias("reachable_doctors"))
    )
    main_counts, secondary_counts = materialize_all(main_counts, secondary_counts)
    join_keys = ["hospital_id", "main_id"]
    secondary_reps = tiled_join(
        rep_hospitals, secondary_counts.select(join_keys).distinct(), "hospital_id"
    )
    main_coverage = rep_hospitals.withColumnRenamed("hospital_id", "main_id")
    reps_without_main = materialize(
        lookup(secondary_reps, main_coverage, ["rep_id", "main_id"], "left_anti")
    )
    secondary_only_counts = (
        tiled_join(reps_without_main, secondary_counts, join_keys)
        .drop(*join_keys)
        .distinct()
    )
    partial_counts = stack(
        [lookup(rep_hospitals, main_counts, "hospital_id"), secondary_only_counts]
    )
    return partial_counts.select("rep_id", "reachable_doctors")


def roll_up_coverage(
    hospitals: DataFrame,
    assignments: DataFrame,
    purchases: DataFrame,
    doctors: DataFrame,
) -> DataFrame:
    """Count distinct assigned reps, paying reps and doctors by hospital, prefecture and overall."""
    prefectures = (
        hospitals.filter(isnotnull("hospital_id"))
        .groupBy("hospital_id")
        .agg(coalesce(F.min("prefecture"), lit("unknown")).alias("prefecture"))
    )
    metric_sources = {
        "hospital_count": (hospitals, "hospital_id"),
        "rep_count": (assignments, "rep_id"),
        "paying_reps": (purchases.filter(is_live()), "rep_id"),
        "doctor_count": (doctors, "doctor_id"),
    }
    members = stack(
        table.select(
            "hospital_id", lit(role).alias("role"), col(column).alias("member_id")
        )
        for role, (table, column) in enumerate(metric_sources.values())
    )
    member_cols = ["role", "member_id"]
    area_cols = ["prefecture", "hospital_id"]
    area_level = (
        when(isnotnull("hospital_id"), "hospital")
        .when(isnotnull("prefecture"), "prefecture")
        .otherwise("total")
    )
    distinct_members = (
        lookup(members.dropna(), prefectures, "hospital_id")
        .groupingSets(
            [[*member_cols, *area_cols], [*member_cols, "prefecture"], member_cols],
            *member_cols,
            *area_cols
        )
        .count()
    )
    count_exprs = [
        count_if(col("role") == role).alias(name)
        for role, name in enumerate(metric_sources)
    ]
    return (
        append_null_row(distinct_members)
        .groupBy(area_level.alias("area_level"), *area_cols)
        .agg(*count_exprs)
    )


def find_untapped_hospitals(inputs: Inputs, rules: Rules) -> DataFrame:
    """Count assigned reps and those paying elsewhere, per hospital with active doctors but no live plan."""
    live_plans = inputs.purchases.filter(is_live())
    paying_reps = live_plans.select("rep_id").distinct().withColumn("pays", lit(True))
    rep_counts = (
        lookup(covered_hospitals(inputs.assignments), paying_reps, "rep_id", "left")
        .groupBy("hospital_id")
        .agg(count("*").alias("covering_reps"), count("pays").alias("paying_elsewhere"))
    )
    return (
        count_active_doctors(inputs, rules)
        .join(live_plans.select("hospital_id").distinct(), "hospital_id", "left_anti")
        .join(rep_counts, "hospital_id", "left")
        .fillna(0)
    )


def rep_doctor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the doctors at each rep's hospitals with those the rep has asked for a meeting."""
    return measure_reach(*load_sources(spark, data_dir, ASSIGNMENTS, DOCTORS, MEETINGS))


def prefecture_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up distinct counts of reps, paying reps and doctors by hospital, prefecture and total."""
    return roll_up_coverage(
        *load_sources(spark, data_dir, HOSPITALS, ASSIGNMENTS, PURCHASES, DOCTORS)
    )


def untapped_hospitals(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find hospitals that have active doctors but no live plan."""
    sources = (*DOCTOR_SOURCES, PURCHASES, ASSIGNMENTS)
    return find_untapped_hospitals(load_inputs(spark, data_dir, sources), rules)
