"""Audits of data quality issues in the doctor export that distort hospital suggestions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    min_by,
    when,
)

from stallwatch.plans.doctors import first_hospital_name
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sources.catalog import ASSIGNMENTS, DOCTORS
from stallwatch.sources.tables import load, load_sources


def audit_hospital_names(doctors: DataFrame) -> DataFrame:
    """Return each hospital's name in reports, first non-null name and number of name variants."""
    seq_if_named = when(isnotnull("hospital_name"), col("row_seq"))
    return (
        doctors.filter(isnotnull("hospital_id"))
        .groupBy("hospital_id")
        .agg(
            first_hospital_name().alias("hospital_name"),
            min_by("hospital_name", seq_if_named).alias("first_known_name"),
            count_distinct("hospital_name").alias("name_variants"),
            count("*").alias("doctor_rows"),
            count_distinct("doctor_id").alias("doctor_count"),
        )
    )


def count_test_accounts(
    doctors: DataFrame, assignments: DataFrame, rules: Rules
) -> DataFrame:
    """Count test rows, real doctor rows and assigned reps for each hospital with test accounts."""
    flagged_hospitals = (
        doctors.filter(isnotnull("hospital_id"))
        .withColumns(
            {"is_place": rules.is_test_place(), "is_user": rules.is_test_user()}
        )
        .groupBy("hospital_id")
        .agg(
            count("*").alias("doctor_rows"),
            count_if("is_place").alias("test_place_rows"),
            count_if("is_user").alias("test_user_rows"),
            expr("count_if(NOT is_place AND NOT is_user) AS real_rows"),
        )
        .filter("real_rows < doctor_rows")
    )
    rep_counts = assignments.groupBy("hospital_id").agg(
        count_distinct("rep_id").alias("assigned_reps")
    )
    return flagged_hospitals.join(rep_counts, "hospital_id", "left").fillna(
        {"assigned_reps": 0}
    )


def hospital_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each hospital's name, and show where it is missing or inconsistent."""
    return audit_hospital_names(load(spark, data_dir, DOCTORS))


def hospitals_with_test_accounts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List hospitals whose doctor counts, and therefore ranks, are affected by test accounts."""
    return count_test_accounts(
        *load_sources(spark, data_dir, DOCTORS, ASSIGNMENTS), rules
    )
