"""The three master tables: reps, hospital coverage and purchases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from stallwatch.functions.codes import is_live
from stallwatch.operators.joins import skew_left_join, lookup
from stallwatch.plans.outputs import Outputs
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sources.catalog import ASSIGNMENTS, HOSPITALS, PURCHASES, REPS
from stallwatch.sources.tables import load, load_sources
from stallwatch.workspace import run_concurrently


def covered_hospitals(assignments: DataFrame) -> DataFrame:
    """Return the distinct non-null (rep, assigned hospital) pairs."""
    return assignments.select("rep_id", "hospital_id").dropna().distinct()


def count_hospitals(assignments: DataFrame) -> DataFrame:
    """Count distinct hospitals per assigned rep across all years. The count can be 0."""
    return assignments.groupBy("rep_id").agg(
        count_distinct("hospital_id").alias("assigned_hospital_count")
    )


def count_hospital_occurrences(hospitals: DataFrame) -> DataFrame:
    """Count rows per hospital, which is its fan-out factor in the coverage join."""
    return hospitals.groupBy("hospital_id").agg(count("*").alias("listings"))


def build_rep_master(reps: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return every registration of each rep with assignments, adding the rep's hospital count."""
    return lookup(reps.select(*REPS.headers), count_hospitals(assignments), "rep_id")


def build_coverage_master(
    assignments: DataFrame, hospitals: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Left join hospital details to each assignment. Duplicate hospital rows fan out the result.

    `keep` lists additional assignment columns to pass through.
    """
    assignment_rows = assignments.select(*ASSIGNMENTS.headers, *keep)
    return skew_left_join(
        assignment_rows, hospitals.select(*HOSPITALS.headers), "hospital_id"
    ).select(
        "rep_id",
        "hospital_id",
        "assigned_start_date",
        "prefecture",
        "assigned_pic_count",
        *keep
    )


def label_purchases(purchases: DataFrame, rules: Rules) -> DataFrame:
    """Return live purchases with each rep's live purchase count.

    Despite its name, `is_first_purchase` flags recent purchases.
    """
    live_purchases = purchases.filter(is_live())
    purchase_counts = live_purchases.groupBy("rep_id").agg(
        count("*").alias("number_of_contract")
    )
    return lookup(live_purchases, purchase_counts, "rep_id", "left").select(
        "rep_id",
        "rep_name",
        "hospital_id",
        "purchased_at",
        rules.is_recent_purchase().alias("is_first_purchase"),
        "number_of_contract",
    )


def rep_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the rep master, truncate the rep info report and return the master as stored."""
    outputs = Outputs(spark, output_dir)
    master = build_rep_master(*load_sources(spark, data_dir, REPS, ASSIGNMENTS))
    empty_df = master.limit(0)
    run_concurrently(
        spark,
        [
            lambda: outputs.rep_master.replace(master),
            lambda: outputs.rep_info.replace(empty_df),
        ],
    )
    return outputs.rep_master.read()


def coverage_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the coverage master and return it as stored."""
    table = Outputs(spark, output_dir).coverage_master
    table.replace(
        build_coverage_master(*load_sources(spark, data_dir, ASSIGNMENTS, HOSPITALS))
    )
    return table.read()


def purchase_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the purchase master and return it as stored."""
    table = Outputs(spark, output_dir).purchase_labels
    table.replace(label_purchases(load(spark, data_dir, PURCHASES), rules))
    return table.read()
