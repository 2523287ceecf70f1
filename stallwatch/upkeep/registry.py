"""Maintain each rep's current registration and employer history."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lag, lead, row_number, struct

from stallwatch.functions.text import clean_id
from stallwatch.sinks.tables import Table
from stallwatch.sources.catalog import REPS
from stallwatch.sources.tables import load
from stallwatch.upkeep.deliveries import find_pending_deliveries
from stallwatch.workspace import resolve_output_location

DETAIL_COLUMNS = ["user_name", "job_name", "office_id", "office_name"]

# A rep's current record is the one that sorts highest by these columns, in this order.
PRECEDENCE_COLUMNS = ["last_file", "office_id", "office_name", "job_name", "user_name"]


def merge_registrations(
    registry: Table,
    delivery_df: DataFrame,
    fingerprints: Mapping[str, str] | None = None,
) -> None:
    """Upsert a delivery's reps into the registry.

    The latest `source_file` takes precedence, so deliveries may arrive out of order or more than
    once. The `fingerprints` of the delivered files are recorded with the registry.
    """
    staged_df = delivery_df.filter(isnotnull("rep_id")).selectExpr(
        "rep_id",
        *DETAIL_COLUMNS,
        "source_file AS first_file",
        "source_file AS last_file"
    )
    if registry.exists():
        staged_df = staged_df.unionByName(registry.read())
    merged_df = staged_df.groupBy("rep_id").agg(
        F.max(struct(*PRECEDENCE_COLUMNS)).alias("current"),
        F.min("first_file").alias("first_file"),
    )
    registry.replace(
        merged_df.select("rep_id", "current.*", "first_file").select(staged_df.columns),
        fingerprints,
    )


def build_employer_history(reps: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per rep and run of files with the same employer.

    Rows are deduplicated to one per rep and yearly file before the window functions are applied.
    """
    rep_window = Window.partitionBy("rep_id").orderBy("from_file")
    return (
        reps.select("rep_id", clean_id("office_id").alias("office_id"), "source_file")
        .dropna()
        .groupBy("rep_id", col("source_file").alias("from_file"))
        .agg(F.max("office_id").alias("office_id"))
        .withColumn("previous_id", lag("office_id").over(rep_window))
        .filter("NOT office_id <=> previous_id")
        .select(
            "rep_id",
            row_number().over(rep_window).alias("version_no"),
            "office_id",
            "from_file",
            lead("from_file").over(rep_window).alias("to_file"),
        )
        .withColumn("is_current", isnull("to_file"))
    )


def rep_registry_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new or changed yearly files one at a time and return the stored registry."""
    registry = Table(spark, resolve_output_location(spark, output_dir, "rep_registry"))
    reps = load(spark, data_dir, REPS)
    for name, fingerprint in find_pending_deliveries(
        registry, reps, ["rep_id", *DETAIL_COLUMNS]
    ).items():
        merge_registrations(
            registry, reps.filter(col("source_file") == name), {name: fingerprint}
        )
    if not registry.exists():
        merge_registrations(registry, reps)
    return registry.read()


def rep_office_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild each rep's employer history and return the stored table."""
    history = Table(spark, resolve_output_location(spark, output_dir, "office_history"))
    history.replace(build_employer_history(load(spark, data_dir, REPS)))
    return history.read()
