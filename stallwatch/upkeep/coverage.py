"""Rep-to-hospital coverage with start dates, merged incrementally from the yearly files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stallwatch.functions.times import day_of, read_time
from stallwatch.operators.joins import stack
from stallwatch.sinks.tables import Table
from stallwatch.sources.catalog import ASSIGNMENTS
from stallwatch.sources.tables import load_raw
from stallwatch.upkeep.deliveries import find_pending_deliveries
from stallwatch.workspace import resolve_output_location


def merge_assignments(
    coverage: Table, assignments: DataFrame, fingerprints: Mapping[str, str]
) -> None:
    """Merge assignments from the source files named in `fingerprints` into the coverage table.

    `merge_action` compares each rep-hospital pair with the latest file the table has seen, so the
    merge is idempotent and independent of delivery order.
    """
    delivery_df = assignments.filter(col("source_file").isin(list(fingerprints)))
    staged_df = delivery_df.dropna(subset=["rep_id", "hospital_id"]).select(
        "rep_id",
        "hospital_id",
        day_of(read_time("assigned_start_date")).alias("first_start_day"),
        col("source_file").alias("first_file"),
        col("source_file").alias("last_file"),
    )
    if coverage.exists():
        staged_df = stack([staged_df, coverage.read()])
    latest_file = max([*fingerprints, *coverage.deliveries()], default="")
    merge_action = (
        when(F.min("first_file") == latest_file, "inserted")
        .when(F.max("last_file") == latest_file, "matched")
        .otherwise("kept")
    )
    merged_df = staged_df.groupBy("rep_id", "hospital_id").agg(
        F.min("first_start_day").alias("first_start_day"),
        F.min("first_file").alias("first_file"),
        F.max("last_file").alias("last_file"),
        merge_action.alias("merge_action"),
    )
    coverage.replace(merged_df, fingerprints)


def coverage_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all new or changed assignment files and return the stored coverage table.

    On the first run, the table is backfilled from the older files before the latest is merged.
    """
    coverage = Table(
        spark, resolve_output_location(spark, output_dir, "coverage_history")
    )
    raw_df = load_raw(spark, data_dir, ASSIGNMENTS)
    pending_files = find_pending_deliveries(coverage, raw_df, ASSIGNMENTS.columns)
    if not coverage.exists():
        backfill_files = {
            name: pending_files.pop(name) for name in list(pending_files)[:-1]
        }
        merge_assignments(coverage, ASSIGNMENTS.clean(raw_df), backfill_files)
    if pending_files:
        merge_assignments(coverage, ASSIGNMENTS.clean(raw_df), pending_files)
    return coverage.read().drop("first_file")
