"""Data quality audits of the timestamps, ids and codes that the rules depend on."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnull, lit

from stallwatch.functions.codes import (
    is_requested_by_rep,
    is_answered,
    is_fixed,
    is_open,
)
from stallwatch.functions.text import clean_id
from stallwatch.operators.joins import stack
from stallwatch.operators.rows import append_null_row
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sources.catalog import CLEANERS, MEETINGS, SOURCES
from stallwatch.sources.tables import load, load_raw
from stallwatch.workspace import run_concurrently

TIME_COLUMNS = {
    "purchases": "purchased_at",
    "doctors": "last_access_at",
    "meetings": "requested_at",
    "doctor_chats": "updated_at",
    "rep_chats": "updated_at",
    "contact_log": "sent_at",
}
ID_MASTERS = {"rep_id": "reps", "hospital_id": "hospitals", "doctor_id": "doctors"}
ID_COLUMNS = {
    "assignments": ("rep_id", "hospital_id"),
    "purchases": ("rep_id", "hospital_id"),
    "doctors": ("hospital_id",),
    "meetings": ("rep_id", "doctor_id"),
    "doctor_chats": ("doctor_id",),
    "rep_chats": ("rep_id",),
    "contact_log": ("rep_id",),
}


def audit_timestamps(raw_tables: dict[str, DataFrame], rules: Rules) -> DataFrame:
    """Count null, unparseable and future values in each timestamp column of the raw tables."""
    aggregations = [
        count_if("is_null").alias("null_rows"),
        expr("count_if(NOT is_null AND time IS NULL) AS unreadable_rows"),
        count("time").alias("readable_rows"),
        count_if(rules.age("time") < 0).alias("future_rows"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
    ]
    return stack(
        raw_tables[table]
        .select(isnull(column).alias("is_null"), CLEANERS[column](column).alias("time"))
        .agg(lit(f"{table}.{column}").alias("source_column"), *aggregations)
        for table, column in TIME_COLUMNS.items()
    )


def audit_ids(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Count missing, padded, orphaned and ambiguous ids in each id column of the raw tables.

    Each table is scanned once and aggregated to distinct ids before the join to the master tables.
    """
    unpivoted = []
    for table, columns in ID_COLUMNS.items():
        stack_args = ", ".join(
            f"'{table}.{column}', '{column}', {column}" for column in columns
        )
        unpivot_sql = (
            f"stack({len(columns)}, {stack_args}) AS (source_column, kind, raw)"
        )
        rows = append_null_row(
            raw_tables[table].selectExpr(*columns, "true AS is_stored")
        )
        unpivoted.append(rows.selectExpr(unpivot_sql, "is_stored"))
    id_counts = (
        stack(unpivoted)
        .withColumn("id", clean_id("raw"))
        .groupBy("source_column", "kind", "id")
        .agg(count("is_stored").alias("uses"), expr("count_if(id != raw) AS padded"))
    )
    master_ids = stack(
        raw_tables[table].select(
            lit(id_col).alias("kind"), clean_id(id_col).alias("id")
        )
        for id_col, table in ID_MASTERS.items()
    )
    master_counts = master_ids.groupBy("kind", "id").agg(
        count("*").alias("master_rows")
    )
    return (
        id_counts.join(master_counts, ["kind", "id"], "left")
        .withColumn("is_orphan", expr("id IS NOT NULL AND master_rows IS NULL"))
        .groupBy("source_column")
        .agg(
            expr("sum(uses) AS total_rows"),
            expr("sum(if(id IS NULL, uses, 0)) AS missing_rows"),
            expr("sum(padded) AS padded_rows"),
            expr("sum(if(is_orphan, uses, 0)) AS orphan_rows"),
            expr("count_if(is_orphan) AS orphan_ids"),
            expr("sum(if(master_rows > 1, uses, 0)) AS ambiguous_rows"),
        )
    )


def count_meeting_codes(meetings: DataFrame) -> DataFrame:
    """Count rows by status and origin, nulls included, and flag use by the doctor or rep rules."""
    return (
        meetings.groupBy("status", "origin")
        .agg(count("*").alias("row_count"))
        .withColumn("used_for_doctors", is_fixed())
        .withColumn(
            "used_for_reps", is_requested_by_rep() & (is_open() | is_answered())
        )
    )


def _load_raw_tables(
    spark: SparkSession, data_dir: str, table_names
) -> dict[str, DataFrame]:
    sources = [source for source in SOURCES if source.name in table_names]
    tables = run_concurrently(
        spark, [partial(load_raw, spark, data_dir, s) for s in sources]
    )
    return {source.name: table for source, table in zip(sources, tables)}


def time_text_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate the six timestamp columns that the rules depend on."""
    return audit_timestamps(_load_raw_tables(spark, data_dir, TIME_COLUMNS), rules)


def id_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of the ids in all exports against the master tables."""
    return audit_ids(
        _load_raw_tables(spark, data_dir, {*ID_COLUMNS, *ID_MASTERS.values()})
    )


def meeting_code_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the meeting codes, and show which of them the rules silently ignore."""
    return count_meeting_codes(load(spark, data_dir, MEETINGS))
