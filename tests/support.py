"""Helpers for building small inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stallwatch.plain_sql import build_standalone_sql
from stallwatch.sources.catalog import COUNT_COLUMNS, SOURCES
from stallwatch.workspace import create_literal_df

EXTRA_COLUMNS = {
    "reps": ["source_file"],
    "assignments": ["source_file"],
    "doctors": ["specialty", "old_message_date", "old_meeting_date"],
    "contact_log": ["hospital_id", "sent_label", "offered_ids"],
}
TABLE_COLUMNS = {
    **{
        source.name: source.columns + EXTRA_COLUMNS.get(source.name, [])
        for source in SOURCES
    },
    "doctor_report": [
        "row_seq",
        "doctor_id",
        "doctor_name",
        "account_owner",
        "note",
        "meeting_request_date",
    ],
    "contact_trial": ["row_seq", "rep_id", "hospital_id", "drawn_at", "held_out"],
    "meeting_changes": [
        "row_seq",
        "doctor_id",
        "rep_id",
        "requested_at",
        "status",
        "changed_at",
    ],
}
COLUMN_TYPES = {**dict.fromkeys(COUNT_COLUMNS, pa.int64()), "held_out": pa.bool_()}


def write_table(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to one Parquet file with the table's schema; missing columns are null."""
    fields = [
        (column, COLUMN_TYPES.get(column, pa.string()))
        for column in TABLE_COLUMNS[table_name]
    ]
    numbered_rows = [{"row_seq": index, **row} for index, row in enumerate(rows)]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(numbered_rows, pa.schema(fields)), path)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every input table to a data directory; omitted tables are written empty."""
    for table_name in TABLE_COLUMNS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame, since Spark skips shuffles for a single partition."""
    return create_literal_df(spark, rows, schema).repartition(3)


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, with floats rounded to ten significant digits."""

    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return tuple(value) if isinstance(value, list) else value

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize_value, row)) for row in rows)


def run_sql(query_name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a reference SQL query in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in TABLE_COLUMNS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(build_standalone_sql(query_name))
        return result.columns, result.fetchall()


def run_sql_as_dicts(query_name: str, data_dir: str) -> list[dict]:
    """Run a reference SQL query and return its rows as dicts keyed by column name."""
    columns, rows = run_sql(query_name, data_dir)
    return [dict(zip(columns, row)) for row in rows]


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the reference SQL query."""
    columns, rows = run_sql(query_name, data_dir)
    assert df.columns == columns
    assert bag(df) == bag(rows)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan from adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
