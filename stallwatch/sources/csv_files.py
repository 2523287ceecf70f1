"""Parallel, order-preserving reader for CSV files with headers and multiline quoted fields.

Spark's CSV source reads such files only in `multiLine` mode, with one task per file, and it maps
the columns of all files by position. This module reads them as text lines, in as many splits as
their size requires. A line continues the previous record if an odd number of quotes precedes it in
the file. This is computed as a running count, first within each task and then across the per-split
totals, which also yields the record numbers. Only the lines of multiline records are shuffled.
Records are then split into fields, which are mapped to columns using each file's own header. There
is no limit on header or field size.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    every,
    get,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from stallwatch import files
from stallwatch.operators.joins import stack
from stallwatch.operators.rows import with_running_count
from stallwatch.workspace import drop_materialized, materialize

# Field values parsed as null, in addition to the empty string.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

MAX_BROADCAST_SPLITS = 200_000

EMPTY_FILE_REASON = "it has no content"

# Mid-field quotes, like the inch mark in `5" disk`, do not open or close a quoted field.
_INNER_QUOTES_PATTERN = r'"(?<=[^,"]")"*+(?=[^,\r])'
_FIELD_PATTERN = r'((?:"[^"]*+")*+[^,]*+)'
_HEADER_FIELD_RE = re.compile(r'((?:"[^"]*(?:"|\Z))*)([^,\n]*?)(,|\r*\n|\r*\Z)')
_IS_EMPTY_LINE_SQL = r"text IN ('', '\r')"


@dataclass(frozen=True)
class CsvFile:
    """Metadata of a scanned file. `problem` is the reason it is unreadable, or None."""

    name: str
    header: tuple[str, ...] = ()
    records: int = 0
    problem: str | None = None


class CsvScan:
    """A single-pass scan of uniquely named CSV files. `files` holds their metadata in order."""

    def __init__(self, spark: SparkSession, paths: Sequence[str]):
        self._lines = materialize(_read_lines_with_quote_parity(spark, paths))
        self._splits = materialize(_compute_split_offsets(self._lines))
        self._totals = {
            row.source_file: row for row in _aggregate_by_file(self._splits).collect()
        }
        paths_by_name = {path.rpartition("/")[2]: path for path in paths}
        self.files = {
            name: _build_file_metadata(spark, name, path, self._totals.get(name))
            for name, path in paths_by_name.items()
        }
        split_count = sum(row.splits for row in self._totals.values())
        self._numbered_lines = _assign_record_numbers(
            self._lines, self._splits, split_count
        )

    def close(self) -> None:
        """Release the scan's scratch space. Call only after its records are stored elsewhere."""
        drop_materialized(self._lines, self._splits)

    def records(self, file_names: Sequence[str]) -> DataFrame:
        """Return `source_file`, `record_no` and `text` per record, skipping unreadable files."""
        readable_names = [name for name in file_names if not self.files[name].problem]
        totals = [self._totals[name] for name in readable_names]
        lines = self._numbered_lines.filter(
            col("file").isin([row.file for row in totals])
        )
        record_dfs = [lines.filter(f"NOT is_piece AND NOT {_IS_EMPTY_LINE_SQL}")]
        if any(row.toggles for row in totals):
            sorted_lines = sort_array(collect_list(struct("split", "line", "text")))
            multiline_groups = lines.filter("is_piece").groupBy(
                "source_file", "record_no"
            )
            record_dfs.append(
                multiline_groups.agg(
                    array_join(sorted_lines["text"], "\n").alias("text")
                )
            )
        text_expr = (
            r"if(endswith(text, '\r'), trim(TRAILING '\r' FROM text), text) AS text"
        )
        return stack(record_dfs).selectExpr("source_file", "record_no", text_expr)

    def table(
        self, columns: Sequence[str], positions: Mapping[str, Mapping[str, int]]
    ) -> DataFrame:
        """Parse records into `source_file`, `record_no` and the given string `columns`.

        `positions` maps each file name to its column indices. Columns missing from a file or a
        short record are null, and extra fields are dropped.
        """
        key_cols = ["source_file", "record_no"]
        temp_cols = [f"cell_{i}" for i in range(len(columns))]
        return (
            self.records(list(positions))
            .withColumn("fields", split_fields("text"))
            .select(
                *key_cols,
                *(
                    _select_field(name, positions).alias(c)
                    for name, c in zip(columns, temp_cols)
                ),
            )
            .select(*key_cols, *map(field_value, temp_cols))
            .toDF(*key_cols, *columns)
        )


def split_fields(column: str) -> Column:
    """Split the CSV records in `column` on unquoted commas, keeping the quotes on each field.

    `from_csv` is slower, cannot tell a short record from empty fields, and drops NUL characters.
    """
    quoted_split_sql = f"regexp_extract_all({column} || ',', r'{_FIELD_PATTERN},', 1)"
    return F.expr(
        f"""if(contains({column}, '"'), {quoted_split_sql}, split({column}, ','))"""
    )


def _select_field(column: str, positions: Mapping[str, Mapping[str, int]]) -> Column:
    """Select the element of `fields` that holds `column`, based on each row's source file."""
    files_by_position = defaultdict(list)
    for file_name, file_positions in positions.items():
        if column in file_positions:
            files_by_position[file_positions[column]].append(file_name)
    field = lit(None).cast("string")
    for index, file_names in files_by_position.items():
        if len(file_names) == len(positions):
            return get("fields", index)
        field = when(
            col("source_file").isin(file_names), get("fields", index)
        ).otherwise(field)
    return field


def field_value(field: str) -> Column:
    """Unquote the column named `field`, converting empty values and null tokens to null."""
    null_values = tuple(
        f"{quote}{token}{quote}" for token in ("", *NULL_TOKENS) for quote in ("", '"')
    )
    unquoted_sql = f"substr({field}, 2, length({field}) - 2)"
    return F.expr(f"""CASE WHEN {field} IN {null_values} THEN NULL
            WHEN {field} LIKE '"%"' THEN replace({unquoted_sql}, '""', '"')
            ELSE {field} END""")


def read_header(spark: SparkSession, path: str, limit: int = 1 << 12) -> list[str]:
    """Return the fields of a file's first record, retrying with a larger `limit` if truncated."""
    prefix = files.read_bytes(spark, path, limit)
    header = []
    for field_match in _HEADER_FIELD_RE.finditer(prefix.decode("utf-8-sig", "replace")):
        quoted_part, unquoted_part, delimiter = field_match.groups()
        header.append(quoted_part[1:-1].replace('""', '"') + unquoted_part)
        if delimiter != ",":
            break
    is_complete = delimiter.endswith("\n") or len(prefix) < limit
    return header if is_complete else read_header(spark, path, 4 * limit)


def _read_lines_with_quote_parity(
    spark: SparkSession, paths: Sequence[str]
) -> DataFrame:
    """Read all lines, flagging those preceded by an odd number of quotes within their task.

    Which parity means "inside quotes" is not known at this stage, so record starts are counted for
    both.
    """

    def has_odd_quotes(expr: str) -> str:
        return (
            f"""(octet_length({expr}) - octet_length(replace({expr}, '"'))) % 2 = 1"""
        )

    without_inner_quotes = f"regexp_replace(value, r'{_INNER_QUOTES_PATTERN}', '')"
    lines = spark.read.text([files.escape_glob(path) for path in paths], lineSep="\n")
    lines = lines.selectExpr(
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value AS text",
        f"if({has_odd_quotes('value')}, {has_odd_quotes(without_inner_quotes)}, false) AS toggles",
    )
    lines = with_running_count(lines, "toggles", "toggled").selectExpr(
        "*",
        "(toggled % 2 = 1) != toggles AS is_odd",
        f"{_IS_EMPTY_LINE_SQL} AS is_empty",
    )
    lines = with_running_count(lines, "is_empty", "empty_lines")
    return with_running_count(
        lines, "is_odd AND NOT is_empty", "odd_starts"
    ).selectExpr(
        "* EXCEPT (toggled, empty_lines)",
        "line - empty_lines - odd_starts AS even_starts",
        "is_valid_utf8(text) AS is_utf8",
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Return one row per split. `is_flipped` is true if its odd-parity lines start outside quotes,
    and `shift` is the offset from task-local counts to record numbers. The header is record 0.
    """
    splits = lines.groupBy("file", "split").agg(
        count_if("toggles").alias("toggles"),
        every("is_utf8").alias("is_utf8"),
        min_by("is_odd", "line").alias("starts_odd"),
        F.expr("split = 0 AND min_by(is_empty, line) AS has_empty_header"),
        F.expr("min(odd_starts - int(is_odd AND NOT is_empty)) AS odd_before"),
        F.expr("min(even_starts - int(NOT is_odd AND NOT is_empty)) AS even_before"),
        F.max("odd_starts").alias("odd_after"),
        F.max("even_starts").alias("even_after"),
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        splits.withColumn(
            "starts_quoted",
            zeroifnull(F.sum("toggles").over(preceding_window)) % 2 == 1,
        )
        .selectExpr("*", "starts_quoted != starts_odd AS is_flipped")
        .selectExpr(
            "*",
            "if(is_flipped, odd_before, even_before) - int(has_empty_header) AS base",
        )
        .selectExpr("*", "if(is_flipped, odd_after, even_after) - base AS records")
        .withColumn(
            "shift",
            zeroifnull(F.sum("records").over(preceding_window)) - col("base") - 1,
        )
        .selectExpr("*", "url_decode(replace(file, '+', '%2B')) AS source_file")
    )


def _assign_record_numbers(
    lines: DataFrame, splits: DataFrame, split_count: int
) -> DataFrame:
    """Add `record_no` and `is_piece` (part of a multiline record), and drop the header lines."""
    splits = splits.select("file", "split", "source_file", "is_flipped", "shift")
    if split_count <= MAX_BROADCAST_SPLITS:
        splits = broadcast(splits)
    numbered_lines = lines.join(splits, ["file", "split"]).selectExpr(
        "*",
        "shift + if(is_flipped, odd_starts, even_starts) AS record_no",
        "toggles OR is_odd != is_flipped AS is_piece",
    )
    return numbered_lines.filter("record_no > 0")


def _aggregate_by_file(splits: DataFrame) -> DataFrame:
    return splits.groupBy("file", "source_file").agg(
        count("*").alias("splits"),
        F.expr("sum(records) - 1 AS records"),
        F.sum("toggles").alias("toggles"),
        every("is_utf8").alias("is_utf8"),
    )


def _build_file_metadata(
    spark: SparkSession, name: str, path: str, totals: Row | None
) -> CsvFile:
    if totals is None:
        return CsvFile(name, problem=EMPTY_FILE_REASON)
    if not totals.is_utf8:
        return CsvFile(name, problem="it is not UTF-8")
    if totals.toggles % 2:
        return CsvFile(name, problem="a quote in it is not closed")
    return CsvFile(name, tuple(read_header(spark, path)), totals.records)
