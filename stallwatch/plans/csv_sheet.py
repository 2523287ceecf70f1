"""Meeting date write-back for teams that keep their doctor sheet in a single CSV file."""

import codecs
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    concat,
    get,
    length,
    lit,
    replace,
    size,
    substring,
    transform,
    when,
)

from stallwatch import files
from stallwatch.functions.codes import is_fixed
from stallwatch.functions.text import as_text, clean_id
from stallwatch.operators.joins import lookup
from stallwatch.sinks.text_files import write_text_files
from stallwatch.sources.catalog import DOCTORS, MEETINGS, MissingColumnError
from stallwatch.sources.csv_files import (
    EMPTY_FILE_REASON,
    CsvFile,
    CsvScan,
    field_value,
    split_fields,
)
from stallwatch.workspace import create_literal_df

log = logging.getLogger(__name__)

DOCTOR_HEADER = DOCTORS.headers["doctor_id"]
DATE_HEADER = "面会リクエスト日"


def refresh_doctor_sheet(spark: SparkSession, sheet: str, meeting_export: str) -> int:
    """Set each record's meeting date to its doctor's latest fixed request; return the record count.

    The date column is appended if missing, and short records are padded. All other cells and the
    row and column order are preserved. The new file is staged in a hidden folder next to the sheet
    and then swapped in, so a failure leaves the sheet unchanged. The old file is kept in that
    folder as a backup.
    """
    required_columns = [
        MEETINGS.headers[name] for name in ("doctor_id", "status", "requested_at")
    ]
    sheet_scan, sheet_file = _scan_sheet(spark, sheet, [DOCTOR_HEADER])
    export_scan, export_file = _scan_sheet(spark, meeting_export, required_columns)
    positions = {export_file.name: MEETINGS.positions(export_file.header)}
    fixed_meetings = MEETINGS.clean(
        export_scan.table(list(MEETINGS.headers), positions)
    ).filter(is_fixed())
    latest_dates = fixed_meetings.groupBy("doctor_id").agg(
        F.max("requested_at").alias("latest")
    )

    header = [
        *sheet_file.header,
        *([] if DATE_HEADER in sheet_file.header else [DATE_HEADER]),
    ]
    records = (
        sheet_scan.records([sheet_file.name])
        .withColumn("fields", _pad_fields(split_fields("text"), len(header)))
        .withColumn("doctor_id", get("fields", header.index(DOCTOR_HEADER)))
        .withColumn("doctor_id", field_value("doctor_id"))
        .select("record_no", "fields", clean_id("doctor_id").alias("doctor_id"))
    )
    date_index = header.index(DATE_HEADER)
    cells = transform(
        "fields",
        lambda field, i: when(i == date_index, as_text("latest")).otherwise(field),
    )
    records_with_dates = lookup(records, latest_dates, "doctor_id", "left")
    lines = records_with_dates.select("record_no", array_join(cells, ","))
    bom = "\ufeff" if files.read_bytes(spark, sheet, 3) == codecs.BOM_UTF8 else ""
    header_rows = [(0, bom + ",".join(map(_quote_csv_field, header)))]
    lines = create_literal_df(spark, header_rows, "line_no bigint, value string").union(
        lines
    )

    staging_dir = (
        f"{sheet.removesuffix(sheet_file.name)}_refresh-{uuid.uuid4().hex[:12]}"
    )
    write_text_files(
        lines.withColumn("file_id", lit(0)), {0: f"{staging_dir}/new"}, staging_dir
    )
    files.replace_with_backup(
        spark, f"{staging_dir}/new", sheet, f"{staging_dir}/replaced.csv"
    )
    sheet_scan.close()
    export_scan.close()
    log.info("%s: %s written in %d rows", sheet, DATE_HEADER, sheet_file.records)
    return sheet_file.records


def read_sheet(spark: SparkSession, sheet: str) -> DataFrame:
    """Return each record's `cells`, unquoted but otherwise raw. The header is `record_no` 0."""
    scan, file = _scan_sheet(spark, sheet, [])

    def unquote(field: Column) -> Column:
        inner = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), inner).otherwise(field)

    header = create_literal_df(
        spark, [(0, file.header)], "record_no bigint, cells array<string>"
    )
    cells = transform(split_fields("text"), unquote)
    return header.union(scan.records([file.name]).select("record_no", cells))


def _scan_sheet(
    spark: SparkSession, location: str, needed: list[str]
) -> tuple[CsvScan, CsvFile]:
    if not files.exists(spark, location):
        raise FileNotFoundError(f"{location} does not exist")
    scan = CsvScan(spark, [location])
    (file,) = scan.files.values()
    if file.problem not in (None, EMPTY_FILE_REASON):
        raise OSError(f"{location} cannot be read: {file.problem}")
    if missing := [name for name in needed if name not in file.header]:
        raise MissingColumnError(location, missing)
    return scan, file


def _pad_fields(fields: Column, width: int) -> Column:
    return concat(fields, array_repeat(lit(""), width - size(fields)))


def _quote_csv_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
