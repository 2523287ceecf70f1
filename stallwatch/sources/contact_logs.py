"""Validate manually maintained contact logs, which may be missing, empty or have other headers."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, isnull, when

from stallwatch import files
from stallwatch.rules import Rules
from stallwatch.sources.catalog import CONTACT_LOG
from stallwatch.sources.csv_files import EMPTY_FILE_REASON, CsvFile, CsvScan
from stallwatch.workspace import new_scratch_path, create_literal_df

log = logging.getLogger(__name__)


def check_contact_logs(
    spark: SparkSession, folder: str, rules: Rules, expected: Sequence[str] = ()
) -> DataFrame:
    """Report the status, suppressed rep count and null timestamp count of each contact log.

    Covers every file in `folder` and every name in `expected`. An unusable log suppresses no reps,
    and an unparseable timestamp could let a rep be contacted twice. Neither fails the daily job,
    so this check reports both.
    """
    paths = {
        name: _ensure_readable_path(spark, folder, name)
        for name in files.list_file_sizes(spark, folder)
    }
    scan = CsvScan(spark, list(paths.values()))
    statuses = {name: (None, "absent") for name in expected}
    statuses.update(
        (name, (f.name, _get_file_status(f)))
        for name, f in zip(paths, scan.files.values())
    )
    positions = {}
    for name, (source_file, status) in statuses.items():
        if status == "ok":
            positions[source_file] = CONTACT_LOG.positions(
                scan.files[source_file].header
            )
        else:
            log.warning("contact log %s/%s suppresses nobody: %s", folder, name, status)

    suppressed_rep_id = when(rules.is_recent_contact("sent_at"), col("rep_id"))
    counts_df = (
        CONTACT_LOG.clean(scan.table(list(CONTACT_LOG.headers), positions))
        .groupBy("source_file")
        .agg(
            count_distinct(suppressed_rep_id).alias("suppressed_reps"),
            count_if(isnull("sent_at")).alias("unreadable_times"),
        )
    )
    status_df = create_literal_df(
        spark,
        [(name, *file_info) for name, file_info in statuses.items()],
        "file_name string, source_file string, log_state string",
    )
    return (
        status_df.join(counts_df, "source_file", "left").drop("source_file").fillna(0)
    )


def _ensure_readable_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return a path Spark can read. Spark skips `_` and `.` files, so those are copied first."""
    if not name.startswith(("_", ".")):
        return f"{folder}/{name}"
    scratch_path = new_scratch_path(spark, "log")
    files.copy(spark, f"{folder}/{name}", scratch_path)
    return scratch_path


def _get_file_status(file: CsvFile) -> str:
    if not file.records and file.problem in (None, EMPTY_FILE_REASON):
        return "empty"
    return "missing_column" if CONTACT_LOG.missing_headers(file.header) else "ok"
