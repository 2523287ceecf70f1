"""The command line: the daily job, a check of a drop, single batch jobs and streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import MISSING, fields
from datetime import date

from pyspark.sql import SparkSession

from stallwatch.jobs import BATCH_JOBS
from stallwatch.plans.daily_run import daily_followup_run, run_from_landing_zone
from stallwatch.plans.outputs import SHEET_HEADERS, Outputs
from stallwatch.rules import Rules
from stallwatch.session import STREAM_SETTINGS, build_session
from stallwatch.sinks.tables import Table
from stallwatch.sources.catalog import SOURCES
from stallwatch.sources.drop import LandingZone
from stallwatch.streaming.inbox import STREAM_JOBS, Inbox
from stallwatch.workspace import resolve_output_location, cleanup_scratch

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stallwatch").setLevel(logging.INFO)
    spark = build_session(STREAM_SETTINGS)
    try:
        return arguments.command(spark, arguments)
    finally:
        cleanup_scratch(spark)


def _run_daily(spark: SparkSession, arguments: argparse.Namespace) -> int:
    headers = SHEET_HEADERS if arguments.sheet_headers else None
    run_args = arguments.output, _build_rules(arguments), headers
    if arguments.drop:
        run_from_landing_zone(spark, arguments.drop, *run_args, arguments.doctor_sheet)
    elif arguments.doctor_sheet:
        raise SystemExit("--doctor-sheet needs --drop")
    else:
        daily_followup_run(spark, arguments.tables, *run_args)
    if arguments.database:
        Outputs(spark, arguments.output).register_masters(arguments.database)
    return 0


def _run_check_drop(spark: SparkSession, arguments: argparse.Namespace) -> int:
    landing_zone = LandingZone(spark, arguments.drop)
    delivered = {file.source.name for file in landing_zone.files}
    issues = [
        f"{s.folder}/{s.file_name}: absent" for s in SOURCES if s.name not in delivered
    ]
    is_invalid = "NOT readable OR short_rows + long_rows + size(missing_headers) > 0"
    for file in sorted(landing_zone.load_report().filter(is_invalid).collect()):
        details = f"{file.short_rows} short and {file.long_rows} long of {file.row_count} records"
        if file.missing_headers:
            details += f", lacks {', '.join(file.missing_headers)}"
        message = details if file.readable else "unreadable"
        issues.append(f"{file.folder}/{file.file_name}: {message}")
    print("\n".join(issues) or "the drop is complete")
    return 1 if issues else 0


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    job = BATCH_JOBS[arguments.name]
    options = {"output_dir": arguments.output, "rules": _build_rules(arguments)}
    job_params = inspect.signature(job).parameters
    result = job(
        spark, arguments.tables, **{k: v for k, v in options.items() if k in job_params}
    )
    table = Table(
        spark,
        resolve_output_location(spark, arguments.output, f"results/{arguments.name}"),
    )
    log.info(
        "%s: %d rows stored in %s",
        arguments.name,
        table.replace(result),
        table.location,
    )
    return 0


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> int:
    inbox = Inbox(spark, arguments.inbox, _build_rules(arguments))
    location = resolve_output_location(
        spark, arguments.output, f"streams/{arguments.name}"
    )
    STREAM_JOBS[arguments.name](inbox, location).catch_up()
    return 0


def _build_rules(arguments: argparse.Namespace) -> Rules:
    return Rules(
        **{field.name: getattr(arguments, field.name) for field in fields(Rules)}
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--output", required=True, help="folder to publish into")
    common.add_argument(
        "--run-date", required=True, type=date.fromisoformat, help="YYYY-MM-DD"
    )
    for field in fields(Rules):
        if field.default is not MISSING:
            flag = f"--{field.name.replace('_', '-')}"
            default = field.default
            common.add_argument(
                flag, type=type(default), default=default, help="(%(default)s)"
            )

    parser = argparse.ArgumentParser(prog="stallwatch", description=__doc__)
    commands = parser.add_subparsers(required=True)

    daily = commands.add_parser(
        "daily", parents=[common], help="run the whole daily job"
    )
    input_group = daily.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--tables", help="folder of Parquet tables")
    input_group.add_argument("--drop", help="folder of CSV exports")
    daily.add_argument(
        "--sheet-headers", action="store_true", help="use the sheets' headers"
    )
    daily.add_argument(
        "--doctor-sheet", help="CSV file that gets the drop's meeting dates"
    )
    daily.add_argument(
        "--database", help="catalog database that gets views of the masters"
    )
    daily.set_defaults(command=_run_daily)

    check = commands.add_parser(
        "check-drop", help="list a drop's flaws; exits with 1 if any"
    )
    check.add_argument("drop", help="folder of CSV exports")
    check.set_defaults(command=_run_check_drop)

    job = commands.add_parser(
        "job", parents=[common], help="run one job and store its result"
    )
    job.add_argument(
        "name", choices=BATCH_JOBS, metavar="NAME", help="one of: %(choices)s"
    )
    job.add_argument("--tables", required=True, help="folder of Parquet tables")
    job.set_defaults(command=_run_job)

    stream = commands.add_parser(
        "stream", parents=[common], help="process newly landed files"
    )
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder in whose subfolders files land"
    )
    stream.set_defaults(command=_run_stream)
    return parser
