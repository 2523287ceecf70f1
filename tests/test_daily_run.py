"""End-to-end tests for the daily job, using a scenario with hand-computed expected results."""

import logging
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import raise_error

from stallwatch.plans import doctors as doctor_plans
from stallwatch.plans.daily_run import (
    DailyRun,
    daily_followup_run,
    run_from_landing_zone,
)
from stallwatch.plans.doctors import (
    enrich_doctors,
    select_fixed_meetings,
    get_latest_activity,
    meeting_date_writeback,
    write_back_meeting_dates,
)
from stallwatch.plans.opportunities import suggested_hospitals
from stallwatch.plans.outputs import SHEET_HEADERS, Outputs
from stallwatch.plans.priority import priority_list
from stallwatch.plans.publication import report_publication
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sinks.tables import Table
from stallwatch.sources.catalog import MissingColumnError
from stallwatch.sources.tables import load_inputs
from tests.scenario import PRIORITY_REPORT, ROW_COUNTS, TABLES, write_landing_files
from tests.support import (
    assert_matches_sql,
    bag,
    create_df,
    run_sql,
    write_table,
    write_tables,
)


@pytest.fixture
def scenario_dir(tmp_path) -> str:
    return write_tables(tmp_path / "tables", TABLES)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "out [1]")


def stored(outputs: Outputs) -> dict:
    return {stage: bag(output.read()) for stage, output in outputs.by_stage().items()}


def write_tables_except(data_dir, excluded_table: str) -> str:
    for name, rows in TABLES.items():
        if name != excluded_table:
            write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def test_run_publishes_and_logs_every_output(spark, scenario_dir, output_dir, caplog):
    with caplog.at_level(logging.INFO, "stallwatch"):
        assert bag(daily_followup_run(spark, scenario_dir, output_dir)) == bag(
            PRIORITY_REPORT
        )
    outputs = Outputs(spark, output_dir)
    assert {
        stage: rows.total() for stage, rows in stored(outputs).items()
    } == ROW_COUNTS
    assert {f"{stage}: {count} rows" for stage, count in ROW_COUNTS.items()} <= set(
        caplog.messages
    )
    assert "new_buyer_cohort 6" in caplog.text and "stalled_reps 5" in caplog.text
    assert "suppressed_rows 1" in caplog.text
    assert "Pattern Sα-2, 面会: 1 rows" in caplog.messages
    report_df = outputs.doctor_report.read().select(
        "doctor_id", "note", "meeting_request_date"
    )
    assert sorted(report_df.collect()) == [
        ("D1", None, ""),
        ("D2 ", "padded", "2024-03-22 00:00:00"),
        ("D9", "unknown", "2022-01-01"),
    ]


def test_rerun_after_failure_matches_clean_run(
    spark, scenario_dir, output_dir, tmp_path
):
    daily_followup_run(spark, scenario_dir, output_dir, Rules(date(2024, 3, 28)))
    outputs = Outputs(spark, output_dir)
    inputs = load_inputs(spark, scenario_dir)
    previous_rows = bag(outputs.priority_list.read())

    failing_df = inputs.rep_chats.withColumn(
        "unread", raise_error("disk lost").cast("bigint")
    )
    with pytest.raises(PySparkException, match="disk lost"):
        DailyRun(replace(inputs, rep_chats=failing_df), outputs, DEFAULT_RULES).run()
    assert bag(outputs.priority_list.read()) == previous_rows != bag(PRIORITY_REPORT)

    daily_followup_run(spark, scenario_dir, output_dir)
    daily_followup_run(spark, scenario_dir, str(tmp_path / "clean"))
    assert stored(outputs) == stored(Outputs(spark, str(tmp_path / "clean")))


def test_only_one_step_joins_assignments_to_doctors(spark, scenario_dir, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    inputs_per_write = []

    def spy_parquet(writer, *args, **kwargs):
        inputs_per_write.append({Path(path).stem for path in writer._df.inputFiles()})
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    assert bag(daily_followup_run(spark, scenario_dir)) == bag(PRIORITY_REPORT)
    assert sum({"assignments", "doctors"} <= tables for tables in inputs_per_write) == 1


def test_other_hospitals_match_sql_with_duplicates_and_null_join_keys(
    spark, tmp_path, output_dir
):
    tables = dict(TABLES)
    for name in ("assignments", "hospitals", "doctors"):
        rows = [{**row, "hospital_id": None} for row in TABLES[name]] + TABLES[name] * 2
        tables[name] = [{**row, "row_seq": i} for i, row in enumerate(rows)]
    tables["assignments"].append({"rep_id": None, "hospital_id": "H3"})
    data_dir = write_tables(tmp_path / "tables", tables)
    report_df = daily_followup_run(spark, data_dir, output_dir)
    assert_matches_sql(report_df, "daily_followup_run", data_dir)
    columns, rows = run_sql("doctors_at_other", data_dir)
    published_df = Outputs(spark, output_dir).doctors_at_other.read()
    assert rows and published_df.columns == columns
    assert bag(published_df) == bag(
        ["" if c is None else str(c) for c in row] for row in rows
    )


def test_run_from_csv_files_produces_same_report(spark, tmp_path, output_dir):
    report_df = run_from_landing_zone(
        spark, write_landing_files(tmp_path / "drop {a}"), output_dir
    )
    assert bag(report_df) == bag(PRIORITY_REPORT)
    doctors_df = Outputs(spark, output_dir).doctors_at_purchased.read()
    assert doctors_df.first().asDict() == {
        "row_seq": "1",
        "doctor_id": "D1",
        "doctor_name": "Doc 1",
        "hospital_id": "H1",
        "hospital_name": "Alder",
        "last_access_at": "2024-03-24 00:00:00",
        "memo.v2": "two\nlines",
        "last_message_at": "2023-10-01 00:00:00",
        "last_meeting_at": "",
    }


def test_missing_contact_log_suppresses_no_reps(spark, tmp_path):
    priority_df = priority_list(spark, write_tables_except(tmp_path, "contact_log"))
    assert sorted(row.rep_id for row in priority_df.collect()) == [
        "M1",
        "M2",
        "M3",
        "M4",
        "M5",
    ]


def test_missing_table_fails_run_before_any_write(spark, tmp_path, output_dir):
    with pytest.raises(FileNotFoundError, match="hospitals"):
        daily_followup_run(
            spark, write_tables_except(tmp_path, "hospitals"), output_dir
        )
    assert not any(
        output.exists() for output in Outputs(spark, output_dir).by_stage().values()
    )


def test_error_names_missing_column(spark, scenario_dir):
    path = f"{scenario_dir}/purchases.parquet"
    pq.write_table(pq.read_table(path).drop_columns("cancel_done"), path)
    with pytest.raises(MissingColumnError, match="purchases .* lacks cancel_done"):
        daily_followup_run(spark, scenario_dir)


def test_rejects_blank_output_dir(spark, scenario_dir):
    with pytest.raises(ValueError, match="output folder"):
        daily_followup_run(spark, scenario_dir, "")


def test_suggestions_update_only_suggestion_columns(spark, scenario_dir, output_dir):
    report = Outputs(spark, output_dir).priority_list
    rows = [("M3", "outdated", "call first"), ("M99", "outdated", "NA")]
    report.replace(
        create_df(spark, rows, "rep_id string, pattern string, remark string")
    )
    suggested_hospitals(spark, scenario_dir, output_dir)
    columns = report.read().columns
    assert columns == [
        "rep_id",
        "pattern",
        "remark",
        "suggested_names",
        "suggested_ids",
    ]
    assert bag(report.read()) == bag(
        [
            ("M3", "Pattern Sα-2", "call first", "Cedar", "H3"),
            ("M99", "outdated", "NA", "", ""),
        ]
    )


def test_empty_report_has_all_columns(spark, empty_dir, output_dir):
    suggested_hospitals(spark, empty_dir, output_dir)
    assert len(Outputs(spark, output_dir).priority_list.read().columns) == 14


def test_write_back_requires_target_table_and_adds_missing_column(
    spark, scenario_dir, output_dir
):
    inputs = load_inputs(spark, scenario_dir)
    report = Table(spark, output_dir)
    with pytest.raises(FileNotFoundError):
        write_back_meeting_dates(
            report, inputs.doctors, select_fixed_meetings(inputs.meetings)
        )
    report.replace(create_df(spark, [("D3",), ("D3",), (None,)], "doctor_id string"))
    for _ in range(2):
        write_back_meeting_dates(
            report, inputs.doctors, select_fixed_meetings(inputs.meetings)
        )
        assert bag(report.read()) == bag(
            [("D3", "2024-03-10 00:00:00")] * 2 + [(None, None)]
        )


def test_write_back_picks_up_manual_edits_to_doctor_report(
    spark, scenario_dir, output_dir
):
    meeting_date_writeback(spark, scenario_dir, output_dir)
    edited_rows = [{"doctor_id": "D3", "note": "new row"}]
    write_table(
        Path(scenario_dir, "doctor_report.parquet"), "doctor_report", edited_rows
    )
    report_df = meeting_date_writeback(spark, scenario_dir, output_dir)
    assert report_df.collect() == [
        (0, "D3", None, None, "new row", "2024-03-10 00:00:00")
    ]


def test_enrich_doctors_is_idempotent(spark, scenario_dir):
    inputs = load_inputs(spark, scenario_dir)
    activity_df = get_latest_activity(inputs.doctor_chats, inputs.meetings)
    enriched_df = enrich_doctors(inputs.doctors, activity_df)
    reenriched_df = enrich_doctors(enriched_df, activity_df)
    assert (reenriched_df.columns, bag(reenriched_df)) == (
        enriched_df.columns,
        bag(enriched_df),
    )
    assert enriched_df.filter("doctor_id = 'D1'").first().last_message_at == datetime(
        2023, 10, 1
    )


@pytest.mark.parametrize("job", [daily_followup_run, meeting_date_writeback])
def test_failed_run_preserves_published_dates(
    spark, scenario_dir, output_dir, monkeypatch, job
):
    published_rows = bag(meeting_date_writeback(spark, scenario_dir, output_dir))

    def failing_update(*_):
        raise OSError("disk lost")

    monkeypatch.setattr(doctor_plans, "update_columns", failing_update)
    with pytest.raises(OSError, match="disk lost"):
        job(spark, scenario_dir, output_dir)
    assert bag(Outputs(spark, output_dir).doctor_report.read()) == published_rows


def test_suggestions_are_written_back_using_sheet_headers(
    spark, scenario_dir, output_dir
):
    headers = daily_followup_run(
        spark, scenario_dir, output_dir, headers=SHEET_HEADERS
    ).columns
    suggested_hospitals(
        spark, scenario_dir, output_dir, replace(DEFAULT_RULES, max_suggestions=1)
    )
    report_df = Outputs(spark, output_dir).priority_list.read()
    assert report_df.columns == headers
    assert (
        report_df.filter("officeuserid = 'M1'").first().suggest_hospital_officeid
        == "H3"
    )


def test_publication_reflects_only_latest_run(spark, scenario_dir, output_dir):
    report_publication(spark, scenario_dir, output_dir, Rules(date(2024, 3, 28)))
    rows = report_publication(spark, scenario_dir, output_dir).collect()
    column_stats = {row[:2]: row[2:] for row in rows}
    assert len(column_stats) == 37
    assert all(
        count == ROW_COUNTS[name] for (name, _), (_, count, _) in column_stats.items()
    )
    assert column_stats["priority_list", 5] == ("Request meeting time", 4, 2)
    assert column_stats["priority_list", 14] == ("suggest_hospital_officeid", 4, 2)
    assert column_stats["active_doctors", 1] == ("officeUserId", 3, 3)
    assert column_stats["doctors_at_other", 7] == ("officeName", 9, 7)
