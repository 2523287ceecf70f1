"""Tests for the command-line interface, using the synthetic scenario dataset."""

import pytest

from stallwatch import cli
from stallwatch.plans.outputs import Outputs
from stallwatch.sinks.tables import KeyedTable, Table
from tests.scenario import TABLES, write_landing_files
from tests.support import bag, write_table, write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_cli(*args: str) -> int:
        return cli.main(
            [*args, "--run-date", "2024-03-31", "--output", f"{tmp_path}/out"]
        )

    return run_cli


def test_daily_job_applies_threshold_header_and_database_options(spark, run, tmp_path):
    tables_dir = write_tables(tmp_path / "tables", TABLES)
    options = ["--sheet-headers", "--max-suggestions", "1", "--database", "default"]
    assert run("daily", "--tables", tables_dir, *options) == 0
    outputs = Outputs(spark, f"{tmp_path}/out")
    report_df = outputs.priority_list.read().select(
        "officeuserid", "suggest_hospital_officeid"
    )
    assert bag(report_df) == bag([("M1", "H3"), ("M2", ""), ("M3", "H3"), ("M4", "")])
    assert outputs.rep_master.read().columns[0] == "officeUserId"
    assert bag(spark.table("default.rep_master")) == bag(outputs.rep_master.read())


def test_single_job_writes_result_table(spark, run, tmp_path):
    tables_dir = write_tables(tmp_path / "tables", TABLES)
    assert (
        run("job", "recent_contacts", "--tables", tables_dir, "--contact-days", "31")
        == 0
    )
    result_table = Table(spark, f"{tmp_path}/out/results/recent_contacts")
    assert bag(result_table.read()) == bag([("M4",), ("M5",)])


def test_stream_job_processes_available_files(spark, run, tmp_path):
    for table_name in ("doctors", "doctor_chats"):
        write_table(
            tmp_path / "inbox" / f"{table_name}.parquet" / "first.parquet",
            table_name,
            TABLES[table_name],
        )
    assert run("stream", "hospital_weekly_chats", "--inbox", f"{tmp_path}/inbox") == 0
    table_path = f"{tmp_path}/out/streams/hospital_weekly_chats"
    assert (
        KeyedTable(spark, table_path, ["hospital_id", "week_start"]).read().count() == 6
    )


def test_check_drop_exits_nonzero_for_malformed_files(spark, tmp_path, capsys):
    landing_dir = write_landing_files(tmp_path)
    assert cli.main(["check-drop", landing_dir]) == 0
    (tmp_path / "log" / "Log.csv").write_text("officeUserId,note\nM1\n")
    assert cli.main(["check-drop", landing_dir]) == 1
    assert (
        "log/Log.csv: 1 short and 0 long of 1 records, lacks 送信日時"
        in capsys.readouterr().out
    )


def test_run_date_is_required(capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily", "--tables", "in", "--output", "out"])
    assert "--run-date" in capsys.readouterr().err
