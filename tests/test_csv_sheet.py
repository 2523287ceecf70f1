"""Tests for writing meeting dates back to a CSV sheet. All input files are synthetic."""

import logging

import pytest

from stallwatch.plans import csv_sheet
from stallwatch.plans.csv_sheet import (
    DATE_HEADER,
    DOCTOR_HEADER,
    read_sheet,
    refresh_doctor_sheet,
)
from stallwatch.plans.daily_run import run_from_landing_zone
from stallwatch.sources.catalog import MissingColumnError
from tests.scenario import write_landing_files

MEETINGS_CSV = """Dr Office User ID,面会ステータス,リクエスト日時 Date
D1, FIXED,2024/3/9
 D1,FIXED,2024-03-10 8:00
D1,NEW,2024-03-30
D2,fixed,2024-03-30
NA,FIXED,2024-03-30
"""


@pytest.fixture
def paths(tmp_path):
    (tmp_path / "meetings.csv").write_text(MEETINGS_CSV)
    return tmp_path / "our sheet.csv", tmp_path / "meetings.csv"


def test_refresh_updates_only_date_cells_and_is_idempotent(spark, paths, caplog):
    def build_sheet_bytes(
        first_date: str, second_date: str, third_row_suffix: str, padding: str
    ) -> bytes:
        header = f'\ufeff{DOCTOR_HEADER},{DATE_HEADER},"a,b",,{DATE_HEADER}\n'
        records = f'" D1",{first_date},"x\n""y""", NA ,old,more\nD2,{second_date},NA,,\nNA{third_row_suffix}{padding}\n'
        return (header + records).encode()

    sheet_path, _ = paths
    sheet_path.write_bytes(build_sheet_bytes("old", "old", ",old", ""))
    for _ in range(2):
        with caplog.at_level(logging.INFO, "stallwatch"):
            assert refresh_doctor_sheet(spark, *map(str, paths)) == 3
        assert sheet_path.read_bytes() == build_sheet_bytes(
            "2024-03-10 08:00:00", "", ",", ",,,"
        )
    assert f"{DATE_HEADER} written in 3 rows" in caplog.text
    cells_by_row = dict(read_sheet(spark, str(sheet_path)).collect())
    assert cells_by_row[0] == [DOCTOR_HEADER, DATE_HEADER, "a,b", "", DATE_HEADER]
    assert cells_by_row[1] == [
        " D1",
        "2024-03-10 08:00:00",
        'x\n"y"',
        " NA ",
        "old",
        "more",
    ]


def test_reports_missing_file_or_column_and_leaves_sheet_unchanged_on_failure(
    spark, paths, monkeypatch
):
    sheet_path, _ = paths
    with pytest.raises(FileNotFoundError, match="our sheet.csv"):
        refresh_doctor_sheet(spark, *map(str, paths))
    sheet_path.write_text("id\nD1\n")
    with pytest.raises(MissingColumnError, match=DOCTOR_HEADER):
        refresh_doctor_sheet(spark, *map(str, paths))

    sheet_path.write_text(f"{DOCTOR_HEADER}\nD1\n")
    monkeypatch.setattr(csv_sheet, "write_text_files", lambda *_: None)
    with pytest.raises(Exception, match="new"):
        refresh_doctor_sheet(spark, *map(str, paths))
    assert sheet_path.read_text() == f"{DOCTOR_HEADER}\nD1\n"


def test_daily_job_appends_date_column_and_refresh_picks_up_later_edits(
    spark, paths, tmp_path
):
    sheet_path, _ = paths
    sheet_path.write_text(f"{DOCTOR_HEADER}\nD2\n")
    run_from_landing_zone(
        spark, write_landing_files(tmp_path / "drop"), doctor_sheet=str(sheet_path)
    )
    assert (
        sheet_path.read_text()
        == f"{DOCTOR_HEADER},{DATE_HEADER}\nD2,2024-03-22 00:00:00\n"
    )

    sheet_path.write_text(sheet_path.read_text().replace("D2", "D1"))
    refresh_doctor_sheet(spark, *map(str, paths))
    assert sheet_path.read_text().endswith("\nD1,2024-03-10 08:00:00\n")
