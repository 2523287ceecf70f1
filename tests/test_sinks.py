"""Test that table and report writes are atomic and round-trip their data."""

import csv
from datetime import date
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from stallwatch import files
from stallwatch.sinks.reports import Report, read_published
from stallwatch.sinks.tables import KeyedTable, Table
from stallwatch.sinks.text_files import write_text_files
from tests.support import bag, create_df

CELLS = (
    st.none()
    | st.text("ab ,\"\n\r\t\\#'\u3000\ufeff🏥", max_size=8)
    | st.sampled_from(["NA", "null", "007", "a\r\nb", '""', "long " * 5000])
)


def read_report_files(report: Report) -> list[list[list[str]]]:
    (folder,) = report.current_folders()
    contents = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            contents.append(list(csv.reader(file)))
    return contents


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(rows=st.lists(st.tuples(CELLS, CELLS), min_size=30, max_size=60))
def test_report_round_trips_text(spark, tmp_path, rows):
    report = Report(spark, str(tmp_path))
    df = create_df(spark, rows, "a string, `b.c` string")
    assert report.replace(df) == len(rows)
    expected = bag((a or "", b or "") for a, b in rows)
    assert bag(report.read()) == expected
    assert (
        bag(row for file in read_report_files(report) for row in file[1:]) == expected
    )


def test_empty_report_keeps_header_and_drops_placeholder_columns(spark, tmp_path):
    report = Report(spark, str(tmp_path))
    df = spark.sql("SELECT 1 `Unnamed: 0`, 2 kept, 3 `Column 12`, 4 `Column x`")
    report.replace(df)
    report.replace(df.limit(0))
    assert read_report_files(report) == [[["kept", "Column x"]]]
    assert report.read().count() == 0


@pytest.mark.parametrize("kind", [Table, Report])
def test_failed_write_preserves_previous_version(spark, tmp_path, kind):
    sink = kind(spark, str(tmp_path))
    sink.replace(spark.range(3).selectExpr("string(id) AS id"))
    with pytest.raises(PySparkException, match="disk lost"):
        sink.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('disk lost'), 'x') AS id")
        )
    assert bag(sink.read()) == bag([("0",), ("1",), ("2",)])

    sink.replace(sink.read().filter("id > '0'"))
    assert bag(sink.read()) == bag([("1",), ("2",)])
    assert sink.superseded() == [
        f"{tmp_path}/table_version={version}" for version in (1, 2)
    ]
    assert all(Path(folder).exists() for folder in sink.superseded())


def test_append_creates_table_and_records_batch_id(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert not table.exists() and not table.has_batch(0)
    table.append(spark.range(2), batch=0)
    table.append(spark.range(1), batch=1)
    assert bag(table.read()) == bag([(0,), (0,), (1,)])
    assert [table.has_batch(batch_id) for batch_id in range(3)] == [True, True, False]
    assert table.superseded() == []
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        table.append(spark.range(1).toDF("other"))

    assert table.compact() == 3
    assert table.has_batch(1) and len(table.current_folders()) == 1


def test_replace_partitions_clears_empty_partitions_and_keeps_unlisted_ones(
    spark, tmp_path
):
    day1, day2, day3 = (date(2024, 3, day) for day in (1, 2, 3))
    table = Table(spark, str(tmp_path), partition_by="day")
    schema = "day date, note string"
    initial_df = create_df(spark, [(day, "old") for day in (day1, day2, day3)], schema)
    table.replace_partitions(initial_df, [day1, day2, day3])
    table.replace_partitions(create_df(spark, [(day3, "new")], schema), [day2, day3])
    assert bag(table.read()) == bag([(day1, "old"), (day3, "new")])


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_updates=2)
    expected = {}
    updates = [
        {1: "a", 2: "a", None: "a"},
        {2: "b"},
        {1: None},
        {3: "c"},
        {1: "d", None: "d"},
    ]
    for update in updates:
        rows = [(key, value, value is None) for key, value in update.items()]
        table.upsert(
            create_df(spark, rows, "key int, value string, is_removed boolean")
        )
        expected.update(update)
        assert bag(table.read()) == bag(item for item in expected.items() if item[1])
    assert len(table.current_folders()) == 2


def test_small_upserts_do_not_rewrite_large_keyed_table(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_updates=2)
    table.upsert(spark.range(1000).selectExpr("id", "false AS is_removed"))
    monkeypatch.setattr(
        table, "_numbers", lambda: pytest.fail("the versions were listed")
    )
    for key in range(6):
        table.upsert(spark.range(key, key + 1).selectExpr("id", "true AS is_removed"))
        folders = table.current_folders()
        assert len(folders) <= 3 and folders[0].endswith("table_version=1")
    assert bag(table.read()) == bag(zip(range(6, 1000)))


def test_writer_sees_commits_from_other_writers(spark, tmp_path):
    writer_a = Table(spark, str(tmp_path))
    writer_b = Table(spark, str(tmp_path))
    for writer in (writer_a, writer_b, writer_a):
        writer.append(spark.range(1))
    assert writer_a.read().count() == writer_b.read().count() == 3


def test_report_update_preserves_published_path_and_headers(spark, tmp_path):
    published_path = Report(spark, str(tmp_path)).address
    Report(spark, str(tmp_path)).replace(spark.range(50), {"id": "Rep No"})
    Report(spark, str(tmp_path)).update(lambda df: df.filter("id = '7'"))
    published_df = read_published(spark, published_path)
    assert (published_df.columns, published_df.collect()) == (["Rep No"], [("7",)])


def test_report_is_readable_after_failed_move(spark, tmp_path, monkeypatch):
    report = Report(spark, str(tmp_path))
    original_move = files.move
    report.replace(spark.range(1))

    def failing_move(session, src_path, dst_path):
        if src_path.endswith("/rows"):
            raise OSError("disk lost")
        original_move(session, src_path, dst_path)

    monkeypatch.setattr(files, "move", failing_move)
    with pytest.raises(OSError, match="disk lost"):
        report.replace(spark.range(2))
    assert (read_published(spark, report.address).count(), report.read().count()) == (
        1,
        2,
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_text_files_are_complete_and_ordered(spark, configure, tmp_path, is_mounted):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./all", "file:///"
    )
    root = str(tmp_path) if is_mounted else f"viewfs://remote/all{tmp_path}"
    lines_df = spark.range(300).selectExpr(
        "int(id = 7) file_id", "-id line_no", "string(id) value"
    )
    write_text_files(
        lines_df, {0: f"{root}/a/many", 1: f"{root}/one"}, f"{root}/staging"
    )
    expected = "".join(f"{n}\n" for n in range(299, -1, -1) if n != 7)
    assert (tmp_path / "a/many").read_text() == expected
    assert (tmp_path / "one").read_text() == "7\n"
