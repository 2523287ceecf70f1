"""Test that streaming jobs match batch results despite out-of-order data, restarts and replays."""

import os
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sources.catalog import (
    ASSIGNMENTS,
    CONTACT_LOG,
    DOCTOR_CHATS,
    DOCTORS,
    MEETINGS,
    PURCHASES,
    REP_CHATS,
)
from stallwatch.sources.tables import load
from stallwatch.streaming.doctors import DoctorActivity, HospitalWeeklyChats
from stallwatch.streaming.ingest import MeetingDedup, ShardIngest
from stallwatch.streaming.jobs import StreamJob, read_source_stream
from stallwatch.streaming.reps import InactiveBuyerAlerts, StallState, SuppressionTable
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, bag, run_sql_as_dicts, write_table


def fail_before_checkpoint_commit(job: StreamJob) -> None:
    """Fail the job after it writes a micro-batch but before Spark commits it to the checkpoint."""
    original_store = job.store

    def store_and_fail(df, batch_id):
        original_store(df, batch_id)
        raise OSError("power lost")

    job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="power lost"):
        job.catch_up()


@pytest.fixture
def replay(spark, tmp_path):
    """Return a function that feeds shuffled edge-case data to three successive runs of a job."""

    def run(job_factory, *sources) -> StreamJob:
        tables = generate_edge_case_tables()
        for run_index in range(3):
            for source in sources:
                rows = [
                    {**row, "row_seq": i} for i, row in enumerate(tables[source.name])
                ]
                random.Random(2).shuffle(rows)
                path = tmp_path / source.name / f"{run_index}.parquet"
                write_table(path, source.name, rows[run_index::3])
            streams = [
                read_source_stream(spark, str(tmp_path / source.name), source)
                for source in sources
            ]
            job = job_factory(*streams, str(tmp_path / "table"))
            if run_index == 1:
                fail_before_checkpoint_commit(job)
            else:
                job.catch_up()
        return job

    return run


@pytest.mark.parametrize(
    ("name", "job_type", "sources"),
    [
        ("stream_stall_state", StallState, (REP_CHATS, MEETINGS)),
        ("stream_silent_buyers", InactiveBuyerAlerts, (PURCHASES, MEETINGS)),
        ("stream_suppression_table", SuppressionTable, (CONTACT_LOG,)),
    ],
)
def test_rep_tables(replay, awkward_dir, name, job_type, sources):
    job = replay(lambda *args: job_type(*args, DEFAULT_RULES), *sources)
    assert_matches_sql(job.read(), name, awkward_dir)


def test_doctor_activity(replay, awkward_dir):
    job = replay(DoctorActivity, DOCTOR_CHATS, MEETINGS)
    assert_matches_sql(job.read(), "stream_doctor_activity_upsert", awkward_dir)


def test_hospital_weekly_chats(spark, replay, awkward_dir):
    doctors_df = load(spark, awkward_dir, DOCTORS)
    job = replay(
        lambda chats_df, path: HospitalWeeklyChats(chats_df, doctors_df, path),
        DOCTOR_CHATS,
    )
    assert_matches_sql(job.read(), "stream_hospital_weekly_chats", awkward_dir)


def test_meeting_dedup_quarantines_raw_invalid_rows(replay, awkward_dir):
    job = replay(MeetingDedup, MEETINGS)
    assert_matches_sql(job.read(), "stream_meeting_dedup", awkward_dir)
    row_pairs = zip(
        generate_edge_case_tables()["meetings"],
        run_sql_as_dicts("clean_meetings", awkward_dir),
    )
    required_cols = ("doctor_id", "rep_id", "requested_at")
    invalid_rows = [
        raw.values()
        for raw, clean in row_pairs
        if not all(clean[name] for name in required_cols)
    ]
    assert invalid_rows and bag(job.quarantine.read()) == bag(invalid_rows)


def test_shards_are_ingested_exactly_once_regardless_of_file_age(spark, tmp_path):
    landing_dir = tmp_path / "in box [1]"
    landing_dir.mkdir()

    def write_shard(year: str, content: str) -> Path:
        path = landing_dir / f"handlingHospital_{year}.csv"
        path.write_text(content)
        return path

    def create_job() -> ShardIngest:
        return ShardIngest(
            spark, str(landing_dir), ASSIGNMENTS, str(tmp_path / "table")
        )

    write_shard("24", "officeuserid,officeid,start\nM9,H9,\n")
    write_shard("2018", "")
    create_job().catch_up()
    assert create_job().read().count() == 0

    write_shard("2024", 'officeuserid,officeid,start\n M1,H1,"two\nlines"\nM2\nM2\n')
    fail_before_checkpoint_commit(create_job())
    os.utime(
        write_shard("2019", "officeid,officeuserid,Start\nH3,M3,2019-01-01\n"),
        (1e9, 1e9),
    )
    create_job().catch_up()
    assert bag(
        (row[0][-8:-4], *row[1:]) for row in create_job().read().collect()
    ) == bag(
        [
            ("2024", "M1", "H1", "two\nlines"),
            ("2024", "M2", None, None),
            ("2024", "M2", None, None),
            ("2019", "M3", "H3", None),
        ]
    )


def test_future_dated_contact_suppresses_only_from_its_date(spark, tmp_path):
    entry = {"rep_id": "M1", "sent_at": "2024-04-02"}
    write_table(tmp_path / "inbox" / "log.parquet", "contact_log", [entry])
    stream = read_source_stream(spark, str(tmp_path / "inbox"), CONTACT_LOG)
    table_path = str(tmp_path / "table")
    current_job = SuppressionTable(stream, table_path, DEFAULT_RULES)
    current_job.catch_up()
    assert current_job.read().collect() == []
    future_job = SuppressionTable(stream, table_path, Rules(date(2024, 4, 2)))
    assert future_job.read().collect() == [
        ("M1", date(2024, 4, 2), date(2024, 5, 3), True)
    ]


def test_state_partitions_apply_only_to_streaming_query(spark, tmp_path):
    write_table(
        tmp_path / "inbox" / "log.parquet",
        "contact_log",
        generate_edge_case_tables()["contact_log"],
    )
    stream = read_source_stream(spark, str(tmp_path / "inbox"), CONTACT_LOG)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    SuppressionTable(stream, str(tmp_path / "table"), DEFAULT_RULES).catch_up(
        state_partitions=2
    )
    assert len(list((tmp_path / "table/_stream/state/0").glob("[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_table_is_empty_without_input_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream = read_source_stream(spark, str(tmp_path / "inbox"), CONTACT_LOG)
    job = SuppressionTable(stream, str(tmp_path / "table"), DEFAULT_RULES)
    job.catch_up()
    assert job.read().collect() == []


@pytest.mark.parametrize(
    "source", [MEETINGS, DOCTOR_CHATS], ids=lambda source: source.name
)
def test_small_batch_scans_only_affected_partition(
    spark, tmp_path, awkward_dir, source
):
    write_table(
        tmp_path / "inbox" / "history.parquet",
        source.name,
        generate_edge_case_tables()[source.name],
    )
    stream = read_source_stream(spark, str(tmp_path / "inbox"), source)
    table_path = str(tmp_path / "table")
    if source is MEETINGS:
        job = MeetingDedup(stream, table_path)
    else:
        job = HospitalWeeklyChats(stream, load(spark, awkward_dir, DOCTORS), table_path)
    job.catch_up()
    assert len(job.table.current_folders()) > 5

    monday = "2024-03-25"
    original_scan = job.table._scan
    scanned_folders = []
    job.table._scan = lambda manifest: scanned_folders.extend(
        manifest.folders
    ) or original_scan(manifest)
    row = {
        "doctor_id": "00",
        "rep_id": "00",
        "requested_at": monday,
        "updated_at": monday,
    }
    write_table(tmp_path / "inbox" / "small.parquet", source.name, [row])
    job.catch_up()
    assert [folder[-10:] for folder in scanned_folders] == [monday]
