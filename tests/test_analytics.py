"""Tests for analytics behaviour that the standard reference SQL comparisons do not cover."""

import csv
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from stallwatch.analytics.contacts import (
    contact_outcomes,
    replay_cooldown,
    suggestion_uptake,
)
from stallwatch.analytics.suggestions import (
    ranked_candidates_export,
    suggestion_allocation,
)
from stallwatch.jobs import BATCH_JOBS
from stallwatch.operators.joins import FEW_LINKS
from stallwatch.rules import DEFAULT_RULES
from stallwatch.sinks.reports import Report
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    bag,
    create_df,
    run_sql_as_dicts,
    write_table,
    write_tables,
)


def test_allocation_matches_sequential_greedy_algorithm(spark, data_dir):
    candidates = run_sql_as_dicts("named_candidates", data_dir)
    rep_counts = Counter()
    hospital_counts = Counter()
    expected = []
    for negated_doctor_rows, hospital_id, rep_id in sorted(
        (-row["doctor_rows"], row["hospital_id"], row["rep_id"]) for row in candidates
    ):
        if rep_counts[rep_id] < 3 and hospital_counts[hospital_id] < 2:
            rep_counts[rep_id] += 1
            hospital_counts[hospital_id] += 1
            expected.append(
                (rep_id, hospital_id, -negated_doctor_rows, rep_counts[rep_id])
            )
    assert 0 < len(expected) < len(candidates)
    assert bag(suggestion_allocation(spark, data_dir)) == bag(expected)


@pytest.mark.parametrize(
    "name", ["rep_doctor_reach", "time_to_first_meeting", "meeting_plan_attribution"]
)
def test_handles_doctor_listed_at_many_hospitals(spark, tmp_path, name):
    tables = generate_edge_case_tables()
    hospital_ids = (f"H{number}" for number in range(3, FEW_LINKS + 9))
    tables["doctors"] += [
        {"doctor_id": "00", "hospital_id": hospital_id} for hospital_id in hospital_ids
    ]
    input_dir = write_tables(tmp_path, tables)
    assert_matches_sql(BATCH_JOBS[name](spark, input_dir), name, input_dir)


def test_export_is_globally_sorted_across_files(spark, configure, sample_dir, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    row_count = ranked_candidates_export(spark, sample_dir, str(tmp_path)).count()
    (export_dir,) = Report(spark, f"{tmp_path}/ranked_candidates").current_folders()
    paths = sorted(Path(export_dir).glob("*.csv"))
    rows = [
        row for path in paths for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(paths) > 1
    assert [int(row["export_no"]) for row in rows] == list(range(1, row_count + 1))


def test_cooldown_handles_long_contact_history(spark):
    start = datetime(2000, 1, 1, 12)
    contacts = [("M1", start + timedelta(days)) for days in range(5000)]
    contact_log_df = create_df(
        spark, contacts * 2, "rep_id string, sent_at timestamp_ntz"
    )

    def offset_to_date(offset_days: int) -> date:
        return start.date() + timedelta(offset_days)

    expected = [
        ("M1", offset_to_date(n), n % 31 == 0, offset_to_date(n - n % 31))
        for n in range(5000)
    ]
    assert bag(replay_cooldown(contact_log_df, DEFAULT_RULES)) == bag(expected)


def test_contact_reports_handle_missing_contact_log(spark, tmp_path):
    for table_name in ("meetings", "purchases"):
        write_table(tmp_path / f"{table_name}.parquet", table_name, [])
    assert contact_outcomes(spark, str(tmp_path)).count() == 0
    assert suggestion_uptake(spark, str(tmp_path)).count() == 0
