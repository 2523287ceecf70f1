"""Test that updates to stored tables are idempotent and order-independent."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import col

from stallwatch.jobs import BATCH_JOBS
from stallwatch.plans.daily_run import daily_followup_run
from stallwatch.plans.outputs import Outputs
from stallwatch.plans.what_if import backfill, priority_list_backfill
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sinks.tables import Table
from stallwatch.sources.catalog import REPS
from stallwatch.sources.tables import load, load_inputs
from stallwatch.upkeep.contact_log import contact_log_append, record_contacts
from stallwatch.upkeep.coverage import coverage_incremental_merge
from stallwatch.upkeep.registry import merge_registrations, rep_registry_upsert
from stallwatch.workspace import run_concurrently
from tests.awkward import generate_edge_case_tables
from tests.scenario import TABLES
from tests.support import assert_matches_sql, bag, write_tables


def test_registry_upsert_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    registry = Table(spark, str(tmp_path))
    reps_df = load(spark, awkward_dir, REPS)
    for year in (2023, 2021, 2022, 2021):
        merge_registrations(
            registry, reps_df.filter(col("source_file") == f"export_{year}.csv")
        )
    assert_matches_sql(registry.read(), "rep_registry_upsert", awkward_dir)


def test_coverage_merge_is_idempotent(spark, awkward_dir, tmp_path):
    coverage_incremental_merge(spark, awkward_dir, str(tmp_path))
    rerun_df = coverage_incremental_merge(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_df, "coverage_incremental_merge", awkward_dir)


def test_contacts_are_recorded_once_in_new_log(spark, tmp_path):
    inputs = load_inputs(
        spark, write_tables(tmp_path / "tables", {**TABLES, "contact_log": []})
    )
    contact_log = Table(spark, str(tmp_path / "log"))
    assert [record_contacts(contact_log, inputs, DEFAULT_RULES) for _ in range(2)] == [
        5,
        0,
    ]
    assert ("M3", "2024-03-31 22:37:00", "H2", "Pattern Sα-2", "H3") in bag(
        contact_log.read()
    )
    assert contact_log.read().count() == 5


def test_recorded_and_external_contacts_both_suppress_followups(spark, tmp_path):
    input_dir = write_tables(tmp_path / "tables", TABLES)
    output_dir = str(tmp_path / "out")
    contact_log = Outputs(spark, output_dir).contact_log
    assert (
        record_contacts(contact_log, load_inputs(spark, input_dir), DEFAULT_RULES) == 4
    )
    assert daily_followup_run(spark, input_dir, output_dir).count() == 0


def test_backfill_overwrites_only_rerun_date_partition(
    spark, awkward_dir, empty_dir, tmp_path
):
    rows = priority_list_backfill(spark, awkward_dir, str(tmp_path)).collect()
    history = Table(spark, f"{tmp_path}/priority_history", partition_by="run_date")
    run_date = date(2024, 3, 29)
    assert any(row.run_date == run_date for row in rows)

    backfill(history, load_inputs(spark, empty_dir), run_date, Rules(run_date))
    assert bag(history.read()) == bag(row for row in rows if row.run_date != run_date)
    backfill(history, load_inputs(spark, awkward_dir), run_date, Rules(run_date))
    assert bag(history.read()) == bag(rows)


@pytest.mark.parametrize(
    ("job", "table"),
    [(coverage_incremental_merge, "assignments"), (rep_registry_upsert, "reps")],
)
def test_new_late_and_appended_files_are_merged_exactly_once(
    spark, tmp_path, job, table
):
    rows = generate_edge_case_tables()[table]
    rows = [{**row, "source_file": f"{2020 + i % 5}.csv"} for i, row in enumerate(rows)]
    initial_rows = [
        row for row in rows[:200] if row["source_file"] in ("2021.csv", "2022.csv")
    ]
    output_dir = tmp_path / "out"
    job(spark, write_tables(tmp_path / "early", {table: initial_rows}), str(output_dir))
    input_dir = write_tables(tmp_path / "all", {table: rows})
    assert_matches_sql(job(spark, input_dir, str(output_dir)), job.__name__, input_dir)

    versions = set(output_dir.glob("*/*"))
    assert_matches_sql(job(spark, input_dir, str(output_dir)), job.__name__, input_dir)
    assert set(output_dir.glob("*/*")) == versions


def test_contact_log_ingests_externally_added_rows(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    external_rows = TABLES["contact_log"]
    initial_rows = bag(
        contact_log_append(spark, write_tables(tmp_path / "first", TABLES), output_dir)
    )
    updated_tables = {
        **TABLES,
        "contact_log": [
            *external_rows,
            external_rows[0],
            {"rep_id": " M9", "sent_at": "?"},
        ],
    }
    added_rows = bag(
        [("M5", "3/1/2024 9:03:00", *[None] * 3), (" M9", "?", *[None] * 3)]
    )
    input_dir = write_tables(tmp_path / "second", updated_tables)
    for _ in range(2):
        assert (
            bag(contact_log_append(spark, input_dir, output_dir))
            == initial_rows + added_rows
        )


def test_no_job_lists_reps_after_contact_log_append(spark, tmp_path):
    input_dir = write_tables(tmp_path / "tables", TABLES)
    output_dir = str(tmp_path / "out")
    contact_log_append(spark, input_dir, output_dir)
    listed_filters = {
        "priority_list": "true",
        "opportunity_pattern": "true",
        "pattern_distribution": "true",
        "suggestions_by_active_doctors": "true",
        "suggestion_allocation": "true",
        "run_metrics": "metric = 'priority_list' AND metric_value > 0",
        "priority_list_backfill": "run_date = '2024-03-31'",
        "priority_list_changes": "new_reason IS NOT NULL",
        "threshold_sensitivity": (
            "purchase_days = 15 AND stall_days = 5 AND contact_days = 30 AND listed_count > 0"
        ),
        "purchase_exclusion_reasons": "outcome = 'listed'",
    }

    def count_listed_rows(name: str) -> tuple[str, int]:
        return (
            name,
            BATCH_JOBS[name](spark, input_dir, output_dir)
            .filter(listed_filters[name])
            .count(),
        )

    counts = run_concurrently(
        spark, [partial(count_listed_rows, name) for name in listed_filters]
    )
    assert dict(counts) == dict.fromkeys(listed_filters, 0)
    assert BATCH_JOBS["recent_contacts"](spark, input_dir, output_dir).count() == 5
