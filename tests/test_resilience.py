"""Test that job results are unaffected by lost shuffle output, as after an executor failure."""

import threading
from contextlib import contextmanager

import pytest

from stallwatch.jobs import BATCH_JOBS
from stallwatch.plans.daily_run import run_from_landing_zone
from tests.scenario import PRIORITY_REPORT, write_landing_files
from tests.support import assert_matches_sql, bag


@contextmanager
def losing_shuffle_output(spark):
    """Repeatedly unregister all shuffle output, at exponentially increasing intervals."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        interval_seconds = 0.1
        while not stop_event.wait(interval_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            interval_seconds *= 1.15

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "name", ["run_metrics", "ranked_candidates_export", "contact_log_append"]
)
def test_counts_row_numbers_and_appends_tolerate_shuffle_loss(spark, awkward_dir, name):
    with losing_shuffle_output(spark):
        assert_matches_sql(BATCH_JOBS[name](spark, awkward_dir), name, awkward_dir)


def test_daily_job_from_csv_tolerates_shuffle_loss(spark, tmp_path):
    with losing_shuffle_output(spark):
        assert bag(run_from_landing_zone(spark, write_landing_files(tmp_path))) == bag(
            PRIORITY_REPORT
        )
