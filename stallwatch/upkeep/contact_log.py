"""Record sent follow-up messages so that later runs suppress the contacted reps."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stallwatch.operators.joins import stack
from stallwatch.plans.opportunities import build_buyer_recommendations
from stallwatch.plans.outputs import Outputs
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sinks.tables import Table
from stallwatch.sources.catalog import CONTACT_LOG
from stallwatch.sources.tables import Inputs, load_inputs, load_raw
from stallwatch.workspace import create_literal_df

LOG_SCHEMA = "rep_id string, sent_at string, hospital_id string, sent_label string, offered_ids string"
SEND_TIME = time(22, 37)


def record_contacts(
    log: Table, inputs: Inputs, rules: Rules, send_time: time = SEND_TIME
) -> int:
    """Append one entry per recommended rep, creating the log if missing, and return the row count.

    Retries are idempotent because the stored log feeds the recommendations and appends are atomic.
    A retry finds either none of today's entries, or all of them and no reps left to contact.
    """
    existing_df = (
        log.read() if log.exists() else create_literal_df(log.spark, [], LOG_SCHEMA)
    )
    new_entries = build_buyer_recommendations(
        inputs.with_contacts(existing_df), rules
    ).select(
        "rep_id",
        lit(
            datetime.combine(rules.run_date, send_time).isoformat(" ", "seconds")
        ).alias("sent_at"),
        "hospital_id",
        col("pattern").alias("sent_label"),
        col("suggested_ids").alias("offered_ids"),
    )
    return log.append(stack([existing_df.limit(0), new_entries]))


def merge_external_entries(log: Table, external_df: DataFrame) -> None:
    """Add the external log's rows that are missing from the stored log, preserving duplicates."""
    if not log.exists():
        log.replace(external_df)
        return
    existing_df = log.read()
    widened_df = stack([existing_df, external_df.limit(0)])
    missing_df = stack([existing_df.limit(0), external_df]).exceptAll(widened_df)
    if widened_df.dtypes == existing_df.dtypes:
        log.append(missing_df)
    else:
        log.replace(widened_df.union(missing_df))


def contact_log_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Record today's recommended reps exactly once and return the stored contact log.

    The stored log also includes every row of the log in `data_dir`, which may grow between runs.
    """
    inputs = load_inputs(spark, data_dir)
    log = Outputs(spark, output_dir).contact_log
    merge_external_entries(log, load_raw(spark, data_dir, CONTACT_LOG))
    record_contacts(log, inputs, rules)
    return log.read()
