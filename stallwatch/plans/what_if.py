"""What-if analysis of the priority list for other run dates and thresholds.

Each job reads the history once, represents the dates or thresholds as columns, and evaluates the
same rules as the daily job against them.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)

from stallwatch.functions.codes import is_requested_by_rep, has_reader, is_open
from stallwatch.functions.times import day_of
from stallwatch.operators.joins import stack
from stallwatch.operators.rows import append_null_row
from stallwatch.plans.outputs import load_with_contacts
from stallwatch.plans.priority import (
    LIST_SOURCES,
    select_eligible_buyers,
    prefilter_inputs_by_buyers,
    with_engagement,
)
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sinks.tables import Table
from stallwatch.sources.tables import Inputs
from stallwatch.workspace import resolve_output_location

THRESHOLDS = ("purchase_days", "stall_days", "contact_days")


def build_lists_by_date(inputs: Inputs, start_date: date, rules: Rules) -> DataFrame:
    """Return the point-in-time priority list for each day from `start_date` to the run date.

    Activity is aggregated to one row per rep and day, with earlier and undated rows assigned to
    `start_date`. A running maximum over this small aggregate gives each rep's state as of each day.
    """
    span_days = (rules.run_date - start_date).days
    is_new_in_range = replace(
        rules, purchase_days=rules.purchase_days + span_days
    ).is_new_purchase()
    inputs = prefilter_inputs_by_buyers(inputs, is_new_in_range)
    daily_rules = replace(rules, run_date=col("run_date"))

    chats = inputs.rep_chats.select(
        "rep_id",
        col("updated_at").alias("last_chat_at"),
        when(isnotnull("reader_id"), col("row_seq")).alias("marked_seq"),
        when(has_reader(), col("row_seq")).alias("read_seq"),
    )
    requests = inputs.meetings.filter(is_requested_by_rep() & is_open()).selectExpr(
        "rep_id", "requested_at AS last_request_at"
    )
    contacts = inputs.contact_log.selectExpr("rep_id", "sent_at AS last_contact_at")
    timestamp_columns = ["last_chat_at", "last_request_at", "last_contact_at"]
    state_columns = [*timestamp_columns, "marked_seq", "read_seq"]
    effective_date = greatest(day_of(coalesce(*timestamp_columns)), lit(start_date))
    activity = (
        stack([chats, requests, contacts])
        .groupBy("rep_id", effective_date.alias("run_date"))
        .agg(*(F.max(name).alias(name) for name in state_columns))
    )

    run_dates = explode(sequence(lit(start_date), lit(rules.run_date))).alias(
        "run_date"
    )
    cohorts = (
        select_eligible_buyers(inputs, rules)
        .filter(is_new_in_range)
        .select("rep_id", "hospital_id", "purchased_at", run_dates)
        .filter(daily_rules.is_new_purchase())
    )
    as_of_window = Window.partitionBy("rep_id").orderBy("run_date")
    was_read = expr("read_seq IS NOT NULL AND read_seq = marked_seq")
    return (
        stack([cohorts, activity])
        .withColumns({name: F.max(name).over(as_of_window) for name in state_columns})
        .filter(
            isnotnull("purchased_at")
            & ~daily_rules.is_recent_contact("last_contact_at")
        )
        .select(
            "run_date",
            "rep_id",
            "hospital_id",
            daily_rules.stall_reason(was_read).alias("reason"),
        )
        .filter(isnotnull("reason"))
    )


def backfill(
    history_table: Table, inputs: Inputs, start_date: date, rules: Rules
) -> None:
    """Overwrite the partitions from `start_date` to the run date, leaving all others unchanged."""
    if start_date > rules.run_date:
        raise ValueError(f"{start_date} lies after the run date {rules.run_date}")
    run_dates = [
        start_date + timedelta(n) for n in range((rules.run_date - start_date).days + 1)
    ]
    history_table.replace_partitions(
        build_lists_by_date(inputs, start_date, rules), run_dates
    )


def compare_lists(inputs: Inputs, old_rules: Rules, new_rules: Rules) -> DataFrame:
    """Return every rep listed on either run date, with both reasons and the kind of change."""
    is_new_on_either_date = old_rules.is_new_purchase() | new_rules.is_new_purchase()
    inputs = prefilter_inputs_by_buyers(inputs, is_new_on_either_date)
    contacts = inputs.contact_log.groupBy("rep_id").agg(
        _last_contact(old_rules).alias("old_contact"),
        _last_contact(new_rules).alias("new_contact"),
    )

    def build_reason(rules: Rules, contact_column: str) -> Column:
        is_candidate = rules.is_new_purchase() & ~rules.is_recent_contact(
            contact_column
        )
        return when(is_candidate, rules.stall_reason(has_reader()))

    change_kind = (
        when(isnull("old_reason"), "entered")
        .when(isnull("new_reason"), "left")
        .when(col("old_reason") != col("new_reason"), "reason_changed")
        .otherwise("unchanged")
    )
    return (
        with_engagement(
            select_eligible_buyers(inputs, new_rules).filter(is_new_on_either_date),
            inputs,
        )
        .join(contacts, "rep_id", "left")
        .select(
            "rep_id",
            build_reason(old_rules, "old_contact").alias("old_reason"),
            build_reason(new_rules, "new_contact").alias("new_reason"),
        )
        .dropna(how="all", subset=["old_reason", "new_reason"])
        .withColumn("change_kind", change_kind)
    )


def count_by_thresholds(
    inputs: Inputs,
    rules: Rules,
    purchase_days: Sequence[int] = (7, 15, 30),
    stall_days: Sequence[int] = (3, 5, 7, 10),
    contact_days: Sequence[int] = (14, 30, 60),
) -> DataFrame:
    """Count the cohort, stalled and listed reps for every combination of the three thresholds."""
    in_widest_cohort = replace(
        rules, purchase_days=max(purchase_days)
    ).is_new_purchase()
    inputs = prefilter_inputs_by_buyers(inputs, in_widest_cohort)
    contacts = inputs.contact_log.groupBy("rep_id").agg(
        _last_contact(rules).alias("last_contact")
    )
    buyers = with_engagement(
        select_eligible_buyers(inputs, rules).filter(in_widest_cohort), inputs
    )

    grid_sql = ", ".join(map(str, product(purchase_days, stall_days, contact_days)))
    grid_rules = replace(rules, **{name: col(name) for name in THRESHOLDS})
    in_cohort = grid_rules.is_new_purchase()
    is_stalled = in_cohort & grid_rules.stall_reason(has_reader()).isNotNull()
    return (
        append_null_row(buyers.join(contacts, "rep_id", "left"))
        .select("*", inline(expr(f"array({grid_sql})")).alias(*THRESHOLDS))
        .groupBy(*THRESHOLDS)
        .agg(
            count_if(in_cohort).alias("cohort_count"),
            count_if(is_stalled).alias("stalled_count"),
            count_if(is_stalled & ~grid_rules.is_recent_contact("last_contact")).alias(
                "listed_count"
            ),
        )
    )


def _last_contact(rules: Rules) -> Column:
    return F.max(when(rules.age("sent_at") >= 0, col("sent_at")))


def priority_list_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill the list for each day of the month up to the run date; return the stored history."""
    location = resolve_output_location(spark, output_dir, "priority_history")
    history_table = Table(spark, location, partition_by="run_date")
    inputs = load_with_contacts(spark, data_dir, output_dir, LIST_SOURCES)
    backfill(history_table, inputs, rules.run_date.replace(day=1), rules)
    return history_table.read()


def priority_list_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    days_back: int = 3,
) -> DataFrame:
    """Show which reps entered the list, left it or changed reason since an earlier run date."""
    earlier_rules = replace(rules, run_date=rules.run_date - timedelta(days_back))
    inputs = load_with_contacts(spark, data_dir, output_dir, LIST_SOURCES)
    return compare_lists(inputs, earlier_rules, rules)


def threshold_sensitivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Show how the list size varies with the purchase, stall and contact thresholds."""
    inputs = load_with_contacts(spark, data_dir, output_dir, LIST_SOURCES)
    return count_by_thresholds(inputs, rules)
