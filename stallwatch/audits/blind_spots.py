"""Audits that explain which reps are missing from the priority list, and why."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from stallwatch.functions.codes import is_requested_by_rep, has_reader, is_live, is_open
from stallwatch.operators.joins import lookup
from stallwatch.operators.rows import select_non_null
from stallwatch.plans import priority
from stallwatch.plans.engagement import last_reader
from stallwatch.plans.outputs import load_with_contacts
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sources.catalog import MEETINGS, PURCHASES, REP_CHATS
from stallwatch.sources.tables import Inputs, load


def find_duplicate_plans(purchases: DataFrame) -> DataFrame:
    """Return (rep, hospital) pairs with more than one live purchase."""
    return (
        purchases.filter(is_live())
        .dropna(subset=["rep_id", "hospital_id"])
        .groupBy("rep_id", "hospital_id")
        .agg(
            concat_ws("_", "rep_id", "hospital_id").alias("contract_key"),
            count("*").alias("live_rows"),
            count_distinct("purchased_at").alias("distinct_times"),
            F.min("purchased_at").alias("first_purchased_at"),
            F.max("purchased_at").alias("last_purchased_at"),
        )
        .filter("live_rows > 1")
    )


def find_masked_stalled_requests(meetings: DataFrame, rules: Rules) -> DataFrame:
    """Return reps who have stalled open requests but whose latest open request is not stale."""
    is_stalled = rules.is_stale("requested_at")
    open_requests = meetings.filter(is_requested_by_rep() & is_open())
    return (
        select_non_null(open_requests, "rep_id", "requested_at", keep=["doctor_id"])
        .groupBy("rep_id")
        .agg(
            count_if(is_stalled).alias("stalled_requests"),
            count_distinct(when(is_stalled, col("doctor_id"))).alias("stalled_doctors"),
            rules.age(F.min("requested_at")).alias("oldest_age_days"),
            F.max("requested_at").alias("newest_request_at"),
        )
        .filter((col("stalled_requests") > 0) & ~rules.is_stale("newest_request_at"))
    )


def find_reader_conflicts(rep_chats: DataFrame, rules: Rules) -> DataFrame:
    """Return reps whose latest chat is stale and has a read status that contradicts the chat rule.

    The rule uses the last reader in export order, so any earlier read chat can mask an unread
    one (`missed_stall`), and a later blank row can mask a read one (`false_alarm`).
    """
    latest_chat = F.max(struct("updated_at", has_reader().alias("was_read")))
    conflict = when(col("newest.was_read"), "false_alarm").otherwise("missed_stall")
    return (
        rep_chats.filter(isnotnull("rep_id"))
        .groupBy("rep_id")
        .agg(latest_chat.alias("newest"), last_reader().alias("reader_id"))
        .withColumn("last_chat_at", col("newest.updated_at"))
        .filter(
            rules.is_stale("last_chat_at") & (col("newest.was_read") != has_reader())
        )
        .select("rep_id", "last_chat_at", "reader_id", conflict.alias("conflict"))
    )


def explain_purchases(inputs: Inputs, rules: Rules) -> DataFrame:
    """Label each purchase with the first rule that excludes it from the list, or `listed`."""
    filtered = priority.prefilter_inputs_by_buyers(inputs, rules.is_new_purchase())
    all_buyers = priority.summarize_buyers(
        replace(filtered, purchases=inputs.purchases)
    )
    engagement = priority.with_engagement(all_buyers, filtered)
    buyers = priority.with_contacted_flag(
        priority.with_stall_reason(engagement, rules), filtered, rules
    )
    rep_outcome = (
        when(col("live_purchases") > 1, "several_contracts")
        .when(isnull("registrations"), "unregistered")
        .when(
            zeroifnull("assigned_hospital_count") < rules.min_hospitals,
            "too_few_hospitals",
        )
        .when(isnull("reason"), "not_stalled")
        .when(col("contacted"), "recently_contacted")
        .otherwise("listed")
    )
    outcome = (
        when(~is_live(), "cancelled")
        .when(isnull("rep_id"), "no_rep")
        .when(~rules.is_new_purchase(), "not_recent")
        .otherwise(col("rep_outcome"))
    )
    outcomes_by_rep = buyers.select("rep_id", rep_outcome.alias("rep_outcome"))
    return lookup(inputs.purchases, outcomes_by_rep, "rep_id", "left").select(
        "rep_id", "hospital_id", "purchased_at", outcome.alias("outcome")
    )


def repeated_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate live plans for one hospital, which exclude their rep from the list."""
    return find_duplicate_plans(load(spark, data_dir, PURCHASES))


def hidden_stalled_requests(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find old unanswered requests that the daily rule misses because of a more recent request."""
    return find_masked_stalled_requests(load(spark, data_dir, MEETINGS), rules)


def reader_order_conflicts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find reps that the chat rule misclassifies because it relies on export order."""
    return find_reader_conflicts(load(spark, data_dir, REP_CHATS), rules)


def purchase_exclusion_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Explain why each purchase is or is not on today's list."""
    inputs = load_with_contacts(spark, data_dir, output_dir, priority.LIST_SOURCES)
    return explain_purchases(inputs, rules)
