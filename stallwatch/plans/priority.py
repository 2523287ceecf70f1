"""Build the priority list from purchases: stalled new buyers who were not recently contacted.

Every stage has one row per rep. A published list has one row per registration of each rep;
`expand_by_registration` runs last so that the duplicate rows never pass through the joins.
"""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from stallwatch.functions.codes import has_reader, is_live
from stallwatch.functions.times import day_of
from stallwatch.operators.joins import lookup, prefilter_by_keys
from stallwatch.plans.engagement import (
    get_recently_contacted_reps,
    summarize_chats,
    summarize_requests,
)
from stallwatch.plans.masters import count_hospitals
from stallwatch.plans.outputs import Outputs, load_with_contacts
from stallwatch.rules import CHAT_REASON, DEFAULT_RULES, MEETING_REASON, Rules
from stallwatch.sources.catalog import (
    ASSIGNMENTS,
    CONTACT_LOG,
    MEETINGS,
    PURCHASES,
    REP_CHATS,
    REPS,
)
from stallwatch.sources.tables import Inputs, load_inputs
from stallwatch.workspace import materialize, observe_sums

log = logging.getLogger(__name__)

COHORT_SOURCES = (PURCHASES, REPS, ASSIGNMENTS)
STALL_SOURCES = (*COHORT_SOURCES, MEETINGS, REP_CHATS)
LIST_SOURCES = (*STALL_SOURCES, CONTACT_LOG)

_PURCHASE_COLUMNS = ["rep_id", "rep_name", "hospital_id", "purchase_day"]
_REQUEST_COLUMNS = ["last_request_at", "fixed_count", "new_count"]
_CHAT_COLUMNS = ["unread_total", "reader_id", "last_chat_at"]
COHORT_COLUMNS = [*_PURCHASE_COLUMNS, "assigned_hospital_count"]
ENGAGEMENT_COLUMNS = [*COHORT_COLUMNS, *_REQUEST_COLUMNS, *_CHAT_COLUMNS]
LIST_COLUMNS = [*_PURCHASE_COLUMNS, *_REQUEST_COLUMNS, *_CHAT_COLUMNS, "reason"]


def prefilter_inputs_by_buyers(inputs: Inputs, purchase_filter: Column) -> Inputs:
    """Prefilter the inputs to the reps whose only live purchase matches `purchase_filter`.

    The filter is approximate, so rows of other reps may remain. Most history belongs to other
    reps and is dropped at the scan, before any timestamps are parsed.
    """
    buyers = _summarize_live_purchases(inputs).filter(
        (col("live_purchases") == 1) & purchase_filter
    )
    null_cancel_columns = dict.fromkeys(
        ["cancel_booked", "cancel_done"], lit(None).cast("string")
    )
    buyers = materialize(buyers.drop("live_purchases")).withColumns(null_cancel_columns)
    table_names = ("reps", "assignments", "meetings", "rep_chats", "contact_log")
    tables = {
        name: getattr(inputs, name)
        for name in table_names
        if getattr(inputs, name) is not None
    }
    filtered_tables = {
        name: prefilter_by_keys(df, buyers, "rep_id") for name, df in tables.items()
    }
    return replace(inputs, purchases=buyers, **filtered_tables)


def summarize_buyers(inputs: Inputs) -> DataFrame:
    """Return one row per rep with a live purchase, with the counts that determine eligibility.

    The purchase columns are only meaningful where `live_purchases` is 1. `registrations` and
    `assigned_hospital_count` are null for a rep who is missing from the corresponding export.
    """
    registrations = inputs.reps.groupBy("rep_id").agg(count("*").alias("registrations"))
    return (
        _summarize_live_purchases(inputs)
        .join(registrations, "rep_id", "left")
        .join(count_hospitals(inputs.assignments), "rep_id", "left")
    )


def _summarize_live_purchases(inputs: Inputs) -> DataFrame:
    detail_aggs = [
        F.max(name).alias(name) for name in ("rep_name", "hospital_id", "purchased_at")
    ]
    by_rep = inputs.purchases.filter(is_live()).groupBy("rep_id")
    return by_rep.agg(count("*").alias("live_purchases"), *detail_aggs)


def select_eligible_buyers(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return registered reps with exactly one live purchase, of any age, and enough hospitals."""
    return (
        summarize_buyers(inputs)
        .filter("live_purchases = 1 AND registrations > 0")
        .filter(col("assigned_hospital_count") >= rules.min_hospitals)
        .withColumn("purchase_day", day_of("purchased_at"))
    )


def select_new_buyers(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return the eligible buyers whose purchase is new as of the run date."""
    return select_eligible_buyers(inputs, rules).filter(rules.is_new_purchase())


def with_engagement(buyers: DataFrame, inputs: Inputs) -> DataFrame:
    """Add each rep's all-time request and chat metrics; chat columns are null without chats."""
    return (
        buyers.drop(*_REQUEST_COLUMNS, *_CHAT_COLUMNS)
        .join(summarize_requests(inputs.meetings), "rep_id", "left")
        .join(summarize_chats(inputs.rep_chats).drop("chat_rows"), "rep_id", "left")
        .fillna(0, ["fixed_count", "new_count"])
    )


def get_new_buyer_engagement(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return the new buyers with their request and chat metrics."""
    filtered_inputs = prefilter_inputs_by_buyers(inputs, rules.is_new_purchase())
    return with_engagement(select_new_buyers(filtered_inputs, rules), filtered_inputs)


def with_stall_reason(engagement: DataFrame, rules: Rules) -> DataFrame:
    """Add the stall `reason` column, which is null for reps who are not stalled."""
    return engagement.withColumn("reason", rules.stall_reason(has_reader()))


def with_contacted_flag(reps: DataFrame, inputs: Inputs, rules: Rules) -> DataFrame:
    """Add a `contacted` flag that marks recently contacted reps."""
    contacted_reps = get_recently_contacted_reps(inputs.contact_log, rules).withColumn(
        "contacted", lit(True)
    )
    return reps.join(contacted_reps, "rep_id", "left").fillna({"contacted": False})


def select_stalled_buyers(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return the stalled new buyers with their stall reason."""
    return with_stall_reason(get_new_buyer_engagement(inputs, rules), rules).filter(
        isnotnull("reason")
    )


def build_priority_list_with_counts(
    inputs: Inputs, rules: Rules
) -> tuple[DataFrame, dict[str, int]]:
    """Return the stalled buyers who were not recently contacted, and the row count at each step.

    The cohort is materialized once for all downstream stages; counts are observed in the same pass.
    """
    filtered_inputs = prefilter_inputs_by_buyers(inputs, rules.is_new_purchase())
    engagement = with_engagement(
        select_new_buyers(filtered_inputs, rules), filtered_inputs
    )
    cohort = with_contacted_flag(
        with_stall_reason(engagement, rules), filtered_inputs, rules
    )
    reason = col("reason")
    contacted = col("contacted")
    step_filters = {
        "new_buyer_cohort": lit(True),
        "chat_rule": reason.contains(CHAT_REASON),
        "meeting_rule": reason.contains(MEETING_REASON),
        "stalled_reps": reason.isNotNull(),
        "suppressed_rows": reason.isNotNull() & contacted,
        "priority_list": reason.isNotNull() & ~contacted,
    }
    count_exprs = {
        name: when(condition, col("registrations"))
        for name, condition in step_filters.items()
    }
    cohort, get_counts = observe_sums(cohort, **count_exprs)
    cohort = materialize(cohort)
    log.info(
        "rows per step: %s",
        ", ".join(f"{name} {get_counts()[name]}" for name in step_filters),
    )
    return cohort.filter(step_filters["priority_list"]), get_counts()


def select_listed_buyers(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return the reps on the priority list."""
    listed_reps, _ = build_priority_list_with_counts(inputs, rules)
    return listed_reps


def expand_by_registration(buyers: DataFrame, reps: DataFrame) -> DataFrame:
    """Repeat each buyer's row once per registration of that rep."""
    return lookup(reps.select("rep_id"), buyers, "rep_id")


def new_buyer_cohort(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the reps who recently bought their only live plan and cover several hospitals."""
    inputs = load_inputs(spark, data_dir, COHORT_SOURCES)
    buyers = select_new_buyers(
        prefilter_inputs_by_buyers(inputs, rules.is_new_purchase()), rules
    )
    return expand_by_registration(buyers, inputs.reps).select(COHORT_COLUMNS)


def rep_engagement(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each new buyer's meeting requests and chat status."""
    inputs = load_inputs(spark, data_dir, STALL_SOURCES)
    return expand_by_registration(
        get_new_buyer_engagement(inputs, rules), inputs.reps
    ).select(ENGAGEMENT_COLUMNS)


def stalled_reps(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the new buyers whose latest chat or open request has reached the stall threshold."""
    inputs = load_inputs(spark, data_dir, STALL_SOURCES)
    stalled_buyers = expand_by_registration(
        select_stalled_buyers(inputs, rules), inputs.reps
    )
    return stalled_buyers.select(*ENGAGEMENT_COLUMNS, "reason")


def priority_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the stalled new buyers who were not recently contacted, and return the typed rows."""
    outputs = Outputs(spark, output_dir)
    inputs = load_with_contacts(spark, data_dir, output_dir, LIST_SOURCES)
    priority_df = expand_by_registration(
        select_listed_buyers(inputs, rules), inputs.reps
    ).select(LIST_COLUMNS)
    outputs.priority_list.replace(priority_df)
    return priority_df
