"""Uplift model: how much a follow-up message raises the probability of a meeting request.

Each past purchase is an episode in which the rep was either contacted (treatment) or not (control)
while still a new buyer. One model per group predicts a request in the two weeks after the decision,
and the uplift is the difference between them. The features include the rep's stall state on the
decision day, since only stalled reps are scored. Contacts were not randomised, so this adjusts only
for observed confounders; use it to rank the list, and `contact_trial_effect` to prove an effect.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    isnotnull,
    lit,
    pmod,
    when,
)

from stallwatch.analytics.contacts import OUTCOME_DAYS, flag_meeting_requests
from stallwatch.analytics.trial import build_chat_state_events, is_chat_stalled
from stallwatch.functions.codes import is_requested_by_rep, is_open
from stallwatch.functions.times import day_of
from stallwatch.models.learning import fit_probability, history_features, with_history
from stallwatch.operators.joins import lookup, stack
from stallwatch.operators.rows import select_non_null
from stallwatch.operators.timeline import accumulate_as_of
from stallwatch.plans.outputs import load_with_contacts
from stallwatch.plans.priority import LIST_SOURCES, select_stalled_buyers
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sources.tables import Inputs
from stallwatch.workspace import run_concurrently, materialize, materialize_all


def build_training_episodes(
    purchases: DataFrame, contact_log: DataFrame, rules: Rules
) -> DataFrame:
    """Return `group` and `decision_day` for each rep and purchase day whose outcome window has closed.

    The decision day is the day of the first contact in the new-buyer period. Without one, a day of
    that period is sampled by hash, so that both groups are observed at comparable times after the
    purchase. A rep who was not contacted in that period is labelled `left alone` only if no message
    was sent during the outcome window either.
    """
    purchase_dates = select_non_null(purchases, "rep_id", "purchased_at").select(
        "rep_id", day_of("purchased_at").alias("purchase_day")
    )
    matured = purchase_dates.filter(
        rules.age("purchase_day") >= rules.purchase_days + OUTCOME_DAYS
    )
    contacts = select_non_null(contact_log, "rep_id", "sent_at").select(
        "rep_id",
        day_of("sent_at").alias("purchase_day"),
        day_of("sent_at").alias("contact_day"),
    )
    episodes = accumulate_as_of(
        matured.distinct(), contacts, ["rep_id"], "purchase_day", F.min, forward=True
    )
    is_treated = datediff("contact_day", "purchase_day") <= rules.purchase_days
    sampled_offset = pmod(F.hash("rep_id", "purchase_day"), rules.purchase_days + 1)
    episodes = episodes.select(
        "rep_id",
        "purchase_day",
        coalesce(is_treated, lit(False)).alias("in_time"),
        when(is_treated, col("contact_day"))
        .otherwise(date_add("purchase_day", sampled_offset))
        .alias("decision_day"),
        "contact_day",
    )
    is_contaminated = datediff("contact_day", "decision_day") <= OUTCOME_DAYS
    group = when(col("in_time"), "contacted").when(is_contaminated, "contacted later")
    labelled = episodes.withColumn("group", group.otherwise("left alone"))
    return labelled.drop("in_time", "contact_day")


def with_stall_state(samples: DataFrame, inputs: Inputs, rules: Rules) -> DataFrame:
    """Add the `chat_stalled` and `meeting_stalled` flags, evaluated as of `decision_day`."""
    day_col = "decision_day"
    open_requests = inputs.meetings.filter(is_requested_by_rep() & is_open())
    requests = select_non_null(open_requests, "rep_id", "requested_at").withColumn(
        day_col, day_of("requested_at")
    )
    events = stack([build_chat_state_events(inputs.rep_chats, day_col), requests])
    rep_days = samples.select("rep_id", day_col).distinct()
    states = accumulate_as_of(rep_days, events, ["rep_id"], day_col).select(
        "rep_id",
        day_col,
        is_chat_stalled(day_col, rules).alias("chat_stalled"),
        replace(rules, run_date=col(day_col))
        .is_stale("requested_at")
        .alias("meeting_stalled"),
    )
    return lookup(samples, states, ["rep_id", day_col])


def estimate_uplift(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return each stalled rep's request probability with and without a message today, and the uplift."""
    training_df = build_training_episodes(inputs.purchases, inputs.contact_log, rules)
    scoring_df = select_stalled_buyers(inputs, rules).select(
        "rep_id", "purchase_day", lit(rules.run_date).alias("decision_day"), "reason"
    )
    samples = materialize(
        with_stall_state(stack(materialize_all(training_df, scoring_df)), inputs, rules)
    )
    samples = with_history(samples, "decision_day", inputs.rep_chats, inputs.meetings)
    samples = flag_meeting_requests(
        samples, inputs.meetings, "decision_day", -OUTCOME_DAYS, "asked_before"
    )
    samples = materialize(
        flag_meeting_requests(
            samples, inputs.meetings, "decision_day", 1, "asked_after"
        )
    )

    days_since_purchase = datediff("decision_day", "purchase_day")
    chat = col("chat_stalled")
    meeting = col("meeting_stalled")
    features = [
        *history_features(),
        col("asked_before"),
        days_since_purchase,
        chat,
        meeting,
        chat & meeting,
    ]

    def fit_group_model(group: str) -> Column:
        return fit_probability(
            samples.filter(col("group") == group), "asked_after", features
        )

    treatment_prob, control_prob = run_concurrently(
        samples.sparkSession,
        [lambda: fit_group_model("contacted"), lambda: fit_group_model("left alone")],
    )
    return samples.filter(isnotnull("reason")).select(
        "rep_id",
        "reason",
        treatment_prob.alias("chance_if_contacted"),
        control_prob.alias("chance_if_left_alone"),
        (treatment_prob - control_prob).alias("uplift"),
    )


def contact_uplift_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate the uplift of a follow-up message for each stalled rep."""
    return estimate_uplift(
        load_with_contacts(spark, data_dir, output_dir, LIST_SOURCES), rules
    )
