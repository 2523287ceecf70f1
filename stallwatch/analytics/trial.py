"""Analysis of the randomised trial of the follow-up message."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from stallwatch.analytics.contacts import OUTCOME_DAYS, flag_meeting_requests
from stallwatch.analytics.request_history import (
    find_stall_periods,
    load_meeting_changes,
)
from stallwatch.functions.text import clean_id
from stallwatch.functions.times import day_of, read_time
from stallwatch.operators.joins import lookup, prefilter_by_keys, stack
from stallwatch.operators.rows import select_non_null, append_null_row
from stallwatch.operators.timeline import accumulate_as_of
from stallwatch.rules import DEFAULT_RULES, Rules, reason_label
from stallwatch.sources.catalog import MEETINGS, REP_CHATS
from stallwatch.sources.tables import load_sources, read_table
from stallwatch.workspace import materialize


def build_chat_state_events(rep_chats: DataFrame, day_col: str) -> DataFrame:
    """Build events whose running maxima give the chat rule's inputs as of each day."""
    chats = select_non_null(
        rep_chats, "rep_id", "updated_at", keep=["row_seq", "reader_id"]
    )
    return chats.select(
        "rep_id",
        day_of("updated_at").alias(day_col),
        day_of("updated_at").alias("last_chat_day"),
        when(isnotnull("reader_id"), col("row_seq")).alias("marked_seq"),
        when(col("reader_id") != "", col("row_seq")).alias("read_seq"),
    )


def is_chat_stalled(day_col: str, rules: Rules) -> Column:
    """Check whether the latest chat is stale and the last reader is blank.

    Expects the running maxima of the columns from `build_chat_state_events`.
    """
    was_read = coalesce(col("read_seq") == col("marked_seq"), lit(False))
    return replace(rules, run_date=col(day_col)).is_stale("last_chat_day") & ~was_read


def build_trial_episodes(trial: DataFrame, rules: Rules) -> DataFrame:
    """Return distinct (rep, randomisation day, arm) rows whose outcome window has elapsed."""
    draws = trial.select(
        clean_id("rep_id").alias("rep_id"),
        day_of(read_time("drawn_at")).alias("day"),
        "held_out",
    )
    return (
        select_non_null(draws, *draws.columns)
        .filter(rules.age("day") >= OUTCOME_DAYS)
        .distinct()
    )


def measure_treatment_effect(
    episodes: DataFrame,
    meetings: DataFrame,
    stalls: DataFrame,
    rep_chats: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Compute successes per arm, the lift and its standard error, by stall reason and overall.

    An episode succeeds if the rep requests a meeting in the `OUTCOME_DAYS` after the day of
    randomisation. The analysis is intention-to-treat: an episode counts in its assigned arm,
    regardless of what was sent afterwards.
    """
    episodes = materialize(episodes)
    chats = build_chat_state_events(
        prefilter_by_keys(rep_chats, episodes, "rep_id"), "day"
    )
    events = stack([chats, stalls.selectExpr("rep_id", "first_day AS day", "last_day")])
    states = accumulate_as_of(
        episodes.drop("held_out").distinct(), events, ["rep_id"], "day"
    )
    reason = reason_label(is_chat_stalled("day", rules), col("last_day") >= col("day"))
    reasons = states.select(
        "rep_id", "day", coalesce(reason, lit("none")).alias("reason")
    )
    outcomes = flag_meeting_requests(
        lookup(episodes, reasons, ["rep_id", "day"]), meetings, "day", 1, "won"
    )

    counts, rates, variances = [], [], []
    for arm, in_arm in (("contacted", ~col("held_out")), ("held_out", col("held_out"))):
        arm_size = count_if(in_arm)
        successes = count_if(in_arm & col("won"))
        counts += [
            arm_size.alias(f"{arm}_episodes"),
            successes.alias(f"{arm}_successes"),
        ]
        rates.append(rate := try_divide(successes, arm_size))
        variances.append(try_divide(rate * (1 - rate), arm_size))
    lift = rates[0] - rates[1]
    std_error = sqrt(variances[0] + variances[1])
    return (
        append_null_row(outcomes)
        .withColumn("reason", explode(array_compact(array("reason", lit("all")))))
        .groupBy("reason")
        .agg(*counts, lift.alias("lift"), std_error.alias("std_error"))
    )


def contact_trial_effect(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the message's effect on meeting requests, overall and by the rep's stall reason."""
    meetings, rep_chats = load_sources(spark, data_dir, MEETINGS, REP_CHATS)
    episodes = build_trial_episodes(read_table(spark, data_dir, "contact_trial"), rules)
    stalls = find_stall_periods(meetings, load_meeting_changes(spark, data_dir), rules)
    return measure_treatment_effect(episodes, meetings, stalls, rep_chats, rules)
