"""Predict the probability that a doctor answers a rep's meeting request."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    lit,
    struct,
    weekday,
    zeroifnull,
)

from stallwatch.functions.codes import is_requested_by_rep, is_answered
from stallwatch.functions.times import day_of
from stallwatch.models.learning import fit_probability, smoothed_log_odds
from stallwatch.operators.joins import lookup
from stallwatch.operators.rows import select_non_null
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sources.catalog import MEETINGS
from stallwatch.sources.tables import load
from stallwatch.workspace import materialize, observe_sums

OFFICE_HOURS = (8, 17)
PRIOR_REQUESTS = 5


def predict_answers(
    meetings: DataFrame, rules: Rules, scoring_start: date = date(2024, 2, 1)
) -> DataFrame:
    """Return the label and predicted `probability` of each request sent on or after `scoring_start`
    that is old enough to have stalled.

    Features are the doctor's and the rep's response rates before `scoring_start`, and when the
    request was sent. Unseen doctors and reps fall back to the overall rate.
    """
    keys = ["rep_id", "doctor_id", "requested_at"]
    is_training = col("is_training")
    answered = col("answered")
    requests, get_totals = observe_sums(
        select_non_null(meetings.filter(is_requested_by_rep()), *keys, keep=["status"])
        .groupBy(keys)
        .agg(F.max(is_answered()).alias("answered"))
        .withColumn("is_training", day_of("requested_at") < lit(scoring_start)),
        asked=is_training.cast("int"),
        answered=(is_training & answered).cast("int"),
    )
    examples = requests = materialize(requests)
    overall_rate = (get_totals()["answered"] + 1) / (get_totals()["asked"] + 2)

    for id_col in ("doctor_id", "rep_id"):
        counts = struct(count("*").alias("asked"), count_if(answered).alias("answered"))
        response_stats = (
            requests.filter(is_training)
            .groupBy(id_col)
            .agg(counts.alias(f"{id_col}_record"))
        )
        examples = lookup(examples, response_stats, id_col, "left")
    examples = materialize(examples)

    def target_encode(id_col: str) -> Column:
        """Return the response log odds, using leave-one-out on training rows to avoid leakage."""
        trials = zeroifnull(f"{id_col}_record.asked") - is_training.cast("int")
        successes = zeroifnull(f"{id_col}_record.answered") - (
            is_training & answered
        ).cast("int")
        return smoothed_log_odds(successes, trials, overall_rate, PRIOR_REQUESTS)

    features = [
        target_encode("doctor_id"),
        target_encode("rep_id"),
        hour("requested_at").between(*OFFICE_HOURS),
        weekday(day_of("requested_at")) >= 5,
    ]
    probability = fit_probability(examples.filter(is_training), "answered", features)
    scoring_df = examples.filter(~is_training & rules.is_stale("requested_at"))
    return scoring_df.select(*keys, "answered", probability.alias("probability"))


def meeting_response_model(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict each meeting request's response probability, to identify those likely to stall."""
    return predict_answers(load(spark, data_dir, MEETINGS), rules)
