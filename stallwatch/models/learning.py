"""Shared modeling utilities: point-in-time rep history features and logistic regression."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, date_add, exp, lit, log1p

from stallwatch.functions.codes import is_requested_by_rep, has_reader, is_answered
from stallwatch.functions.times import day_of
from stallwatch.operators.joins import lookup, stack
from stallwatch.operators.rows import select_non_null
from stallwatch.operators.timeline import accumulate_as_of

log = logging.getLogger(__name__)

HISTORY_COLUMNS = ["chats", "chats_read", "requests", "requests_answered"]

# L2 regularization strength, in pseudo-examples; its effect shrinks as the training set grows.
PRIOR_EXAMPLES = 5.0


def with_history(
    df: DataFrame, date_col: str, rep_chats: DataFrame, meetings: DataFrame
) -> DataFrame:
    """Add `HISTORY_COLUMNS`: the rep's cumulative chat and request counts before `date_col`."""
    chats = select_non_null(
        rep_chats, "rep_id", "updated_at", keep=["reader_id"]
    ).select(
        "rep_id",
        date_add(day_of("updated_at"), 1).alias(date_col),
        lit(1).alias("chats"),
        has_reader().cast("int").alias("chats_read"),
    )
    rep_meetings = meetings.filter(is_requested_by_rep())
    requests = select_non_null(
        rep_meetings, "rep_id", "requested_at", keep=["status"]
    ).select(
        "rep_id",
        date_add(day_of("requested_at"), 1).alias(date_col),
        lit(1).alias("requests"),
        is_answered().cast("int").alias("requests_answered"),
    )
    rep_dates = df.select("rep_id", date_col).distinct()
    history = accumulate_as_of(
        rep_dates, stack([chats, requests]), ["rep_id"], date_col, F.sum
    )
    return lookup(df, history.fillna(0, HISTORY_COLUMNS), ["rep_id", date_col])


def history_features() -> list[Column]:
    """Return activity volume and response rate features derived from `HISTORY_COLUMNS`."""
    return [
        log1p("chats"),
        log1p("requests"),
        smoothed_log_odds(col("chats_read"), col("chats"), prior=0.5, weight=2),
        smoothed_log_odds(
            col("requests_answered"), col("requests"), prior=0.5, weight=2
        ),
    ]


def smoothed_log_odds(
    successes: Column, trials: Column, prior: float, weight: float
) -> Column:
    """Return the log odds of success, smoothed with `weight` pseudo-trials at the `prior` rate."""
    return F.log(
        (successes + weight * prior) / (trials - successes + weight * (1 - prior))
    )


def fit_probability(
    examples: DataFrame, label_col: str, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression on the boolean `label_col` and return its probability expression.

    The expression is plain arithmetic over the same columns, so scoring needs no model object.
    Unless both classes are present, the smoothed base rate is returned instead.
    """
    num_examples, num_positive = examples.agg(count("*"), count_if(label_col)).first()
    if num_positive in (0, num_examples):
        log.warning("%s is the same in all %d examples", label_col, num_examples)
        return lit((num_positive + 1) / (num_examples + 2))

    features = [feature.cast("double") for feature in features]
    train_df = examples.select(
        array_to_vector(array(*features)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=PRIOR_EXAMPLES / num_examples, tol=1e-4).fit(
        train_df
    )
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
