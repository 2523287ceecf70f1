"""Predict the risk that a newly purchased plan is cancelled early."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, datediff, lit, log1p

from stallwatch.functions.times import day_of, read_time
from stallwatch.models.learning import fit_probability, history_features, with_history
from stallwatch.operators.joins import lookup
from stallwatch.operators.rows import select_non_null
from stallwatch.plans.doctors import summarize_hospitals
from stallwatch.sources.catalog import DOCTORS, MEETINGS, PURCHASES, REP_CHATS
from stallwatch.sources.tables import Inputs, load_inputs
from stallwatch.workspace import materialize

EARLY_DAYS = 90


def predict_cancellations(
    inputs: Inputs,
    train_cutoff: date = date(2023, 7, 1),
    scoring_start: date = date(2023, 10, 1),
    scoring_end: date = date(2023, 12, 31),
) -> DataFrame:
    """Return the label and predicted `risk` of each purchase from `scoring_start` to `scoring_end`.

    Features are the rep's chat and request history before the purchase date, and the hospital's
    doctor count. The model is trained on purchases before `train_cutoff`, whose labels must all be
    final by the time scoring starts.
    """
    if (scoring_start - train_cutoff).days < EARLY_DAYS:
        raise ValueError(
            f"learning must end at least {EARLY_DAYS} days before scoring starts"
        )
    keys = ["rep_id", "hospital_id", "purchased_at"]
    day = col("purchase_day")
    is_training = day < lit(train_cutoff)
    is_scored = day.between(scoring_start, scoring_end)
    is_early = datediff(day_of(read_time("cancel_booked")), day).between(0, EARLY_DAYS)
    purchases = (
        select_non_null(inputs.purchases, *keys, keep=["cancel_booked"])
        .withColumn("purchase_day", day_of("purchased_at"))
        .filter(is_training | is_scored)
        .groupBy(*keys, day)
        .agg((count_if(is_early) > 0).alias("cancelled"))
    )
    doctor_counts = summarize_hospitals(inputs.doctors).select(
        "hospital_id", "doctor_rows"
    )
    examples = with_history(
        purchases, "purchase_day", inputs.rep_chats, inputs.meetings
    )
    examples = materialize(
        lookup(examples, doctor_counts, "hospital_id", "left").fillna(0, "doctor_rows")
    )

    features = [*history_features(), col("doctor_rows") == 0, log1p("doctor_rows")]
    risk = fit_probability(examples.filter(is_training), "cancelled", features)
    return examples.filter(is_scored).select(*keys, "cancelled", risk.alias("risk"))


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which purchases will be cancelled within 90 days, to prioritize follow-up."""
    sources = (PURCHASES, REP_CHATS, MEETINGS, DOCTORS)
    return predict_cancellations(load_inputs(spark, data_dir, sources))
