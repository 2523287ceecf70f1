"""Segment reps by coverage and engagement."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
    zeroifnull,
)

from stallwatch.functions.codes import is_requested_by_rep, has_reader
from stallwatch.operators.joins import stack
from stallwatch.plans.masters import covered_hospitals
from stallwatch.sources.catalog import ASSIGNMENTS, MEETINGS, REP_CHATS, REPS
from stallwatch.sources.tables import Inputs, load_inputs
from stallwatch.workspace import materialize

NUM_SEGMENTS = 5
COUNT_COLUMNS = ["hospital_count", "request_rows", "chat_rows", "read_rows"]


def profile_reps(inputs: Inputs) -> DataFrame:
    """Compute `COUNT_COLUMNS` for every registered rep."""
    count_dfs = [
        inputs.reps.selectExpr("rep_id", "1 AS registrations"),
        covered_hospitals(inputs.assignments).selectExpr(
            "rep_id", "1 AS hospital_count"
        ),
        inputs.meetings.filter(is_requested_by_rep()).selectExpr(
            "rep_id", "1 AS request_rows"
        ),
        inputs.rep_chats.select(
            "rep_id",
            lit(1).alias("chat_rows"),
            has_reader().cast("int").alias("read_rows"),
        ),
    ]
    totals = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("registrations", *COUNT_COLUMNS)
    ]
    profiles = stack(count_dfs).groupBy("rep_id").agg(*totals)
    return profiles.filter("registrations > 0 AND rep_id IS NOT NULL").drop(
        "registrations"
    )


def cluster_profiles(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 7
) -> DataFrame:
    """Add a `segment` column by running k-means on the standardized log counts.

    Segments are numbered from least to most engaged, so their ids are comparable across runs.
    """
    profiles = materialize(profiles)
    log_counts = [log1p(name) for name in COUNT_COLUMNS]
    moments = profiles.agg(*(array(avg(x), stddev_pop(x)) for x in log_counts)).first()
    scaled = [
        (x - mean) / stddev for x, (mean, stddev) in zip(log_counts, moments) if stddev
    ]
    if not scaled:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(array(*scaled)))

    model = KMeans(k=num_segments, seed=seed, tol=0.01).fit(features_df)
    engagement = [float(center.sum()) for center in model.clusterCenters()]
    cluster_order = sorted(range(len(engagement)), key=engagement.__getitem__)
    segment = (array_position(lit(cluster_order), col("prediction")) - 1).cast("int")
    return model.transform(features_df).select(
        *profiles.columns, segment.alias("segment")
    )


def rep_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the registered reps, so that follow-up messages can be tailored."""
    sources = (REPS, ASSIGNMENTS, MEETINGS, REP_CHATS)
    return cluster_profiles(profile_reps(load_inputs(spark, data_dir, sources)))
