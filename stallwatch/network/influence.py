"""Doctor influence scores from PageRank on the graph of fixed meetings."""

from pyspark.sql import DataFrame, SparkSession

from stallwatch.functions.codes import is_fixed
from stallwatch.operators.graphs import page_rank
from stallwatch.sources.catalog import MEETINGS
from stallwatch.sources.tables import load
from stallwatch.workspace import materialize

ITERATIONS = 20


def score_doctors(meetings: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Return the distinct rep count and PageRank score of each doctor with a fixed meeting."""
    edges = meetings.filter(is_fixed()).selectExpr(
        "rep_id AS left", "doctor_id AS right"
    )
    scores = page_rank(materialize(edges.dropna().distinct()), iterations)
    return scores.toDF("doctor_id", "rep_count", "score")


def doctor_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score doctors by the reps they meet, as a better signal than raw doctor counts."""
    return score_doctors(load(spark, data_dir, MEETINGS))
