"""Recommend hospitals that a rep does not cover yet but other reps in the same region do.

Regions are inferred from the assignments by community detection. A hospital's score is the fraction
of the region's reps who cover it, so each region has a single ranking and no pairwise comparison of
reps or hospitals is needed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, lit

from stallwatch.functions.times import day_of, read_time
from stallwatch.operators.graphs import detect_communities
from stallwatch.operators.joins import lookup
from stallwatch.operators.ranking import number_rows, top_n_per_group
from stallwatch.sources.catalog import ASSIGNMENTS
from stallwatch.sources.tables import load
from stallwatch.workspace import materialize

NUM_RECOMMENDATIONS = 3
RANKS_PER_BLOCK = 8


def get_training_pairs(assignments: DataFrame, held_out_from: date) -> DataFrame:
    """Return distinct rep-hospital pairs, excluding those first assigned from `held_out_from` on."""
    first_start_date = F.min(day_of(read_time("assigned_start_date"))).alias("began")
    return (
        assignments.dropna(subset=["rep_id", "hospital_id"])
        .groupBy("rep_id", "hospital_id")
        .agg(first_start_date)
        .filter(isnull("began") | (col("began") < lit(held_out_from)))
        .drop("began")
    )


def recommend(pairs: DataFrame, limit: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return each rep's top `limit` hospitals from `pairs`, excluding those the rep already covers.

    If a region has too few candidates, fall back to the globally most popular hospitals, with
    negative scores. For a rep with n hospitals, the best uncovered ones are always within the top
    n + `limit` of a ranking, so the rest can be pruned without changing the result.
    """
    coverage = materialize(pairs.select("rep_id", "hospital_id"))
    communities, _ = detect_communities(coverage.toDF("left", "right"))
    rep_regions = materialize(
        communities.selectExpr("left AS rep_id", "degree", "string(label) AS region")
    )
    memberships = rep_regions.selectExpr(
        "rep_id", "explode(array(region, 'all')) AS audience"
    )

    popularity = (
        lookup(coverage, memberships, "rep_id")
        .groupBy("audience", "hospital_id")
        .count()
    )
    rankings = number_rows(
        popularity, ["audience", desc("count"), "hospital_id"], "number"
    )
    ranking_stats = rankings.groupBy("audience").agg(
        F.min("number").alias("first"), count("*").alias("length")
    )
    audience_sizes = memberships.groupBy("audience").agg(count("*").alias("reps"))
    ranking_blocks = lookup(
        rankings, ranking_stats.join(audience_sizes, "audience"), "audience"
    ).selectExpr(
        "audience",
        f"(number - first) div {RANKS_PER_BLOCK} AS block",
        "number - first + 1 AS rank",
        "hospital_id",
        "count / reps - int(audience = 'all') AS score",
    )

    ranking_lengths = ranking_stats.selectExpr("audience AS region", "length")
    audiences_expr = (
        f"if(length >= degree + {limit}, array(region), array(region, 'all'))"
    )
    last_block_expr = f"(degree + {limit - 1}) div {RANKS_PER_BLOCK}"
    rep_blocks = (
        lookup(rep_regions, ranking_lengths, "region")
        .selectExpr("rep_id", "degree", f"explode({audiences_expr}) AS audience")
        .selectExpr("*", f"explode(sequence(0, {last_block_expr})) AS block")
    )
    top_ranked = lookup(rep_blocks, ranking_blocks, ["audience", "block"]).filter(
        f"rank <= degree + {limit}"
    )
    candidates = (
        lookup(top_ranked, coverage, ["rep_id", "hospital_id"], "left_anti")
        .groupBy("rep_id", "hospital_id")
        .agg(F.max("score").alias("score"))
    )
    recommendations = top_n_per_group(
        candidates, "rep_id", [desc("score"), "hospital_id"], limit, "rep_rank"
    )
    return recommendations.select("rep_id", "rep_rank", "hospital_id", "score")


def hospital_recommender(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Recommend three new hospitals to each rep.

    Assignments starting on or after `held_out_from` are held out for evaluation.
    """
    return recommend(
        get_training_pairs(load(spark, data_dir, ASSIGNMENTS), held_out_from)
    )
