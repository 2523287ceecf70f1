"""Territories, regions and peers in the rep-hospital assignment graph."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, when

from stallwatch.operators.graphs import detect_communities, connected_components
from stallwatch.operators.joins import lookup
from stallwatch.operators.similarity import find_similar_sets
from stallwatch.plans.masters import covered_hospitals
from stallwatch.sources.catalog import ASSIGNMENTS
from stallwatch.sources.tables import load
from stallwatch.workspace import materialize

PEER_SIMILARITY = Fraction(3, 5)
PEER_MIN_HOSPITALS = 4


def find_territories(assignments: DataFrame) -> DataFrame:
    """Label each assigned rep and hospital with its territory (connected component)."""
    labelled = connected_components(
        covered_hospitals(assignments).toDF("left", "right")
    )
    members = labelled.selectExpr(
        "stack(2, 'rep', left, 'hospital', right) AS (member_kind, member_id)", "label"
    )
    return _summarise_groups(materialize(members.distinct()), "territory")


def find_regions(assignments: DataFrame) -> DataFrame:
    """Label each assigned rep and hospital with its region (community with few external edges)."""
    reps, hospitals = detect_communities(
        materialize(covered_hospitals(assignments).toDF("left", "right"))
    )
    members = reps.selectExpr(
        "'rep' AS member_kind", "left AS member_id", "label"
    ).union(hospitals.selectExpr("'hospital'", "right", "label"))
    return _summarise_groups(materialize(members), "region")


def find_peers(
    assignments: DataFrame,
    min_similarity: Fraction = PEER_SIMILARITY,
    min_hospitals: int = PEER_MIN_HOSPITALS,
) -> DataFrame:
    """Return all rep pairs whose hospital sets have an exact Jaccard similarity >= `min_similarity`."""
    members = materialize(covered_hospitals(assignments).toDF("owner", "item"))
    pairs = find_similar_sets(members, min_similarity, min_hospitals)
    return pairs.toDF("rep_a", "rep_b", "shared_hospitals", "jaccard")


def _summarise_groups(members: DataFrame, prefix: str) -> DataFrame:
    """Replace each label with a group id (lowest hospital id, else rep id) and member counts."""
    is_hospital = col("member_kind") == "hospital"
    min_hospital_id = F.min(when(is_hospital, col("member_id")))
    groups = members.groupBy("label").agg(
        coalesce(min_hospital_id, expr("'rep ' || min(member_id)")).alias(
            f"{prefix}_id"
        ),
        count_if(~is_hospital).alias(f"{prefix}_reps"),
        count_if(is_hospital).alias(f"{prefix}_hospitals"),
    )
    return lookup(members, groups, "label").drop("label")


def territory_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split reps and hospitals into independent territories, to divide work without overlap."""
    return find_territories(load(spark, data_dir, ASSIGNMENTS))


def territory_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the territories into sales regions whose hospitals share many reps."""
    return find_regions(load(spark, data_dir, ASSIGNMENTS))


def similar_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reps who cover nearly the same hospitals, as peers to compare a stalled rep with."""
    return find_peers(load(spark, data_dir, ASSIGNMENTS))
