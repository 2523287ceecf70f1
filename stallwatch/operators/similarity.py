"""Exact set similarity join using prefix filtering."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from stallwatch.operators.joins import lookup, tiled_join
from stallwatch.workspace import materialize

TIERS_PER_BAND = 256


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs `owner_a < owner_b` with a Jaccard similarity of at least `threshold`.

    `members` holds distinct `owner` and `item` rows, and should be cheap to rescan. With items
    ordered by ascending frequency, two similar sets must share an item in their prefixes
    (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
    Only pairs that do, and have enough items left after it (positional filtering), become
    candidates. Very frequent items sort last, so they do not generate candidates. Each candidate is
    then verified by counting its exact overlap.

    Items are ordered by a bounded number of tiers and sets are never collected into arrays, so no
    set has to fit in a single task.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    tier = expr(
        f"floor(4 * log2(count(*))) * {TIERS_PER_BAND} + pmod(xxhash64(item), {TIERS_PER_BAND})"
    )
    tiered = lookup(members, members.groupBy("item").agg(tier.alias("tier")), "item")

    suffix_window = Window.partitionBy("owner").orderBy(desc("tier"))
    prefix_tiers = (
        tiered.groupBy("owner", "tier")
        .count()
        .withColumn("rest", F.sum("count").over(suffix_window))
        .withColumn("size", F.sum("count").over(Window.partitionBy("owner")))
        .filter(f"size >= {min_size} AND rest * {denominator} >= size * {numerator}")
    )
    prefixes = materialize(
        lookup(tiered, prefix_tiers, ["owner", "tier"]).select(
            "item", "owner", "size", "rest"
        )
    )

    def meets_threshold(overlap: str, total_size: str) -> str:
        return f"{overlap} * {denominator + numerator} >= ({total_size}) * {numerator}"

    smaller_prefixes = prefixes.filter(meets_threshold("rest", "2 * size"))
    larger_prefixes = prefixes.toDF("item", "other", "other_size", "other_rest")
    candidates = (
        tiled_join(smaller_prefixes, larger_prefixes, "item")
        .filter("size < other_size OR size = other_size AND owner < other")
        .filter(meets_threshold("least(rest, other_rest)", "size + other_size"))
        .selectExpr("owner", "other", "size + other_size AS sizes")
        .distinct()
    )
    other_members = members.selectExpr("owner AS other", "item")
    return (
        lookup(
            lookup(candidates, members, "owner"),
            other_members,
            ["other", "item"],
            "left_semi",
        )
        .groupBy("owner", "other", "sizes")
        .agg(count("*").alias("shared"))
        .filter(meets_threshold("shared", "sizes"))
        .selectExpr(
            "least(owner, other) AS owner_a",
            "greatest(owner, other) AS owner_b",
            "shared",
            "shared / (sizes - shared) AS jaccard",
        )
    )
