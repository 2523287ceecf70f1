"""Parallel greedy bipartite matching with capacity limits on both sides."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from stallwatch import files
from stallwatch.operators.joins import lookup
from stallwatch.operators.ranking import top_n_per_group
from stallwatch.workspace import (
    drop_materialized,
    materialize,
    new_scratch_path,
    observe_sums,
)


def greedy_matching(
    pairs: DataFrame, source: tuple[str, int], target: tuple[str, int]
) -> DataFrame:
    """Return the pairs that a sequential scan in `priority` order would match within capacity.

    `source` and `target` are `(column, capacity)` tuples, and `priority` must be unique. The `place`
    column ranks the matches of each source.

    In each pass, every source proposes its best pending pairs, up to its remaining capacity. Once
    proposals fill a target, its later pairs are rejected. A proposal is accepted permanently if too
    few pending pairs precede it to fill its target. Accepted and rejected pairs are removed, along
    with all pairs of members now at capacity, so each pass processes only undecided pairs. When no
    target is over capacity, all proposals are accepted.
    """
    (source_col, source_capacity), (target_col, _) = source, target
    spark = pairs.sparkSession
    capacities = dict([source, target])
    matches_path = new_scratch_path(spark, "granted")

    def take_within_capacity(
        df: DataFrame, member_col: str, extra: int = 0
    ) -> DataFrame:
        ranked = top_n_per_group(
            df, member_col, ["priority"], capacities[member_col] + extra, "seat"
        )
        return ranked.filter(col("seat") <= col(f"{member_col}_room") + extra)

    capacity_cols = {
        f"{member_col}_room": lit(capacity)
        for member_col, capacity in capacities.items()
    }
    pending = materialize(pairs.withColumns(capacity_cols))
    target_capacity = col(f"{target_col}_room")
    while True:
        proposals = take_within_capacity(pending, source_col).drop("seat")
        tentative = take_within_capacity(proposals, target_col, extra=1)
        tentative, get_totals = observe_sums(
            tentative, excess=(col("seat") > target_capacity).cast("int")
        )
        tentative = materialize(tentative)
        if not get_totals()["excess"]:
            tentative.select(pairs.columns).write.mode("append").parquet(matches_path)
            break
        top_per_target = take_within_capacity(pending, target_col).select(*capacities)
        accepted = materialize(
            tentative.join(top_per_target, list(capacities), "left_semi").select(
                pairs.columns
            )
        )
        accepted.write.mode("append").parquet(matches_path)
        cutoffs = tentative.filter(col("seat") == target_capacity).selectExpr(
            target_col, "priority AS cutoff"
        )
        remaining = lookup(pending, cutoffs, target_col, "left")
        remaining = remaining.filter("cutoff IS NULL OR priority <= cutoff").drop(
            "cutoff"
        )
        remaining = remaining.join(
            accepted.select(*capacities), list(capacities), "left_anti"
        )
        for member_col, capacity_col in zip(capacities, capacity_cols):
            remaining = lookup(
                remaining, accepted.groupBy(member_col).count(), member_col, "left"
            )
            remaining = remaining.withColumn(
                capacity_col, col(capacity_col) - zeroifnull("count")
            ).drop("count")
            remaining = remaining.filter(col(capacity_col) > 0)
        old_pending = pending
        pending = materialize(remaining)
        drop_materialized(old_pending, tentative, accepted)
    matches = spark.read.schema(pairs.schema).parquet(files.escape_glob(matches_path))
    return top_n_per_group(matches, source_col, ["priority"], source_capacity, "place")
