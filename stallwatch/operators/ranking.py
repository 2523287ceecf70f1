"""Ranking and row numbering without shuffling a whole group or table to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from stallwatch.operators.joins import lookup
from stallwatch.workspace import materialize


def top_n_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies a literal row-number limit before the shuffle, so a hot group shuffles only
    `limit` rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], number_col: str
) -> DataFrame:
    """Add a global row number starting at 1; `order_by` must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition. Only each partition's
    first id and row count are collected to the driver, to compute its offset.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    first_numbers = accumulate((size for _, _, size in partition_stats), initial=1)
    for (partition_id, first_id, _), first_number in zip(
        partition_stats, first_numbers
    ):
        offsets[partition_id] = first_number - first_id
    offset = get(from_json(lit(str(offsets)), "array<bigint>"), "_range")
    return sorted_df.withColumn(number_col, col("_id") + offset).drop("_range", "_id")


def number_rows_and_groups(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    number_col: str,
    rank_col: str,
) -> DataFrame:
    """Add a global row number, sorted by group and then `order_by`, and a rank within each group."""
    numbered = number_rows(df, [group_col, *order_by], number_col)
    group_starts = numbered.groupBy(group_col).agg(F.min(number_col).alias("_start"))
    ranked = lookup(numbered, group_starts, group_col).withColumn(
        rank_col, col(number_col) - col("_start") + 1
    )
    return ranked.drop("_start")
