"""Token count statistics from an exact histogram of document lengths.

The corpus is tokenized once. Totals, quantiles and the tokens kept under any context limit are then
derived from suffix sums over the histogram, which has at most sqrt(2 x total tokens) + 1 rows.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    zeroifnull,
)

from stallwatch.llm.frames import read_table
from stallwatch.llm.pieces import PieceModel
from stallwatch.workspace import materialize

_NUM_LOG2_BUCKETS = 64


class LengthHistogram:
    """Histogram of row counts by a `length` expression, such as `PieceModel.count("text")`.

    Duplicate rows are counted, and a null or negative length is treated as 0. `table` has one row
    per length: `n_tokens`, `n_docs`, the `next_length` that occurs (null for the maximum) and the
    suffix sums `longer_docs` and `longer_tokens`. All results are empty for empty input.
    """

    def __init__(self, docs: DataFrame, length: Column):
        lengths = docs.select(greatest(length.cast("long"), lit(0)).alias("n_tokens"))
        counts = materialize(
            lengths.groupBy("n_tokens").agg(count("*").alias("n_docs"))
        )
        counts = counts.selectExpr(
            "*", "n_tokens * n_docs AS tokens", "length(bin(n_tokens)) AS octave"
        )
        aggs = F.sum("n_docs"), F.sum("tokens"), F.min("n_tokens")
        buckets = (
            counts.groupBy("octave")
            .agg(*aggs)
            .toDF("number", "docs", "tokens", "least")
        )
        buckets = buckets.collect()
        self.total_docs = sum(bucket.docs for bucket in buckets)
        self.total_tokens = sum(bucket.tokens for bucket in buckets)

        def agg_higher_buckets(agg_func, field: str) -> Column:
            values = (
                agg_func([b[field] for b in buckets if b.number > n])
                for n in range(_NUM_LOG2_BUCKETS)
            )
            return lit(list(values)).cast("array<long>")[col("octave")]

        # Compute suffix sums within each log2 bucket, then add the totals of the higher buckets.
        window = Window.partitionBy("octave").orderBy(desc("n_tokens"))
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        n_docs, n_tokens, min_length = (agg.over(window) for agg in aggs)
        next_bucket_min = agg_higher_buckets(
            lambda values: min(values, default=None), "least"
        )
        self.table = counts.select(
            "n_tokens",
            "n_docs",
            coalesce(min_length, next_bucket_min).alias("next_length"),
            (zeroifnull(n_docs) + agg_higher_buckets(sum, "docs")).alias("longer_docs"),
            (zeroifnull(n_tokens) + agg_higher_buckets(sum, "tokens")).alias(
                "longer_tokens"
            ),
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return the nearest-rank quantile of `n_tokens` for each probability (column `share`)."""
        if not all(0 <= p <= 1 for p in probabilities):
            raise ValueError("shares must lie between 0 and 1")
        ranks = [
            max(ceil(Fraction(str(p)) * self.total_docs), 1) for p in probabilities
        ]
        targets = arrays_zip(
            lit(list(probabilities)).cast("array<double>").alias("share"),
            lit(ranks).cast("array<long>").alias("rank"),
        )
        max_rank = self.total_docs - col("longer_docs")
        matches = F.filter(
            targets, lambda x: x["rank"].between(max_rank - col("n_docs") + 1, max_rank)
        )
        return self.table.select(inline(matches), "n_tokens").drop("rank")

    def truncation(self, limits: Sequence[int]) -> DataFrame:
        """Return the number of truncated documents and kept tokens for each `context_limit`."""
        if any(limit < 0 for limit in limits):
            raise ValueError("limits must not be negative")
        is_shortest = col("longer_docs") + col("n_docs") == self.total_docs
        sentinel_row = self.table.filter(is_shortest).select(
            lit(0), lit(0), "n_tokens", lit(self.total_docs), lit(self.total_tokens)
        )

        def is_in_range(limit: Column) -> Column:
            is_below_next = coalesce(limit < col("next_length"), lit(True))
            return (limit >= col("n_tokens")) & is_below_next

        matching_limits = F.filter(lit(list(limits)).cast("array<long>"), is_in_range)
        per_limit = self.table.union(sentinel_row).withColumn(
            "context_limit", explode(matching_limits)
        )
        return per_limit.select(
            "context_limit",
            col("longer_docs").alias("truncated_docs"),
            self._kept_tokens("context_limit"),
        )

    def report(self) -> DataFrame:
        """Return `table` with each length's `quantile` and the tokens kept when truncating to it.

        Up to the next length, each additional token of context keeps `longer_docs` more tokens.
        """
        cumulative_docs = self.total_docs - col("longer_docs")
        return self.table.select(
            "*",
            (cumulative_docs / max(self.total_docs, 1)).alias("quantile"),
            self._kept_tokens("n_tokens"),
            lit(self.total_docs).cast("long").alias("total_docs"),
            lit(self.total_tokens).cast("long").alias("total_tokens"),
        )

    def _kept_tokens(self, limit_col: str) -> Column:
        dropped_tokens = col("longer_tokens") - col(limit_col) * col("longer_docs")
        return (self.total_tokens - dropped_tokens).alias("kept_tokens")


def token_length_report(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return the document length histogram with totals, quantiles and totals after truncation."""
    docs = read_table(spark, data_dir, "documents")
    return LengthHistogram(docs, PieceModel.load(model).count("text")).report()
