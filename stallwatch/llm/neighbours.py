"""Euclidean nearest-neighbour search using multi-probe p-stable locality-sensitive hashing (LSH).

Based on Datar et al., "Locality-sensitive hashing scheme based on p-stable distributions" (2004),
and Lv et al., "Multi-probe LSH" (2007). Buckets are hash-partitioned into cells of bounded size. A
query is shuffled only to cells that contain a bucket it probes, and each task returns only its
local top k per query.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    forall,
    isnotnull,
    lit,
    mode,
    size,
    xxhash64,
)

from stallwatch.llm.arrays import (
    mix64,
    lengths_to_parent_indices,
    pack_lists,
    concat_ranges,
    find_run_starts,
    unpack_lists,
)
from stallwatch.llm.frames import (
    bounded_sample,
    in_tiles,
    read_table,
    materialize_with_cleanup,
)
from stallwatch.operators.ranking import top_n_per_group

NUM_NEIGHBOURS = 10
QUERY_ID_MODULUS = 100
TILE_COMPONENTS = 1 << 22

_HASH_BATCH_SIZE = 256


@dataclass(frozen=True)
class HashFamily:
    """LSH tables that quantise Gaussian projections (`directions`) into buckets of size `width`."""

    directions: np.ndarray
    shifts: np.ndarray
    width: float
    probes: int

    @classmethod
    def draw(
        cls, dimension: int, num_tables: int, num_projections: int, probes: int
    ) -> "HashFamily":
        """Sample a hash family of width 1. With zero projections, each table has one bucket."""
        rng = np.random.default_rng(0)
        directions = rng.normal(size=(dimension, num_tables, num_projections))
        return cls(directions, rng.random((num_tables, num_projections)), 1.0, probes)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each vector in each table."""
        return self._locate(vectors)[0]

    def probe_sequence(self, vectors: np.ndarray) -> np.ndarray:
        """Return the `probes` buckets, across all tables, likeliest to hold each vector's neighbours.

        The probability that a neighbour lies across a bucket boundary decreases with the squared
        distance to that boundary, so buckets are ordered by the sum of these squared distances.
        """
        buckets, fractions = self._locate(vectors)
        buckets, costs = buckets[..., None], np.zeros((*buckets.shape, 1))
        for axis, stride in enumerate(self._strides().T[1:, :, None]):
            lower_gap = fractions[..., axis, None]
            costs = np.concatenate(
                [costs, costs + lower_gap**2, costs + (1 - lower_gap) ** 2], axis=-1
            )
            buckets = np.concatenate(
                [buckets, buckets - stride, buckets + stride], axis=-1
            )
            buckets, costs = self._cheapest(buckets, costs)
        return self._cheapest(
            buckets.reshape(len(vectors), -1), costs.reshape(len(vectors), -1)
        )[0]

    def _cheapest(
        self, buckets: np.ndarray, costs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(costs, kind="stable")[..., : self.probes]
        return np.take_along_axis(buckets, order, -1), np.take_along_axis(
            costs, order, -1
        )

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projected = np.tensordot(vectors, self.directions, 1) / self.width + self.shifts
        slots, fractions = np.divmod(
            np.nan_to_num(projected).clip(-(2.0**62), 2.0**62), 1
        )
        slots = slots.astype(np.int64).view(np.uint64)
        strides = self._strides()
        return strides[:, 0] + (slots * strides[:, 1:]).sum(axis=-1), fractions

    def _strides(self) -> np.ndarray:
        """Return each table's bucket id at the origin, followed by the id stride of each axis."""
        num_tables, num_projections = self.shifts.shape
        return mix64(1 + np.arange(num_tables * (num_projections + 1))).reshape(
            num_tables, -1
        )


class VectorIndex:
    """Nearest-neighbour index over a DataFrame with the columns `vec_id` and `embedding`.

    A row or query is ignored if its id or vector is null, if the vector is zero or has a null or
    non-finite component, or if its dimension is not the most common one in the index. Rows with the
    same id are deduplicated by keeping the nearest vector. Both search methods return `query_id`,
    `rank` (1-based), `vec_id` and `score` (the exact distance in double precision) for the `k`
    nearest rows other than the query's own id, or all such rows if there are fewer. Ties are broken
    by the smaller id.
    """

    def __init__(
        self,
        vectors_df: DataFrame,
        k: int = NUM_NEIGHBOURS,
        tile: int = TILE_COMPONENTS,
    ):
        valid_df = _filter_valid_vectors(vectors_df)
        self.k = k
        self.dimension = valid_df.agg(mode(size("vector"), True)).first()[0] or 1
        self.tile_rows = ceil(tile / self.dimension)
        # Duplicate vectors tie for every query, so only their k + 1 smallest ids are needed.
        valid_df = valid_df.filter(size("vector") == self.dimension).distinct()
        self.rows = materialize_with_cleanup(
            top_n_per_group(valid_df, "vector", ["id"], k + 1, "copy").drop("copy")
        )
        self.size = self.rows.count()

    def tune(
        self,
        queries_df: DataFrame,
        recall: float = 0.97,
        sample_size: int = 128,
        num_tables: int = 4,
        probes: int = 512,
    ) -> HashFamily:
        """Return the hash family with the smallest bucket width that reaches the target `recall`.

        Recall is measured against brute-force search on a sample of `sample_size` queries.
        """
        if not 0 <= recall <= 1:
            raise ValueError("recall must lie between 0 and 1")
        sample_df = materialize_with_cleanup(
            bounded_sample(self._asked(queries_df), sample_size)
        )
        pairs = (
            self._scan(sample_df)
            .join(sample_df.toDF("query_id", "query"), "query_id")
            .join(self.rows.toDF("vec_id", "vector"), "vec_id")
            .dropDuplicates(["query_id", "vec_id"])
            .toArrow()
        )
        family = HashFamily.draw(
            self.dimension, num_tables, ceil(log2(self.size + 2)), probes
        )
        if not len(pairs):
            return family
        _, first_indices, query_indices = np.unique(
            pairs["query_id"], return_index=True, return_inverse=True
        )
        query_vectors = _to_matrix(pairs["query"])[first_indices]
        neighbour_vectors = _to_matrix(pairs["vector"])
        family = replace(family, width=float(np.median(pairs["score"])) or 1e-3)
        while True:
            probed_buckets = family.probe_sequence(query_vectors)[query_indices]
            neighbour_buckets = family.buckets(neighbour_vectors)
            if (probed_buckets[:, None] == neighbour_buckets[..., None]).any(
                axis=(1, 2)
            ).mean() >= recall:
                return family
            family = replace(family, width=family.width * 1.1)

    def search(self, queries_df: DataFrame, family: HashFamily) -> DataFrame:
        """Return the approximate nearest neighbours found in the probed buckets.

        Queries with fewer than `k` results fall back to exact search.
        """
        valid_queries_df = materialize_with_cleanup(self._asked(queries_df))
        results_df = materialize_with_cleanup(self._visit(valid_queries_df, family))
        complete_ids_df = results_df.filter(col("rank") == self.k).select("query_id")
        fallback_df = materialize_with_cleanup(
            valid_queries_df.join(complete_ids_df.toDF("id"), "id", "left_anti")
        )
        if fallback_df.isEmpty():
            return results_df
        return results_df.join(complete_ids_df, "query_id", "left_semi").unionByName(
            self._scan(fallback_df)
        )

    def search_exactly(self, queries_df: DataFrame) -> DataFrame:
        """Return the exact nearest neighbours by comparing blocks of queries with all rows."""
        return self._scan(self._asked(queries_df))

    def _asked(self, queries_df: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries_df).filter(
            size("vector") == self.dimension
        )

    def _scan(self, queries_df: DataFrame) -> DataFrame:
        return self._visit(queries_df, HashFamily.draw(self.dimension, 1, 0, 1))

    def _visit(self, queries_df: DataFrame, family: HashFamily) -> DataFrame:
        k = self.k
        num_cells = max(ceil(2 * self.size * len(family.shifts) / self.tile_rows), 1)
        tiling_columns = {"salt": xxhash64("id"), "load": lit(1 / self.tile_rows)}
        candidates_df = in_tiles(
            _assign_cells(queries_df, family.probe_sequence, num_cells).withColumns(
                tiling_columns
            ),
            _assign_cells(self.rows, family.buckets, num_cells).withColumns(
                tiling_columns
            ),
            "cell",
            lambda queries, rows: _rerank(queries, rows, k),
            "query_id long, vec_id long, score double",
        )
        deduplicated_df = candidates_df.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        ranked_df = top_n_per_group(
            deduplicated_df, "query_id", ["score", "vec_id"], k, "rank"
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")


def measure_recall(approximate_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours in `approximate_df`, or 1 if `exact_df` is empty."""
    missed_df = exact_df.join(approximate_df, ["query_id", "vec_id"], "left_anti")
    return 1 - missed_df.count() / max(exact_df.count(), 1)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    index = VectorIndex(vectors_df)
    return index.search(queries_df, index.tune(queries_df))


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    return vectors_df.filter(is_valid).selectExpr(
        "CAST(vec_id AS BIGINT) AS id", "embedding AS vector"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)


def _assign_cells(df: DataFrame, hash_fn: Callable, num_cells: int) -> DataFrame:
    """Replicate each row to every `cell` that contains any of its buckets, listed in `buckets`."""

    def explode_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _HASH_BATCH_SIZE):
                chunk = batch.slice(start, _HASH_BATCH_SIZE)
                buckets = np.sort(mix64(hash_fn(_to_matrix(chunk["vector"]))))
                row_indices = np.repeat(np.arange(len(chunk)), buckets.shape[1])
                cell_ids = ((buckets.ravel() >> 32) * num_cells >> 32).astype(np.int64)
                run_starts = find_run_starts(row_indices, cell_ids)
                exploded = chunk.take(row_indices[run_starts]).append_column(
                    "cell", pa.array(cell_ids[run_starts])
                )
                yield exploded.append_column(
                    "buckets", pack_lists(np.append(run_starts, len(cell_ids)), buckets)
                )

    vector_type = df.schema["vector"].dataType.simpleString()
    typed_df = df.select("id", col("vector").cast(vector_type))
    return typed_df.mapInArrow(
        explode_by_cell, f"id long, vector {vector_type}, cell long, buckets binary"
    )


def _rerank(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the `k` nearest rows for each query, among the rows in the buckets it probes."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(rows):
        ids = rows["id"].to_numpy()
        vectors = _to_matrix(rows["vector"])
        offsets, buckets = unpack_lists(rows["buckets"], np.uint64)
        order = np.argsort(buckets)
        buckets = buckets[order]
        row_indices = lengths_to_parent_indices(np.diff(offsets))[order]
        offsets, probes = unpack_lists(queries["buckets"], np.uint64)
        bucket_starts = np.searchsorted(buckets, probes)
        bucket_sizes = np.searchsorted(buckets, probes, "right") - bucket_starts
        query_records = zip(
            queries["id"].to_numpy(), _to_matrix(queries["vector"]), pairwise(offsets)
        )
        for query_id, query_vector, (start, end) in query_records:
            candidates = np.sort(
                row_indices[
                    concat_ranges(bucket_starts[start:end], bucket_sizes[start:end])
                ]
            )
            candidates = candidates[find_run_starts(candidates)]
            candidates = candidates[ids[candidates] != query_id]
            diffs = vectors.take(candidates, axis=0)
            diffs -= query_vector
            distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
            if len(candidates) > k:
                within_cutoff = distances <= np.partition(distances, k - 1)[k - 1]
                candidates = candidates[within_cutoff]
                distances = distances[within_cutoff]
            top_k = np.lexsort((ids[candidates], distances))[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    distances[top_k],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
