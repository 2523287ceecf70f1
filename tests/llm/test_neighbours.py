"""Tests for multi-probe LSH search against brute-force k-NN."""

from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from stallwatch.llm.neighbours import (
    HashFamily,
    VectorIndex,
    measure_recall,
    nearest_embeddings,
)
from tests.llm.support import table
from tests.support import bag


def vectors(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<float>")


def brute_force_knn(
    points: dict[int, np.ndarray], query_ids, k: int = 10
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        candidates = [
            (np.linalg.norm(point - points[query_id]), vec_id)
            for vec_id, point in points.items()
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, float(distance))
            for rank, (distance, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return neighbours


def test_probes_are_ordered_by_distance_to_bucket_boundaries():
    family = HashFamily(np.eye(3)[:, None], np.zeros((1, 3)), width=1.0, probes=12)
    point = np.array([0.1, 0.35, 0.77])

    def score_perturbation(deltas: tuple) -> float:
        return sum(
            {-1: coord, 0: 0, 1: 1 - coord}[delta] ** 2
            for delta, coord in zip(deltas, point)
        )

    perturbed_points = (
        point + sorted(product((-1, 0, 1), repeat=3), key=score_perturbation)[:12]
    )
    assert (
        family.probe_sequence(point[None]).tolist()
        == family.buckets(perturbed_points).T.tolist()
    )


def test_recall_and_exact_scores_on_sample_embeddings(spark, large_dir):
    rows = pq.read_table(f"{large_dir}/embeddings.parquet").to_pylist()
    points = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    exact_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(points, list(points)[::100])
    }
    results = nearest_embeddings(spark, large_dir).collect()
    assert len(results) == len(exact_pairs)
    assert len(
        {(row.query_id, row.vec_id) for row in results} & exact_pairs
    ) >= 0.9 * len(exact_pairs)
    for row in results:
        distance = np.linalg.norm(points[row.query_id] - points[row.vec_id])
        assert row.score == pytest.approx(distance, rel=1e-12)


def test_tiling_and_many_duplicate_vectors_preserve_recall(spark):
    grid = np.random.default_rng(0).integers(1, 6, (200, 3)).astype(float)
    points = dict(enumerate([*grid, *[grid[0]] * 100]))
    vectors_df = vectors(
        spark, [(vec_id, list(point)) for vec_id, point in points.items()]
    )
    index = VectorIndex(vectors_df, tile=90)
    queries_df = vectors_df.filter("vec_id % 7 = 0")
    exact_df = index.search_exactly(queries_df)
    assert bag(exact_df) == bag(brute_force_knn(points, range(0, 300, 7)))
    assert (
        measure_recall(index.search(queries_df, index.tune(queries_df)), exact_df)
        >= 0.9
    )


def test_handles_invalid_vectors_and_fewer_than_k_candidates(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [-inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [(1, [1.0, 0.0])] * 2 + [
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (4, [2.0**100, 0.0]),
    ]
    vectors_df = vectors(
        spark, [*enumerate(invalid_vectors, 10), (None, [1.0, 0.0]), *valid_rows]
    )
    index = VectorIndex(vectors_df)
    points = {vec_id: np.array(point) for vec_id, point in valid_rows}
    assert bag(index.search(vectors_df, index.tune(vectors_df))) == bag(
        brute_force_knn(points, points)
    )
    empty_df = vectors(spark, [])
    index = VectorIndex(empty_df)
    assert index.search(empty_df, index.tune(empty_df)).isEmpty()
