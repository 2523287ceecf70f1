"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from stallwatch.llm import jaccard_join
from stallwatch.llm.count_tree import CountTree
from stallwatch.llm.frames import in_tiles
from stallwatch.llm.jaccard_join import (
    near_duplicate_classes,
    find_similar_pairs,
    cluster_near_duplicates,
    drop_near_duplicates,
)
from stallwatch.llm.shingles import ShingleSets, Similarity
from tests.llm.support import (
    assert_matches_sql,
    create_documents_df,
    later_id,
    make_edge_case_documents,
    generate_text,
)
from tests.support import bag, get_final_plan


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def compute_similar_pairs(
    texts: list, similarity: Similarity
) -> dict[tuple[int, int], float]:
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    return {
        (a, b): len(set_a & set_b) / len(set_a | set_b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and 100 * len(set_a & set_b) >= similarity.percent * len(set_a | set_b)
    }


def brute_force_dedup(docs: list[tuple], similarity: Similarity) -> list[tuple]:
    clusters = [{i} for i in range(len(docs))]
    for a, b in compute_similar_pairs([text for _, text in docs], similarity):
        for member in (merged := clusters[a] | clusters[b]):
            clusters[member] = merged
    min_ids = [
        min((docs[member][0] for member in members), key=later_id)
        for members in clusters
    ]
    return [
        (doc_id, len(shingles(text, similarity.words)), min_id)
        for (doc_id, text), min_id in zip(docs, min_ids)
    ]


def generate_mutated_texts(seed: int) -> list[str]:
    """Generate groups of texts, each a few edits from another, many near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for length in (1, 6, 17, 35, 66, 130):
        variants = [generate_text(seed + length, length).split()]
        for _ in range(25):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + length // 40)):
                pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[pos : pos + rng.randrange(3)] = generate_text(
                    rng.randrange(9999), 2
                ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(4, 85), Similarity(1, 50)]
)
@pytest.mark.parametrize("seed", range(4))
def test_candidate_filters_have_no_false_negatives(similarity, seed):
    texts = generate_mutated_texts(seed)
    shingle_sets = ShingleSets([text.encode() for text in texts], similarity)
    (doc_indices, _, slack), (offsets, signatures) = (
        shingle_sets.scales(),
        shingle_sets.signatures(),
    )
    signature_sets = [set(part) for part in np.split(signatures, offsets[1:-1])]
    vectors = shingle_sets.count_vectors(64)
    include_all = np.ones(len(texts), bool)
    candidates = [
        CountTree(vectors).search(vector, similarity, include_all) for vector in vectors
    ]
    for a, b in compute_similar_pairs(texts, similarity):
        assert b in candidates[a] and a in candidates[b]
        assert any(
            len(signature_sets[i] - signature_sets[j]) <= slack[i]
            and len(signature_sets[j] - signature_sets[i]) <= slack[j]
            for i in np.flatnonzero(doc_indices == a)
            for j in np.flatnonzero(doc_indices == b)
        )
    assert sum(map(len, candidates)) < len(texts) ** 2 / 4


@pytest.mark.parametrize("tile_bytes", [1 << 22, 9000])
def test_clusters_match_brute_force(spark, tile_bytes):
    docs = list(enumerate(generate_mutated_texts(7) * 2)) + make_edge_case_documents()
    result = cluster_near_duplicates(
        create_documents_df(spark, docs), tile_bytes=tile_bytes
    )
    assert bag(result) == bag(brute_force_dedup(docs, Similarity()))


def test_chains_and_dense_clusters_need_few_cross_tile_probes(spark, monkeypatch):
    words = [f"w{n}" for n in range(2000)]
    chain = [" ".join(words[4 * step : 4 * step + 100]) for step in range(400)]
    dense_cluster = [f"{generate_text(1, 100)} copy{n}" for n in range(400)]
    probe_counts = []

    def spy_in_tiles(probe_df, *args):
        probe_counts.append(probe_df.count())
        return in_tiles(probe_df, *args)

    monkeypatch.setattr(jaccard_join, "in_tiles", spy_in_tiles)
    result = cluster_near_duplicates(
        create_documents_df(spark, enumerate(chain + dense_cluster)), tile_bytes=20_000
    )
    assert bag(result.drop("n_shingles")) == bag(
        (n, n // 400 * 400) for n in range(800)
    )
    assert sum(probe_counts) < 5 * len(chain)


def generate_near_duplicate_pairs(num_pairs: int) -> list[str]:
    """Generate pairs of texts that differ only in their last word, with a distinct body per pair."""
    bodies = (" ".join(f"p{pair}w{n}" for n in range(200)) for pair in range(num_pairs))
    return [f"{body} {suffix}" for body in bodies for suffix in ("one", "two")]


def test_deduplicates_signatures_shared_by_same_documents(spark):
    docs = create_documents_df(
        spark,
        [*enumerate(generate_near_duplicate_pairs(10) * 2), (None, None), (0, " ")],
    )
    profiles = jaccard_join._build_profiles(docs, Similarity())
    _, shared_signatures = jaccard_join._find_candidates(docs, profiles, Similarity())
    assert list(bag(shared_signatures.select("signature")).values()) == [2] * 10


def test_refetches_only_texts_with_cross_tile_candidates(spark, monkeypatch):
    words = [f"w{n}" for n in range(300)]
    chain = [" ".join(words[4 * step : 4 * step + 100]) for step in range(40)]
    docs = list(enumerate(chain + generate_near_duplicate_pairs(10)))
    fetched_texts = set()
    docs += [(None, chain[3]), (5, chain[5]), (70, None), (71, "")]

    def spy_in_tiles(probe_df, build_df, *args):
        fetched_texts.update(row.text.decode() for row in build_df.collect())
        return in_tiles(probe_df, build_df, *args)

    monkeypatch.setattr(jaccard_join, "in_tiles", spy_in_tiles)
    result = cluster_near_duplicates(
        create_documents_df(spark, docs), tile_bytes=20_000
    )
    assert bag(result) == bag(brute_force_dedup(docs, Similarity()))
    assert fetched_texts and fetched_texts <= set(chain)


def test_merges_only_small_groups_into_their_anchors_group(spark):
    rows = [
        (1, 1, 0.1),
        (2, 1, 0.1),
        (3, 1, 0.1),
        (4, 2, 0.1),
        (5, 3, 0.6),
        (6, 3, 0.6),
    ]
    anchors_df = spark.createDataFrame(rows, "key long, anchor long, load double")
    merged_df = jaccard_join._merge_small_anchor_groups(anchors_df).select(
        "key", "anchor"
    )
    assert dict(merged_df.collect()) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 3, 6: 3}


def test_finds_all_similar_pairs_and_exact_duplicates(spark):
    texts = list(dict.fromkeys(generate_mutated_texts(3)))
    pairs, members = find_similar_pairs(
        create_documents_df(spark, enumerate(texts * 2)), tile_bytes=20_000
    )
    assert bag(pairs) == bag(
        (*pair, jaccard)
        for pair, jaccard in compute_similar_pairs(texts, Similarity()).items()
    )
    assert bag(members) == bag((n, n % len(texts)) for n in range(2 * len(texts)))


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = [f"w{n}" for n in range(25)]
    texts = [" ".join(words[:20]), " ".join(words[:24]).upper(), " ".join(words[4:])]
    docs = create_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (7, None), (8, None)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 7, 8]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_sql(spark, sample_dir):
    result = near_duplicate_classes(spark, sample_dir)
    assert_matches_sql(result, "near_duplicate_classes", sample_dir)


def test_signature_generation_uses_one_python_worker_per_task(spark):
    docs = create_documents_df(spark, [(1, generate_text(1, 40)), (2, None), (3, " ")])
    signatures_df = jaccard_join._explode_signatures(
        docs.selectExpr("doc_id AS key", "text"), Similarity()
    )
    assert get_final_plan(signatures_df).count("ArrowEvalPython") == 1
    assert {row.key for row in signatures_df.collect()} == {1}
