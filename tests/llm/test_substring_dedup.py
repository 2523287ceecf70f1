"""Tests for induced suffix sorting and substring deduplication against brute-force results."""

import heapq
import random
import re
import tracemalloc
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallwatch.llm.induced_sorting import build_suffix_array
from stallwatch.llm.spilling import SpillingQueue, SpillStore
from stallwatch.llm.substring_dedup import dedup_substrings, repeated_substring_report
from tests.llm.support import (
    assert_matches_sql,
    create_documents_df,
    later_id,
    make_edge_case_documents,
    generate_text,
)
from tests.support import bag


def brute_force_dedup(docs: list[tuple], window: int) -> list[tuple]:
    docs, first_seen = [(doc_id, (text or "").encode()) for doc_id, text in docs], {}
    for doc_id, data in sorted(docs, key=lambda doc: later_id(doc[0])):
        for offset in range(len(data) - window + 1):
            first_seen.setdefault(data[offset : offset + window], later_id(doc_id))
    results = []
    for doc_id, data in docs:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if first_seen[data[offset : offset + window]] < later_id(doc_id):
                duplicate_mask[offset : offset + window] = b"x" * window
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return results


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab", b"abaab", b"aaaa"]), max_size=40
    ),
    st.sampled_from([2, 9, 50]),
    st.sampled_from([4, 64, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(fragments, max_lcp, max_items):
    text = b"".join(fragments)
    suffix_array, lcp_array = build_suffix_array(
        np.frombuffer(text, np.uint8), max_lcp, SpillStore(None, max_items)
    )
    suffixes = sorted(text[offset:] for offset in range(len(text)))
    assert [text[offset:] for offset in suffix_array] == suffixes
    adjacent_pairs = pairwise([*suffixes, b""])
    assert lcp_array.tolist() == [
        min(len(commonprefix(pair)), max_lcp) for pair in adjacent_pairs
    ]


def test_queue_preserves_order_when_spilling(tmp_path):
    queue = SpillingQueue(SpillStore(str(tmp_path), 100), front_size=16)
    expected_keys = []
    for batch in np.random.default_rng(0).permutation(3000).reshape(-1, 30):
        queue.push(np.array([np.sort(batch), -np.sort(batch)]))
        expected_keys = list(heapq.merge(expected_keys, sorted(batch)))
        head = queue.head(20)
        assert (
            head.size
            and head[0].tolist()
            == (-head[1]).tolist()
            == expected_keys[: head.shape[1]]
        )
        queue.pop(head.shape[1])
        del expected_keys[: head.shape[1]]
    assert queue.stored and not list(tmp_path.iterdir())


def test_spilling_reduces_peak_memory_when_text_exceeds_budget(tmp_path):
    text = np.frombuffer((generate_text(1, 40_000) * 2).encode(), np.uint8)
    results, peak_bytes = [], []
    for store in (SpillStore(), SpillStore(str(tmp_path), 1 << 14)):
        tracemalloc.start()
        results.append(build_suffix_array(text, 50, store))
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert np.array_equal(*results)
    assert peak_bytes[1] < peak_bytes[0] / 10


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(50, 1 << 22), (50, 600), (6, 4000)]
)
def test_overlapping_documents_match_brute_force(spark, window, shard_bytes):
    rng = random.Random(window)
    source_text = generate_text(0, 150)

    def join_random_substrings() -> str:
        offsets = (rng.randrange(len(source_text)) for _ in range(rng.randint(1, 4)))
        return "#".join(
            source_text[offset : offset + rng.randint(30, 160)] for offset in offsets
        )

    docs = [(doc_id, join_random_substrings()) for doc_id in range(40)] + [
        (doc_id, source_text + str(doc_id)) for doc_id in range(40, 50)
    ]
    result_df = dedup_substrings(create_documents_df(spark, docs), window, shard_bytes)
    assert bag(result_df) == bag(brute_force_dedup(docs, window))


def test_match_requires_fifty_bytes_and_cannot_cross_document_boundaries(spark):
    text = "".join(map(chr, range(40, 120)))
    docs = [
        (1, text[:60]),
        (2, text[60:]),
        (3, text[:49]),
        (4, f"!{text[5:55]}!"),
        (5, text[20:]),
    ]
    matched_df = dedup_substrings(create_documents_df(spark, docs)).filter(
        "size(spans) > 0"
    )
    assert bag(matched_df) == bag([(4, 52, [(1, 51)], b"!!")])


def test_handles_edge_case_documents_with_spilling(spark, tmp_path):
    docs = make_edge_case_documents()
    store = SpillStore(str(tmp_path), 1 << 14)
    assert bag(dedup_substrings(create_documents_df(spark, docs), store=store)) == bag(
        brute_force_dedup(docs, 50)
    )
    assert dedup_substrings(create_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_sql(spark, sample_dir):
    result_df = repeated_substring_report(spark, sample_dir)
    assert_matches_sql(result_df, "repeated_substring_report", sample_dir)
