"""Exact substring deduplication across documents, using suffix arrays.

Passages are partitioned so that all copies of a window land in the same shard (see `passages`).
Each shard's suffix array is built by external induced sorting, which makes equal windows adjacent.
"""

from collections.abc import Iterator
from math import ceil
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sha2,
    size,
    when,
    xxhash64,
)

from stallwatch import files
from stallwatch.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    unpack_lists,
)
from stallwatch.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    total_span_length,
    hash128,
    document_key,
    merge_spans,
    read_table,
    materialize_with_cleanup,
    utf8,
)
from stallwatch.llm.induced_sorting import MAX_LCP, build_suffix_array
from stallwatch.llm.passages import reroute_passages, find_shared_passages
from stallwatch.llm.spilling import SpillStore
from stallwatch.operators.joins import lookup
from stallwatch.workspace import drop_materialized, new_scratch_path

WINDOW_BYTES = 50
SHARD_BYTES = 1 << 22

_SHARDS_PER_ROUTE = 4
_NO_DOCUMENT = np.iinfo(np.int32).max


def dedup_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    shard_bytes: int = SHARD_BYTES,
    store: SpillStore | None = None,
) -> DataFrame:
    """Remove every run of `window` UTF-8 bytes that also occurs under a smaller `doc_id`.

    Matches are computed on the original input, may overlap and never cross document boundaries.
    Duplicates within a document, or among rows with the same id, are kept. Null text is treated as
    empty.

    Returns one row per input row with `doc_id`, `n_bytes`, the removed `spans` (maximal, half-open,
    zero-based) and the `kept` bytes. A span boundary may split a multi-byte character.

    Sorting spills to `store`, which defaults to the shared scratch directory if it is locally
    mounted. Otherwise sorting runs in memory and uses about 40 times `shard_bytes`.
    """
    if not 0 < window <= MAX_LCP:
        raise ValueError(f"a window has 1 to {MAX_LCP} bytes")
    store = store or SpillStore(_get_local_scratch_dir(docs.sparkSession))
    duplicate_spans = _find_duplicate_spans(docs, window, shard_bytes, store)
    texts = docs.select("doc_id", *document_key(), utf8("text").alias("text"))
    deduped_text = arrow_udf(_remove_spans, "binary")(
        when(isnotnull("spans"), col("text")), "spans"
    )
    return texts.join(duplicate_spans, DOCUMENT_KEY_COLUMNS, "left").select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        when(isnull("spans"), col("text")).otherwise(deduped_text).alias("kept"),
    )


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicated byte count and the SHA-256 of its remaining text."""
    return dedup_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _find_duplicate_spans(
    docs: DataFrame, window: int, shard_bytes: int, store: SpillStore
) -> DataFrame:
    passages, distinct_passages, route_sizes = _build_balanced_routes(
        docs, window, shard_bytes
    )
    candidate_routes = route_sizes.filter("passages > 1")
    num_shards = ceil(
        (candidate_routes.agg(F.sum("bytes")).first()[0] or 1) / shard_bytes
    )

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_shard(batches, window, store)

    matches = materialize_with_cleanup(
        lookup(distinct_passages, candidate_routes, "route", "left_semi")
        .withColumn("shard", pmod(xxhash64("route"), lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(find_matches, "key binary, begin long, end long")
    )

    # Identical passages are sorted only once, for their first document; later copies are removed whole.
    occurrences = passages.select(
        *DOCUMENT_KEY_COLUMNS,
        "start",
        hash128("passage").alias("key"),
        length("passage").alias("size"),
    )
    first_ids = distinct_passages.groupBy("key").agg(
        F.min("first_id").alias("first_id")
    )
    occurrences = materialize_with_cleanup(lookup(occurrences, first_ids, "key"))
    full_matches = occurrences.filter("id > first_id").selectExpr(
        *DOCUMENT_KEY_COLUMNS, "start", "start + size AS end"
    )
    partial_matches = lookup(occurrences.filter("id = first_id"), matches, "key")
    spans = full_matches.union(
        partial_matches.selectExpr(
            *DOCUMENT_KEY_COLUMNS, "start + begin", "start + end"
        )
    )
    merged_spans = materialize_with_cleanup(merge_spans(spans, DOCUMENT_KEY_COLUMNS))
    drop_materialized(passages, distinct_passages, route_sizes, matches, occurrences)
    return merged_spans


def _build_balanced_routes(
    docs: DataFrame, window: int, shard_bytes: int
) -> tuple[DataFrame, ...]:
    """Return all passages, the distinct passages, and the size of each route.

    A skewed route that would fill many shards is split by minimizer and, if still too large, into
    single windows, leaving one distinct window per route.
    """
    passages = materialize_with_cleanup(find_shared_passages(docs, window, shard_bytes))
    seed_lengths = [ceil(window / 2), window]
    while True:
        distinct_passages = passages.groupBy("route", "passage").agg(
            F.min("id").alias("first_id")
        )
        distinct_passages = materialize_with_cleanup(
            distinct_passages.withColumn("key", hash128("passage"))
        )
        size_aggs = F.sum(length("passage")).alias("bytes"), count("*").alias(
            "passages"
        )
        route_sizes = materialize_with_cleanup(
            distinct_passages.groupBy("route").agg(*size_aggs)
        )
        skewed_routes = route_sizes.filter(
            col("bytes") > _SHARDS_PER_ROUTE * shard_bytes
        )
        if not seed_lengths or skewed_routes.isEmpty():
            return passages, distinct_passages, route_sizes
        skewed_passages = lookup(passages, skewed_routes, "route", "left_semi")
        rerouted = reroute_passages(skewed_passages, window, seed_lengths.pop(0))
        balanced = materialize_with_cleanup(
            lookup(passages, skewed_routes, "route", "left_anti").unionByName(rerouted)
        )
        drop_materialized(passages, distinct_passages, route_sizes)
        passages = balanced


def _search_shard(
    batches: Iterator[pa.RecordBatch], window: int, store: SpillStore
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges of a shard's passages that also occur in an earlier document's passage."""
    keys, doc_ids, lengths = [], [], []

    def iter_passage_bytes() -> Iterator[np.ndarray]:
        for batch in batches:
            batch_offsets, data = unpack_lists(batch["passage"], np.uint8)
            keys.extend(batch["key"].to_pylist())
            doc_ids.extend(batch["first_id"].to_pylist())
            lengths.extend(np.diff(batch_offsets).tolist())
            yield data

    text = store.join(iter_passage_bytes(), np.uint8)
    offsets = lengths_to_offsets(lengths)
    passage_ranks = np.unique(doc_ids, return_inverse=True)[1]
    doc_ranks = store.array(len(text), np.int32)
    for block in store.blocks(len(text)):
        passage_idx = lengths_to_parent_indices(
            np.diff(offsets.clip(block.start, block.stop))
        )
        window_fits = (
            np.arange(block.start, block.stop) + window <= offsets[passage_idx + 1]
        )
        doc_ranks[block] = np.where(
            window_fits, passage_ranks[passage_idx], _NO_DOCUMENT
        )

    is_duplicate = _flag_duplicate_windows(text, doc_ranks, window, store)
    for block in store.blocks(len(text)):
        starts = np.flatnonzero(is_duplicate[block]) + block.start
        passage_idx = np.searchsorted(offsets, starts, "right") - 1
        is_gap = np.diff(starts + passage_idx, prepend=-2, append=-2) != 1
        begins, ends, passage_idx = (
            starts[is_gap[:-1]],
            starts[is_gap[1:]] + window,
            passage_idx[is_gap[:-1]],
        )
        span_keys = pa.array([keys[i] for i in passage_idx], pa.binary())
        columns = [
            span_keys,
            begins - offsets[passage_idx],
            ends - offsets[passage_idx],
        ]
        yield pa.record_batch(columns, ["key", "begin", "end"])


def _flag_duplicate_windows(
    text: np.ndarray, doc_ranks: np.ndarray, window: int, store: SpillStore
) -> np.ndarray:
    """Return a mask of the positions whose window also occurs in a document with a lower rank."""
    suffix_array, lcp = build_suffix_array(text, window, store)

    def iter_suffix_blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of sorted suffix positions and group ids; equal windows share a group."""
        next_group_id = 0
        for block in store.blocks(len(text)):
            group_ids = lengths_to_offsets(lcp[block] < window) + next_group_id
            yield suffix_array[block].astype(np.int64), group_ids[:-1]
            next_group_id = group_ids[-1]

    min_ranks = store.array(len(text), np.int32)
    is_duplicate = store.array(len(text), bool)
    min_ranks[:] = _NO_DOCUMENT
    for positions, group_ids in iter_suffix_blocks():
        np.minimum.at(min_ranks, group_ids, doc_ranks[positions])
    for positions, group_ids in iter_suffix_blocks():
        ranks = doc_ranks[positions]
        is_duplicate[
            positions.compress((ranks > min_ranks[group_ids]) & (ranks != _NO_DOCUMENT))
        ] = True
    return is_duplicate


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict] | None) -> bytes:
        offsets = [
            0,
            *(offset for span in text_spans or () for offset in span.values()),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )

    return pa.array(
        map(remove_from_text, as_bytes(texts), spans.to_pylist()), pa.binary()
    )


def _get_local_scratch_dir(spark: SparkSession) -> str | None:
    fs, path = files.resolve_path(spark, new_scratch_path(spark, "sorting"))
    uri = urlparse(fs.makeQualified(path).toUri().toString())
    return unquote(uri.path) if uri.scheme == "file" else None
