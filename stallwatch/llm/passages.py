"""Split a corpus into passages so that identical byte windows get the same shuffle key (`route`).

A window's minimiser, the minimum hash of its shorter substrings, depends only on its bytes
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). If a minimiser occurs in only one document, its
windows cannot appear in another. Otherwise their route is derived from one of the documents that
contain it. Adjacent windows usually get the same route, so they are shuffled as a single passage.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, xxhash64

from stallwatch.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    iter_chunks,
    sliding_uint64_view,
    mix64,
    lengths_to_parent_indices,
    pack_lists,
    concat_ranges,
    find_run_starts,
    unpack_lists,
)
from stallwatch.llm.frames import DOCUMENT_KEY_COLUMNS, document_key, utf8

PASSAGE_WINDOWS = 1024

_PASSAGE_SCHEMA = "id long, text_hash long, start long, route long, passage binary"
_HASH_BATCH_SIZE = 1 << 15
_NO_ROUTE = -1


def find_shared_passages(
    docs_df: DataFrame, window_size: int, bin_bytes: int
) -> DataFrame:
    """Return passages covering every window that may occur in more than one document.

    Documents are hash-partitioned into bins of about `bin_bytes`. Each bin sends one 6-byte entry
    per distinct minimiser to the cell (hash partition) that owns it, and receives the routes of the
    minimisers that also occur in other bins.
    """
    texts_df = docs_df.select(
        *document_key(), lit(0).alias("start"), utf8("text").alias("passage")
    )
    texts_df = texts_df.filter(length("passage") >= window_size)
    num_bins = ceil(
        (texts_df.agg(F.sum(length("passage"))).first()[0] or 1) / bin_bytes
    )
    num_cells = ceil(num_bins / 4)
    seed = ceil(window_size * 0.64)

    def extract_minimisers(
        rows: pa.Table,
    ) -> tuple["_Minimisers", np.ndarray, np.ndarray]:
        """Return the minimisers, their keys (cell id plus 32 hash bits) and their document routes."""
        minimisers = _Minimisers(
            rows.sort_by([(name, "ascending") for name in DOCUMENT_KEY_COLUMNS]),
            window_size,
            seed,
        )
        hashes = mix64(minimisers.hashes)
        keys = ((hashes >> 32) * num_cells >> 32 << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )
        return (
            minimisers,
            keys,
            rows["bin"][0].as_py() << 16 | minimisers.owners & 0xFFFF,
        )

    def build_key_reports(rows: pa.Table) -> pa.Table:
        _, keys, routes = extract_minimisers(rows)
        order = np.argsort(keys)
        run_starts = find_run_starts(keys := keys[order])
        keys = keys[run_starts]
        routes = np.minimum.reduceat(routes[order], run_starts)
        columns = {"keys": keys.astype(np.uint32), "routes": routes.astype(np.uint16)}
        reports = _pack_by_destination("cell", keys >> 32, columns)
        return reports.append_column("bin", pa.repeat(rows["bin"][0], len(reports)))

    def split_passages(rows: pa.Table, shared_entries: pa.Table) -> pa.Table:
        minimisers, keys, routes = extract_minimisers(rows)
        shared_keys, shared_routes = (
            unpack_lists(shared_entries[c], np.int64)[1] for c in ("keys", "routes")
        )
        source_ids = np.append(minimisers.owners, np.full(len(shared_keys), -1))
        routes = _resolve_routes(
            np.append(keys, shared_keys), np.append(routes, shared_routes), source_ids
        )
        return minimisers.passages(routes[: len(keys)])

    def partition_by_bin() -> DataFrame:
        binned_df = texts_df.toDF(*texts_df.columns)
        binned_df = binned_df.withColumn(
            "bin", pmod(xxhash64(*DOCUMENT_KEY_COLUMNS), lit(num_bins))
        )
        return binned_df.repartition("bin").dropDuplicates(
            ["bin", *DOCUMENT_KEY_COLUMNS]
        )

    payload_schema = "keys binary, routes binary"
    reports_df = (
        partition_by_bin()
        .groupBy("bin")
        .applyInArrow(build_key_reports, f"cell long, {payload_schema}, bin long")
    )
    shared_keys_df = reports_df.groupBy("cell").applyInArrow(
        _route_shared_keys, f"bin long, {payload_schema}"
    )
    return (
        partition_by_bin()
        .groupBy("bin")
        .cogroup(shared_keys_df.groupBy("bin"))
        .applyInArrow(split_passages, _PASSAGE_SCHEMA)
    )


def reroute_passages(passages_df: DataFrame, window_size: int, seed: int) -> DataFrame:
    """Reassign the same windows to finer routes, one per minimiser of `seed`-byte substrings."""

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["passage"]):
                minimisers = _Minimisers(pa.table(batch[chunk]), window_size, seed)
                yield from minimisers.passages(
                    (mix64(minimisers.hashes) >> 1).view(np.int64)
                ).to_batches()

    return passages_df.mapInArrow(split_passages, _PASSAGE_SCHEMA)


class _Minimisers:
    """Run-length encoded minimisers of passages; windows in `starts[i]:ends[i]` have `hashes[i]`."""

    def __init__(self, rows: pa.Table, window_size: int, seed: int):
        texts = as_bytes(rows["passage"])
        self.rows = rows
        self.window = window_size
        self.origins = lengths_to_offsets(list(map(len, texts)))
        self.data = b"".join([*texts, bytes(window_size + 8)])
        data = np.frombuffer(self.data, np.uint8)
        total_bytes = self.origins[-1]
        start_limits = self.origins[1:] - window_size + 1
        is_boundary = np.zeros(total_bytes + 1, bool)
        is_boundary[self.origins] = is_boundary[start_limits] = is_boundary[
            ::_HASH_BATCH_SIZE
        ] = True
        starts, hashes = [], []
        for batch_start in range(0, total_bytes, _HASH_BATCH_SIZE):
            batch_end = min(batch_start + _HASH_BATCH_SIZE, total_bytes)
            min_hashes = _compute_minimisers(
                data[batch_start : batch_end + window_size + 7], window_size, seed
            )[: batch_end - batch_start]
            is_run_start = is_boundary[batch_start:batch_end]
            is_run_start[1:] |= min_hashes[1:] != min_hashes[:-1]
            run_starts = np.flatnonzero(is_run_start)
            starts.append(run_starts + batch_start)
            hashes.append(min_hashes[run_starts])
        starts = np.concatenate([*starts, [total_bytes]])
        row_indices = lengths_to_parent_indices(
            np.diff(np.searchsorted(starts, self.origins))
        )
        valid_runs = np.flatnonzero(starts[:-1] < start_limits[row_indices])
        self.starts = starts[valid_runs]
        self.ends = starts[valid_runs + 1]
        self.owners = row_indices[valid_runs]
        self.hashes = np.concatenate(hashes)[valid_runs]

    def passages(self, routes: np.ndarray) -> pa.Table:
        """Merge adjacent runs with the same route into passages of up to `PASSAGE_WINDOWS` windows."""
        first_runs = find_run_starts(routes, self.owners)
        starts, ends = (
            self.starts[first_runs],
            self.ends[np.append(first_runs[1:], len(routes)) - 1],
        )
        passage_counts = -((starts - ends) // PASSAGE_WINDOWS) * (
            routes[first_runs] != _NO_ROUTE
        )
        span_indices = lengths_to_parent_indices(passage_counts)
        starts = (
            starts[span_indices] + concat_ranges(0, passage_counts) * PASSAGE_WINDOWS
        )
        ends = (
            np.minimum(ends[span_indices], starts + PASSAGE_WINDOWS) + self.window - 1
        )
        row_indices = self.owners[first_runs[span_indices]]
        texts = [
            self.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return pa.table(
            {
                **{
                    name: self.rows[name].take(row_indices)
                    for name in DOCUMENT_KEY_COLUMNS
                },
                "start": self.rows["start"].to_numpy()[row_indices]
                + starts
                - self.origins[row_indices],
                "route": routes[first_runs[span_indices]],
                "passage": pa.array(texts, pa.binary()),
            }
        )


def _compute_minimisers(data: np.ndarray, window_size: int, seed: int) -> np.ndarray:
    """Return the minimiser of the window at each position.

    Both the substring hash and the sliding minimum are computed by repeatedly doubling their span.
    """
    span = min(seed, 8)
    hashes = mix64(sliding_uint64_view(data) << 8 * (8 - span))
    while step := min(span, seed - span):
        hashes = mix64(hashes[:-step]) + hashes[step:]
        span = span + step
    span = 1
    while step := min(span, window_size - seed + 1 - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _resolve_routes(
    keys: np.ndarray, routes: np.ndarray, source_ids: np.ndarray
) -> np.ndarray:
    """Return the minimum route of each entry's key, or `_NO_ROUTE` if the key has one source."""
    order = np.argsort(keys)
    is_duplicate = np.diff(keys[order]) == 0
    order = order.compress(
        np.append(is_duplicate, False) | np.append(False, is_duplicate)
    )
    run_starts = find_run_starts(keys[order])
    source_ids = source_ids[order]
    is_shared = np.minimum.reduceat(source_ids, run_starts) != np.maximum.reduceat(
        source_ids, run_starts
    )
    min_routes = np.where(
        is_shared, np.minimum.reduceat(routes[order], run_starts), _NO_ROUTE
    )
    resolved_routes = np.full(len(keys), _NO_ROUTE)
    resolved_routes[order] = np.repeat(
        min_routes, np.diff(run_starts, append=len(order))
    )
    return resolved_routes


def _route_shared_keys(reports: pa.Table) -> pa.Table:
    """Return, per bin, the routes of its keys in this cell that also occur in another bin."""
    offsets, keys = unpack_lists(reports["keys"], np.uint32)
    bin_ids = np.repeat(reports["bin"].to_numpy(), np.diff(offsets))
    routes = _resolve_routes(
        keys, bin_ids << 16 | unpack_lists(reports["routes"], np.uint16)[1], bin_ids
    )
    shared_indices = np.flatnonzero(routes != _NO_ROUTE)
    keys = reports["cell"][0].as_py() << 32 | keys[shared_indices].astype(np.int64)
    return _pack_by_destination(
        "bin", bin_ids[shared_indices], {"keys": keys, "routes": routes[shared_indices]}
    )


def _pack_by_destination(
    destination_col: str, destinations: np.ndarray, columns: dict[str, np.ndarray]
) -> pa.Table:
    """Return one row per run of equal destinations, packing its slice of each column as binary."""
    run_starts = find_run_starts(destinations)
    offsets = np.append(run_starts, len(destinations))
    return pa.table(
        {
            destination_col: destinations[run_starts],
            **{c: pack_lists(offsets, v) for c, v in columns.items()},
        }
    )
