"""Build suffix and LCP (longest common prefix) arrays by external-memory induced sorting.

Based on Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory" (2013). A
suffix is L-type if it is greater than the next suffix in the text, and S-type otherwise; an LMS
(leftmost S-type) suffix is an S-type suffix preceded by an L-type one. Given the sorted LMS
suffixes, an ascending pass induces the order of the L-type suffixes and a descending pass that of
the S-type suffixes. The same two passes name the LMS substrings, and the reduced string of names is
then sorted recursively.

Priority queues and arrays are backed by a `SpillStore`, so only blocks of them are held on the
heap. Symbols are read from the memory-mapped text instead of being stored in the queue entries.
"""

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np

from stallwatch.llm.arrays import (
    sliding_uint64_view,
    lengths_to_parent_indices,
    find_run_starts,
)
from stallwatch.llm.spilling import SpillingQueue, SpillStore

MAX_SYMBOLS = (1 << 31) - 4
MAX_LCP = 254

_MAX_SYMBOL_VALUE = (1 << 30) - 1


def build_suffix_array(
    text: np.ndarray, max_lcp: int, store: SpillStore
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of a byte array and each suffix's LCP with the next in sorted order.

    LCP values are capped at `max_lcp`; the last one is 0.
    """
    if len(text) > MAX_SYMBOLS or not 0 < max_lcp <= MAX_LCP:
        raise ValueError(f"at most {MAX_SYMBOLS} bytes, and a limit of 1 to {MAX_LCP}")
    if not len(text):
        return np.zeros(0, np.int32), np.zeros(0, np.uint8)
    compute_lcp = _make_lcp_function(text, max_lcp, store)
    lms_positions = _sort_lms_suffixes(text, store)
    lcps = store.array(len(lms_positions), np.uint8)
    for block in store.blocks(len(lms_positions) - 1):
        lcps[1:][block] = compute_lcp(lms_positions[block], lms_positions[1:][block])
    suffixes, lcps, _ = _induced_sort(
        text, lms_positions, lcps, lambda: _LcpPropagator(compute_lcp, max_lcp), store
    )
    return suffixes[::-1], lcps[::-1]


class _NamePropagator:
    """Propagates the name (lexicographic rank) of the inducing suffix.

    Adjacent entries with equal keys and equal propagated names are assigned the same new name.
    """

    dtype = np.int32

    def __init__(self):
        self.previous, self.name = None, 0

    def values(
        self, keys: np.ndarray, positions: np.ndarray, payloads: np.ndarray
    ) -> np.ndarray:
        names = np.empty(len(keys), self.dtype)
        names[0] = self.name + ((keys.item(0), payloads.item(0)) != self.previous)
        names[1:] = (keys[1:] != keys[:-1]) | (payloads[1:] != payloads[:-1])
        np.add.accumulate(names, out=names)
        self.previous, self.name = (keys.item(-1), payloads.item(-1)), names.item(-1)
        return names

    def carry(
        self, values: np.ndarray, sources: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        return values.take(sources)


class _LcpPropagator:
    """Propagates each entry's LCP with the previous entry of the same key.

    That LCP is one more than the minimum LCP between the two suffixes that induced them. Only the
    first entry of each key is compared with its predecessor by reading the text.
    """

    dtype = np.uint8

    def __init__(self, compute_lcp: Callable, max_lcp: int):
        self.compare, self.limit = compute_lcp, max_lcp
        self.key = self.start = -1
        self.least_since = np.zeros(256, np.uint8)

    def values(
        self, keys: np.ndarray, positions: np.ndarray, payloads: np.ndarray
    ) -> np.ndarray:
        lcps = payloads.astype(np.uint8)
        if keys[-1] != self.key:
            run_starts = np.flatnonzero(np.diff(keys, prepend=self.key))
            lcps[run_starts] = self.compare(
                positions[run_starts], np.append(self.start, positions)[run_starts]
            )
            lcps[0] *= self.start >= 0
        self.key, self.start = keys[-1], positions[-1]
        return lcps

    def carry(
        self, values: np.ndarray, sources: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        run_starts = find_run_starts(keys)
        symbols = keys[run_starts] >> 1 & 255
        # Compute range minima per key by splitting the batch after each of the key's sources.
        # Both ends are padded with MAX_LCP, which does not affect the minimum.
        padded = np.full(len(values) + 3, MAX_LCP, np.uint8)
        padded[1:-2] = values
        slots = np.arange(len(keys)) + 2 * lengths_to_parent_indices(
            np.diff(run_starts, append=len(keys))
        )
        last_slots = slots[np.append(run_starts, len(keys))[1:] - 1]
        boundaries = np.zeros(len(keys) + 2 * len(run_starts), np.int64)
        boundaries[slots + 1], boundaries[last_slots + 2] = sources + 2, len(padded) - 1
        range_minima = np.minimum.reduceat(padded, boundaries)
        source_lcps = range_minima[slots]
        source_lcps[run_starts] = np.minimum(
            source_lcps[run_starts], self.least_since[symbols]
        )
        np.minimum(self.least_since, values.min(), out=self.least_since)
        self.least_since[symbols] = range_minima[last_slots + 1]
        return np.minimum(source_lcps + 1, self.limit)


def _induced_sort(
    text: np.ndarray,
    lms_positions: np.ndarray,
    payloads: np.ndarray,
    make_propagator: Callable,
    store: SpillStore,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run both passes; return all suffixes in descending order, their values and an S-type mask."""
    size = len(text)
    front_size = min(isqrt(size) * (16 if text.itemsize == 1 else 4), store.items)

    def ascending_key(positions: np.ndarray) -> np.ndarray:
        return np.left_shift(text.take(positions, mode="clip"), 1, dtype=np.int32)

    def descending_key(positions: np.ndarray) -> np.ndarray:
        return 2 * _MAX_SYMBOL_VALUE - ascending_key(positions)

    def push_seeds(
        queue: SpillingQueue, keys: np.ndarray, *columns: np.ndarray
    ) -> None:
        keys, order = _sort_by_key(keys, np.arange(len(keys)))
        queue.push(
            _make_queue_entries(keys, *(column.take(order) for column in columns))
        )

    queue, last_position, zero = (
        SpillingQueue(store, front_size),
        np.array([size - 1]),
        np.zeros(1, int),
    )
    push_seeds(queue, ascending_key(last_position), zero, last_position, zero)
    for block in store.blocks(len(lms_positions)):
        seq_nums = np.arange(block.start, block.stop)
        push_seeds(
            queue,
            ascending_key(lms_positions[block]) + 1,
            seq_nums,
            lms_positions[block],
            payloads[block],
        )
    suffixes, values, is_l_type = _run_induction_pass(
        queue, ascending_key, make_propagator(), size, store
    )

    # In the descending pass a suffix's predecessor is the next greater one, which holds their LCP.
    shift = int(values.dtype == _LcpPropagator.dtype)
    queue = SpillingQueue(store, front_size)
    for block in store.blocks(len(suffixes)):
        ranks = np.flatnonzero(is_l_type[block])[::-1] + block.start
        payloads = values.take(ranks + shift, mode="clip")
        seeds = suffixes.take(ranks)
        push_seeds(queue, descending_key(seeds) + 1, size - ranks, seeds, payloads)
    return _run_induction_pass(queue, descending_key, make_propagator(), size, store)


def _run_induction_pass(
    queue: SpillingQueue,
    key_func: Callable,
    propagator: _NamePropagator | _LcpPropagator,
    size: int,
    store: SpillStore,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one pass: pop each suffix and push the preceding text suffix if that one sorts later.

    Keys are twice the first symbol, plus 1 for a seed. Entries are popped in batches, each limited
    so that no suffix induced by the batch could sort before one of the batch's own entries.
    """
    suffixes, values, is_induced = (
        store.array(size, dtype) for dtype in (np.int32, propagator.dtype, bool)
    )
    num_popped, lookahead = 0, 64
    while (head := queue.head(lookahead)).size:
        keys, positions = _split_uint64(head)[1].copy()
        preceding_keys = key_func(positions - 1)
        sources = ((preceding_keys >= keys) & (positions > 0)).nonzero()[0]
        induced_keys = preceding_keys.take(sources)
        count = keys.searchsorted(induced_keys.min(initial=keys[-1]), "right")
        sources = sources[: sources.searchsorted(count)]
        queue.pop(count)
        keys = keys[:count]
        positions = positions[:count]
        batch = slice(num_popped, num_popped + count)
        batch_values = propagator.values(
            keys, positions, _split_uint64(head[1, :count])[0]
        )
        suffixes[batch], values[batch], is_induced[batch] = (
            positions,
            batch_values,
            keys & 1 == 0,
        )
        keys, sources = _sort_by_key(induced_keys[: len(sources)], sources)
        payloads = propagator.carry(batch_values, sources, keys)
        queue.push(
            _make_queue_entries(
                keys, sources + (num_popped + 1), positions.take(sources) - 1, payloads
            )
        )
        num_popped = num_popped + count
        lookahead = lookahead // 2 + count + 16
    return suffixes[:num_popped], values[:num_popped], is_induced[:num_popped]


def _make_queue_entries(keys, seq_nums, positions, payloads) -> np.ndarray:
    """Pack suffix positions and payloads into entries that sort by key, then by sequence number."""
    entries = np.empty((2, len(keys)), "<i8")
    low, high = _split_uint64(entries)
    high[0], low[0], high[1], low[1] = keys, seq_nums, positions, payloads
    return entries


def _sort_by_key(
    keys: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.empty(len(keys), "<i8")
    low, high = _split_uint64(pairs)
    high[:], low[:] = keys, indices
    pairs.sort()
    return high.copy(), low.astype(np.intp)


def _split_uint64(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return views of the low and high 32 bits of each 64-bit word."""
    halves = words.view("<i4")
    return halves[..., ::2], halves[..., 1::2]


def _iter_lms_positions(text: np.ndarray, store: SpillStore) -> Iterator[np.ndarray]:
    """Yield blocks of LMS positions: where the symbol decreases and next changes by increasing."""
    changes = np.zeros(0, np.int64)
    for block in store.blocks(len(text) - 1):
        block_changes = np.flatnonzero(text[1:][block] != text[block]) + block.start + 1
        changes = np.append(changes[-1:], block_changes)
        is_decrease = text[changes] < text[changes - 1]
        yield changes[:-1].compress(is_decrease[:-1] & ~is_decrease[1:])


def _sort_lms_suffixes(text: np.ndarray, store: SpillStore) -> np.ndarray:
    lms_positions = store.join(_iter_lms_positions(text, store), np.int32)
    if len(lms_positions) < 2:
        return lms_positions
    reduced = store.array(len(lms_positions), np.int32)
    suffixes, classes, is_s_type = (
        a[::-1]
        for a in _induced_sort(text, lms_positions, reduced, _NamePropagator, store)
    )
    names = store.array(len(text) // 2 + 1, np.int32)
    namer = _NamePropagator()
    for block in store.blocks(len(text)):
        positions = suffixes[block].astype(np.int64)
        lms_indices = np.flatnonzero(
            is_s_type[block] & (positions > 0) & (text[positions - 1] > text[positions])
        )
        if len(lms_indices):
            names[positions[lms_indices] // 2] = (
                namer.values(0 * lms_indices, positions, classes[block][lms_indices])
                - 1
            )
    for block in store.blocks(len(lms_positions)):
        reduced[block] = names[lms_positions[block] // 2]
    del suffixes, classes, is_s_type, names
    order = _sort_suffixes(reduced, namer.name, store)
    for block in store.blocks(len(lms_positions)):
        reduced[block] = lms_positions[order[block]]
    return reduced


def _sort_suffixes(
    names: np.ndarray, num_distinct: int, store: SpillStore
) -> np.ndarray:
    if num_distinct == len(names):
        order = store.array(len(names), np.int32)
        for block in store.blocks(len(names)):
            order[names[block]] = np.arange(block.start, block.stop)
        return order
    if len(names) <= store.items // 4:
        return _sort_by_prefix_doubling(names)
    lms_positions = _sort_lms_suffixes(names, store)
    return _induced_sort(
        names,
        lms_positions,
        store.array(len(lms_positions), np.uint8),
        _NamePropagator,
        store,
    )[0][::-1]


def _sort_by_prefix_doubling(names: np.ndarray) -> np.ndarray:
    """Sort suffixes in memory by prefix doubling; the recursion's base case for short strings."""
    ranks, step = names.astype(np.int64) + 1, 1
    while True:
        pairs = ranks << 32
        pairs[:-step] |= ranks[step:]
        order = pairs.argsort()
        ranks[order] = np.cumsum(np.diff(pairs[order], prepend=0) > 0)
        if ranks[order[-1]] == len(names):
            return order
        step *= 2


def _make_lcp_function(text: np.ndarray, max_lcp: int, store: SpillStore) -> Callable:
    """Return a function that computes the LCP of suffix pairs, comparing eight bytes at a time."""
    padded = store.array(len(text) + max_lcp + 8, np.uint8)
    padded[: len(text)] = text
    words = sliding_uint64_view(padded)

    def compute_lcp(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_lengths = np.minimum(len(text) - np.maximum(left, right), max_lcp)
        lcps = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        for offset in range(0, max_lcp, 8):
            diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
            lcps[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            if not len(active := active.compress(diff_bits == 0)):
                break
        return np.minimum(lcps, max_lengths)

    return compute_lcp
