"""Arrays and a priority queue that spill to disk when they exceed a memory budget."""

import os
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_MERGE_FAN_IN = 8
_SAMPLES = 16


@dataclass(frozen=True)
class SpillStore:
    """Spills arrays of more than `items` elements to memory-mapped temporary files in `folder`.

    Each file is deleted when its array is released or the process exits. If `folder` is None, all
    arrays stay in memory.
    """

    folder: str | None = None
    items: int = 1 << 21

    def array(self, size: int, dtype) -> np.ndarray:
        """Allocate a zero-filled array."""
        if self.folder is None or size <= self.items:
            return np.zeros(size, dtype)
        os.makedirs(self.folder, exist_ok=True)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.memmap(file, dtype, "w+", shape=size).view(np.ndarray)

    def join(self, chunks: Iterable[np.ndarray], dtype) -> np.ndarray:
        """Concatenate the chunks. Only one chunk needs to be in memory at a time."""
        buffer, size = np.zeros(0, dtype), 0
        for chunk in chunks:
            if size + len(chunk) > len(buffer):
                buffer, old_buffer = self.array(2 * size + len(chunk), dtype), buffer
                buffer[:size] = old_buffer[:size]
            buffer[size : size + len(chunk)] = chunk
            size += len(chunk)
        return buffer[:size]

    def blocks(self, size: int) -> Iterator[slice]:
        """Return slices for scanning an array of `size` elements block by block."""
        block_size = max(self.items // 16, 1)
        return (
            slice(start, min(start + block_size, size))
            for start in range(0, size, block_size)
        )


class SpillingQueue:
    """A min-priority queue whose entries are two rows of integers: unique priorities and payloads.

    Roughly the `front_size` smallest entries are kept in a sorted front buffer. The rest are kept
    in sorted runs, which are merged while small and spilled to the store once their total size
    exceeds its budget.
    """

    def __init__(self, store: SpillStore, front_size: int):
        self.store = store
        self.stride = max(front_size // _SAMPLES, 1)
        self.front = np.zeros((2, 0), np.int64)
        self.bound = -1
        self.recent: list[np.ndarray] = []
        self.runs: list[np.ndarray] = []
        self.stored: list[np.ndarray] = []
        self.in_memory = 0

    def push(self, entries: np.ndarray) -> None:
        """Add entries, which must already be sorted by priority."""
        front_count = entries[0].searchsorted(self.bound, "right")
        if front_count:
            self.front = _merge_sorted_runs([self.front, entries[:, :front_count]])
        self.recent.append(entries[:, front_count:])
        self.in_memory += self.recent[-1].size
        if self.in_memory > self.store.items:
            run = _merge_sorted_runs(self.runs + self.recent)
            self.stored.append(self.store.join([run.ravel()], np.int64).reshape(2, -1))
            self.recent, self.runs, self.in_memory = [], [], 0

    def head(self, count: int) -> np.ndarray:
        """Peek at up to `count` smallest entries, in order; empty only if the queue is empty."""
        if not self.front.size:
            self._refill()
        return self.front[:, :count]

    def pop(self, count: int) -> None:
        """Remove the first `count` entries returned by the last call to `head`."""
        self.front = self.front[:, count:]

    def _refill(self) -> None:
        runs = [*self.runs, _merge_sorted_runs([self.front, *self.recent])]
        runs = sorted((run for run in runs if run.size), key=np.size)
        if len(runs) > 2 * _MERGE_FAN_IN:
            runs[:_MERGE_FAN_IN] = [_merge_sorted_runs(runs[:_MERGE_FAN_IN])]
        self.recent, self.runs, self.stored = (
            [],
            runs,
            [run for run in self.stored if run.size],
        )
        runs, stride = self.runs + self.stored, self.stride
        if not runs:
            return
        samples = np.concatenate(
            [run[0, stride - 1 : stride * _SAMPLES : stride] for run in runs]
        )
        if len(samples) < _SAMPLES:
            self.bound = max(run[0, -1] for run in runs)
        else:
            self.bound = np.partition(samples, _SAMPLES - 1)[_SAMPLES - 1]
        split_points = [run[0].searchsorted(self.bound, "right") for run in runs]
        self.front = _merge_sorted_runs(
            [run[:, :split] for run, split in zip(runs, split_points)]
        )
        runs = [run[:, split:] for run, split in zip(runs, split_points)]
        self.runs, self.stored = runs[: len(self.runs)], runs[len(self.runs) :]
        self.in_memory = sum(run.size for run in self.runs)


def _merge_sorted_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Merge sorted runs into one, skipping the sort if their priority ranges do not overlap."""
    runs = (
        sorted((run for run in runs if run.size), key=lambda run: run.item(0))
        or runs[:1]
    )
    if len(runs) == 1:
        return runs[0]
    entries = np.concatenate(runs, axis=1)
    if all(left.item(0, -1) < right.item(0) for left, right in pairwise(runs)):
        return entries
    return entries.take(entries[0].argsort(kind="stable"), axis=1, mode="clip")
