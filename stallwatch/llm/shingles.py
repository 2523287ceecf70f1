"""Word shingle sets, with count vectors and signatures built by hashing shingles into buckets."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from stallwatch.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
)
from stallwatch.llm.words import WHITESPACE_RULE, TokenizedTexts


@dataclass(frozen=True)
class Similarity:
    """Texts match if the Jaccard similarity of their `words`-word shingles is at least `percent`."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be 50 to 100 percent"
            )

    def links(self, overlap, left_size, right_size):
        """Return whether two sets of these sizes that share `overlap` shingles meet the threshold."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def slack(self, size):
        """Return the maximum symmetric difference between a set of this size and a matching set."""
        return size * (100 - self.percent) // self.percent


class ShingleSets:
    """The distinct shingles of each text, as sorted 64-bit `hashes` with offsets in `bounds`.

    A text with fewer words than the shingle size yields one shingle containing all its words. A
    text with no words yields none.
    """

    def __init__(self, texts: list[bytes], similarity: Similarity):
        self.similarity = similarity
        shingle_size = similarity.words
        words = TokenizedTexts(texts, WHITESPACE_RULE)
        word_counts = np.diff(words.bounds)
        padded_offsets = lengths_to_offsets(word_counts + shingle_size)
        padded_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
        hashes = padded_hashes[:-shingle_size]
        for shift in range(1, shingle_size):
            hashes = mix64(hashes) + padded_hashes[shift : shift - shingle_size]
        shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        hashes = hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
        offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_indices = find_run_starts(
            hashes, lengths_to_parent_indices(shingle_counts)
        )
        self.hashes = hashes[distinct_indices]
        self.bounds = np.searchsorted(distinct_indices, offsets)
        self.sizes = np.diff(self.bounds)

    def count_vectors(self, num_buckets: int) -> np.ndarray:
        """Return a histogram of each set's shingles over `num_buckets` hash buckets."""
        set_indices = np.arange(len(self.sizes))
        counts, _ = self._group(set_indices, np.full(len(set_indices), num_buckets))
        return counts.astype(np.min_scalar_type(counts.max(initial=0))).reshape(
            -1, num_buckets
        )

    def overlaps(self, set_index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size of one set with each other set. All must be non-empty."""
        set_hashes = self.hashes[self.bounds[set_index] : self.bounds[set_index + 1]]
        other_hashes = self.hashes[
            concat_ranges(self.bounds[other_indices], self.sizes[other_indices])
        ]
        is_shared = (
            set_hashes.take(np.searchsorted(set_hashes, other_hashes), mode="clip")
            == other_hashes
        )
        return np.add.reduceat(
            is_shared,
            lengths_to_offsets(self.sizes[other_indices])[:-1],
            dtype=np.int64,
        )

    def scales(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set index, scale and slack for every scale at which a set may have a match.

        A set's scale is the bit length of its size. Pairs are compared at the smaller set's scale.
        """
        max_scales = np.frexp(self.sizes)[1].astype(np.int64)
        min_scales = np.frexp(-(-self.sizes * self.similarity.percent // 100))[1]
        scale_counts = (max_scales - min_scales + 1) * (self.sizes > 0)
        set_indices = lengths_to_parent_indices(scale_counts)
        scales = concat_ranges(min_scales, scale_counts)
        return (
            set_indices,
            scales,
            self.similarity.slack(
                np.minimum(self.sizes[set_indices], (1 << scales) - 1)
            ),
        )

    def signatures(self) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and signatures (hashes of the largest buckets) for each entry of `scales`.

        Matching sets differ in at most `slack` buckets and rank their identical buckets in the same
        order. So if each emits `slack + margin + 1` signatures, they share more than `margin`, and
        each has at most `slack` that the other lacks.
        """
        set_indices, scales, slack = self.scales()
        max_slack = self.similarity.slack(1 << scales)
        margin = max_slack // 6 + 1
        num_buckets = (max_slack + margin + 1) * 5 // 4
        counts, hashes = self._group(set_indices, num_buckets)
        hash_sums = np.diff(
            np.append(np.uint64(0), np.cumsum(hashes))[lengths_to_offsets(counts)]
        )
        signatures = mix64(concat_ranges(scales << 32, num_buckets)) + hash_sums
        order = np.argsort(
            lengths_to_parent_indices(num_buckets) << 32 | 0xFFFFFFFF - counts,
            kind="stable",
        )
        num_signatures = slack + margin + 1
        return lengths_to_offsets(num_signatures), signatures[
            order[concat_ranges(lengths_to_offsets(num_buckets)[:-1], num_signatures)]
        ].view(np.int64)

    def _group(
        self, set_indices: np.ndarray, num_buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets' concatenated bucket counts and their shingle hashes in the same order."""
        sizes = self.sizes[set_indices]
        bucket_offsets = lengths_to_offsets(num_buckets)
        hashes = self.hashes[concat_ranges(self.bounds[set_indices], sizes)]
        bucket_ids = (hashes >> 32).view(np.int64) * np.repeat(num_buckets, sizes) >> 32
        return (
            np.bincount(
                bucket_ids + np.repeat(bucket_offsets[:-1], sizes),
                minlength=bucket_offsets[-1],
            ),
            hashes,
        )
