"""Vectorized word tokenization of text batches, with ASCII lowercasing."""

import re
from collections.abc import Sequence

import numpy as np

from stallwatch.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64_view,
    mix64,
    concat_ranges,
)


def make_word_rule(*char_classes: bytes) -> bytes:
    """Build a byte-to-class lookup table; a word is a run of bytes from one of `char_classes`."""

    def classify(byte: int) -> int:
        return next(
            (
                i
                for i, pattern in enumerate(char_classes, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )

    return bytes(map(classify, range(256)))


WHITESPACE_RULE = make_word_rule(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC_RULE = make_word_rule(rb"[0-9a-z\x80-\xFF]")
WORD_PUNCT_RULE = make_word_rule(rb"[0-9a-z\x80-\xFF]", rb"[^\x20\x09-\x0D]")


class TokenizedTexts:
    """A batch of UTF-8 texts split into words.

    `data` holds the concatenated texts and `origins` their start offsets. Word i is
    `data[starts[i]:ends[i]]`, and text j contains the words from `bounds[j]` up to `bounds[j + 1]`.
    """

    def __init__(self, texts: Sequence[bytes], rule: bytes):
        joined = b" ".join([b"", *texts, b" " * 8]).lower()
        byte_classes = np.frombuffer(joined.translate(rule), np.uint8)
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        word_idx = np.flatnonzero(byte_classes[boundaries] > 0)
        self.data = np.frombuffer(joined, np.uint8)
        self.starts = boundaries[word_idx]
        self.ends = boundaries[word_idx + 1]
        self.origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.origins)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        lengths = self.ends - self.starts
        hashes = self._limb_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, num_extra_chunks)
        offsets = concat_ranges(1, num_extra_chunks) << 3
        extra_hashes = self._limb_hashes(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        np.add.at(hashes, word_idx, extra_hashes)
        return hashes

    def _limb_hashes(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        chunks = sliding_uint64_view(self.data)[starts] << (
            (8 - np.minimum(remaining, 8)) << 3
        )
        return mix64(mix64(chunks) + remaining)
