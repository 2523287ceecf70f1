"""Column functions for SentencePiece encoding (using streaming Viterbi search) and decoding.

The `sentencepiece` package is used only to read the model file and apply its text normalisation.
Control and user-defined symbols in the input text are treated as ordinary characters.
"""

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, isnotnull, isnull, when
from sentencepiece import SentencePieceProcessor

from stallwatch.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    to_list_array,
    pack_lists,
)
from stallwatch.llm.frames import map_texts, read_table
from stallwatch.llm.viterbi import MergeLattice, SearchState, UnigramLattice

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_SYMBOL = "▁"
SEGMENT_CACHE_SIZE = 750_000

_ENCODE_BYTES = 1 << 20
_DECODE_ROWS = 256
_PAIR_HASH_BITS = 22
_OPENING = 6
_MAX_CACHED_SEGMENT_LENGTH = 64

# Protobuf field numbers and enum values used in the model file.
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
_UNIGRAM, _BYTE_PAIR = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A serialised SentencePiece unigram or byte-pair encoding (BPE) model."""

    content: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a whole text to SentencePiece token ids; empty for empty text, null for null."""
        ids = map_texts(
            text, lambda: Encoder(self.content).encode, "array<int>", _ENCODE_BYTES
        )
        return when(isnotnull(text), ids)

    def count(self, text: Column | str) -> Column:
        """Count tokens without returning their ids from the worker; 0 for null or empty text."""
        return map_texts(
            text, lambda: Encoder(self.content).count, "long", _ENCODE_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text; null for null. Null or out-of-range ids decode as unknown."""

        def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(self.content)
            for batch in batches:
                for start in range(0, len(batch), _DECODE_ROWS):
                    yield decoder.decode(batch.slice(start, _DECODE_ROWS))

        return arrow_udf(apply, "string")(ids)


def encode_documents(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenise each document and return `doc_id`, `ids`, `n_tokens` and `round_trip`.

    A null text has null ids and 0 tokens. `round_trip` indicates whether decoding reproduces the
    text. It is false when the model's normalisation is lossy; for example, U+2581 in a text is
    decoded as a space.
    """

    def make_encode_fn():
        encoder = Encoder(model.content)
        decoder = Decoder(model.content)

        def encode_and_verify(texts: list[bytes]) -> pa.Array:
            ids = encoder.encode(texts)
            matches = [
                decoded == text
                for decoded, text in zip(as_bytes(decoder.decode(ids)), texts)
            ]
            return pa.StructArray.from_arrays(
                [ids, pa.array(matches)], ["ids", "round_trip"]
            )

        return encode_and_verify

    result_schema = "struct<ids: array<int>, round_trip: boolean>"
    encoded_col = map_texts("text", make_encode_fn, result_schema, _ENCODE_BYTES).alias(
        "found"
    )
    return docs_df.select(
        "doc_id", isnull("text").alias("is_null"), encoded_col
    ).selectExpr(
        "doc_id",
        "if(is_null, NULL, found.ids) AS ids",
        "bigint(size(found.ids)) AS n_tokens",
        "found.round_trip",
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the token ids of every document, with a round-trip decoding check."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), PieceModel.load(model_path)
    )


class Encoder:
    """Encodes texts to token ids within a single task.

    If two characters are never adjacent in any piece, every tokenisation has a boundary between
    them. The segments between these boundaries, mostly words, repeat often, so each is encoded once
    and its ids are cached.
    """

    def __init__(self, model_proto: bytes):
        self.model = model = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = list(range(len(model)))
        entries = zip(
            ids,
            model.id_to_piece(ids),
            model.get_score(ids),
            *(f(ids) for f in special_checks),
        )
        vocab = {
            text: (piece_id, score)
            for piece_id, text, score, *flags in entries
            if not any(flags)
        }
        model_type = (
            _read_protobuf_field(
                _read_protobuf_field(model_proto, _TRAINER_SPEC) or b"", _MODEL_TYPE
            )
            or _UNIGRAM
        )
        if model_type not in (_UNIGRAM, _BYTE_PAIR):
            raise ValueError(
                "only unigram and byte-pair models have a lattice to search"
            )
        self.lattice = (UnigramLattice if model_type == _UNIGRAM else MergeLattice)(
            vocab
        )
        self.byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        self.has_bytes = model.is_byte(self.byte_ids[0])
        bigrams = "".join(
            {left + right for text in vocab for left, right in pairwise(text)}
        )
        self.apart = np.ones(1 << _PAIR_HASH_BITS, bool)
        self.apart[_hash_char_pairs(_to_code_points(bigrams))[::2]] = False
        self.remembered: dict[bytes, bytes] = {}
        self.openings: dict[str, tuple[list[int], SearchState]] = {}

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids of each text."""
        offsets, segments = self._stretches(texts)
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = [
            self.remembered.get(segment) or self._search(segment)
            for segment in unique_segments
        ]
        flat_ids = np.frombuffer(b"".join(packed_ids), np.int32)
        ids = to_list_array(
            lengths_to_offsets(list(map(len, packed_ids))) // 4, flat_ids
        ).take(segments.indices)
        offsets = ids.offsets.to_numpy()[offsets]
        ids = ids.values.to_numpy()
        if not self.has_bytes:
            offsets, ids = self._fold_unknown(offsets, ids)
        return to_list_array(offsets, ids)

    def count(self, texts: list[bytes]) -> pa.Array:
        """Return the token count of each text."""
        return self.encode(texts).value_lengths().cast(pa.int64())

    def _stretches(self, texts: list[bytes]) -> tuple[np.ndarray, pa.DictionaryArray]:
        normalised = [self.model.normalize(text) if text else b"" for text in texts]
        joined = b"".join(normalised)
        data = np.frombuffer(joined, np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, normalised)))
        is_boundary = np.append((data & 0xC0) != 0x80, False)
        is_boundary[0] = False
        is_boundary[is_boundary.copy()] = self.apart.take(
            _hash_char_pairs(_to_code_points(joined.decode()))
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return (
            np.searchsorted(boundaries, text_offsets),
            pack_lists(boundaries, data).dictionary_encode(),
        )

    def _search(self, segment: bytes) -> bytes:
        """Encode an uncached segment to packed ids, resuming the search from a cached prefix."""
        if len(self.remembered) + 4 * len(self.openings) >= SEGMENT_CACHE_SIZE:
            self.remembered.clear()
            self.openings.clear()
        lattice, text = self.lattice, segment.decode()
        if (prefix := text[:_OPENING]) not in self.openings:
            self.openings[prefix] = lattice.advance(lattice.start, prefix)
        prefix_ids, state = self.openings[prefix]
        suffix_ids, state = lattice.advance(state, text[_OPENING:])
        piece_ids = prefix_ids + suffix_ids + lattice.finish(state)
        if min(piece_ids) < 0:
            piece_ids = [
                token_id
                for piece_id in piece_ids
                for token_id in self._spelled_out(piece_id)
            ]
        packed_ids = array("i", piece_ids).tobytes()
        if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
            self.remembered[segment] = packed_ids
        return packed_ids

    def _spelled_out(self, piece_id: int) -> list[int]:
        return (
            [piece_id]
            if piece_id >= 0
            else [self.byte_ids[byte] for byte in chr(~piece_id).encode()]
        )

    def _fold_unknown(
        self, offsets: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown ids into one, for models without byte fallback."""
        is_unknown = ids == self.model.unk_id()
        keep_mask = np.append(~(is_unknown & np.roll(is_unknown, 1)), True)
        keep_mask[offsets] = True
        return lengths_to_offsets(keep_mask)[offsets], ids[keep_mask[:-1]]


class Decoder:
    """Decodes token ids within a single task by concatenating the bytes of each token."""

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)

        def id_to_bytes(piece_id: int) -> bytes:
            if model.is_byte(piece_id):
                return bytes([int(model.id_to_piece(piece_id)[1:-1], 16)])
            if model.is_control(piece_id) or model.is_unknown(piece_id):
                return model.decode([piece_id]).encode()
            return model.id_to_piece(piece_id).replace(SPACE_SYMBOL, " ").encode()

        ids = list(range(len(model)))
        self.unknown = model.unk_id()
        self.spellings = pa.array(map(id_to_bytes, ids), pa.large_binary())
        adds_prefix_space = model.normalize("a").startswith(SPACE_SYMBOL)
        self.opens_with_space = [
            adds_prefix_space and p[0] == SPACE_SYMBOL for p in model.id_to_piece(ids)
        ]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, stripping the leading space added during encoding."""
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.spellings)), ids, self.unknown)
        _, token_offsets, data = self.spellings.take(ids).buffers()
        token_offsets = np.frombuffer(token_offsets, np.int64, len(ids) + 1)
        text_offsets = token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        first_token_indices = np.searchsorted(token_offsets, text_offsets, "right") - 1
        texts = [
            (
                str(
                    data[start + self.opens_with_space[ids[first_index]] : end],
                    "utf-8",
                    "replace",
                )
                if start < end
                else ""
            )
            for first_index, (start, end) in zip(
                first_token_indices, pairwise(text_offsets.tolist())
            )
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_char_pairs(code_points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent characters. A collision only results in a longer segment."""
    return (code_points[:-1] * np.uint32(2053) + code_points[1:]) & (
        (1 << _PAIR_HASH_BITS) - 1
    )


def _read_protobuf_field(message: bytes, field_number: int) -> bytes | int | None:
    """Return the last value of a field in a serialised protobuf message, or None if absent."""
    pos, result = 0, None

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            value = read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            value, pos = message[pos : pos + size], pos + size
        result = value if field == field_number else result
    return result
