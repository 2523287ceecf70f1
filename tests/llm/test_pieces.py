"""Tests for streaming Viterbi tokenization against SentencePiece and exhaustive search."""

import struct
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallwatch.llm.frames import read_table
from stallwatch.llm.pieces import (
    Decoder,
    Encoder,
    PieceModel,
    encode_documents,
    encoded_documents,
)
from stallwatch.llm.viterbi import UnigramLattice
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)

FRAGMENTS = [" ", "  ", "\n", "\r", *"a the ing er tion = -- é 😀 ｆ <s>".split()]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40).map(
    "".join
)
SCORES = {
    "a": -3.0,
    "b": -2.5,
    "ab": -4.0,
    "ba": -3.25,
    "aba": -5.5,
    "bbab": -6.0,
    "aa": -6.5,
}


@cache
def codec() -> tuple[Encoder, Decoder]:
    model_proto = PieceModel.load().content
    return Encoder(model_proto), Decoder(model_proto)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_and_decoding_match_sentencepiece(texts):
    encoder, decoder = codec()
    ids = encoder.encode([text.encode() for text in texts])
    assert ids.to_pylist() == encoder.model.encode(texts)
    assert decoder.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@given(st.text("ab", max_size=14))
def test_viterbi_finds_highest_scoring_segmentation(text):
    def get_best_score(suffix: str) -> float:
        matching_pieces = [piece for piece in SCORES if suffix.startswith(piece)]
        return max(
            (
                SCORES[piece] + get_best_score(suffix[len(piece) :])
                for piece in matching_pieces
            ),
            default=0.0,
        )

    lattice = UnigramLattice(
        {piece: (piece_id, SCORES[piece]) for piece_id, piece in enumerate(SCORES)}
    )
    ids, state = lattice.advance(lattice.start, text)
    pieces = [list(SCORES)[piece_id] for piece_id in ids + lattice.finish(state)]
    assert ("".join(pieces), sum(map(SCORES.get, pieces))) == (
        text,
        get_best_score(text),
    )


@settings(deadline=None, max_examples=30)
@given(st.lists(st.text("ab ?é", max_size=20), min_size=1, max_size=10))
def test_synthetic_unigram_model_without_byte_fallback_matches_sentencepiece(texts):
    def serialize_piece(piece: str, score: float, kind: int = 1) -> bytes:
        fields = bytes([10, len(piece.encode())]) + piece.encode()
        fields += struct.pack("<BfBB", 21, score, 24, kind)
        return bytes([10, len(fields)]) + fields

    piece_scores = {**SCORES, "▁": -2.0, "▁a": -3.5}
    model_proto = serialize_piece("<unk>", 0, kind=2) + b"".join(
        serialize_piece(*item) for item in piece_scores.items()
    )
    encoder = Encoder(model_proto)
    ids = encoder.encode([text.encode() for text in texts])
    assert ids.to_pylist() == encoder.model.encode(texts)
    expected_texts = [
        encoder.model.decode(row) if row else "" for row in ids.to_pylist()
    ]
    assert Decoder(model_proto).decode(ids).to_pylist() == expected_texts


def test_ids_are_committed_incrementally_with_bounded_state():
    encoder, _ = codec()
    text = generate_text(1, 3000).replace(" ", "")
    ids = []
    state = encoder.lattice.start
    for character in "▁" + text:
        committed_ids, state = encoder.lattice.advance(state, character)
        ids += committed_ids
        survivor_paths, window, *_ = state
        assert len(survivor_paths) <= 16 and len(window) <= 16
    assert ids + encoder.lattice.finish(state) == encoder.model.encode(text)


def test_decodes_null_special_and_invalid_ids():
    encoder, decoder = codec()
    word_ids = encoder.model.encode("word")
    rows = pa.array(
        [None, [], [1, *word_ids, 2], [*word_ids, None, 99_999, -1], [3 + 0xFF], [2]]
    )
    unk_text = encoder.model.decode([0])
    assert decoder.decode(rows).to_pylist() == [
        None,
        "",
        "word",
        "word" + 3 * unk_text,
        "�",
        "",
    ]


def test_handles_edge_case_documents(spark):
    docs = [*make_edge_case_documents(), (1, "a▁b")]
    model = PieceModel.load()
    rows = encode_documents(create_documents_df(spark, docs), model).collect()
    assert len(rows) == len(docs)
    assert [row.doc_id for row in rows if not row.round_trip] == [1]
    results_by_id = {row.doc_id: (row.ids, row.n_tokens) for row in rows}
    assert (results_by_id[900], results_by_id[901]) == ((None, 0), ([], 0))
    assert results_by_id[909][0] == codec()[0].model.encode(dict(docs)[909])
    assert encode_documents(create_documents_df(spark, []), model).isEmpty()


def test_encode_and_decode_column_functions_round_trip(spark):
    model = PieceModel.load()
    docs_df = create_documents_df(spark, make_edge_case_documents())
    pairs = docs_df.select("text", model.decode(model.encode("text"))).collect()
    assert all(text == decoded for text, decoded in pairs)


def test_missing_model_raises_file_not_found(tmp_path):
    with pytest.raises(FileNotFoundError):
        PieceModel.load(str(tmp_path / "none.model"))


def test_sample_corpus_matches_sentencepiece(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    result_table = (
        encoded_documents(spark, sample_dir).join(docs_df, "doc_id", "full").toArrow()
    )
    assert result_table["ids"].to_pylist() == codec()[0].model.encode(
        result_table["text"].to_pylist()
    )
    assert all(result_table["round_trip"].to_pylist())
