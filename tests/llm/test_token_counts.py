"""Tests for token length histogram statistics against per-document calculations."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from stallwatch.llm.pieces import PieceModel
from stallwatch.llm.token_counts import LengthHistogram, token_length_report
from tests.llm.support import create_documents_df, make_edge_case_documents, table
from tests.support import bag


def token_lengths(texts) -> list[int]:
    tokenizer = SentencePieceProcessor(model_proto=PieceModel.load().content)
    return [len(tokenizer.encode(text or "")) for text in texts]


@pytest.mark.parametrize(
    "lengths", [[3, 3, 3, 4, 7, 8, 8, 30, 31, 900], [0, 0, 1], [5]]
)
def test_truncation_and_quantiles_match_brute_force(spark, lengths):
    histogram = LengthHistogram(table(spark, zip(lengths), "size long"), col("size"))
    limits = [*range(35), 899, 900, 5000]
    probabilities = [0.0, 0.1, 0.25, 0.31, 0.5, 0.99, 1.0]
    assert bag(histogram.truncation(limits)) == bag(
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    )
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf").tolist()
    assert bag(histogram.quantiles(probabilities)) == bag(zip(probabilities, quantiles))


def test_handles_edge_case_documents(spark):
    length_col = PieceModel.load().count("text")
    docs = make_edge_case_documents()
    counts_df = LengthHistogram(
        create_documents_df(spark, docs), length_col
    ).table.select("n_tokens", "n_docs")
    assert dict(counts_df.collect()) == Counter(token_lengths(text for _, text in docs))
    empty_histogram = LengthHistogram(create_documents_df(spark, []), length_col)
    assert empty_histogram.total_tokens == 0
    assert (
        empty_histogram.report().isEmpty() and empty_histogram.truncation([8]).isEmpty()
    )


def test_sample_corpus_report_matches_per_document_lengths(spark, sample_dir):
    lengths = token_lengths(
        pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    )
    rows = token_length_report(spark, sample_dir).collect()
    assert {row.n_tokens: row.n_docs for row in rows} == Counter(lengths)
    for row in rows:
        assert row.kept_tokens == np.minimum(lengths, row.n_tokens).sum()
        assert row.quantile == np.mean(np.array(lengths) <= row.n_tokens)
        assert (row.total_docs, row.total_tokens) == (len(lengths), sum(lengths))
