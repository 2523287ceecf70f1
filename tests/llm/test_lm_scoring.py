"""Tests for masked pseudo-likelihood scoring: numerical correctness and score quality."""

import random
from math import exp, log

import numpy as np
import pytest
from pyspark.sql.functions import median

from stallwatch.llm.frames import read_table
from stallwatch.llm.lm_scoring import pseudo_likelihood_scores, train_masked_model
from stallwatch.llm.window_network import PAD_ID, VOCAB_SIZE, WindowNetwork
from tests.llm.support import create_documents_df, make_edge_case_documents


def generate_sentences(seed: int, count: int) -> str:
    """Generate synthetic sentences in which each word determines the next."""
    rng = random.Random(seed)
    return " ".join(f"who{n} does{n} what{n} ." for n in rng.choices(range(8), k=count))


@pytest.fixture(scope="module")
def corpus(spark):
    return create_documents_df(
        spark, [(n, generate_sentences(n, 20)) for n in range(150)]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_masked_model(corpus)


@pytest.fixture
def network():
    num_weights = len(WindowNetwork.from_counts(np.ones(VOCAB_SIZE)).weights)
    return WindowNetwork(
        np.random.default_rng(1).normal(0, 0.3, num_weights).astype(np.float32)
    )


def test_probabilities_sum_to_one_and_depend_on_left_and_right_context(network):
    def get_center_log_probs(left_id: int, right_id: int) -> np.ndarray:
        ids = np.array(
            [[left_id, token_id, right_id] for token_id in range(VOCAB_SIZE)], np.uint16
        )
        return network.log_probabilities(np.arange(0, ids.size + 1, 3), ids.ravel())[
            1::3
        ]

    assert np.exp(get_center_log_probs(5, 9)).sum() == pytest.approx(1, abs=1e-4)
    assert not np.allclose(get_center_log_probs(5, 9), get_center_log_probs(6, 9))
    assert not np.allclose(get_center_log_probs(5, 9), get_center_log_probs(5, 8))


def test_gradient_matches_finite_differences(network):
    ids = np.array([3, 70, 70, 900], np.uint16)
    gradient = WindowNetwork(network.weights.copy())
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(ids, 2, constant_values=PAD_ID), 5
    )
    network.differentiate(windows[:, [0, 1, 3, 4]], ids, gradient)
    for layer in ("embeddings", "hidden", "classes", "members"):
        perturbation = WindowNetwork(np.zeros_like(network.weights))
        getattr(perturbation, layer)[:] = np.sign(getattr(gradient, layer)) * 1e-4
        loss_minus, loss_plus = (
            -WindowNetwork(weights).log_probabilities(np.array([0, 4]), ids).sum()
            for weights in (
                network.weights - perturbation.weights,
                network.weights + perturbation.weights,
            )
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            gradient.weights @ perturbation.weights, rel=0.02
        )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    words = generate_sentences(999, 30).split()
    texts = [
        " ".join(words).upper(),
        " ".join(random.Random(0).sample(words, len(words))),
    ]
    fluent, shuffled = sorted(
        model.score(create_documents_df(spark, enumerate(texts))).collect()
    )
    assert fluent.n_tokens == shuffled.n_tokens == 120
    assert fluent.perplexity < 1.5 < 20 < shuffled.perplexity
    assert fluent.perplexity == pytest.approx(exp(-fluent.log_likelihood / 120))


def test_training_is_independent_of_partitioning(corpus, model):
    assert np.allclose(
        train_masked_model(corpus.repartition(7)).weights, model.weights, atol=1e-4
    )


def test_rare_tokens_split_suffix_probability_by_frequency(spark):
    common_text = " ".join(f"w{n}" for n in range(VOCAB_SIZE))
    rare_docs = [(1, "aaxy"), (2, "bbxy"), (3, "bbxy"), (3, "bbxy")]
    docs_df = create_documents_df(
        spark, [(doc_id, common_text) for doc_id in range(10, 14)] + rare_docs
    )
    scores = dict(
        train_masked_model(docs_df)
        .score(docs_df)
        .select("doc_id", "log_likelihood")
        .collect()
    )
    assert scores[2] - scores[1] == pytest.approx(log(3), abs=1e-4)
    assert scores[3] == pytest.approx(scores[2], abs=1e-4)


def test_handles_edge_case_documents(spark):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    scores = train_masked_model(docs_df).score(docs_df).collect()
    assert len(scores) == len(make_edge_case_documents())
    scores_by_id = {row.doc_id: row[1:] for row in scores}
    assert scores_by_id[900] == scores_by_id[901] == scores_by_id[902] == (0, 0.0, None)
    assert (scores_by_id[906][0], scores_by_id[907][0]) == (30_000, 30_003)
    assert all(-np.inf < row.log_likelihood < 0 for row in scores if row.n_tokens)
    empty_df = create_documents_df(spark, [])
    assert train_masked_model(empty_df).score(empty_df).isEmpty()


def test_context_lowers_perplexity_on_held_out_sample_documents(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    train_df = docs_df.filter("doc_id % 5 > 0")
    held_out_df = docs_df.filter("doc_id % 5 = 0")
    unigram_perplexity, context_perplexity = (
        train_masked_model(train_df, epochs)
        .score(held_out_df)
        .agg(median("perplexity"))
        .first()[0]
        for epochs in (0, 1)
    )
    assert context_perplexity < 0.75 * unigram_perplexity


def test_scores_every_sample_document(spark, sample_dir):
    scored_df = pseudo_likelihood_scores(spark, sample_dir).filter("perplexity >= 1")
    assert scored_df.count() == read_table(spark, sample_dir, "documents").count()
