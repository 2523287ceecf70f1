"""Score documents by masked pseudo-likelihood, using a model trained on the corpus itself.

A token is a run of letters and digits, or a run of punctuation, with A-Z lowercased. The network
predicts each token from its left and right context. Frequent tokens have their own ids, while rare
tokens share ids by suffix bucket. A rare token's probability within its bucket comes from the
lexicon, a table of counts for every token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exp,
    explode,
    lit,
    log,
    pmod,
    posexplode,
    try_divide,
    xxhash64,
    zeroifnull,
)

from stallwatch.llm.arrays import (
    as_bytes,
    iter_chunks,
    to_list_array,
    lengths_to_parent_indices,
    pack_lists,
    find_run_starts,
    unpack_lists,
)
from stallwatch.llm.frames import map_texts, read_table, materialize_with_cleanup, utf8
from stallwatch.llm.window_network import PAD_ID, VOCAB_SIZE, WindowNetwork
from stallwatch.llm.words import WORD_PUNCT_RULE, TokenizedTexts

NUM_SUFFIX_BUCKETS = 256
SHARD_TOKENS = 1 << 21

_COUNT_BUFFER_BYTES = 1 << 24


@dataclass(frozen=True)
class MaskedModel:
    """Masked language model: network `weights`, `frequent` tokens in id order, and token counts.

    `lexicon` holds the count of every token. `ending_counts` holds the total count of rare tokens
    (those without their own id) in each suffix bucket.
    """

    weights: np.ndarray
    frequent: np.ndarray
    ending_counts: np.ndarray
    lexicon: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `log_likelihood` and `perplexity` for each row.

        The log-likelihood sums log P(token | context) over the whole text; unseen tokens get a
        count of 1. Perplexity is exp(-log-likelihood per token): high for text unlike the corpus,
        and very low for repetitive junk. A null or blank text yields 0, 0.0 and null, respectively.
        """
        weights = self.weights
        frequent_tokens = self.frequent

        def score_batch(texts: list[bytes]) -> pa.Array:
            offsets, tokens = _hash_tokens(texts)
            token_ids = _to_token_ids(tokens, frequent_tokens)
            text_indices = lengths_to_parent_indices(np.diff(offsets))
            log_probs = WindowNetwork(weights).log_probabilities(offsets, token_ids)
            columns = {
                "n_tokens": np.diff(offsets),
                "n_rare": np.bincount(
                    text_indices[token_ids < NUM_SUFFIX_BUCKETS], minlength=len(texts)
                ),
                "of_ids": np.bincount(text_indices, log_probs, len(texts)).astype(
                    float
                ),
            }
            return pa.StructArray.from_arrays(columns.values(), list(columns))

        return_type = "struct<n_tokens: bigint, n_rare: bigint, of_ids: double>"
        scored = docs.select(
            "doc_id",
            _document_hash(),
            map_texts("text", lambda: score_batch, return_type).alias("found"),
        ).select("doc_id", "document", "found.*")
        log_likelihood = col("of_ids") + col("n_rare") * zeroifnull("per_rare_token")
        return scored.join(self._rare_token_means(docs), "document", "left").select(
            "doc_id",
            "n_tokens",
            log_likelihood.alias("log_likelihood"),
            exp(try_divide(-log_likelihood, "n_tokens")).alias("perplexity"),
        )

    def _rare_token_means(self, docs: DataFrame) -> DataFrame:
        """Return the mean log P(token | suffix bucket) over each document's rare tokens."""
        frequent_tokens = self.frequent

        def build_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tokens, doc_hashes in _iter_token_occurrences(
                batches, leaving_out=frequent_tokens
            ):
                order = np.argsort(tokens)
                run_starts = find_run_starts(tokens := tokens[order])
                posting_lists = to_list_array(
                    np.append(run_starts, len(tokens)), doc_hashes[order]
                )
                yield pa.record_batch(
                    {"token": tokens[run_starts], "documents": posting_lists}
                )

        rare_postings = _select_texts(docs).mapInArrow(
            build_postings, "token long, documents array<long>"
        )
        suffix_count = lit(self.ending_counts + 1)[
            pmod("token", lit(NUM_SUFFIX_BUCKETS)).cast("int")
        ]
        log_prob = log(coalesce("count", lit(1)) / suffix_count)
        return (
            rare_postings.join(self.lexicon, "token", "left")
            .select("documents", log_prob.alias("share"))
            .select("share", explode("documents").alias("document"))
            .groupBy("document")
            .agg(avg("share").alias("per_rare_token"))
        )


def train_masked_model(
    docs: DataFrame,
    epochs: int = 1,
    rounds_per_epoch: int = 3,
    learning_rate: float = 0.05,
) -> MaskedModel:
    """Count every token in `text`, then train the network on all of them.

    Uses iterative parameter mixing (McDonald, Hall and Mann, "Distributed training strategies for
    the structured perceptron", 2010). Each epoch splits the documents into `rounds_per_epoch`
    rounds. A round's shards train in parallel from the same weights, and the results are averaged.
    The model is independent of input partitioning and row order.
    """
    lexicon = materialize_with_cleanup(_count_tokens(docs))
    top_tokens = (
        lexicon.orderBy(desc("count"), "token")
        .limit(PAD_ID - NUM_SUFFIX_BUCKETS)
        .toArrow()
    )
    frequent_tokens = top_tokens["token"].to_numpy()
    counts = np.zeros(VOCAB_SIZE)
    for suffix_bucket, count in (
        lexicon.groupBy(pmod("token", lit(NUM_SUFFIX_BUCKETS))).sum("count").collect()
    ):
        counts[suffix_bucket] = count
    counts[NUM_SUFFIX_BUCKETS : NUM_SUFFIX_BUCKETS + len(top_tokens)] = top_tokens[
        "count"
    ].to_numpy()
    np.subtract.at(
        counts, frequent_tokens % NUM_SUFFIX_BUCKETS, top_tokens["count"].to_numpy()
    )

    def encode(texts: list[bytes]) -> pa.Array:
        offsets, tokens = _hash_tokens(texts)
        return pack_lists(offsets, _to_token_ids(tokens, frequent_tokens))

    weights = WindowNetwork.from_counts(counts).weights
    n_shards = rounds_per_epoch * max(
        ceil(counts.sum() / rounds_per_epoch / SHARD_TOKENS), 1
    )
    sharded_docs = _select_texts(docs).withColumn(
        "shard", pmod("document", lit(n_shards))
    )
    for step in range(epochs * rounds_per_epoch):
        round_docs = sharded_docs.filter(
            col("shard") % rounds_per_epoch == step % rounds_per_epoch
        )
        token_ids = map_texts("text", lambda: encode, "binary").alias("ids")
        weights = _train_and_average_shards(
            round_docs.select("shard", "document", token_ids),
            weights,
            learning_rate,
            step,
        )
    return MaskedModel(weights, frequent_tokens, counts[:NUM_SUFFIX_BUCKETS], lexicon)


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    return train_masked_model(docs).score(docs)


def _document_hash() -> Column:
    return xxhash64("doc_id", "text").alias("document")


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(_document_hash(), utf8("text").alias("text"))


def _hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and token hashes. A hash's lowest byte is its suffix bucket."""
    words = TokenizedTexts(texts, WORD_PUNCT_RULE)
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[np.maximum(words.ends - 2, words.starts)]
    return words.bounds, (
        words.hashes() << 8 | last_byte + prev_byte * np.uint8(37)
    ).view(np.int64)


def _to_token_ids(tokens: np.ndarray, frequent_tokens: np.ndarray) -> np.ndarray:
    ranks = pc.index_in(tokens, pa.array(frequent_tokens)).fill_null(-1).to_numpy()
    return np.where(
        ranks < 0, tokens & (NUM_SUFFIX_BUCKETS - 1), ranks + NUM_SUFFIX_BUCKETS
    ).astype(np.uint16)


def _iter_token_occurrences(
    batches: Iterator[pa.RecordBatch], leaving_out: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield tokens and their document hashes, in blocks sized for map-side aggregation."""
    for batch in batches:
        for block in (
            batch[rows] for rows in iter_chunks(batch["text"], _COUNT_BUFFER_BYTES)
        ):
            occurrences = []
            for rows in iter_chunks(block["text"]):
                offsets, tokens = _hash_tokens(as_bytes(block["text"][rows]))
                doc_hashes = np.repeat(
                    block["document"][rows].to_numpy(), np.diff(offsets)
                )
                keep_indices = np.flatnonzero(
                    _to_token_ids(tokens, leaving_out) < NUM_SUFFIX_BUCKETS
                )
                occurrences.append((tokens[keep_indices], doc_hashes[keep_indices]))
            occurrences = tuple(map(np.concatenate, zip(*occurrences)))
            yield occurrences


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _ in _iter_token_occurrences(
            batches, leaving_out=np.zeros(0, np.int64)
        ):
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "count"]
            )

    partial_counts = _select_texts(docs).mapInArrow(
        count_partition, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _train_and_average_shards(
    encoded_docs: DataFrame, weights: np.ndarray, learning_rate: float, seed: int
) -> np.ndarray:
    """Train on each shard and apply the mean of the weight deltas, weighted by token count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        offsets, token_ids = unpack_lists(shard.sort_by("document")["ids"], np.uint16)
        network = WindowNetwork(weights.copy())
        network.train(offsets, token_ids, learning_rate, seed)
        deltas = to_list_array(np.array([0, len(weights)]), network.weights - weights)
        return pa.table({"tokens": [len(token_ids)], "changes": deltas})

    shards = (
        encoded_docs.repartition("shard")
        .dropDuplicates(["shard", "document"])
        .groupBy("shard")
    )
    weighted_mean = try_divide(
        F.sum(col("tokens") * col("col").cast("double")), F.sum("tokens")
    )
    mean_deltas = (
        shards.applyInArrow(train_shard, "tokens long, changes array<float>")
        .select("tokens", posexplode("changes"))
        .groupBy("pos")
        .agg(zeroifnull(weighted_mean).cast("float").alias("change"))
        .toArrow()
    )
    updated_weights = weights.copy()
    updated_weights[mean_deltas["pos"].to_numpy()] += mean_deltas["change"].to_numpy()
    return updated_weights
