"""Nearest-centroid language identification, with several TF-IDF centroids per language."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, isnotnull, lit

from stallwatch.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    iter_chunks,
    find_run_starts,
)
from stallwatch.llm.frames import bounded_sample, map_texts, read_table, utf8

UNDETERMINED = "und"
FEATURE_BITS = 17
NUM_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 4
NUM_LENGTH_BUCKETS = 33
MAX_CENTROIDS = 1024

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid classifier over hashed character n-grams.

    `centroids` has one unit vector per column, labelled by `languages`. `radii` holds the maximum
    accepted cosine distance for each log2 bucket of letter count, because short texts are far from
    every centroid, even those of their own language.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    radii: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of predicted `lang`, cosine `score`, `rejected` and length bucket `band`.

        A text is rejected if the distance to its nearest centroid exceeds the radius. Texts that
        are null or have no letters are labelled `und` with score 0 and rejected. A model with no
        languages labels every text `und` and rejects only those without letters.
        """
        return_type = (
            "struct<lang: string, score: double, rejected: boolean, band: int>"
        )
        return map_texts(text, self._start_task, return_type)

    def _start_task(self):
        counter = _NgramCounter()
        labels = np.array([*self.languages, UNDETERMINED], object)

        def classify(texts: list[bytes]) -> pa.Array:
            vectors, letter_counts = counter.vectors(texts, self.idf)
            nearest = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            if self.languages:
                similarities = _cosine_similarities(vectors, self.centroids)
                nearest = np.where(letter_counts > 0, similarities.argmax(axis=1), -1)
                scores = similarities.max(axis=1).astype(float).clip(0, 1)
            length_buckets = np.frexp(letter_counts)[1]
            rejected = (letter_counts == 0) | (1 - scores > self.radii[length_buckets])
            columns = [
                pa.array(labels[nearest], pa.string()),
                scores,
                rejected,
                length_buckets,
            ]
            return pa.StructArray.from_arrays(
                columns, ["lang", "score", "rejected", "band"]
            )

        return classify


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    min_score_ratio: float = 0.25,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, ignoring rows with a null language or no letters.

    Document frequencies and radii are computed over all rows. Centroids are fitted with spherical
    k-means on at most `sample_per_language` distinct full texts, with one task per language.
    The model rejects texts that score below `min_score_ratio` times the mean for their length.
    """
    labelled = docs.filter(isnotnull("lang") & col("text").rlike(r"\p{L}")).select(
        col("lang").cast("string"), utf8("text").alias("text")
    )
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_CENTROIDS + 1).collect()
    )
    if len(lang_counts) * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(f"the languages need more than {MAX_CENTROIDS} centroids")
    doc_frequencies = _compute_document_frequencies(labelled, lang_counts)
    idf = (1 + np.log((1 + sum(lang_counts.values())) / (1 + doc_frequencies))).astype(
        np.float32
    )

    def fit_centroids(sample: pa.Table) -> pa.Table:
        counter = _NgramCounter()
        texts = sample["text"].combine_chunks().sort()
        chunks = (
            counter.vectors(as_bytes(texts[rows]), idf)[0]
            for rows in iter_chunks(texts)
        )
        centroids = _spherical_kmeans(
            [v for chunk in chunks for v in chunk], centroids_per_language
        )
        return pa.table(
            {"lang": sample["lang"][:1], "centroids": [centroids.tobytes()]}
        )

    samples = bounded_sample(labelled, sample_per_language, "lang").groupBy("lang")
    fitted = sorted(
        samples.applyInArrow(fit_centroids, "lang string, centroids binary").collect()
    )
    centroids_by_lang = {
        lang: np.frombuffer(data, np.float32).reshape(NUM_FEATURES, -1)
        for lang, data in fitted
    }
    model = LanguageModel(
        idf,
        np.hstack(
            [np.zeros((NUM_FEATURES, 0), np.float32), *centroids_by_lang.values()]
        ),
        tuple(lang for lang, matrix in centroids_by_lang.items() for _ in matrix.T),
        np.ones(NUM_LENGTH_BUCKETS),
    )
    if not fitted:
        return model
    scored = labelled.select(model.identify("text").alias("found")).select("found.*")
    length_buckets, mean_scores = zip(
        *sorted(scored.groupBy("band").avg("score").collect())
    )
    return replace(
        model,
        radii=1
        - min_score_ratio
        * np.interp(range(NUM_LENGTH_BUCKETS), length_buckets, mean_scores),
    )


def drop_unknown_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out documents that the model rejects, preserving the input schema."""
    return docs.filter(~model.identify("text")["rejected"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding a 20% `held_out` split from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", coalesce(held_out, lit(True)).alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return docs.withColumn("found", model.identify("text")).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.rejected"
    )


class _NgramCounter:
    """Counts character n-grams in lowercased runs of letters, with a boundary marker at each end."""

    def __init__(self):
        self.is_letter = np.char.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))

    def counts(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return CSR offsets, feature indices and n-gram counts, plus each text's letter count."""
        strings = [" " + text.decode(errors="replace").lower() for text in texts]
        lengths = [len(string) for string in strings]
        code_points = np.frombuffer(
            "".join([*strings, " " * MAX_NGRAM_LENGTH]).encode("utf-32-le"), "<u4"
        )
        letter_mask = self.is_letter.take(code_points)
        code_points = code_points * letter_mask
        n_chars = sum(lengths)
        text_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
        key_prefixes = np.repeat(text_keys[:-1], lengths)
        hashes = np.ones(n_chars, np.uint32)
        within_word = np.ones(n_chars, bool)
        keys = []
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (
                (hashes ^ hashes >> 15) + code_points[offset : offset + n_chars]
            ) * np.uint32(0x9E3779B1)
            if offset > 1:
                within_word &= letter_mask[offset - 1 : offset - 1 + n_chars]
            valid = (
                within_word
                if offset > 1
                else letter_mask[:n_chars] | letter_mask[offset : offset + n_chars]
            )
            keys.append((key_prefixes | hashes >> (32 - FEATURE_BITS)).compress(valid))
        keys = np.sort(np.concatenate(keys))
        run_starts = find_run_starts(keys)
        unique_keys = keys[run_starts]
        counts = np.diff(run_starts, append=len(keys))
        letter_counts = np.add.reduceat(
            letter_mask, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        features = (unique_keys & (NUM_FEATURES - 1)).astype(np.intp)
        return np.searchsorted(unique_keys, text_keys), features, counts, letter_counts

    def vectors(
        self, texts: list[bytes], idf: np.ndarray
    ) -> tuple[list[SparseVector], np.ndarray]:
        """Return each text's L2-normalized sparse TF-IDF vector and its letter count."""
        offsets, features, counts, letter_counts = self.counts(texts)
        weights = (1 + np.log(counts.astype(np.float32))) * idf[features]
        slices = (slice(*pair) for pair in pairwise(offsets))
        return [
            (features[s], weights[s] / np.linalg.norm(weights[s])) for s in slices
        ], letter_counts


def _compute_document_frequencies(
    labelled: DataFrame, lang_counts: dict[str, int]
) -> np.ndarray:
    """Compute document frequencies, weighted as if every language had the same number of texts.

    Otherwise the most common language's n-grams get the lowest IDF, and mixed-language texts
    written mostly in that language are misclassified.
    """
    lang_weights = {
        lang: sum(lang_counts.values()) / len(lang_counts) / count
        for lang, count in lang_counts.items()
    }

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _NgramCounter()
        totals = np.zeros(NUM_FEATURES)
        for batch in batches:
            for rows in iter_chunks(batch["text"]):
                offsets, features, *_ = counter.counts(as_bytes(batch["text"][rows]))
                row_weights = [
                    lang_weights[lang] for lang in batch["lang"][rows].to_pylist()
                ]
                np.add.at(totals, features, np.repeat(row_weights, np.diff(offsets)))
        seen_features = np.flatnonzero(totals)
        yield pa.record_batch({"feature": seen_features, "docs": totals[seen_features]})

    partial_counts = labelled.mapInArrow(count_partition, "feature long, docs double")
    total_counts = (
        partial_counts.groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    )
    return np.bincount(
        total_counts["feature"].to_numpy(),
        total_counts["docs"].to_numpy(),
        NUM_FEATURES,
    )


def _cosine_similarities(
    vectors: list[SparseVector], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(features, axis=0) for features, weights in vectors]
    )


def _spherical_kmeans(vectors: list[SparseVector], n_clusters: int) -> np.ndarray:
    """Fit unit centroids from a round-robin assignment until mean cosine similarity converges."""
    assignments = np.arange(len(vectors)) % n_clusters
    score = 0.0
    while True:
        sums = np.zeros((n_clusters, NUM_FEATURES), np.float32)
        for (features, weights), cluster in zip(vectors, assignments):
            sums[cluster, features] += weights
        sums = sums[sums.any(axis=1)]
        centroids = np.ascontiguousarray(sums.T / np.linalg.norm(sums, axis=1))
        similarities = _cosine_similarities(vectors, centroids)
        previous_score = score
        score = similarities.max(axis=1, initial=0).mean()
        if score - previous_score < 1e-4:
            return centroids
        assignments = similarities.argmax(axis=1)
