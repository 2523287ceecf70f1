"""Five-stage pipeline that cleans raw documents and encodes them as token ids.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve the input columns, regardless of their names; only `doc_id`,
`text` and `lang` are read. Every stage accepts an empty DataFrame.

Stages that run Python code cap the session's Arrow batch size unless a limit is already set. The
setting is not restored, because Spark reads it only when a stage's result is evaluated.
"""

from pyspark.sql import DataFrame, SparkSession

from stallwatch.llm.decontamination import drop_contaminated
from stallwatch.llm.frames import (
    read_table,
    materialize_with_cleanup,
    limit_arrow_batch_size,
)
from stallwatch.llm.jaccard_join import drop_near_duplicates
from stallwatch.llm.language_id import fit_language_model, drop_unknown_languages
from stallwatch.llm.line_dedup import drop_duplicate_lines
from stallwatch.llm.pieces import PieceModel, encode_documents
from stallwatch.workspace import drop_materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Documents with a null `lang` are evaluated the same way as labelled ones.
    """
    limit_arrow_batch_size(spark)
    return drop_unknown_languages(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop documents left empty."""
    return drop_duplicate_lines(docs)


def keep_one_of_each_kind(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% Jaccard similarity, 5-word shingles)."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and whether decoding restores its text."""
    limit_arrow_batch_size(spark)
    return encode_documents(docs, PieceModel.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_each_kind),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_with_cleanup(stage(spark, docs, sf_dir))
        drop_materialized(previous_docs)
    return docs
