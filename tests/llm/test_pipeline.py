"""Tests for the corpus pipeline, using a synthetic corpus with a case for each stage."""

import pyarrow as pa

import corpus_pipeline
from stallwatch.workspace import materialize
from tests.llm.support import generate_text, table

BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MULTILINE_TEXT = "\n".join(generate_text(seed, 15) for seed in range(100, 104))
ESSAY = generate_text(200, 300)
QUESTION = generate_text(201, 14)
CLEAN_DOCS = [(n, generate_text(n, 20 + 9 * n), "one") for n in range(20)] + [
    (20, generate_text(20, 20_000), None)
]
EDGE_CASE_DOCS = [
    (30, generate_text(30, 80, "ка ло ми"), None),
    (31, None, "one"),
    (32, "", "one"),
    (40, MULTILINE_TEXT, "one"),
    (41, MULTILINE_TEXT, "one"),
    (42, f"{MULTILINE_TEXT}\n{generate_text(42, 30)}", "one"),
    (50, ESSAY, "one"),
    (50, ESSAY, "one"),
    (51, ESSAY + " kalo", "one"),
    (None, ESSAY, "one"),
    (60, f"{generate_text(60, 40)} {QUESTION.title()}?", "one"),
]


def store(spark, data_dir, rows) -> str:
    docs_df = table(spark, rows, "doc_id long, text string, lang string")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = table(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    data_dir = store(spark, tmp_path, CLEAN_DOCS + EDGE_CASE_DOCS)
    docs_df, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert name == "sentencepiece" or output_df.dtypes == docs_df.dtypes
        dropped_df = docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        docs_df, dropped_ids = output_df, [
            *dropped_ids,
            {row.doc_id for row in dropped_df.collect()},
        ]
    assert dropped_ids == [{30, 31, 32}, {41}, {50, 51, None}, {60}, set()]
    assert all(row.round_trip and row.n_tokens for row in docs_df.collect())


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, store(spark, tmp_path, []))
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens", "round_trip"]
        and result_df.isEmpty()
    )


def test_arrow_batch_size_is_limited_for_long_texts(spark, tmp_path):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    spark.conf.unset(BATCH_LIMIT_KEY)
    docs_df = spark.range(0, 200, 1, 1).selectExpr(
        "id AS doc_id", "repeat('kalo ', 20000) AS text"
    )
    corpus_pipeline.encode(spark, docs_df, str(tmp_path))
    batch_sizes = [
        size
        for (size,) in docs_df.mapInArrow(measure_batch_sizes, "size long").collect()
    ]
    assert sum(batch_sizes) >= 20_000_000 and max(batch_sizes) < 5_000_000


def test_configured_batch_limit_is_not_overridden(spark, configure, tmp_path):
    configure({BATCH_LIMIT_KEY: "12345678b"})
    corpus_pipeline.encode(
        spark, table(spark, [], "doc_id long, text string"), str(tmp_path)
    )
    assert spark.conf.get(BATCH_LIMIT_KEY) == "12345678b"
