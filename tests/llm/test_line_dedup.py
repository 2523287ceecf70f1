"""Tests for line deduplication against hand-computed results and the reference SQL."""

import re

from stallwatch.llm.line_dedup import (
    dedup_lines,
    deduplicated_lines,
    drop_duplicate_lines,
)
from tests.llm.support import (
    assert_matches_sql,
    create_documents_df,
    make_edge_case_documents,
    table,
)
from tests.support import bag, get_final_plan


def test_removes_repeated_line_sequences_and_merges_overlapping_spans(spark):
    lines_by_id = {3: "xabcdyab", 1: "abcd", 2: "pqr-pqr", 4: "ab"}
    docs = [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_id.items()]
    results_by_id = {
        row.row.doc_id: row
        for row in dedup_lines(create_documents_df(spark, docs)).collect()
    }
    expected_texts = ["\n".join(lines) for lines in ("abcd", "pqr-", "xyab", "ab")]
    assert [results_by_id[doc_id].text for doc_id in (1, 2, 3, 4)] == expected_texts
    assert (
        results_by_id[3].n_lines,
        results_by_id[3].n_removed,
        results_by_id[3].spans,
    ) == (8, 4, [(1, 5)])


def test_handles_edge_case_documents(spark):
    docs = make_edge_case_documents()
    changed_texts = {907: "the very end", None: ""}
    expected = [
        (doc_id, text and changed_texts.get(doc_id, text)) for doc_id, text in docs
    ]
    assert bag(
        dedup_lines(create_documents_df(spark, docs)).select("row.doc_id", "text")
    ) == bag(expected)
    assert dedup_lines(create_documents_df(spark, [])).isEmpty()


def test_filter_preserves_schema_and_drops_only_fully_duplicated_documents(spark):
    rows = [
        (1, "a\nb\nc", None),
        (2, "a\nb\nc", 5),
        (3, "a\nb\nc\né", 7),
        (4, "", 0),
        (5, None, 9),
    ]
    docs_df = table(spark, rows, "doc_id long, text string, n_chars long")
    deduplicated_df = drop_duplicate_lines(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert bag(row[:3] for row in deduplicated_df.collect()) == bag(
        [rows[0], (3, "é", 1), *rows[3:]]
    )


def test_handles_long_text_with_many_duplicate_spans(spark):
    text = "".join(f"a\nb\nc\nline {n}\n" for n in range(30_000))
    (result,) = drop_duplicate_lines(create_documents_df(spark, [(1, text)])).collect()
    assert result.text == "a\nb\nc\n" + "".join(f"line {n}\n" for n in range(30_000))


def test_sample_corpus_matches_sql_without_python_udfs(spark, sample_dir):
    result_df = deduplicated_lines(spark, sample_dir)
    assert_matches_sql(result_df, "deduplicated_lines", sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))
