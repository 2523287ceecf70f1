"""Test benchmark decontamination against hand-computed cases and reference SQL."""

from stallwatch.llm.decontamination import (
    benchmark_contamination,
    find_contamination,
    drop_contaminated,
)
from tests.llm.support import (
    assert_matches_sql,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import bag

# A synthetic benchmark question.
BENCHMARK_QUESTION = "Which of the seven moons of Quor rises first in the east?"


def items(spark, rows):
    return table(spark, rows, "item_id long, text string")


def test_match_spans_map_to_original_text(spark):
    quoted_text = "OF THE  seven-moons of\nquor, rises first in the"
    docs = [
        (1, f"Ça 😀: {quoted_text} west; Böl Tarn."),
        (2, "xböl tarn böl tarns"),
        (3, BENCHMARK_QUESTION[:44]),
    ]
    benchmark = table(
        spark,
        [(7, BENCHMARK_QUESTION, "Böl Tarn")],
        "item_id long, question string, answer string",
    )
    result = find_contamination(
        create_documents_df(spark, docs), benchmark, ["question", "answer"]
    )
    (hit,) = result.filter("n_hit > 0").collect()
    assert [hit.row.text[span.start : span.end] for span in hit.spans] == [
        quoted_text,
        "Böl Tarn",
    ]
    assert (hit.n_words, hit.n_hit, hit.item_ids) == (15, 12, ["7"])


def test_handles_edge_case_rows(spark):
    benchmark = [
        (9, "very end"),
        (10, "The very END!"),
        (10, "the very end"),
        (None, "one"),
    ]
    benchmark = items(spark, [*benchmark, (1, None), (2, " ?! ")])
    docs = create_documents_df(spark, make_edge_case_documents())
    contaminated_df = find_contamination(docs, benchmark).filter("n_hit > 0")
    assert bag(contaminated_df.select("row.doc_id", "n_hit", "item_ids")) == bag(
        [(907, 3, ["10", "9"]), (-5, 1, [])]
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert (clean_df.dtypes, clean_df.count()) == (docs.dtypes, docs.count() - 2)
    assert drop_contaminated(docs, items(spark, [])).count() == docs.count()
    assert find_contamination(create_documents_df(spark, []), benchmark).isEmpty()


def test_splitting_benchmark_across_automata_gives_same_result(spark):
    words = generate_text(1, 200).split()
    benchmark = items(
        spark, [(n, " ".join(words[n : n + 12])) for n in (0, 5, 17, 60, 61, 100, 188)]
    )
    docs = create_documents_df(
        spark, [(1, " ".join(words)), (2, generate_text(2, 50)), (3, None)]
    )
    expected = bag(find_contamination(docs, benchmark))
    assert (
        bag(find_contamination(docs, benchmark, automaton_text_bytes=200)) == expected
    )


def test_sample_corpus_matches_sql(spark, sample_dir):
    result = benchmark_contamination(spark, sample_dir)
    assert_matches_sql(result, "benchmark_contamination", sample_dir)
