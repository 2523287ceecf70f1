"""Tests for language identification: held-out accuracy, rejection and edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from stallwatch.llm.frames import bounded_sample, read_table
from stallwatch.llm.language_id import (
    document_languages,
    fit_language_model,
    drop_unknown_languages,
)
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
)

# Two synthetic languages; the first uses both Latin and Cyrillic scripts.
SYLLABLES = [
    ("one", "ka lo mi ren"),
    ("one", "ка ло ми рен"),
    ("two", "bü scho gut ach"),
]


def create_labelled_df(spark, rows):
    return table(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 5 + 4 * n, syllables), lang)
        for n in range(20)
        for lang, syllables in SYLLABLES
    ]
    invalid_rows = [(None, "nil"), ("12 34", "digits"), ("ka lo", None)]
    return fit_language_model(
        create_labelled_df(spark, rows + rows[:1] * 50 + invalid_rows)
    )


def identify(spark, model, texts):
    predictions_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.identify("text")
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def test_multiple_centroids_cover_both_scripts_of_a_language(spark, model):
    predictions = identify(
        spark,
        model,
        [generate_text(99, 60, syllables).upper() for _, syllables in SYLLABLES],
    )
    assert [pred.lang for pred in predictions] == ["one", "one", "two"]
    assert all(0.85 < pred.score <= 1 and not pred.rejected for pred in predictions)
    assert set(model.languages) == {"one", "two"}
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)


def test_rejects_unknown_language_but_accepts_short_text_in_known_language(
    spark, model
):
    unknown_pred, short_pred = identify(
        spark, model, [generate_text(1, 60, "xy qwe pf zz"), "Kalo."]
    )
    assert unknown_pred.rejected and unknown_pred.lang in model.languages
    assert (short_pred.lang, short_pred.rejected) == ("one", False)


def test_mixed_text_gets_dominant_language_despite_class_imbalance(spark):
    (_, common_syllables), _, (_, rare_syllables) = SYLLABLES
    rows = [(generate_text(n, 80, common_syllables), "one") for n in range(60)] + [
        (generate_text(0, 80, rare_syllables), "two")
    ] * 2
    mixed_text = f"{generate_text(98, 70, common_syllables)} {generate_text(99, 30, rare_syllables)}"
    (prediction,) = identify(
        spark, fit_language_model(create_labelled_df(spark, rows)), [mixed_text]
    )
    assert prediction.lang == "one"


def test_long_text_is_not_truncated(spark, model):
    (prediction,) = identify(
        spark, model, ["1 " * 200_000 + generate_text(1, 40, SYLLABLES[2][1])]
    )
    assert prediction.lang == "two"


def test_handles_edge_case_documents(spark, model):
    for prediction in identify(spark, model, [None, "", "12 ½ 😀 _"]):
        assert (prediction.lang, prediction.score, prediction.rejected) == (
            "und",
            0.0,
            True,
        )
    docs_df = create_documents_df(spark, make_edge_case_documents())
    filtered_df = drop_unknown_languages(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert not {row.doc_id for row in filtered_df.collect()} & {900, 901, 902, 908}


def test_empty_training_set_rejects_only_text_without_letters(spark):
    predictions = identify(
        spark, fit_language_model(create_labelled_df(spark, [])), ["kalo", "12"]
    )
    assert [(pred.lang, pred.rejected) for pred in predictions] == [
        ("und", False),
        ("und", True),
    ]


def test_training_sample_is_bounded_per_language(spark):
    rows = (
        [(str(n), "big") for n in range(500)]
        + [("same", "small")] * 5
        + [("other", "small")]
    )
    sample_df = bounded_sample(create_labelled_df(spark, rows), 20, "lang")
    assert dict(sample_df.groupBy("lang").count().collect()) == {"big": 20, "small": 2}


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labelled_df = read_table(spark, sample_dir, "documents")
    held_out_df = (
        document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    accuracy, rejection_rate = held_out_df.agg(
        expr("avg(int(lang = lang_pred))"), expr("avg(int(rejected))")
    ).first()
    assert accuracy >= 0.97 and rejection_rate <= 0.02
