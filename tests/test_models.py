"""Tests for the models on holdout data, synthetic effects and edge cases."""

import random
from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from stallwatch.models.cancellation import (
    cancellation_risk_model,
    predict_cancellations,
)
from stallwatch.models.learning import fit_probability
from stallwatch.models.recommender import hospital_recommender, recommend
from stallwatch.models.response import meeting_response_model, predict_answers
from stallwatch.models.segments import cluster_profiles, rep_segments
from stallwatch.models.uplift import (
    contact_uplift_model,
    build_training_episodes,
    with_stall_state,
)
from stallwatch.operators import graphs
from stallwatch.operators.joins import lookup
from stallwatch.rules import DEFAULT_RULES
from stallwatch.sources.tables import load_inputs
from tests.scenario import TABLES
from tests.support import bag, create_df, run_sql_as_dicts, write_tables


def assert_prediction_quality(rows, min_auc: float, max_bias: float) -> None:
    """Check AUC and bias. The last two columns must be the label and its predicted probability."""
    labels = np.array([row[-2] for row in rows])
    scores = np.array([row[-1] for row in rows])
    negative_scores = np.sort(scores[~labels])
    ranks = [
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    ]
    assert len(rows) >= 2000 and 0 <= scores.min() and scores.max() <= 1
    assert np.mean(ranks) / len(negative_scores) >= min_auc
    assert abs(scores.mean() - labels.mean()) <= max_bias


def collect_predictions(df) -> dict:
    return {row[:3]: row[-1] for row in df.collect()}


def test_cancellation_risk_quality_on_holdout_purchases(spark, large_dir):
    assert_prediction_quality(
        cancellation_risk_model(spark, large_dir).collect(), 0.65, 0.05
    )


def test_cancellation_risk_has_no_leakage_from_future_cancellations_or_chats(
    spark, sample_dir
):
    inputs = load_inputs(spark, sample_dir)
    masked_cancel_booked = when(
        col("purchased_at") < "2023-07-01", col("cancel_booked")
    )
    masked_inputs = replace(
        inputs,
        purchases=inputs.purchases.withColumn("cancel_booked", masked_cancel_booked),
        rep_chats=inputs.rep_chats.filter("updated_at < '2023-12-31'"),
    )
    expected = collect_predictions(predict_cancellations(inputs))
    assert collect_predictions(predict_cancellations(masked_inputs)) == pytest.approx(
        expected, abs=1e-6
    )


def test_response_model_quality_on_holdout_requests(spark, large_dir):
    assert_prediction_quality(
        meeting_response_model(spark, large_dir).collect(), 0.65, 0.03
    )


def test_response_model_scores_every_request_without_label_leakage(spark, awkward_dir):
    meetings_df = load_inputs(spark, awkward_dir).meetings
    masked_df = meetings_df.withColumn(
        "status", expr("if(requested_at < '2024-02-01', status, 'NEW')")
    )
    result_df = predict_answers(meetings_df, DEFAULT_RULES)
    assert collect_predictions(
        predict_answers(masked_df, DEFAULT_RULES)
    ) == pytest.approx(collect_predictions(result_df))

    answered = defaultdict(bool)
    for row in run_sql_as_dicts("stream_meeting_dedup", awkward_dir):
        requested_at = row["requested_at"]
        if row["origin"] == "MR" and datetime(2024, 2, 1) <= requested_at < datetime(
            2024, 3, 27
        ):
            answered[row["rep_id"], row["doctor_id"], requested_at] |= row[
                "status"
            ] in ("FIXED", "CANCELED")
    assert bag(result_df.drop("probability")) == bag(
        (*key, label) for key, label in answered.items()
    )


def test_segments_have_low_inertia_and_are_ordered_by_activity(spark, large_dir):
    rows = rep_segments(spark, large_dir).collect()
    features = np.log1p([row[1:5] for row in rows])
    features = (features - features.mean(0)) / features.std(0)
    clusters = [
        features[[row.segment == segment for row in rows]] for segment in range(5)
    ]
    assert (
        sum(((c - c.mean(0)) ** 2).sum() for c in clusters)
        <= 0.36 * (features**2).sum()
    )
    assert [c.mean() for c in clusters] == sorted(c.mean() for c in clusters)


def test_segments_count_activity_of_registered_reps(spark, awkward_dir):
    reps = run_sql_as_dicts("clean_reps", awkward_dir)
    counts = {row["rep_id"]: [0] * 4 for row in reps if row["rep_id"]}
    chats = run_sql_as_dicts("clean_rep_chats", awkward_dir)
    rows_per_feature = [
        run_sql_as_dicts("covered_hospitals", awkward_dir),
        [
            row
            for row in run_sql_as_dicts("clean_meetings", awkward_dir)
            if row["origin"] == "MR"
        ],
        chats,
        [row for row in chats if row["reader_id"]],
    ]
    for i, rows in enumerate(rows_per_feature):
        for row in rows:
            counts.get(row["rep_id"], [0] * 4)[i] += 1
    result_df = rep_segments(spark, awkward_dir).drop("segment")
    assert bag(result_df) == bag(
        (rep, *rep_counts) for rep, rep_counts in counts.items()
    )


def test_identical_reps_share_one_segment(spark):
    schema = "rep_id string, hospital_count int, request_rows int, chat_rows int, read_rows int"
    profiles_df = create_df(spark, [(rep, 2, 0, 5, 1) for rep in "abc"], schema)
    assert [row.segment for row in cluster_profiles(profiles_df).collect()] == [0, 0, 0]


def assert_recommends_new_hospitals(rows, pairs) -> None:
    hospitals_by_rep = defaultdict(set)
    recs_by_rep = defaultdict(list)
    for rep, hospital in pairs:
        hospitals_by_rep[rep].add(hospital)
    for row in sorted(rows):
        recs_by_rep[row.rep_id].append(row)
    hospitals = set().union(*hospitals_by_rep.values())
    assert set(recs_by_rep) <= set(hospitals_by_rep)
    for rep, covered in hospitals_by_rep.items():
        expected_count = min(3, len(hospitals) - len(covered))
        rec_ids = {r.hospital_id for r in recs_by_rep[rep]}
        assert [row.rep_rank for row in recs_by_rep[rep]] == list(
            range(1, expected_count + 1)
        )
        assert (
            len(rec_ids) == expected_count
            and rec_ids <= hospitals
            and not rec_ids & covered
        )
        assert recs_by_rep[rep] == sorted(recs_by_rep[rep], key=lambda row: -row.score)


def test_recommender_recall_on_holdout_assignments(spark, large_dir):
    train_pairs, holdout_pairs = set(), set()
    for row in run_sql_as_dicts("coverage_incremental_merge", large_dir):
        is_holdout = row["first_start_day"] and row["first_start_day"].year >= 2024
        (holdout_pairs if is_holdout else train_pairs).add(
            (row["rep_id"], row["hospital_id"])
        )
    rows = hospital_recommender(spark, large_dir).collect()
    assert_recommends_new_hospitals(rows, train_pairs)
    train_reps = {rep for rep, _ in train_pairs}
    eval_pairs = {pair for pair in holdout_pairs if pair[0] in train_reps}
    assert len(
        eval_pairs & {(row.rep_id, row.hospital_id) for row in rows}
    ) >= 0.3 * len(eval_pairs)


def test_recommender_falls_back_to_other_regions(spark):
    full_coverage = [("all", f"H{n}") for n in range(30)]
    near_full_coverage = [("nearly", f"H{n}") for n in range(28)]
    pairs = [
        *full_coverage,
        *near_full_coverage,
        ("one", "H0"),
        ("two", "H29"),
        ("two", "H28"),
    ]
    rows = recommend(
        create_df(spark, pairs, "rep_id string, hospital_id string")
    ).collect()
    assert_recommends_new_hospitals(rows, pairs)


def test_recommender_joins_string_ids_only_before_and_after_community_detection(
    spark, monkeypatch
):
    join_has_strings = []

    def spy_lookup(df, lookup_df, *args):
        join_has_strings.append(
            any(dtype == "string" for _, dtype in df.dtypes + lookup_df.dtypes)
        )
        return lookup(df, lookup_df, *args)

    monkeypatch.setattr(graphs, "lookup", spy_lookup)
    pairs = [
        (f"{g}/r{r}", f"{g}/h{h}") for g in range(2) for r in range(4) for h in range(4)
    ]
    rows = recommend(
        create_df(spark, pairs, "rep_id string, hospital_id string")
    ).collect()
    assert_recommends_new_hospitals(rows, pairs)
    assert len(join_has_strings) > 4 and not any(join_has_strings[2:-2])


def test_uplift_scores_each_stalled_rep_once(spark, awkward_dir):
    rows = contact_uplift_model(spark, awkward_dir).collect()
    stalled = {
        (row["rep_id"], row["reason"])
        for row in run_sql_as_dicts("stalled_reps", awkward_dir)
    }
    assert bag(row[:2] for row in rows) == bag(stalled)
    assert all(0 <= row[2] <= 1 and 0 <= row[3] <= 1 for row in rows)


def test_uplift_recovers_synthetic_treatment_effect(spark, tmp_path):
    """Simulate an uplift of 50 percentage points from contact, only for reps with read chats."""
    rng, tables = random.Random(11), defaultdict(list)

    def add_buyer(rep: str, purchased_at: datetime, is_read: bool) -> None:
        tables["purchases"].append({"rep_id": rep, "purchased_at": str(purchased_at)})
        chat = {
            "rep_id": rep,
            "updated_at": "2022-12-01",
            "reader_id": "D1" if is_read else None,
        }
        tables["rep_chats"] += [chat] * 4

    def add_request(rep: str, requested_at: datetime) -> None:
        request = {
            "rep_id": rep,
            "origin": "MR",
            "status": "NEW",
            "requested_at": str(requested_at),
        }
        tables["meetings"].append(request)

    for i in range(4000):
        rep, is_read, is_contacted = f"past{i}", rng.random() < 0.5, rng.random() < 0.5
        purchased_at = datetime(2023, 1, 1) + timedelta(rng.randrange(300))
        add_buyer(rep, purchased_at, is_read)
        add_request(rep, datetime(2022, 12, 1))
        if is_contacted:
            sent_at = purchased_at + timedelta(rng.randrange(16))
            tables["contact_log"].append({"rep_id": rep, "sent_at": str(sent_at)})
            if is_read and rng.random() < 0.5:
                add_request(rep, sent_at + timedelta(3))
    for rep in ("read", "unread"):
        add_buyer(rep, datetime(2024, 3, 23), rep == "read")
        add_request(rep, datetime(2022, 12, 1))
        tables["reps"].append({"rep_id": rep})
        tables["assignments"] += [
            {"rep_id": rep, "hospital_id": hospital} for hospital in ("H1", "H2")
        ]

    result_df = contact_uplift_model(spark, write_tables(tmp_path, tables))
    uplift = dict(result_df.select("rep_id", "uplift").collect())
    assert uplift == pytest.approx({"read": 0.5, "unread": 0.0}, abs=0.08)


def test_model_fits_with_only_three_positive_examples(spark):
    train_df = create_df(
        spark, [(n, n >= 17) for n in range(20)], "size int, outcome boolean"
    )
    probability_col = fit_probability(train_df, "outcome", [col("size")])
    probabilities = [
        value for _, value in sorted(train_df.select("size", probability_col).collect())
    ]
    assert probabilities == sorted(set(probabilities))


def test_rep_contacted_within_outcome_window_is_excluded_from_control_group(spark):
    purchased_at = datetime(2023, 1, 1)
    reps = [f"M{i}" for i in range(40)]
    purchase_rows = [(rep, purchased_at) for rep in reps]
    purchases_df = create_df(
        spark, purchase_rows, "rep_id string, purchased_at timestamp_ntz"
    )
    contact_rows = [
        (rep, purchased_at + timedelta(15 if rep == "M0" else 20)) for rep in reps
    ]
    contact_log_df = create_df(
        spark, contact_rows, "rep_id string, sent_at timestamp_ntz"
    )
    episodes = build_training_episodes(
        purchases_df, contact_log_df, DEFAULT_RULES
    ).collect()
    for row in episodes:
        untreated_group = (
            "contacted later" if row.decision_day >= date(2023, 1, 7) else "left alone"
        )
        assert row.group == ("contacted" if row.rep_id == "M0" else untreated_group)
    assert len({row.group for row in episodes}) == 3


def test_stall_state_is_computed_as_of_decision_day(spark, tmp_path):
    inputs = load_inputs(spark, write_tables(tmp_path, TABLES))
    expected = [
        ("M1", 30, False, False),
        ("M1", 31, True, True),
        ("M10", 26, False, True),
    ]
    expected = [(rep, date(2024, 3, day), *state) for rep, day, *state in expected]
    cases_df = create_df(
        spark, [row[:2] for row in expected], "rep_id string, decision_day date"
    )
    assert bag(with_stall_state(cases_df, inputs, DEFAULT_RULES)) == bag(expected)
