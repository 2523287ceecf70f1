"""Test that sketch estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from stallwatch.sketches.audiences import (
    approx_active_doctor_rollup,
    approx_rep_audience,
)
from stallwatch.sketches.senders import (
    approx_chat_gap_quantiles,
    approx_heavy_senders,
    find_heavy_senders,
)
from tests.support import bag, run_sql_as_dicts


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_estimates_distinct(result_df, ids_by_key: dict[tuple, list]) -> None:
    rows = result_df.collect()
    assert bag(row[:-1] for row in rows) == bag(
        (*key, len(ids)) for key, ids in ids_by_key.items()
    )
    for *key, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(ids_by_key[tuple(key)])), rel=0.03, abs=1
        )


def assert_heavy_hitters(rows, counts: Counter, total: int) -> None:
    assert {rep for rep, count in counts.items() if count * 1000 >= total} <= {
        r[0] for r in rows
    }
    for rep, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[rep] * 2000 >= total >= abs(estimate - counts[rep]) * 2000


def test_approx_rep_audience(spark, data_dir):
    readers_by_rep = defaultdict(list)
    for chat in run_sql_as_dicts("clean_rep_chats", data_dir):
        if chat["rep_id"] and chat["reader_id"]:
            readers_by_rep[(chat["rep_id"],)].append(chat["reader_id"])
    assert_estimates_distinct(approx_rep_audience(spark, data_dir), readers_by_rep)


def test_approx_active_doctor_rollup(spark, data_dir):
    chats = [
        chat
        for chat in run_sql_as_dicts("clean_doctor_chats", data_dir)
        if all(chat.values())
    ]
    first_day = min(chat["updated_at"] for chat in chats).date()
    doctors_by_period = defaultdict(list)
    for chat in chats:
        day = chat["updated_at"].date()
        period_starts = (
            day,
            day - timedelta(day.weekday()),
            day.replace(day=1),
            first_day,
        )
        for period in zip(("day", "week", "month", "all"), period_starts):
            doctors_by_period[period].append(chat["doctor_id"])
    assert_estimates_distinct(
        approx_active_doctor_rollup(spark, data_dir), doctors_by_period
    )


def test_approx_chat_gap_quantiles(spark, data_dir):
    chats = {
        (chat["rep_id"], chat["updated_at"])
        for chat in run_sql_as_dicts("clean_rep_chats", data_dir)
    }
    gaps_by_month = defaultdict(list)
    for (prev_rep, prev_ts), (rep, ts) in pairwise(sorted(filter(all, chats))):
        if prev_rep == rep:
            gaps_by_month[ts.date().replace(day=1)].append(
                (ts - prev_ts).total_seconds()
            )
    rows = approx_chat_gap_quantiles(spark, data_dir).collect()
    assert bag(row[:2] for row in rows) == bag(
        (month, len(gaps)) for month, gaps in gaps_by_month.items()
    )
    for month, count, *estimates in rows:
        sorted_gaps = sorted(gaps_by_month[month])
        tolerance = 0.002 * count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sorted_gaps, estimate) + 1
            max_rank = bisect_right(sorted_gaps, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_heavy_senders(spark, data_dir):
    chats = run_sql_as_dicts("clean_rep_chats", data_dir)
    counts = Counter(chat["rep_id"] for chat in chats if chat["rep_id"])
    assert_heavy_hitters(
        approx_heavy_senders(spark, data_dir).collect(), counts, counts.total()
    )


def test_heavy_senders_when_cardinality_exceeds_sketch_capacity(spark):
    """Five reps are exactly at the reporting threshold; nearly all others have a single chat."""
    total = 600_000
    rep_expr = "CASE WHEN id % 1000 < 5 THEN id % 1000 WHEN id % 2500 = 7 THEN 7 ELSE id + 10 END"
    chats_df = spark.range(0, total, 1, 6).selectExpr(f"string({rep_expr}) AS rep_id")
    counts = Counter({**dict.fromkeys("01234", 600), "7": 240})
    assert_heavy_hitters(find_heavy_senders(chats_df).collect(), counts, total)
