"""Test operators against brute-force results on synthetic data with a hot key."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from stallwatch.operators import joins, timeline
from stallwatch.operators.calendar import build_daily_series
from stallwatch.operators.joins import (
    lookup,
    prefilter_by_keys,
    split_links,
    tiled_join,
    find_triangles,
)
from stallwatch.operators.matching import greedy_matching
from stallwatch.operators.ranking import number_rows_and_groups
from stallwatch.operators.similarity import find_similar_sets
from stallwatch.operators.timeline import (
    accumulate_as_of,
    flag_event_within,
    with_previous_time,
)
from stallwatch.workspace import materialize
from tests.support import bag, create_df


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Disable auto-broadcast joins and partition coalescing to simulate large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture
def draw() -> random.Random:
    return random.Random(3)


def key(rng: random.Random) -> int:
    return rng.choice([0, rng.randrange(20), rng.randrange(20)])


def random_timestamp(rng: random.Random) -> datetime:
    return datetime(2023, 12, 1) + timedelta(
        31 * rng.randrange(6), rng.randrange(-3, 3)
    )


def test_lookup_never_matches_null_keys(spark):
    df = create_df(spark, [(1,), (1,), (2,), (None,)], "key int")
    lookup_df = create_df(spark, [(1, "a"), (None, "b")], "key bigint, value string")
    expected = [(1, "a"), (1, "a"), (2, None), (None, None)]
    assert bag(lookup(df, lookup_df, "key", "left")) == bag(expected)
    assert bag(lookup(df, lookup_df, "key", "left_anti")) == bag([(2,), (None,)])


@pytest.mark.parametrize("buckets", [16, joins.SIEVE_BUCKETS])
def test_prefilter_keeps_all_matching_rows(spark, monkeypatch, buckets):
    monkeypatch.setattr(joins, "SIEVE_BUCKETS", buckets)
    df = spark.range(1000).selectExpr("id % 500 AS id")
    row_counts = bag(prefilter_by_keys(df, spark.range(5), "id"))
    assert all(row_counts[(row_id,)] == 2 for row_id in range(5))
    assert row_counts.total() < 400


def test_tiled_join_emits_each_pair_once_and_distributes_hot_key(spark, draw):
    left, right = (
        [(key(draw), draw.randrange(40)) for _ in range(150)] for _ in range(2)
    )
    left.append((None, 0))
    right.append((None, 0))
    joined_df = tiled_join(
        materialize(create_df(spark, left, "key int, a int")),
        create_df(spark, right, "key int, b int"),
        "key",
        tile_rows=7,
    ).withColumn("task", spark_partition_id())
    rows = joined_df.collect()
    expected = [
        (k, a, b)
        for k, a in left
        for right_key, b in right
        if k == right_key and k is not None
    ]
    assert bag(row[:3] for row in rows) == bag(expected)
    assert len({row.task for row in rows if row.key == 0}) == 3


def test_find_triangles_handles_low_and_high_degree_nodes(spark, draw, monkeypatch):
    monkeypatch.setattr(joins, "FEW_LINKS", 8)
    pairs, a_links, b_links = (
        {(key(draw), key(draw)) for _ in range(150)} for _ in range(3)
    )
    low_degree_df, high_degree_df = split_links(
        create_df(spark, b_links, "b int, via int"), "b"
    )
    assert high_degree_df is not None and low_degree_df.count() > 0
    triangles_df = find_triangles(
        create_df(spark, pairs, "a int, b int"),
        create_df(spark, a_links, "a int, via int"),
        low_degree_df,
        high_degree_df,
    )
    assert bag(triangles_df.select("a", "b", "via")) == bag(
        (a, b, via)
        for a, b in pairs
        for node, via in a_links
        if node == a and (b, via) in b_links
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, draw):
    rows = sorted({(key(draw), -draw.randrange(999)) for _ in range(400)})
    df = create_df(spark, [(k, -value) for k, value in rows], "key int, value int")
    numbered_df = number_rows_and_groups(df, "key", [desc("value")], "number", "rank")
    key_counts, expected = Counter(), []
    for row_number, (k, value) in enumerate(rows, 1):
        key_counts[k] += 1
        expected.append((k, -value, row_number, key_counts[k]))
    assert bag(numbered_df) == bag(expected)


def test_with_previous_time_crosses_month_boundaries(spark, draw):
    events = [(key(draw), random_timestamp(draw)) for _ in range(200)]
    events_df = create_df(spark, events, "key int, at timestamp_ntz")
    expected = [
        (*curr, prev[1])
        for prev, curr in pairwise(sorted(set(events)))
        if prev[0] == curr[0]
    ]
    assert bag(with_previous_time(events_df, "key", "at", "before")) == bag(expected)


@pytest.mark.parametrize(
    ("combine", "fold", "forward", "max_hot_keys"),
    [
        (F.max, max, False, 2048),
        (F.min, min, True, 8),
        (F.sum, sum, False, 8),
        (F.sum, sum, True, 1),
    ],
)
def test_as_of_join(spark, draw, monkeypatch, combine, fold, forward, max_hot_keys):
    monkeypatch.setattr(timeline, "MAX_HOT_KEYS", max_hot_keys)
    rows = list({(key(draw), random_timestamp(draw)) for _ in range(150)})
    events = [
        (key(draw), random_timestamp(draw), draw.randrange(1000)) for _ in range(120)
    ]
    result_df = accumulate_as_of(
        create_df(spark, rows, "key int, at timestamp_ntz"),
        create_df(spark, events, "key int, at timestamp_ntz, value int"),
        ["key"],
        "at",
        combine,
        forward,
    )

    def compute_expected(row_key: int, as_of: datetime) -> int | None:
        values = [
            v
            for k, t, v in events
            if k == row_key and (t >= as_of if forward else t <= as_of)
        ]
        return fold(values) if values else None

    assert bag(result_df) == bag((*row, compute_expected(*row)) for row in rows)


def test_flag_event_within_has_inclusive_bounds(spark, draw):
    rows = [(k, start) for k in range(3) for start in range(-40, 40)]
    events = [(draw.randrange(2), draw.randrange(-40, 40)) for _ in range(9)]
    flagged_df = flag_event_within(
        create_df(spark, rows, "key int, start bigint"),
        create_df(spark, events, "key int, second bigint"),
        ["key"],
        col("start"),
        7,
        "found",
    )
    assert bag(flagged_df) == bag(
        (
            row_key,
            start,
            any(k == row_key and start <= second <= start + 7 for k, second in events),
        )
        for row_key, start in rows
    )


def test_daily_series_carries_running_totals_across_years(spark):
    start, end = date(2021, 12, 30), date(2024, 1, 2)
    deltas = {start: 5, date(2022, 1, 1): -2, date(2024, 1, 1): 4, date(2024, 1, 3): 9}
    df = create_df(spark, deltas.items(), "calendar_day date, level int")
    series_df = build_daily_series(
        df.withColumn("flow", col("level")), end, ["level"], ["flow"]
    )
    days = [start + timedelta(n) for n in range((end - start).days + 1)]
    assert bag(series_df) == bag(
        (day, deltas.get(day, 0), sum(n for dt, n in deltas.items() if dt <= day))
        for day in days
    )


def test_greedy_matching_equals_sequential_algorithm(spark, draw):
    pairs = list({(key(draw), key(draw)) for _ in range(200)})
    draw.shuffle(pairs)
    seeker_counts = Counter()
    target_counts = Counter()
    expected = []
    for priority, (seeker, target) in enumerate(pairs):
        if seeker_counts[seeker] < 3 and target_counts[target] < 2:
            seeker_counts[seeker] += 1
            target_counts[target] += 1
            expected.append((priority, seeker_counts[seeker]))
    rows = [(*pair, priority) for priority, pair in enumerate(pairs)]
    candidates_df = create_df(spark, rows, "seeker int, target int, priority int")
    matches_df = greedy_matching(candidates_df, ("seeker", 3), ("target", 2))
    assert bag(matches_df.select("priority", "place")) == bag(expected)


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 3), Fraction(1)])
def test_similarity_join_finds_all_pairs_meeting_threshold(spark, draw, threshold):
    sets = [{0, *draw.sample(range(12), draw.randrange(1, 10))} for _ in range(90)]
    sets += [set(range(300)), set(range(100, 320)), *sets[:5]]
    members = [(owner, item) for owner, items in enumerate(sets) for item in items]
    similar_df = find_similar_sets(
        create_df(spark, members, "owner int, item int"), threshold, 4
    )
    assert bag(similar_df) == bag(
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if min(len(set_a), len(set_b)) >= 4
        and Fraction(len(set_a & set_b), len(set_a | set_b)) >= threshold
    )
