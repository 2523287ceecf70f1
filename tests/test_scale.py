"""Test query plan properties that matter at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from stallwatch.analytics import coverage
from stallwatch.jobs import BATCH_JOBS
from stallwatch.operators import matching
from stallwatch.operators.joins import (
    skew_left_join,
    lookup,
    tiled_join,
    find_triangles,
)
from stallwatch.workspace import materialize
from tests.support import bag, get_final_plan, create_df


@pytest.fixture
def as_if_large(configure):
    """Lower the size thresholds so that Spark plans small tables like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_skew_left_join_splits_right_side_hot_key(spark, as_if_large):
    left_df = create_df(spark, [(0,), (0,), (1,), (3,), (None,)], "key bigint")
    right_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) key", "md5(hex(id)) t"
    )
    joined_df = skew_left_join(left_df, right_df, "key")
    assert largest_task_share(joined_df) < 0.25
    counts_df = joined_df.groupBy("key").agg(count("*"), F.max("t") > "")
    assert bag(counts_df) == bag(
        [(0, 20_000, True), (1, 1, True), (3, 1, None), (None, 1, None)]
    )


def test_skew_left_join_distributes_duplicate_rows_on_both_sides(spark, as_if_large):
    duplicates_df = spark.range(0, 3000, 1, 1).selectExpr("0 AS key")
    assert (
        largest_task_share(skew_left_join(duplicates_df, duplicates_df, "key")) < 0.25
    )


def test_find_triangles_uses_tiled_join_for_high_degree_nodes(spark, as_if_large):
    coverage_df = spark.range(2000).selectExpr("id AS rep", "0 AS via")
    high_degree_df = materialize(
        spark.range(600).selectExpr("id AS doctor", "0 AS via")
    )
    pairs_df = spark.range(600).selectExpr("id AS rep", "id AS doctor")
    triangles_df = find_triangles(
        pairs_df, coverage_df, high_degree_df.limit(0), high_degree_df
    )
    assert re.search(
        r"hashpartitioning\(via#\d+, _row#\w+, _column", get_final_plan(triangles_df)
    )
    assert triangles_df.count() == 600


def test_reach_join_scales_linearly_when_all_members_share_hospitals(
    spark, monkeypatch
):
    join_row_counts = []

    def tiled_join_spy(*args):
        joined_df = tiled_join(*args)
        join_row_counts[-1] += joined_df.count()
        return joined_df

    monkeypatch.setattr(coverage, "tiled_join", tiled_join_spy)
    meetings_df = create_df(
        spark, [], "rep_id string, doctor_id string, status string, origin string"
    )
    for num_members in (200, 400):
        join_row_counts.append(0)
        links_df = spark.range(num_members).selectExpr(
            "string(id)", "explode(array('A', 'B', 'C'))"
        )
        link_dfs = (
            links_df.toDF(id_col, "hospital_id") for id_col in ("rep_id", "doctor_id")
        )
        reach_df = coverage.measure_reach(*link_dfs, meetings_df)
        assert bag(reach_df.select("reachable_doctors")) == {
            (num_members,): num_members
        }
    assert 0 < join_row_counts[1] <= 2 * join_row_counts[0]


def test_later_matching_iterations_materialize_only_conflicting_pairs(
    spark, monkeypatch
):
    seekers_per_write = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        seekers_per_write.append({row.seeker for row in materialized_df.collect()})
        return materialized_df

    monkeypatch.setattr(matching, "materialize", materialize_spy)
    conflicting_pairs = [(seeker, target) for target in range(3) for seeker in range(3)]
    pairs = [*conflicting_pairs, *((i, i) for i in range(10, 200))]
    rows = [(*pair, priority) for priority, pair in enumerate(pairs)]
    candidates_df = create_df(spark, rows, "seeker int, target int, priority int")
    matches_df = matching.greedy_matching(candidates_df, ("seeker", 1), ("target", 1))
    assert bag(matches_df.select("seeker", "target")) == bag(
        p for p in pairs if p[0] == p[1]
    )
    assert seekers_per_write[3:] and all(
        seekers <= {1, 2} for seekers in seekers_per_write[3:]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_splits_hot_key_between_two_aggregations(spark, as_if_large, how):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) key", "md5(hex(id)) text"
    )
    counts_df = df.groupBy("key").count().filter("count > 1")

    def get_aggregation_plan(joined_df) -> str:
        return get_final_plan(joined_df.groupBy("key").agg(F.max(F.hash("*"))))

    assert "skew=true" in get_aggregation_plan(lookup(df, counts_df, "key", how))
    assert "skew=true" not in get_aggregation_plan(df.join(counts_df, "key", how))


def test_tiled_join_distributes_small_duplicate_input_with_large_fanout(spark):
    duplicates_df = spark.range(0, 1000, 1, 1).selectExpr("0 AS key")
    right_df = spark.range(0, 50, 1, 1).selectExpr("0 AS key", "id")
    joined_df = tiled_join(
        materialize(duplicates_df), materialize(right_df), "key", tile_rows=50
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 50_000 and len(partition_sizes) == 3


def test_top_hospitals_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_final_plan(BATCH_JOBS["upsell_top_hospitals"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_final_plan(BATCH_JOBS["approx_rep_audience"](spark, sample_dir))
    assert "ReadSchema: struct<rep_id:string,reader_id:string>" in plan
    plan = get_final_plan(BATCH_JOBS["repeated_contracts"](spark, sample_dir))
    assert "PushedFilters: [Or(IsNull(cancel_booked),IsNull(cancel_done))" in plan


@pytest.mark.parametrize("name", ["rep_chat_sessions", "approx_chat_gap_quantiles"])
def test_largest_table_is_scanned_and_parsed_once(spark, sample_dir, name):
    plan = get_final_plan(BATCH_JOBS[name](spark, sample_dir))
    assert plan.count("FileScan") == plan.count("regexp_extract") == 1
