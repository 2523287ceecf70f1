"""Check territories, regions and influence against plain Python on sample and synthetic graphs."""

import random
from collections import Counter, defaultdict

import pytest

from stallwatch.network.influence import doctor_influence_rank
from stallwatch.network.territories import (
    find_regions,
    find_territories,
    territory_communities,
    territory_components,
)
from stallwatch.operators import graphs
from stallwatch.operators.graphs import detect_communities, iter_community_passes
from stallwatch.operators.joins import lookup
from tests.support import bag, create_df, run_sql, run_sql_as_dicts

ASSIGNMENT_SCHEMA = "rep_id string, hospital_id string"


def build_adjacency_sets(edges, left_type: str, right_type: str) -> dict[tuple, set]:
    adjacency = defaultdict(set)
    for left_id, right_id in edges:
        if left_id and right_id:
            adjacency[left_type, left_id].add((right_type, right_id))
            adjacency[right_type, right_id].add((left_type, left_id))
    return adjacency


def compute_expected_territories(edges) -> list[tuple]:
    adjacency = build_adjacency_sets(edges, "rep", "hospital")
    rows = []
    unvisited = set(adjacency)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component.extend(adjacency[node] & unvisited)
            unvisited -= adjacency[node]
        hospitals = [
            node_id for node_type, node_id in component if node_type == "hospital"
        ]
        sizes = (len(component) - len(hospitals), len(hospitals))
        rows += [(*node, min(hospitals), *sizes) for node in component]
    return rows


def test_territories_match_bfs_connected_components(spark, data_dir):
    _, edges = run_sql("covered_hospitals", data_dir)
    assert bag(territory_components(spark, data_dir)) == bag(
        compute_expected_territories(edges)
    )


def test_territories_handle_long_chains_and_rep_hospital_id_collisions(spark):
    chain = [(f"c{n}", f"c{n + step}") for n in range(1500) for step in (0, 1)]
    star = [(f"s{n}", "hub") for n in range(500)]
    edges = [*chain, *star, *star, ("x", "y"), ("y", "x"), ("x", None), (None, "hub")]
    territories_df = find_territories(create_df(spark, edges, ASSIGNMENT_SCHEMA))
    assert bag(territories_df) == bag(compute_expected_territories(edges))


def test_regions_recover_planted_communities_despite_hub_node(spark):
    rng = random.Random(5)
    edges = [("lone", "lone"), (None, "hub")]
    for group in range(12):
        for rep in (f"{group}/r{i}" for i in range(40)):
            edges += [(rep, f"{group}/h{i}") for i in rng.sample(range(10), 4)]
            edges += [(rep, "hub")] * (rng.random() < 0.3)
    members = find_regions(create_df(spark, edges, ASSIGNMENT_SCHEMA)).collect()

    assert bag(row[:2] for row in members) == bag(
        build_adjacency_sets(edges, "rep", "hospital")
    )
    group_region_pairs = [
        (row.member_id.split("/")[0], row.region_id) for row in members
    ]
    top_overlaps = Counter(group_region_pairs).most_common(12)
    assert len({group for (group, _), _ in top_overlaps}) == 12
    assert len({region for (_, region), _ in top_overlaps}) == 12
    assert sum(size for _, size in top_overlaps) >= 0.95 * len(members)
    sizes = Counter(row.region_id for row in members)
    assert all(
        row.region_reps + row.region_hospitals == sizes[row.region_id]
        for row in members
    )


def test_sample_regions_have_high_modularity(spark, sample_dir):
    region_by_node = {
        row[:2]: row.region_id
        for row in territory_communities(spark, sample_dir).collect()
    }
    _, edges = run_sql("covered_hospitals", sample_dir)
    edge_regions = [
        (region_by_node["rep", rep], region_by_node["hospital", hospital])
        for rep, hospital in edges
    ]
    rep_degrees, hospital_degrees = map(Counter, zip(*edge_regions))
    expected_intra_edges = sum(
        degree * hospital_degrees[region] for region, degree in rep_degrees.items()
    ) / len(edge_regions)
    assert (
        sum(left == right for left, right in edge_regions) - expected_intra_edges
    ) / len(edge_regions) >= 0.85


def test_community_detection_iterates_until_modularity_stops_improving(
    spark, sample_dir
):
    _, edges = run_sql("covered_hospitals", sample_dir)
    edges_df = create_df(spark, edges, "left string, right string")
    final_labels = [bag(labels_df) for labels_df in detect_communities(edges_df)]
    passes = iter_community_passes(edges_df)
    history = []
    for *labels, modularity in passes:
        history.append(modularity)
        if list(map(bag, labels)) == final_labels:
            break
    assert len(history) > 2 and history == sorted(set(history))
    assert next(passes)[2] <= history[-1]


def test_pass_after_convergence_does_not_join_edges(spark, monkeypatch):
    join_input_counts = []

    def spy_lookup(df, lookup_df, *args):
        join_input_counts.extend([df.count(), lookup_df.count()])
        return lookup(df, lookup_df, *args)

    edges = [
        (f"{g}/r{r}", f"{g}/h{h}")
        for g in range(3)
        for r in range(20)
        for h in range(20)
    ]
    passes = iter_community_passes(create_df(spark, edges, "left string, right string"))
    converged_modularity = next(passes)[2]
    assert next(passes)[2] == converged_modularity
    monkeypatch.setattr(graphs, "lookup", spy_lookup)
    assert next(passes)[2] == converged_modularity
    assert max(join_input_counts) == 3 * 20


def test_influence_matches_twenty_pagerank_iterations(spark, data_dir):
    meetings = run_sql_as_dicts("clean_meetings", data_dir)
    edges = [
        (row["rep_id"], row["doctor_id"])
        for row in meetings
        if row["status"] == "FIXED"
    ]
    adjacency = build_adjacency_sets(edges, "rep", "doctor")
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(20):
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85 * sum(scores[n] / len(adjacency[n]) for n in neighbours)
            for node, neighbours in adjacency.items()
        }
    result = doctor_influence_rank(spark, data_dir).collect()
    degrees = [
        (node_id, len(neighbours))
        for (node_type, node_id), neighbours in adjacency.items()
        if node_type == "doctor"
    ]
    assert bag(row[:2] for row in result) == bag(degrees)
    expected = [scores["doctor", row.doctor_id] for row in result]
    assert [row.score for row in result] == pytest.approx(expected, rel=1e-11)
