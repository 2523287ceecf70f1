"""Iterative algorithms on bipartite graphs, such as reps and their hospitals.

`links` is an edge list with columns `left` and `right`, no nulls and no duplicates, and should be
cheap to rescan. The two sides are separate node sets. Every step is a `lookup` join followed by an
aggregation with a map-side combine, so high-degree nodes need no special handling.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from stallwatch.operators.joins import lookup
from stallwatch.operators.ranking import number_rows
from stallwatch.workspace import (
    drop_materialized,
    materialize,
    materialize_all,
    materialize_with_count,
    observe_sums,
)

STEPS_PER_PLAN = 5
MERGE_SHARE = 0.1
SIDES = ("left", "right")


def connected_components(links: DataFrame) -> DataFrame:
    """Add a `label` to each edge that uniquely identifies its connected component.

    Each left node is first merged into one of its right neighbours. The graph is then contracted
    until no edges remain: every node takes two hops towards the minimum of a pseudo-random order,
    and nodes with the same representative are merged. The number of passes is logarithmic in the
    graph size, regardless of path length (based on Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    initial_labels = links.groupBy("left").agg(F.min("right").alias("label"))
    labelled = materialize(lookup(links, initial_labels, "left"))
    edges = labelled.selectExpr("right AS node", "label AS other")
    mappings = []
    edge_count = None
    while edge_count != 0:
        representatives = materialize(_find_representatives(edges))
        mappings.append(representatives)
        merged = _relabel(
            _relabel(edges, "node", representatives), "other", representatives
        )
        contracted, edge_count = materialize_with_count(
            merged.filter("node != other")
            .selectExpr("least(node, other) AS node", "greatest(node, other) AS other")
            .distinct()
        )
        drop_materialized(edges)
        edges = contracted

    representatives = mappings.pop()
    while mappings:
        representatives = _relabel(mappings.pop(), "leader", representatives)
        if mappings and len(mappings) % STEPS_PER_PLAN == 0:
            representatives = materialize(representatives)
    return _relabel(labelled, "label", representatives)


def page_rank(links: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each `right` node's `degree` and PageRank `score` after a fixed number of iterations.

    One side's scores depend only on the other side's previous scores, so each iteration updates just
    the side that the result needs. Scores stay scaled by the node count and are normalised at the end.
    """
    node_count = sum(links.agg(count_distinct("left"), count_distinct("right")).first())
    src_col, dst_col = ("left", "right") if iterations % 2 else ("right", "left")
    degree = count("*").alias("degree")
    scores = links.groupBy(src_col).agg(degree, lit(1.0).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % STEPS_PER_PLAN == 0:
            scores = materialize(scores)
        contributions = lookup(
            links, scores.selectExpr(src_col, "score / degree AS share"), src_col
        )
        score = expr(f"{1 - damping}D + {damping}D * sum(share) AS score")
        scores = contributions.groupBy(dst_col).agg(degree, score)
        src_col, dst_col = dst_col, src_col
    return scores.withColumn("score", col("score") / max(node_count, 1))


def detect_communities(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a community `label` for the left and right nodes, with few edges between communities.

    Label propagation continues until a pass no longer improves modularity.
    """
    nodes = _index_nodes(links)
    passes = _iter_indexed_passes(links, nodes, MERGE_SHARE)
    for (*best_labels, modularity), (*next_labels, next_modularity) in pairwise(passes):
        if next_modularity <= modularity:
            drop_materialized(*next_labels)
            return _restore_node_names(best_labels, nodes)
        drop_materialized(*best_labels)


def iter_community_passes(
    links: DataFrame, merge_share: float = MERGE_SHARE
) -> Iterator[tuple[DataFrame, DataFrame, Fraction]]:
    """Yield the left labels, right labels and exact modularity after each pass, indefinitely.

    In each pass the left nodes, then the right nodes, adopt the label with the highest bipartite
    modularity gain (Barber and Clark, "Detecting network communities by propagating labels under
    constraints", 2009). Subtracting the edges expected by chance stops hubs from absorbing their
    neighbourhoods. Single-node moves leave communities fragmented, so between passes a fragment is
    merged into a larger one if the edges between them exceed the expected count by at least
    `merge_share` of the fragment's volume (total degree).
    """
    nodes = _index_nodes(links)
    for *labels, modularity in _iter_indexed_passes(links, nodes, merge_share):
        yield *_restore_node_names(labels, nodes), modularity


def _find_representatives(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum by hash of itself and its neighbours, then pointer-jump once."""

    def hash_sort_key(col_name: str) -> Column:
        return expr(f"named_struct('draw', xxhash64({col_name}), 'id', {col_name})")

    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    min_key = least(F.min(hash_sort_key("other")), hash_sort_key("node"))
    parents = (
        symmetric_edges.dropna().groupBy("node").agg(min_key["id"].alias("leader"))
    )
    return _relabel(parents, "leader", parents)


def _relabel(rows: DataFrame, col_name: str, mapping: DataFrame) -> DataFrame:
    """Remap `col_name` from `node` to `leader` using `mapping`, keeping unmatched values."""
    replacements = mapping.selectExpr(f"node AS {col_name}", "leader AS _leader")
    joined = lookup(rows, replacements, col_name, "left")
    return joined.withColumn(col_name, coalesce("_leader", col_name)).drop("_leader")


def _index_nodes(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the left and right nodes, each with its `degree` and a surrogate key `number`.

    The right keys are the initial labels and break ties, so they follow a fixed pseudo-random order.
    """
    left_nodes, right_nodes = (
        links.groupBy(side).agg(count("*").alias("degree")) for side in SIDES
    )
    return (
        materialize(left_nodes.withColumn("number", monotonically_increasing_id())),
        number_rows(right_nodes, [xxhash64("right"), "right"], "number"),
    )


def _restore_node_names(
    labels: Sequence[DataFrame], nodes: Sequence[DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the labels of both sides with surrogate keys mapped back to the original node names."""
    return tuple(
        lookup(
            node_index, side_labels.selectExpr(f"{side} AS number", "label"), "number"
        ).drop("number")
        for side, side_labels, node_index in zip(SIDES, labels, nodes)
    )


def _iter_indexed_passes(
    links: DataFrame, nodes: Sequence[DataFrame], merge_share: float
) -> Iterator[tuple[DataFrame, DataFrame, Fraction]]:
    """Run the passes of `iter_community_passes` on the nodes' surrogate keys.

    Each side maintains a `count` of edges per node and neighbouring `label`. A pass updates the
    counts incrementally from the edges of relabelled nodes, and derives everything else from them.
    """
    for side, node_index in zip(SIDES, nodes):
        links = lookup(links, node_index, side).drop(side)
        links = links.withColumnsRenamed({"number": side, "degree": f"{side}_degree"})
    links, edge_count = materialize_with_count(links)
    candidate_labels = nodes[1].selectExpr(
        "number AS right", "degree", "number AS label"
    )
    left_counts = links.selectExpr(
        "left", "left_degree AS degree", "right AS label", "1L AS count"
    )
    left_labels = _select_best_labels(left_counts, candidate_labels, "left", edge_count)
    right_counts = materialize(
        lookup(links.drop("left_degree"), left_labels.drop("degree"), "left")
        .groupBy("right", col("right_degree").alias("degree"), "label")
        .count()
    )
    while True:
        right_labels = _select_best_labels(
            right_counts, left_labels, "right", edge_count
        )
        label_edges, volumes, modularity = _contract_graph(
            right_counts, left_labels, right_labels, edge_count
        )
        yield left_labels, right_labels, modularity
        merges = _find_label_merges(label_edges, volumes, edge_count, merge_share)
        old_labels = candidate_labels
        candidate_labels = materialize(_relabel(right_labels, "label", merges))
        left_counts = _update_label_counts(
            left_counts, links, old_labels, candidate_labels, "right", "left"
        )
        drop_materialized(old_labels, label_edges, volumes)
        old_labels = left_labels
        left_labels = _select_best_labels(
            left_counts, candidate_labels, "left", edge_count
        )
        right_counts = _update_label_counts(
            right_counts, links, old_labels, left_labels, "left", "right"
        )


def _update_label_counts(
    counts: DataFrame,
    links: DataFrame,
    old_labels: DataFrame,
    new_labels: DataFrame,
    side: str,
    other_side: str,
) -> DataFrame:
    """Apply the label changes on `side` to the counts of `other_side`, dropping superseded counts."""
    joined = lookup(
        new_labels.drop("degree"), old_labels.selectExpr(side, "label AS former"), side
    )
    changed, changed_count = materialize_with_count(joined.filter("label != former"))
    if changed_count:
        deltas = lookup(links, changed, side).selectExpr(
            other_side, f"{other_side}_degree", "stack(2, label, 1L, former, -1L)"
        )
        grouped = counts.union(deltas).groupBy(other_side, "degree", "label")
        old_counts = counts
        counts = materialize(
            grouped.agg(F.sum("count").alias("count")).filter("count > 0")
        )
        drop_materialized(old_counts)
    drop_materialized(changed)
    return counts


def _select_best_labels(
    counts: DataFrame, candidate_labels: DataFrame, side: str, edge_count: int
) -> DataFrame:
    """Select the candidate label with the highest modularity gain for each node on `side`.

    After a few passes most nodes have only one neighbouring label, and skip the scoring.
    """
    volumes = candidate_labels.groupBy("label").agg(F.sum("degree").alias("volume"))
    best_label = expr(
        f"max(struct(count - degree * (volume / {edge_count}), label)).label AS label"
    )
    multi_label = lookup(counts.filter("count < degree"), volumes, "label").groupBy(
        side, "degree"
    )
    return materialize(
        counts.filter("count = degree").drop("count").union(multi_label.agg(best_label))
    )


def _contract_graph(
    right_counts: DataFrame,
    left_labels: DataFrame,
    right_labels: DataFrame,
    edge_count: int,
) -> tuple[DataFrame, DataFrame, Fraction]:
    """Return the edge count per label pair, each label's volume (total degree) and the modularity."""
    labelled_counts = lookup(
        right_counts, right_labels.selectExpr("right", "label AS other"), "right"
    )
    label_edges = labelled_counts.groupBy(col("label").alias("node"), "other").agg(
        F.sum("count").alias("count")
    )
    volumes = (
        left_labels.selectExpr("label", "degree AS l", "0L AS r")
        .union(right_labels.selectExpr("label", "0L", "degree"))
        .groupBy("label")
        .agg(
            expr(
                "named_struct('ends', sum(l + r), 'id', label, 'l', sum(l), 'r', sum(r)) AS v"
            )
        )
    )
    label_edges, get_internal = observe_sums(
        label_edges, links=expr("if(node = other, count, 0)")
    )
    volumes, get_expected = observe_sums(
        volumes, pairs=expr("CAST(v.l AS DECIMAL(18)) * v.r")
    )
    label_edges, volumes = materialize_all(label_edges, volumes)
    numerator = get_internal()["links"] * edge_count - int(get_expected()["pairs"])
    return label_edges, volumes, Fraction(numerator, max(edge_count, 1) ** 2)


def _find_label_merges(
    label_edges: DataFrame, volumes: DataFrame, edge_count: int, merge_share: float
) -> DataFrame:
    """Map each label (`node`) that should be merged to the larger label (`leader`) it merges into."""
    cross_edges = (
        label_edges.filter("node != other")
        .selectExpr("stack(2, node, other, other, node) AS (node, other)", "count")
        .groupBy("node", "other")
        .agg(F.sum("count").alias("count"))
    )
    cross_edges = lookup(cross_edges, volumes.toDF("node", "own"), "node")
    cross_edges = cross_edges.filter(col("count") >= merge_share * col("own.ends"))
    cross_edges = lookup(cross_edges, volumes.toDF("other", "their"), "other")
    gain_sql = (
        f"count - own.l * (their.r / {edge_count}) - their.l * (own.r / {edge_count})"
    )
    return (
        cross_edges.withColumn("gain", expr(gain_sql))
        .filter(
            (col("own") < col("their")) & (col("gain") >= merge_share * col("own.ends"))
        )
        .groupBy("node")
        .agg(max_by("other", struct("gain", "other")).alias("leader"))
    )
