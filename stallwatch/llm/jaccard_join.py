"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

1. Hash shingles into buckets. Matching texts agree on most buckets, so they share at least one of
   their rarest bucket signatures. Most texts share none and are filtered out here.
2. Assign each remaining text to an anchor, the most central text that shares such a signature.
   Split each anchor group into tiles of bounded size and replicate the anchor to every tile.
3. Within a tile, index the bucket count vectors in an R-tree, and verify the candidate pairs that
   pass its overlap bound against their shingles.
4. If a signature still spans several clusters, its texts outside the largest cluster probe the
   other tiles containing it. A large cluster connected to its anchor therefore takes linear time,
   as does a long chain of revisions. A text that is close to a large cluster without matching it
   probes all of that cluster's tiles.

Words are split on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hash, and
identical texts are processed once, under a 128-bit `key`.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    inline_outer,
    lead,
    length,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from stallwatch.llm.arrays import as_bytes, to_list_array
from stallwatch.llm.count_tree import CountTree
from stallwatch.llm.frames import (
    hash128,
    document_key,
    in_tiles,
    map_texts,
    read_table,
    materialize_with_cleanup,
    utf8,
    row_as_struct,
)
from stallwatch.llm.shingles import ShingleSets, Similarity
from stallwatch.operators.graphs import connected_components
from stallwatch.operators.joins import lookup, prefilter_by_keys, tiled_join
from stallwatch.workspace import drop_materialized

TILE_BYTES = 1 << 22
NEAR_DUPLICATE_SIMILARITY = Similarity(words=4, percent=85)

_BYTES_PER_TEXT = 2048
_MAX_GROUPS = 2048


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the cluster's minimum id) for each row.

    Null or blank texts have no shingles and never match. Rows with a null id can match, but
    `component_id` is null only if the connected component has no other id.
    """
    return _assign_clusters(docs, similarity, tile_bytes).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, preserving the schema of `docs`.

    Texts without words are singleton clusters. Rows with the same id and text are deduplicated.
    """
    clusters = _assign_clusters(docs, similarity, tile_bytes)
    representatives = materialize_with_cleanup(
        clusters.filter("is_first").select("id", "key").distinct()
    )
    rows = docs.select(
        row_as_struct(docs), document_key()[0], hash128("text").alias("key")
    )
    rows = rows.dropDuplicates(["id", "key"]).join(
        representatives, ["id", "key"], "left_semi"
    )
    return rows.select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_bytes: int = TILE_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts, and a mapping from documents to texts.

    The first DataFrame has one row per pair, with `text_id`, `other_id` and `jaccard`. The second
    has `doc_id` and `text_id`, the minimum id with the same text. The number of pairs is quadratic
    in the size of a near-duplicate cluster; `cluster_near_duplicates` avoids enumerating them all.
    """
    profiles = _build_profiles(docs, similarity)
    canonical_ids = profiles.groupBy("key").agg(F.min("doc_id").alias("text_id"))
    texts, shared_signatures = _find_candidates(docs, profiles, similarity)
    assignments = _assign_tiles(texts, shared_signatures, tile_bytes)
    home_tiles = assignments.select("key", "tile")
    postings = materialize_with_cleanup(shared_signatures.join(home_tiles, "key"))
    probe_tiles = _find_probe_tiles(postings, postings).unionByName(home_tiles)

    def verify_pairs(left: pa.Table, right: pa.Table) -> pa.Table:
        index = _TileIndex(left, right, similarity)
        matches = []
        text_ids = index.rows["text_id"].to_pylist()
        ranks = np.argsort(
            np.lexsort((index.rows["key"].to_numpy(), index.rows["text_id"]))
        )
        for probe in index.probes:
            for neighbors, jaccard in index.links(
                probe, lambda rows: ranks[rows] > ranks[probe]
            ):
                matches += [
                    (text_ids[probe], text_ids[i], score)
                    for i, score in zip(neighbors, jaccard)
                ]
        fields = {
            "text_id": pa.int64(),
            "other_id": pa.int64(),
            "jaccard": pa.float64(),
        }
        return pa.Table.from_struct_array(pa.array(matches, pa.struct(fields)))

    tile_rows = texts.join(assignments.drop("anchor"), "key").join(canonical_ids, "key")
    pairs = _probe_tiles(
        probe_tiles,
        tile_rows,
        verify_pairs,
        "text_id long, other_id long, jaccard double",
    )
    return pairs, lookup(profiles, canonical_ids, "key").select("doc_id", "text_id")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the documents table at 85% Jaccard similarity on four-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def _assign_clusters(
    docs: DataFrame, similarity: Similarity, tile_bytes: int
) -> DataFrame:
    profiles = _build_profiles(docs, similarity)
    texts, shared_signatures = _find_candidates(docs, profiles, similarity)
    assignments = _assign_tiles(texts, shared_signatures, tile_bytes)
    labels = _label_within_tiles(assignments, texts, similarity)
    labels = _merge_across_tiles(labels, texts, shared_signatures, similarity)
    drop_materialized(texts, shared_signatures, assignments)
    labelled = lookup(profiles.drop("scales"), labels, "key", "left")
    labelled = labelled.withColumn("label", coalesce("label", "key"))
    representatives = labelled.groupBy("label").agg(
        F.min(struct("id", "key", "doc_id")).alias("first")
    )
    return lookup(labelled, representatives, "label").selectExpr(
        "*",
        "if(n_shingles = 0, doc_id, first.doc_id) AS component_id",
        "n_shingles = 0 OR (id = first.id AND key = first.key) AS is_first",
    )


def _shingle_profile(similarity: Similarity, signed: bool) -> Column:
    """Compute `n_shingles` and `scales` from `text`, with per-scale `signatures` if `signed`."""

    def profile_batch(texts: list[bytes]) -> pa.Array:
        shingles = ShingleSets(texts, similarity)
        text_indices, scales, slack = shingles.scales()
        fields = {"scale": scales, "slack": slack}
        if signed:
            fields["signatures"] = to_list_array(*shingles.signatures())
        entries = pa.StructArray.from_arrays(fields.values(), list(fields))
        scales_by_text = to_list_array(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), entries
        )
        return pa.StructArray.from_arrays(
            [shingles.sizes, scales_by_text], ["n_shingles", "scales"]
        )

    entry_schema = (
        "scale: bigint, slack: bigint" + ", signatures: array<bigint>" * signed
    )
    return_type = f"struct<n_shingles: bigint, scales: array<struct<{entry_schema}>>>"
    return map_texts("text", lambda: profile_batch, return_type).alias("profile")


def _build_profiles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    key = hash128("text").alias("key")
    profile = _shingle_profile(similarity, signed=False)
    rows = docs.select("doc_id", document_key()[0], key, profile)
    return materialize_with_cleanup(rows.select("doc_id", "id", "key", "profile.*"))


def _explode_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per `signature`, where `owner` identifies a text at one `scale`.

    `spare` is the number of signatures an owner has in excess of `slack + 1`.
    """
    profiles = texts.select("key", _shingle_profile(similarity, signed=True))
    # With plain `inline`, Spark would profile each text again to filter out empty arrays, using a
    # second Python worker per core that stays alive and holds memory for the whole session.
    scales = profiles.select("key", inline_outer("profile.scales"))
    with_owner = scales.withColumn("owner", xxhash64("key", "scale"))
    spare = (size("signatures") - col("slack") - 1).alias("spare")
    signature = explode("signatures").alias("signature")
    return with_owner.select("key", "scale", "owner", "slack", spare, signature)


def _find_candidates(
    docs: DataFrame, profiles: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts that may have a match, and their shared signatures.

    The second DataFrame has `key`, `signature` and the text's `centrality`, which increases with
    the number of texts that share its signatures.
    """
    texts = docs.select(hash128("text").alias("key"), utf8("text").alias("text"))
    unshared_counts = (
        _explode_signatures(texts, similarity)
        .groupBy("signature")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last"))
        .filter("owner = last")
        .groupBy("owner")
        .count()
    )
    candidate_keys = materialize_with_cleanup(
        profiles.select("key", inline("scales"))
        .distinct()
        .withColumn("owner", xxhash64("key", "scale"))
        .join(unshared_counts, "owner", "left")
        .filter(zeroifnull("count") <= col("slack"))
        .select("key")
    )
    texts = prefilter_by_keys(texts, candidate_keys, "key").dropDuplicates(["key"])
    texts = materialize_with_cleanup(texts.join(candidate_keys, "key", "left_semi"))
    signatures = materialize_with_cleanup(_explode_signatures(texts, similarity))
    shared_signatures = materialize_with_cleanup(_find_shared_signatures(signatures))
    drop_materialized(candidate_keys, signatures)
    return texts, shared_signatures


def _find_shared_signatures(signed: DataFrame) -> DataFrame:
    """Return each text's rare shared signatures, merging those with the same set of owners.

    Matching texts share more than `spare` signatures, so the `spare` most frequent can be dropped.
    These come from boilerplate and would otherwise make unrelated texts candidates.

    Near-duplicates share dozens of redundant signatures, so each is replaced by a hash of all its
    `owners`. Texts that shared a signature still do, so a hash collision cannot lose a match.
    """
    signature_counts = (
        signed.groupBy("signature")
        .agg(count("*").alias("count"), bit_xor("owner").alias("owners"))
        .filter("count > 1")
    )
    frequency_window = Window.partitionBy("key", "scale").orderBy(
        desc("count"), "owners"
    )
    centrality = F.sum(col("count") / (col("slack") + 1)).over(
        Window.partitionBy("key")
    )
    return (
        lookup(signed, signature_counts, "signature")
        .repartition("key")
        .withColumn("place", row_number().over(frequency_window))
        .withColumn("next_owners", lead("owners").over(frequency_window))
        .filter("place > spare")
        .withColumn("centrality", centrality)
        .filter("owners IS DISTINCT FROM next_owners")
        .selectExpr("key", "owners AS signature", "centrality")
    )


def _assign_tiles(
    texts: DataFrame, shared_signatures: DataFrame, tile_bytes: int
) -> DataFrame:
    """Assign each `key` an `anchor` and a home `tile`, with the `salt` and `load` used to tile."""
    leaders = shared_signatures.groupBy("signature").agg(
        F.max(struct("centrality", "key")).alias("leader")
    )
    anchors = (
        lookup(shared_signatures.drop("centrality"), leaders, "signature")
        .groupBy("key")
        .agg(F.max("leader")["key"].alias("anchor"))
    )
    load = (length("text") + _BYTES_PER_TEXT) / tile_bytes
    salted = texts.select("key", xxhash64("key").alias("salt"), load.alias("load"))
    initial_groups = materialize_with_cleanup(salted.join(anchors, "key"))
    merged_groups = materialize_with_cleanup(_merge_small_anchor_groups(initial_groups))
    tile_counts = merged_groups.groupBy("anchor").agg(
        ceil(F.sum("load")).alias("tiles")
    )
    tile = xxhash64("anchor", pmod("salt", "tiles"))
    assignments = materialize_with_cleanup(
        lookup(merged_groups, tile_counts, "anchor")
        .withColumn("tile", tile)
        .drop("tiles")
    )
    drop_materialized(initial_groups, merged_groups)
    return assignments


def _merge_small_anchor_groups(anchor_groups: DataFrame) -> DataFrame:
    """Reassign groups that fit in a single tile to their anchor's own anchor.

    Otherwise the periphery of a large cluster would form many tiny tiles, all of which its outliers
    would have to probe.
    """
    small_groups = (
        anchor_groups.groupBy("anchor")
        .agg(F.sum("load").alias("total"))
        .filter("total <= 1")
    )
    parent_anchors = anchor_groups.selectExpr("key AS anchor", "anchor AS onward")
    with_parent = lookup(
        anchor_groups,
        parent_anchors.join(small_groups, "anchor", "left_semi"),
        "anchor",
        "left",
    )
    return with_parent.withColumn("anchor", coalesce("onward", "anchor")).drop("onward")


def _label_within_tiles(
    assignments: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add a `label` to each assignment: its anchor if reachable, else the minimum reachable key."""
    members = assignments.filter("key != anchor").select("anchor", "tile", "key")
    anchors = members.select("anchor", "tile", col("anchor").alias("key")).distinct()

    def label_tile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("is_anchor", "descending"), ("label", "ascending")])
        return _TileIndex(rows, rows, similarity).merged_labels()

    label_updates = (
        lookup(members.unionByName(anchors), texts, "key")
        .selectExpr(
            "anchor", "tile", "key AS label", "text", "key = anchor AS is_anchor"
        )
        .groupBy("anchor", "tile")
        .applyInArrow(label_tile, "key binary, label binary")
        .filter("key != label")
    )
    labelled = assignments.drop("anchor").join(label_updates, "key", "left")
    return materialize_with_cleanup(
        labelled.withColumn("label", coalesce("label", "key"))
    )


def _merge_across_tiles(
    labels: DataFrame,
    texts: DataFrame,
    shared_signatures: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Merge labels across tiles so that each `key` has a `label` unique to its cluster.

    In a matching pair with different labels, at least one text lacks the most frequent label of
    their shared signature, so only texts with a minority label need to probe.
    """
    postings = materialize_with_cleanup(
        shared_signatures.drop("centrality").join(
            labels.select("key", "tile", "label"), "key"
        )
    )
    multi_label_signatures = (
        postings.groupBy("signature", "label")
        .count()
        .groupBy("signature")
        .agg(
            F.max(struct("count", "label")).alias("commonest"),
            count("*").alias("labels"),
        )
        .filter("labels > 1")
    )
    minority_postings = lookup(postings, multi_label_signatures, "signature").filter(
        "label != commonest.label"
    )
    probe_tiles = _find_probe_tiles(minority_postings, postings)
    drop_materialized(postings)
    if probe_tiles.isEmpty():
        return labels.select("key", "label")

    tile_rows = _collect_tile_rows(probe_tiles, labels, texts)
    label_pairs = _probe_tiles(
        probe_tiles,
        tile_rows,
        lambda probe_rows, indexed_rows: _TileIndex(
            probe_rows, indexed_rows, similarity
        ).merged_labels(),
        "key binary, label binary",
    ).filter("key != label")
    edges = label_pairs.selectExpr("stack(2, key, key, key, label) AS (left, right)")
    components = connected_components(
        materialize_with_cleanup(edges.distinct())
    ).selectExpr("right AS label", "label AS merged")
    drop_materialized(tile_rows)
    merged = lookup(labels, components.distinct(), "label", "left")
    return materialize_with_cleanup(
        merged.selectExpr("key", "coalesce(merged, label) AS label")
    )


def _find_probe_tiles(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each probe `key` with every other `tile` that contains one of its probe signatures."""
    probes = materialize_with_cleanup(
        probes.selectExpr("key", "signature", "tile AS home")
    )
    signature_tiles = materialize_with_cleanup(
        prefilter_by_keys(postings, probes, "signature")
        .select("signature", "tile")
        .distinct()
    )
    matches = tiled_join(probes, signature_tiles, "signature").filter("tile != home")
    probe_tiles = materialize_with_cleanup(matches.select("key", "tile").distinct())
    drop_materialized(probes, signature_tiles)
    return probe_tiles


def _collect_tile_rows(
    probe_tiles: DataFrame, assignments: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the `assignments` that probe a tile or belong to a probed one, with their `text`."""
    indexed_rows = assignments.join(
        probe_tiles.select("tile").distinct(), "tile", "left_semi"
    )
    keys = indexed_rows.select("key").union(probe_tiles.select("key")).distinct()
    required_rows = materialize_with_cleanup(assignments.join(keys, "key", "left_semi"))
    tile_rows = materialize_with_cleanup(
        prefilter_by_keys(texts, required_rows, "key").join(required_rows, "key")
    )
    drop_materialized(required_rows)
    return tile_rows


def _probe_tiles(
    probe_tiles: DataFrame,
    texts: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """For each tile, apply `func` to the texts that probe it and the texts assigned to it."""
    probe_rows = lookup(probe_tiles, texts.drop("tile"), "key").select(*texts.columns)
    return in_tiles(probe_rows, texts, "tile", func, schema)


class _TileIndex:
    """An R-tree over a tile's texts, plus the texts that probe it. Both may be the same table."""

    def __init__(
        self, probe_rows: pa.Table, indexed_rows: pa.Table, similarity: Similarity
    ):
        tables = (
            [indexed_rows] if probe_rows is indexed_rows else [indexed_rows, probe_rows]
        )
        self.rows = pa.concat_tables(tables, promote_options="permissive")
        self.similarity = similarity
        self.indexed = np.arange(len(indexed_rows))
        self.probes = range(0)
        if len(probe_rows) and len(indexed_rows):
            self.probes = range(len(self.rows) - len(probe_rows), len(self.rows))
            self.sets = ShingleSets(as_bytes(self.rows["text"]), similarity)
            self.points = self.sets.count_vectors(
                min(int(self.sets.sizes.mean()), _MAX_GROUPS)
            )
            self.tree = CountTree(self.points[self.indexed])

    def links(self, probe: int, predicate) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a probe's matching rows and their Jaccard similarities, in growing batches.

        `predicate(rows)` is re-evaluated for each batch, so one match can prune later candidates.
        """
        sizes, batch_size = self.sets.sizes, 4
        pending = self.tree.search(
            self.points[probe], self.similarity, predicate(self.indexed)
        )
        while len(pending := pending[predicate(pending)]):
            candidates = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * 4
            overlaps = self.sets.overlaps(probe, candidates)
            is_match = self.similarity.links(overlaps, sizes[probe], sizes[candidates])
            yield candidates[is_match], (
                overlaps / (sizes[probe] + sizes[candidates] - overlaps)
            )[is_match]

    def merged_labels(self) -> pa.Table:
        """Map each input label, returned as `key`, to the first `label` in its component."""
        encoded = self.rows["label"].combine_chunks().dictionary_encode()
        labels = encoded.indices.to_numpy()
        roots = np.arange(len(encoded.dictionary))
        for probe in self.probes:

            def needs_comparison(rows: np.ndarray) -> np.ndarray:
                return (rows < probe) & (roots[labels[rows]] != roots[labels[probe]])

            for neighbors, _ in self.links(probe, needs_comparison):
                merge_mask = np.zeros(len(roots), bool)
                merge_mask[roots[labels[np.append(neighbors, probe)]]] = True
                roots[merge_mask[roots]] = merge_mask.argmax()
        return pa.table(
            {"key": encoded.dictionary, "label": encoded.dictionary.take(roots)}
        )
