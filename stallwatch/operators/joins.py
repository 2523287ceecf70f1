"""Joins for tables with skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stallwatch.functions.text import clean_id, quoted
from stallwatch.workspace import (
    materialize,
    materialize_all,
    materialize_with_count,
    observe_sums,
)

SIEVE_BUCKETS = 1 << 21
TILE_ROWS = 512
FEW_LINKS = 32


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to `lookup_df`, which has one or a few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE)
    can split a hot key across tasks, but only if both sides come directly from a shuffle and no later
    step reuses the join's partitioning. Joining to an aggregate breaks the first condition, and
    aggregating after the join breaks the second. Adding a hash of the key to the join keys gives the
    join its own partitioning, which satisfies both.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = expr(f"hash(CAST({quoted(keys[-1])} AS STRING)) AS _key_hash")
    joined = rows.select("*", key_hash).join(
        lookup_df.select("*", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def skew_left_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join to `lookup_df`, which should have few rows per key but may contain hot keys.

    If it does, matched rows come from a tiled join and unmatched rows from a separate anti join.
    """
    key_counts = lookup_df.filter(isnotnull(key)).groupBy(key).count()
    if key_counts.filter(col("count") > TILE_ROWS).isEmpty():
        return lookup(rows, lookup_df, key, "left")
    rows, lookup_df = materialize_all(
        rows, lookup_df.withColumn("_copy", monotonically_increasing_id())
    )
    matched = tiled_join(rows, lookup_df, key).drop("_copy")
    return stack([matched, lookup(rows, key_counts, key, "left_anti")])


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Filter `rows` to the keys in `keys_df` without shuffling it, allowing a few false positives.

    Only the keys' hash buckets are broadcast: at most `SIEVE_BUCKETS` integers, regardless of the
    number of keys. An exact join must follow.
    """
    bucket = expr(f"pmod(xxhash64({', '.join(keys)}), {SIEVE_BUCKETS})")
    buckets = keys_df.select(bucket.alias("_bucket")).distinct()
    return rows.join(broadcast(buckets), bucket == col("_bucket"), "left_semi")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner join with salting for keys that have many rows on both sides.

    AQE balances input bytes, but such a key can have a small input and a huge output. Its rows are
    therefore salted into a grid of tiles of about `tile_rows` by `tile_rows`, and the tiles are
    spread across all shuffle partitions.

    Both inputs are read twice. `left` is salted by row position, which spreads even duplicate rows,
    so it must be read directly from stored files. `right` is salted by a hash of the row.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    tagged_keys = stack(
        [left.selectExpr(*keys, "1 AS l"), right.selectExpr(*keys, "1 AS r")]
    )
    grid_sizes = (
        tagged_keys.dropna(subset=keys)
        .groupBy(keys)
        .agg(
            expr(f"greatest(ceil(count(l) / {tile_rows}), 1) AS _rows"),
            expr(f"greatest(ceil(count(r) / {tile_rows}), 1) AS _columns"),
        )
    )
    grid_sizes, hot_key_count = materialize_with_count(
        grid_sizes.filter("_rows * _columns > 1")
    )
    if not hot_key_count:
        return left.join(right, keys)

    salted_keys = [*keys, "_row", "_column"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(
        df: DataFrame, salt: Column, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        num_salts, num_replicas = (
            coalesce(f"{axis}s", lit(1)) for axis in (salt_axis, replica_axis)
        )
        salted = lookup(df.withColumn("_salt", salt), grid_sizes, keys, "left").select(
            *map(quoted, df.columns),
            pmod("_salt", num_salts).alias(salt_axis),
            explode(sequence(lit(0), num_replicas - 1)).alias(replica_axis),
        )
        return salted.repartition(num_partitions, *salted_keys)

    left = salt_and_replicate(left, monotonically_increasing_id(), "_row", "_column")
    right = salt_and_replicate(
        right, xxhash64(*map(quoted, right.columns)), "_column", "_row"
    )
    return left.join(right.hint("merge"), salted_keys).drop("_row", "_column")


def split_links(links: DataFrame, member: str) -> tuple[DataFrame, DataFrame | None]:
    """Materialize `links` and split it by the degree of `member` into `(narrow, wide)`.

    Joining to `narrow` on `member` has a fan-out of at most `FEW_LINKS`. `wide` holds the edges of
    the few higher-degree members, or is None without any, and is joined on its other column instead.
    """
    wide_flags = links.groupBy(member).agg((count("*") > FEW_LINKS).alias("_is_wide"))
    flagged, get_totals = observe_sums(
        lookup(links, wide_flags, member), wide=col("_is_wide").cast("int")
    )
    flagged = materialize(flagged)
    narrow, wide = (
        flagged.filter(condition).drop("_is_wide")
        for condition in ("NOT _is_wide", "_is_wide")
    )
    return narrow, wide if get_totals()["wide"] else None


def find_triangles(
    pairs: DataFrame, left_links: DataFrame, narrow: DataFrame, wide: DataFrame | None
) -> DataFrame:
    """Return one row for each pair and each common neighbour of its two members.

    `left_links` holds the edges of one member, and `narrow` and `wide` (from `split_links`) those of
    the other; all have two columns and no duplicates. The split avoids a cross product of edges and
    pairs for a member that has many of both.
    """
    (neighbour_col,) = set(left_links.columns) & set(narrow.columns)
    (left_col,), (right_col,) = (
        set(links.columns) - {neighbour_col} for links in (left_links, narrow)
    )
    triangles = lookup(
        lookup(pairs, narrow, right_col),
        left_links,
        [left_col, neighbour_col],
        "left_semi",
    )
    if wide is None:
        return triangles
    wide_paths = tiled_join(materialize(left_links), wide, neighbour_col)
    return triangles.unionByName(lookup(wide_paths, pairs, [left_col, right_col]))


def update_columns(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Overwrite columns of the matching `target` rows from `updates`, which has one row per id.

    Rows are matched by trimmed id, never by position. Columns missing from the target are appended.
    Unmatched rows and all other columns are left unchanged.
    """
    update_cols = [name for name in updates.columns if name != key]
    updates = updates.select(
        col(key).alias("_id"), struct(*map(quoted, update_cols)).alias("_new")
    )
    joined = lookup(target.withColumn("_id", clean_id(key)), updates, "_id", "left")

    def merge_column(name: str) -> Column:
        updated = when(col("_new").isNotNull(), col("_new")[name])
        return (
            updated.otherwise(col(quoted(name))) if name in target.columns else updated
        )

    return joined.withColumns({name: merge_column(name) for name in update_cols}).drop(
        "_id", "_new"
    )
