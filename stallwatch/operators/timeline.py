"""Skew-tolerant lags, as-of joins and time-window lookups over keyed events.

A window partitioned by key would put a hot key in a single task, and a range join would compare all
pairs of its rows. These operators bucket each key's timeline by calendar period instead. Timestamps
are whole seconds, so each bucket holds a bounded number of distinct values, and only one summary
row per bucket is combined with the key's other buckets.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_first,
    coalesce,
    col,
    desc,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from stallwatch.functions.times import month_of
from stallwatch.operators.joins import lookup, stack
from stallwatch.workspace import materialize_with_count

# A key is hot if it holds more than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 2048


def with_previous_time(
    events: DataFrame, key: str, time_col: str, previous_col: str
) -> DataFrame:
    """Return each key's distinct times, except the first, with the prior time in `previous_col`."""
    times = (
        events.select(key, time_col).distinct().withColumn("_month", month_of(time_col))
    )
    within_month = times.withColumn(
        previous_col,
        lag(time_col).over(Window.partitionBy(key, "_month").orderBy(time_col)),
    )
    # Aggregate the window's output rather than `times`, so both branches share one scan and shuffle.
    month_bounds = within_month.groupBy(key, "_month").agg(
        F.min(when(isnull(previous_col), col(time_col))).alias(time_col),
        F.max(time_col).alias("_last"),
    )
    across_months = month_bounds.withColumn(
        previous_col, lag("_last").over(Window.partitionBy(key).orderBy("_month"))
    )
    return (
        stack([within_month, across_months])
        .select(key, time_col, previous_col)
        .dropna(subset=[previous_col])
    )


def accumulate_as_of(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    agg_func: Callable[[str], Column] = F.max,
    forward: bool = False,
) -> DataFrame:
    """As-of join each row to the aggregate of its key's events at or before its time.

    Both tables must have the `keys` and a non-null `time_col`. The other columns of `events` are
    aggregated with `agg_func` (max, min or sum), and are null where no event qualifies. With
    `forward`, events at or after the row's time are used instead. `rows` should be unique by key
    and time. Only hot keys are partitioned by month.
    """
    value_cols = [name for name in events.columns if name not in (*keys, time_col)]
    aggs = [agg_func(name).alias(name) for name in value_cols]
    sort_order = desc if forward else asc

    events = events.groupBy(*keys, time_col).agg(*aggs)
    timeline, size = materialize_with_count(
        stack([rows.withColumn("_is_row", lit(True)), events])
    )
    timeline = timeline.withColumn(
        "_month", when(_is_hot_key(timeline, keys, size), month_of(time_col))
    )

    preceding_months_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_order("_month"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        timeline.filter(isnotnull("_month"))
        .groupBy(*keys, "_month")
        .agg(*aggs)
        .withColumns(
            {name: agg_func(name).over(preceding_months_window) for name in value_cols}
        )
    )

    # A month's carryover has a null time and sorts first; at equal times, events sort before rows.
    running_window = (
        Window.partitionBy(*keys, "_month")
        .orderBy(isnotnull(time_col), sort_order(time_col), asc_nulls_first("_is_row"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        stack([timeline, carryover])
        .withColumns({name: agg_func(name).over(running_window) for name in value_cols})
        .filter("_is_row")
        .select(*rows.columns, *value_cols)
    )


def _is_hot_key(rows: DataFrame, keys: Sequence[str], size: int) -> Column:
    """Return a predicate matching every hot key, plus a few false positives from hash collisions."""
    bucket_sql = f"pmod(xxhash64({', '.join(keys)}), {64 * MAX_HOT_KEYS})"
    counts = rows.groupBy(expr(bucket_sql)).count()
    hot_buckets = counts.filter(col("count") * MAX_HOT_KEYS > size).collect()
    return expr(
        f"{bucket_sql} IN ({', '.join(str(n) for n, _ in hot_buckets)})"
        if hot_buckets
        else "false"
    )


def explode_bucket_markers(event_time: Column, width: int) -> Column:
    """Explode an event into two marker rows: one for its time bucket and one for the previous bucket.

    `event_time` is in seconds, and each bucket (`slot`) is `width` seconds long. A window of that
    width covers the end of one bucket and the start of the next, so it contains an event if and only
    if it contains the first bucket's `latest` event or the second's earliest (`next_earliest`).
    """
    bucket = floor(event_time / width)
    null_time = lit(None).cast("bigint")
    current = struct(
        bucket.alias("slot"),
        event_time.alias("latest"),
        null_time.alias("next_earliest"),
    )
    previous = struct(
        (bucket - 1).alias("slot"),
        null_time.alias("latest"),
        event_time.alias("next_earliest"),
    )
    return inline(array(current, previous))


def bucket_summary_aggs() -> list[Column]:
    """Return aggregates that reduce the output of `explode_bucket_markers` to one row per bucket."""
    return [
        F.max("latest").alias("latest"),
        F.min("next_earliest").alias("next_earliest"),
    ]


def has_event_in_window(start: Column, width: int) -> Column:
    """Check for an event in `[start, start + width]`, using the summary row of `start`'s bucket."""
    has_event = (col("latest") >= start) | (col("next_earliest") <= start + width)
    return coalesce(has_event, lit(False))


def flag_event_within(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start: Column,
    width: int,
    flag_col: str,
) -> DataFrame:
    """Flag the rows whose key has an event between `start` and `start + width`, inclusive.

    `events` must have the `keys` and a `second` column; `start` is in seconds from the same epoch.
    """
    markers = events.select(*keys, explode_bucket_markers(col("second"), width))
    buckets = markers.groupBy(*keys, "slot").agg(*bucket_summary_aggs())
    joined = lookup(
        rows.withColumn("slot", floor(start / width)), buckets, [*keys, "slot"], "left"
    )
    return joined.select(
        *rows.columns, has_event_in_window(start, width).alias(flag_col)
    )
