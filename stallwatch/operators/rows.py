"""Small helpers that select, add or count rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def select_non_null(
    df: DataFrame, *required_cols: str, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Select `required_cols` and `keep`, dropping rows with a null in any required column.

    Catalyst would push a plain filter below the projection that cleans these columns, parsing each
    timestamp once per predicate and again for the output. A generator blocks predicate pushdown, so
    passing the values through one ensures each is parsed exactly once.
    """
    pushdown_barrier = inline(array(struct(*required_cols)))
    return df.select(pushdown_barrier, *keep).dropna(subset=list(required_cols))


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so that a grouped aggregation returns a row even for empty input."""
    return df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )


def with_running_count(df: DataFrame, condition: str, output_col: str) -> DataFrame:
    """Add an inclusive running count, per partition, of the rows that match a SQL condition.

    A window function would need a shuffle and a sort. Instead, each matching row is temporarily
    duplicated, so the count equals the shift in a row's position. The row order must be
    deterministic, as in a file scan.
    """
    position_sql = "monotonically_increasing_id()"
    return (
        df.selectExpr("*", f"{position_sql} AS _position")
        .selectExpr(
            "*",
            f"explode(if({condition}, array(false, true), array(true))) AS _is_kept",
        )
        .selectExpr("*", f"{position_sql} - _position AS {output_col}")
        .filter("_is_kept")
        .drop("_position", "_is_kept")
    )
