"""Build daily time series from dated deltas."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, make_date, sequence, year

from stallwatch.operators.joins import stack
from stallwatch.workspace import materialize


def build_daily_series(
    deltas: DataFrame,
    end_date: date,
    cumulative_cols: Sequence[str],
    flows: Sequence[str] = (),
) -> DataFrame:
    """Return one row per `calendar_day` from the first delta to `end_date`, without gaps.

    Columns in `flows` are daily sums, and those in `cumulative_cols` are running totals. Running
    totals are partitioned by year, with earlier years carried forward as an opening balance.
    """
    day, end = col("calendar_day"), lit(end_date)
    sum_aggs = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in (*flows, *cumulative_cols)
    ]
    daily = materialize(deltas.groupBy(day).agg(*sum_aggs)).filter(day <= end)

    date_spine = daily.agg(F.min(day).alias("first_day")).select(
        explode(sequence("first_day", end)).alias("calendar_day")
    )
    yearly = daily.groupBy(year(day).alias("year")).agg(*sum_aggs)
    opening_balances = (
        yearly.withColumn("later", explode(sequence("year", lit(end_date.year))))
        .filter("later > year")
        .select(
            make_date("later", lit(1), lit(1)).alias("calendar_day"), *cumulative_cols
        )
    )
    ytd_window = Window.partitionBy(year(day)).orderBy(day)
    return (
        stack([daily, date_spine, opening_balances])
        .groupBy(day)
        .agg(*sum_aggs)
        .withColumns({name: F.sum(name).over(ytd_window) for name in cumulative_cols})
    )
