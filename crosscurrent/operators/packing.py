"""Packed series format: one row with ``first_date``, ``n_days`` and an array per value column.

Shuffling a packed series costs eight bytes per value, and selecting a date range is an array
slice. Row size is bounded by the number of days: 3 KB per value column per year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from crosscurrent.runtime import limit_arrow_batch_size


def pack(
    series: DataFrame,
    value_cols: Sequence[str],
    keys: Sequence[str] = ("ticker",),
    **aggregates: Column,
) -> DataFrame:
    """Pack each series into one row with any extra ``aggregates``. Dates must be unique per series."""
    limit_arrow_batch_size(series.sparkSession)
    grouped_df = series.groupBy(*keys).agg(
        F.min("trade_date").alias("first_date"),
        F.count("*").cast("int").alias("n_days"),
        sort_array(collect_list(struct("trade_date", *value_cols))).alias("_days"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return grouped_df.withColumns(
        {name: col("_days")[name] for name in value_cols}
    ).drop("_days")


def unpack(packed_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Explode the arrays of gap-free packed series into one row per ``trade_date``."""
    other_cols = [name for name in packed_df.columns if name not in value_cols]
    exploded_df = packed_df.select(
        *other_cols, posexplode(arrays_zip(*value_cols)).alias("_day", "_values")
    )
    return exploded_df.select(
        *other_cols, date_add("first_date", "_day").alias("trade_date"), "_values.*"
    )


def slice_by_date(array_col: str, start_date_col: str) -> Column:
    """Slice ``n_days`` elements from ``first_date``, given an array that starts on ``start_date_col``."""
    return F.slice(array_col, datediff("first_date", start_date_col) + 1, col("n_days"))


def skip_days(packed_df: DataFrame, value_cols: Sequence[str], count: int) -> DataFrame:
    """Drop the first ``count`` days from the ``value_cols`` arrays and update the date range."""
    n_days = greatest(col("n_days") - count, lit(0))
    sliced_cols = {name: F.slice(name, count + 1, n_days) for name in value_cols}
    date_range_cols = {"first_date": date_add("first_date", count), "n_days": n_days}
    return packed_df.withColumns(sliced_cols | date_range_cols)


def with_forecast_steps(packed_df: DataFrame, horizon: int) -> DataFrame:
    """Return one row per ``step`` and ``forecast_date`` for the ``horizon`` days after each series ends."""
    steps = packed_df.withColumn("step", explode(sequence(lit(1), lit(horizon))))
    day_offset = col("n_days") - 1 + col("step")
    return steps.withColumn("forecast_date", date_add("first_date", day_offset))
