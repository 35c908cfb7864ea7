"""Reindex and forward-fill series to a complete daily calendar.

Each row is exploded into the dates up to the next row in its series. This takes one window over
the existing rows and needs no calendar table or join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from crosscurrent.columns import BAR_KEY, MEASURE_COLUMNS
from crosscurrent.functions.parsing import is_finite


def date_ordered_window(keys: Sequence[str] = ("ticker",)) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending ``trade_date``."""
    return Window.partitionBy(*keys).orderBy("trade_date")


def full_series_window(keys: Sequence[str] = ("ticker",)) -> WindowSpec:
    """Return an unbounded window per series that shares its sort with ``date_ordered_window``."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def date_bounds(df: DataFrame) -> DataFrame:
    """Return each ticker's ``first_date`` and ``last_date``; ``df`` may have duplicate dates."""
    return df.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date")
    )


def gap_report(bars: DataFrame) -> DataFrame:
    """Return each ticker's date range, bar count, total missing days and longest gap."""
    gap = datediff("trade_date", lag("trade_date").over(date_ordered_window())) - 1
    gaps = bars.withColumn("gap", coalesce(gap, lit(0)).cast("long"))
    return gaps.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        count("*").alias("n_bars"),
        F.sum("gap").alias("n_missing_days"),
        F.max("gap").alias("longest_gap"),
    )


def fill_calendar(bars: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Forward-fill rows over missing dates; ``source_date`` holds each row's original date."""
    days_to_next = datediff(
        lead("trade_date").over(date_ordered_window(keys)), "trade_date"
    )
    spans = bars.withColumn("_repeats", coalesce(days_to_next - 1, lit(0)))
    exploded = spans.withColumn("_age", explode(sequence(lit(0), "_repeats")))
    date_cols = {
        "source_date": col("trade_date"),
        "trade_date": date_add("trade_date", "_age"),
    }
    return exploded.withColumns(date_cols).drop("_repeats", "_age")


def reindex_to_calendar(bars: DataFrame) -> DataFrame:
    """Reindex to a daily calendar, with null measures and ``has_bar`` false on missing dates."""
    has_bar = col("trade_date") == col("source_date")
    measures = (when(has_bar, col(name)).alias(name) for name in MEASURE_COLUMNS)
    return fill_calendar(bars).select(*BAR_KEY, has_bar.alias("has_bar"), *measures)


def forward_fill_fields(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Forward-fill each field's latest finite value independently over a daily calendar.

    A field is null before its first finite value. If a date has several, the one with the highest
    ``version_cols`` is used. ``<field>_date`` holds the source date of the value.
    """
    daily_values = df.groupBy(*keys, "trade_date").agg(
        *(
            max_by(name, when(is_finite(col(name)), struct(*version_cols))).alias(name)
            for name in fields
        )
    )
    running_window = date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_cols = {}
    for name in fields:
        quote_date = when(col(name).isNotNull(), col("trade_date"))
        filled_cols[name] = last(name, ignorenulls=True).over(running_window)
        filled_cols[f"{name}_date"] = last(quote_date, ignorenulls=True).over(
            running_window
        )
    return fill_calendar(daily_values.withColumns(filled_cols), keys).drop(
        "source_date"
    )
