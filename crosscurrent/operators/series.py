"""Per-series derived columns: daily returns and min-max scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from crosscurrent.columns import MEASURE_COLUMNS, SCALED_COLUMNS
from crosscurrent.functions.statistics import min_max_scale, simple_return
from crosscurrent.operators.calendars import (
    date_ordered_window,
    fill_calendar,
    full_series_window,
)


def with_returns(
    df: DataFrame, keys: Sequence[str] = ("ticker",), first: float | None = 0.0
) -> DataFrame:
    """Add ``daily_return`` relative to the previous close, or ``first`` if there is none."""
    prev_close = lag("close_px").over(date_ordered_window(keys))
    pct_change = simple_return(prev_close, col("close_px"))
    return df.withColumn(
        "daily_return", when(prev_close.isNull(), first).otherwise(pct_change)
    )


def filled_returns(bars: DataFrame) -> DataFrame:
    """Forward-fill each series to a daily calendar and add ``daily_return``.

    Returns are computed before filling, reusing the window that the fill requires. A filled day
    repeats the previous close, so its return is 0, or null if that close is 0.
    """
    is_bar = col("trade_date") == col("source_date")
    close = col("close_px")
    daily_return = when(is_bar, col("daily_return")).otherwise(
        simple_return(close, close)
    )
    return fill_calendar(with_returns(bars)).withColumn("daily_return", daily_return)


def with_minmax_scaled(
    df: DataFrame,
    input_cols: Sequence[str] = MEASURE_COLUMNS,
    output_cols: Sequence[str] = SCALED_COLUMNS,
    keys: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Min-max scale ``input_cols`` to [0, 1] per series and add them as ``output_cols``.

    Forward-filling does not change the min or max, so prefer scaling bars before filling them.
    """
    window = full_series_window(keys)
    bounds, scaled = {}, {}
    for input_col, output_col in zip(input_cols, output_cols, strict=True):
        min_col = f"_low_{output_col}"
        max_col = f"_high_{output_col}"
        bounds |= {
            min_col: F.min(input_col).over(window),
            max_col: F.max(input_col).over(window),
        }
        scaled[output_col] = min_max_scale(col(input_col), col(min_col), col(max_col))
    return df.withColumns(bounds).withColumns(scaled).drop(*bounds)
