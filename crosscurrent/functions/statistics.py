"""Statistics with well-defined results for constant and single-row input.

Merging partial aggregates introduces floating-point error in the variance of equal values, so
constant input is detected by comparing the minimum with the maximum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    dayofweek,
    greatest,
    month,
    signum,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    var_pop,
    when,
    year,
)

SCALED_CONSTANT = 0.5


def simple_return(previous: Column, current: Column) -> Column:
    """Compute the simple return between two values, or null if ``previous`` is zero."""
    return try_divide(current - previous, previous)


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale the value so ``low`` maps to 0 and ``high`` to 1; return 0.5 if the bounds are equal."""
    scaled = (value - low) / (high - low)
    return when(high != low, scaled).when(value.isNotNull(), SCALED_CONSTANT)


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group contains at least two distinct values."""
    return F.min(value) < F.max(value)


def sample_stddev(value: Column | str) -> Column:
    """Compute a group's sample stddev: null for fewer than two values, exactly 0 if constant."""
    return when(has_multiple_values(value), stddev_samp(value)).when(
        count(value) > 1, 0.0
    )


def skewness(value: Column | str) -> Column:
    """Compute a group's population skewness, or null if the values are constant."""
    return when(has_multiple_values(value), F.skewness(value))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute a group's Pearson correlation, or null if either column is constant.

    Both columns must be null in the same rows.
    """
    corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), clip_correlation(corr))


def clip_correlation(value: Column) -> Column:
    """Clip a correlation to [-1, 1] to correct for rounding error."""
    return when(F.abs(value) > 1, signum(value)).otherwise(value)


def regression_metrics(label: Column, prediction: Column) -> list[Column]:
    """Return ``rmse``, ``mae`` and ``r2`` aggregates over rows with a non-null prediction."""
    error = label - prediction
    actual = when(prediction.isNotNull(), label)
    mse = avg(error * error)
    mae = avg(F.abs(error))
    return [
        # RMSE equals MAE when all errors have equal magnitude; rounding must not make it smaller.
        greatest(sqrt(mse), mae).alias("rmse"),
        mae.alias("mae"),
        when(has_multiple_values(actual), 1 - try_divide(mse, var_pop(actual))).alias(
            "r2"
        ),
    ]


def calendar_fields(date: Column) -> dict[str, Column]:
    """Extract the year, month and day of week (Sunday = 1, Saturday = 7)."""
    return {"year": year(date), "month": month(date), "day_of_week": dayofweek(date)}
