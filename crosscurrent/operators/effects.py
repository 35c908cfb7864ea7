"""Estimate each driver's effect size. The causality tests only detect whether an effect exists."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    inline,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from crosscurrent.functions.arrays import array_udf, with_struct_fields
from crosscurrent.functions.statistics import pearson
from crosscurrent.models import granger


def sensitivities(pairs: DataFrame) -> DataFrame:
    """Regress each target's return on its driver's previous-day return.

    The slope is reported for all days and separately after negative and positive driver returns,
    since negative shocks often spill over more strongly than positive ones.
    """
    overlap = col("n_days") - 1
    lagged_pairs = arrays_zip(
        F.slice("driver_return", 1, overlap), F.slice("target_return", 2, overlap)
    )
    observations = pairs.select(
        "study_id", "driver", inline(lagged_pairs).alias("x", "y")
    ).dropna()
    direction = when(col("x") < 0, "fell").when(col("x") > 0, "rose")
    by_direction = observations.withColumn(
        "driver_move", explode(array(lit("any"), direction))
    ).dropna()
    moments = by_direction.groupBy("study_id", "driver", "driver_move").agg(
        count("*").alias("n_days"),
        pearson("x", "y").alias("r"),
        try_divide(stddev_pop("y"), stddev_pop("x")).alias("ratio"),
    )
    r, stddev_ratio = col("r"), col("ratio")
    std_error = stddev_ratio * sqrt(try_divide(1 - r * r, col("n_days") - 2))
    regression_cols = {
        "slope": r * stddev_ratio,
        "std_error": std_error,
        "r_squared": r * r,
    }
    return moments.withColumns(regression_cols).drop("r", "ratio")


def variance_decomposition(
    pairs: DataFrame, lags: int = 5, horizon: int = 10
) -> DataFrame:
    """Compute the share of each target's forecast error variance explained by driver shocks.

    The reverse direction is also returned. Both shares are null if the pair cannot be modelled.
    """
    shares = _variance_shares(
        "driver_return", "target_return", lags=lags, horizon=horizon
    )
    return with_struct_fields(pairs, shares).select(
        "study_id", "driver", "nobs", "driver_to_target", "target_to_driver"
    )


@array_udf("nobs bigint, driver_to_target double, target_to_driver double")
def _variance_shares(
    driver: np.ndarray, target: np.ndarray, lags: int, horizon: int
) -> tuple:
    design = granger.lagged_design(driver, target, lags)
    complete_rows = design[np.isfinite(design).all(axis=1)]
    shares = granger.variance_decomposition(complete_rows, horizon)
    return len(complete_rows), shares[0, 1], shares[1, 0]
