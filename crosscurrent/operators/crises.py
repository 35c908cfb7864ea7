"""Measure tail dependence and contagion between a target and its drivers under market stress.

Input is one packed row per study and driver, as returned by ``StudyPanels.driver_returns``. A zero
return nearly always means the market was closed, so only days with two nonzero returns are used.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crosscurrent.functions.arrays import array_udf, with_struct_fields
from crosscurrent.models.moments import correlations
from crosscurrent.operators.causality import SIGNIFICANCE_LEVEL

_RETURN_COLUMNS = ("driver_return", "target_return")
_MIN_DAYS = 30


def joint_crashes(pairs: DataFrame, tail: float = 0.05) -> DataFrame:
    """Compute the shares of driver crashes with a target crash on the same day and the next day.

    A crash is a return in the series' lowest ``tail`` fraction, with ties going to the earlier day.
    For independent series both shares are near ``tail``. They are null if there are too few days.
    """
    returns = pairs.select("study_id", "driver", *_RETURN_COLUMNS)
    return with_struct_fields(
        returns, _joint_crashes(*_RETURN_COLUMNS, tail=tail)
    ).drop(*_RETURN_COLUMNS)


def correlation_shifts(
    pairs: DataFrame, window: int = 20, share: float = 0.25
) -> DataFrame:
    """Compare correlations on the driver's calm and turbulent days, and test for an increase.

    Turbulent days are the top ``share`` by driver volatility over the preceding ``window`` days.
    Higher volatility inflates correlation even if the relationship is unchanged, so
    ``adjusted_corr`` corrects for that bias (Forbes and Rigobon, 2002). ``p_value`` comes from a
    one-sided Fisher z-test of its increase over ``calm_corr``. Results are null if either regime
    has fewer than 30 days.
    """
    returns = pairs.select("study_id", "driver", *_RETURN_COLUMNS)
    shifts = with_struct_fields(
        returns, _correlation_shift(*_RETURN_COLUMNS, window=window, share=share)
    )
    return shifts.drop(*_RETURN_COLUMNS).withColumn(
        "contagion", col("p_value") < SIGNIFICANCE_LEVEL
    )


def _filter_nonzero_returns(driver: np.ndarray, target: np.ndarray) -> np.ndarray:
    returns = np.array([driver, target])
    return returns[:, (np.isfinite(returns) & (returns != 0)).all(axis=0)]


def _is_in_lower_tail(values: np.ndarray, share: float) -> np.ndarray:
    return values.argsort(kind="stable").argsort() < int(share * len(values))


@array_udf(
    "n_days bigint, n_worst_days bigint, same_day_share double, next_day_share double"
)
def _joint_crashes(driver: np.ndarray, target: np.ndarray, tail: float) -> dict:
    driver, target = (
        _is_in_lower_tail(series, tail)
        for series in _filter_nonzero_returns(driver, target)
    )
    outcomes = {
        "same_day_share": target[driver],
        "next_day_share": target[1:][driver[:-1]],
    }
    shares = {
        name: is_crash.mean() for name, is_crash in outcomes.items() if len(is_crash)
    }
    return {"n_days": len(driver), "n_worst_days": driver.sum()} | shares


@array_udf(
    "n_calm bigint, n_turbulent bigint, variance_ratio double, calm_corr double, "
    "turbulent_corr double, adjusted_corr double, p_value double"
)
def _correlation_shift(
    driver: np.ndarray, target: np.ndarray, window: int, share: float
) -> dict:
    returns = _filter_nonzero_returns(driver, target)
    if returns.shape[1] <= window:
        return {"n_calm": 0, "n_turbulent": 0}
    is_turbulent = _is_in_lower_tail(
        -sliding_window_view(returns[0, :-1], window).var(axis=1), share
    )
    calm = returns[:, window:][:, ~is_turbulent]
    turbulent = returns[:, window:][:, is_turbulent]
    sample_sizes = {"n_calm": calm.shape[1], "n_turbulent": turbulent.shape[1]}
    if min(sample_sizes.values()) < _MIN_DAYS:
        return sample_sizes
    calm_corr, turbulent_corr = (
        correlations(regime[:1], regime[1:])[0, 0] for regime in (calm, turbulent)
    )
    with np.errstate(all="ignore"):
        variance_ratio = (
            turbulent[0].var() / calm[0].var() if np.ptp(calm[0]) else np.nan
        )
        adjusted_corr = turbulent_corr / np.sqrt(
            1 + (variance_ratio - 1) * (1 - turbulent_corr**2)
        )
        # Round so that floating-point error does not make perfect correlations differ.
        fisher_z_diff = np.diff(
            np.arctanh(np.round([calm_corr, adjusted_corr], 12))
        ).item()
    z_score = fisher_z_diff / math.sqrt(
        sum(1 / (size - 3) for size in sample_sizes.values())
    )
    return sample_sizes | {
        "variance_ratio": variance_ratio,
        "calm_corr": calm_corr,
        "turbulent_corr": turbulent_corr,
        "adjusted_corr": adjusted_corr,
        "p_value": NormalDist().cdf(-z_score),
    }
