"""Long-run price relationships between targets and drivers: cointegration and drawdown contagion."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    datediff,
    get,
    inline,
    lead,
    max_by,
    struct,
    transform,
    when,
)

from crosscurrent.functions.arrays import array_udf, with_struct_fields
from crosscurrent.functions.statistics import simple_return
from crosscurrent.operators.calendars import date_ordered_window, fill_calendar
from crosscurrent.operators.packing import pack
from crosscurrent.operators.panels import study_drivers
from crosscurrent.operators.skew import SaltedLookup

# Asymptotic 5% critical value for two series and a constant (MacKinnon, 1991).
_COINTEGRATION_CRITICAL = -3.34
_MIN_DAYS = 30
_DRAWDOWN_DATE_COLUMNS = ("peak_date", "trough_date", "recovery_date")
# Relative tolerance below which a residual sum of squares is treated as rounding error.
_NOISE_TOLERANCE = 1e-20


def cointegration_tests(pairs: DataFrame) -> DataFrame:
    """Run the Engle-Granger test on each packed pair of ``driver_close`` and ``target_close``.

    The target's level is regressed on the driver's. If they are cointegrated, the spread is
    mean-reverting: its change has a negative ``adjustment`` coefficient on the lagged spread,
    controlling for the lagged change. Otherwise their level correlation is spurious. Short or
    constant pairs get null results, and collinear or perfectly fitted regressions are not tested.
    """
    results = with_struct_fields(pairs, _engle_granger("driver_close", "target_close"))
    return results.select(
        "study_id",
        "driver",
        col("n_days").cast("long"),
        *("intercept", "slope", "adjustment", "t_stat"),
        (col("t_stat") < _COINTEGRATION_CRITICAL).alias("cointegrated"),
    )


def drawdowns(series: DataFrame, max_trough_ratio: float = 0.9) -> DataFrame:
    """Find drawdowns where the close falls to ``max_trough_ratio`` of the ticker's running peak or lower.

    ``recovery_date`` is the first day the close regains the peak, or null for an ongoing drawdown.
    """
    close = col("close_px")
    trade_date = col("trade_date")
    running_window = date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_peaks = series.withColumns(
        {
            "peak": F.max(struct(close, trade_date)).over(running_window),
            "next_date": lead(trade_date).over(date_ordered_window()),
        }
    )
    periods = (
        with_peaks.filter(close < col("peak.close_px"))
        .groupBy("ticker", "peak")
        .agg(
            F.min(struct(close, trade_date)).alias("trough"),
            max_by("next_date", trade_date).alias("recovery_date"),
        )
    )
    peak_close = col("peak.close_px")
    trough_close = col("trough.close_px")
    return periods.filter(trough_close <= max_trough_ratio * peak_close).select(
        "ticker",
        col("peak.trade_date").alias("peak_date"),
        col("trough.trade_date").alias("trough_date"),
        "recovery_date",
        simple_return(peak_close, trough_close).alias("depth"),
    )


def contagion(series: DataFrame, studies: DataFrame) -> DataFrame:
    """Compute each target's returns from the peak to the trough of its drivers' ``drawdowns``.

    Days without a positive close are ignored. The target's returns are null unless it has a close
    on both dates. Both sides are joined in packed form to avoid a join on date.
    """
    pair_key = ["target_ticker", "driver"]
    valid_bars = series.filter(col("close_px") > 0)
    pairs = study_drivers(studies).select(pair_key).distinct()
    by_driver = drawdowns(valid_bars).groupBy(col("ticker").alias("driver"))
    driver_drawdowns = by_driver.agg(
        collect_list(struct(*_DRAWDOWN_DATE_COLUMNS, "depth")).alias("falls")
    )
    observed_close = when(col("trade_date") == col("source_date"), col("close_px"))
    closes = pack(
        fill_calendar(valid_bars).withColumn("closes", observed_close), ["closes"]
    )
    lookup = SaltedLookup(pairs, pair_key)
    pair_drawdowns = lookup.join(pairs, driver_drawdowns, "driver", pair_key)
    targets = closes.withColumnRenamed("ticker", "target_ticker")
    joined_df = lookup.join(pair_drawdowns, targets, "target_ticker", pair_key, "left")

    def with_target_returns(drawdown: Column) -> Column:
        peak_idx, trough_idx = (
            datediff(drawdown[name], "first_date")
            for name in ("peak_date", "trough_date")
        )
        start_px = get("closes", peak_idx)
        end_px = get("closes", trough_idx)
        period_closes = when(
            (start_px + end_px).isNotNull(),
            F.slice("closes", peak_idx + 1, trough_idx - peak_idx + 1),
        )
        return struct(
            *(drawdown[name].alias(name) for name in _DRAWDOWN_DATE_COLUMNS),
            drawdown["depth"].alias("driver_return"),
            simple_return(start_px, end_px).alias("target_return"),
            simple_return(start_px, array_min(period_closes)).alias(
                "target_worst_return"
            ),
        )

    return joined_df.select(*pair_key, inline(transform("falls", with_target_returns)))


@array_udf("intercept double, slope double, adjustment double, t_stat double")
def _engle_granger(driver: np.ndarray, target: np.ndarray) -> dict:
    if len(target) < _MIN_DAYS or not np.ptp(driver) or not np.ptp(target):
        return {}
    x = driver - driver.mean()
    y = target - target.mean()
    slope = x @ y / (x @ x)
    spread = y - slope * x
    coefficients = {"intercept": target.mean() - slope * driver.mean(), "slope": slope}
    lagged_spread = spread[1:-1]
    lagged_diff = np.diff(spread)[:-1]
    spread_diff = np.diff(spread)[1:]
    if _is_numerical_noise(spread, y) or _is_numerical_noise(lagged_diff, spread):
        return coefficients
    # Partial out the lagged difference from both sides, leaving one regressor (Frisch-Waugh theorem).
    spread_resid, diff_resid = (
        values - lagged_diff * (values @ lagged_diff) / (lagged_diff @ lagged_diff)
        for values in (lagged_spread, spread_diff)
    )
    if _is_numerical_noise(spread_resid, lagged_spread):
        return coefficients
    adjustment = spread_resid @ diff_resid / (spread_resid @ spread_resid)
    residuals = diff_resid - adjustment * spread_resid
    if _is_numerical_noise(residuals, spread_diff):
        return coefficients
    std_error = np.sqrt(
        residuals @ residuals / (len(target) - 4) / (spread_resid @ spread_resid)
    )
    return coefficients | {"adjustment": adjustment, "t_stat": adjustment / std_error}


def _is_numerical_noise(residuals: np.ndarray, reference: np.ndarray) -> bool:
    return not residuals @ residuals > _NOISE_TOLERANCE * (reference @ reference)
