"""Check model assumptions: valid prices, stationary inputs and well-behaved residuals."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    inline,
    kurtosis,
    lead,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from crosscurrent.columns import BAR_KEY
from crosscurrent.functions.statistics import pearson
from crosscurrent.operators.calendars import date_ordered_window, full_series_window
from crosscurrent.operators.packing import unpack
from crosscurrent.operators.series import with_returns
from crosscurrent.runtime import repartition_by_input_size

# The 5% Dickey-Fuller critical value with a constant, as a polynomial in 1/n (MacKinnon, 1991).
_UNIT_ROOT_CRITICAL = (-2.8621, -2.738, -8.36)

# An even number of lags gives the chi-square tail a closed form.
_VOLATILITY_CLUSTERING_LAGS = 10


def price_anomalies(bars: DataFrame, spike_factor: float = 2.0) -> DataFrame:
    """Flag prices that pass cleaning but distort the models, with one row per bar and ``anomaly``.

    A spike is a close above or below both neighbouring closes by a factor over ``spike_factor``.
    """
    close = col("close_px")
    previous_close = col("previous_close")
    next_close = col("next_close")
    high, low = col("high_px"), col("low_px")
    is_outlier = (close > spike_factor * greatest(previous_close, next_close)) | (
        close * spike_factor < least(previous_close, next_close)
    )
    in_range = close.between(least(low, high), greatest(low, high))
    anomaly_rules = {
        "non_positive_close": close <= 0,
        "spike": is_outlier & (close > 0) & (previous_close > 0) & (next_close > 0),
        "inverted_range": high < low,
        "close_outside_range": (close > 0) & ~in_range,
    }
    anomalies = array(
        *(when(condition, name) for name, condition in anomaly_rules.items())
    )
    neighbours = {"previous_close": F.lag(close), "next_close": lead(close)}
    with_neighbours = bars.withColumns(
        {name: value.over(date_ordered_window()) for name, value in neighbours.items()}
    )
    flagged = with_neighbours.select(
        *BAR_KEY, explode(anomalies).alias("anomaly"), close, *neighbours
    )
    return flagged.filter(col("anomaly").isNotNull())


def unit_root_tests(bars: DataFrame) -> DataFrame:
    """Run Dickey-Fuller tests on each series' closes and bar-to-bar returns.

    Causality tests need stationary input, and correlations between series with unit roots are
    largely spurious. The t-statistic is from regressing the first difference on the lagged level.
    """
    measures = ("close_px", "daily_return")
    returns = with_returns(bars, first=None)
    lagged = returns.withColumns(
        {f"last_{name}": F.lag(name).over(date_ordered_window()) for name in measures}
    )
    diff_structs = (
        struct(
            lit(name).alias("measure"),
            col(f"last_{name}").alias("level"),
            (col(name) - col(f"last_{name}")).alias("change"),
        )
        for name in measures
    )
    observations = lagged.select("ticker", inline(array(*diff_structs))).filter(
        col("change").isNotNull()
    )
    fits = observations.groupBy("ticker", "measure").agg(
        count("*").alias("nobs"), pearson("level", "change").alias("r")
    )
    n, r = col("nobs"), col("r")
    t_stat = when((n > 2) & (r * r < 1 - 1e-12), r * sqrt((n - 2) / (1 - r * r)))
    critical_value = sum(
        coef / F.pow(n, power) for power, coef in enumerate(_UNIT_ROOT_CRITICAL)
    )
    results = {
        "t_stat": t_stat,
        "critical_value": critical_value,
        "stationary": t_stat < critical_value,
    }
    return fits.withColumns(results).drop("r")


def residual_checks(fits: DataFrame, tail: float = 0.01) -> DataFrame:
    """Check each fitted study member's standardized residuals against the model assumptions.

    ``breach_rate`` is the fraction of days below the model's ``tail`` quantile (value at risk).
    ``clustering_chi2`` is the Ljung-Box statistic of the squared residuals (McLeod and Li, 1983);
    a small p-value indicates volatility clustering that the model did not capture.
    """
    member_key = ["study_id", "ticker"]
    z = col("std_residual")
    residuals = fits.filter("fitted").select(*member_key, "first_date", "std_residual")
    daily_residuals = unpack(
        repartition_by_input_size(residuals, *member_key), ["std_residual"]
    ).filter(z.isNotNull())
    centred = daily_residuals.withColumn(
        "excess", z * z - avg(z * z).over(full_series_window(member_key))
    )
    lags = range(_VOLATILITY_CLUSTERING_LAGS + 1)
    lag_products = centred.withColumns(
        {
            f"lag_{lag}": col("excess")
            * F.lag("excess", lag).over(date_ordered_window(member_key))
            for lag in lags
        }
    )
    n = count("*")
    terms = (
        try_divide(F.sum(f"lag_{lag}"), F.sum("lag_0")) ** 2 / (n - lag)
        for lag in lags[1:]
    )
    checks = lag_products.groupBy(*member_key).agg(
        n.alias("nobs"),
        kurtosis(z).alias("excess_kurtosis"),
        (count_if(z < NormalDist().inv_cdf(tail)) / n).alias("breach_rate"),
        (n * (n + 2) * sum(terms)).alias("clustering_chi2"),
    )
    half_chi2 = col("clustering_chi2") / 2
    taylor_sum = sum(
        half_chi2**power / math.factorial(power)
        for power in range(_VOLATILITY_CLUSTERING_LAGS // 2)
    )
    return checks.withColumn("clustering_p_value", exp(-half_chi2) * taylor_sum)
