"""Queries for fitting, filtering and forecasting with GARCH, EGARCH and DCC models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.operators import dynamic_correlation, market_correlation, volatility
from crosscurrent.operators.packing import pack
from crosscurrent.operators.series import filled_returns
from crosscurrent.plans.inputs import read_bars, read_catalog, read_panels
from crosscurrent.runtime import repartition_by_input_size


def garch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) to the scaled returns of each study's members."""
    return volatility.garch_estimates(
        volatility.fit_garch(read_panels(spark, data_dir).returns())
    )


def garch_variance_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' daily GARCH(1,1) variance with fixed parameters, without fitting."""
    return volatility.filter_garch(_packed_returns(read_bars(spark, data_dir)))


def garch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' variance for the next two days from a fit to its full history."""
    fits = volatility.fit_garch(_packed_returns(read_bars(spark, data_dir)))
    return volatility.forecast_garch(fits)


def volatility_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit GARCH(1,1) yearly on prior data only and score it against a constant-variance baseline."""
    return volatility.backtest_garch(_packed_returns(read_bars(spark, data_dir)))


def egarch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit symmetric EGARCH(1,1), with automatic rescaling, to each study's members."""
    return volatility.egarch_estimates(_egarch_fits(spark, data_dir))


def egarch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each EGARCH parameter's standard error, test statistic, p-value and 95% CI."""
    return volatility.egarch_coefficients(_egarch_fits(spark, data_dir, inference=True))


def egarch_volatility_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily conditional volatility of each fitted EGARCH model."""
    return volatility.egarch_paths(_egarch_fits(spark, data_dir, paths=True))


def dcc_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a dynamic conditional correlation model over the GARCH marginals of each study."""
    return dynamic_correlation.estimates(_study_models(spark, data_dir))


def dcc_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted daily correlation between each driver and its target."""
    return dynamic_correlation.target_correlations(
        _study_models(spark, data_dir, paths=True)
    )


def dcc_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each study's correlation and covariance matrices for the next two days."""
    return dynamic_correlation.forecast(_study_models(spark, data_dir))


def dcc_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one dynamic conditional correlation model across all catalogued series."""
    catalog = read_catalog(spark, data_dir)
    bars = read_bars(spark, data_dir).join(catalog, "ticker", "left_semi")
    return market_correlation.fit_all_series(
        volatility.fit_garch(_packed_returns(bars)), catalog
    )


def _packed_returns(bars: DataFrame) -> DataFrame:
    return pack(
        filled_returns(repartition_by_input_size(bars, "ticker")), ["daily_return"]
    )


def _egarch_fits(spark: SparkSession, data_dir: str, **extras: bool) -> DataFrame:
    return volatility.fit_egarch(read_panels(spark, data_dir).returns(), **extras)


def _study_models(spark: SparkSession, data_dir: str, paths: bool = False) -> DataFrame:
    marginals = volatility.fit_garch(read_panels(spark, data_dir).returns())
    return dynamic_correlation.fit_studies(marginals, paths=paths)
