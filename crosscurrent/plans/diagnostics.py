"""Queries for data quality checks and model diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.operators import diagnostics
from crosscurrent.operators.volatility import fit_garch
from crosscurrent.plans.inputs import read_bars, read_panels


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the price spikes, non-positive closes and invalid ranges that remain after cleaning."""
    return diagnostics.price_anomalies(read_bars(spark, data_dir))


def unit_root_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each series' closes and returns for stationarity, which downstream analyses assume."""
    return diagnostics.unit_root_tests(read_bars(spark, data_dir))


def garch_residual_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check GARCH residuals for fat tails, value-at-risk breaches and volatility clustering."""
    return diagnostics.residual_checks(
        fit_garch(read_panels(spark, data_dir).returns())
    )
