"""Queries that test whether, and how strongly, a driver's history predicts its target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.operators import causality, crises, effects
from crosscurrent.operators.cleaning import feed_bars
from crosscurrent.operators.panels import filter_to_study_members, shared_day_returns
from crosscurrent.plans.inputs import read_panels
from crosscurrent.sources.tables import read_tables


def granger_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each driver-target pair for Granger causality in both directions at lags 1 to 25."""
    return causality.two_way_tests(read_panels(spark, data_dir).driver_returns())


def granger_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of lags significant at 5% and the first such lag for each direction."""
    return causality.significance(granger_tests(spark, data_dir))


def granger_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lag-5 Granger test for each year to track changes in influence over time."""
    return causality.yearly_tests(read_panels(spark, data_dir).driver_returns())


def volatility_transmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for volatility spillover from each driver to its target."""
    return causality.volatility_tests(read_panels(spark, data_dir).driver_returns())


def driver_influence_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers by the number of local markets they significantly lead by one day."""
    return causality.influence_ranking(read_panels(spark, data_dir).driver_returns())


def trading_day_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each driver's one-day lead on the study's common trading days, so lags span weekends."""
    feed, studies = read_tables(spark, data_dir, "feed_quotes", "studies")
    return causality.influence(
        shared_day_returns(studies, feed_bars(filter_to_study_members(feed, studies)))
    )


def driver_sensitivities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each target's next-day sensitivity to upward and downward moves in its drivers."""
    return effects.sensitivities(read_panels(spark, data_dir).driver_returns())


def forecast_variance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's share of its target's ten-day forecast error variance."""
    return effects.variance_decomposition(read_panels(spark, data_dir).driver_returns())


def joint_crash_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often a driver's crash days coincide with or precede its target's crash days."""
    return crises.joint_crashes(read_panels(spark, data_dir).driver_returns())


def crisis_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether driver-target correlation increases when the driver's volatility is high."""
    return crises.correlation_shifts(read_panels(spark, data_dir).driver_returns())
