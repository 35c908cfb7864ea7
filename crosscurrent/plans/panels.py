"""Queries on each study's aligned series: levels, returns and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.columns import BAR_KEY, MEASURE_COLUMNS
from crosscurrent.operators import panel_views, panels, rolling, summaries
from crosscurrent.operators.calendars import date_bounds
from crosscurrent.operators.cleaning import complete_quotes
from crosscurrent.operators.packing import unpack
from crosscurrent.operators.volatility import scale_for_models
from crosscurrent.plans.inputs import read_feed, read_panels
from crosscurrent.sources.tables import read_table


def study_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many members lack data and how many days alignment retains for each study."""
    bounds = date_bounds(complete_quotes(read_feed(spark, data_dir)))
    return panels.panel_coverage(read_table(spark, data_dir, "studies"), bounds)


def align_study_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each study's series on their common date range."""
    daily_levels = unpack(read_panels(spark, data_dir).levels(), MEASURE_COLUMNS)
    return daily_levels.select("study_id", *BAR_KEY, "is_target", *MEASURE_COLUMNS)


def field_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily raw and scaled values per study member and field, for trend charts."""
    return panel_views.trends(read_panels(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the simple daily returns of each study's aligned series."""
    return panel_views.member_days(
        read_panels(spark, data_dir).returns(), ["daily_return"]
    )


def preview_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the closes and returns for each study's first five days."""
    return panel_views.preview(read_panels(spark, data_dir))


def model_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare returns for the GARCH models by dropping the first day and scaling by 300."""
    scaled = scale_for_models(read_panels(spark, data_dir).returns())
    return panel_views.member_days(scaled, ["scaled_return"])


def target_driver_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each driver's return with its target's return on the same date."""
    return_cols = ["driver_return", "target_return"]
    daily_pairs = unpack(read_panels(spark, data_dir).driver_returns(), return_cols)
    return daily_pairs.select(
        "study_id", "driver", "trade_date", "target_ticker", *return_cols
    )


def describe_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each study member's returns."""
    return summaries.describe_panel_returns(read_panels(spark, data_dir).returns())


def panel_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min, max and skewness per study member and measure."""
    return summaries.describe_panel_levels(read_panels(spark, data_dir).levels())


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each study member's returns with 50 equal-width bins."""
    return summaries.histogram(read_panels(spark, data_dir).returns())


def rolling_level_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 700-day rolling standard deviation of each study member's prices and volume."""
    return rolling.level_volatility(read_panels(spark, data_dir).levels())
