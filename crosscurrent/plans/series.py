"""Per-series queries: calendar filling, currency conversion, scaling and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.columns import (
    BAR_KEY,
    BAR_VERSION,
    MEASURE_COLUMNS,
    FX_RATE_COLUMNS,
    SCALED_COLUMNS,
)
from crosscurrent.operators import calendars, currency, summaries
from crosscurrent.operators.cleaning import dated_quotes
from crosscurrent.operators.rolling import rolling_deviation
from crosscurrent.operators.series import with_minmax_scaled
from crosscurrent.plans.inputs import (
    read_bars,
    read_catalog,
    read_feed,
    read_rates,
    read_returns,
    read_series,
)


def series_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' first and last dates and its number of missing calendar days."""
    return calendars.gap_report(read_bars(spark, data_dir))


def calendar_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex each series to a daily calendar, with nulls for non-trading and missing days."""
    return calendars.reindex_to_calendar(read_bars(spark, data_dir))


def fill_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each series over weekends, holidays and trading halts."""
    return read_series(spark, data_dir).select(
        *BAR_KEY, "source_date", *MEASURE_COLUMNS
    )


def fill_fields_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each measure independently, so a day with missing volume keeps its prices."""
    quotes = dated_quotes(read_feed(spark, data_dir))
    filled = calendars.forward_fill_fields(
        quotes, ["ticker"], MEASURE_COLUMNS, BAR_VERSION
    )
    return filled.select(*BAR_KEY, *MEASURE_COLUMNS)


def normalize_fx_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize FX quotes into gap-free daily rates for each currency."""
    return read_rates(spark, data_dir).select("currency", "rate_date", *FX_RATE_COLUMNS)


def fx_rates_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach FX rates to each non-USD bar with an as-of join and report their staleness."""
    return currency.rates_as_of(
        read_bars(spark, data_dir),
        read_catalog(spark, data_dir),
        read_rates(spark, data_dir),
    )


def convert_local_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each price column of the local series to USD, leaving other series unchanged."""
    converted = currency.convert_local_series(
        read_series(spark, data_dir),
        read_catalog(spark, data_dir),
        read_rates(spark, data_dir),
    )
    return converted.select(*BAR_KEY, "converted", *MEASURE_COLUMNS)


def currency_return_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each local series' yearly USD return into market and currency components."""
    return currency.yearly_return_split(
        read_series(spark, data_dir),
        read_catalog(spark, data_dir),
        read_rates(spark, data_dir),
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each series' measures to [0, 1] to make them comparable across series."""
    scaled = with_minmax_scaled(read_bars(spark, data_dir))
    return calendars.fill_calendar(scaled).select(*BAR_KEY, *SCALED_COLUMNS)


def describe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min and max of each series' raw and scaled measures."""
    return summaries.describe_levels(read_series(spark, data_dir))


def calendar_return_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series' returns by year, by month and by day of the week."""
    return summaries.calendar_profile(read_returns(spark, data_dir))


def rolling_return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day rolling standard deviation of each series' daily returns."""
    volatility = rolling_deviation("daily_return").alias("volatility")
    return read_returns(spark, data_dir).select(*BAR_KEY, volatility)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate central and tail quantiles of returns by market group and year."""
    return summaries.return_quantiles(
        read_bars(spark, data_dir), read_catalog(spark, data_dir)
    )
