"""Readers for the source and derived tables shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.jobs.intake import land_and_preprocess
from crosscurrent.operators.calendars import fill_calendar
from crosscurrent.operators.cleaning import feed_bars
from crosscurrent.operators.currency import (
    convert_local_series,
    daily_rates,
    has_prices,
)
from crosscurrent.operators.panels import StudyPanels, filter_to_study_members
from crosscurrent.operators.series import filled_returns
from crosscurrent.runtime import create_scratch_folder
from crosscurrent.sources.tables import read_table, read_tables


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_catalog")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_quotes")


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_bars(read_feed(spark, data_dir))


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_calendar(read_bars(spark, data_dir))


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return filled_returns(read_bars(spark, data_dir))


def read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_rates(read_table(spark, data_dir, "fx_quotes"))


def read_panels(spark: SparkSession, data_dir: str) -> StudyPanels:
    return StudyPanels.from_feed(
        *read_tables(spark, data_dir, "feed_quotes", "studies")
    )


def read_members_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forward-filled series used by studies, converting local series to USD.

    Converted series start on the first date with an available FX rate.
    """
    bars = feed_bars(
        filter_to_study_members(*read_tables(spark, data_dir, "feed_quotes", "studies"))
    )
    lookup_tables = read_catalog(spark, data_dir), read_rates(spark, data_dir)
    return convert_local_series(fill_calendar(bars), *lookup_tables).filter(
        has_prices()
    )


def land_and_preprocess_feed(spark: SparkSession, data_dir: str) -> str:
    """Land and preprocess the feed in a new scratch folder and return the processed data path."""
    scratch_dir = create_scratch_folder(spark, "downloads")
    inputs = read_tables(spark, data_dir, "feed_quotes", "series_catalog", "fx_quotes")
    skipped = land_and_preprocess(
        *inputs, f"{scratch_dir}/raw", f"{scratch_dir}/processed"
    )
    skipped.write.parquet(f"{scratch_dir}/skipped")
    return f"{scratch_dir}/processed"
