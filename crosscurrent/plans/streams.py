"""Queries that replay the stored input through a streaming job and return its sink table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from crosscurrent.columns import BAR_VERSION
from crosscurrent.plans.inputs import read_feed
from crosscurrent.runtime import create_scratch_folder
from crosscurrent.sources import stores
from crosscurrent.sources.tables import read_table, read_tables
from crosscurrent.sources.upsert_table import UpsertTable
from crosscurrent.streaming import live
from crosscurrent.streaming.arrivals import replay_as_stream


def stream_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest bars from a stream of provisional, final and restated quotes."""
    return _replay_feed(spark, data_dir, stores.bar_table, live.latest_bars)


def stream_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each series' daily returns, correcting for late-arriving quotes."""
    return _replay_feed(spark, data_dir, stores.return_table, live.daily_returns).drop(
        *BAR_VERSION
    )


def stream_current_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each series' last close and 30-day volatility."""
    metrics = _replay_feed(
        spark, data_dir, stores.volatility_table, live.current_volatility
    )
    return metrics.drop("recent_bars")


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, incomplete and late quotes per fetch date."""
    return _replay_feed(spark, data_dir, stores.monitor_table, live.monitor_feed)


def stream_usd_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert streaming local-market quotes to USD, deduplicating redelivered rows."""
    static = read_tables(spark, data_dir, "series_catalog", "fx_quotes")
    return _replay_feed(
        spark, data_dir, stores.usd_quote_table, live.usd_quotes, *static
    )


def stream_raw_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean vendor files as they arrive, processing each exactly once."""
    folder = create_scratch_folder(spark, "stream")
    files = read_table(spark, data_dir, "raw_files")
    stream = replay_as_stream(files, f"{folder}/arrivals", ["landed_at", "file_id"])
    live.run_available_now(
        spark, live.clean_files(f"{folder}/table", stream), f"{folder}/progress"
    )
    return spark.read.schema(stores.CLEAN_LINES_SCHEMA).parquet(f"{folder}/table")


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    open_table: Callable[[SparkSession, str], UpsertTable],
    job: Callable[..., DataStreamWriter],
    *static: DataFrame,
) -> DataFrame:
    folder = create_scratch_folder(spark, "stream")
    table = open_table(spark, f"{folder}/table")
    stream = replay_as_stream(
        read_feed(spark, data_dir), f"{folder}/arrivals", list(BAR_VERSION)
    )
    live.run_available_now(spark, job(table, stream, *static), f"{folder}/progress")
    return table.read()
