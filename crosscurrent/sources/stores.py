"""Sink tables maintained by incremental and streaming jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from crosscurrent.columns import BAR_KEY, MEASURE_COLUMNS
from crosscurrent.sources.upsert_table import UpsertTable

_KEY_SCHEMA = "ticker string, trade_date date"
_VERSION_SCHEMA = "quote_id bigint, fetched_at timestamp_ntz"
_MEASURES_SCHEMA = ", ".join(f"{name} double" for name in MEASURE_COLUMNS)

# Schema of the append-only table of valid vendor lines.
CLEAN_LINES_SCHEMA = f"file_id bigint, ticker string, line_no bigint, trade_date date, {_MEASURES_SCHEMA}"


def bar_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open a table of bars or forward-filled series; filled days have null version columns."""
    return UpsertTable(
        spark, path, f"{_KEY_SCHEMA}, {_MEASURES_SCHEMA}, {_VERSION_SCHEMA}", BAR_KEY
    )


def return_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of forward-filled closes and their daily returns."""
    schema = f"{_KEY_SCHEMA}, close_px double, daily_return double, {_VERSION_SCHEMA}"
    return UpsertTable(spark, path, schema, BAR_KEY)


def volatility_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of each ticker's latest close and volatility, with the underlying bars."""
    bars_ddl = f"recent_bars array<struct<trade_date date, close_px double, {_VERSION_SCHEMA}>>"
    schema = f"ticker string, last_date date, last_close double, volatility double, {bars_ddl}"
    return UpsertTable(spark, path, schema, ["ticker"])


def usd_quote_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of all local-market quote versions, converted to USD."""
    return UpsertTable(
        spark, path, f"quote_id bigint, {_KEY_SCHEMA}, {_MEASURES_SCHEMA}", ["quote_id"]
    )


def monitor_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of feed metrics per fetch date."""
    metrics_ddl = (
        "n_rows bigint, n_incomplete bigint, n_late bigint, max_delay_days int"
    )
    return UpsertTable(spark, path, f"fetch_date date, {metrics_ddl}", ["fetch_date"])
