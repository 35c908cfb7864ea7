"""Schemas and readers for input tables, each a ``<name>.parquet`` file or folder in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "series_catalog": "ticker string, display_name string, market_group string, currency string",
    "studies": "study_id bigint, target_ticker string, driver_tickers array<string>",
    "feed_quotes": (
        "quote_id bigint, ticker string, quote_ts timestamp_ntz, open_px double, high_px double, "
        "low_px double, close_px double, adj_close double, volume bigint, fetched_at timestamp_ntz"
    ),
    "text_quotes": (
        "row_id bigint, ticker string, date_text string, price_text string, open_text string, "
        "high_text string, low_text string, vol_text string, change_text string, "
        "loaded_at timestamp_ntz"
    ),
    "raw_files": (
        "file_id bigint, ticker string, file_name string, landed_at timestamp_ntz, file_text string"
    ),
    "fx_quotes": (
        "rate_id bigint, currency string, rate_ts timestamp_ntz, fx_open double, fx_high double, "
        "fx_low double, fx_close double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
