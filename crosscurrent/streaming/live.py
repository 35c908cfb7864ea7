"""Streaming jobs. Each job returns a writer to run with ``start`` or ``run_available_now``.

All state lives in the output tables, except for the feed monitor's one state row per day. Unlike a
stateful function keyed by ticker, a merge pre-aggregates a skewed ticker's quotes before the
shuffle. All writes are idempotent, so replaying a micro-batch after a restart has no effect.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from crosscurrent.jobs import incremental
from crosscurrent.operators import currency, quality, vendor_files
from crosscurrent.operators.cleaning import complete_quotes
from crosscurrent.runtime import materialize, session_settings, task_count
from crosscurrent.sources.stores import CLEAN_LINES_SCHEMA
from crosscurrent.sources.upsert_table import UpsertTable


def maintain_table(
    table: UpsertTable,
    stream_df: DataFrame,
    update_fn: Callable[[UpsertTable, DataFrame], None],
) -> DataStreamWriter:
    """Apply each micro-batch of ``stream_df`` to ``table``. ``update_fn`` must be idempotent."""
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, _: update_fn(table, batch_df)
    )


def latest_bars(table: UpsertTable, feed: DataFrame) -> DataStreamWriter:
    """Maintain each day's latest bar by merging each micro-batch into the affected partitions."""
    return maintain_table(table, feed, incremental.merge_bars)


def daily_returns(table: UpsertTable, feed: DataFrame) -> DataStreamWriter:
    """Maintain gap-filled closes and returns for each series."""
    return maintain_table(table, feed, incremental.refresh_returns)


def filled_series(table: UpsertTable, feed: DataFrame) -> DataStreamWriter:
    """Maintain gap-filled measures for each series."""
    return maintain_table(table, feed, incremental.refresh_series)


def current_volatility(table: UpsertTable, feed: DataFrame) -> DataStreamWriter:
    """Publish each series' last close and 30-day volatility after every micro-batch."""
    return maintain_table(table, feed, incremental.refresh_volatility)


def monitor_feed(table: UpsertTable, feed: DataFrame) -> DataStreamWriter:
    """Maintain running totals by fetch date. The state store holds one row per calendar day."""
    return maintain_table(
        table, quality.daily_arrivals(feed), UpsertTable.upsert
    ).outputMode("update")


def usd_quotes(
    table: UpsertTable, feed: DataFrame, catalog: DataFrame, fx_quotes: DataFrame
) -> DataStreamWriter:
    """Upsert local-currency quotes converted to USD, using the FX rates known at stream start.

    The table is keyed by ``quote_id``, so a redelivered quote overwrites its own row no matter how
    late it arrives, and the stream can be stateless.
    """
    local_currency_series = catalog.filter(currency.needs_conversion()).select(
        "ticker", "currency"
    )
    rates = materialize(currency.daily_rates(fx_quotes))

    def convert_and_upsert(table: UpsertTable, batch_df: DataFrame) -> None:
        quotes = (
            complete_quotes(batch_df).distinct().join(local_currency_series, "ticker")
        )
        table.upsert(
            currency.with_rates(quotes, rates).withColumns(currency.usd_prices())
        )

    return maintain_table(table, feed, convert_and_upsert)


def clean_files(path: str, files: DataFrame) -> DataStreamWriter:
    """Append valid vendor file lines to Parquet. The sink's log commits each batch exactly once."""
    lines = vendor_files.valid_lines(files).select(
        StructType.fromDDL(CLEAN_LINES_SCHEMA).names
    )
    return lines.writeStream.format("parquet").option("path", path)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume from ``checkpoint``. Trigger every ``interval``, or ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": str(task_count(spark))}
    ):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> None:
    """Process all data that has arrived since the last run with ``checkpoint``, then stop."""
    start(spark, writer, checkpoint).awaitTermination()
