"""Check that streams restarted after an uncommitted micro-batch match an uninterrupted run."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crosscurrent.plans import streams_sql as sql
from crosscurrent.sources import stores
from crosscurrent.sources.tables import read_tables
from crosscurrent.streaming import arrivals, live
from tests.comparing import assert_same_rows, run_sql

RATE_TABLES = ("series_catalog", "fx_quotes")
STREAMS = {
    "bars": (stores.bar_table, live.latest_bars, (), sql.STREAM_LATEST_BARS),
    "returns": (stores.return_table, live.daily_returns, (), sql.STREAM_DAILY_RETURNS),
    "risk": (
        stores.volatility_table,
        live.current_volatility,
        (),
        sql.STREAM_CURRENT_VOLATILITY,
    ),
    "monitor": (stores.monitor_table, live.monitor_feed, (), sql.STREAM_FEED_MONITOR),
    "usd": (
        stores.usd_quote_table,
        live.usd_quotes,
        RATE_TABLES,
        sql.STREAM_USD_QUOTES,
    ),
}


def delete_first_commit(checkpoint: Path) -> None:
    """Clear the commit log to simulate a crash between writing and committing batch 0."""
    for commit_file in (checkpoint / "commits").iterdir():
        commit_file.unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_quotes_and_batch_replay(
    spark, odd_dir, tmp_path, name
):
    open_table, job, static_tables, reference_sql = STREAMS[name]
    feed = pq.read_table(f"{odd_dir}/feed_quotes.parquet")
    shuffled_indices = random.Random(5).sample(range(len(feed)), len(feed))
    table = open_table(spark, str(tmp_path / "table"))
    landing = tmp_path / "landing"
    checkpoint = tmp_path / "checkpoint"
    landing.mkdir()
    for batch_id in range(2):
        if batch_id:
            delete_first_commit(checkpoint)
        pq.write_table(
            feed.take(shuffled_indices[batch_id::2]), landing / f"{batch_id}.parquet"
        )
        quote_stream = arrivals.read_quotes(spark, str(landing), files_per_batch=1)
        writer = job(table, quote_stream, *read_tables(spark, odd_dir, *static_tables))
        live.run_available_now(spark, writer, str(checkpoint))
    expected = run_sql(reference_sql, odd_dir)
    assert_same_rows(table.read().select(expected.column_names), expected)
    assert (checkpoint / "state").exists() == (name == "monitor")
