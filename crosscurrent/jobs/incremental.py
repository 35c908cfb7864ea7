"""Incrementally update stored bars and gap-filled series from new, late and restated quotes.

Each update reads only the partitions affected by its batch and upserts only the changed rows in
a single commit. Updates are idempotent and independent of batch order, so an interrupted job or
stream can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    trunc,
    when,
)

from crosscurrent.columns import BAR_KEY, BAR_VERSION, MEASURE_COLUMNS
from crosscurrent.functions.statistics import sample_stddev
from crosscurrent.operators.calendars import fill_calendar, full_series_window
from crosscurrent.operators.cleaning import complete_quotes, feed_bars
from crosscurrent.operators.series import filled_returns
from crosscurrent.operators.versions import latest_per_key, top_per_key
from crosscurrent.runtime import materialize
from crosscurrent.sources.upsert_table import RowFilter, UpsertTable

VOLATILITY_DAYS = 30

_MAX_BROADCAST_TICKERS = 500_000


def merge_bars(table: UpsertTable, feed: DataFrame) -> None:
    """Upsert bars from ``feed`` that are new or newer than the stored version."""
    bars = feed_bars(feed)
    if table.exists():
        quotes = complete_quotes(feed)
        matched = table.read(
            _build_key_filter(quotes, BAR_KEY), table.footprint(quotes)
        )
        stored = matched.select(*BAR_KEY, struct(*BAR_VERSION).alias("stored"))
        is_newer = col("stored").isNull() | (struct(*BAR_VERSION) > col("stored"))
        bars = bars.join(stored, list(BAR_KEY), "left").filter(is_newer)
    table.upsert(bars, sized_like=feed)


def refresh_series(table: UpsertTable, feed: DataFrame) -> None:
    """Update stored gap-filled series; a late bar also revises the days forward-filled from it."""
    _refresh_incrementally(table, feed, fill_calendar)


def refresh_returns(table: UpsertTable, feed: DataFrame) -> None:
    """Update stored daily returns; a late bar also revises the next bar's return."""
    _refresh_incrementally(table, feed, filled_returns)


def refresh_volatility(
    table: UpsertTable, feed: DataFrame, days: int = VOLATILITY_DAYS
) -> None:
    """Update the last close and the stddev of the last ``days`` returns for tickers in ``feed``.

    These returns depend on at most ``days + 1`` bars, and a late quote cannot make an older bar
    relevant again. State per ticker is therefore limited to those bars, regardless of history size.
    """
    bar_cols = ["trade_date", "close_px", "quote_id", "fetched_at"]
    quotes = complete_quotes(feed).select("ticker", *bar_cols)
    stored = table.read(_build_key_filter(quotes, ["ticker"]), table.footprint(quotes))
    versions = quotes.unionByName(stored.select("ticker", inline("recent_bars")))
    bars = latest_per_key(versions, BAR_KEY, BAR_VERSION)
    recent_bars = top_per_key(bars, ["ticker"], [desc("trade_date")], days + 1)
    last_date = F.max("trade_date").over(full_series_window())
    series = filled_returns(recent_bars.withColumn("last_date", last_date))
    window_return = when(
        datediff("last_date", "trade_date") < days, col("daily_return")
    )
    is_observed = col("trade_date") == col("source_date")
    metrics = series.groupBy("ticker", "last_date").agg(
        max_by("close_px", "trade_date").alias("last_close"),
        when(count(window_return) == days, sample_stddev(window_return)).alias(
            "volatility"
        ),
        sort_array(collect_list(when(is_observed, struct(*bar_cols)))).alias(
            "recent_bars"
        ),
    )
    table.upsert(metrics, sized_like=feed)


def merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each bar in ``after`` with its merge action: inserted, updated or kept."""
    old_id = col("earlier_id")
    action = when(old_id.isNull(), "inserted").when(
        old_id != col("quote_id"), "updated"
    )
    old_versions = before.select(*BAR_KEY, col("quote_id").alias("earlier_id"))
    return after.join(old_versions, list(BAR_KEY), "left").select(
        *BAR_KEY, *MEASURE_COLUMNS, "quote_id", action.otherwise("kept").alias("action")
    )


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the days a refresh added or whose measures it revised, with the old close price.

    ``after`` only needs the rows written by the refresh. If its tickers are few enough to
    broadcast, rows in ``before`` that predate a ticker's first written row are filtered on read.
    """
    start_dates = after.groupBy("ticker").agg(F.min("trade_date").alias("since"))
    if start_dates.count() <= _MAX_BROADCAST_TICKERS:
        before = before.join(broadcast(start_dates), "ticker").filter(
            "trade_date >= since"
        )
    old_measures = before.select(*BAR_KEY, struct(*MEASURE_COLUMNS).alias("old"))
    joined = after.join(old_measures, list(BAR_KEY), "left")
    return joined.filter(~col("old").eqNullSafe(struct(*MEASURE_COLUMNS))).select(
        *BAR_KEY,
        when(col("old").isNull(), "added").otherwise("revised").alias("change"),
        *MEASURE_COLUMNS,
        col("old.close_px").alias("old_close_px"),
    )


def _build_key_filter(quotes: DataFrame, keys: Sequence[str]) -> RowFilter:
    """Build a semi-join filter on the keys in ``quotes``. Spark broadcasts small key sets."""
    return lambda stored: stored.join(
        quotes.select(*keys).distinct(), list(keys), "left_semi"
    )


def _refresh_incrementally(
    table: UpsertTable, feed: DataFrame, fill_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Reapply ``fill_fn`` only to tickers in ``feed``, from each one's earliest quote date."""
    quotes = complete_quotes(feed)
    quotes = quotes.select(*(name for name in table.columns if name in quotes.columns))
    is_observed = col("trade_date") == col("source_date")
    is_anchor = col("is_anchor")

    def deduplicate_and_fill(versions: DataFrame) -> DataFrame:
        filled = fill_fn(latest_per_key(versions, BAR_KEY, BAR_VERSION))
        return filled.withColumns(
            {name: when(is_observed, col(name)) for name in BAR_VERSION}
        )

    if not table.exists():
        table.upsert(deduplicate_and_fill(quotes))
        return
    affected = _affected_days(table, quotes)
    stored_bars = affected.filter(is_anchor | col("quote_id").isNotNull())
    new_quotes = quotes.withColumn("is_anchor", lit(False))
    recomputed = deduplicate_and_fill(
        new_quotes.unionByName(stored_bars.select(new_quotes.columns))
    )
    row = struct(*table.columns)
    joined = recomputed.join(
        affected.select(*BAR_KEY, row.alias("old")), list(BAR_KEY), "left"
    )
    changed = joined.filter(~(is_anchor & is_observed) & ~col("old").eqNullSafe(row))
    table.upsert(changed, sized_like=feed)


def _affected_days(table: UpsertTable, quotes: DataFrame) -> DataFrame:
    """Read stored rows for tickers in ``quotes``, starting at the row flagged ``is_anchor``.

    The anchor is the last stored day before a ticker's earliest incoming quote. It cannot change
    and contains all the state needed to recompute later days.
    """
    prior_dates = quotes.groupBy("ticker").agg(
        date_sub(F.min("trade_date"), 1).alias("eve")
    )
    bounds = table.date_bounds(table.footprint(quotes)).join(prior_dates, "ticker")
    trade_date = col("trade_date")
    anchor = col("anchor")
    anchors = bounds.withColumn("anchor", least("eve", "last_date")).cache()
    try:
        year_start = trunc(greatest(anchor, "first_date"), "year")
        years = explode(sequence(year_start, "last_date", expr("INTERVAL 1 YEAR")))
        cutoffs = anchors.select("ticker", anchor)
        cutoffs = (
            broadcast(cutoffs) if anchors.count() <= _MAX_BROADCAST_TICKERS else cutoffs
        )
        affected = table.read(
            lambda stored: stored.join(cutoffs, "ticker").filter(trade_date >= anchor),
            table.footprint(anchors.withColumn("trade_date", years)),
        )
        return materialize(affected.withColumn("is_anchor", trade_date == anchor))
    finally:
        anchors.unpersist()
