"""Clean and deduplicate both vendors' rows into one complete, typed bar per series and day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, max_by, struct, when

from crosscurrent.columns import BAR_KEY, BAR_VERSION, MEASURE_COLUMNS, PRICE_COLUMNS
from crosscurrent.functions.parsing import all_of, is_finite, parse_date, parse_number
from crosscurrent.operators.versions import latest_per_key

# Maps each bar column to the text vendor's source column. The vendor's "price" is the close.
TEXT_VENDOR_COLUMNS = {
    "trade_date": "date_text",
    "open_px": "open_text",
    "high_px": "high_text",
    "low_px": "low_text",
    "close_px": "price_text",
    "volume": "vol_text",
}


def is_complete() -> Column:
    """Check that all five measures are finite; a null measure yields null rather than false."""
    return all_of(is_finite(col(name).cast("double")) for name in MEASURE_COLUMNS)


def dated_quotes(feed: DataFrame) -> DataFrame:
    """Project the numeric feed onto the bar schema, keeping the version columns."""
    return feed.select(
        "ticker",
        col("quote_ts").cast("date").alias("trade_date"),
        *PRICE_COLUMNS,
        col("volume").cast("double"),
        *BAR_VERSION,
    )


def complete_quotes(feed: DataFrame) -> DataFrame:
    """Return the ``dated_quotes`` rows in which all five measures are finite."""
    return dated_quotes(feed.filter(is_complete()))


def feed_bars(feed: DataFrame) -> DataFrame:
    """Return the latest complete quote per ticker and day, ignoring newer incomplete quotes."""
    return latest_per_key(complete_quotes(feed), BAR_KEY, BAR_VERSION)


def feed_bars_with_version_counts(feed: DataFrame) -> DataFrame:
    """Return ``feed_bars`` plus ``n_versions``, the count of distinct complete quotes per bar."""
    latest_bar = max_by(struct(*MEASURE_COLUMNS, "quote_id"), struct(*BAR_VERSION))
    grouped = complete_quotes(feed).distinct().groupBy(*BAR_KEY)
    aggregated = grouped.agg(latest_bar.alias("bar"), count("*").alias("n_versions"))
    return aggregated.select(*BAR_KEY, "bar.*", "n_versions")


def parse_bar_columns(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Add the bar columns, parsing each independently from its text column in ``column_map``."""
    parsers = dict.fromkeys(MEASURE_COLUMNS, parse_number) | {"trade_date": parse_date}
    return df.withColumns(
        {name: parsers[name](col(source)) for name, source in column_map.items()}
    )


def parse_valid_rows(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Replace the mapped text columns with bar columns, dropping rows where any is invalid."""
    # A filter would be pushed below the projection and parse every value a second time.
    is_valid = all_of(col(name).isNotNull() for name in column_map)
    passthrough_cols = [name for name in df.columns if name not in column_map.values()]
    bar = inline(when(is_valid, array(struct(*column_map))))
    return parse_bar_columns(df, column_map).select(*passthrough_cols, bar)


def text_bars(text_quotes: DataFrame) -> DataFrame:
    """Return the text vendor's latest fully valid row per ticker and day."""
    valid_rows = parse_valid_rows(text_quotes, TEXT_VENDOR_COLUMNS)
    latest = latest_per_key(valid_rows, BAR_KEY, ["loaded_at", "row_id"])
    return latest.select(*BAR_KEY, *MEASURE_COLUMNS, "row_id")


def merge_vendors(feed: DataFrame, text_quotes: DataFrame) -> DataFrame:
    """Merge into one bar per ticker and day, preferring the feed; ``source`` records the vendor."""
    parsed_quotes = parse_valid_rows(text_quotes, TEXT_VENDOR_COLUMNS).select(
        *BAR_KEY,
        *MEASURE_COLUMNS,
        col("loaded_at").alias("fetched_at"),
        col("row_id").alias("quote_id"),
        lit(False).alias("from_feed"),
    )
    all_quotes = (
        complete_quotes(feed)
        .withColumn("from_feed", lit(True))
        .unionByName(parsed_quotes)
    )
    return latest_per_key(all_quotes, BAR_KEY, ["from_feed", *BAR_VERSION]).select(
        *BAR_KEY,
        *MEASURE_COLUMNS,
        when(col("from_feed"), "feed").otherwise("text").alias("source"),
    )
