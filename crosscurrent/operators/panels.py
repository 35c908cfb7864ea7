"""Align each study's series on the dates common to all of its members.

A study's members are its target and its distinct, non-null drivers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lit,
    size,
    when,
)

from crosscurrent.columns import BAR_KEY, MEASURE_COLUMNS
from crosscurrent.operators.calendars import date_bounds, fill_calendar
from crosscurrent.operators.cleaning import feed_bars
from crosscurrent.operators.packing import slice_by_date, pack
from crosscurrent.operators.series import filled_returns, with_returns
from crosscurrent.operators.skew import SaltedLookup
from crosscurrent.runtime import (
    materialize,
    repartition_by_input_size,
    materialize_as_parquet,
)


def study_members(studies: DataFrame) -> DataFrame:
    """Return one row per study and member, with ``ticker``, ``is_target`` and ``n_members``."""
    tickers = array_union(array("target_ticker"), coalesce("driver_tickers", array()))
    members = (
        studies.withColumn("_members", array_compact(tickers))
        .withColumn("n_members", size("_members"))
        .withColumn("ticker", explode("_members"))
        .drop("_members", "driver_tickers")
    )
    return members.withColumn("is_target", col("ticker") == col("target_ticker"))


def study_drivers(studies: DataFrame) -> DataFrame:
    """Return one row per study and non-target member, with its ticker in ``driver``."""
    drivers = study_members(studies).filter(~col("is_target"))
    return drivers.withColumnRenamed("ticker", "driver").drop("is_target", "n_members")


def filter_to_study_members(
    feed: DataFrame, studies: DataFrame, max_broadcast: int = 500_000
) -> DataFrame:
    """Filter the feed to study members with a broadcast semi join, if there are few enough members.

    A job with few studies then shuffles only their series. Above ``max_broadcast`` members, the
    feed is returned unfiltered and the downstream join drops the unused series.
    """
    tickers = study_members(studies).select("ticker")
    if tickers.count() > max_broadcast:
        return feed
    return feed.join(broadcast(tickers), "ticker", "left_semi")


def member_lookup(studies: DataFrame) -> SaltedLookup:
    """Build the salted lookup that joins each member to its own series and its target's."""
    return SaltedLookup(study_members(studies), ["ticker", "target_ticker"])


def panel_coverage(
    studies: DataFrame, bounds: DataFrame, lookup: SaltedLookup | None = None
) -> DataFrame:
    """Compute each study's shared date range from the ``date_bounds`` of gap-free series."""
    lookup = lookup or member_lookup(studies)
    member_bounds = lookup.join(
        study_members(studies), bounds, "ticker", ["study_id"], "left"
    )
    range_days = datediff("last_date", "first_date").cast("long") + 1
    overlaps = member_bounds.groupBy("study_id").agg(
        count("*").cast("int").alias("n_members"),
        count_if(col("first_date").isNull()).cast("int").alias("n_missing"),
        F.max("first_date").alias("first_date"),
        F.min("last_date").alias("last_date"),
        F.max(when(col("is_target"), range_days)).alias("target_days"),
    )
    has_overlap = (col("n_missing") == 0) & (range_days > 0)
    n_days = when(has_overlap, range_days).otherwise(0)
    return overlaps.select(
        "study_id",
        "n_members",
        "n_missing",
        when(has_overlap, col("first_date")).alias("first_date"),
        when(has_overlap, col("last_date")).alias("last_date"),
        n_days.alias("n_days"),
        coalesce(col("target_days") - n_days, lit(0)).alias("target_days_lost"),
    )


@dataclass(frozen=True)
class StudyPanels:
    """The aligned series of all studies, in packed form.

    Filled series have no gaps, so a panel is the intersection of its members' date ranges. It is
    derived from their first and last dates without a join on date. Values that depend only on the
    series are computed once per ticker and then sliced for each study that uses them.
    """

    studies: DataFrame
    # Any DataFrame with one row per ticker and day, such as a stored table.
    bars: DataFrame
    # Optional precomputed ``first_date`` and ``n_days`` for the studies with a non-empty panel.
    spans: DataFrame | None = None

    @classmethod
    def from_feed(cls, feed: DataFrame, studies: DataFrame) -> StudyPanels:
        """Build panels whose partition count at every stage scales with the size of the feed."""
        return cls(
            studies,
            repartition_by_input_size(
                feed_bars(filter_to_study_members(feed, studies)), "ticker"
            ),
        )

    @classmethod
    def materialized(cls, studies: DataFrame, bars: DataFrame) -> StudyPanels:
        """Build panels with materialized bars and spans, for reuse in a job with many outputs."""
        bars = materialize_as_parquet(bars.select(*BAR_KEY, *MEASURE_COLUMNS), "bars")
        spans = _study_date_ranges(studies, date_bounds(bars), member_lookup(studies))
        return cls(studies, bars, materialize(spans))

    @cached_property
    def lookup(self) -> SaltedLookup:
        return member_lookup(self.studies)

    def align(
        self, series: DataFrame, value_cols: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        """Slice gap-free ``series`` to each panel's dates, returning one packed row per study and member.

        The ``aggregates`` are computed over each member's full series.
        """
        packed_df, spans = self._pack(series, value_cols, **aggregates)
        return self._fetch(
            study_members(spans), packed_df, "ticker", value_cols, *aggregates
        )

    def levels(self, measures: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
        """Return each member's ``measures``, aligned to its panel."""
        return self.align(fill_calendar(self.bars), measures)

    def returns(self, *extra_measures: str) -> DataFrame:
        """Return each member's ``daily_return`` (0 on the panel's first day) and ``extra_measures``."""
        aligned_df = self.align(
            filled_returns(self.bars), ["daily_return", *extra_measures]
        )
        return aligned_df.withColumn("daily_return", _zero_first_return("daily_return"))

    def driver_returns(self) -> DataFrame:
        """Return one packed row per study and ``driver``, with ``driver_return`` and ``target_return``."""
        output_cols = ("driver_return", "target_return")
        pairs = self._pairs(filled_returns(self.bars), "daily_return", output_cols)
        return pairs.withColumns(
            {name: _zero_first_return(name) for name in output_cols}
        )

    def driver_closes(self) -> DataFrame:
        """Return one packed row per study and ``driver``, with ``driver_close`` and ``target_close``."""
        return self._pairs(
            fill_calendar(self.bars), "close_px", ("driver_close", "target_close")
        )

    def _pairs(
        self, series: DataFrame, value_col: str, output_cols: Sequence[str]
    ) -> DataFrame:
        packed_df, spans = self._pack(series, [value_col])
        pairs = study_drivers(spans)
        for ticker_col, output_col in zip(("driver", "target_ticker"), output_cols):
            pairs = self._fetch(
                pairs, packed_df, ticker_col, [value_col]
            ).withColumnRenamed(value_col, output_col)
        return pairs

    def _pack(
        self, series: DataFrame, value_cols: Sequence[str], **aggregates: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Return the packed series and the spans, derived from them if needed to avoid a second scan."""
        if self.spans is not None:
            return pack(series, value_cols, **aggregates), self.spans
        packed_df = materialize(pack(series, value_cols, **aggregates))
        last_date = date_add("first_date", col("n_days") - 1).alias("last_date")
        bounds = packed_df.select("ticker", "first_date", last_date)
        return packed_df, _study_date_ranges(self.studies, bounds, self.lookup)

    def _fetch(
        self,
        members: DataFrame,
        packed_df: DataFrame,
        ticker_col: str,
        value_cols: Sequence[str],
        *extra_cols: str,
    ) -> DataFrame:
        """Join the packed series on ``ticker_col`` and slice ``value_cols`` to each row's date range."""
        selected_cols = [*value_cols, *extra_cols]
        series = packed_df.select("ticker", "first_date", *selected_cols).toDF(
            ticker_col, "_since", *selected_cols
        )
        row_key = [name for name in ("study_id", "driver") if name in members.columns]
        joined_df = self.lookup.join(members, series, ticker_col, row_key)
        return joined_df.withColumns(
            {name: slice_by_date(name, "_since") for name in value_cols}
        ).drop("_since")


def align_on_shared_days(studies: DataFrame, series: DataFrame) -> DataFrame:
    """Align series with gaps, returning one row per study, member and date common to all members.

    Only rows within the members' shared date range are shuffled for the per-date count.
    """
    lookup = member_lookup(studies)
    members = study_members(_study_date_ranges(studies, date_bounds(series), lookup))
    in_range = datediff("trade_date", "first_date").between(0, col("n_days") - 1)
    joined_df = lookup.join(members, series, "ticker", ["study_id"]).filter(in_range)
    n_present = count("*").over(Window.partitionBy("study_id", "trade_date"))
    aligned_df = joined_df.withColumn("n_present", n_present).filter(
        "n_present = n_members"
    )
    return aligned_df.select("study_id", "is_target", *series.columns)


def shared_day_returns(studies: DataFrame, series: DataFrame) -> DataFrame:
    """Return each member's closes on its study's shared dates and the returns between those dates."""
    closes = materialize(series.select(*BAR_KEY, "close_px"))
    returns = with_returns(
        align_on_shared_days(studies, closes), ["study_id", "ticker"]
    )
    return returns.select("study_id", *BAR_KEY, "is_target", "close_px", "daily_return")


def _study_date_ranges(
    studies: DataFrame, bounds: DataFrame, lookup: SaltedLookup
) -> DataFrame:
    coverage = panel_coverage(studies, bounds, lookup).filter(col("n_days") > 0)
    date_ranges = coverage.select("study_id", "first_date", col("n_days").cast("int"))
    return studies.join(date_ranges, "study_id")


def _zero_first_return(returns_col: str) -> Column:
    return concat(array(lit(0.0)), F.slice(returns_col, 2, col("n_days")))
