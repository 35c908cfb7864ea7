"""Compare approximate nearest-neighbor search and quantile sketches with exact results."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from crosscurrent.operators import peer_search
from crosscurrent.operators.peer_search import find_nearest_series
from crosscurrent.plans import series, shared_sql
from crosscurrent.plans.inputs import read_returns
from crosscurrent.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql
from tests.observing import physical_plan
from tests.tables import history


def correlation_gaps(actual: pd.DataFrame, returns: pd.DataFrame) -> np.ndarray:
    """Validate each reported correlation and return its gap to the exact result at that rank."""
    matrix = np.corrcoef(returns.T)
    np.fill_diagonal(matrix, -np.inf)
    ticker_idx, peer_idx = (
        returns.columns.get_indexer(actual[col]) for col in ("ticker", "peer")
    )
    np.testing.assert_allclose(
        actual.correlation, matrix[ticker_idx, peer_idx], atol=1e-12
    )
    assert (
        len(set(zip(ticker_idx, peer_idx)))
        == len(actual)
        == len(matrix) * min(5, len(matrix) - 1)
    )
    return np.sort(matrix)[ticker_idx, -actual.position] - actual.correlation.to_numpy()


def test_lsh_finds_near_optimal_peers_on_sample_data(spark, samples):
    returns = read_returns(spark, str(samples / "sf0.1"))
    actual = find_nearest_series(returns).toArrow().to_pandas()
    long_table = returns.select("trade_date", "ticker", "daily_return").toArrow()
    wide_df = long_table.to_pandas(date_as_object=False).pivot(
        index="trade_date", columns="ticker"
    )
    gaps = np.concatenate(
        [
            correlation_gaps(
                peers, wide_df.daily_return.loc[str(year), peers.ticker.unique()]
            )
            for year, peers in actual.groupby("year")
        ]
    )
    assert np.mean(gaps <= 0.05) >= 0.97 and gaps.max() > 1e-6


def test_peer_search_stays_accurate_with_many_duplicate_series(spark):
    rng = np.random.default_rng(0)
    market = rng.normal(size=(365, 1))
    sectors = rng.normal(size=(365, 60))
    distinct = (
        0.5 * market
        + np.repeat(sectors, 10, axis=1)
        + 0.7 * rng.normal(size=(365, 600))
    )
    return_matrix = np.c_[distinct, np.repeat(market, 300, axis=1)]
    returns = pd.DataFrame(
        return_matrix, pd.date_range("2021", periods=365).date
    ).add_prefix("S")
    incomplete_series = returns.S0.mask(np.arange(365) == 9)
    wide_df = returns.assign(FLAT=0.0, GAPPY=incomplete_series).reset_index(
        names="trade_date"
    )
    long_table = pa.table(
        wide_df.melt("trade_date", var_name="ticker", value_name="daily_return")
    )
    actual = (
        find_nearest_series(spark.createDataFrame(long_table), cell_size=40)
        .toArrow()
        .to_pandas()
    )
    assert np.mean(correlation_gaps(actual, returns) <= 0.05) >= 0.9


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_approx_quantiles_are_within_rank_error_bound(spark, samples, size):
    sql = f"""WITH {shared_sql.BARS}
        SELECT coalesce(market_group, 'unknown') AS market_group, year(trade_date) AS year,
            (close_px - lag(close_px) OVER w) / nullif(lag(close_px) OVER w, 0) AS move
        FROM bars LEFT JOIN series_catalog USING (ticker)
        WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)"""
    returns = run_sql(sql, samples / size).to_pandas().dropna().sort_values("move")
    groups = dict(list(returns.groupby(["market_group", "year"]).move))
    actual = series.approx_return_quantiles(spark, str(samples / size)).collect()
    assert len(actual) == 7 * len(groups)
    for row in actual:
        ordered = groups[row.market_group, row.year]
        quantile = row.percentile / 100
        assert row.n_returns == len(ordered)
        min_rank = max(math.floor((quantile - 0.001) * len(ordered)), 1)
        max_rank = math.ceil((quantile + 0.001) * len(ordered))
        assert (
            ordered.iloc[min_rank - 1] <= row.return_value <= ordered.iloc[max_rank - 1]
        )


def test_peer_search_partition_count_scales_with_entry_count(
    spark, samples, monkeypatch
):
    returns = read_returns(spark, str(samples / "sf0.01"))
    expected = find_nearest_series(returns)
    monkeypatch.setattr(peer_search, "_ENTRIES_PER_TASK", 40)
    actual = find_nearest_series(returns)
    assert (
        int(re.search(r"shard#\w+, (\d+)\), REPARTITION", physical_plan(actual))[1])
        >= 10
    )
    assert_same_rows(actual, expected)
