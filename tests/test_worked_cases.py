"""Test queries on synthetic market data with hand-computed results or injected patterns."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import numpy as np
import pandas as pd
import pytest

from crosscurrent.plans.index import named_queries
from tests.simulation import prices_from_returns
from tests.tables import (
    history,
    listing,
    quote,
    rate,
    raw_file,
    study,
    text_row,
    write_tables,
)

_LEAD, _NOISE = np.random.default_rng(0).normal(0, 0.01, (2, 300))
_WEEKDAYS = pd.bdate_range("2020-01-06", periods=300).date
_MONDAY_LAGGED_RETURNS = 0.1 * _NOISE + np.roll(_LEAD, 1) * (np.arange(300) % 5 == 0)
_DUPLICATE_QUOTE = quote("VENDORS", "2024-01-01", 10)

TABLES = {
    "feed_quotes": [
        *history("UP", "2024-01-01", [1, 2, 3, 4]),
        *history("DOWN", "2024-01-01", [8, 6, 4, 2]),
        *history("MIXED", "2024-01-01", [1, 3, 2, 4]),
        *history("SPIKY", "2024-01-01", [10, 50, 10, 0, 10]),
        quote("SPIKY", "2024-01-06", 10, high_px=9, low_px=11),
        quote("SPIKY", "2024-01-07", 10, high_px=9, low_px=8),
        *history("WALK", "2020-01-01", prices_from_returns(_LEAD)),
        *history(
            "MIRROR",
            "2020-01-01",
            prices_from_returns(_LEAD * np.where(np.arange(300) < 150, 1, -1)),
        ),
        *history("LATER", "2020-01-01", prices_from_returns(np.roll(_LEAD, 3))),
        *history("NOISE", "2020-01-01", 100 + _NOISE),
        *(
            quote("FRIDAY", day, close)
            for day, close in zip(_WEEKDAYS, prices_from_returns(_LEAD))
        ),
        *(
            quote("MONDAY", day, close)
            for day, close in zip(
                _WEEKDAYS, prices_from_returns(_MONDAY_LAGGED_RETURNS)
            )
        ),
        *history("LOCAL", "2023-12-30", [100, 110, 200, 300]),
        _DUPLICATE_QUOTE,
        _DUPLICATE_QUOTE,
        quote("VENDORS", "2024-01-01", 11, late_by=1),
        quote("VENDORS", "2024-01-02", 12, high_px=1),
        quote("VENDORS", "2024-01-03", 13, volume=None),
        quote("VENDORS", "2024-01-04", 14),
    ],
    "text_quotes": [
        text_row("VENDORS", "1/1/2024", "11.004"),
        text_row("VENDORS", "1/2/2024", "12.5"),
        text_row("VENDORS", "1/3/2024", "1.3K"),
        text_row("VENDORS", "1/5/2024", "-"),
    ],
    "series_catalog": [listing("LOCAL", "local", "AAA"), listing("UNQUOTED", "global")],
    "fx_quotes": [rate("AAA", "2023-12-01", 0.5), rate("AAA", "2024-01-02", 0.25)],
    "studies": [
        study(1, "UP", ["DOWN", "MIXED"]),
        study(2, "MIRROR", ["WALK"]),
        study(3, "LATER", ["WALK"]),
        study(4, "MONDAY", ["FRIDAY"]),
    ],
    "raw_files": [
        raw_file(
            "UP",
            "types.csv",
            'a,b,c,d,e,f\n-1,1,2024-02-29,2024-01-01,"1,204",\n'
            "+2,2e3,,2024-01-01 10:00:00,3,\n,NaN",
        )
    ],
}
QUERIES = """
    price_anomalies unit_root_tests trading_day_influence lead_lag_correlations rolling_correlation
    close_correlation_matrix pair_return_correlations return_histogram feed_quality_report
    reconcile_vendors merge_vendor_history infer_raw_types currency_return_split
    calendar_return_profile
""".split()


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, pd.DataFrame]:
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)
    with ThreadPoolExecutor(4) as pool:
        tables = pool.map(
            lambda name: named_queries()[name](spark, data_dir).toArrow(), QUERIES
        )
    return {name: table.to_pandas() for name, table in zip(QUERIES, tables)}


def rows_for_ticker(df: pd.DataFrame, ticker: str) -> list[tuple]:
    return sorted(
        df[df.ticker == ticker].drop(columns="ticker").itertuples(False, None)
    )


def test_detects_each_anomaly_type_on_expected_date(results):
    actual = [
        (day.day, kind)
        for day, kind, *_ in rows_for_ticker(results["price_anomalies"], "SPIKY")
    ]
    expected_kinds = (
        "spike",
        "non_positive_close",
        "inverted_range",
        "close_outside_range",
    )
    assert actual == list(zip((2, 4, 6, 7), expected_kinds))
    assert not rows_for_ticker(results["price_anomalies"], "WALK")


def test_random_walk_has_unit_root_and_white_noise_is_stationary(results):
    stationary = results["unit_root_tests"].set_index(["ticker", "measure"]).stationary
    assert not stationary["WALK", "close_px"]
    assert stationary["WALK", "daily_return"] and stationary["NOISE", "close_px"]


def test_return_histogram_assigns_expected_bins(results):
    expected = [
        (1, bin_id, (bin_id - 1) / 50, bin_id / 50, 1) for bin_id in (1, 17, 26, 50)
    ]
    np.testing.assert_allclose(
        rows_for_ticker(results["return_histogram"], "UP"), expected
    )


def test_usd_return_compounds_local_and_fx_returns(results):
    expected = [(2023, 2, 0.1, 0, 0.1), (2024, 2, 0.5, -0.5, -0.25)]
    np.testing.assert_allclose(
        rows_for_ticker(results["currency_return_split"], "LOCAL"), expected
    )


def test_calendar_profile_aggregates_returns_across_year_boundary(results):
    profile = {
        row[:2]: row[2:]
        for row in rows_for_ticker(results["calendar_return_profile"], "LOCAL")
    }
    assert len(profile) == 8
    assert (
        profile["year", 2023]
        == profile["month", 12]
        == pytest.approx((2, 0.05, 0.005**0.5))
    )
    assert profile["month", 1][:2] == pytest.approx((2, (9 / 11 + 0.5) / 2))
    assert profile["day_of_week", 1] == pytest.approx((1, 0.1, math.nan), nan_ok=True)
