"""Simulated market data with known dynamics, and pandas references for the derived series.

LEAD and PEER follow GARCH(1,1) with dynamic correlation, and FOLLOW includes a fraction of LEAD's
return at a one-day lag. The other series are edge cases that the models must handle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.tables import history, listing, quote, study

ALPHA, BETA = 0.1, 0.85
DCC_A, DCC_B = 0.05, 0.9
PASS_THROUGH = 0.5

START = "2019-06-01"
_DAYS = 1500


def correlated_returns(seed: int, n_series: int, n_days: int) -> np.ndarray:
    """Simulate one column of returns per series, with a long-run pairwise correlation of 0.5."""
    rng = np.random.default_rng(seed)
    target_corr = (1 + np.eye(n_series)) / 2
    q = target_corr
    variance = np.ones(n_series)
    rows = []
    for _ in range(n_days):
        z = np.linalg.cholesky(q) @ rng.normal(size=n_series) / np.sqrt(q.diagonal())
        rows.append(z * np.sqrt(variance))
        variance = 1 - ALPHA - BETA + ALPHA * rows[-1] ** 2 + BETA * variance
        q = (1 - DCC_A - DCC_B) * target_corr + DCC_A * np.outer(z, z) + DCC_B * q
    return np.array(rows) / 100


def prices_from_returns(returns: np.ndarray) -> list[float]:
    return (100 * np.cumprod(1 + returns)).tolist()


def _build_feed() -> list[dict]:
    lead, peer = correlated_returns(1, 2, _DAYS).T
    follow = PASS_THROUGH * np.roll(lead, 1) + correlated_returns(2, 1, _DAYS)[:, 0]
    zeroed = prices_from_returns(correlated_returns(3, 1, 260)[:, 0])
    zeroed[100] = 0.0
    weekdays = history(
        "WEEKDAYS", START, prices_from_returns(correlated_returns(4, 1, 700)[:, 0])
    )
    rows = [
        *history("LEAD", START, prices_from_returns(lead)),
        *history("PEER", START, prices_from_returns(peer)),
        *history("FOLLOW", START, prices_from_returns(follow)),
        *history("TWIN", START, prices_from_returns(lead[:200])),
        *history("ZEROED", START, zeroed),
        *(row for row in weekdays if row["quote_ts"].weekday() < 5),
        *history("FLAT", START, [0.1] * 3, step=40),
        *history("SHORT", "2019-12-30", prices_from_returns(peer[:12])),
        *history("FOUR DAYS", START, [3.0, 4.0, 2.0, 5.0]),
        quote("ONE DAY", "2019-07-01", 1.0),
    ]
    return rows + rows[::50]


_FEED = _build_feed()
_STUDIES = [
    study(1, "FOLLOW", ["LEAD", "PEER", "LEAD", None]),
    study(2, "PEER", ["LEAD"]),
    study(3, "WEEKDAYS", ["ZEROED", "LEAD"]),
    study(4, "TWIN", ["LEAD"]),
    study(5, "FLAT", ["LEAD"]),
    study(6, "SHORT", ["LEAD"]),
    study(7, "ONE DAY", ["LEAD"]),
    study(8, "ZEROED", None),
    study(9, "FOLLOW", ["MISTYPED"]),
    study(10, "LEAD", ["PEER"]),
]

TABLES = {
    "feed_quotes": _FEED,
    "studies": _STUDIES,
    "series_catalog": [
        listing(ticker, "global") for ticker in ("LEAD", "PEER", "FLAT", "SHORT")
    ],
}


def _build_closes() -> dict[str, pd.Series]:
    quotes = (
        pd.DataFrame(_FEED).drop_duplicates().set_index("quote_ts").groupby("ticker")
    )
    filled = {ticker: bars.asfreq("D").ffill() for ticker, bars in quotes.close_px}
    return {
        ticker: closes.set_axis(closes.index.date) for ticker, closes in filled.items()
    }


def returns_from_closes(closes: pd.Series | pd.DataFrame) -> pd.Series | pd.DataFrame:
    previous = closes.shift().replace(0, np.nan)
    returns = (closes - previous) / previous
    returns.iloc[0] = 0
    return returns


def _build_panel_returns() -> dict[int, pd.DataFrame]:
    panels = {}
    for row in _STUDIES:
        tickers = dict.fromkeys(
            [row["target_ticker"], *filter(None, row["driver_tickers"] or [])]
        )
        if tickers.keys() <= CLOSES.keys():
            closes = pd.DataFrame(
                {ticker: CLOSES[ticker] for ticker in tickers}
            ).dropna()
            panels[row["study_id"]] = returns_from_closes(closes)
    return panels


# Forward-filled closes by ticker, and each study's returns with its target in the first column.
CLOSES = _build_closes()
PANEL_RETURNS = _build_panel_returns()
