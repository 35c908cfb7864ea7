"""Test cointegration, drawdowns and the volatility backtest with synthetic data and reference loops."""

from __future__ import annotations

import numpy as np
import pytest

from crosscurrent.plans import volatility
from tests.recursions import garch_path, loglik, neighbours
from tests.simulation import CLOSES, TABLES, returns_from_closes
from tests.tables import history, write_tables


def test_backtest_losses_match_model_fitted_on_prior_years(simulated):
    backtest = simulated("volatility_backtest")
    long_series_keys = {
        (name, year)
        for name in ("LEAD", "PEER", "FOLLOW")
        for year in range(2020, 2024)
    }
    short_series_keys = {("WEEKDAYS", 2020), ("WEEKDAYS", 2021), ("ZEROED", 2020)}
    assert (
        set(zip(backtest.ticker, backtest.year)) == long_series_keys | short_series_keys
    )
    for row in backtest.itertuples():
        returns = 300 * returns_from_closes(CLOSES[row.ticker])[1:].dropna()
        year = np.array([day.year for day in returns.index])
        train, test = (
            returns[year < row.year].to_numpy(),
            returns[year == row.year].to_numpy(),
        )
        params = row.mu, row.omega, row.alpha, row.beta
        variance = garch_path(train, *params)[-1]
        losses = []
        for residual in test - row.mu:
            losses.append(np.log(variance) + residual**2 / variance)
            variance = row.omega + row.alpha * residual**2 + row.beta * variance
        constant_loss = np.mean(
            np.log(train.var()) + (test - train.mean()) ** 2 / train.var()
        )
        actual = row.n_train, row.n_test, row.model_loss, row.constant_loss
        assert actual == pytest.approx(
            (len(train), len(test), np.mean(losses), constant_loss)
        )
        candidates = (
            p for p in neighbours(params, 0.005) if min(p[1:]) >= 0 and p[2] + p[3] < 1
        )
        best_candidate_loglik = max(
            loglik(garch_path, train, point) for point in candidates
        )
        assert best_candidate_loglik < loglik(garch_path, train, params) + 0.1
    assert backtest.model_loss.mean() < backtest.constant_loss.mean()


def test_backtest_has_no_lookahead_bias(spark, simulated, tmp_path):
    def perturb_future_close(row: dict) -> dict:
        return (
            row | {"close_px": row["quote_ts"].day}
            if row["quote_ts"].year >= 2021
            else row
        )

    feed = [
        perturb_future_close(row)
        for row in TABLES["feed_quotes"]
        if row["ticker"] == "LEAD"
    ]
    perturbed_df = volatility.volatility_backtest(
        spark, write_tables(tmp_path, {"feed_quotes": feed})
    )
    fits = (
        perturbed_df.select("ticker", "year", "mu", "omega", "alpha", "beta")
        .toArrow()
        .to_pandas()
    )
    assert sorted(fits.merge(simulated("volatility_backtest")).year) == [2020, 2021]
