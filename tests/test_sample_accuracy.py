"""Test model accuracy on the sample tables, complementing the tests on simulated data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from crosscurrent.plans.index import named_queries
from tests.recursions import egarch_path, garch_path, loglik

QUERIES = """
    gbt_driver_forecast predictive_study predictive_study_usd egarch_fit garch_fit gbt_train
    gbt_forecast_ahead gbt_chronological baseline_metrics daily_returns fill_calendar_days
""".split()


@pytest.fixture(scope="module")
def results(spark, samples) -> dict[str, pd.DataFrame]:
    data_dir = str(samples / "sf0.01")
    with ThreadPoolExecutor(4) as pool:
        tables = pool.map(
            lambda name: named_queries()[name](spark, data_dir).toArrow(), QUERIES
        )
    return {name: table.to_pandas() for name, table in zip(QUERIES, tables)}


def candidate_loglik(variance_fn, sample: np.ndarray, parameters: np.ndarray) -> float:
    """Return a candidate's log-likelihood, or -inf if the variance underflows or overflows."""
    try:
        with np.errstate(all="raise"):
            return loglik(variance_fn, sample, parameters)
    except ArithmeticError:
        return -np.inf


@pytest.mark.parametrize(("name", "share"), [("garch_fit", 0.9), ("egarch_fit", 0.8)])
def test_most_volatility_fits_are_local_maxima(results, name, share):
    returns = (
        results["daily_returns"]
        .sort_values("trade_date")
        .groupby(["study_id", "ticker"])
    )
    offsets = 0.003 * np.vstack([np.eye(4), -np.eye(4)])
    gains = []
    for row in results[name].query("fitted").itertuples():
        ticker_returns = returns.get_group((row.study_id, row.ticker)).daily_return
        params = np.array([row.mu, row.omega, row.alpha, row.beta])
        if name == "garch_fit":
            variance_fn, sample = (
                garch_path,
                300 * ticker_returns[1:].dropna().to_numpy(),
            )
            candidates = [
                p for p in params + offsets if min(p[1:]) >= 0 and p[2] + p[3] < 1
            ]
        else:
            variance_fn, sample = (
                egarch_path,
                row.scale * ticker_returns.dropna().to_numpy(),
            )
            candidates = [p for p in params + offsets if abs(p[3]) < 1]
        gains.append(
            max(candidate_loglik(variance_fn, sample, p) for p in candidates)
            - loglik(variance_fn, sample, params)
        )
    assert np.mean(np.array(gains) <= 0.1) >= share


def test_most_models_fit_training_data(results):
    fits = results["gbt_train"].query("n_examples >= 500")
    assert (fits.train_rmse <= fits.label_std / 2).mean() >= 0.9
    train = results["gbt_driver_forecast"].query("not is_test")
    squared_errors = ((train.actual_return - train.prediction) ** 2).groupby(
        train.study_id
    )
    normalized_mse = squared_errors.mean() / train.groupby(
        "study_id"
    ).actual_return.var(ddof=0)
    assert (normalized_mse[squared_errors.size() >= 400] < 0.9).mean() >= 0.9


def test_most_forecasts_are_near_recent_closes_and_beat_mean_baseline(results):
    closes = (
        results["fill_calendar_days"]
        .sort_values("trade_date")
        .groupby("ticker")
        .close_px
    )
    ranges = (closes.max() - closes.min())[closes.size() >= 503]
    forecasts = results["gbt_forecast_ahead"].join(ranges, on="ticker", how="inner")
    assert (
        (forecasts.forecast_close - forecasts.input_close).abs()
        <= forecasts.close_px / 4
    ).mean() >= 0.9
    beats_baseline = []
    for ticker, rows in results["gbt_chronological"].groupby("ticker"):
        train_labels = closes.get_group(ticker).iloc[3 : -len(rows)]
        if (
            len(
                rows := rows[
                    rows.input_close.between(train_labels.min(), train_labels.max())
                ]
            )
            >= 100
        ):
            model_errors = rows.close_px - rows.prediction
            baseline_errors = rows.close_px - train_labels.mean()
            beats_baseline.append(
                model_errors @ model_errors < baseline_errors @ baseline_errors
            )
    assert np.mean(beats_baseline) >= 0.5
