"""Test gradient-boosted trees for held-out accuracy, parity with MLlib and data leakage."""

from __future__ import annotations

import inspect
import math
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, lit, rand, randn, sin

from crosscurrent.jobs.studies import store_models
from crosscurrent.operators import (
    joint_models,
)
from crosscurrent.operators.panels import StudyPanels
from crosscurrent.plans.forecasts import gbt_model_ageing
from crosscurrent.plans.inputs import read_bars
from crosscurrent.runtime import materialize
from tests.comparing import assert_same_rows
from tests.simulation import CLOSES, PANEL_RETURNS
from tests.tables import create_dataframe, history, study, write_tables

LONG = ["FOLLOW", "LEAD", "PEER", "WEEKDAYS"]
N_EXAMPLES = {
    ticker: len(closes) - 3 for ticker, closes in CLOSES.items() if len(closes) > 3
}


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


@pytest.fixture(scope="module")
def many_examples(spark):
    """Return more rows than MLlib samples for binning, with an odd number of features."""
    features = array(rand(1), randn(2), rand(3), col("id") % 7, lit(0.5))
    x = col("x")
    df = spark.range(30_000, numPartitions=5).withColumn("x", features)
    columns = {
        "features": array_to_vector(x),
        "label": sin(6 * x[0]) + x[1] * x[2] + x[3] / 7 + randn(4) / 10,
        "is_test": col("id") % 5 == 0,
    }
    return materialize(df.withColumns(columns))


def test_models_fit_training_data(simulated):
    fits = simulated("gbt_train").set_index("ticker").sort_index()
    assert fits.n_examples.to_dict() == N_EXAMPLES
    train_labels = simulated("gbt_predict").query("not is_test").groupby("ticker").label
    np.testing.assert_array_equal(
        fits.query("n_train > 0").n_train, train_labels.size()
    )
    np.testing.assert_allclose(
        fits.label_std.dropna(), train_labels.std(ddof=0), atol=1e-12
    )
    assert not (fits.train_rmse > fits.label_std + 1e-12).any()
    assert (fits.train_rmse < fits.label_std / 2)[LONG].all()


def test_held_out_rmse_is_close_to_naive_baseline(simulated):
    predictions = simulated("gbt_predict")
    assert len(predictions.merge(simulated("train_test_split"))) == sum(
        N_EXAMPLES.values()
    )
    assert predictions[~predictions.is_test].prediction.isna().all()
    naive_rmse = (
        simulated("baseline_metrics").query("lag_days == 3").set_index("ticker").rmse
    )
    for ticker, rows in predictions[
        predictions.is_test & predictions.ticker.isin(LONG)
    ].groupby("ticker"):
        assert rmse(rows.label - rows.prediction) < 1.5 * naive_rmse[ticker]


def test_model_ageing_uses_training_scaler_bounds(simulated):
    monthly_metrics = simulated("gbt_model_ageing")
    assert set(monthly_metrics.ticker) == {"LEAD", "PEER", "FOLLOW"}
    assert monthly_metrics.month_start.min() == date(2023, 1, 1)
    for row in monthly_metrics.itertuples():
        closes = CLOSES[row.ticker]
        train_closes = closes[closes.index < date(2023, 1, 1)]
        scaled = (closes - train_closes.min()) / np.ptp(train_closes)
        in_month = [day.replace(day=1) == row.month_start for day in closes.index]
        assert (row.n_days, row.n_out_of_range) == (
            sum(in_month),
            sum(~scaled[in_month].between(0, 1)),
        )
        assert row.naive_rmse == pytest.approx(rmse(scaled.diff(3)[in_month]))
        assert row.n_out_of_range or row.rmse < 0.1


def test_forecasts_ahead_are_in_price_units(simulated):
    forecasts = simulated("gbt_forecast_ahead")
    assert len(forecasts) == 3 * len(N_EXAMPLES)
    assert set(forecasts.query("ticker == 'FLAT'").forecast_close) == {0.1}
    for row in forecasts.itertuples():
        closes = CLOSES[row.ticker]
        assert (row.forecast_date - closes.index[-1]).days == row.step
        assert row.input_close == closes.iloc[row.step - 4]
        tolerance = 0.25 if row.ticker in LONG else 1
        assert abs(row.forecast_close - row.input_close) <= tolerance * np.ptp(closes)


def test_targets_are_forecast_from_lagged_panel_returns(simulated):
    forecasts = simulated("gbt_driver_forecast").sort_values("trade_date")
    assert set(forecasts.study_id) == PANEL_RETURNS.keys() - {7}
    for study_id, rows in forecasts.groupby("study_id"):
        panel = PANEL_RETURNS[study_id]
        expected = pd.concat(
            [panel.iloc[:, 0], *map(panel.shift, (1, 2, 3))], axis=1
        ).dropna()
        assert list(rows.trade_date) == list(expected.index)
        assert list(rows.actual_return) == list(expected.iloc[:, 0])
        assert list(rows.is_test) == [
            i >= int(0.8 * len(rows)) for i in range(len(rows))
        ]
        train = rows[~rows.is_test]
        assert rmse(
            train.actual_return - train.prediction
        ) <= 0.9 * train.actual_return.std(ddof=0)
    held_out = forecasts.query("study_id == 1 and is_test")
    assert held_out.actual_return.corr(held_out.prediction) > 0.2


def test_distributed_training_matches_single_task_training(spark, simulated_dir):
    studies = [
        study(1, "FOLLOW", ["ZEROED", "LEAD", "TWIN", "LEAD"]),
        study(2, "ONE DAY", ["LEAD", "PEER"]),
        study(3, "SHORT", ["PEER", "FLAT"]),
        study(4, "PEER", ["ZEROED"]),
    ]
    bars_df = read_bars(spark, simulated_dir)
    panels = StudyPanels.materialized(
        create_dataframe(spark, "studies", studies), bars_df
    )
    # Limit the trees because each tree level runs a Spark job. The next test covers later trees.
    boosting = replace(joint_models.CONSERVATIVE_BOOSTING, trees=3)
    assert_same_rows(
        *(joint_models.target_forecasts(panels, boosting, size) for size in (2, 9))
    )


def test_model_ageing_detects_drift_after_constant_training_series(spark, tmp_path):
    feed = history(
        "A", "2022-12-01", [10] * 31 + [10 + 5 * day for day in range(1, 32)]
    )
    (metrics,) = gbt_model_ageing(
        spark, write_tables(tmp_path, {"feed_quotes": feed})
    ).collect()
    assert (metrics.n_days, metrics.n_out_of_range) == (31, 31)
    assert (
        metrics.price_rmse == pytest.approx(rmse(5 * np.arange(1, 32)))
        and metrics.rmse > 0
    )
    assert metrics.price_naive_rmse == pytest.approx(rmse([5, 10, *[15] * 29]))
