"""Queries that build features and train, apply and evaluate gradient-boosted trees."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from crosscurrent.columns import BAR_KEY
from crosscurrent.jobs.studies import store_models
from crosscurrent.operators import features, joint_models, series_models
from crosscurrent.plans.inputs import read_bars, read_feed, read_panels
from crosscurrent.runtime import materialize, create_scratch_folder

MODELS_FROZEN_ON = date(2023, 1, 1)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training examples with scaled measures, three lags, calendar features and a label."""
    return features.lagged_examples(read_bars(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random 20% of each series' examples to the test set."""
    return features.split_examples(read_bars(spark, data_dir)).select(
        *BAR_KEY, "is_test"
    )


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive lagged-close forecast as a baseline for trained models."""
    return features.naive_metrics(read_bars(spark, data_dir))


def gbt_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one model per series, and return the training metrics."""
    path = f"{create_scratch_folder(spark, 'training')}/models"
    return store_models(read_feed(spark, data_dir), path).drop("bounds", "model")


def gbt_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each series' test set with its own model."""
    trained = series_models.train_per_series(read_bars(spark, data_dir))
    return series_models.score_held_out(trained, "ticker")


def gbt_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each driver's model to its target's test set to measure how well it transfers."""
    panels = read_panels(spark, data_dir)
    examples = materialize(series_models.scaled_examples(panels.bars))
    models = series_models.driver_models(examples, panels.studies)
    return series_models.transfer(models, examples, panels.studies)


def gbt_forecast_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' close for the next three days, in price units."""
    return series_models.forecast_ahead(read_bars(spark, data_dir))


def gbt_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest without look-ahead bias: train on each series' first 80% and predict the rest."""
    return series_models.backtest(read_bars(spark, data_dir))


def gbt_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score one pooled model for all series, using three lags and calendar features."""
    return joint_models.pooled_predictions(read_bars(spark, data_dir))


def gbt_driver_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each target's next return from the lagged returns of all series in its study."""
    return joint_models.target_forecasts(read_panels(spark, data_dir))


def gbt_model_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save models on pre-2023 data, then track their monthly error to measure drift."""
    feed = read_feed(spark, data_dir)
    path = f"{create_scratch_folder(spark, 'training')}/models"
    models = store_models(
        feed.filter(to_date("quote_ts") < lit(MODELS_FROZEN_ON)), path
    )
    return series_models.monthly_errors(
        read_bars(spark, data_dir), models, MODELS_FROZEN_ON
    )
