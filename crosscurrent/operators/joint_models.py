"""Gradient-boosted trees trained on multiple series, either pooled or grouped by study."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    collect_list,
    collect_set,
    concat,
    date_add,
    explode_outer,
    first,
    floor,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from crosscurrent.columns import BAR_KEY
from crosscurrent.functions.arrays import array_udf, with_struct_fields
from crosscurrent.models.trees import Boosting
from crosscurrent.operators.features import HORIZON, LAGS, SEED, split_examples
from crosscurrent.operators.packing import unpack
from crosscurrent.operators.panels import StudyPanels, study_members
from crosscurrent.operators.pooled_boosting import PooledModel, fit_pooled_model
from crosscurrent.operators.series_models import latest_share, train
from crosscurrent.operators.wide_boosting import boost_in_blocks
from crosscurrent.runtime import materialize, repartition_by_input_size

# Returns are mostly noise, so the default learning rate would overfit.
CONSERVATIVE_BOOSTING = Boosting(step_size=0.015, first_weight=0.03)

_FORECAST_COLUMNS = ["study_id", "trade_date", "is_test", "actual_return", "prediction"]


def fit_distributed(
    examples: DataFrame, boosting: Boosting, max_mllib_examples: int = 1_000_000
) -> GBTRegressionModel | PooledModel:
    """Fit a single model on the ``features`` and ``label`` of rows not marked ``is_test``.

    MLlib has less overhead per job but a much higher cost per example, so training sets larger
    than ``max_mllib_examples`` use ``fit_pooled_model`` instead.
    """
    if boosting.first_weight != 1:
        raise ValueError("MLlib always gives its first tree the weight 1.")
    train_df = examples.filter(~col("is_test"))
    if train_df.count() > max_mllib_examples:
        return fit_pooled_model(train_df, boosting, SEED)
    regressor = GBTRegressor(
        maxIter=boosting.trees,
        maxDepth=boosting.depth,
        maxBins=boosting.bins,
        stepSize=boosting.step_size,
        seed=SEED,
    )
    return regressor.fit(train_df)


def pooled_predictions(bars: DataFrame, boosting: Boosting = Boosting()) -> DataFrame:
    """Score the test rows with a single model trained on all series' lag and calendar features."""
    feature_array = concat(*LAGS, array("year", "month", "day_of_week"))
    features = array_to_vector(feature_array).alias("features")
    examples = materialize(
        split_examples(bars).select(*BAR_KEY, "label", "is_test", features)
    )
    if examples.filter(~col("is_test")).isEmpty():
        return examples.drop("features").withColumn(
            "prediction", lit(None).cast("double")
        )
    scored_df = fit_distributed(examples, boosting).transform(
        examples.filter("is_test")
    )
    train_df = examples.filter(~col("is_test"))
    return scored_df.unionByName(train_df, allowMissingColumns=True).drop("features")


def target_forecasts(
    panels: StudyPanels,
    boosting: Boosting = CONSERVATIVE_BOOSTING,
    max_task_members: int = 1000,
) -> DataFrame:
    """Predict each target's return from its study's previous three days, with a chronological split.

    A study with at most ``max_task_members`` members is trained in a single task. Larger studies
    are split into member blocks of that size and trained together. Both paths fit the same model.
    """
    returns = panels.returns()
    is_large = col("n_members") > max_task_members
    forecasts = _forecast_in_tasks(returns.filter(~is_large), boosting).select(
        _FORECAST_COLUMNS
    )
    if study_members(panels.studies).filter(is_large).isEmpty():
        return forecasts
    drivers = array_except(array_compact("driver_tickers"), array("target_ticker"))
    members = posexplode(concat(array("target_ticker"), sort_array(drivers)))
    member_positions = panels.studies.select(
        "study_id", members.alias("place", "ticker")
    )
    block_returns = returns.filter(is_large).join(
        member_positions, ["study_id", "ticker"]
    )
    block_returns = block_returns.withColumn(
        "block", floor(col("place") / max_task_members)
    )
    return forecasts.union(
        _forecast_in_blocks(block_returns, boosting).select(_FORECAST_COLUMNS)
    )


def _forecast_in_tasks(returns: DataFrame, boosting: Boosting) -> DataFrame:
    study_returns = (
        repartition_by_input_size(returns, "study_id")
        .groupBy("study_id", "first_date")
        .agg(_collect_target_first("daily_return").alias("returns"))
    )
    examples = with_struct_fields(study_returns, _study_examples("returns")).filter(
        size("label") > 1
    )
    split_df = examples.withColumn("is_test", latest_share(size("label")))
    return _unpack_predictions(train(split_df, boosting, apply_to="inputs"))


def _forecast_in_blocks(returns: DataFrame, boosting: Boosting) -> DataFrame:
    returns = materialize(returns)
    gaps = transform("daily_return", lambda value, day: when(value.isNull(), day))
    studies = (
        returns.withColumn("gap", explode_outer(array_compact(gaps)))
        .groupBy("study_id", "first_date")
        .agg(
            first(when(col("is_target"), col("daily_return")), True).alias("target"),
            collect_set("gap").alias("gaps"),
        )
    )
    examples = with_struct_fields(studies, _target_examples("target", "gaps")).filter(
        size("label") > 1
    )
    labels = materialize(examples.withColumn("is_test", latest_share(size("label"))))
    blocks = (
        returns.groupBy("study_id", "block")
        .agg(_collect_target_first("daily_return").alias("returns"))
        .join(labels, "study_id")
        .select(
            "study_id",
            "block",
            "is_test",
            _block_inputs("returns", "day").alias("inputs"),
        )
    )
    predictions = labels.join(
        boost_in_blocks(blocks, labels, "study_id", boosting), "study_id"
    )
    return _unpack_predictions(predictions)


def _unpack_predictions(predictions: DataFrame) -> DataFrame:
    return unpack(predictions, ["day", "label", "is_test", "prediction"]).withColumns(
        {"trade_date": date_add("first_date", "day"), "actual_return": col("label")}
    )


def _collect_target_first(value_col: str) -> Column:
    """Collect the members' values into an array: target first, then drivers sorted by ticker."""
    members = collect_list(struct(~col("is_target"), "ticker", value_col))
    return sort_array(members)[value_col]


@array_udf("day array<int>, inputs array<array<double>>, label array<double>")
def _study_examples(returns: list[np.ndarray]) -> dict:
    days = _example_days(returns[0], np.flatnonzero(np.isnan(returns).any(axis=0)))
    return {
        "day": days,
        "inputs": _lag_features(returns, days),
        "label": returns[0][days],
    }


@array_udf("day array<int>, label array<double>")
def _target_examples(target: np.ndarray, gaps: np.ndarray) -> dict:
    days = _example_days(target, gaps)
    return {"day": days, "label": target[days]}


@array_udf("array<array<double>>")
def _block_inputs(returns: list[np.ndarray], days: np.ndarray) -> list[np.ndarray]:
    return _lag_features(returns, days)


def _example_days(target: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Return the indices of days with a target return and no member ``gaps`` in the lag window."""
    days = np.arange(HORIZON, len(target), dtype=np.int32)
    has_missing_lag = np.isin(days[:, None] - np.arange(1, HORIZON + 1), gaps).any(
        axis=1
    )
    return days[~has_missing_lag & ~np.isnan(target[days])]


def _lag_features(returns: list[np.ndarray], days: np.ndarray) -> list[np.ndarray]:
    return [member[days - lag] for member in returns for lag in range(1, HORIZON + 1)]
