"""End-to-end jobs for descriptive, predictive and influence analysis."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from crosscurrent.columns import BAR_KEY, MEASURE_COLUMNS
from crosscurrent.jobs.intake import processed_rows
from crosscurrent.models.trees import Boosting
from crosscurrent.operators import (
    causality,
    correlation,
    dynamic_correlation,
    findings,
    rolling,
    series_models,
    summaries,
    volatility,
)
from crosscurrent.operators.calendars import fill_calendar
from crosscurrent.operators.cleaning import feed_bars
from crosscurrent.operators.currency import has_prices
from crosscurrent.operators.panel_views import member_days, trends
from crosscurrent.operators.panels import StudyPanels, shared_day_returns
from crosscurrent.operators.versions import latest_per_key
from crosscurrent.runtime import (
    freeing_shuffles,
    materialize,
    run_concurrently,
    materialize_as_parquet,
)
from crosscurrent.sources.csv_trees import read_processed_tree, write_processed_tree


def describe_studies(
    bars: DataFrame, studies: DataFrame, root: str, mode: str = "errorifexists"
) -> dict[str, DataFrame]:
    """Write each descriptive table to a directory under ``root`` and return the tables by name.

    Bars, returns and fitted models are materialized once and reused across tables.
    The result also includes the panels' ``spans``.
    """
    with freeing_shuffles(bars.sparkSession):
        return _describe_panels(StudyPanels.materialized(studies, bars), root, mode)


def _describe_panels(panels: StudyPanels, root: str, mode: str) -> dict[str, DataFrame]:
    spark = panels.bars.sparkSession
    returns = materialize(panels.returns())
    outputs = {}

    def write_table(name: str, df: DataFrame) -> None:
        df.write.parquet(f"{root}/{name}", mode=mode, compression="zstd")
        outputs[name] = spark.read.schema(df.schema).parquet(f"{root}/{name}")

    def write_garch_and_dcc() -> None:
        marginals = materialize(
            volatility.fit_garch(returns).drop("scaled_return", "variance")
        )
        write_table("garch_fit", volatility.garch_estimates(marginals))
        models = materialize(dynamic_correlation.fit_studies(marginals))
        write_table("dcc_fit", dynamic_correlation.estimates(models))
        write_table("dcc_forecast", dynamic_correlation.forecast(models))

    tables = {
        "egarch_fit": volatility.egarch_estimates(volatility.fit_egarch(returns)),
        "granger_tests": causality.two_way_tests(panels.driver_returns()),
        "rolling_level_volatility": rolling.level_volatility(panels.levels()),
        "field_trends": trends(panels),
        "close_correlation_matrix": correlation.close_matrix(
            panels.levels(["close_px"])
        ),
        "describe_series": summaries.describe_levels(fill_calendar(panels.bars)),
        "daily_returns": member_days(returns, ["daily_return"]),
        "describe_returns": summaries.describe_panel_returns(returns),
    }
    write_tasks = [partial(write_table, *item) for item in tables.items()]
    run_concurrently(spark, [write_garch_and_dcc, *write_tasks])
    return outputs | {"spans": panels.spans}


def describe_processed(
    processed_root: str, studies: DataFrame, root: str, mode: str = "errorifexists"
) -> DataFrame:
    """Run ``describe_studies`` on a processed tree and return one row of findings per member.

    Days missing an OHLC price, such as those before a currency's first FX rates, are dropped from
    the series and counted in ``n_dropped_days``. Studies with an empty panel are still included.
    """
    df = materialize_as_parquet(
        read_processed_tree(studies.sparkSession, processed_root), "processed"
    )
    tables = describe_studies(_deduplicate_priced_days(df), studies, root, mode)
    dropped = (
        df.filter(~has_prices())
        .groupBy("ticker")
        .agg(count("*").alias("n_dropped_days"))
    )
    return findings.member_findings(studies, dropped, tables)


def evaluate_forecasts(
    bars: DataFrame, studies: DataFrame, boosting: Boosting = Boosting()
) -> DataFrame:
    """Train one model per series and evaluate it on its own and its targets' held-out days."""
    trained = series_models.train_once(bars, boosting)
    self_pairs = trained.withColumns(
        dict.fromkeys(("target_ticker", "driver"), col("ticker"))
    )
    predictions = series_models.transfer(trained, trained, studies).unionByName(
        series_models.score_held_out(self_pairs, "target_ticker", "driver")
    )
    baseline = self_pairs.groupBy("target_ticker").agg(
        F.max(series_models.naive_rmse()).alias("naive_rmse")
    )
    metrics = series_models.held_out_metrics(predictions, "driver", "target_ticker")
    return metrics.join(baseline, "target_ticker", "left").select(
        col("driver").alias("model_ticker"),
        col("target_ticker").alias("test_ticker"),
        *("n_examples", "n_test", "naive_rmse", "rmse", "mae", "r2"),
    )


def evaluate_processed(
    processed_root: str, studies: DataFrame, boosting: Boosting = Boosting()
) -> DataFrame:
    """Run ``evaluate_forecasts`` on the days in a processed tree that have all OHLC prices."""
    df = read_processed_tree(studies.sparkSession, processed_root)
    return evaluate_forecasts(_deduplicate_priced_days(df), studies, boosting)


def store_models(
    feed: DataFrame,
    path: str,
    mode: str = "errorifexists",
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train one model per series, save each with its scaling bounds and return the saved table."""
    trained = series_models.train_per_series(feed_bars(feed), boosting)
    models = trained.select(*series_models.MODEL_COLUMNS)
    models.write.parquet(path, mode=mode)
    return feed.sparkSession.read.schema(models.schema).parquet(path)


def measure_influence(
    files: DataFrame,
    catalog: DataFrame,
    fx_quotes: DataFrame,
    studies: DataFrame,
    root: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Process raw files and measure each driver's correlation and lead-lag with its target in USD.

    Writes ``processed`` and ``aligned_returns`` under ``root``. Date gaps between files are not
    filled, so a panel's rows may not be consecutive days.
    """
    processed = materialize(processed_rows(files, catalog, fx_quotes))
    write_processed_tree(processed, f"{root}/processed", mode)
    series = latest_per_key(
        processed.dropna(subset=MEASURE_COLUMNS), BAR_KEY, ["landed_at", "file_id"]
    )
    returns = shared_day_returns(studies, series)
    returns.write.parquet(f"{root}/aligned_returns", mode=mode)
    stored = files.sparkSession.read.schema(returns.schema).parquet(
        f"{root}/aligned_returns"
    )
    return causality.influence(stored)


def _deduplicate_priced_days(processed: DataFrame) -> DataFrame:
    """Deduplicate fully priced rows by ticker and date, keeping the source that sorts last."""
    priced = processed.filter(has_prices() & col("trade_date").isNotNull())
    return latest_per_key(priced, BAR_KEY, ["source", *MEASURE_COLUMNS])
