"""End-to-end tests that run the jobs through the CLI."""

from __future__ import annotations

import shutil
from datetime import date

import numpy as np
import pandas as pd
import pytest

from crosscurrent import cli
from crosscurrent.plans import panels_sql
from crosscurrent.plans.index import named_queries
from crosscurrent.sources.stores import bar_table
from tests.comparing import assert_same_rows, run_sql
from tests.simulation import CLOSES, TABLES, returns_from_closes
from tests.tables import listing, rate, write_tables


@pytest.fixture
def run(spark):
    def run_command(command: str, **options) -> None:
        cli.main([command, *(f"--{name}={value}" for name, value in options.items())])

    return run_command


def sort_rows(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values(list(df.select_dtypes(exclude=float)), ignore_index=True)


def test_list_command_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(named_queries())
    assert all(description.endswith(".") for description in descriptions.values())


def test_usd_studies_reflect_currency_devaluation(run, simulated, tmp_path):
    catalog = [listing("FOLLOW", "local", "AAA"), listing("TWIN", "local", "NO RATES")]
    tables = TABLES | {
        "series_catalog": TABLES["series_catalog"] + catalog,
        "fx_quotes": [rate("AAA", "2019-06-11", 1.0), rate("AAA", "2021-03-01", 0.5)],
    }
    paths = {
        "data": write_tables(tmp_path, tables),
        "processed": tmp_path / "processed",
    }
    run("prepare", **paths, raw=tmp_path / "raw", out=tmp_path / "skipped")
    run("describe", **paths, out=tmp_path / "usd")
    run("predict", **paths, out=tmp_path / "errors")
    key_columns = ["study_id", "ticker"]
    usd_dir = tmp_path / "usd"
    summary = pd.read_parquet(usd_dir / "summary").set_index(key_columns).sort_index()
    target = summary.loc[1, "FOLLOW"]
    local_returns = returns_from_closes(CLOSES["FOLLOW"])
    assert (target.n_dropped_days, target.n_days) == (10, len(local_returns) - 10)

    returns = pd.read_parquet(usd_dir / "daily_returns").query(
        "study_id == 1 and ticker == 'FOLLOW'"
    )
    fx_ratio = (1 + returns.set_index("trade_date").daily_return.sort_index()[1:]) / (
        1 + local_returns[11:]
    )
    assert fx_ratio[(fx_ratio - 1).abs() > 1e-12].to_dict() == {
        date(2021, 3, 1): pytest.approx(0.5)
    }
    assert target.stddev_return > 1.4 * local_returns.std()

    lead = summary.loc[1, "LEAD"]
    significant_tests = pd.read_parquet(usd_dir / "granger_tests").query(
        "study_id == 1 and p_value < 0.05"
    )
    lag_counts = sum(significant_tests.cause == "LEAD"), sum(
        significant_tests.effect == "LEAD"
    )
    assert (lead.n_leading_lags, lead.n_trailing_lags) == lag_counts and lag_counts[
        0
    ] == 25
    # Study 2 is already in USD, so its results match those computed directly from the feed.
    peer = summary.loc[2, "LEAD"]
    forecasts = simulated("dcc_forecast")
    first_step = forecasts.query("study_id == 2 and step == 1").set_index(
        ["ticker_a", "ticker_b"]
    )
    expected = (
        first_step.covariance["LEAD", "LEAD"],
        first_step.correlation["LEAD", "PEER"],
    )
    assert (peer.next_variance, peer.next_correlation) == pytest.approx(expected)
    unconverted = summary.loc[4, "TWIN"]
    assert unconverted.dropna().to_dict() == {
        "is_target": True,
        "n_dropped_days": 200,
        "n_days": 0,
    }
    assert len(summary) == 21

    errors = pd.read_parquet(tmp_path / "errors").set_index(
        ["model_ticker", "test_ticker"]
    )
    usd_closes = CLOSES["FOLLOW"][10:] * np.where(
        local_returns.index[10:] < date(2021, 3, 1), 1, 0.5
    )
    naive_rmse = np.sqrt(np.mean((usd_closes / np.ptp(usd_closes)).diff(3) ** 2))
    assert errors.naive_rmse["LEAD", "FOLLOW"] == pytest.approx(naive_rmse)
    assert "TWIN" not in errors.index.get_level_values("test_ticker")


def test_pipeline_processes_published_files_end_to_end(
    spark, run, simulated_dir, tmp_path
):
    raw_dir = tmp_path / "raw"
    out_dir = tmp_path / "out"
    run("publish", data=simulated_dir, out=raw_dir)
    run("influence", data=simulated_dir, raw=raw_dir, out=out_dir)
    returns = spark.read.parquet(str(out_dir / "aligned_returns")).drop(
        "is_target", "close_px"
    )
    assert_same_rows(returns, run_sql(panels_sql.DAILY_RETURNS, simulated_dir))
    summary = pd.read_parquet(out_dir / "summary").set_index(["study_id", "driver"])
    assert summary.loc[1, "LEAD"].p_value < 1e-10
    run("load", processed=out_dir / "processed", out=tmp_path / "loaded")
    assert len(pd.read_parquet(tmp_path / "loaded")) == sum(map(len, CLOSES.values()))


def test_file_commands_write_to_specified_output_paths(run, odd_dir, tmp_path):
    ticker_dir = tmp_path / "raw" / "X"
    ticker_dir.mkdir(parents=True)
    (ticker_dir / "a.csv").write_text(
        "Date,Open,High,Low,Close,Volume\n2024-01-05,1,2,3,4,5\n2024-01-08"
    )
    run(
        "land",
        data=odd_dir,
        out=tmp_path / "landed",
        start="2021-01-01",
        end="2021-01-02",
    )
    run("audit", raw=ticker_dir.parent, out=tmp_path / "audit")
    run(
        "preprocess",
        data=odd_dir,
        raw=ticker_dir.parent,
        processed=tmp_path / "processed",
    )
    run("export", data=odd_dir, out=tmp_path / "wide")
    landed = pd.concat(map(pd.read_csv, tmp_path.glob("landed/*/*.csv")))
    assert set(landed.quote_ts.str[:10]) == {"2021-01-01"}
    assert list(pd.read_parquet(tmp_path / "audit/quarantine").line) == ["2024-01-08"]
    assert (
        len(pd.read_csv(*tmp_path.glob("processed/ticker=X/source=a.csv/part-*"))) == 1
    )
    assert pd.read_csv(*tmp_path.glob("wide/study_id=7/part-*")).shape == (1, 31)


def test_saved_models_score_all_dates(run, simulated, simulated_dir, tmp_path):
    run("train", data=simulated_dir, models=tmp_path / "models")
    run(
        "score", data=simulated_dir, models=tmp_path / "models", out=tmp_path / "scores"
    )
    scores = pd.read_parquet(tmp_path / "scores")
    held_out = simulated("gbt_predict").dropna()
    assert len(scores) == len(simulated("gbt_predict"))
    assert len(scores.merge(held_out)) == len(held_out)


def test_streaming_and_batch_updates_produce_same_table(spark, run, odd_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    shutil.copy(f"{odd_dir}/feed_quotes.parquet", landing)
    run("update", table="series", quotes=landing, out=tmp_path / "batch")
    run(
        "stream",
        table="series",
        quotes=landing,
        out=tmp_path / "live",
        checkpoint=tmp_path / "at",
    )
    assert_same_rows(
        *(bar_table(spark, str(tmp_path / name)).read() for name in ("batch", "live"))
    )
