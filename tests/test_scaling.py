"""Tests for the query plan properties required to run at scale."""

from __future__ import annotations

import re
import time
import weakref
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from crosscurrent import runtime
from crosscurrent.functions.arrays import array_udf
from crosscurrent.jobs.studies import describe_studies
from crosscurrent.operators.packing import pack
from crosscurrent.operators.panels import filter_to_study_members
from crosscurrent.operators.skew import SaltedLookup, with_group_size, with_rank
from crosscurrent.plans.index import named_queries
from crosscurrent.plans.inputs import read_bars, read_feed
from crosscurrent.sources.tables import read_table
from tests.observing import capture_plans, physical_plan
from tests.tables import create_dataframe, quote, study

BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def largest_task_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def many_tasks(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.parametrize(
    "name",
    [
        "fill_calendar_days",
        "minmax_scale",
        "describe_series",
        "lag_features",
        "gbt_predict",
    ],
)
def test_series_queries_shuffle_twice_and_deduplicate_map_side(spark, odd_dir, name):
    plan = physical_plan(named_queries()[name](spark, odd_dir))
    assert plan.count("Exchange ") == 2
    assert re.search(r"WindowGroupLimit .*Partial", plan.rpartition("Exchange ")[2])
    assert "adj_close" not in plan


@pytest.mark.parametrize(
    ("name", "python_steps"),
    [
        ("convert_local_to_usd", 0),
        ("return_histogram", 0),
        ("granger_significance", 1),
        ("garch_forecast", 1),
        ("egarch_volatility_path", 1),
        ("dcc_forecast", 2),
        ("gbt_chronological", 2),
    ],
)
def test_queries_use_equi_joins_and_fit_models_once(spark, odd_dir, name, python_steps):
    plan = physical_plan(named_queries()[name](spark, odd_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert plan.count("ArrowEvalPython") == python_steps


@pytest.mark.usefixtures("many_tasks")
def test_salted_join_spreads_hot_key_across_partitions(spark):
    ticker = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("ticker")
    requests = spark.range(6000).select("id", ticker)
    series = spark.range(6000).toDF("ticker")
    joined = SaltedLookup(requests).join(requests, series, "ticker", ["id"])
    assert sorted(row.id for row in joined.collect()) == list(range(6000))
    assert largest_task_share(joined) < 0.1


@pytest.mark.parametrize(
    "name", ["daily_returns", "granger_tests", "garch_fit", "gbt_transfer"]
)
def test_panel_query_scans_feed_once(spark, simulated_dir, name):
    plans = capture_plans(spark, lambda: named_queries()[name](spark, simulated_dir))
    assert len(re.findall(r"FileScan parquet \[\S*quote_ts", plans)) == 1


def test_task_count_depends_on_input_size_and_aqe_config(spark, samples, monkeypatch):
    monkeypatch.setattr(runtime, "_BYTES_PER_TASK", 100_000)
    session = spark.newSession()
    small, large = (
        read_feed(session, str(samples / size)) for size in ("sf0.01", "sf0.1")
    )
    n_tasks = runtime.task_count_for_input(small)
    assert runtime.task_count_for_input(large.select("ticker").distinct()) > 5 * n_tasks
    assert (
        runtime.task_count_for_input(
            runtime.materialize(runtime.repartition_by_input_size(small, "ticker"))
        )
        == n_tasks
        > 3
    )
    session.conf.set(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "5000"
    )
    assert ", 5000)" in physical_plan(
        runtime.repartition_by_input_size(small, "ticker")
    )


def test_study_member_filter_applies_only_within_broadcast_limit(spark):
    feed = create_dataframe(
        spark, "feed_quotes", [quote(ticker, "2024-01-05", 1) for ticker in "ABC"]
    )
    studies = create_dataframe(spark, "studies", [study(1, "A", ["B"])])
    assert sorted(
        row.ticker for row in filter_to_study_members(feed, studies).collect()
    ) == ["A", "B"]
    assert filter_to_study_members(feed, studies, max_broadcast=1) is feed


def test_with_group_size_avoids_partition_skew(spark):
    session = spark.newSession()
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    df = session.range(24_000, numPartitions=12).selectExpr(
        "id", "id * (id % 2) AS key"
    )
    counts = with_group_size(df, ["key"], "size").withColumn(
        "task", spark_partition_id()
    )
    actual = counts.toArrow().to_pandas()
    assert actual["size"].value_counts().to_dict() == {1: 12_000, 12_000: 12_000}
    assert actual.task.value_counts(normalize=True).max() < 0.1


def test_with_rank_handles_ties_and_ranks_across_buckets(spark):
    scores = [0, 0, 0, 1, 2, 3, 3, 4, 7, 8, 1000, 1000, 2**40]
    df = spark.createDataFrame([(score,) for score in scores], ["score"])
    expected = [(score, 1 + sum(other > score for other in scores)) for score in scores]
    assert sorted(with_rank(df, "score", "position").collect()) == expected


def test_scratch_folders_are_unique_empty_and_on_shared_storage(spark):
    first, second = (
        Path(urlparse(runtime.create_scratch_folder(spark, "test")).path)
        for _ in range(2)
    )
    assert first != second and not any(first.iterdir())
    assert first.is_relative_to(urlparse(runtime.shared_folder(spark)).path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_describe_studies_cleans_up_shuffle_files(spark, simulated_dir, tmp_path):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file for root in local_dirs for file in Path(root).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    studies = read_table(spark, simulated_dir, "studies")
    tables = describe_studies(read_bars(spark, simulated_dir), studies, str(tmp_path))
    # Spark removes shuffle files asynchronously.
    time.sleep(1)
    assert (
        sum(file.stat().st_size for file in list_shuffle_files() - existing_files)
        < 50_000
    )
    assert not tables["field_trends"].isEmpty()


@pytest.fixture
def many_folders(tmp_path) -> str:
    for i in range(200):
        partition_dir = tmp_path / f"ticker={i}" / "source=a.csv"
        partition_dir.mkdir(parents=True)
        (partition_dir / "part.csv").write_text(
            "Date,Open,High,Low,Close,Volume\n2024-01-05,1,2,3,4,5\n"
        )
    return str(tmp_path)


@pytest.fixture
def default_batches(spark):
    with runtime.session_settings(spark, {BATCH_LIMIT_KEY: "1m"}):
        spark.conf.unset(BATCH_LIMIT_KEY)
        yield


@pytest.mark.usefixtures("default_batches")
def test_pack_limits_arrow_batch_size(spark):
    batch_bytes = array_udf("bigint")(lambda values: values.base.nbytes)
    bars = spark.range(1_000_000, numPartitions=1).selectExpr(
        "id div 4000 AS ticker",
        "date_from_unix_date(int(id % 4000)) AS trade_date",
        "id AS volume",
    )
    sizes = pack(bars, ["volume"]).select(batch_bytes("volume").alias("size"))
    assert 1 << 20 < sizes.agg(F.max("size")).first()[0] < 6 << 20


@pytest.mark.usefixtures("default_batches")
@pytest.mark.parametrize(
    "name",
    [
        "gbt_forecast_ahead",
        "gbt_driver_forecast",
        "dcc_correlations",
    ],
)
def test_model_queries_limit_arrow_batch_size(spark, simulated_dir, name):
    named_queries()[name](spark, simulated_dir)
    assert spark.conf.get(BATCH_LIMIT_KEY, None) == str(5 << 20)


def test_hot_key_salt_count_scales_with_lookup_table(spark):
    ticker = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("ticker")
    requests = spark.range(12_000).select("id", ticker)
    series = runtime.materialize(spark.range(12_000, numPartitions=100).toDF("ticker"))
    joined = SaltedLookup(requests).join(requests, series, "ticker", ["id"])
    assert joined.count() == 12_000
    assert largest_task_share(joined) < 0.03


def test_panel_query_partition_count_scales_with_feed_size(spark, samples, monkeypatch):
    monkeypatch.setattr(runtime, "_BYTES_PER_TASK", 100_000)
    data_dir = str(samples / "sf0.01")
    checks = named_queries()["garch_residual_checks"](spark, data_dir)
    partition_counts = set(
        re.findall(r", (\d+)\), REPARTITION_BY_NUM", physical_plan(checks))
    )
    assert partition_counts == {
        str(runtime.task_count_for_input(read_feed(spark, data_dir)))
    }


def test_gbt_training_and_forecast_share_one_arrow_eval(spark, simulated_dir):
    plan = physical_plan(named_queries()["gbt_forecast_ahead"](spark, simulated_dir))
    assert plan.count("ArrowEvalPython") == 1


def test_study_scoring_adds_no_extra_arrow_eval(spark, simulated_dir):
    plan = physical_plan(named_queries()["gbt_driver_forecast"](spark, simulated_dir))
    assert re.findall(r"ArrowEvalPython \[(\w+)", plan) == [
        "train_apply",
        "study_examples",
    ]


def test_dcc_fit_and_daily_correlations_share_one_arrow_eval(spark, simulated_dir):
    plan = physical_plan(named_queries()["dcc_correlations"](spark, simulated_dir))
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("name", ["dcc_fit", "dcc_correlations", "dcc_forecast"])
def test_dcc_partition_count_scales_with_feed_size(
    spark, simulated_dir, monkeypatch, name
):
    feed = read_feed(spark, simulated_dir)
    monkeypatch.setattr(runtime, "_BYTES_PER_TASK", runtime.input_bytes(feed) // 10)
    df = named_queries()[name](spark, simulated_dir)
    assert (
        df.rdd.getNumPartitions()
        >= runtime.task_count_for_input(feed)
        > runtime.task_count(spark)
    )


def test_array_udf_bounds_memory_for_large_outputs(spark):
    model_refs = []

    @array_udf("number bigint, held bigint, model array<double>")
    def fit(row_id):
        model = np.zeros(4000)
        model_refs.append(weakref.ref(model))
        retained_bytes = sum(ref() is not None for ref in model_refs) * model.nbytes
        return {"number": row_id, "held": retained_bytes, "model": model}

    fits = spark.range(500, numPartitions=1).select("id", fit(col("id")).alias("fit"))
    rows = fits.select("id", "fit.number", "fit.held").collect()
    assert [(row.id, row.number) for row in rows] == [
        (row_id, row_id) for row_id in range(500)
    ]
    assert max(row.held for row in rows) < 3 << 20
