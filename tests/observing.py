"""Helpers for inspecting Spark physical plans and counting jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_plans(spark: SparkSession, build_df: Callable[[], DataFrame]) -> str:
    """Return the physical plan of each checkpoint in ``build_df``, then that of its result."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    with patch.object(df_class, "checkpoint", record_checkpoint):
        plans.append(physical_plan(build_df()))
    return "\n".join(plans)


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of Spark jobs started in the ``with`` block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
