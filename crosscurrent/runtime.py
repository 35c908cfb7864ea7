"""Helpers for Spark session configuration, checkpointing and parallelism."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from crosscurrent.sources.folders import Folder

_CONCURRENT_ACTIONS = 4
# Compressed size; quotes take far more memory once forward-filled and replicated across studies.
_BYTES_PER_TASK = 10 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 5 << 20
_UNKNOWN_SIZE = 2**63 - 1
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def create_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, leaving the master and cluster size to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName("crosscurrent")
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def local_settings(cores: int, memory: str = "4g") -> dict[str, str]:
    """Return Spark settings tuned for local mode and inputs of a few megabytes."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply ``settings`` to the actions and streams that start inside the block."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action inside the block finishes.

    Otherwise a long job's shuffle files accumulate until JVM garbage collection runs.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with session_settings(spark, {setting: "true"}):
        yield


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    A default batch of 10,000 documents or packed series is at least tens of megabytes, and each
    task holds several copies of it outside the JVM heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="crosscurrent-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return (
        Folder(spark, shared_folder(spark))
        .create_temporary(f"{label}-{uuid.uuid4().hex}")
        .path
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so it can be reused without recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet, which is smaller than a checkpoint and allows column pruning."""
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """Return the default parallelism, or the configured shuffle or AQE partition count if higher."""
    partition_counts = (
        int(spark.conf.get(name, None) or 0) for name in _PARTITION_SETTINGS
    )
    return max(spark.sparkContext.defaultParallelism, *partition_counts)


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Limit partition discovery parallelism inside the block to avoid one task per folder."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    parallelism = spark.conf.get(setting, None) or str(task_count(spark))
    with session_settings(spark, {setting: parallelism}):
        yield


def input_bytes(df: DataFrame) -> int:
    """Estimate the input size of ``df`` in bytes without running a Spark job.

    A checkpoint has no reliable size, so each of its partitions counts as ``_BYTES_PER_TASK``.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    file_bytes = n_partitions = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        if (node_name := leaf.nodeName()) == "LogicalRelation":
            size_bytes = leaf.relation().sizeInBytes()
            file_bytes += size_bytes if size_bytes < _UNKNOWN_SIZE else 0
        elif node_name == "LogicalRDD":
            n_partitions = max(n_partitions, leaf.rdd().getNumPartitions())
    return max(file_bytes, n_partitions * _BYTES_PER_TASK)


def task_count_for_input(df: DataFrame) -> int:
    """Return a task count based on the input size of ``df``, with the session's as the minimum."""
    return max(
        task_count(df.sparkSession), math.ceil(input_bytes(df) / _BYTES_PER_TASK)
    )


def repartition_by_input_size(
    df: DataFrame, *keys: str | Column, min_tasks: int = 1
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the size of the input files.

    AQE sizes partitions by shuffle bytes, so it would coalesce small partitions whose rows expand
    greatly or are expensive to process. Use ``min_tasks`` when the data grows beyond its input size.
    """
    return df.repartition(max(task_count_for_input(df), min_tasks), *keys)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], None]]
) -> None:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
