"""Streaming sources: landing directories, the raw file tree, and replays of stored tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import StructType

from crosscurrent.sources.raw_tree import file_identity
from crosscurrent.sources.tables import SCHEMAS

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_quotes(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``feed_quotes`` rows from the Parquet files that arrive in ``landing_dir``."""
    return _stream_reader(spark, SCHEMAS["feed_quotes"], files_per_batch).parquet(
        landing_dir
    )


def read_raw_files(
    spark: SparkSession, raw_root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that arrive in ``<raw_root>/<ticker>/``, using the ``raw_files`` schema.

    Files must be added atomically. Names that start with ``.`` or ``_`` are ignored, so an upload
    can write to such a name and rename the file on completion.
    """
    files = (
        _stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch)
        .format("binaryFile")
        .load(f"{raw_root}/*")
    )
    return files.select(
        *(value.alias(name) for name, value in file_identity(col("path")).items()),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        make_valid_utf8(col("content").cast("string")).alias("file_text"),
    )


def replay_as_stream(
    df: DataFrame, staging_dir: str, arrival_order: list[str], n_batches: int = 3
) -> DataFrame:
    """Replay ``df`` as a stream of about ``n_batches`` micro-batches to backfill a streaming job."""
    spark = df.sparkSession
    n_partitions = n_batches * math.ceil(spark.sparkContext.defaultParallelism / 2)
    df.repartitionByRange(n_partitions, *arrival_order).write.parquet(staging_dir)
    n_files = len(spark.read.schema(df.schema).parquet(staging_dir).inputFiles())
    return _stream_reader(spark, df.schema, math.ceil(n_files / n_batches)).parquet(
        staging_dir
    )


def _stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
):
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
