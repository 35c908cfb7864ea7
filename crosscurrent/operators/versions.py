"""Top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, with a one-based ``position``.

    Spark plans this as a partial window group limit: each task emits at most ``limit`` rows per
    key, so hot keys are reduced before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the latest row by ``version_cols``, compared in order."""
    return top_per_key(df, keys, [desc(name) for name in version_cols], 1).drop(
        "position"
    )
