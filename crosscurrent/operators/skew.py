"""Skew-resistant joins, counts and rankings for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc_nulls_first,
    explode,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from crosscurrent.runtime import materialize, task_count_for_input

# Split requests into this many buckets per task so that hash partitioning balances the load.
_SHARES_PER_TASK = 8
_MAX_SHARES = 100_000


class SaltedLookup:
    """A salted join that replicates each lookup row in proportion to its key's request count.

    A major index is requested by half of all studies. Request rows are narrow and result rows are
    wide, so the skew is in the join output, where adaptive query execution (AQE) cannot detect it.
    """

    def __init__(self, requests: DataFrame, key_columns: Sequence[str] = ("ticker",)):
        """``requests`` has one row per expected request, with join keys in ``key_columns``."""
        self._asked = requests.select(explode(array(*key_columns)).alias("_key"))

    def _popular(self, n_tasks: int) -> DataFrame:
        """Return the hot keys and their replication factors for a join across ``n_tasks``."""
        n_buckets = min(n_tasks * _SHARES_PER_TASK, _MAX_SHARES)
        by_key = self._asked.groupBy("_key")
        n_salts = ceil(col("count") * n_buckets / self._asked.agg(count("*")).scalar())
        salt_counts = by_key.count().select(
            "_key", n_salts.cast("int").alias("_copies")
        )
        # Safe to broadcast at any data size: fewer than `n_buckets` keys can exceed one bucket.
        return broadcast(salt_counts.filter("_copies > 1"))

    def join(
        self,
        requests: DataFrame,
        lookup: DataFrame,
        key: str,
        salt_cols: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``requests`` to ``lookup`` on ``key``, salting by the hash of ``salt_cols``."""
        n_tasks = max(task_count_for_input(requests), task_count_for_input(lookup))
        hot_keys = self._popular(n_tasks).toDF(key, "_copies")
        n_salts = coalesce("_copies", lit(1))
        request_salt = pmod(F.hash(*salt_cols), n_salts)
        lookup_salts = explode(sequence(lit(0), n_salts - 1))
        left, right = (
            df.join(hot_keys, key, "left")
            .withColumn("_copy", salt)
            .repartition(n_tasks, key, "_copy")
            for df, salt in ((requests, request_salt), (lookup, lookup_salts))
        )
        return left.join(right.hint("merge"), [key, "_copy"], how).drop(
            "_copy", "_copies"
        )


def with_group_size(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add the row count of each ``keys`` group, treating null keys as equal.

    A window would shuffle a hot key to a single task, so the counts are pre-aggregated and joined
    back. Using a struct as the join key forces a separate shuffle of the counts, which AQE needs
    in order to split the skewed partition.
    """
    join_key = struct(*keys).alias("_group")
    group_sizes = (
        df.groupBy(*keys).count().select(join_key, col("count").alias(output_col))
    )
    return df.select("*", join_key).join(group_sizes, "_group").drop("_group")


def with_rank(df: DataFrame, score_col: str, output_col: str) -> DataFrame:
    """Add the descending rank by ``score_col``, which must be a count; ties leave gaps.

    To avoid a single-partition sort, only distinct scores are sorted, in bands of equal bit length.
    Each band includes the total count of all higher bands as one row with a null score.
    """
    score_band = length(F.bin(score_col))
    score_counts = df.groupBy(score_col).count()
    exploded = score_counts.withColumn("band", explode(sequence(lit(1), score_band)))
    in_band_score = when(col("band") == score_band, col(score_col)).alias(score_col)
    band_counts = exploded.groupBy("band", in_band_score).agg(
        F.sum("count").alias("count")
    )
    cumsum = F.sum("count").over(
        Window.partitionBy("band").orderBy(desc_nulls_first(score_col))
    )
    ranks = band_counts.select(score_col, (cumsum - col("count") + 1).alias(output_col))
    return df.join(ranks, score_col).select(*df.columns, output_col)


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based global row number ordered by ``order_by``, which must be a unique key.

    Rows are range-partitioned, so only the per-partition counts are shuffled to a single task.
    """
    partitioned = df.repartitionByRange(task_count_for_input(df), *order_by)
    with_partition_id = materialize(
        partitioned.withColumn("_range", spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        with_partition_id.groupBy("_range")
        .count()
        .select("_range", offset.alias("_offset"))
    )
    row_num = col("_offset") + row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    with_offsets = with_partition_id.join(broadcast(offsets), "_range")
    return with_offsets.select(*df.columns, (row_num - 1).alias(output_col))
