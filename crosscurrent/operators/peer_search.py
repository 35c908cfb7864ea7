"""Approximate nearest-neighbour search for each series' most correlated peers per year.

Each year's series are bucketed several times by angular locality-sensitive hashing (LSH; Andoni
et al., 2015), so the cost is O(n log n). A task correlates one cell (a size-limited bucket shard)
with a matrix product and emits only each series' top peers. Peers may be missed, but every
reported correlation is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    dayofyear,
    desc,
    explode,
    floor,
    greatest,
    lit,
    make_date,
    pmod,
    sqrt,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from crosscurrent.functions.arrays import row_values
from crosscurrent.functions.statistics import has_multiple_values
from crosscurrent.models import moments
from crosscurrent.operators.packing import pack
from crosscurrent.operators.versions import top_per_key
from crosscurrent.runtime import materialize, repartition_by_input_size

_CANDIDATES = "year int, ticker string, peer string, correlation double"

_MAX_DIRECTIONS = 64
_LONGEST_YEAR = 366
_HASH_SEED = 42
_MAX_BROADCAST_BUCKETS = 500_000
_ENTRIES_PER_TASK = 10_000
# Every series is also assigned to a small random group to ensure it has enough candidate peers.
_RANDOM_BUCKET, _RANDOM_GROUP_SIZE = -1, 24


def find_nearest_series(
    returns: DataFrame, n_peers: int = 5, cell_size: int = 2048
) -> DataFrame:
    """Find each series' most correlated peers per complete year, in cells of up to ``cell_size``."""
    entries = materialize(_with_buckets(_pack_complete_years(returns), cell_size))
    entries = entries.withColumn("bucket", explode("buckets")).drop("buckets")
    bucket_sizes = materialize(
        entries.groupBy("year", "bucket").agg(count("*").alias("n_entries"))
    )
    n_buckets, n_entries = bucket_sizes.agg(
        count("*"), zeroifnull(F.sum("n_entries"))
    ).first()
    bucket_sizes = (
        broadcast(bucket_sizes) if n_buckets <= _MAX_BROADCAST_BUCKETS else bucket_sizes
    )
    # Shard oversized buckets at random. Their series are similar, so any shard contains good peers.
    bucket_size = col("n_entries")
    is_random = col("bucket") == _RANDOM_BUCKET
    n_random_groups = greatest(
        floor(bucket_size / (_RANDOM_GROUP_SIZE + n_peers)), lit(1)
    )
    n_shards = when(is_random, n_random_groups).otherwise(ceil(bucket_size / cell_size))
    shard = pmod(xxhash64("ticker", "bucket"), n_shards)
    cells = entries.join(bucket_sizes, ["year", "bucket"]).withColumn("shard", shard)
    candidates = (
        repartition_by_input_size(
            cells, "year", "bucket", "shard", min_tasks=n_entries // _ENTRIES_PER_TASK
        )
        .groupBy("year", "bucket", "shard")
        .applyInArrow(lambda cell: _search_cell(cell, n_peers), _CANDIDATES)
        .groupBy("year", "ticker", "peer")
        .agg(F.max("correlation").alias("correlation"))
    )
    top_peers = top_per_key(
        candidates, ["year", "ticker"], [desc("correlation"), "peer"], n_peers
    )
    return top_peers.select("year", "ticker", "position", "peer", "correlation")


def _pack_complete_years(returns: DataFrame) -> DataFrame:
    """Pack returns by ticker and year, dropping years with missing days or constant returns."""
    valid_returns = returns.filter("daily_return IS NOT NULL").withColumn(
        "year", year("trade_date")
    )
    packed_df = pack(
        valid_returns,
        ["daily_return"],
        ["ticker", "year"],
        moves=has_multiple_values("daily_return"),
    )
    days_in_year = dayofyear(make_date("year", lit(12), lit(31)))
    return packed_df.filter(col("moves") & (col("n_days") == days_in_year))


def _with_buckets(packed_df: DataFrame, cell_size: int) -> DataFrame:
    # The cell counts have one row per calendar year, so they are always small enough to broadcast.
    n_cells = 1 + sqrt(count("*")) / 8 + count("*") / cell_size
    cell_counts = packed_df.groupBy("year").agg(n_cells.alias("n_cells"))
    buckets = arrow_udf(_assign_buckets, "array<bigint>")(
        "daily_return", "n_cells"
    ).alias("buckets")
    return packed_df.join(broadcast(cell_counts), "year").select(
        "year", "ticker", "daily_return", buckets
    )


def _assign_buckets(returns: pa.Array, n_cells: pa.Array) -> pa.Array:
    """Compute each row's bucket IDs from its full year of daily returns."""
    vectors = np.zeros((len(returns), _LONGEST_YEAR))
    n_cells = n_cells.to_numpy()
    for vector, daily_returns in zip(vectors, row_values(returns)):
        vector[: len(daily_returns)] = daily_returns - daily_returns.mean()
    buckets = [[_RANDOM_BUCKET] for _ in vectors]
    for cell_count in np.unique(n_cells):
        rows = np.flatnonzero(n_cells == cell_count)
        for row, bucket_ids in zip(
            rows, _hash_vectors(vectors[rows], cell_count).tolist()
        ):
            buckets[row] += bucket_ids
    return pa.array(buckets, pa.list_(pa.int64()))


def _hash_vectors(vectors: np.ndarray, n_cells: float) -> np.ndarray:
    """Return a bucket ID per vector and hash table, encoding the nearest direction in each random set.

    More cells make a table more likely to separate two peers, so the table count grows with ``n_cells``.
    """
    n_tables = 4 + 2 * math.ceil(math.log2(n_cells))
    n_sets = math.ceil(math.log(n_cells, _MAX_DIRECTIONS))
    set_size = math.ceil(n_cells ** (1 / n_sets))
    rng = np.random.default_rng(_HASH_SEED)
    buckets = []
    for table_idx in range(n_tables):
        nearest = (vectors @ rng.normal(size=(n_sets, _LONGEST_YEAR, set_size))).argmax(
            axis=2
        )
        buckets.append(
            np.ravel_multi_index(nearest, [set_size] * n_sets) * n_tables + table_idx
        )
    return np.column_stack(buckets)


def _search_cell(cell: pa.Table, n_peers: int) -> pa.Table:
    cell = cell.sort_by("ticker")
    returns = np.array(row_values(cell["daily_return"]))
    correlation = moments.correlations(returns, returns)
    np.fill_diagonal(correlation, np.nan)
    ticker_idx, peer_idx = moments.best_per_row(correlation, n_peers)
    return pa.table(
        {
            "year": cell["year"].take(ticker_idx),
            "ticker": cell["ticker"].take(ticker_idx),
            "peer": cell["ticker"].take(peer_idx),
            "correlation": correlation[ticker_idx, peer_idx],
        }
    )
