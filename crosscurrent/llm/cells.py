"""Shuffle rows of integers as compressed columnar blocks, for tables with a row per token.

Spark spends about 15 bytes and a microsecond on each shuffled row. Instead, each task emits one
block of sorted, compressed columns per cell (a numbered logical partition), and Spark shuffles a
cell's blocks to one task. Columns are the rows of a two-dimensional ``int64`` array, keys first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, pmod

from crosscurrent.llm.batches import write_blocks
from crosscurrent.llm.words import mix_hash64
from crosscurrent.runtime import create_scratch_folder, session_settings

BLOCKS = "cell int, block binary"

_MAX_FAN_OUT = 1 << 12
_ROWS_PER_STEP = 1 << 20
# Chunk size that keeps rows in the CPU cache through all hashing steps.
_ROWS_IN_CACHE = 1 << 13
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def compress_block(columns: np.ndarray) -> bytes:
    """Compress the columns with bytes grouped by significance, since most high bytes are 0."""
    raw_bytes = (
        np.ascontiguousarray(columns, "<i8").view(np.uint8).reshape(*columns.shape, 8)
    )
    byte_planes = np.ascontiguousarray(raw_bytes.transpose(0, 2, 1))
    return bytes([len(columns)]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack(block: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(block[1:]), np.uint8).reshape(
        block[0], 8, -1
    )
    return np.stack(list(byte_planes.transpose(1, 0, 2)), axis=2).view("<i8")[..., 0]


def initial_partition_span(n_partitions: int) -> int:
    """Return how many consecutive partitions initially share a block, to keep blocks large."""
    span = 1
    while span * _MAX_FAN_OUT < n_partitions:
        span *= _MAX_FAN_OUT
    return span


def partition_into_blocks(
    columns: np.ndarray, cells: np.ndarray, span: int
) -> pa.RecordBatch:
    """Build one block per non-empty range of ``span`` partitions, preserving row order."""
    if span > 1:
        columns, cells = np.vstack([columns, cells]), cells - cells % span
    order = np.argsort(
        cells.astype(np.min_scalar_type(cells.max(initial=0))), kind="stable"
    )
    starts = _run_starts(cells[order])
    blocks = [
        compress_block(columns.take(rows, axis=1))
        for rows in np.split(order, starts)[1:]
    ]
    partition_ids = cells[order[starts]].astype(np.int32)
    return pa.record_batch(
        {"cell": partition_ids, "block": pa.array(blocks, pa.binary())}
    )


def split_blocks_by_partition(blocks: DataFrame, n_partitions: int) -> DataFrame:
    """Split blocks built with ``initial_partition_span`` until each covers a single partition.

    Every additional factor of 4,096 in the number of partitions costs one shuffle.
    """

    def split_blocks(
        span: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (
            partition_into_blocks(columns[:-1], columns[-1], span)
            for columns in iter_row_chunks(iter_blocks(batches))
        )

    span, first_id = initial_partition_span(n_partitions), col("cell")
    while span > 1:
        target_id = first_id + pmod(
            F.hash("block"), least(lit(span), n_partitions - first_id)
        )
        span //= _MAX_FAN_OUT
        blocks = blocks.repartitionById(n_partitions, target_id).mapInArrow(
            partial(split_blocks, span), BLOCKS
        )
    return blocks


def repartition_blocks(blocks: DataFrame, n_partitions: int) -> DataFrame:
    """Split and shuffle blocks so that each ``cell`` has its own Spark partition."""
    return split_blocks_by_partition(blocks, n_partitions).repartitionById(
        n_partitions, col("cell")
    )


def iter_row_chunks(blocks: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Decompress blocks and yield chunks of about a million rows."""
    pending, n_rows = [], 0
    for columns in map(unpack, blocks):
        pending.append(columns)
        n_rows += columns.shape[1]
        if n_rows >= _ROWS_PER_STEP:
            yield np.concatenate(pending, axis=1)
            pending, n_rows = [], 0
    if n_rows:
        yield np.concatenate(pending, axis=1)


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    return (block.as_py() for batch in batches for block in batch["block"])


def sum_by_key(columns: np.ndarray, n_keys: int) -> np.ndarray:
    """Group by the first ``n_keys`` columns and sum the rest, in ascending key order."""
    composite_keys = np.zeros(columns.shape[1], np.int64)
    key_range = 1
    for column in columns[:n_keys]:
        ranks, n_distinct = _dense_ranks(column)
        if key_range * n_distinct >= 1 << 63:
            composite_keys, key_range = _dense_ranks(composite_keys)
        composite_keys *= n_distinct
        composite_keys += ranks
        key_range *= n_distinct
    order, composite_keys = _sort_with_order(composite_keys, key_range)
    starts = _run_starts(composite_keys)
    sums = np.add.reduceat(columns[n_keys:].take(order, axis=1), starts, axis=1)
    return np.vstack([columns[:n_keys].take(order[starts], axis=1), sums])


def sum_blocks_by_key(blocks: Iterable[bytes], n_keys: int) -> np.ndarray | None:
    """Apply ``sum_by_key`` across blocks in O(distinct keys) memory; return None if empty."""
    totals = None
    for chunk in iter_row_chunks(blocks):
        totals = sum_by_key(
            chunk if totals is None else np.hstack([totals, chunk]), n_keys
        )
    return totals


def row_hashes(columns: np.ndarray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each row."""
    hashes = np.full(columns.shape[1], 0x243F6A8885A308D3, np.uint64)
    for start in range(0, len(hashes), _ROWS_IN_CACHE):
        rows = slice(start, start + _ROWS_IN_CACHE)
        for column in columns:
            hashes[rows] = mix_hash64(
                mix_hash64(hashes[rows] + column[rows].astype(np.uint64))
            )
    return hashes


def lookup_hashes(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query hash in the distinct hashes ``keys``, or -1 if absent.

    The leading bits index a hash table with one key per slot. Only the few keys displaced by
    collisions are searched with the slower fallback lookup.
    """
    if not len(keys):
        return np.full(len(queries), -1)
    bits = len(keys).bit_length() + 2
    key_idx = np.arange(len(keys), dtype=np.int32)
    key_slots, query_slots = (
        (hashes >> np.uint64(64 - bits)).view(np.int64) for hashes in (keys, queries)
    )
    table = np.zeros(1 << bits, np.int32)
    table[key_slots] = key_idx
    indices = table.take(query_slots)
    displaced = np.flatnonzero(table.take(key_slots) != key_idx)
    misses = np.flatnonzero(keys.take(indices) != queries)
    fallback_idx = pd.Index(keys[displaced]).get_indexer(queries[misses])
    indices[misses] = np.append(displaced, -1)[fallback_idx]
    return indices


def checkpoint_blocks(blocks: DataFrame, path: str | None = None) -> DataFrame:
    """Write blocks to Parquet, clean up upstream shuffle files and read the blocks back.

    ``path`` defaults to a location in the shared scratch folder.
    """
    spark = blocks.sparkSession
    path = path or f"{create_scratch_folder(spark, 'cells')}/blocks"
    with session_settings(spark, _FREE_SHUFFLES):
        write_blocks(blocks, path)
    return spark.read.schema(blocks.schema).parquet(path)


def _dense_ranks(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each value's dense rank and the number of distinct values.

    Small values, such as the codes of frequent words, use a lookup table instead of hashing.
    """
    limit = len(values)
    outlier_idx = np.flatnonzero((values < 0) | (values >= limit))
    if 2 * len(outlier_idx) >= limit:
        ranks, distinct = pd.factorize(values, sort=True)
        return ranks, len(distinct)
    outlier_ranks, distinct = pd.factorize(values[outlier_idx], sort=True)
    n_negative = np.searchsorted(distinct, 0)
    slots = values.clip(-1, limit)
    is_present = np.zeros(slots.max() + 2, bool)
    is_present[slots] = True
    small_values = np.flatnonzero(is_present[:-1][:limit])
    rank_table = np.zeros(len(is_present), np.int64)
    rank_table[small_values] = n_negative + np.arange(len(small_values))
    ranks = rank_table.take(slots)
    ranks[outlier_idx] = outlier_ranks + len(small_values) * (
        outlier_ranks >= n_negative
    )
    return ranks, len(small_values) + len(distinct)


def _sort_with_order(
    values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted values, for values in ``[0, upper_bound)``.

    When there is room to pack each index into its value's low bits, a single sort gives both.
    """
    bits = len(values).bit_length()
    if upper_bound << bits >= 1 << 63:
        order = np.argsort(values)
        return order, values[order]
    packed = values << bits
    packed |= np.arange(len(values))
    packed.sort()
    return packed & ((1 << bits) - 1), packed >> bits


def _run_starts(values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)
