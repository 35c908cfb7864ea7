"""Exact top-k search by inner product, with branch-and-bound over blocks of dimensions.

Vectors are laid out vertically, one row per dimension (de Vries et al., 2002). Scores accumulate
one block of dimensions at a time. By the Cauchy-Schwarz inequality, the remaining dimensions add at
most the product of the two remaining norms, so a pair that cannot reach its query's k-th best
score is pruned before those dimensions are read.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from crosscurrent.llm.batches import enumerate_runs
from crosscurrent.runtime import materialize, task_count

_DIMENSIONS_PER_BLOCK = 8
_PAIRS_PER_STEP = 1 << 18
_NUMBERS_PER_TILE = 1 << 20
_QUERIES_PER_TILE = 1 << 12
# Dense matrix multiplication is cheaper than per-pair scoring until only this fraction remains.
_SPARSE_SHARE = 0.05
_MAX_SQUARED_NORM = 2.0**63 * (1 - 1e-9)
_MIN_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each vector component to ``floor(scale * x)``.

    Returns null if the vector is null, has a null or non-finite component, or is large enough
    that its inner products could overflow 64 bits.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return when(
        squared_norm_bound < _MAX_SQUARED_NORM, transform(scaled, lambda x: floor(x))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    numbers_per_tile: int = _NUMBERS_PER_TILE,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and a ``vector`` from ``quantize``; other columns are ignored.
    Ranks start at 1, self-matches are excluded, and ties go to the smaller id. Rows with nulls and
    duplicate rows are dropped, short vectors are zero-padded, and an empty input yields no rows.

    Both inputs are hash-partitioned into blocks of about ``numbers_per_tile`` components, and each
    task searches one query block against one candidate block. Nothing is broadcast.
    """
    queries, query_blocks = _prepare_vectors(
        queries, numbers_per_tile, _QUERIES_PER_TILE
    )
    candidates, candidate_blocks = _prepare_vectors(
        candidates, numbers_per_tile, numbers_per_tile
    )
    cores = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(candidate_blocks, math.ceil(cores / query_blocks))
    n_partitions = max(task_count(queries.sparkSession), candidate_blocks)

    def group_by_tile(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ):
        bucketed = df.withColumn(block_col, pmod(F.hash("vec_id"), lit(n_blocks)))
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        return replicated.repartition(n_partitions, "row", "column").groupBy(
            "row", "column"
        )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return search_tile(query_table, candidate_table, k)[0]

    matches = (
        group_by_tile(queries, "row", query_blocks, "column", candidate_blocks)
        .cogroup(
            group_by_tile(candidates, "column", candidate_blocks, "row", query_blocks)
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(
    df: DataFrame, max_components: int, max_rows: int
) -> tuple[DataFrame, int]:
    """Drop null and duplicate rows, and return the rest with the number of blocks required."""
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    vectors = materialize(typed.dropna().distinct())
    n_rows, n_dimensions = vectors.agg(count("*"), F.max(size("vector"))).first()
    n_blocks = max(1, n_rows * (n_dimensions or 0) / max_components, n_rows / max_rows)
    return vectors, math.ceil(n_blocks)


def search_tile(
    queries: pa.Table, candidates: pa.Table, k: int
) -> tuple[pa.Table, int]:
    """Return the top ``k`` candidates per query and the number of fully scored pairs."""
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    (left, left_suffix_norms), (right, right_suffix_norms) = _to_blocked_layout(
        queries
    ), _to_blocked_layout(candidates)
    if left_suffix_norms.max(initial=0) * right_suffix_norms.max(initial=0) < 2.0**52:
        left = left.astype(float)
        right = right.astype(float)
    top_rows = top_columns = top_scores = np.zeros(0, np.int64)
    threshold = np.full(len(query_ids), _MIN_SCORE)
    start = n_scored = 0
    while start < len(candidate_ids) and len(query_ids):
        # Start with small batches to tighten the pruning thresholds before scoring many pairs.
        batch = slice(
            start, start + max(k, min(start, _PAIRS_PER_STEP // len(query_ids)))
        )
        rows, columns, scores = _prune_and_score(
            left,
            left_suffix_norms,
            right[..., batch],
            right_suffix_norms[:, batch],
            threshold,
        )
        columns += start
        n_scored += len(rows)
        # Candidates are sorted by id, so later ones lose ties and must exceed the threshold.
        is_better = (scores > threshold[rows]) & (
            query_ids[rows] != candidate_ids[columns]
        )
        top_rows = np.concatenate([top_rows, rows[is_better]])
        top_columns = np.concatenate([top_columns, columns[is_better]])
        top_scores = np.concatenate([top_scores, scores[is_better]])
        order = np.lexsort((top_columns, -top_scores, top_rows))
        _, rank = enumerate_runs(np.bincount(top_rows))
        threshold[top_rows[order[rank == k - 1]]] = top_scores[order[rank == k - 1]]
        top_rows, top_columns, top_scores = (
            array[order[rank < k]] for array in (top_rows, top_columns, top_scores)
        )
        start = batch.stop
    matches = {
        "query_id": query_ids[top_rows],
        "vec_id": candidate_ids[top_columns],
        "score": top_scores,
    }
    return pa.table(matches), n_scored


def _to_blocked_layout(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return components indexed by (block, dimension, vector) and suffix norms at each block."""
    vectors = table["vector"].combine_chunks()
    vector_indices, dim_indices = enumerate_runs(
        pc.list_value_length(vectors).to_numpy()
    )
    n_blocks = dim_indices.max(initial=0) // _DIMENSIONS_PER_BLOCK + 1
    values = np.zeros((n_blocks * _DIMENSIONS_PER_BLOCK, len(vectors)), np.int64)
    values[dim_indices, vector_indices] = vectors.flatten().to_numpy()
    values = values.reshape(n_blocks, _DIMENSIONS_PER_BLOCK, len(vectors))
    squared_norms = np.square(values, dtype=float).sum(axis=1)
    suffix_norms = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])
    # The margin far exceeds any rounding error in the bounds, so no true neighbour is pruned.
    return values, suffix_norms + 1e-6 * suffix_norms[0]


def _prune_and_score(
    left: np.ndarray,
    left_suffix_norms: np.ndarray,
    right: np.ndarray,
    right_suffix_norms: np.ndarray,
    threshold: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and exact score of every unpruned pair."""
    n_blocks = min(len(left), len(right))
    active_columns = np.arange(right.shape[2])
    partial_scores = left[0].T @ right[0]
    active = np.ones(partial_scores.shape, bool)
    block = 1
    while block < n_blocks:
        active = (
            partial_scores
            + np.outer(
                left_suffix_norms[block], right_suffix_norms[block, active_columns]
            )
            >= threshold[:, None]
        )
        if np.count_nonzero(active) <= _SPARSE_SHARE * active.size:
            break
        if not (mask := active.any(axis=0)).all():
            active_columns = active_columns[mask]
            partial_scores = partial_scores[:, mask]
            active = active[:, mask]
        partial_scores += left[block].T @ right[block][:, active_columns]
        block += 1
    rows, columns = np.nonzero(active)
    scores = partial_scores[rows, columns]
    columns = active_columns[columns]
    for i in range(block, n_blocks):
        active = (
            scores + left_suffix_norms[i, rows] * right_suffix_norms[i, columns]
            >= threshold[rows]
        )
        rows, columns = rows[active], columns[active]
        scores = scores[active] + (left[i][:, rows] * right[i][:, columns]).sum(axis=0)
    return rows, columns, scores.astype(np.int64)
