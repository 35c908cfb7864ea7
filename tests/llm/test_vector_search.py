"""Test branch-and-bound vector search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from crosscurrent.llm import queries
from crosscurrent.llm.vector_search import search_tile, top_inner_products
from tests.llm.corpus import write_data_folder


def brute_force_top_k(query_vectors: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_vectors.items():
        candidate_ids = candidates.keys() - {query_id}
        scores = {
            i: sum(a * b for a, b in zip(query, candidates[i])) for i in candidate_ids
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        results += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return sorted(results)


def vector_table(vectors: dict) -> pa.Table:
    return pa.table({"vec_id": list(vectors), "vector": list(vectors.values())})


@pytest.mark.parametrize(
    "largest", [1, 1000, 4 * 10**8], ids=["ties", "usual", "beyond doubles"]
)
@pytest.mark.parametrize("width", [1, 8, 37])
def test_search_tile_matches_brute_force(largest, width):
    values = np.random.default_rng(width).integers(-largest, largest + 1, (400, width))
    candidates = dict(zip(range(400, 0, -1), values.tolist()))
    query_vectors = dict(list(candidates.items())[::25])
    actual, _ = search_tile(vector_table(query_vectors), vector_table(candidates), 7)
    expected = [
        (query, i, score)
        for query, _, i, score in brute_force_top_k(query_vectors, candidates, 7)
    ]
    assert sorted(zip(*actual.to_pydict().values())) == sorted(expected)


def test_most_pairs_are_pruned_before_full_scoring():
    values = np.random.default_rng(0).normal(size=(4000, 64))
    normalized = 1024 * values / np.linalg.norm(values, axis=1, keepdims=True)
    table = vector_table(dict(enumerate(normalized.astype(int).tolist())))
    assert search_tile(table[:40], table, 10)[1] < 0.15 * 40 * 4000


def test_multi_tile_search_matches_brute_force(spark):
    candidates = dict(
        enumerate(np.random.default_rng(1).integers(-3, 4, (150, 10)).tolist())
    )
    query_vectors = dict(list(candidates.items())[::2])
    input_dfs = (
        spark.createDataFrame(vector_table(vectors))
        for vectors in (query_vectors, candidates)
    )
    actual_df = top_inner_products(*input_dfs, k=3, numbers_per_tile=300)
    assert sorted(actual_df.collect()) == brute_force_top_k(
        query_vectors, candidates, 3
    )


@pytest.mark.parametrize("n_usual", [3, 350])
def test_nearest_embeddings_handles_edge_case_vectors(spark, tmp_path, n_usual):
    regular = np.random.default_rng(2).normal(size=(n_usual, 12)).astype(np.float32)
    regular[::3] = regular[0]
    valid = dict(enumerate(regular.tolist())) | {-100: [0.5], 500: [], 600: [0.0] * 12}
    invalid = [
        (700, None),
        (800, [1, None]),
        (900, [math.nan]),
        (1000, [math.inf]),
        (None, [1]),
    ]
    ids, vectors = zip(*valid.items(), *invalid, (1100, [3e38]), (1, valid[1]))
    embedding = pa.array(vectors, pa.list_(pa.float32()))
    table = pa.table(
        {"vec_id": ids, "embedding": embedding, "vector": ids, "score": ids}
    )
    quantized = {
        i: [math.floor(1024 * x) for x in vector] for i, vector in valid.items()
    }
    expected = brute_force_top_k(
        {i: vector for i, vector in quantized.items() if i % 100 == 0}, quantized, 10
    )
    actual_df = queries.nearest_embeddings(
        spark, write_data_folder(tmp_path, embeddings=table)
    )
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(actual_df.collect()) == expected
