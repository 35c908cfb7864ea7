"""Test SimHash fingerprints, BK-trees and duplicate clusters against brute-force references."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from crosscurrent.llm import queries
from crosscurrent.llm.bk_trees import BkForest
from crosscurrent.llm.components import connected_components
from crosscurrent.llm.near_duplicates import (
    block_masks,
    drop_near_duplicates,
    hamming_links,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_data_folder,
    document_table,
    documents,
    sorted_rows,
    with_doc_ids,
    random_text,
    split_on_whitespace,
)
from tests.observing import physical_plan


def reference_simhash(text: str | None) -> int:
    words = split_on_whitespace(text)
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_component_labels(fingerprints: np.ndarray, labels: np.ndarray) -> list:
    adjacency = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64)) <= 3
    )
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def clustered_fingerprints(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.integers(-(2**63), 2**63, 12)[rng.zipf(1.5, count) % 12]
    bit_flips = (1 << rng.integers(0, 64, (count, 5))) * (rng.random((count, 5)) < 0.7)
    return np.unique(centres ^ np.bitwise_xor.reduce(bit_flips, axis=1))


@pytest.mark.parametrize("radius", [0, 3, 40])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = np.tile(clustered_fingerprints(700), 2)
    tree_ids = np.arange(len(values)) % 3
    query_tree_ids = np.arange(len(values)) % 4
    batches = BkForest.build(tree_ids, values).search(query_tree_ids, values, radius)
    within_radius = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= radius
    )
    expected = list(
        zip(*np.nonzero(within_radius & (query_tree_ids[:, None] == tree_ids)))
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected


@pytest.mark.parametrize(
    ("count", "n_masks"), [(0, 4), (10**6, 4), (10**9, 10), (10**11, 20)]
)
def test_block_masks_cover_all_pairs_at_hamming_distance_three(count, n_masks):
    masks = block_masks(count, 3)
    assert len(masks) == n_masks
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(not mask & sum(bits) for mask in masks)


@pytest.mark.parametrize("max_broadcast", [10, 10_000])
def test_skewed_buckets_preserve_connected_components(spark, max_broadcast):
    values = clustered_fingerprints(900)
    fingerprints = spark.createDataFrame(pa.table({"fingerprint": values}))
    edges = hamming_links(fingerprints, 3, shard_size=25, max_broadcast=max_broadcast)
    assert ("SortMergeJoin" in physical_plan(edges)) == (max_broadcast == 10)
    roots = dict(connected_components(edges).collect())
    assert [roots.get(value, value) for value in values] == reference_component_labels(
        values, values
    )


def test_long_shuffled_chain_forms_one_component(spark):
    chain = np.random.default_rng(1).permutation(60).tolist()
    edges = spark.createDataFrame(
        [*zip(chain, chain[1:]), (70, 70), (81, 80)], "a long, b long"
    )
    expected = [(node, 0) for node in range(1, 60)] + [(81, 80)]
    assert sorted(connected_components(edges).collect()) == expected


def test_clusters_match_reference_on_edge_cases_and_edited_copies(spark, tmp_path):
    originals = [random_text(seed, 900).split() for seed in range(1, 5)]
    edited = [
        " ".join(words[start:]) for words in originals for start in range(0, 120, 6)
    ]
    rows = EDGE_CASE_ROWS + with_doc_ids(
        [*edited, edited[0].upper().replace(" ", "\t ")]
    )
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    ids = [doc_id for doc_id, _ in rows]
    labels = reference_component_labels(
        fingerprints, np.array([2**62 if i is None else i for i in ids])
    )
    cluster_ids = [None if label == 2**62 else label for label in labels]
    assert 5 < max(Counter(cluster_ids).values())
    expected = zip(
        ids, (f"{fingerprint:016x}" for fingerprint in fingerprints), cluster_ids
    )
    data_dir = write_data_folder(tmp_path, documents=document_table(rows))
    actual = queries.near_duplicate_classes(spark, data_dir).collect()
    assert sorted_rows(actual) == sorted_rows(expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    corpus = documents(spark, EDGE_CASE_ROWS[:-1])
    deduplicated = drop_near_duplicates(corpus)
    assert deduplicated.dtypes == corpus.dtypes
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        -5,
        9003,
        9004,
        9005,
        9006,
    ]
