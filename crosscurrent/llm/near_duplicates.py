"""Near-duplicate detection using SimHash fingerprints indexed in sharded BK-trees.

A single tree would require collecting all fingerprints on one node, and a search would visit a
large part of it. Instead, the bits are split into blocks: two fingerprints within the Hamming
radius differ in at most that many blocks (Manku et al., 2007), and only those with matching blocks
share a tree. Skewed buckets are split into shards, whose trees are broadcast to the tasks that
hold the other shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from crosscurrent.functions.arrays import row_values
from crosscurrent.llm.batches import lengths_to_offsets, enumerate_runs, map_texts
from crosscurrent.llm.bk_trees import BkForest
from crosscurrent.llm.components import connected_components, merge_labels
from crosscurrent.llm.words import NON_SPACE, hashes, split_words
from crosscurrent.operators.skew import SaltedLookup
from crosscurrent.runtime import materialize, materialize_as_parquet

_LINKS_SCHEMA = "fingerprint long, neighbour long"
_ROWS_PER_TASK = 1 << 17
_FORESTS_PER_TASK = 4
_TARGET_BUCKET_SIZE = 256
_MAX_MATCHING_BLOCKS = 4


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a
    single shingle. Null texts and texts with no words have fingerprint zero.
    """
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def _compute_fingerprints(width: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts, NON_SPACE)
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    text_idx, position = enumerate_runs(counts)
    word_idx = (words.bounds[text_idx] + position)[:, None] + np.arange(width)
    shingles = pa.LargeListArray.from_arrays(
        lengths_to_offsets(np.minimum(words.counts, width)[text_idx]),
        words.values.take(word_idx[word_idx < words.bounds[text_idx + 1, None]]),
    )
    hashed = hashes(pc.binary_join(shingles, pa.scalar(b" ", pa.large_binary())))
    # Each pass counts two bits at once, one in each half of a 64-bit sum.
    offsets = lengths_to_offsets(counts)[:-1][counts > 0]
    threshold = (counts[counts > 0] // 2).astype(np.uint64)
    majority = np.zeros(len(offsets), np.uint64)
    for bit in range(32):
        bit_counts = np.add.reduceat(hashed >> bit & (1 << 32 | 1), offsets)
        low = (bit_counts & 0xFFFFFFFF) > threshold
        high = (bit_counts >> 32) > threshold
        majority |= (high.astype(np.uint64) << 32 | low) << bit
    fingerprints = np.zeros(len(texts), np.uint64)
    fingerprints[counts > 0] = majority
    return pa.array(fingerprints.view(np.int64))


def block_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed bitmasks such that fingerprints within ``radius`` match under at least one.

    Larger inputs get more and wider masks, which keeps buckets small without changing the matches.
    """
    target_bits = math.log2(max(n_fingerprints / _TARGET_BUCKET_SIZE, 1))
    candidates = (
        n
        for n in range(1, _MAX_MATCHING_BLOCKS)
        if 64 * n / (n + radius) >= target_bits
    )
    n_matching = next(candidates, _MAX_MATCHING_BLOCKS)
    stride = n_matching + radius
    blocks = [
        sum(1 << bit for bit in range(start, 64, stride)) for start in range(stride)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def hamming_links(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = 512,
    max_broadcast: int = 1_000_000,
) -> DataFrame:
    """Return edges connecting distinct ``fingerprint`` values as all pairs within ``radius`` would.

    Each task returns a spanning forest of its matches, so a dense cluster never expands to all
    pairs. The trees of skewed buckets are broadcast if they total at most ``max_broadcast`` nodes,
    and shuffled otherwise. Every pair of shards in a bucket is compared, with no cap.
    """
    count = fingerprints.count()
    masks = block_masks(count, radius)
    masked = fingerprints.select("fingerprint", explode(lit(masks).cast("array<long>")))
    keyed = masked.selectExpr(
        "fingerprint", "xxhash64(col, col & fingerprint) as bucket"
    )
    skewed = materialize_as_parquet(
        keyed.groupBy("bucket").count().filter(col("count") > shard_size), "crowded"
    )
    n_shards = coalesce(ceil(col("count") / shard_size), lit(1))
    sharded = (
        keyed.join(skewed, "bucket", "left")
        .withColumn("shard", pmod(xxhash64("fingerprint"), n_shards))
        .withColumn("tree", xxhash64("bucket", "shard"))
    )
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, math.ceil(count * len(masks) / _ROWS_PER_TASK))
    links = _links_within_shards(sharded, radius, n_tasks)
    (n_skewed,) = skewed.agg(F.sum("count")).first()
    if not n_skewed:
        return links
    skewed_rows = sharded.filter(col("count").isNotNull())
    return links.union(
        _links_between_shards(skewed_rows, radius, n_tasks, n_skewed <= max_broadcast)
    )


def _links_within_shards(sharded: DataFrame, radius: int, n_tasks: int) -> DataFrame:
    """Build the trees of many shards in each task, and query each with its own fingerprints."""

    def find_links(rows: pa.Table) -> pa.Table:
        tree_ids = rows["tree"].to_numpy()
        values = rows["fingerprint"].to_numpy()
        return _spanning_links(
            BkForest.build(tree_ids, values), tree_ids, values, radius
        )

    forest_id = pmod("tree", lit(_FORESTS_PER_TASK * n_tasks)).alias("forest")
    partitioned = sharded.select(forest_id, "tree", "fingerprint").repartition(
        n_tasks, "forest"
    )
    return partitioned.groupBy("forest").applyInArrow(find_links, _LINKS_SCHEMA)


def _links_between_shards(
    sharded: DataFrame, radius: int, n_tasks: int, broadcast: bool
) -> DataFrame:
    """Store each shard's tree as a row, and query it with the later shards of the same bucket."""

    def build_tree(rows: pa.Table) -> pa.Table:
        forest = BkForest.build(rows["tree"].to_numpy(), rows["fingerprint"].to_numpy())
        arrays = {name: [values] for name, values in forest._asdict().items()}
        return pa.table({name: rows[name][:1] for name in ("bucket", "shard")} | arrays)

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probes, *arrays in zip(*map(row_values, batch.columns)):
                forest = BkForest(*arrays)
                tree_ids = forest.names.repeat(len(probes))
                yield from _spanning_links(
                    forest, tree_ids, probes, radius
                ).to_batches()

    array_fields = ", ".join(f"{name} array<long>" for name in BkForest._fields)
    schema = f"bucket long, shard long, {array_fields}"
    trees = materialize(
        sharded.groupBy("bucket", "shard").applyInArrow(build_tree, schema)
    )
    earlier_shard = explode(sequence(lit(0), col("shard") - 1)).alias("shard")
    probe_fingerprints = col("fingerprints").alias("probes")
    probes = trees.filter("shard > 0").select(
        "bucket", earlier_shard, probe_fingerprints
    )
    shard_pairs = probes.repartition(n_tasks, "bucket", "shard").join(
        trees.hint("broadcast" if broadcast else "merge"), ["bucket", "shard"]
    )
    return shard_pairs.select("probes", *BkForest._fields).mapInArrow(
        find_links, _LINKS_SCHEMA
    )


def _spanning_links(
    forest: BkForest, tree_ids: np.ndarray, probes: np.ndarray, radius: int
) -> pa.Table:
    distinct, vertex_ids = np.unique(
        np.append(probes, forest.fingerprints), return_inverse=True
    )
    labels = np.arange(len(distinct))
    for probe, node in forest.search(tree_ids, probes, radius):
        merge_labels(labels, vertex_ids[probe], vertex_ids[len(probes) + node])
    non_root = distinct[labels] != distinct
    return pa.table(
        {"fingerprint": distinct[non_root], "neighbour": distinct[labels[non_root]]}
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the minimum id in the connected component. Fingerprints are deduplicated
    before the search, so exact duplicates cost almost nothing. Texts with no words all share
    fingerprint zero. Duplicate rows are preserved, null ids are skipped when choosing the
    component id, and other columns are ignored.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed = materialize_as_parquet(
        documents.select("doc_id", fingerprint), "fingerprints"
    )
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(hamming_links(distinct, radius)).toDF(
        "fingerprint", "root"
    )
    root = coalesce("root", "fingerprint")
    members = materialize(
        distinct.join(roots, "fingerprint", "left").withColumn("root", root)
    )
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = SaltedLookup(members, ["root"]).join(
        members, component_ids, "root", ["fingerprint"]
    )
    groups = SaltedLookup(hashed, ["fingerprint"]).join(
        hashed, labelled, "fingerprint", ["doc_id"]
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    dropped.
    """
    groups = near_duplicate_groups(documents, shingle_words, radius)
    min_ids = groups.filter("doc_id = component_id").select("doc_id").distinct()
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    rows = documents.select("doc_id", struct("*").alias("row")).join(
        min_ids, "doc_id", "semi"
    )
    return rows.withColumn("place", row_number).filter("place = 1").select("row.*")
