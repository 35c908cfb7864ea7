"""Distributed gradient boosting for training sets too large for a single task.

Examples are binned once and cached on the executors in blocks, at one byte per feature. For each
tree level, Spark sums the per-block histograms and sends only those to the Spark driver. Binning
and boosting steps match MLlib, which stores several objects per example and rescans all of them
at every level.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from crosscurrent.models import trees
from crosscurrent.models.trees import Boosting

# Bin codes of shape (n_features, n_examples), and the examples' residuals.
_Block = tuple[np.ndarray, np.ndarray]
# The split feature and split bin of each node in one tree level.
_Level = tuple[np.ndarray, np.ndarray]
_Tree = tuple[list[_Level], np.ndarray]

_BATCHES_PER_BLOCK = 8
_MIN_TASK_EXAMPLES = 100_000
_MAX_TASK_EXAMPLES = 4_000_000
_MAX_DIRECT_SUMS = 256
# Reapplying a few trees on each pass is cheaper than persisting new residuals after every tree.
_TREES_PER_UPDATE = 5


@dataclass(frozen=True)
class PooledModel:
    """A tree ensemble in the array layout used by ``trees.fit``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from ``features``."""

        def predict(inputs: pa.Array) -> pa.Array:
            return pa.array(trees.predict(_to_feature_matrix(inputs), **vars(self)))

        inputs = vector_to_array(col("features"))
        return df.withColumn("prediction", arrow_udf(predict, "double")(inputs))


def fit_pooled_model(examples: DataFrame, boosting: Boosting, seed: int) -> PooledModel:
    """Fit a model on all ``examples``, which must have a ``features`` vector and a ``label``.

    Ties between splits that partition a node's examples identically may be broken differently
    than in MLlib.
    """
    edges, n_examples = _bin_edges(examples, boosting.bins, seed)
    cached_rdds = [_build_binned_blocks(examples, edges, n_examples)]
    ensemble = []
    try:
        for start in range(0, boosting.trees, _TREES_PER_UPDATE):
            blocks = cached_rdds[-1].persist(StorageLevel.MEMORY_AND_DISK)
            for tree_idx in range(
                start, min(start + _TREES_PER_UPDATE, boosting.trees)
            ):
                levels, leaf_means = _grow_tree(
                    blocks, ensemble[start:], boosting.depth, edges.shape[1]
                )
                ensemble.append(
                    (levels, leaf_means * (2 * boosting.step_size if tree_idx else 1))
                )
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
            cached_rdds.append(blocks.map(partial(_update_residuals, ensemble[start:])))
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    features, split_bins = np.hstack(
        [level for levels, _ in ensemble for level in levels]
    )
    return PooledModel(
        features,
        edges[features, split_bins],
        np.hstack([leaves for _, leaves in ensemble]),
    )


def _bin_edges(examples: DataFrame, bins: int, seed: int) -> tuple[np.ndarray, int]:
    """Return each feature's upper bin edges as ``GBTRegressor`` computes them, and the example count.

    Calls the JVM directly because PySpark has no wrapper for this training step.
    """
    jvm = examples.sparkSession._jvm
    spark_pkg = jvm.org.apache.spark
    dataset_utils = getattr(getattr(spark_pkg.ml.util, "DatasetUtils$"), "MODULE$")
    instances = dataset_utils.extractInstances(
        spark_pkg.ml.regression.GBTRegressor(), examples._jdf, jvm.scala.Option.empty()
    )
    strategy = spark_pkg.mllib.tree.configuration.Strategy.defaultStrategy("Regression")
    strategy.setMaxBins(bins)
    metadata = spark_pkg.ml.tree.impl.DecisionTreeMetadata.buildMetadata(
        instances, strategy
    )
    feature_splits = getattr(
        getattr(spark_pkg.ml.tree.impl, "RandomForest$"), "MODULE$"
    ).findSplits(instances, metadata, seed)
    # MLlib may return a few more edges than requested.
    edges = np.full((len(feature_splits), max(map(len, feature_splits)) + 1), np.inf)
    for feature_edges, splits in zip(edges, feature_splits):
        feature_edges[: len(splits)] = [split.threshold() for split in splits]
    return edges, metadata.numExamples()


def _build_binned_blocks(
    examples: DataFrame, edges: np.ndarray, n_examples: int
) -> RDD[_Block]:
    """Bin the examples and repartition them evenly across the fewest full task waves that fit them."""
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_examples / (n_cores * _MAX_TASK_EXAMPLES))
    n_partitions = min(n_cores * n_waves, math.ceil(n_examples / _MIN_TASK_EXAMPLES))
    n_features = len(edges)
    code_dtype = np.min_scalar_type(edges.shape[1] - 1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_BLOCK)):
            inputs, labels = (
                column.combine_chunks()
                for column in pa.Table.from_batches(chunk).columns
            )
            codes = trees.bin_codes(_to_feature_matrix(inputs), edges).astype(
                code_dtype
            )
            block = {
                "codes": [codes.tobytes()],
                "labels": [labels.to_numpy().tobytes()],
            }
            yield pa.record_batch(block)

    def decode(row: Sequence[bytes]) -> _Block:
        return np.frombuffer(row[0], code_dtype).reshape(n_features, -1), np.frombuffer(
            row[1]
        )

    array_df = examples.select(
        vector_to_array(col("features")), col("label").cast("double")
    )
    encoded_df = array_df.toDF("inputs", "label").mapInArrow(
        encode, "codes binary, labels binary"
    )
    return encoded_df.repartition(n_partitions).rdd.map(decode)


def _to_feature_matrix(inputs: pa.Array) -> np.ndarray:
    return inputs.flatten().to_numpy().reshape(len(inputs), -1).T


def _grow_tree(
    blocks: RDD[_Block], recent: list[_Tree], depth: int, bins: int
) -> _Tree:
    """Fit one tree to the residuals after the ``recent`` trees and return its splits and leaf means.

    Uses histogram subtraction: only the smaller child's histogram is computed, and its sibling's
    is derived by subtracting it from the parent's.
    """
    levels = []
    reduce_depth = 1 if blocks.getNumPartitions() <= _MAX_DIRECT_SUMS else 2

    def aggregate_histograms(nodes: Sequence[int]) -> np.ndarray:
        block_histograms = blocks.map(
            partial(_compute_histograms, recent, levels, nodes, bins)
        )
        return block_histograms.treeReduce(np.add, reduce_depth)

    histograms = aggregate_histograms([0])
    while True:
        _, features, split_bins = trees.best_splits(*histograms)
        levels.append((features, split_bins))
        parents = np.arange(len(features))
        is_right = np.arange(bins) > split_bins[:, None]
        child_masks = np.stack([~is_right, is_right], axis=1)
        sums, counts = (histograms[:, parents, features, None] * child_masks).sum(
            axis=-1
        )
        if len(levels) >= depth:
            return levels, (sums / np.maximum(counts, 1)).ravel()
        smaller_children = 2 * parents + counts.argmin(axis=1)
        child_histograms = aggregate_histograms(smaller_children.tolist())
        histograms = np.repeat(histograms - child_histograms, 2, axis=1)
        histograms[:, smaller_children] = child_histograms
        # Clear the rounding error that subtraction leaves in the sums of empty bins.
        histograms[0, histograms[1] == 0] = 0


def _compute_histograms(
    recent: list[_Tree],
    levels: list[_Level],
    wanted: Sequence[int],
    bins: int,
    block: _Block,
) -> np.ndarray:
    """Compute a block's residual sums and counts per ``wanted`` node, feature and bin.

    Below the root, ``wanted`` must contain exactly one child of each parent.
    """
    nodes = _assign_nodes(block[0], levels)
    if levels:
        indices = np.flatnonzero(np.any([nodes == node for node in wanted], axis=0))
        nodes, *block = (values.take(indices, axis=-1) for values in (nodes, *block))
    codes, residuals = _update_residuals(recent, block)
    histograms = np.zeros((2, len(wanted), len(codes), bins))
    n_joint_bins = len(wanted) * bins * bins
    stride = np.min_scalar_type(n_joint_bins).type(bins)
    offsets = (nodes >> 1) * stride
    # Process two features per pass by taking the marginals of their joint histogram.
    for feature_a in range(0, len(codes), 2):
        feature_b = min(feature_a + 1, len(codes) - 1)
        joint_bins = ((offsets + codes[feature_a]) * stride + codes[feature_b]).astype(
            np.intp
        )
        for totals, weights in zip(histograms, (residuals, None)):
            joint_hist = np.bincount(joint_bins, weights, n_joint_bins).reshape(
                -1, bins, bins
            )
            totals[:, feature_a], totals[:, feature_b] = joint_hist.sum(
                axis=2
            ), joint_hist.sum(axis=1)
    return histograms


def _assign_nodes(codes: np.ndarray, levels: list[_Level]) -> np.ndarray:
    """Return each example's node index after the splits in ``levels``.

    Vectorized comparisons over whole rows of bytes are faster than indexed lookups.
    """
    nodes = np.zeros(codes.shape[1], np.min_scalar_type(2 ** len(levels)))
    for features, split_bins in levels:
        is_right = np.zeros(len(nodes), bool)
        for node, (feature, split_bin) in enumerate(zip(features, split_bins.tolist())):
            is_right |= (nodes == node) & (codes[feature] > split_bin)
        nodes += nodes + is_right
    return nodes


def _update_residuals(grown: list[_Tree], block: _Block) -> _Block:
    codes, residuals = block
    for levels, leaves in grown:
        residuals = residuals - leaves.take(_assign_nodes(codes, levels))
    return codes, residuals
