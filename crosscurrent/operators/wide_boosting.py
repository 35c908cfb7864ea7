"""Feature-parallel gradient boosting for feature sets too wide to fit in one task.

Any number of models can be trained at once, each with its features partitioned into blocks. At each
tree level, every block proposes its best splits, and the best candidates are applied to the model's
state row. The algorithm is the same as in ``models.trees``, so the predictions match those of
single-task training.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    first,
    size,
    sort_array,
    struct,
)

from crosscurrent.functions.arrays import array_udf, with_struct_fields
from crosscurrent.models import trees
from crosscurrent.models.trees import Boosting
from crosscurrent.runtime import materialize, repartition_by_input_size

_STATE_SCHEMA = "residuals array<double>, nodes array<int>, prediction array<double>"
_MAX_BROADCAST_EXAMPLES = 2_000_000


def boost_in_blocks(
    blocks: DataFrame, labels: DataFrame, key: str, boosting: Boosting
) -> DataFrame:
    """Train one model per ``key`` and return its ``prediction`` for each example.

    ``labels`` has one row per key with the arrays ``label`` and ``is_test``; test examples must
    come last. ``blocks`` has the same ``is_test`` and the ``inputs`` of each numbered ``block``.
    """
    codes = _codes("inputs", "is_test", bins=boosting.bins).alias("codes")
    binned = materialize(
        repartition_by_input_size(blocks, key, "block").select(key, "block", codes)
    )
    states = materialize(labels.select(key, _start("label", "is_test").alias("state")))
    (n_examples,) = states.agg(F.sum(size("state.nodes"))).first()
    for tree, level in product(
        range(boosting.trees if n_examples else 0), range(boosting.depth)
    ):
        states_to_join = (
            broadcast(states) if n_examples <= _MAX_BROADCAST_EXAMPLES else states
        )
        proposal = _propose("codes", "state", level=level, bins=boosting.bins)
        proposals = (
            with_struct_fields(binned.join(states_to_join, key), proposal)
            .groupBy(key)
            .agg(
                first("state").alias("state"),
                sort_array(collect_list(struct("block", "gains", "right"))).alias(
                    "all"
                ),
            )
        )
        state = _descend("state", "all", tree=tree, level=level, boosting=boosting)
        states = materialize(proposals.select(key, state.alias("state")))
    return states.select(key, "state.prediction")


@array_udf("array<array<smallint>>")
def _codes(
    inputs: list[np.ndarray], is_test: np.ndarray, bins: int
) -> list[np.ndarray]:
    inputs = np.array(inputs)
    edges = trees.bin_edges(inputs[:, ~is_test], bins)
    return list(trees.bin_codes(inputs, edges).astype(np.int16))


@array_udf(_STATE_SCHEMA)
def _start(labels: np.ndarray, is_test: np.ndarray) -> dict:
    mean = trees.exact_mean(labels[~is_test])
    return {
        "residuals": labels[~is_test] - mean,
        "nodes": np.zeros(len(labels), np.int32),
        "prediction": np.full(len(labels), mean),
    }


@array_udf("gains array<double>, right array<boolean>")
def _propose(codes: list[np.ndarray], state: dict, level: int, bins: int) -> dict:
    """Return each node's best split gain in this block and each example's split direction."""
    codes = np.array(codes)
    nodes = state["nodes"]
    train_slice = slice(len(state["residuals"]))
    finder = trees.SplitFinder(codes[:, train_slice], state["residuals"], bins)
    gains, features, thresholds = finder.best(nodes[train_slice], level)
    return {
        "gains": gains,
        "right": trees.goes_right(codes, nodes, features, thresholds),
    }


@array_udf(_STATE_SCHEMA)
def _descend(
    state: dict, proposals: list, tree: int, level: int, boosting: Boosting
) -> dict:
    """Apply each node's best split; at the last level, add leaf values and start the next tree."""
    residuals = state["residuals"]
    nodes = state["nodes"]
    gains, right = (
        np.array([p[field] for p in proposals]) for field in ("gains", "right")
    )
    nodes = 2 * nodes + right[gains.argmax(axis=0)[nodes], np.arange(len(nodes))]
    if level + 1 < boosting.depth:
        return state | {"nodes": nodes}
    updates = trees.leaf_values(nodes[: len(residuals)], residuals, tree, boosting)[
        nodes
    ]
    return {
        "residuals": residuals - updates[: len(residuals)],
        "nodes": np.zeros_like(nodes),
        "prediction": state["prediction"] + updates,
    }
