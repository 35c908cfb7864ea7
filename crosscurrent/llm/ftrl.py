"""Sparse logistic regression on hashed text features, trained by FTRL-proximal.

The update rule follows McMahan et al. (2013). In each epoch, every shard of the examples is one
task that starts from the broadcast state, and the shards' states are then averaged (iterative
parameter mixing; McDonald et al., 2010).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from crosscurrent.llm.batches import text_or_empty, text_slices
from crosscurrent.runtime import materialize

_ROWS_PER_STRATUM = 20
# Oversample so that there are enough rows to fill the strata.
_OVERSAMPLING_FACTOR = 2
_UPDATES_SCHEMA = "features binary, changes binary"


@dataclass(frozen=True)
class SparseRows:
    """CSR rows: row ``i`` has distinct ``features`` and their ``values`` at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def count(cls, keys: np.ndarray, n_rows: int, bits: int) -> SparseRows:
        """Count feature occurrences, each given as the 32-bit key ``row << bits | feature``."""
        keys = np.sort(keys)
        is_first = np.ones(len(keys), bool)
        is_first[1:] = keys[1:] != keys[:-1]
        starts = np.flatnonzero(is_first)
        distinct_keys = keys[starts]
        bounds = np.searchsorted(
            distinct_keys >> bits, np.arange(n_rows + 1, dtype=np.uint32)
        )
        counts = np.diff(starts, append=len(keys)).astype(np.float32)
        return cls(bounds, (distinct_keys & ((1 << bits) - 1)).astype(np.intp), counts)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row, given one scalar or vector per stored value."""
        totals = np.zeros((len(self.bounds) - 1, *terms.shape[1:]), terms.dtype)
        is_nonempty = np.diff(self.bounds) > 0
        totals[is_nonempty] = np.add.reduceat(terms, self.bounds[:-1][is_nonempty])
        return totals

    def with_values(self, values: np.ndarray, row_divisors: np.ndarray) -> SparseRows:
        divisors = row_divisors.astype(np.float32).repeat(np.diff(self.bounds))
        return SparseRows(self.bounds, self.features, values / divisors)


Featurizer = Callable[[pa.Array], SparseRows]


@dataclass(frozen=True)
class LinearModel:
    """A sparse linear model with one weight column per output.

    Only features with a nonzero weight after L1 regularisation are stored.
    """

    dimension: int
    features: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @cached_property
    def _dense(self) -> np.ndarray:
        dense = np.zeros((len(self.intercept), self.dimension), np.float32)
        dense[:, self.features] = self.weights.T
        return dense

    def margins(self, rows: SparseRows) -> np.ndarray:
        sums = [
            rows.sums(weights.take(rows.features) * rows.values)
            for weights in self._dense
        ]
        return np.column_stack(sums).astype(float) + self.intercept


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Objective:
    """A training objective; ``link`` maps a text's margins to predictions of ``targets[label]``."""

    featurize: Featurizer
    dimension: int
    link: Callable[[np.ndarray], np.ndarray]
    targets: np.ndarray


@dataclass(frozen=True)
class Ftrl:
    """An FTRL-proximal optimizer.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float
    beta: float
    l1: float
    l2: float
    epochs: int
    shards: int = 4

    def fit(self, examples: DataFrame, objective: Objective) -> LinearModel:
        """Train on ``doc_id``, ``text`` and ``label``; the result is independent of partitioning.

        Per epoch, each shard returns at most two numbers for every weight.
        """
        sort_key = xxhash64("doc_id", lit("order"))
        shard = pmod(sort_key, lit(self.shards)).cast("int").alias("shard")
        sharded_df = materialize(
            examples.select(shard, sort_key.alias("order"), "label", text_or_empty())
            .repartitionById(self.shards, col("shard"))
            .sortWithinPartitions("shard", "order", "label", "text")
        )
        n_outputs = objective.targets.shape[1]
        state = np.zeros((objective.dimension + 1, 2, n_outputs), np.float32)
        for _ in range(self.epochs):
            broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
            updates_df = sharded_df.mapInArrow(
                partial(self._run_epoch, objective, broadcast_state), _UPDATES_SCHEMA
            )
            for features, deltas in zip(*updates_df.toArrow().columns):
                deltas = np.frombuffer(deltas.as_buffer(), np.float32).reshape(
                    -1, 2, n_outputs
                )
                state[np.frombuffer(features.as_buffer(), np.int32)] += (
                    deltas / self.shards
                )
            broadcast_state.destroy()
        weights = self.weights(state)
        nonzero_idx = np.flatnonzero(weights[:-1].any(axis=1))
        return LinearModel(
            objective.dimension, nonzero_idx, weights[nonzero_idx], weights[-1]
        )

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the regularised weights from each coordinate's linear term and gradient norm."""
        linear, grad_norm = state[:, 0], state[:, 1]
        thresholded = np.clip(linear, -self.l1, self.l1) - linear
        return thresholded / ((self.beta + grad_norm) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, values: np.ndarray, label: int, objective: Objective
    ) -> np.ndarray:
        """Return the state of an example's coordinates after one FTRL update."""
        weights = self.weights(state)
        error = objective.link(values @ weights) - objective.targets[label]
        gradient = values[:, None] * error
        grad_norm = np.sqrt(state[:, 1] ** 2 + gradient**2)
        linear = (
            state[:, 0] + gradient - (grad_norm - state[:, 1]) / self.alpha * weights
        )
        return np.stack([linear, grad_norm], axis=1)

    def _run_epoch(
        self,
        objective: Objective,
        broadcast_state: Broadcast,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, examples in groupby(
            _iter_examples(batches, objective), key=itemgetter(0)
        ):
            state = broadcast_state.value.copy()
            for _, label, features, values in examples:
                state[features] = self.update(
                    state.take(features, 0), values, label, objective
                )
            state -= broadcast_state.value
            changed_idx = np.flatnonzero(state.any(axis=(1, 2))).astype(np.int32)
            yield pa.record_batch(
                {
                    "features": [changed_idx.tobytes()],
                    "changes": [state[changed_idx].tobytes()],
                }
            )


def _iter_examples(
    batches: Iterator[pa.RecordBatch], objective: Objective
) -> Iterator[tuple]:
    """Yield each row's shard, label, features and values, with an extra intercept feature."""
    for batch in batches:
        for chunk in (batch[rows] for rows in text_slices(batch["text"])):
            rows = objective.featurize(chunk["text"])
            spans = map(slice, rows.bounds[:-1], rows.bounds[1:])
            for shard, label, span in zip(
                chunk["shard"].tolist(), chunk["label"].tolist(), spans
            ):
                features = np.append(rows.features[span], objective.dimension)
                yield shard, label, features, np.append(
                    rows.values[span], np.float32(1)
                )


def sample_per_label(df: DataFrame, counts: Mapping[int, int], limit: int) -> DataFrame:
    """Sample at most ``limit`` rows per ``label``, chosen by a hash of ``doc_id``.

    ``counts`` gives the row count per label, used to prefilter so that little more than the sample
    is shuffled. The limit is enforced in many small strata; a label within it keeps all its rows.
    """
    label_count = lit([counts.get(label, 0) for label in range(max(counts) + 1)])[
        col("label")
    ]
    doc_hash = xxhash64("doc_id", lit("sample"))
    n_strata = math.ceil(limit / _ROWS_PER_STRATUM)
    stratum = pmod(doc_hash, lit(n_strata))
    row_number = F.row_number().over(
        Window.partitionBy("label", stratum).orderBy(doc_hash, *df.columns)
    )
    return (
        df.filter(
            (doc_hash / 2.0**64 + 0.5) * label_count <= _OVERSAMPLING_FACTOR * limit
        )
        .withColumn("place", row_number)
        .filter((col("place") <= (limit + stratum) / n_strata) | (label_count <= limit))
        .drop("place")
    )
