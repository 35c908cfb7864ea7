"""Train a classifier from the votes of noisy labelers, without hand-labeled data.

Expectation-maximisation estimates each labeler's accuracy from the agreement between labelers
(Dawid and Skene, 1979). A logistic regression is then trained on the resulting soft labels, so it
can also use features that no labeler uses (Ratner et al., 2016). Everything runs in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    exists,
    exp,
    explode,
    greatest,
    lit,
    posexplode,
    transform,
    when,
)

from crosscurrent.runtime import materialize

# Prior on labeler accuracy, equivalent to 16 correct votes out of 20.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
_MAX_ITERATIONS = 25
_TOLERANCE = 2e-3


@dataclass(frozen=True)
class WeakModel:
    """Each labeler's estimated reliability, and the weights of the final classifier."""

    reliabilities: tuple[float, ...]
    weights: tuple[float, ...]
    intercept: float

    def probability(self, votes: Column, features: Column) -> Column:
        return _sigmoid(_dot(concat(votes, features), self.weights) + self.intercept)


def fit_weak_model(candidates: DataFrame, n_labelers: int) -> WeakModel:
    """Fit on ``votes`` (1, -1 or 0 to abstain) and ``features``, using rows with at least one vote.

    Identical rows are pre-aggregated into counts, so iteration cost does not grow with the corpus.
    If no row has a vote, the model falls back to a majority vote.
    """
    covered = candidates.filter(exists("votes", lambda vote: vote != 0))
    pattern_counts = materialize(
        covered.groupBy("votes", "features").count().hint("rebalance")
    )
    reliabilities = estimate_reliabilities(pattern_counts, n_labelers)
    if pattern_counts.isEmpty():
        return WeakModel(reliabilities, _log_odds(reliabilities), 0.0)
    soft_label = _sigmoid(_dot(col("votes"), _log_odds(reliabilities)))
    examples = pattern_counts.withColumn("label", explode(lit([0.0, 1.0]))).select(
        "label",
        array_to_vector(concat("votes", "features").cast("array<double>")).alias(
            "features"
        ),
        (
            col("count") * when(col("label") == 1, soft_label).otherwise(1 - soft_label)
        ).alias("weight"),
    )
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-3, standardization=False, maxIter=30, tol=1e-4
    )
    model = estimator.fit(examples.coalesce(cores))
    return WeakModel(
        reliabilities, tuple(map(float, model.coefficients)), model.intercept
    )


def estimate_reliabilities(
    pattern_counts: DataFrame, n_labelers: int
) -> tuple[float, ...]:
    """Estimate each labeler's accuracy from rows of ``votes`` and their ``count``.

    Assumes that labelers make independent errors and are no worse than random. There are at most
    ``3 ** n_labelers`` distinct vote patterns, so the iterations run on a single partition.
    """
    vote_counts = pattern_counts.groupBy("votes").agg(F.sum("count").alias("count"))
    labeler_votes = materialize(
        vote_counts.select("*", posexplode("votes").alias("labeler", "vote"))
        .filter("vote <> 0")
        .repartition(1)
    )
    reliabilities = (_PRIOR_RELIABILITY,) * n_labelers
    for _ in range(_MAX_ITERATIONS):
        p_correct = _sigmoid(col("vote") * _dot(col("votes"), _log_odds(reliabilities)))
        expected_correct = (
            F.sum(col("count") * p_correct) + _PRIOR_RELIABILITY * _PRIOR_VOTES
        )
        accuracy = greatest(
            expected_correct / (F.sum("count") + _PRIOR_VOTES), lit(0.5)
        )
        previous, estimates = reliabilities, dict(
            labeler_votes.groupBy("labeler").agg(accuracy).collect()
        )
        reliabilities = tuple(
            estimates.get(i, _PRIOR_RELIABILITY) for i in range(n_labelers)
        )
        if math.dist(previous, reliabilities) < _TOLERANCE:
            break
    return reliabilities


def _log_odds(probabilities: Sequence[float]) -> tuple[float, ...]:
    return tuple(math.log(p / (1 - p)) for p in probabilities)


def _dot(values: Column, weights: Sequence[float]) -> Column:
    terms = transform(lit(list(weights)), lambda weight, i: weight * values[i])
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))
