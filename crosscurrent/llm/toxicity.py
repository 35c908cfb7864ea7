"""Toxicity scores from FTRL-proximal logistic regression on hashed word n-grams and skip-grams."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from crosscurrent.llm.batches import map_texts, share
from crosscurrent.llm.ftrl import (
    Ftrl,
    LinearModel,
    Objective,
    SparseRows,
    sample_per_label,
    sigmoid,
)
from crosscurrent.llm.words import ALPHANUMERIC, hashes, mix_hash64, split_words

_HASH_BITS = 20
_HALF_HASH_SPACE = 1 << (_HASH_BITS - 1)
# Bigrams, and skip-grams that skip one or two words.
_PAIR_DISTANCES = (1, 2, 3)
_PAIR_VALUE = np.float32(0.25)
_STEM_CHARACTERS = 5

LEARNER = Ftrl(alpha=6.0, beta=4.0, l1=4.0, l2=0.01, epochs=8)


def word_features(texts: pa.Array) -> SparseRows:
    """Build hashed presence features for the words, word stems and word pairs in each text.

    Pairs use a separate half of the hash space, so the many rare pairs cannot collide with words.
    Values are scaled down by the fourth root of the text length, which stops long texts from
    dominating training while preserving the signal from a few words within them.
    """
    words = split_words(texts, ALPHANUMERIC)
    encoded = words.values.dictionary_encode()
    vocab = encoded.dictionary.cast(pa.large_string())
    vocab_indices = encoded.indices.to_numpy()
    stems = pc.utf8_slice_codeunits(vocab, 0, _STEM_CHARACTERS).cast(pa.large_binary())
    word_hashes = hashes(encoded.dictionary)[vocab_indices]
    row_keys = words.owners.astype(np.uint32) << _HASH_BITS
    keys = [
        row_keys | _hash_bucket(word_hashes),
        row_keys | _hash_bucket(hashes(stems))[vocab_indices],
    ]
    for distance in _PAIR_DISTANCES:
        pairs = _hash_bucket(
            mix_hash64(word_hashes[:-distance] + distance) + word_hashes[distance:]
        )
        keys.append(
            (row_keys[distance:] | _HALF_HASH_SPACE | pairs)[
                row_keys[:-distance] == row_keys[distance:]
            ]
        )
    feature_counts = SparseRows.count(np.concatenate(keys), len(texts), _HASH_BITS)
    values = np.where(feature_counts.features < _HALF_HASH_SPACE, 1, _PAIR_VALUE)
    return feature_counts.with_values(values, ((words.counts + 50) / 200) ** 0.25)


def _hash_bucket(hash_values: np.ndarray) -> np.ndarray:
    return hash_values.astype(np.uint32) & (_HALF_HASH_SPACE - 1)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 12_000,
    learner: Ftrl = LEARNER,
) -> LinearModel:
    """Fit a ``labels.toxic`` classifier on up to ``max_rows_per_class`` full documents per class.

    The intercept is corrected for the class sampling rates. Labels other than 0 and 1, null ids
    and extra columns are ignored. Rows are deduplicated by id: a document is toxic if any of its
    labels is, and its last text in sort order is used. Without labels every score is 0.5.
    """
    valid_labels = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("label"))
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    if not class_counts:
        return LinearModel(
            1 << _HASH_BITS, np.zeros(0, int), np.zeros((0, 1)), np.zeros(1)
        )
    sampled_labels = broadcast(
        sample_per_label(valid_labels, class_counts, max_rows_per_class)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    targets = np.array([[0], [1]], np.float32)
    model = learner.fit(
        examples, Objective(word_features, 1 << _HASH_BITS, sigmoid, targets)
    )
    clean_rate, toxic_rate = (
        min(1, max_rows_per_class / class_counts.get(label, 1)) for label in (0, 1)
    )
    return replace(model, intercept=model.intercept + np.log(clean_rate / toxic_rate))


def with_toxicity(
    documents: DataFrame, model: LinearModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that the full text is toxic.

    Rows are scored independently from their text, without a shuffle. Null texts and texts with no
    words get the intercept-only score.
    """
    shared_model = share(documents.sparkSession, model)

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(shared_model.value.margins(word_features(texts))[:, 0]))

    return documents.withColumn(output_col, map_texts("text", score_texts, "double"))
