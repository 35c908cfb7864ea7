"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with FTRL and an elastic-net penalty. Temperature scaling, fitted on a
held-out set, then converts the margins into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, xxhash64

from crosscurrent.llm.batches import (
    map_texts,
    share,
    text_bytes,
    text_or_empty,
    text_slices,
)
from crosscurrent.llm.ftrl import (
    Ftrl,
    LinearModel,
    Objective,
    SparseRows,
    sample_per_label,
    softmax,
)
from crosscurrent.runtime import materialize

UNDETERMINED = "und"
LEARNER = Ftrl(alpha=4.0, beta=0.5, l1=0.02, l2=0.01, epochs=2)

_HASH_BITS = 17
_MAX_NGRAM_LENGTH = 3
_MAX_LANGUAGES = 256
_CALIBRATION_FOLDS = 5
_TEMPERATURES = np.geomspace(1 / 16, 16, 81)
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageClassifier:
    """Linear classifier for up to 256 languages, with at most ``2 ** 17`` weights each."""

    languages: tuple[str, ...]
    idf: np.ndarray | None = None
    model: LinearModel | None = None
    temperature: float = 1.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        return self.model.margins(_tf_idf(self.idf, texts))

    def predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            probabilities = softmax(self.margins(texts)[has_letter] / self.temperature)
            labels[has_letter] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letter] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels), pa.array(scores)], ["lang", "score"]
        )


def char_ngram_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed character 1- to 3-grams of each lowercased, space-padded text."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    joined = text_bytes(padded)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    row_prefixes = np.arange(len(texts), dtype=np.uint32) << _HASH_BITS
    prefixes = row_prefixes.repeat(pc.utf8_length(padded).to_numpy())
    keys = []
    hashed = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashed = (hashed[:-1] * 31 + code_points[offset:]) * np.uint32(0x9E3779B1)
        same_text = prefixes[offset:] == prefixes[: len(hashed)]
        keys.append((prefixes[offset:] | hashed >> (32 - _HASH_BITS))[same_text])
    return SparseRows.count(np.concatenate(keys), len(texts), _HASH_BITS)


def fit_language_classifier(
    documents: DataFrame, max_rows_per_language: int = 3_000, learner: Ftrl = LEARNER
) -> LanguageClassifier:
    """Train a classifier on documents with a non-null ``lang`` and at least one letter.

    Document frequencies are computed over all such documents. The weights and the temperature are
    fitted on the full text of at most ``max_rows_per_language`` rows per language. Rows are not
    deduplicated. With no training data, the classifier labels every text as undetermined.
    """
    labelled = documents.select("doc_id", "lang", text_or_empty()).filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    language_counts = sorted(labelled.groupBy("lang").count().take(_MAX_LANGUAGES + 1))
    if len(language_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values.")
    if not language_counts:
        return LanguageClassifier(())
    languages, counts = zip(*language_counts)
    idf = (
        np.log(
            (1 + sum(counts)) / (1 + _document_frequencies(labelled)), dtype=np.float32
        )
        + 1
    )

    label = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    indexed = labelled.select("doc_id", label.alias("label"), "text")
    sample = materialize(
        sample_per_label(indexed, dict(enumerate(counts)), max_rows_per_language)
    )
    # Exclude rare languages from the holdout set: they need all their examples for training.
    holdout_labels = [
        i for i, count in enumerate(counts) if count >= 2 * _CALIBRATION_FOLDS
    ]
    fold = pmod(xxhash64("doc_id", lit("calibration")), lit(_CALIBRATION_FOLDS))
    is_holdout = (fold == 0) & col("label").isin(holdout_labels)
    targets = np.eye(len(languages), dtype=np.float32)
    objective = Objective(partial(_tf_idf, idf), 1 << _HASH_BITS, softmax, targets)
    fitted = LanguageClassifier(
        languages, idf, learner.fit(sample.filter(~is_holdout), objective)
    )
    return replace(
        fitted, temperature=fit_temperature(sample.filter(is_holdout), fitted)
    )


def fit_temperature(examples: DataFrame, classifier: LanguageClassifier) -> float:
    """Return the temperature that minimises log loss on rows of ``text`` and ``label``.

    As in Platt scaling, the labels are smoothed with a pseudocount of one error. Otherwise a small,
    perfectly classified sample would drive the temperature to zero. Returns 1 for empty input.
    """
    classifier_bc = share(examples.sparkSession, classifier)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in text_slices(batch["text"])):
                margins = classifier_bc.value.margins(chunk["text"])
                label_margin_sum = margins[
                    np.arange(len(chunk)), chunk["label"].to_numpy()
                ].sum()
                log_norms = [
                    np.logaddexp.reduce(margins / t, axis=1).sum()
                    for t in _TEMPERATURES
                ]
                yield pa.record_batch(
                    {
                        "temperature": _TEMPERATURES,
                        "n": np.full(len(_TEMPERATURES), len(chunk)),
                        "labelled": log_norms - label_margin_sum / _TEMPERATURES,
                        "uniform": log_norms
                        - margins.mean(axis=1).sum() / _TEMPERATURES,
                    }
                )

    schema = "temperature double, n long, labelled double, uniform double"
    loss = F.sum("labelled") + F.sum("uniform") / F.sum("n")
    totals = (
        examples.mapInArrow(compute_losses, schema)
        .groupBy("temperature")
        .agg(loss)
        .collect()
    )
    return min(totals, key=lambda row: (row[1], row[0]), default=[1.0])[0]


def with_language(
    documents: DataFrame, classifier: LanguageClassifier, output_col: str = "language"
) -> DataFrame:
    """Add or replace ``output_col``, a struct of the predicted ``lang`` and its ``score``.

    The score is the predicted probability. Each row is classified independently on its full text,
    without a shuffle. Null texts and texts with no letters get ``und`` with score 0. Ties go to
    the language that sorts first.
    """
    return documents.withColumn(
        output_col, _predict_language(documents.sparkSession, classifier)
    )


def filter_by_language_score(
    documents: DataFrame, classifier: LanguageClassifier, min_score: float = 0.5
) -> DataFrame:
    """Return rows with a language score of at least ``min_score``, preserving all columns."""
    return documents.filter(
        _predict_language(documents.sparkSession, classifier)["score"] >= min_score
    )


def _predict_language(spark: SparkSession, classifier: LanguageClassifier) -> Column:
    model_bc = share(spark, classifier)
    return map_texts(
        "text", lambda texts: model_bc.value.predict(texts), "lang string, score double"
    )


def _tf_idf(idf: np.ndarray, texts: pa.Array) -> SparseRows:
    counts = char_ngram_counts(texts)
    values = (1 + np.log(counts.values)) * idf.take(counts.features)
    return counts.with_values(values, np.sqrt(counts.sums(values * values)))


def _document_frequencies(documents: DataFrame) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _HASH_BITS, np.int64)
        for batch in batches:
            for rows in text_slices(batch["text"]):
                counts += np.bincount(
                    char_ngram_counts(batch["text"][rows]).features, None, len(counts)
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = documents.select("text").mapInArrow(
        count_features, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(1 << _HASH_BITS)
    frequencies[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return frequencies
