"""Five-stage pipeline that turns raw documents into token ids packed into training sequences.

Each stage takes the session, the documents output by the previous stage, and the data directory.
All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from crosscurrent.llm.decontamination import decontaminate
from crosscurrent.llm.language_id import (
    fit_language_classifier,
    filter_by_language_score,
)
from crosscurrent.llm.near_duplicates import drop_near_duplicates
from crosscurrent.llm.packing import assign_chunks_to_sequences
from crosscurrent.llm.queries import (
    SEQUENCE_TOKENS,
    chunks_with_checksums,
    read_corpus_table,
    read_documents,
)
from crosscurrent.llm.secret_scan import redact_secrets
from crosscurrent.runtime import materialize_as_parquet


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop low-scoring documents."""
    return filter_by_language_score(docs, fit_language_classifier(docs), min_score=0.5)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _recompute_n_chars(
        decontaminate(docs, benchmark, window=10, max_coverage=0.5)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and high-entropy strings with a placeholder."""
    return _recompute_n_chars(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each chunk a position in a training sequence."""
    return assign_chunks_to_sequences(chunks_with_checksums(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
