"""Queries that run each operator on a full table in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from crosscurrent.llm.decontamination import with_overlap
from crosscurrent.llm.language_id import fit_language_classifier, with_language
from crosscurrent.llm.language_model import fit_katz
from crosscurrent.llm.near_duplicates import near_duplicate_groups
from crosscurrent.llm.packing import chunk_documents, assign_chunks_to_sequences
from crosscurrent.llm.personal_data import find_personal_data
from crosscurrent.llm.secret_scan import KNOWN_SECRET_KINDS, with_secrets
from crosscurrent.llm.token_files import read_token_files, write_token_files
from crosscurrent.llm.tokens import TextEncoder, tokenizer_file
from crosscurrent.llm.toxicity import fit_toxicity, with_toxicity
from crosscurrent.llm.vector_search import quantize, top_inner_products
from crosscurrent.runtime import input_bytes, create_scratch_folder

SEQUENCE_TOKENS = 2048

_MIN_BYTES_PER_CORE = 2 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if the files are too small to split across the cores."""
    documents = read_corpus_table(spark, data_dir, "documents")
    max_partitions = input_bytes(documents) // _MIN_BYTES_PER_CORE
    n_cores = spark.sparkContext.defaultParallelism
    return (
        documents.repartition(min(max_partitions, n_cores))
        if 1 < max_partitions < 2 * n_cores
        else documents
    )


def chunks_with_checksums(documents: DataFrame) -> DataFrame:
    """Split documents into chunks that fit a sequence, with token ``ids`` and their CRC-32."""
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return chunk_documents(documents, encoder, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence using best-fit bin packing."""
    chunks = chunks_with_checksums(read_documents(spark, data_dir))
    return assign_chunks_to_sequences(chunks.drop("ids"), SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out of training."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = with_toxicity(documents, fit_toxicity(documents, labels), "score")
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th vector, find the top 10 other vectors by quantized inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    overlap_df = with_overlap(read_documents(spark, data_dir), benchmark, window=10)
    return overlap_df.select("doc_id", "overlap.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in every document."""
    spans_df, _ = find_personal_data(read_documents(spark, data_dir))
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return _span_report(
        spans_df.withColumn("base", certain_spans), ("email", "ip", "card", "phone")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials and high-entropy strings in every document."""
    spans_df = with_secrets(
        read_documents(spark, data_dir).select("doc_id", "text"), "spans"
    )
    known_spans = F.filter("spans", lambda span: span["kind"].isin(*KNOWN_SECRET_KINDS))
    return _span_report(spans_df.withColumn("base", known_spans), KNOWN_SECRET_KINDS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz bigram model trained on 90% of the documents."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=10)
    model = fit_katz(
        documents.filter(~held_out),
        create_scratch_folder(spark, "language-model"),
        order=2,
    )
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as range-coded token ids, then read them back to build an index."""
    path = f"{create_scratch_folder(spark, 'token-ids')}/shards"
    encoder = TextEncoder(tokenizer_file("word_bpe_49k.json"), end_id=1)
    write_token_files(read_corpus_table(spark, data_dir, "documents"), path, encoder)
    return (
        read_token_files(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates.

    Two documents are linked if their SimHash fingerprints are within Hamming distance 3.
    """
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, radius=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a quarter of the documents held out of training."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    return with_language(
        documents, fit_language_classifier(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
    )


QUERIES = (
    language_predictions,
    near_duplicate_classes,
    benchmark_overlap,
    secret_spans,
    personal_data_spans,
    toxicity_scores,
    language_model_scores,
    nearest_embeddings,
    packing_layout,
    token_file_index,
)


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold


def _span_report(spans_df: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Return per-kind counts and a SHA-256 of the ``base`` spans, and all ``spans`` as a string."""

    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    def serialize_spans(spans_col: str) -> Column:
        return array_join(transform(spans_col, format_span), ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return spans_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )
