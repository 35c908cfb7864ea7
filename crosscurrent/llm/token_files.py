"""Read and write a corpus as compressed token ids, sorted by ascending ``doc_id``.

Each shard is one file covering a range of documents. Each row holds a range-coded block of whole
documents (see ``range_coder``) along with their ids and lengths. Parquet serves only as the
container format, so that Spark can commit, list and split the files on any storage backend.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from crosscurrent.llm.batches import (
    binary_array,
    lengths_to_offsets,
    share,
    text_or_empty,
    text_slices,
    write_blocks,
)
from crosscurrent.llm.range_coder import CorruptBlockError, decode_block, encode_block
from crosscurrent.llm.tokens import ENCODING_SLICE_BYTES, TextEncoder
from crosscurrent.runtime import task_count_for_input

_BLOCKS_SCHEMA = (
    "shard int, start_in_shard long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "block binary"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    documents: DataFrame,
    path: str,
    encoder: TextEncoder,
    block_text_bytes: int = ENCODING_SLICE_BYTES,
    mode: str = "errorifexists",
) -> None:
    """Encode every document and write blocks that each cover up to ``block_text_bytes`` of text.

    A larger document gets its own block, and null or empty text encodes to just the end token.
    Null ids sort first; rows with duplicate ids are all written, ordered by text. Other columns
    are ignored, and empty input produces files with no blocks.
    """
    shared_encoder = share(documents.sparkSession, encoder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for row_slice in text_slices(batch["text"], block_text_bytes):
                ids, offsets = shared_encoder.value.encode(batch["text"][row_slice])
                doc_ids = batch["doc_id"][row_slice]
                yield pa.record_batch(
                    {
                        "shard": batch["shard"][:1],
                        "start_in_shard": [tokens_written],
                        "n_tokens": [len(ids)],
                        "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                        "lengths": [np.diff(offsets)],
                        "block": [encode_block(ids)],
                    }
                )
                tokens_written += len(ids)

    sorted_documents = (
        documents.select(col("doc_id").cast("long"), text_or_empty())
        .repartitionByRange(task_count_for_input(documents), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", spark_partition_id())
    )
    write_blocks(
        sorted_documents.mapInArrow(encode_batches, _BLOCKS_SCHEMA), path, mode
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode and verify every block, returning ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` are 32-bit little-endian integers.
    A corrupt block fails the job. The running sum and broadcast involve only one row per shard.
    """
    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(path)
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - col("size")
    blocks_with_offsets = blocks.join(
        broadcast(shard_sizes.select("shard", shard_offset.alias("before"))), "shard"
    )
    return blocks_with_offsets.select(
        (col("before") + col("start_in_shard")).alias("start"),
        "doc_ids",
        "lengths",
        "block",
    ).mapInArrow(_decode_batches, _DOCUMENTS_SCHEMA)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            ids = decode_block(block.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "The documents' lengths do not add up to the block's."
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": binary_array(ids, offsets).cast(pa.binary()),
                }
            )
