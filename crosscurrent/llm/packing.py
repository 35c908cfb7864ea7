"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

The planner runs best-fit-decreasing on the number of chunks of each length rather than on
individual documents (after Krell et al., 2021), so the plan size depends only on the capacity.
Chunks are then assigned to their planned slots by their rank among chunks of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from crosscurrent.llm.batches import (
    binary_array,
    lengths_to_offsets,
    enumerate_runs,
    share,
    text_or_empty,
    text_slices,
)
from crosscurrent.llm.tokens import ENCODING_SLICE_BYTES, TextEncoder
from crosscurrent.runtime import (
    limit_arrow_batch_size,
    materialize_as_parquet,
    task_count_for_input,
)

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class Slots(NamedTuple):
    """Slots for ``n_pieces`` equal-length chunks in a run of sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    documents: DataFrame, encoder: TextEncoder, capacity: int
) -> DataFrame:
    """Pack documents into training sequences of at most ``capacity`` tokens.

    See ``chunk_documents``, ``assign_chunks_to_sequences`` and ``assemble_sequences`` for details.
    """
    return assemble_sequences(
        assign_chunks_to_sequences(
            chunk_documents(documents, encoder, capacity), capacity
        )
    )


def chunk_documents(
    documents: DataFrame, encoder: TextEncoder, capacity: int
) -> DataFrame:
    """Encode each document into chunks of ``capacity`` tokens; only its first can be shorter.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian, 32 bits each).
    A null or empty text yields one chunk containing the end token. Every row is encoded, including
    duplicates and rows with a null ``doc_id``. Other columns are ignored.
    """
    limit_arrow_batch_size(documents.sparkSession)
    encoder_bc = share(documents.sparkSession, encoder)

    def encode_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], ENCODING_SLICE_BYTES):
                ids, offsets = encoder_bc.value.encode(batch["text"][rows])
                n_full, remainder = np.divmod(np.diff(offsets) - 1, capacity)
                text_idx, chunk_idx = enumerate_runs(n_full + 1)
                end = remainder[text_idx] + 1 + chunk_idx * capacity
                length = np.minimum(end, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(text_idx),
                        "piece": chunk_idx.astype(np.int32),
                        "start": end - length,
                        "length": length,
                        "ids": binary_array(ids, lengths_to_offsets(length)).cast(
                            pa.binary()
                        ),
                    }
                )

    texts = documents.select(col("doc_id").cast("long"), text_or_empty())
    return texts.mapInArrow(encode_and_chunk, _CHUNKS_SCHEMA)


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Plan best-fit-decreasing bin packing for ``histogram[length]`` chunks of each length.

    Sequences with the same layout form a run, which is filled in one step. Each length splits
    at most one run, so there are at most ``3 * capacity`` runs regardless of the chunk count.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    # Each run is (free space, first sequence id, sequence count). Unused sequences sort last.
    runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_id, size = runs.pop(bisect_left(runs, (length,)))
            per_seq = free_space // length
            n_assigned = min(count - rank, size * per_seq)
            plan.append(
                Slots(
                    length, rank, n_assigned, first_id, per_seq, capacity - free_space
                )
            )
            rank += n_assigned
            n_full, remainder = divmod(n_assigned, per_seq)
            n_partial = int(remainder > 0)
            for n_chunks, n_seqs in (
                (per_seq, n_full),
                (remainder, n_partial),
                (0, size - n_full - n_partial),
            ):
                if n_seqs:
                    insort(runs, (free_space - n_chunks * length, first_id, n_seqs))
                first_id += n_seqs
    return plan


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and have no gaps. Duplicate rows each get a slot, and empty input
    returns no rows. Existing ``sequence_id`` and ``offset`` columns are replaced; all others are
    preserved. Ranks are computed in salted groups to avoid skew, since full-length chunks alone
    can make up most of the rows.
    """
    payload = chunks.drop("sequence_id", "offset")
    salt = pmod(xxhash64("doc_id", "piece"), lit(task_count_for_input(chunks)))
    salted = materialize_as_parquet(
        payload.select("length", salt.alias("salt"), struct("*").alias("row")), "pieces"
    )
    counts = salted.groupBy("length", "salt").count()
    histogram = dict(salted.groupBy("length").count().collect())
    plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(Slots._fields)
    )
    slots = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(Slots._fields, plan.T)))
    )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    rank_offsets = counts.select(
        "length", "salt", (running_count - col("count")).alias("base")
    )
    group_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked = salted.join(rank_offsets, ["length", "salt"]).withColumn(
        "rank", col("base") + row_number().over(group_window) - 1
    )
    return (
        ranked.join(broadcast(slots), "length")
        .withColumn("slot", col("rank") - col("first_rank"))
        .filter("slot >= 0 and slot < n_pieces")
        .selectExpr(
            "row.*",
            "first_sequence + slot div per_sequence as sequence_id",
            "first_offset + slot % per_sequence * length as offset",
        )
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, its ``ids`` and their source ``pieces``."""
    chunk = struct("offset", "doc_id", "piece", "length", "ids")
    grouped = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(chunk)).alias("pieces"),
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
