"""Test histogram packing against best-fit decreasing, and packed token IDs against source texts."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from crosscurrent.llm import queries
from crosscurrent.llm.packing import (
    pack_documents,
    assign_chunks_to_sequences,
    plan_slots,
)
from crosscurrent.llm.tokens import TextEncoder, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_data_folder,
    document_table,
    documents,
    sorted_rows,
    with_doc_ids,
    random_text,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def best_fit_bin_sizes(lengths: list[int], capacity: int) -> list[int]:
    bin_sizes: list[int] = []
    for length in sorted(lengths, reverse=True):
        if candidates := [size for size in bin_sizes if size + length <= capacity]:
            bin_sizes[bin_sizes.index(max(candidates))] += length
        else:
            bin_sizes.append(length)
    return sorted(bin_sizes)


@pytest.mark.parametrize("seed", range(25))
def test_packing_plan_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = [min(40, 1 + int(rng.expovariate(1 / (1 + seed)))) for _ in range(300)]
    bin_sizes, ranks = Counter(), Counter()
    for slots in plan_slots(Counter(lengths), 40):
        assert slots.first_rank == ranks[slots.length]
        ranks[slots.length] += slots.n_pieces
        for sequence_id, position in (
            divmod(i, slots.per_sequence) for i in range(slots.n_pieces)
        ):
            sequence_id += slots.first_sequence
            assert (
                bin_sizes[sequence_id] == slots.first_offset + position * slots.length
            )
            bin_sizes[sequence_id] += slots.length
    assert ranks == Counter(lengths)
    assert sorted(bin_sizes.values()) == best_fit_bin_sizes(lengths, 40)


def test_packing_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 10_000
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_slots({9: 1}, 8)


def test_chunks_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, tmp_path, ids_of
):
    boundary_texts = [" a" * n for n in (2046, 2047, 2048, 4095)]
    rows = EDGE_CASE_ROWS + with_doc_ids(
        [*boundary_texts, *(random_text(n, 9 * n) for n in range(60))]
    )
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(ids_of(text), "<u4")
        boundaries = [
            0,
            *range((len(token_ids) - 1) % 2048 + 1, len(token_ids) + 1, 2048),
        ]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    layout = queries.packing_layout(
        spark, write_data_folder(tmp_path, documents=document_table(rows))
    )
    actual = layout.orderBy("offset").collect()
    sequences = defaultdict(list)
    assert sorted_rows(row[:5] for row in actual) == sorted_rows(expected)
    for row in actual:
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    lengths = [row.length for row in actual]
    assert sorted(map(sum, sequences.values())) == best_fit_bin_sizes(lengths, 2048)


def test_packed_sequences_preserve_token_ids(spark, ids_of):
    texts = [None, *(random_text(n, n) for n in range(30))]
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"), end_id=0)
    chunks = {}
    for sequence in pack_documents(
        documents(spark, with_doc_ids(texts)), encoder, 32
    ).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4")
        assert len(token_ids) == sequence.n_tokens <= 32
        chunk_tokens = np.split(
            token_ids, list(accumulate(chunk.length for chunk in sequence.pieces))
        )
        chunks |= {
            (chunk.doc_id, chunk.piece): tokens
            for chunk, tokens in zip(sequence.pieces, chunk_tokens)
        }
    assert [i for key in sorted(chunks) for i in chunks[key]] == sum(
        map(ids_of, texts), []
    )


def test_equal_length_chunks_are_ranked_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chunks = session.range(6000).selectExpr(
        "id as doc_id", "0 as piece", "3L as length"
    )
    assignments = (
        assign_chunks_to_sequences(chunks, 7)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert {(row.sequence_id, row.offset) for row in assignments} == {
        (sequence_id, offset) for sequence_id in range(3000) for offset in (0, 3)
    }
    assert max(Counter(row.task for row in assignments).values()) < 1500
