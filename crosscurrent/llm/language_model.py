"""A Katz backoff language model of any order, stored in partitioned tables (Katz, 1987).

``P(w | h)`` is the Good-Turing discounted count of ``h w`` over the count of ``h`` if that n-gram
was seen, and otherwise ``backoff(h) * P(w | h without its first word)``. Unigrams back off to the
unknown word. ``backoff(h)`` is the probability mass freed by discounting in ``h``, over the mass
that the shorter context assigns to words never seen after ``h``, so every distribution sums to one.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended to each.
N-grams are not pruned, and the n-gram tables are never broadcast or collected. The ``cell``
column holds the partition id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from crosscurrent.llm.batches import (
    lengths_to_offsets,
    share,
    text_or_empty,
    text_slices,
)
from crosscurrent.llm.cells import (
    BLOCKS,
    iter_blocks,
    repartition_blocks,
    lookup_hashes,
    iter_row_chunks,
    compress_block,
    split_blocks_by_partition,
    row_hashes,
    sum_by_key,
    sum_blocks_by_key,
    unpack,
    checkpoint_blocks,
)
from crosscurrent.llm.ngrams import (
    GRAM_SLICE_BYTES,
    Lexicon,
    build_lexicon,
    frequent_words,
)
from crosscurrent.runtime import input_bytes, task_count

# Counts above this threshold are considered reliable and are not discounted.
_MAX_DISCOUNTED_COUNT = 5
_INPUT_BYTES_PER_PARTITION = 12 << 20
# Use fixed-point values so that sums do not depend on the aggregation order.
_COUNT_UNIT = 2.0**-26
_PROBABILITY_UNIT = 2.0**-62
_SCORE_UNIT = 2.0**-34

_NGRAM_PARTITIONS_SCHEMA = f"{BLOCKS}, tokens long, types long, rare array<long>"
_ROUTED_BLOCKS_SCHEMA = f"{BLOCKS}, settled boolean"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)
_GRAMS, _CONTEXTS, _REQUESTS = range(3)


def good_turing_discounts(count_freqs: np.ndarray) -> np.ndarray:
    """Return the discounts to subtract from counts of 0, 1, ... 5 and above.

    ``count_freqs[r]`` is the number of n-grams that occur r times. Where these counts of counts
    are too irregular for Katz's formula, the discount falls back to 0.5.
    """
    counts = np.arange(1, _MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (_MAX_DISCOUNTED_COUNT + 1) * count_freqs[-1] / count_freqs[1]
        discount = (counts - (counts + 1) * count_freqs[2:] / count_freqs[1:-1]) / (
            1 - correction
        )
    discount = np.round(discount / _COUNT_UNIT) * _COUNT_UNIT
    return np.pad(
        np.where(
            (correction < 1) & (0 < discount) & (discount < counts), discount, 0.5
        ),
        1,
    )


@dataclass(frozen=True)
class _NgramPartition:
    """One partition of an n-gram order: n-gram counts, context totals and backoff weights."""

    grams: np.ndarray
    contexts: np.ndarray
    discounts: np.ndarray

    def counts(self, ngrams: np.ndarray) -> np.ndarray:
        return _lookup_keys(self.grams, ngrams)[0]

    def factors(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a seen mask and each n-gram's log10 probability (backoff weight if unseen)."""
        counts = self.counts(ngrams)
        totals, weights = _lookup_keys(self.contexts, ngrams[:-1])
        seen, factors = counts > 0, weights.view(float)
        discounted_counts = counts[seen] - self.discounts.take(
            counts[seen], mode="clip"
        )
        factors[seen] = np.log10(discounted_counts / totals[seen])
        return seen, factors


_LookupHandler = Callable[[_NgramPartition, np.ndarray], Iterator[pa.RecordBatch]]


class _OrderTables:
    """Stored tables and per-partition summary statistics for one n-gram order."""

    def __init__(self, spark: SparkSession, path: str, n: int, cells: int):
        self.n = n
        self.folder = f"{path}/order={n}"
        self._spark = spark
        self.grams = spark.read.schema(_NGRAM_PARTITIONS_SCHEMA).parquet(
            f"{self.folder}/grams"
        )
        token_counts = np.zeros(cells, np.int64)
        count_freqs = np.zeros(_MAX_DISCOUNTED_COUNT + 2)
        self.types = 0
        for row in self.grams.drop("block").collect():
            token_counts[row.cell] = row.tokens
            count_freqs += row.rare
            self.types += row.types
        self.tokens = int(token_counts.sum())
        self.discounts = good_turing_discounts(count_freqs)
        self._copies = np.ceil(
            (token_counts + 1) / (2 * token_counts.mean() + 1)
        ).astype(np.int64)

    def ask(
        self, requests: DataFrame, handler: _LookupHandler, schema: str
    ) -> DataFrame:
        """Co-partition lookup requests with the tables and stream them through ``handler``.

        To mitigate skew, a partition with a very frequent n-gram is replicated across tasks in
        proportion to its token count.
        """
        n = self.n
        discounts = self.discounts
        offsets = lengths_to_offsets(self._copies)

        def process_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tables = [np.zeros((n + 1, 0), np.int64)] * 2
            rows = chain.from_iterable(
                zip(b["role"].tolist(), iter_blocks([b])) for b in batches
            )
            for role, group in groupby(rows, itemgetter(0)):
                for columns in iter_row_chunks(map(itemgetter(1), group)):
                    if role == _REQUESTS:
                        yield from handler(_NgramPartition(*tables, discounts), columns)
                    else:
                        tables[role] = columns

        routing = {
            "cell": np.arange(len(self._copies)),
            "first": offsets[:-1],
            "copies": self._copies,
        }
        contexts = self._spark.read.schema(BLOCKS).parquet(f"{self.folder}/contexts")
        requests = split_blocks_by_partition(requests, len(self._copies))
        ngrams, contexts, requests = (
            blocks.select("cell", "block", lit(role).alias("role"))
            for role, blocks in (
                (_GRAMS, self.grams),
                (_CONTEXTS, contexts),
                (_REQUESTS, requests),
            )
        )
        one_copy = array(pmod(xxhash64("block"), col("copies")))
        all_copies = sequence(lit(0), col("copies") - 1)
        return (
            ngrams.union(contexts)
            .union(requests)
            .join(broadcast(self._spark.createDataFrame(pa.table(routing))), "cell")
            .withColumn(
                "copy",
                explode(when(col("role") == _REQUESTS, one_copy).otherwise(all_copies)),
            )
            .select(
                "role", "block", (col("first") + col("copy")).cast("int").alias("slot")
            )
            .repartitionById(int(offsets[-1]), col("slot"))
            .sortWithinPartitions("role")
            .mapInArrow(process_requests, schema)
        )


class KatzModel:
    """A Katz backoff model loaded from the ``path`` written by ``fit_katz``."""

    def __init__(self, spark: SparkSession, path: str):
        order, self._cells = spark.read.parquet(f"{path}/shape").first()
        self._lexicon = _read_lexicon(spark, path, self._cells)
        self._orders = [
            _OrderTables(spark, path, n, self._cells) for n in range(1, order + 1)
        ]
        self.n_tokens, self.n_types = self._orders[0].tokens, self._orders[0].types

    def score(self, documents: DataFrame, smoothing: float = 0.1) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` per ``doc_id``.

        ``score`` is the log10 probability of the whole text. Each token is looked up at the
        highest order first, and only misses back off to the next order. ``unigram_score`` is a
        baseline that uses word counts alone, with ``smoothing`` added to each.

        A null or empty text is one end token. Rows that share an id are scored separately and
        summed, rows with a null id are dropped, and other columns are ignored.
        """
        texts = documents.select(col("doc_id").cast("long"), text_or_empty()).dropna()
        mass = self.n_tokens + smoothing * (self.n_types + 1)
        unigrams = texts.mapInArrow(
            partial(_build_lookup_requests, self._lexicon, 1), BLOCKS
        )
        score_unigrams = partial(_score_smoothed, self._lexicon, smoothing, mass)
        partial_scores = checkpoint_blocks(
            self._orders[0].ask(unigrams, score_unigrams, BLOCKS)
        )
        pending = texts.mapInArrow(
            partial(_build_lookup_requests, self._lexicon, len(self._orders)), BLOCKS
        )
        for order in reversed(self._orders):
            routed = checkpoint_blocks(
                order.ask(
                    pending, partial(_back_off, self._lexicon), _ROUTED_BLOCKS_SCHEMA
                )
            )
            partial_scores = partial_scores.union(
                routed.filter("settled").drop("settled")
            )
            pending = routed.filter("not settled")
        return repartition_blocks(partial_scores, self._cells).mapInArrow(
            _sum_document_scores, _SCORES_SCHEMA
        )


def fit_katz(documents: DataFrame, path: str, order: int = 2) -> KatzModel:
    """Count all n-grams up to ``order`` in every ``text`` and write the model to a new directory.

    Only the highest order is counted from the texts; each lower order is aggregated from the one
    above. Null texts are treated as empty, and rows are not deduplicated. A model fitted on empty
    input contains only the unknown word, so it assigns every text a probability of one.
    """
    spark = documents.sparkSession
    texts = documents.select(text_or_empty())
    n_partitions = max(
        task_count(spark),
        math.ceil(input_bytes(documents) / _INPUT_BYTES_PER_PARTITION),
    )
    frequent_words(texts).write.parquet(f"{path}/lexicon")
    lexicon = _read_lexicon(spark, path, n_partitions)
    lower_order = None
    counts = texts.mapInArrow(partial(_count_ngrams, lexicon, order), BLOCKS)
    for n in range(order, 0, -1):
        ngrams = repartition_blocks(counts, n_partitions).mapInArrow(
            partial(_merge_counts, n), _NGRAM_PARTITIONS_SCHEMA
        )
        checkpointed = checkpoint_blocks(ngrams, f"{path}/order={n}/grams")
        counts = checkpointed.select("block").mapInArrow(
            partial(_count_suffixes, lexicon), BLOCKS
        )
    for n in range(1, order + 1):
        current_order = _OrderTables(spark, path, n, n_partitions)
        masses = _context_masses(lexicon, current_order, lower_order)
        contexts = repartition_blocks(masses, n_partitions).mapInArrow(
            partial(_compute_backoff_weights, n), BLOCKS
        )
        checkpoint_blocks(contexts, f"{current_order.folder}/contexts")
        lower_order = current_order
    metadata = spark.range(1, numPartitions=1).select(lit(order), lit(n_partitions))
    metadata.toDF("order", "cells").write.parquet(f"{path}/shape")
    return KatzModel(spark, path)


def _read_lexicon(spark: SparkSession, path: str, cells: int) -> Broadcast:
    word_counts = spark.read.schema("word long, n long").parquet(f"{path}/lexicon")
    return share(spark, build_lexicon(word_counts, cells))


def _lookup_keys(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the table's value columns for each key, or zeros for a missing key."""
    rows = lookup_hashes(row_hashes(table[: len(keys)]), row_hashes(keys))
    return np.pad(table[len(keys) :], ((0, 0), (0, 1))).take(rows, axis=1)


def _to_fixed_point(values: np.ndarray, unit: float) -> np.ndarray:
    return np.rint(values / unit).astype(np.int64)


def _count_ngrams(
    lexicon: Broadcast, n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["text"], GRAM_SLICE_BYTES):
            ngrams, text_idx = lexicon.value.grams(batch["text"][rows], n)
            counts = sum_by_key(np.vstack([ngrams, np.ones_like(text_idx)]), n)
            yield lexicon.value.send_home(counts, slice(n))


def _count_suffixes(
    lexicon: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Derive lower-order counts by dropping the first word of each n-gram.

    Every token ends exactly one n-gram of each order, so no counts are lost.
    """
    for counts in map(unpack, iter_blocks(batches)):
        yield lexicon.value.send_home(
            sum_by_key(counts[1:], len(counts) - 2), slice(-1)
        )


def _merge_counts(
    n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for partition_id, counts in _aggregate_partition(batches, n):
        count_freqs = np.bincount(
            counts[n][counts[n] <= _MAX_DISCOUNTED_COUNT + 1],
            None,
            _MAX_DISCOUNTED_COUNT + 2,
        )
        stats = {
            "tokens": [counts[n].sum()],
            "types": [counts.shape[1]],
            "rare": [count_freqs],
        }
        yield pa.record_batch(
            {"cell": partition_id, "block": [compress_block(counts)], **stats}
        )


def _aggregate_partition(
    batches: Iterator[pa.RecordBatch], n_keys: int
) -> Iterator[tuple]:
    """Yield a partition's single ``cell`` id and its sums by key, or nothing if it is empty."""
    if (first := next(batches, None)) is not None:
        yield first["cell"][:1], sum_blocks_by_key(
            iter_blocks(chain([first], batches)), n_keys
        )


def _context_masses(
    lexicon: Broadcast, order: _OrderTables, lower_order: _OrderTables | None
) -> DataFrame:
    """Return per-context partial sums of counts, discounts and lower-order probability mass."""
    n, discounts = order.n, order.discounts

    def sum_by_context(counts: np.ndarray, lower_probs: np.ndarray) -> pa.RecordBatch:
        discount = _to_fixed_point(discounts.take(counts[n], mode="clip"), _COUNT_UNIT)
        columns = [
            counts[: n - 1],
            counts[n],
            discount,
            _to_fixed_point(lower_probs, _PROBABILITY_UNIT),
        ]
        sums = sum_by_key(np.vstack(columns), n - 1)
        context_idx, partition_ids = lexicon.value.context_cells(sums[: n - 1])
        return lexicon.value.send(sums[:, context_idx], partition_ids)

    def sum_unigram_masses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for counts in map(unpack, iter_blocks(batches)):
            yield sum_by_context(counts, np.zeros(counts.shape[1]))

    def route_by_suffix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in map(unpack, iter_blocks(batches)):
            yield lexicon.value.send_home(counts, slice(1, n))

    def sum_ngram_masses(
        cell: _NgramPartition, counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        yield sum_by_context(counts, 10 ** cell.factors(counts[1:n])[1])

    blocks = order.grams.select("block")
    if lower_order is None:
        return blocks.mapInArrow(sum_unigram_masses, BLOCKS)
    return lower_order.ask(
        blocks.mapInArrow(route_by_suffix, BLOCKS), sum_ngram_masses, BLOCKS
    )


def _compute_backoff_weights(
    n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for partition_id, sums in _aggregate_partition(batches, n - 1):
        total, discount, lower_mass = sums[n - 1 :]
        # Give contexts with no discounted counts a pseudocount of one to reserve backoff mass.
        pseudocount = discount == 0
        backoff_mass = (discount * _COUNT_UNIT + pseudocount) / (total + pseudocount)
        unseen_mass = (
            np.maximum(int(1 / _PROBABILITY_UNIT) - lower_mass, 1) * _PROBABILITY_UNIT
        )
        weights = np.log10(backoff_mass / unseen_mass).view(np.int64)
        contexts = np.vstack([sums[: n - 1], total + pseudocount, weights])
        yield pa.record_batch(
            {"cell": partition_id, "block": [compress_block(contexts)]}
        )


def _build_lookup_requests(
    lexicon: Broadcast, n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of (n-gram, document id, count) lookup requests."""
    for batch in batches:
        for chunk in (
            batch[rows] for rows in text_slices(batch["text"], GRAM_SLICE_BYTES)
        ):
            ngrams, text_idx = lexicon.value.grams(chunk["text"], n)
            columns = [
                ngrams,
                chunk["doc_id"].to_numpy()[text_idx],
                np.ones_like(text_idx),
            ]
            requests = sum_by_key(np.vstack(columns), n + 1)
            yield lexicon.value.send_home(requests, slice(n))


def _route_to_documents(
    lexicon: Lexicon, doc_ids: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    sums = sum_by_key(np.vstack([doc_ids, *values]), 1)
    return lexicon.send(sums, lexicon.cell_of(sums[:1]))


def _score_smoothed(
    lexicon: Broadcast,
    smoothing: float,
    mass: float,
    cell: _NgramPartition,
    asked: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    counts, (doc_ids, freqs) = cell.counts(asked[:-2]), asked[-2:]
    scores = _to_fixed_point(freqs * np.log10((counts + smoothing) / mass), _SCORE_UNIT)
    yield _route_to_documents(
        lexicon.value, doc_ids, freqs, freqs * (counts > 0), scores, 0 * freqs
    )


def _back_off(
    lexicon: Broadcast, cell: _NgramPartition, asked: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Run one backoff step, emitting partial scores and lower-order requests for unseen n-grams."""
    (seen, factors), (doc_ids, freqs) = cell.factors(asked[:-2]), asked[-2:]
    scores = _to_fixed_point(freqs * factors, _SCORE_UNIT)
    partial_scores = _route_to_documents(
        lexicon.value, doc_ids, np.zeros((3, len(freqs)), np.int64), scores
    )
    yield partial_scores.append_column("settled", pa.repeat(True, len(partial_scores)))
    suffixes = asked[1:, ~seen]
    if len(suffixes) > 2:
        pending = lexicon.value.send_home(
            sum_by_key(suffixes, len(suffixes) - 1), slice(-2)
        )
        yield pending.append_column("settled", pa.repeat(False, len(pending)))


def _sum_document_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, (doc_ids, n_tokens, n_known, unigram_score, score) in _aggregate_partition(
        batches, 1
    ):
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": n_tokens,
                "n_known": n_known,
                "unigram_score": unigram_score * _SCORE_UNIT,
                "score": score * _SCORE_UNIT,
            }
        )
