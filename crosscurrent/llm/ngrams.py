"""Encode texts as n-grams of integer token ids and assign each n-gram to a partition (cell)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2

from crosscurrent.llm.batches import enumerate_runs, text_slices
from crosscurrent.llm.cells import (
    partition_into_blocks,
    initial_partition_span,
    row_hashes,
)
from crosscurrent.llm.words import NON_SPACE, split_words
from crosscurrent.runtime import materialize

GRAM_SLICE_BYTES = 6 << 20

# End-of-text token id, also used to pad the context at the start of a text.
_END = 0
_SIGN = np.int64(-(2**63))
_MAX_FREQUENT_WORDS = 1 << 20
_SHARES_PER_CELL = 4


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary that maps frequent words to small ids and all other words to a 63-bit hash.

    The lexicon does not affect results. It reduces block size and mitigates skew by spreading the
    n-grams of a frequent context across partitions, in proportion to its rarest word's frequency.
    """

    hashes: np.ndarray
    shares: np.ndarray
    end_share: float
    cells: int

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.hashes)

    @cached_property
    def _fans(self) -> np.ndarray:
        freqs = np.concatenate([[self.end_share], self.shares, [0]])
        return (
            np.ceil(freqs * self.cells * _SHARES_PER_CELL)
            .clip(1, self.cells)
            .astype(np.int64)
        )

    def grams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each word or end token, and the index of its source text."""
        words = split_words(texts, NON_SPACE)
        hashed = words.codes().view(np.int64) | _SIGN
        ranks = self._ranks.get_indexer(hashed)
        tokens = np.insert(
            np.where(ranks < 0, hashed, ranks + 1), words.bounds[1:], _END
        )
        text_idx, position = enumerate_runs(words.counts + 1)
        lagged = (
            np.where(position < lag, _END, np.roll(tokens, lag)) for lag in range(order)
        )
        return np.array(list(lagged)[::-1]), text_idx

    def home(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the id of the single partition that stores each n-gram."""
        contexts, words = ngrams[:-1], ngrams[-1:]
        return (
            self.cell_of(contexts) + self.cell_of(words) % self._fan(contexts)
        ) % self.cells

    def context_cells(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (context index, partition id) pairs for all partitions a context may span."""
        context_idx, salt = enumerate_runs(self._fan(contexts))
        return context_idx, (self.cell_of(contexts)[context_idx] + salt) % self.cells

    def send(self, columns: np.ndarray, cells: np.ndarray) -> pa.RecordBatch:
        return partition_into_blocks(columns, cells, initial_partition_span(self.cells))

    def send_home(self, columns: np.ndarray, ngram_slice: slice) -> pa.RecordBatch:
        """Route each row to the partition that stores the n-gram in ``columns[ngram_slice]``."""
        return self.send(columns, self.home(columns[ngram_slice]))

    def cell_of(self, keys: np.ndarray) -> np.ndarray:
        return ((row_hashes(keys) >> 32) * self.cells >> 32).astype(np.int64)

    def _fan(self, contexts: np.ndarray) -> np.ndarray:
        return self._fans[np.maximum(contexts, -1)].min(axis=0, initial=self.cells)


def frequent_words(texts: DataFrame) -> DataFrame:
    """Return up to ``2 ** 20`` frequent ``word`` hashes with their approximate counts ``n``.

    Word 0 is the end token.
    """
    partial_counts = texts.select("text").mapInArrow(
        _count_repeated_words, "word long, n long"
    )
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    # The histogram has four bins per power of two, so there are fewer than 256 bins to collect.
    bin_id = floor(4 * log2("n"))
    bins = np.array(
        sorted(counts.groupBy(bin_id).count().collect(), reverse=True)
    ).reshape(-1, 2)
    excluded_bins = bins[np.cumsum(bins[:, 1]) > _MAX_FREQUENT_WORDS, 0]
    return counts.where(bin_id > int(excluded_bins.max(initial=-1)))


def build_lexicon(word_counts: DataFrame, cells: int) -> Lexicon:
    table = word_counts.toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    hashes = table["word"].to_numpy()
    counts = table["n"].to_numpy()
    freqs = counts / max(counts.sum(), 1)
    is_word = hashes != _END
    return Lexicon(hashes[is_word], freqs[is_word], freqs[~is_word].sum(), cells)


def _count_repeated_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in (
            batch["text"][rows] for rows in text_slices(batch["text"], GRAM_SLICE_BYTES)
        ):
            distinct, counts = np.unique(
                split_words(texts, NON_SPACE).codes(), return_counts=True
            )
            hashes = distinct.view(np.int64)[counts > 1] | _SIGN
            yield pa.record_batch(
                {
                    "word": np.append(hashes, _END),
                    "n": np.append(counts[counts > 1], len(texts)),
                }
            )
