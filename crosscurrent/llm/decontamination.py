"""Find and remove passages of benchmark items using a word-level suffix automaton.

Texts are compared as alphanumeric words with A to Z lowercased, so matching ignores changes in
case, spacing and punctuation. The corpus is streamed through the automaton without a shuffle.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    concat,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from crosscurrent.llm.batches import map_texts, share, text_bytes, text_or_empty
from crosscurrent.llm.spans import covered_length, replace_spans
from crosscurrent.llm.suffix_automaton import SuffixAutomaton
from crosscurrent.llm.words import ALPHANUMERIC, Words, split_words
from crosscurrent.runtime import materialize_as_parquet

_SPAN = pa.struct(
    [(name, pa.int32()) for name in ("first_word", "end_word", "start", "end")]
)
_OVERLAP = pa.struct(
    [
        ("n_words", pa.int64()),
        ("longest_match", pa.int64()),
        ("spans", pa.list_(_SPAN)),
        ("items", pa.list_(pa.string())),
    ]
)


class BenchmarkIndex:
    """A suffix automaton over benchmark items, with their windows indexed by state.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter.
    """

    def __init__(self, items: Sequence[tuple[str, str]], window: int):
        words = split_words(
            pa.array([text for _, text in items], pa.large_string()), ALPHANUMERIC
        )
        encoded = words.values.dictionary_encode()
        symbols = encoded.indices.to_numpy().astype(np.int64)
        sequences = [part.tolist() for part in np.split(symbols, words.bounds[1:-1])]
        self._vocabulary = encoded.dictionary
        self._pairs = pa.array(np.unique(_pair_keys(symbols)))
        self._shortest = int(words.counts[words.counts > 0].min(initial=window))
        self._automaton = automaton = SuffixAutomaton(sequences)
        links = automaton.links
        lengths = automaton.lengths
        states_by_length = np.argsort(lengths)[1:].tolist()

        window_states = array("i", range(len(links)))
        for state in states_by_length:
            if lengths[links[state]] >= window:
                window_states[state] = window_states[links[state]]
        postings = {
            (window_states[state], min(length, window), item_idx)
            for item_idx, sequence in enumerate(sequences)
            for state, length in automaton.stream(sequence)
            if length >= min(len(sequence), window)
        }
        states, sizes, item_indices = (
            np.array(sorted(postings), np.int64).reshape(-1, 3).T
        )
        # Deduplicate windows in state order; each maps to a contiguous range of item indices.
        _, starts = np.unique(states * (window + 1) + sizes, return_index=True)
        self._item_ids = [item_id for item_id, _ in items]
        self._owners = item_indices.astype(np.int32)
        self._first_owner = np.append(starts, len(item_indices))
        self._sizes = array("i", sizes[starts])
        self._first_window = array(
            "i", np.searchsorted(states[starts], range(len(links) + 1))
        )
        self._marked_suffix = array("i", range(len(links)))
        for state in states_by_length:
            if self._first_window[state] == self._first_window[state + 1]:
                self._marked_suffix[state] = self._marked_suffix[links[state]]

    def overlaps(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC)
        symbols = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        ranges: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
        windows: list[set[int]] = [set() for _ in range(len(texts))]
        longest_match = [0] * len(texts)
        for text_idx, start, stop in self._stretches(symbols.astype(np.int64), words):
            matches = self._automaton.stream(symbols[start:stop].tolist())
            for end, (state, length) in enumerate(matches, start + 1):
                for window in self._windows_ending(state, length):
                    windows[text_idx].add(window)
                    _add_range(ranges[text_idx], end - self._sizes[window], end)
                    longest_match[text_idx] = max(longest_match[text_idx], length)
        rows = zip(
            words.counts,
            longest_match,
            _ranges_to_spans(ranges, texts, words),
            map(self._items, windows),
        )
        return pa.array(list(rows), _OVERLAP)

    def _stretches(
        self, symbols: np.ndarray, words: Words
    ) -> Iterator[tuple[int, int, int]]:
        """Return the text index and word range of each segment long enough to contain a window.

        A match cannot span a bigram that occurs in no item, so a new segment starts there.
        """
        continues_segment = np.zeros(len(symbols) + 1, bool)
        in_vocab_idx = np.flatnonzero((symbols[:-1] >= 0) & (symbols[1:] >= 0))
        is_known_bigram = pc.is_in(
            pa.array(_pair_keys(symbols)[in_vocab_idx]), self._pairs
        )
        continues_segment[in_vocab_idx + 1] = is_known_bigram.to_numpy(
            zero_copy_only=False
        )
        continues_segment[words.bounds] = False
        bounds = np.flatnonzero(~continues_segment)
        is_candidate = (np.diff(bounds) >= self._shortest) & (symbols[bounds[:-1]] >= 0)
        starts = bounds[:-1][is_candidate]
        stops = bounds[1:][is_candidate]
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        return zip(text_indices.tolist(), starts.tolist(), stops.tolist())

    def _windows_ending(self, state: int, length: int) -> Iterator[int]:
        while state := self._marked_suffix[state]:
            for window in range(
                self._first_window[state], self._first_window[state + 1]
            ):
                if self._sizes[window] <= length:
                    yield window
            state = self._automaton.links[state]

    def _items(self, windows: set[int]) -> list[str]:
        postings = (
            self._owners[self._first_owner[w] : self._first_owner[w + 1]]
            for w in windows
        )
        return list(
            {self._item_ids[item_idx] for indices in postings for item_idx in indices}
        )


def _pair_keys(symbols: np.ndarray) -> np.ndarray:
    return symbols[:-1] << 32 | symbols[1:]


def _add_range(ranges: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a range, merging overlapping or adjacent ones; no earlier range may end after it."""
    while ranges and ranges[-1][1] >= start:
        start = min(start, ranges.pop()[0])
    ranges.append((start, end))


def _ranges_to_spans(
    ranges: list[list[tuple[int, int]]], texts: pa.Array, words: Words
) -> Iterator[list]:
    """Convert batch-level word ranges to word and code point offsets within each text."""
    data, bounds = text_bytes(texts)
    for text_idx, text_ranges in enumerate(ranges):
        if not text_ranges:
            yield []
            continue
        starts, ends = np.array(text_ranges).T
        first_byte = bounds[text_idx]
        first_word = words.bounds[text_idx]
        char_starts = first_byte + np.flatnonzero(
            data[first_byte : bounds[text_idx + 1]] & 0xC0 != 0x80
        )
        char_bounds = np.searchsorted(
            char_starts, [words.starts[starts], words.ends[ends - 1]]
        )
        yield list(zip(starts - first_word, ends - first_word, *char_bounds))


def with_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    output_col: str = "overlap",
    index_characters: int = 4_000_000,
) -> DataFrame:
    """Add or replace ``output_col``, a struct describing each full text's benchmark overlap.

    Its fields are ``n_words``; ``n_hit``, the number of words covered by matched windows; the
    ``spans`` of those words; ``items``, the ids of the matched items as sorted strings; and
    ``longest_match``, the most consecutive words shared with one item, ending at a window's end.

    Rows are evaluated independently, and a null text has no words. Items without an id or without
    words are ignored, and items that share an id count as one. An automaton holds at most
    ``index_characters`` of items, or one longer item; a larger benchmark is split into chunks,
    takes one pass over the corpus per chunk and gives the same result.
    """
    spark = documents.sparkSession
    overlaps_df = documents.drop(output_col).select(
        struct("*").alias("row"), F.array().alias("parts")
    )
    for chunk_idx, items in enumerate(_chunk_benchmark(benchmark, index_characters)):
        if chunk_idx:
            overlaps_df = materialize_as_parquet(overlaps_df, "overlaps")
        chunk_overlap = _overlap_column(
            spark, BenchmarkIndex(items, window), col("row.text")
        )
        overlaps_df = overlaps_df.withColumn(
            "parts", concat("parts", F.array(chunk_overlap))
        )
    merged_df = overlaps_df.select(
        "row",
        col("parts")[0]["n_words"].alias("n_words"),
        array_max("parts.longest_match").alias("longest_match"),
        sort_array(flatten("parts.spans")).alias("spans"),
        sort_array(array_distinct(flatten("parts.items"))).alias("items"),
    )
    n_hit = (
        covered_length(col("spans"), "first_word", "end_word")
        .cast("long")
        .alias("n_hit")
    )
    overlap = struct("n_words", n_hit, "spans", "items", "longest_match")
    return merged_df.select("row.*", overlap.alias(output_col))


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
) -> DataFrame:
    """Remove benchmark matches of ``window`` or more words, and full matches of shorter items.

    Each match is replaced with a newline. A document is dropped if more than ``max_coverage`` of
    its words match. All other rows, including null texts, and all other columns are unchanged.
    """
    overlaps_df = with_overlap(
        documents.select(struct("*").alias("row"), "text"), benchmark, window
    )
    clean_text = replace_spans(col("text"), col("overlap.spans"), lambda _: lit("\n"))
    within_limit = col("overlap.n_hit") <= max_coverage * col("overlap.n_words")
    # Avoid a filter here: predicate pushdown would run the matching twice.
    return overlaps_df.select(
        inline(when(within_limit, F.array(col("row").withField("text", clean_text))))
    )


def _overlap_column(spark: SparkSession, index: BenchmarkIndex, text: Column) -> Column:
    broadcast_index = share(spark, index)
    result_type = from_arrow_type(_OVERLAP).simpleString()
    return map_texts(
        text, lambda texts: broadcast_index.value.overlaps(texts), result_type
    )


def _chunk_benchmark(
    benchmark: DataFrame, max_chars: int
) -> Iterator[list[tuple[str, str]]]:
    items = benchmark.select(col("item_id").cast("string"), text_or_empty()).dropna()
    chunk, n_chars = [], 0
    for item_id, text in items.toLocalIterator():
        if chunk and n_chars + len(text) > max_chars:
            yield chunk
            chunk, n_chars = [], 0
        chunk.append((item_id, text))
        n_chars += len(text) + 1
    yield chunk
