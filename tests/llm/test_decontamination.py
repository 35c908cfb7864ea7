"""Test the suffix automaton and overlap report against brute-force n-gram matching."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest

from crosscurrent.llm import queries
from crosscurrent.llm.decontamination import BenchmarkIndex, decontaminate, with_overlap
from crosscurrent.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    benchmark_table,
    write_data_folder,
    document_table,
    documents,
    sorted_rows,
    lower_ascii,
    with_doc_ids,
    random_text,
)
from tests.observing import physical_plan

# The benchmark items are synthetic.
QUESTION = (
    "Which café on the left bank of the river sold 12 loaves before noon, and why?"
)
ITEMS = [
    (2, QUESTION),
    (10, QUESTION.upper().replace("É", "é")),
    (10, "two words"),
    (3, LONG_TEXT[-300:]),
    (4, "..."),
    (5, None),
    (None, "one"),
]


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def brute_force_matches(
    text: str | None, items: list, window_size: int
) -> tuple[int, set[int], list[str]]:
    item_ids_by_ngram: dict[tuple, set[str]] = {}
    for item_id, item_words in (
        (i, tokenize(item_text)) for i, item_text in items if i is not None
    ):
        for start in range(max(len(item_words) - window_size + 1, bool(item_words))):
            item_ids_by_ngram.setdefault(
                item_words[start : start + window_size], set()
            ).add(str(item_id))
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for size in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - size + 1):
            if words[start : start + size] in item_ids_by_ngram:
                matched_positions.update(range(start, start + size))
                matched_ids |= item_ids_by_ngram[words[start : start + size]]
    return len(words), matched_positions, sorted(matched_ids)


@pytest.mark.parametrize("seed", range(30))
def test_suffix_automaton_tracks_longest_match(seed):
    rng = random.Random(seed)
    patterns = [bytes(rng.choices(range(3), k=rng.randrange(12))) for _ in range(5)]
    stream = bytes(rng.choices(range(4), k=80))
    automaton = SuffixAutomaton(patterns)
    assert len(automaton.links) <= 2 * sum(map(len, patterns)) + 1
    for end, (_, length) in enumerate(automaton.stream(stream), 1):
        match_lengths = (
            n
            for n in range(end + 1)
            if any(stream[end - n : end] in pattern for pattern in patterns)
        )
        assert length == max(match_lengths)


@pytest.mark.parametrize("seed", range(40))
def test_index_finds_all_ngrams_of_long_and_short_items(seed):
    rng = random.Random(seed)

    def make_text(word_limit: int) -> str:
        return " ".join(rng.choices("aBé", k=rng.randrange(word_limit)))

    items = [(str(i), make_text(9)) for i in range(seed % 7)]
    texts = [make_text(30) for _ in range(8)]
    for text, overlap in zip(
        texts, BenchmarkIndex(items, 4).overlaps(pa.array(texts)).to_pylist()
    ):
        matched_positions = {
            pos
            for span in overlap["spans"]
            for pos in range(span["first_word"], span["end_word"])
        }
        assert (
            overlap["n_words"],
            matched_positions,
            sorted(overlap["items"]),
        ) == brute_force_matches(text, items, 4)
        for first_word, end_word, start, end in map(dict.values, overlap["spans"]):
            assert (start, end) == (2 * first_word, 2 * end_word - 1)


def test_overlap_report_matches_reference_on_edge_cases(spark, tmp_path):
    reformatted = "😀 WHICH café -- on\nthe LEFT bank; of the river sold"
    rows = EDGE_CASE_ROWS + with_doc_ids(
        [reformatted, reformatted[:-5], f"{QUESTION} {random_text(1, 9)} {QUESTION}"]
    )
    expected = []
    for doc_id, text in rows:
        n_words, matched_positions, item_ids = brute_force_matches(text, ITEMS, 10)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(matched_positions),
                len(item_ids),
                digest,
                bool(matched_positions),
            )
        )
    tables = {"documents": document_table(rows), "benchmark": benchmark_table(ITEMS)}
    report = queries.benchmark_overlap(spark, write_data_folder(tmp_path, **tables))
    assert "Exchange" not in physical_plan(report)
    actual = report.collect()
    assert sorted_rows(row[:6] for row in actual) == sorted_rows(expected)
    assert {row.doc_id: row.longest_match for row in actual}[2] == len(
        tokenize(QUESTION)
    )


def test_sharded_benchmark_index_matches_reference(spark):
    items = with_doc_ids(["a b c d e", "c d e f g", "g", "x y z"])
    texts = ["a b c d e f g h", "q c d e q", None]
    benchmark = spark.createDataFrame(benchmark_table(items))
    overlap_df = with_overlap(
        documents(spark, with_doc_ids(texts)), benchmark, 3, index_characters=12
    )
    for text, overlap in overlap_df.select("text", "overlap").collect():
        n_words, matched_positions, item_ids = brute_force_matches(text, items, 3)
        assert (overlap.n_words, overlap.n_hit, overlap["items"]) == (
            n_words,
            len(matched_positions),
            item_ids,
        )


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    prefix = "😀 " + random_text(1, 20)
    suffix = random_text(2, 20)
    texts = [f"{prefix} {QUESTION} {suffix}", f"Quiz: {QUESTION}", prefix, None, ""]
    corpus = documents(spark, with_doc_ids(texts))
    cleaned = decontaminate(corpus, spark.createDataFrame(benchmark_table(ITEMS)))
    assert (
        cleaned.dtypes == corpus.dtypes
        and physical_plan(cleaned).count("ArrowEvalPython") == 1
    )
    expected = {0: f"{prefix} \n? {suffix}", 2: prefix, 3: None, 4: ""}
    assert dict(cleaned.select("doc_id", "text").collect()) == expected
