"""Test the partitioned Katz backoff model against a recursive in-memory reference."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from crosscurrent.llm import cells, ngrams, queries
from crosscurrent.llm.cells import compress_block, sum_by_key, unpack
from crosscurrent.llm.language_model import KatzModel, fit_katz, good_turing_discounts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_data_folder,
    document_table,
    documents,
    with_doc_ids,
    random_text,
    split_on_whitespace,
)

END = " "


def extract_ngrams(text: str | None, n: int) -> list[tuple[str, ...]]:
    tokens = [END] * (n - 1) + split_on_whitespace(text) + [END]
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def reference_katz_model(texts: list[str | None], order: int):
    """Return a function that maps an n-gram to the conditional probability of its last word."""
    counts_by_context = defaultdict(Counter)
    discounts = {}
    for n in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text, n))
        count_of_counts = Counter(counts.values())
        discounts[n] = good_turing_discounts(
            np.array([count_of_counts[count] for count in range(7)], float)
        )
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    @cache
    def discounted_probs(context: tuple) -> dict[str, float]:
        counts = counts_by_context[context]
        order_discounts = discounts[len(context) + 1]
        discounted_counts = {
            word: count - order_discounts[min(count, 6)]
            for word, count in counts.items()
        }
        total = counts.total() + (sum(discounted_counts.values()) == counts.total())
        return {word: count / total for word, count in discounted_counts.items()}

    @cache
    def backoff_weight(context: tuple) -> float:
        lower_order_mass = (
            sum(probability((*context[1:], word)) for word in discounted_probs(context))
            if context
            else 0
        )
        return (1 - sum(discounted_probs(context).values())) / (1 - lower_order_mass)

    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1
        return discounted_probs(ngram[:-1]).get(ngram[-1]) or backoff_weight(
            ngram[:-1]
        ) * probability(ngram[1:])

    return probability


def log_probability(model, text: str | None, order: int) -> float:
    return sum(
        n * math.log10(model(ngram))
        for ngram, n in Counter(extract_ngrams(text, order)).items()
    )


def test_discounts_reserve_good_turing_unseen_mass():
    count_of_counts = np.array([0, 10_000, 3000, 1400, 800, 520, 370.0])
    discounts = good_turing_discounts(count_of_counts)
    assert discounts @ count_of_counts == pytest.approx(count_of_counts[1])
    assert 2 - discounts[2] == pytest.approx(
        (3 * 1400 / 3000 - 2 * 0.222) / (1 - 0.222)
    )
    assert good_turing_discounts(np.zeros(7)).tolist() == [
        0,
        0.5,
        0.5,
        0.5,
        0.5,
        0.5,
        0,
    ]


def test_aggregated_counts_round_trip_through_compression():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, (7, 3000))
    columns = np.vstack([np.tile(keys, 2), np.ones(6000, np.int64)])
    expected = sorted([*key, 2] for key in keys.T.tolist())
    assert unpack(compress_block(sum_by_key(columns, 7))).T.tolist() == expected


def test_skewed_context_is_spread_across_partitions():
    lexicon = ngrams.Lexicon(np.array([-1, -2]), np.array([1 / 3, 1e-6]), 0.0, cells=50)
    hot_keys, cold_keys = (np.array([[code] * 5000, range(5000)]) for code in (1, 2))
    assert (
        np.bincount(lexicon.home(hot_keys)).max() < 200
        and len(set(lexicon.home(cold_keys))) == 1
    )


def test_bigram_scores_match_reference_on_edge_cases(spark, tmp_path):
    rows = EDGE_CASE_ROWS + with_doc_ids(
        f"{random_text(n, n % 40)} rare{n % 70} Ku kU" for n in range(150)
    )
    rows_with_ids = [row for row in rows if row[0] is not None]
    held_out = {
        doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id, _ in rows_with_ids
    }
    train_texts = [text for doc_id, text in rows_with_ids if not held_out[doc_id]]
    model = reference_katz_model(train_texts, 2)
    counts = Counter(ngram for text in train_texts for ngram in extract_ngrams(text, 1))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = defaultdict(lambda: np.zeros(4))
    for doc_id, text in rows_with_ids:
        token_counts = np.array([counts[ngram] for ngram in extract_ngrams(text, 1)])
        base_score = np.log10((token_counts + 0.1) / smoothed_total).sum()
        expected[doc_id] += (
            len(token_counts),
            np.count_nonzero(token_counts),
            base_score,
            log_probability(model, text, 2),
        )

    data_dir = write_data_folder(tmp_path, documents=document_table(rows))
    actual = queries.language_model_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(expected)
    for row in actual:
        assert (row.held_out, row.train_tokens) == (
            held_out[row.doc_id],
            counts.total(),
        )
        metrics = row.n_tokens, row.n_known, row.base_score, row.score
        np.testing.assert_allclose(metrics, expected[row.doc_id], rtol=1e-9)


def test_saved_trigram_model_backs_off_to_unigrams_and_is_normalized(
    spark, tmp_path, monkeypatch
):
    # Simulate a very large corpus: most words have no short code and the shuffle is multi-stage.
    monkeypatch.setattr(ngrams, "_MAX_FREQUENT_WORDS", 10)
    monkeypatch.setattr(cells, "_MAX_FAN_OUT", 2)
    train_texts = [random_text(seed, 30, "a b c d") for seed in range(40)] + [
        "only ever this"
    ] * 9
    model = reference_katz_model(train_texts, 3)
    vocabulary = {word for text in train_texts for word in text.split()} | {
        END,
        "unknown",
    }
    for context in [
        (END, END),
        ("a", "b"),
        ("only", "ever"),
        ("unknown", "a"),
        ("a", "unknown"),
    ]:
        assert sum(model((*context, word)) for word in vocabulary) == pytest.approx(
            1, abs=1e-12
        )

    fit_katz(documents(spark, with_doc_ids(train_texts)), str(tmp_path), order=3)
    texts = [
        train_texts[0],
        "only ever that",
        *(random_text(seed, 30, "a b c e") for seed in range(50, 60)),
    ]
    scored = KatzModel(spark, str(tmp_path)).score(
        documents(spark, with_doc_ids(texts))
    )
    expected = [log_probability(model, text, 3) for text in texts]
    np.testing.assert_allclose(
        [row.score for row in sorted(scored.collect())], expected, rtol=1e-9
    )


@pytest.mark.parametrize("n_known", [0, 1, 5000])
def test_hash_lookup_handles_slot_collisions(n_known):
    hashes = np.random.default_rng(1).integers(0, 2**64, 8000, np.uint64)
    hashes[::3] >>= np.uint64(20)
    expected = [i if i < n_known else -1 for i in range(len(hashes))]
    assert cells.lookup_hashes(hashes[:n_known], hashes).tolist() == expected


@pytest.mark.parametrize("n_keys", [1, 2, 6, 8])
def test_sum_by_key_sorts_short_codes_and_hashes_consistently(n_keys):
    values = [*range(0, 900, 2), -1, -(2**63), 2999, 3000, 3001, 2**63 - 1]
    keys = np.tile(np.random.default_rng(2).choice(values, (n_keys, 1500)), 2)
    actual = sum_by_key(np.vstack([keys, np.ones(3000, np.int64)]), n_keys)
    expected = sorted(Counter(map(tuple, keys.T.tolist())).items())
    assert actual.T.tolist() == [[*key, count] for key, count in expected]
