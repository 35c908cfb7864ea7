"""Test secret detection against reference regexes, and sliding entropy against brute force.

All keys, tokens and passwords in this file are synthetic test data.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crosscurrent.llm import queries
from crosscurrent.llm.secret_scan import (
    CHARACTER_CLASSES,
    has_high_entropy,
    redact_secrets,
    window_entropies,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    write_data_folder,
    document_table,
    documents,
    with_doc_ids,
)
from tests.observing import physical_plan

FRAGMENTS = [
    *" =:\"'😀\n_x",
    *(
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "toKen",
        "AKIA",
        "Q7ZP4W2M",
        "09af3c7be1d2",
    ),
]
ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN + "([A-Za-z0-9+/_.=-]+)", 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def reference_spans(text: str | None) -> list[str]:
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, min_length)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return [span for _, _, span in matches]


@pytest.mark.parametrize(
    ("size", "window"), [(0, 4), (3, 4), (4, 4), (500, 20), (500, 1)]
)
def test_sliding_entropy_matches_brute_force(size, window):
    codes = np.random.default_rng(size).integers(0, 9, size).astype(np.uint8)
    window_counts = (
        Counter(codes[i : i + window]).values() for i in range(size - window + 1)
    )
    expected = [
        sum(n / window * math.log2(window / n) for n in counts)
        for counts in window_counts
    ]
    np.testing.assert_allclose(window_entropies(codes, window), expected, atol=1e-9)


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_lowercase + string.digits,
        string.ascii_letters + "0189+/",
    ],
)
def test_detects_random_keys_of_each_character_class(alphabet):
    rng = random.Random(0)
    keys = ["a" * 60 + "".join(rng.choices(alphabet, k=32)) for _ in range(300)]
    assert has_high_entropy(pa.array(keys), CHARACTER_CLASSES).mean() > 0.97


def test_entropy_window_does_not_cross_string_boundaries():
    assert not has_high_entropy(
        pa.array(["k3Vq9ZxT1bMw", "7RfJ2nHc8LsD"]), CHARACTER_CLASSES
    ).any()


def test_secret_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(800)]
    rows = EDGE_CASE_ROWS + with_doc_ids(
        [*texts, f"{LONG_TEXT} secret: abcdef", "a" * 300_000]
    )
    report_df = queries.secret_spans(
        spark, write_data_folder(tmp_path, documents=document_table(rows))
    )
    plan = physical_plan(report_df)
    actual = report_df.collect()
    text_by_id = dict(rows)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert len(actual) == len(rows)
    for row in actual:
        spans = reference_spans(text_by_id[row.doc_id])
        assert list(row[1:4]) == [
            sum(span.startswith(k) for span in spans) for k in REFERENCE_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == spans


def test_redaction_skips_allow_listed_values(spark):
    cases = {
        "😀 Bearer k3Vq9ZxT1bMw7RfJ2nHc8LsD== end": "😀 Bearer [SECRET] end",
        'x token = "09af3c7be1d24f60a8b5c9e7d3f1" y': 'x [SECRET]" y',
        "id 9F3A7C1E5B08D246AE91C7 here": "id [SECRET] here",
    }
    non_secrets = [
        "k3Vq9ZxT1bMw7RfJ2nEXAMPLE",
        "3f2b8c1e-7a4d-4e9b-b6c5-0d1e9f8a7b2c",
        "sha256-k3Vq9ZxT1bMw7RfJ2nHc8LsD",
        "getQuickJobWithMaxFuzzLevel2 src/main/java/org/v2/QuickJobFixer_Test",
        "Donaudampfschifffahrtsgesellschaft 10000000000000000000000x",
        "",
        None,
    ]
    cases |= {text: text for text in non_secrets}
    corpus_df = documents(spark, with_doc_ids(cases))
    redacted_df = redact_secrets(corpus_df)
    assert redacted_df.dtypes == corpus_df.dtypes
    assert [row.text for row in redacted_df.collect()] == list(cases.values())
    without_allow_list = redact_secrets(corpus_df, allow_list=()).collect()
    assert [row.text for row in without_allow_list if row.doc_id in (3, 5)] == [
        "[SECRET]"
    ] * 2
