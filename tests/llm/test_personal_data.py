"""Test PII detection against reference regexes, and the label model against known accuracies.

All names, addresses and numbers in these tests are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import size

from crosscurrent.llm import queries
from crosscurrent.llm.personal_data import find_personal_data, redact_personal_data
from crosscurrent.llm.weak_supervision import fit_weak_model
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    write_data_folder,
    document_table,
    documents,
    with_doc_ids,
    random_text,
)
from tests.observing import physical_plan

FRAGMENTS = [
    *" .-+@(😀é\na09",
    *(
        "255",
        "256",
        "0007",
        "1.2.3.4",
        "a@b.c",
        "4111 1111 1111 1111",
        "+1 (415) 555-0100",
    ),
]


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[str]:
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_rule_based_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(600)]
    rows = EDGE_CASE_ROWS + with_doc_ids(
        [*texts, "a@b.c_d@e.f", f"{LONG_TEXT} late@example.org"]
    )
    # A backtracking regex engine would take hours or overflow its stack on these inputs.
    pathological_rows = [
        (7000, "a" * 500_000),
        (7001, "1" * 200_000),
        (7002, "1 " * 100_000),
    ]
    data_dir = write_data_folder(
        tmp_path, documents=document_table(rows + pathological_rows)
    )
    actual = queries.personal_data_spans(spark, data_dir).collect()
    text_by_id = dict(rows)
    assert len(actual) == len(rows + pathological_rows)
    for row in actual:
        spans = reference_spans(text_by_id.get(row.doc_id))
        assert list(row[1:5]) == [
            sum(span.startswith(k) for span in spans) for k in REFERENCE_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.spans.startswith(",".join(spans))


def test_weak_supervision_resolves_ambiguous_pii(spark):
    cases = {
        "Please ask Maria Tolvane about it.": "Please ask [NAME] about it.",
        "Dear Quorin Vastrel, welcome.": "Dear [NAME], welcome.",
        "you can call (415) 555-0133 today": "you can call [LOCAL_PHONE] today",
        "pay it to 7302914586207731 today": "pay it to [ACCOUNT] today",
        "pay with 4111111111111111": "pay with [CARD]",
        "SSN: 219-09-9999": "SSN: [SSN]",
        "she was born 04/11/1987 there": "she was born [BIRTH_DATE] there",
        "he lives at 12 Harrow Lane now": "he lives at [ADDRESS] now",
        "mail q.v@example.org from 203.0.113.9": "mail [EMAIL] from [IP]",
        "call +1 (415) 555-0133.": "call [PHONE].",
    }
    non_pii_texts = [
        "Licensed under the Apache License.",
        "walk to the George Harrow Bridge",
        "the meeting on 04/11/1987 ended",
        "part number 219-09-9999x",
        "serial 7302914586207731",
        "Quorin Vastrel is a made-up pair of words",
        random_text(1, 50),
        None,
    ]
    cases |= {text: text for text in non_pii_texts}
    corpus = documents(spark, with_doc_ids(cases))
    detections, model = find_personal_data(corpus)
    redacted = redact_personal_data(corpus, model)
    assert not re.search("Python|Pandas|MapInArrow|Exchange", physical_plan(redacted))
    assert [row.text for row in redacted.collect()] == list(cases.values())
    assert redacted.columns == corpus.columns
    assert detections.where(size("spans") > 0).count() == len(cases) - len(
        non_pii_texts
    )


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    is_correct, has_vote = rng.random((2, 20_000, 4)) < [[accuracies], [[0.8] * 4]]
    votes = np.where(is_correct, true_labels, -true_labels) * has_vote
    table = pa.table(
        {
            "votes": list(votes),
            "features": list(true_labels * 0),
            "truth": true_labels[:, 0],
        }
    )
    df = spark.createDataFrame(table)
    model = fit_weak_model(df, 4)
    assert model.reliabilities == pytest.approx(accuracies, abs=0.03)
    matches_label = (model.probability(df.votes, df.features) > 0.5) == (df.truth > 0)
    majority_vote_accuracy = np.mean(
        np.sign(votes.sum(axis=1) + 0.5) == true_labels[:, 0]
    )
    assert df.where(matches_label).count() / len(table) > majority_vote_accuracy + 0.02
