"""Test span matching and replacement in Spark against Python's standard library."""

from __future__ import annotations

import re
from itertools import accumulate

from pyspark.sql.functions import col, lit

from crosscurrent.llm.spans import (
    covered_length,
    find_matches,
    replace_spans,
    prefix_scan,
)


def test_prefix_scan_accumulates_across_block_boundaries(spark):
    rows = [(list(range(size)),) for size in (0, 1, 127, 128, 129, 256, 700)]
    df = spark.createDataFrame(rows, "values array<int>")
    for values, totals in df.select(
        "*", prefix_scan(df["values"], lambda a, b: a + b)
    ).collect():
        assert totals == list(accumulate(values, initial=0))


def test_match_offsets_are_in_code_points(spark):
    patterns = {"number": "[0-9]+", "smile": "😀+"}
    texts = [("",), ("7",), ("😀12 é 12😀😀",), ("a1 " * 20_000,)]
    df = spark.createDataFrame(texts, "text string")
    for text, matches in df.select(
        "text", find_matches(col("text"), patterns)
    ).collect():
        expected = [
            (kind, *match.span(), match[0])
            for kind, pattern in patterns.items()
            for match in re.finditer(pattern, text)
        ]
        assert [match[:4] for match in matches] == expected


def test_overlapping_spans_are_replaced_once(spark):
    cases = [
        ("😀123456789", [(1, 4), (2, 3), (3, 6), (6, 7), (9, 10)], "😀##78#", 7),
        ("abc", [(0, 3), (0, 3)], "#", 3),
        ("abc", [], "abc", 0),
        (None, [], None, 0),
    ]
    schema = "text string, spans array<struct<start int, end int>>, edited string, covered int"
    edited = replace_spans(col("text"), col("spans"), lambda _: lit("#"))
    df = spark.createDataFrame(cases, schema).select(
        edited, covered_length(col("spans"))
    )
    assert df.collect() == [case[2:] for case in cases]
