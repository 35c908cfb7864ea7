"""Test the single-series DataFrame helpers."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.ml.linalg import Vectors

from crosscurrent.operators import frames

NUMERIC_LAYOUT = """Date,Open,High,Low,Close,Adj Close,Volume
2024-01-05,990.0,1010.0,980.0,1000.0,,31880000
2024-01-08,1005.0,1120.0,1000.0,1100.0,1100.0,950000
"""
TEXT_LAYOUT = """"Date","Price","Open","High","Low","Vol.","Change %"
"01/08/2024","1,100.00","1,005.00","1,120.00","1,000.00","950K","10.00%"
"01/05/2024","1,000.00","990.00","1,010.00","980.00","31.88M","1.01%"
"01/04/2024","990.00","985.00","995.00","980.00","","0.51%"
"""


def test_normalize_columns_rejects_ambiguous_columns(spark):
    with pytest.raises(ValueError, match="Close"):
        frames.normalize_columns(spark.createDataFrame([(1, 2)], ["Price", "Close"]))


def test_incomplete_rows_are_dropped(spark):
    rows = [("a", 1.0), ("", 2.0), ("c", math.nan), (None, 4.0)]
    df = spark.createDataFrame(rows, ["Vol.", "x"])
    assert frames.drop_incomplete(df).collect() == [("a", 1.0)]
    assert frames.drop_incomplete(df, ["x"]).count() == 3


def test_union_by_name_and_prefix_columns(spark):
    df = spark.createDataFrame([("2024-01-05", 1.0, 2.0)], ["Date", "Open", "Close"])
    union_df = frames.union_by_name([df, df.select("Close", "Date", "Open")])
    expected = {"Date": "2024-01-05", "X_Open": 1.0, "X_Close": 2.0}
    assert [row.asDict() for row in frames.prefix_columns(union_df, "X").collect()] == [
        expected
    ] * 2


def test_sparse_vector_elements_are_preserved(spark):
    sparse_df = spark.createDataFrame([(Vectors.sparse(3, {2: 0.5}),)], ["sparse"])
    expanded_df = frames.with_vector_elements(sparse_df, "sparse", ["a", "b", "c"])
    row = frames.with_vector(expanded_df, ["c", "a"]).first()
    assert (row.a, row.b, row.c, list(row.features)) == (0, 0, 0.5, [0.5, 0])
