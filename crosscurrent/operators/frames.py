"""Helpers for a single series stored in its own DataFrame with the standard CSV headers.

Intended for interactive work on one file. Use ``vendor_files`` to process whole directory trees.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, isnan, lit

from crosscurrent.columns import CSV_HEADERS
from crosscurrent.functions.naming import (
    DROPPED_HEADER,
    DROPPED_HEADER_SUBSTRING,
    HEADER_KEYWORDS,
)
from crosscurrent.functions.parsing import all_of, parse_date, parse_number

_DATE = CSV_HEADERS["trade_date"]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Drop the vendor's extra columns and rename the rest to the standard headers."""
    pruned_df = df.drop(
        *(name for name in df.columns if DROPPED_HEADER_SUBSTRING in name),
        DROPPED_HEADER,
    )
    names = [
        next(
            (header for keyword, header in HEADER_KEYWORDS.items() if keyword in name),
            name,
        )
        for name in pruned_df.columns
    ]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(
            f"Several columns stand for {', '.join(duplicates)}: {pruned_df.columns}"
        )
    return pruned_df.toDF(*names)


def cast_measures(df: DataFrame) -> DataFrame:
    """Cast date columns to date and all others to double. Invalid strings become null."""

    def cast_column(name: str, dtype: str) -> Column:
        parse, target_type = (
            (parse_date, "date") if _DATE in name else (parse_number, "double")
        )
        return (
            parse(_quoted_column(name))
            if dtype == "string"
            else _quoted_column(name).try_cast(target_type)
        )

    return df.select(
        *(cast_column(name, dtype).alias(name) for name, dtype in df.dtypes)
    )


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or empty string in any ``subset`` column (default: all columns)."""

    def is_present(name: str, dtype: str) -> Column:
        value = _quoted_column(name)
        if dtype in ("float", "double"):
            return value.isNotNull() & ~isnan(value)
        return value != "" if dtype == "string" else value.isNotNull()

    required_columns = [
        column for column in df.dtypes if not subset or column[0] in subset
    ]
    return df.filter(all_of(is_present(*column) for column in required_columns))


def as_bars(df: DataFrame, ticker: str) -> DataFrame:
    """Convert a vendor DataFrame to the bar schema used by all operators, dropping incomplete rows."""
    normalized_df = normalize_columns(df).select(*CSV_HEADERS.values())
    bars = drop_incomplete(cast_measures(normalized_df)).toDF(*CSV_HEADERS)
    return bars.select(lit(ticker).alias("ticker"), "*")


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prepend ``<prefix>_`` to every column name except the date, which is the join key."""
    return df.toDF(
        *(name if name == _DATE else f"{prefix}_{name}" for name in df.columns)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def with_vector(
    df: DataFrame, columns: Sequence[str], name: str = "features"
) -> DataFrame:
    """Assemble ``columns`` into a new MLlib vector column."""
    return df.withColumn(name, array_to_vector(array(*map(_quoted_column, columns))))


def with_vector_elements(
    df: DataFrame, vector_col: str, names: Sequence[str]
) -> DataFrame:
    """Expand a dense or sparse MLlib vector into the columns listed in ``names``."""
    elements = vector_to_array(_quoted_column(vector_col))
    return df.withColumns({name: elements[index] for index, name in enumerate(names)})


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column, so names with dots such as ``Vol.`` resolve literally."""
    return col(f"`{name.replace('`', '``')}`")
