"""Parse vendor text into dates and numbers. Invalid values become null."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    trim,
    try_element_at,
    when,
)

# Suffixes that vendors use to abbreviate large numbers.
MULTIPLIERS = {"K": 1e3, "k": 1e3, "M": 1e6, "m": 1e6, "B": 1e9, "b": 1e9}

# Candidate types for schema inference on a text column, narrowest first.
INFERRED_TYPES = ("integer", "double", "date", "timestamp")

_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_YEAR = r"(?!0000)\d{4}"
_US_DATE = rf"(\d\d?)/(\d\d?)/({_YEAR})"
_ISO_DATE = rf"({_YEAR})-(\d\d)-(\d\d)"
_ANY_TIME = r"[ T]\d\d?:\d\d.*"
_FULL_TIME = (
    r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?"
)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinity, and null for null. Supports Parquet predicate pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def parse_date(text: Column) -> Column:
    """Parse ``M/d/yyyy`` or ``yyyy-MM-dd``, ignoring any time and offset after an ISO date."""
    # Only one alternative matches, so the other's groups are empty; any other text yields "--".
    pattern = rf"(?s)^(?:{_US_DATE}|{_ISO_DATE}(?:{_ANY_TIME})?|.*)\z"
    return regexp_replace(trim(text), pattern, "$3$4-$1$5-$2$6").try_cast("date")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional comma separators and a case-insensitive K/M/B suffix."""
    cleaned = replace(trim(text), lit(","))
    digits = regexp_extract(cleaned, rf"^({_DECIMAL})[{''.join(MULTIPLIERS)}]?\z", 1)
    factors = create_map(*map(lit, chain.from_iterable(MULTIPLIERS.items())))
    multiplier = coalesce(try_element_at(factors, substring(cleaned, -1, 1)), lit(1.0))
    value = digits.try_cast("double") * multiplier
    # Unlike a conditional expression, nullif evaluates the value only once.
    return nullif(nullif(value, lit(math.inf)), lit(-math.inf))


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of compatible ``INFERRED_TYPES``; aggregate over rows with bitwise AND."""
    integer, double, date, timestamp = (1 << bit for bit in range(len(INFERRED_TYPES)))
    is_valid_date = substring(text, 1, 10).try_cast("date").isNotNull()
    return (
        when(text.rlike(r"^[+-]?\d++\z"), integer | double)
        .when(text.rlike(rf"^(?:{_DECIMAL}|NaN)\z"), double)
        .when(text.rlike(rf"^{_ISO_DATE}\z") & is_valid_date, date | timestamp)
        .when(text.rlike(rf"^{_ISO_DATE}{_FULL_TIME}\z") & is_valid_date, timestamp)
        .otherwise(0)
    )


def narrowest_type(mask: Column) -> Column:
    """Return the narrowest type name in a ``compatible_type_mask``, defaulting to ``string``."""
    names = [
        when(mask.bitwiseAND(1 << bit) != 0, name)
        for bit, name in enumerate(INFERRED_TYPES)
    ]
    return coalesce(*names, lit("string"))
