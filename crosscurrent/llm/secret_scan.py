"""Detect credentials by matching known formats and flagging long high-entropy strings.

Spark regex functions extract the known formats and candidate strings, and apply the allow-list.
Only the remaining candidates, not the full texts, are sent to Python for entropy scoring.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_position,
    arrow_udf,
    col,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from crosscurrent.llm.batches import (
    lengths_to_offsets,
    enumerate_runs,
    text_bytes,
    text_or_empty,
    text_slices,
)
from crosscurrent.llm.spans import find_matches, replace_spans

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
_PATTERNS = {
    "assign": _ASSIGNMENT + r"[A-Za-z0-9+/_.=-]+",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "entropy": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}",
}
_MIN_ASSIGNED_LENGTH = 6
_FIXED_POINT_SCALE = 1 << 32

KNOWN_SECRET_KINDS = ("assign", "access", "hex")

# Java regexes for high-entropy strings that are not secrets: placeholders, keyboard sequences,
# UUIDs, integrity hashes, and identifiers or paths made of words.
ALLOW_LIST = (
    r"(?i)example|sample|dummy|placeholder|changeme|x{6}",
    r"(?i)abcdefgh|01234567|12345678|qwertyui",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(1|256|384|512)-",
    r"^(?:[A-Za-z][a-z]{2,}+|[A-Z]{3,}+|[/_-]\p{Alnum}{1,3}+(?!\p{Alnum})|[/_-])++[0-9]{0,4}$",
)


@dataclass(frozen=True)
class CharacterClass:
    """A character set and its entropy detection thresholds.

    A string is flagged if ``window`` consecutive characters from the set have an entropy of at
    least ``min_bits`` per character. Long words can also have high entropy, so the window must
    contain at least ``min_changes`` transitions between digits, uppercase and lowercase letters.
    """

    characters: str
    window: int
    min_bits: float
    min_changes: int = 4


CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(string.ascii_uppercase + string.digits, window=20, min_bits=3.5),
    CharacterClass(string.ascii_lowercase + string.digits, window=20, min_bits=3.5),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", 20, min_bits=3.8, min_changes=8
    ),
)


def window_entropies(codes: np.ndarray, window: int) -> np.ndarray:
    """Compute the Shannon entropy, in bits per byte, of each sliding window of ``window`` bytes.

    Each step changes only the counts of the incoming and outgoing bytes, so
    ``sum(count * log2(count))`` is kept as a running total, in fixed point to avoid rounding drift.
    """
    order = np.argsort(codes, kind="stable")
    keys = (codes[order].astype(np.int64) << 40) + order
    ranks = np.arange(len(codes))
    repeats_before = np.empty_like(order)
    repeats_after = np.empty_like(order)
    repeats_before[order] = ranks - np.searchsorted(keys, keys - window, "right")
    repeats_after[order] = np.searchsorted(keys, keys + window) - ranks - 1
    counts = np.arange(1, window + 1)
    increments = np.diff(
        np.round(counts * np.log2(counts) * _FIXED_POINT_SCALE).astype(np.int64),
        prepend=0,
    )
    deltas = increments[repeats_before]
    deltas[window:] -= increments[repeats_after[:-window]]
    return np.log2(window) - np.cumsum(deltas)[window - 1 :] / (
        _FIXED_POINT_SCALE * window
    )


def has_high_entropy(
    strings: pa.Array, classes: Sequence[CharacterClass]
) -> np.ndarray:
    """Return a mask of the strings with a window that meets any character class's thresholds."""
    codes, offsets = text_bytes(strings)
    row_ids, _ = enumerate_runs(np.diff(offsets))
    # Digits, uppercase and lowercase letters fall in different 32-character ASCII blocks.
    transitions = np.cumsum(np.diff(codes >> 5, prepend=0) != 0)
    flags = np.zeros(len(strings), bool)
    for char_class in classes:
        entropies = window_entropies(codes, char_class.window)
        first = np.flatnonzero(entropies >= char_class.min_bits)
        last = first + char_class.window - 1
        invalid_counts = lengths_to_offsets(
            ~np.isin(codes, list(char_class.characters.encode()))
        )
        is_valid = (row_ids[first] == row_ids[last]) & (
            invalid_counts[first] == invalid_counts[last + 1]
        )
        flags[
            row_ids[
                first[
                    is_valid
                    & (transitions[last] - transitions[first] >= char_class.min_changes)
                ]
            ]
        ] = True
    return flags


def with_secrets(
    documents: DataFrame,
    name: str = "secrets",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add or replace column ``name`` with spans (``kind``, ``start``, ``end``) sorted by start.

    Known formats are always reported: a value of 6 or more characters assigned to a password,
    secret, token or key (``assign``), a cloud access key (``access``) and 24 or more hex digits
    (``hex``). ``entropy`` spans are high-entropy strings that match nothing on the allow-list.
    Spans of different kinds may overlap. Each row is scanned independently and in full, without
    a shuffle. Null or empty text has no spans.
    """

    def flag_high_entropy(candidate_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(candidate_lists).to_numpy()
        ).astype(np.int32)
        strings = candidate_lists.flatten()
        flags = [
            has_high_entropy(strings[row_slice], classes)
            for row_slice in text_slices(strings)
        ]
        return pa.ListArray.from_arrays(
            offsets, np.concatenate([np.zeros(0, bool), *flags])
        )

    def get_entropy_candidate(match: Column) -> Column:
        is_candidate = match["kind"] == "entropy"
        for pattern in allow_list:
            is_candidate &= ~match["value"].rlike(pattern)
        return when(is_candidate, match["value"]).otherwise("")

    def to_sortable_span(match: Column, is_high_entropy: Column) -> Column:
        meets_min_length = match["value"].rlike(
            f"^(?>{_ASSIGNMENT}).{{{_MIN_ASSIGNED_LENGTH}}}"
        )
        is_secret = when(match["kind"] == "assign", meets_min_length).otherwise(
            (match["kind"] != "entropy") | is_high_entropy
        )
        kind_rank = array_position(lit(list(_PATTERNS)), match["kind"])
        span = struct(
            *(match[field].alias(field) for field in ("kind", "start", "end"))
        )
        return when(is_secret, struct(match["start"], kind_rank, span.alias("span")))

    matches = find_matches(text_or_empty(), _PATTERNS).alias("matches")
    matches_df = documents.drop(name).select(struct("*").alias("row"), matches)
    flags = arrow_udf(flag_high_entropy, "array<boolean>")(
        transform("matches", get_entropy_candidate)
    )
    spans = sort_array(array_compact(zip_with("matches", "flags", to_sortable_span)))[
        "span"
    ]
    return matches_df.withColumn("flags", flags).select("row.*", spans.alias(name))


def redact_secrets(
    documents: DataFrame, placeholder: str = "[SECRET]", **scan_options
) -> DataFrame:
    """Redact the spans that ``with_secrets`` detects in ``text``, keeping all rows and columns."""
    secrets_df = with_secrets(
        documents.select(struct("*").alias("row"), "text"), **scan_options
    )
    redacted_text = replace_spans(
        col("text"), col("secrets"), lambda _: lit(placeholder)
    )
    return secrets_df.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")
