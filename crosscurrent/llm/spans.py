"""Find and replace text spans using built-in Spark functions.

A span is a struct with a ``start`` and an exclusive ``end``, both zero-based code point offsets.
No expression here rescans the text per span, so long texts with many spans stay cheap to process.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    left,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_CONTEXT_CHARS = 40
_SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it many times."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return ``[0, combine(0, v1), combine(combine(0, v1), v2), ...]`` for an array of integers.

    Each append copies the array, so values are scanned in blocks, each with its own initial value.
    """

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, value: array_append(acc, combine(element_at(acc, -1), value)),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), size(items) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        initial_values = F.slice(scan(totals, lit(0)), 1, size(blocks))
        scanned = zip_with(blocks, initial_values, scan)
        return transform(scanned, lambda block: F.slice(block, 1, _SCAN_BLOCK_SIZE))

    return flatten(let(let(values, split_into_blocks), scan_blocks))


def find_matches(text: Column, patterns: Mapping[str, str]) -> Column:
    """Find the leftmost non-overlapping matches of each Java regex, ordered by kind, then start.

    Each span also has its ``kind``, its ``value``, and up to 40 characters of context ``before``
    and ``after`` it, truncated at adjacent matches of the same kind. ``text`` must not be null,
    and patterns must not match the empty string.
    """

    def search(kind: str, pattern: str) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = when(size(values) > 0, split(text, pattern))
            return struct(
                lit(kind).alias("kind"), values.alias("values"), gaps.alias("gaps")
            )

        return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)

    def build_spans(result: Column) -> Column:
        values, gaps = result["values"], result["gaps"]
        lengths = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        ends = F.slice(
            prefix_scan(lengths, lambda acc, length: acc + length), 2, size(values)
        )
        return transform(
            ends,
            lambda end, i: struct(
                result["kind"].alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    results = array(*(search(kind, pattern) for kind, pattern in patterns.items()))
    matched = F.filter(results, lambda result: size(result["values"]) > 0)
    return flatten(transform(matched, build_spans))


def covered_length(spans: Column, start: str = "start", end: str = "end") -> Column:
    """Return the length of the union of ``spans``, which must be sorted by the ``start`` field."""
    prev_ends = F.slice(_running_max_end(spans[end]), 1, size(spans))
    added_lengths = zip_with(
        spans,
        prev_ends,
        lambda span, prev_end: span[end] - greatest(span[start], prev_end),
    )
    return aggregate(
        added_lengths, lit(0), lambda acc, length: acc + greatest(length, lit(0))
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text``; overlapping spans merge and use the first one's replacement.

    Text without spans, including null text, is returned unchanged.
    """

    def apply_edits(inputs: Column) -> Column:
        characters = inputs["characters"]
        edits = inputs["edits"]

        def build_segment(prev_end: Column, i: Column) -> Column:
            edit = get(edits, i)
            stop = coalesce(edit["start"], size(characters))
            unchanged_text = array_join(
                F.slice(characters, prev_end + 1, stop - prev_end), ""
            )
            return when(stop >= prev_end, concat_ws("", unchanged_text, edit["insert"]))

        return array_join(transform(_running_max_end(edits["end"]), build_segment), "")

    def to_edit(span: Column) -> Column:
        bounds = span["start"].alias("start"), span["end"].alias("end")
        return struct(*bounds, replacement(span).alias("insert"))

    edits = sort_array(transform(spans, to_edit))
    inputs = struct(split(text, "").alias("characters"), edits.alias("edits"))
    return when(size(spans) > 0, let(inputs, apply_edits)).otherwise(text)


def _running_max_end(ends: Column) -> Column:
    return prefix_scan(ends, lambda acc, end: greatest(acc, end))
