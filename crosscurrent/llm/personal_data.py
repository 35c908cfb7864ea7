"""Detect personal data (PII) with weak supervision, using only built-in Spark functions.

Regex patterns generate candidate spans. Pattern, gazetteer and context labeling functions vote on
each candidate, and ``weak_supervision`` trains a span classifier on the corpus-wide votes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    crc32,
    format_string,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    struct,
    transform,
    upper,
    when,
)

from crosscurrent.llm.batches import text_or_empty
from crosscurrent.llm.personal_data_rules import (
    NEGATIVE_CONTEXT_PATTERN,
    PLACEHOLDER_PATTERN,
    PII_RULES,
    PiiRule,
)
from crosscurrent.llm.spans import find_matches, let, replace_spans
from crosscurrent.llm.weak_supervision import WeakModel, fit_weak_model
from crosscurrent.runtime import materialize

_WORD_BUCKETS = 32
# Set safely above 0.5 so that candidates with a tied vote are not reported.
_MIN_PROBABILITY = 0.6


def _dispatch_by_kind(
    match: Column, build_check: Callable[[PiiRule], Column | None]
) -> Column:
    """Evaluate the check for the match's kind, or return null if that kind has no check."""
    checks = {kind: build_check(rule) for kind, rule in PII_RULES.items()}
    return coalesce(
        *(when(match["kind"] == k, c) for k, c in checks.items() if c is not None)
    )


def _vote(condition: Column, vote: int) -> Column:
    return when(condition, vote).otherwise(0)


def _vote_well_formed(match: Column) -> Column:
    is_valid = _dispatch_by_kind(
        match, lambda rule: rule.check and rule.check(match["value"])
    )
    return coalesce(is_valid.cast("int") * 2 - 1, lit(0))


def _vote_inside_word(match: Column) -> Column:
    return _vote(
        match["before"].rlike(r"[\p{L}_/]\z") | match["after"].rlike(r"^[\p{L}_/]"), -1
    )


def _vote_placeholder(match: Column) -> Column:
    return _vote(match["value"].rlike(PLACEHOLDER_PATTERN), -1)


def _vote_gazetteer(match: Column) -> Column:
    return _vote(
        _dispatch_by_kind(
            match, lambda rule: rule.listed and match["value"].rlike(rule.listed)
        ),
        1,
    )


def _vote_impersonal(match: Column) -> Column:
    is_impersonal = _dispatch_by_kind(
        match, lambda rule: rule.impersonal and match["value"].rlike(rule.impersonal)
    )
    return _vote(is_impersonal, -1)


def _vote_positive_context(match: Column) -> Column:
    return _vote(
        _dispatch_by_kind(match, lambda rule: match["before"].rlike(rule.cue)), 1
    )


def _vote_negative_context(match: Column) -> Column:
    return _vote(match["before"].rlike(NEGATIVE_CONTEXT_PATTERN), -1)


LABELERS = (
    _vote_well_formed,
    _vote_inside_word,
    _vote_placeholder,
    _vote_gazetteer,
    _vote_impersonal,
    _vote_positive_context,
    _vote_negative_context,
)


def _one_hot(position: Column, size: int) -> Column:
    return array_insert(array_repeat(lit(0), size - 1), position.cast("int"), lit(1))


def _kind_index(span: Column) -> Column:
    return array_position(lit(list(PII_RULES)), span["kind"])


def _extract_features(match: Column) -> Column:
    """Build the classifier's non-vote features: kind, shape flags and the hashed previous word."""
    previous_word = lower(regexp_extract(match["before"], r"(\p{L}++)\P{L}*+\z", 1))
    shape_flags = (
        length(match["value"]) > 16,
        match["value"].rlike("[ ().-]"),
        match["before"].rlike(r"[:=] ?\z"),
        match["before"].rlike(r"(?:^|\n|[.!?] )\z"),
        match["after"].rlike(r"^(?:[\n,.;]|\z)"),
    )
    return concat(
        _one_hot(_kind_index(match), len(PII_RULES)),
        array(*shape_flags).cast("array<int>"),
        _one_hot(
            crc32(previous_word.cast("binary")) % _WORD_BUCKETS + 1, _WORD_BUCKETS
        ),
    )


def candidates(text: Column | str = "text") -> Column:
    """Return all candidate spans with ``votes`` and ``features``, ordered by kind, then start."""
    return transform(
        find_matches(
            text_or_empty(text),
            {kind: rule.pattern for kind, rule in PII_RULES.items()},
        ),
        lambda match: struct(
            *(match[field].alias(field) for field in ("kind", "start", "end")),
            array(*(labeler(match) for labeler in LABELERS)).alias("votes"),
            _extract_features(match).alias("features"),
        ),
    )


def filter_accepted_spans(candidate_spans: Column, model: WeakModel) -> Column:
    """Return accepted spans with ``kind``, ``start``, ``end``, ``certain`` and ``probability``.

    A well-formed email, IP address, card or international phone number is ``certain`` and always
    accepted. Any other candidate is accepted if it does not fail validation, has at least one
    positive vote and scores above the classifier's probability threshold.
    """
    certain_kinds = [kind for kind, rule in PII_RULES.items() if rule.certain]
    check_idx = LABELERS.index(_vote_well_formed)
    eligible = F.filter(
        candidate_spans,
        lambda span: (span["votes"][check_idx] >= 0) & (array_max(span["votes"]) > 0),
    )
    scored = transform(
        eligible,
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end")),
            (span["kind"].isin(certain_kinds) & (span["votes"][check_idx] > 0)).alias(
                "certain"
            ),
            model.probability(span["votes"], span["features"]).alias("probability"),
        ),
    )
    return F.filter(
        scored, lambda span: span["certain"] | (span["probability"] > _MIN_PROBABILITY)
    )


def find_personal_data(documents: DataFrame) -> tuple[DataFrame, WeakModel]:
    """Return each row's ``doc_id`` and PII ``spans``, plus the model fitted on all candidates.

    Each text is scanned once, in full. Null or empty text has no spans. Duplicate rows and null
    ids are preserved, other columns are ignored, and empty input produces no rows.
    """
    candidates_df = materialize(
        documents.select("doc_id", candidates().alias("candidates"))
    )
    model = fit_weak_model(candidates_df.select(inline("candidates")), len(LABELERS))
    return (
        candidates_df.select(
            "doc_id", filter_accepted_spans(col("candidates"), model).alias("spans")
        ),
        model,
    )


def redact_personal_data(documents: DataFrame, model: WeakModel) -> DataFrame:
    """Replace each PII span in ``text`` with a tag like ``[IP]``, keeping all rows and columns."""

    def format_tag(span: Column) -> Column:
        return format_string("[%s]", upper(span["kind"]))

    def redact(spans: Column) -> Column:
        return replace_spans(col("text"), spans, format_tag)

    return documents.withColumn(
        "text", let(filter_accepted_spans(candidates(), model), redact)
    )
