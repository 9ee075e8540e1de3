"""Detect and redact credentials using regex rules and a randomness model.

A scan is a single narrow transformation of built-in Spark expressions, with no shuffle.
"""

import math
import re
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from vulnscope.llm.expressions import (
    element_at_or_zero,
    extract_spans,
    let,
    prefix_scan,
    span,
    text_or_empty,
)
from vulnscope.llm.randomness import ALPHABET, RandomnessModel

RULE_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"
_KINDS = (*RULE_KINDS, MODEL_KIND)

# Rules for credential assignments, cloud access key ids and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = "[0123456789abcdef]{32,}"
_MIN_VALUE_LENGTH = 8

# Candidates for model scoring. Java matches listed characters several times faster than ranges.
_MIN_KEY_LENGTH = 16
_CANDIDATE_PATTERN = f"[{re.escape(ALPHABET)}]{{{_MIN_KEY_LENGTH},}}"

# A segment of a path or compound name, including its leading separators.
_SEPARATORS = "/_-"
_SEGMENT_PATTERN = f"[{_SEPARATORS}]+[^{_SEPARATORS}]*|[^{_SEPARATORS}]+"

_UUID_GROUP_LENGTHS = (8, 4, 4, 4, 12)
_UUID_PATTERN = "-".join(
    f"[{string.hexdigits}]{{{digits}}}" for digits in _UUID_GROUP_LENGTHS
)
_UUID_MASK = " ".join(" " * digits for digits in _UUID_GROUP_LENGTHS)


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = 12.0,
    min_log_ratio_per_char: float = 0.4,
    min_substring_log_ratio: float = 24.0,
    text_column: str = "text",
    whole_assignments: bool = False,
) -> DataFrame:
    """Add or replace `secrets`, an array of (`kind`, `start`, `end`) sorted by start, then kind.

    Positions are zero-based code point offsets, with an exclusive end. The kinds, in order, are:

    - `assign`: a value of 8 or more characters assigned to a password, secret, token or API key;
    - `access`: an access key id of 16 or more characters;
    - `hex`: 32 or more lowercase hexadecimal digits;
    - `random`: 16 or more key characters that no span above covers and whose log-likelihood ratio
      meets both thresholds. The model only adds spans; it never suppresses a rule match.

    With `whole_assignments`, an `assign` span covers the full match, from the name to the end of
    the value. This is useful for reporting, whereas redaction should leave the name readable.

    If a candidate is not random as a whole, such as a path or a prefixed name, its highest-scoring
    substrings delimited by `/`, `_` and `-` are tested instead. Since these are the best of many
    comparisons, they must meet `min_substring_log_ratio`. UUIDs are public identifiers, so they are
    flagged only in credential assignments.

    Rows are processed independently, and all rows and other columns are preserved, so empty input
    gives empty output. Null or empty text has no secrets, and long texts are never truncated.
    """
    text = text_or_empty(text_column)

    def full_match_spans(match: Column) -> Column:
        return array(span(lit(0), F.length(match)))

    def find_assignment_spans(match: Column) -> Column:
        length = F.length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
        end = F.length(match)
        spans = (
            full_match_spans(match)
            if whole_assignments
            else array(span(end - length, end))
        )
        return when(length >= _MIN_VALUE_LENGTH, spans)

    def is_key(
        log_ratio: Column, length: Column, min_score: float = min_substring_log_ratio
    ) -> Column:
        threshold = greatest(lit(min_score), length * min_log_ratio_per_char)
        return (length >= _MIN_KEY_LENGTH) & (log_ratio >= threshold)

    def score_segment(segment: Column) -> Column:
        """Score a segment without penalising a key for words directly adjacent to it."""
        best_score = model.best_log_ratio(segment, _MIN_KEY_LENGTH)
        key_score = let(
            best_score, lambda score: when(score >= min_substring_log_ratio, score)
        )
        return coalesce(key_score, model.log_likelihood_ratio(segment))

    def find_random_spans(match: Column) -> Column:
        is_random = is_key(
            model.log_likelihood_ratio(match), F.length(match), min_log_ratio
        )
        subspans = _max_scoring_spans(
            match, score_segment, is_key, tolerance=min_log_ratio
        )
        may_contain_key = model.best_log_ratio(match) >= min_substring_log_ratio
        return when(is_random, full_match_spans(match)).when(may_contain_key, subspans)

    assignment_text = when(text.contains(":") | text.contains("="), text).otherwise("")
    masked_text = when(
        text.contains("-"), regexp_replace(text, _UUID_PATTERN, _UUID_MASK)
    ).otherwise(text)
    all_spans = concat(
        _find_spans(
            assignment_text, "assign", _ASSIGNMENT_PATTERN, find_assignment_spans
        ),
        _find_spans(text, "access", _ACCESS_KEY_PATTERN, full_match_spans),
        _find_spans(text, "hex", _HEX_PATTERN, full_match_spans),
        let(
            masked_text,
            lambda masked: _find_spans(
                masked, MODEL_KIND, _CANDIDATE_PATTERN, find_random_spans
            ),
        ),
    )
    return docs.withColumn(
        "secrets", let(sort_array(all_spans), _drop_covered_model_spans)
    )


def redact(text: Column, secrets: Column, placeholder: str = "[SECRET]") -> Column:
    """Replace each contiguous range covered by `find_secrets` spans with one `placeholder`."""

    def find_gaps(running_max_ends: Column) -> Column:
        gaps = transform(
            secrets,
            lambda s, i: span(element_at_or_zero(running_max_ends, i - 1), s["start"]),
        )
        valid_gaps = F.filter(
            gaps, lambda gap, i: (i == 0) | (gap["start"] < gap["end"])
        )
        return concat(
            valid_gaps, array(span(element_at(running_max_ends, -1), F.length(text)))
        )

    fragments = extract_spans(
        text, let(prefix_scan(secrets["end"], greatest), find_gaps)
    )
    return when(size(secrets) > 0, array_join(fragments, placeholder)).otherwise(text)


def _find_spans(
    text: Column, kind: str, pattern: str, span_fn: Callable[[Column], Column]
) -> Column:
    """Find secret spans in each regex match. `span_fn` returns match-relative spans, or null."""

    def to_absolute_spans(match: Column, end: Column) -> Column:
        def shift_span(relative_span: Column, offset: Column) -> Column:
            bounds = {
                field: (relative_span[field] + offset).alias(field)
                for field in ("start", "end")
            }
            return struct(
                bounds["start"], lit(_KINDS.index(kind)).alias("rank"), bounds["end"]
            )

        relative_spans = span_fn(match)
        return let(
            end - F.length(match),
            lambda start: transform(relative_spans, lambda s: shift_span(s, start)),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = flatten(
            array_compact(zip_with(matches, prefix_scan(strides), to_absolute_spans))
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _max_scoring_spans(
    match: Column,
    score_fn: Callable[[Column], Column],
    is_key: Callable[[Column, Column], Column],
    tolerance: float,
) -> Column:
    """Find the spans of the highest-scoring segment runs that satisfy `is_key`, in one pass.

    A run is closed at its peak once its cumulative score drops to zero or `tolerance` below the peak.
    """

    def describe_segment(segment: Column) -> Column:
        trimmed = ltrim(segment, lit(_SEPARATORS))
        length = F.length(segment)
        return _named_struct(
            length=length, lead=length - F.length(trimmed), score=score_fn(trimmed)
        )

    def start_run(offset: Column, spans: Column) -> Column:
        return _named_struct(
            at=offset,
            start=offset,
            end=offset,
            total=lit(0.0),
            peak=lit(0.0),
            found=spans,
        )

    def merge_segment(acc: Column, segment: Column) -> Column:
        offset = acc["at"] + segment["length"]
        total = acc["total"] + segment["score"]
        spans_with_run = concat(acc["found"], array(span(acc["start"], acc["end"])))
        spans = when(is_key(acc["peak"], acc["end"] - acc["start"]), spans_with_run)
        extended_run = _named_struct(
            at=offset,
            start=when(acc["total"] > 0, acc["start"]).otherwise(
                acc["at"] + segment["lead"]
            ),
            end=when(total > acc["peak"], offset).otherwise(acc["end"]),
            total=total,
            peak=greatest(total, acc["peak"]),
            found=acc["found"],
        )
        run_ended = total <= greatest(lit(0.0), acc["peak"] - tolerance)
        return when(
            run_ended, start_run(offset, spans.otherwise(acc["found"]))
        ).otherwise(extended_run)

    segments = transform(
        regexp_extract_all(match, lit(_SEGMENT_PATTERN), 0), describe_segment
    )
    sentinel = _named_struct(length=lit(0), lead=lit(0), score=lit(-math.inf))
    initial_state = start_run(
        lit(0), array().cast("array<struct<start: int, end: int>>")
    )
    return aggregate(concat(segments, array(sentinel)), initial_state, merge_segment)[
        "found"
    ]


def _named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def _drop_covered_model_spans(ordered: Column) -> Column:
    """Drop model spans contained in an earlier span, and map each rank to its kind name."""
    kinds = array(*map(lit, _KINDS))

    def drop_covered(running_max_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda s, i: (kinds[s["rank"]] != MODEL_KIND)
            | (element_at_or_zero(running_max_ends, i - 1) < s["end"]),
        )

    def resolve_kind(secret: Column) -> Column:
        bounds = [secret[field].alias(field) for field in ("start", "end")]
        return struct(kinds[secret["rank"]].alias("kind"), *bounds)

    return transform(
        let(prefix_scan(ordered["end"], greatest), drop_covered), resolve_kind
    )
