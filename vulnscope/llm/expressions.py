"""Column expressions over arrays and spans whose cost stays near-linear in the length of a row."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_CHARS = 256


def text_or_empty(column_name: str) -> Column:
    """Return a string column with nulls replaced by the empty string."""
    return coalesce(col(column_name), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Spark otherwise re-evaluates it per element in a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array of non-negative numbers in log2(n) passes."""

    def apply_step(acc: Column, step: Column) -> Column:
        offset = F.pow(lit(2), step).cast("int")
        return transform(
            acc, lambda total, i: combine(total, element_at_or_zero(acc, i - offset))
        )

    def scan(array: Column) -> Column:
        last_step = floor(log2(greatest(size(array), lit(1))))
        return aggregate(sequence(lit(0), last_step), array, apply_step)

    return let(values, scan)


def element_at_or_zero(values: Column, index: Column) -> Column:
    """Return the element at a zero-based index, or 0 if the index is out of bounds."""
    return coalesce(get(values, index), lit(0))


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open code point range `[start, end)`."""
    return struct(start.alias("start"), end.alias("end"))


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring of `text` for each span.

    Locating a code point in UTF-8 requires a scan from the start, so the text is chunked first.
    """

    def extract_span(chunks: Column, bounds: Column) -> Column:
        first, last = (
            floor(bounds[field] / _CHUNK_CHARS) for field in ("start", "end")
        )
        chunk_text = array_join(F.slice(chunks, first + 1, last - first + 1), "")
        return chunk_text.substr(
            bounds["start"] % _CHUNK_CHARS + 1, bounds["end"] - bounds["start"]
        )

    chunked = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    return let(
        chunked,
        lambda chunks: transform(spans, lambda bounds: extract_span(chunks, bounds)),
    )
