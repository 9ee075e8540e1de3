"""Reversible chat formatting with round-trip validation of every turn.

Each turn is first rendered unescaped and parsed back. If the result differs from the input, the
content conflicts with the template and progressively stricter escaping is applied until they match.
Content without a conflict is never changed. Only built-in Spark expressions are used.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from vulnscope.llm.expressions import (
    extract_spans,
    let,
    prefix_scan,
    span,
    text_or_empty,
)
from vulnscope.operators.ordering import with_running_aggregates
from vulnscope.operators.placement import prepare_lookup_table

_BACKSLASH = "\\"
_ESCAPE_SEQUENCE_CHARS = "\\u0123456789abcdef"

_EscapeFunction = Callable[[Column, Sequence[str]], Column]


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar `(opening role separator text closing gap)*`.

    Within a role or text, a backslash or the first character of a marker may be replaced by an
    escape sequence: a backslash, `u` and four hexadecimal digits. Escaped text no longer contains
    the marker, so a tokenizer cannot mistake it for a special token either.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    gap: str = "\n"

    def __post_init__(self):
        if any(marker[:1] in _ESCAPE_SEQUENCE_CHARS for marker in self._markers):
            raise ValueError(
                f"A marker must not be empty or start with one of {_ESCAPE_SEQUENCE_CHARS}"
            )

    @property
    def _markers(self) -> tuple[str, ...]:
        return self.opening, self.closing, self.separator

    def render(self, turn: Column) -> Column:
        """Render an already escaped struct of `role` and `text` as formatted text."""
        opening = lit(self.opening)
        separator = lit(self.separator)
        suffix = lit(self.closing + self.gap)
        return concat(opening, turn["role"], separator, turn["text"], suffix)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with unescaped `role` and `text`."""

        def parse_turn(content: Column) -> Column:
            role = substring_index(content, self.separator, 1)
            text = substr(content, length(role) + len(self.separator) + 1)
            return _turn_struct(self.unescape(role), self.unescape(text))

        segments = F.filter(
            split(formatted, re.escape(self.opening)), lambda _, i: i > 0
        )
        contents = transform(
            segments, lambda segment: substring_index(segment, self.closing, 1)
        )
        return transform(contents, parse_turn)

    def unescape(self, content: Column) -> Column:
        """Decode the escape sequences in a role or text."""
        for character in [*_marker_first_chars(self._markers), _BACKSLASH]:
            content = _replace(content, _unicode_escape(character), character)
        return content

    def escape(self, turn: Column) -> Column:
        """Apply the minimal escaping a turn needs to round-trip through `render` and `parse`."""

        def escape_with(escape_fn: _EscapeFunction) -> Column:
            text_markers = self.opening, self.closing
            return _turn_struct(
                escape_fn(turn["role"], self._markers),
                escape_fn(turn["text"], text_markers),
            )

        def keep_if_round_trips(candidate: Column) -> Column:
            return when(self.parse(self.render(candidate)) == array(turn), candidate)

        candidates = [
            turn,
            escape_with(_escape_markers),
            escape_with(_escape_markers_and_sequences),
        ]
        return coalesce(
            *[let(c, keep_if_round_trips) for c in candidates],
            escape_with(_escape_marker_first_chars),
        )


CHATML = ChatTemplate(opening="<|im_start|>", separator="\n", closing="<|im_end|>")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` for training.

    Returns `conv_id`, `part`, `section`, `formatted`, `loss_spans` (the code point range of each
    text whose role is in `loss_roles`), `n_escaped` (the number of escaped turns) and `round_trip`
    (whether `formatted` parses back to its source turns; false only if the template conflicts with
    itself).

    Each part covers `turns_per_part` turn numbers, so a very long conversation is spread across
    tasks and rows. If duplicate or null turn numbers give a part more rows than that, it is split
    into sections of that size. Concatenating in part and section order gives the full text. Most
    conversations fit in one row.

    A null role or text is treated as empty. Null turn numbers sort last. Rows with the same turn
    number, including duplicates, are all kept and ordered by role and text. Null ids are grouped
    into one conversation. Empty input returns no rows. Other columns are ignored.
    """
    position = coalesce(col("turn").cast("bigint"), lit(2**63 - 1))
    source = _turn_struct(text_or_empty("role"), text_or_empty("text"))
    positioned_df = turns.select(
        "conv_id", position.alias("position"), source.alias("source")
    )
    positioned_df = positioned_df.withColumn(
        "part", expr(f"position div {turns_per_part:d}")
    )
    parts_df = (
        _assign_sections(positioned_df, turns_per_part)
        .groupBy("conv_id", "part", "section")
        .agg(sort_array(collect_list(struct("position", "source"))).alias("ordered"))
        .withColumn("source", col("ordered.source"))
        .withColumn("escaped", transform("source", template.escape))
        .withColumn("rendered", transform("escaped", template.render))
        .withColumn("formatted", array_join("rendered", ""))
    )

    def get_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.closing + template.gap)
        is_loss_role = template.unescape(turn["role"]).isin(*loss_roles)
        return when(is_loss_role, span(end - length(turn["text"]), end))

    turn_ends = prefix_scan(transform("rendered", lambda turn: length(turn)))
    escaped_flags = zip_with("source", "escaped", lambda before, after: before != after)
    return parts_df.select(
        "conv_id",
        "part",
        "section",
        "formatted",
        array_compact(zip_with("escaped", turn_ends, get_loss_span)).alias(
            "loss_spans"
        ),
        size(array_remove(escaped_flags, False)).alias("n_escaped"),
        (template.parse(col("formatted")) == col("source")).alias("round_trip"),
    )


def compute_chat_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_chats` and compute audit digests for each conversation.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over every role and text, each followed by a
    newline), `loss_chars` and `loss_sha256` (over the unescaped text in the loss mask) and
    `formatted_chars`. SHA-256 does not support partial aggregation, so all parts of a conversation
    are collected into one row here.
    """
    newline = lit("\n")
    lines = transform("turns", lambda t: concat(t["role"], newline, t["text"], newline))
    loss_texts = transform(
        extract_spans(col("formatted"), col("loss_spans")), template.unescape
    )
    multipart_df = prepare_lookup_table(
        parts.groupBy(col("conv_id").alias("id")).count().where("count > 1")
    )
    parsed_df = (
        parts.withColumn("turns", template.parse(col("formatted")))
        .withColumns(
            {"lines": array_join(lines, ""), "masked": array_join(loss_texts, "")}
        )
        .join(multipart_df, col("conv_id").eqNullSafe(col("id")), "left")
        .withColumn("is_whole", isnull("count"))
    )

    def compute_digest(column_name: str) -> Column:
        """Hash single-row conversations before the shuffle and multi-row ones after it."""
        piece = (
            when(col("is_whole"), sha2(column_name, 256))
            .otherwise(col(column_name))
            .alias("piece")
        )
        pieces = sort_array(collect_list(struct("part", "section", piece)))
        concatenated = array_join(pieces["piece"], "")
        return when(col("is_whole"), concatenated).otherwise(sha2(concatenated, 256))

    digests_df = parsed_df.groupBy("conv_id", "is_whole").agg(
        F.sum(size("turns")).alias("n_turns"),
        compute_digest("lines").alias("turns_sha256"),
        F.sum(length("masked")).alias("loss_chars"),
        compute_digest("masked").alias("loss_sha256"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )
    return digests_df.drop("is_whole")


def _assign_sections(turns: DataFrame, max_rows: int) -> DataFrame:
    """Add a `section` column that splits parts every `max_rows` rows, sorting only oversized parts."""
    part_key = struct("conv_id", "part")
    oversized_parts_df = prepare_lookup_table(
        turns.groupBy(part_key.alias("key")).count().where(col("count") > max_rows)
    )
    join_condition = part_key == col("key")
    skewed_df = turns.join(oversized_parts_df, join_condition, "left_semi")
    ranked_df = with_running_aggregates(
        skewed_df, ["conv_id", "part"], ["position", "source"], F.sum, row=lit(1)
    )
    sections_df = ranked_df.select(
        *turns.columns, expr(f"(row - 1) div {max_rows:d} AS section")
    )
    return sections_df.union(
        turns.join(oversized_parts_df, join_condition, "left_anti").select("*", lit(0))
    )


def _escape_markers(content: Column, markers: Sequence[str]) -> Column:
    for marker in markers:
        content = _replace(content, marker, _unicode_escape(marker[0]) + marker[1:])
    return content


def _escape_markers_and_sequences(content: Column, markers: Sequence[str]) -> Column:
    """Escape markers and any content that already looks like an escape sequence."""
    return _escape_markers(content, [f"{_BACKSLASH}u", *markers])


def _escape_marker_first_chars(content: Column, markers: Sequence[str]) -> Column:
    """Escape every backslash and every character that starts a marker.

    This final fallback also handles content that forms a marker with the text that follows it.
    """
    return _escape_markers(content, [_BACKSLASH, *_marker_first_chars(markers)])


def _marker_first_chars(markers: Sequence[str]) -> list[str]:
    return sorted({marker[0] for marker in markers})


def _unicode_escape(character: str) -> str:
    return f"{_BACKSLASH}u{ord(character):04x}"


def _replace(content: Column, old: str, new: str) -> Column:
    return replace(content, lit(old), lit(new))


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))
