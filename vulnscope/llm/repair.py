"""Detect faults in conversations and repair their structure with minimum-cost edits.

A well-formed conversation is either empty or an optional system turn followed by user/assistant
pairs. Spark sorts the rows, detects faults and applies the edits. Only a one-character code per
row is sent to Python, where `derivations` selects the edits.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode_outer,
    expr,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    translate,
    try_add,
    try_subtract,
    unhex,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from vulnscope.llm.derivations import (
    CLOSED,
    DELETE,
    DOOMED,
    END,
    INSERT,
    OPEN,
    cheapest_edits,
    joined_passages,
    route,
    row_passages,
)
from vulnscope.llm.expressions import let, text_or_empty
from vulnscope.operators.keys import other_rows
from vulnscope.operators.ordering import with_running_aggregates
from vulnscope.operators.placement import broadcast_if_small, prepare_for_skew_join
from vulnscope.session import materialize, stage_as_parquet

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_PREFIX_CHARS = 64
_MAX_COUNT = 2**63 - 1

_TRANSITIONS_TYPE = pa.list_(pa.list_(pa.int64()))
_SOURCES_TYPE = pa.list_(pa.struct({"place": pa.int32(), "role": pa.string()}))
_EDITS_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "sources": _SOURCES_TYPE}
)


def repair_conversations(
    turns: DataFrame,
    section_rows: int = 256,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Repair each conversation with minimum-cost edits, breaking ties by smallest audit string.

    A row's fault is the first that applies: `blank` (whitespace only), `duplicate` (same role and
    text as an earlier row) or `truncated` (does not end in `.`, `!` or `?`). The edits and their
    costs are Keep (0), Rerole to user or assistant (2), Delete (3), which is required for blank and
    duplicate rows, and Insert an empty turn (2). Retaining a truncated row costs 1 more. Roles are
    classified by their first letter.

    Returns one row per zero-based `section` of at most `section_rows` rows of a conversation:
    `conv_id`, its number of `sections`, the repaired `turns` (role, text), the `originals` (turn,
    role, fault), the one-letter edit codes as `audit`, and counts that are additive across
    sections: missing turn numbers (`gaps`), each fault type, invalid role transitions (`illegal`),
    and `cost`. The edits are optimal for the whole conversation, but no task holds more than one
    section of it.

    Rows are ordered by turn (nulls first), then by role, the first 64 characters of the text and
    its SHA-256. Repeated rows count as duplicates. A null role or text is treated as empty, and
    texts are checked in full regardless of length. Rows with a null id form one conversation. Gap
    counts are capped at 2^63 - 1. Empty input gives empty output, and other columns are not read.
    """
    if section_rows < 2:
        raise ValueError("A section must have room for two rows")
    rows = turns.select(
        struct(col(id_column).alias("id")).alias("conversation"),
        col(turn_column).cast("bigint").alias("turn"),
        text_or_empty(role_column).alias("role"),
        text_or_empty(text_column).alias("text"),
    )
    section_counts = rows.groupBy("conversation").agg(
        ceil(count("*") / section_rows).alias("sections")
    )
    long_convs = materialize(section_counts.where("sections > 1"))
    if long_convs.isEmpty():
        return _repair_sections(_build_single_sections(rows))
    multi_section = _split_into_sections(
        rows.join(broadcast_if_small(long_convs), "conversation"), section_rows
    )
    return _repair_sections(
        _build_single_sections(
            other_rows(rows, long_convs.select("conversation"))
        ).unionByName(multi_section)
    )


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode the output of `repair_conversations` into `conv_id`, `turn`, `role` and `text` rows.

    Turns are renumbered consecutively from 0 across all sections of a conversation.
    """
    sections = _with_section_offsets(repaired, ["turns"], turns_before=F.size("turns"))
    rows = sections.select("*", posexplode("turns").alias("place", "repaired"))
    return rows.selectExpr("conv_id", "turns_before + place AS turn", "repaired.*")


def repair_log(repaired: DataFrame) -> DataFrame:
    """Return one row per edit from `repair_conversations`, giving the lineage of each input row.

    The columns are `conv_id`, the zero-based `step` and one-letter `edit` code; the `turn`, `role`
    and `fault` of the original row (null for an Insert); and `new_turn` and `new_role` as in
    `repaired_turns` (null for a Delete). No text is shuffled.
    """
    sections = _with_section_offsets(
        repaired.withColumn("new_roles", col("turns.role")),
        ["audit", "originals", "new_roles"],
        steps_before=length("audit"),
        turns_before=F.size("turns"),
    )

    def index_excluding(edit: str) -> Column:
        """Count the section's earlier edits other than `edit`. Null if this edit is `edit`."""
        other_edits = replace(left("audit", "place"), lit(edit))
        return when(col("edit") != edit, length(other_edits))

    edits = posexplode(regexp_extract_all("audit", lit("."), 0)).alias("place", "edit")
    original = get("originals", index_excluding(INSERT))
    return sections.select("*", edits).select(
        "conv_id",
        (col("steps_before") + col("place")).alias("step"),
        "edit",
        *[original[name].alias(name) for name in ("turn", "role", "fault")],
        (col("turns_before") + index_excluding(DELETE)).alias("new_turn"),
        get("new_roles", index_excluding(DELETE)).alias("new_role"),
    )


def repair_report(repaired: DataFrame) -> DataFrame:
    """Aggregate `repair_conversations` into per-conversation counts, `audit` and `repaired_sha256`.

    The digest covers the repaired turns as `role:text` lines. Hashing is sequential, so the
    sections of a long conversation are streamed in order through one task, which buffers only the
    audit.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    content = array_join(lines, "\n").cast("binary")
    single_section = repaired.where("sections = 1").select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2(content, 256).alias("repaired_sha256")
    )

    def merge_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, section in enumerate(batch.to_pylist()):
                if section["section"] == 0:
                    totals, audits, digest, separator = (
                        Counter(),
                        [],
                        hashlib.sha256(),
                        b"",
                    )
                totals.update({name: section[name] for name in COUNT_COLUMNS})
                audits.append(section["audit"])
                if section["content"]:
                    digest.update(separator + section["content"])
                    separator = b"\n"
                if len(audits) == section["sections"]:
                    yield pa.record_batch(
                        {"conv_id": batch["conv_id"].slice(i, 1)}
                        | {
                            name: [min(totals[name], _MAX_COUNT)]
                            for name in COUNT_COLUMNS
                        }
                        | {
                            "audit": ["".join(audits)],
                            "repaired_sha256": [digest.hexdigest()],
                        }
                    )

    multi_section = (
        repaired.where("sections > 1")
        .select(
            "conv_id",
            "section",
            "sections",
            *COUNT_COLUMNS,
            "audit",
            content.alias("content"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section")
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in single_section.dtypes)
    return single_section.union(multi_section.mapInArrow(merge_sections, schema))


def _with_section_offsets(
    repaired: DataFrame, columns: list[str], **sizes: Column
) -> DataFrame:
    """Select `columns` and add the sum of each of `sizes` over the preceding sections."""
    size_columns = {name: col("sizes")[name] for name in sizes}
    size_struct = struct(
        *[size.cast("bigint").alias(name) for name, size in sizes.items()]
    )
    sections = repaired.select(
        "conv_id", "section", "sections", *columns, size_struct.alias("sizes")
    )
    multi_section = materialize(sections.where("sections > 1"))
    running_totals = with_running_aggregates(
        multi_section, ["conv_id"], ["section"], F.sum, **size_columns
    )
    all_totals = (
        sections.where("sections = 1")
        .withColumns(size_columns)
        .unionByName(running_totals)
    )
    return all_totals.withColumns(
        {name: col(name) - size for name, size in size_columns.items()}
    )


def _sort_fields(turn: Column, role: Column, text: Column) -> list[Column]:
    """Return the sort and deduplication key, whose size is bounded regardless of text length."""
    prefix = text.substr(1, _PREFIX_CHARS)
    digest = unhex(sha2(text, 256))
    fields = {"turn": turn, "role": role, "opening": prefix, "digest": digest}
    return [value.alias(name) for name, value in fields.items()]


def _build_single_sections(rows: DataFrame) -> DataFrame:
    """Collect each short conversation into one section, shuffling its text only once."""

    def with_sort_key(row: Column) -> Column:
        text = row["text"]
        return struct(*_sort_fields(row["turn"], row["role"], text), text.alias("text"))

    def flag_duplicates(sorted_rows: Column, dedup_keys: Column) -> Column:
        def flag_row(row: Column, index: Column) -> Column:
            is_duplicate = array_position(dedup_keys, dedup_keys[index]) <= index
            return row.dropFields("opening", "digest").withField(
                "repeated", is_duplicate
            )

        return transform(sorted_rows, flag_row)

    def with_duplicate_flags(sorted_rows: Column) -> Column:
        dedup_keys = transform(
            sorted_rows, lambda row: struct(row["digest"], row["role"])
        )
        return let(dedup_keys, lambda keys: flag_duplicates(sorted_rows, keys))

    grouped = rows.groupBy("conversation").agg(
        collect_list(struct("turn", "role", "text")).alias("rows")
    )
    return grouped.withColumns(
        {
            "rows": let(
                sort_array(transform("rows", with_sort_key)), with_duplicate_flags
            ),
            "section": lit(0).cast("bigint"),
            "sections": lit(1).cast("bigint"),
            "previous": lit(None).cast("struct<turn: bigint, role: string>"),
            "before": lit(OPEN),
            "after": lit(CLOSED),
        }
    )


def _split_into_sections(rows: DataFrame, size: int) -> DataFrame:
    """Split long conversations into sections, each with its optimal start and end states.

    Rows are numbered and checked for duplicates without their text, which is joined back later.
    """
    staged = stage_as_parquet(
        rows.withColumn("row_id", monotonically_increasing_id()), "turns"
    )
    fields = _sort_fields(*map(col, ("turn", "role", "text")))
    sort_keys = staged.select("conversation", *fields, "row_id")
    numbered = with_running_aggregates(
        sort_keys, ["conversation"], sort_keys.columns[1:], F.sum, place=lit(1)
    )
    positions = materialize(numbered.drop("opening"))

    dedup_key = ["conversation", "role", "digest"]
    first_occurrences = positions.groupBy(dedup_key).agg(F.min("place").alias("first"))
    row_metadata = positions.join(
        prepare_for_skew_join(first_occurrences), dedup_key
    ).selectExpr(
        "row_id",
        "place",
        "place > first AS repeated",
        f"(place - 1) DIV {size:d} AS section",
    )
    boundary_rows = positions.where(col("place") % size == 0).selectExpr(
        "conversation",
        f"place DIV {size:d} AS section",
        "struct(turn, role) AS previous",
    )
    row = struct("turn", "role", "text", "repeated")
    section_key = ["conversation", "section"]
    sections = stage_as_parquet(
        staged.join(row_metadata, "row_id")
        .groupBy(section_key)
        .agg(
            F.max("sections").alias("sections"),
            _collect_ordered(row, "place").alias("rows"),
        )
        .join(boundary_rows, section_key, "left"),
        "sections",
    )
    transitions = _apply_python_udf(row_passages, _TRANSITIONS_TYPE, "kinds").alias(
        "passages"
    )
    summaries = _with_faults_and_kinds(sections).select(
        *section_key, "sections", transitions
    )
    return sections.join(
        materialize(_solve_boundary_states(summaries, size)), section_key
    )


def _solve_boundary_states(summaries: DataFrame, group_size: int) -> DataFrame:
    """Compute each section's `before` and `after` states from the transitions in `passages`.

    Up to `group_size` sections are solved together. Longer conversations are solved recursively,
    treating each group as one section at the next level.
    """
    groups = materialize(
        summaries.withColumnRenamed("section", "member")
        .groupBy(
            "conversation",
            expr(f"member DIV {group_size:d} AS section"),
            ceil(col("sections") / group_size).alias("sections"),
        )
        .agg(_collect_ordered(col("passages"), "member").alias("members"))
    )
    solved = groups.where("sections = 1").withColumns(
        {"before": lit(OPEN), "after": lit(CLOSED)}
    )
    if not (unsolved := groups.where("sections > 1")).isEmpty():
        group_summaries = unsolved.withColumn(
            "passages", _apply_python_udf(joined_passages, _TRANSITIONS_TYPE, "members")
        )
        solved = solved.unionByName(
            unsolved.join(
                _solve_boundary_states(group_summaries, group_size),
                ["conversation", "section"],
            )
        )

    best_path = _apply_python_udf(
        route, _TRANSITIONS_TYPE, "members", "before", "after"
    )
    return solved.select(
        "*", posexplode_outer(best_path).alias("member", "passage")
    ).select(
        "conversation",
        (col("section") * group_size + col("member")).alias("section"),
        col("passage")[0].alias("before"),
        col("passage")[1].alias("after"),
    )


def _with_faults_and_kinds(sections: DataFrame) -> DataFrame:
    """Add each section's per-row `faults` and `kinds`, the row codes that `derivations` expects."""

    def detect_fault(row: Column) -> Column:
        return let(
            rtrim(row["text"], lit(_WHITESPACE)),
            lambda text: when(text == "", "blank")
            .when(row["repeated"], "duplicate")
            .when(~text.substr(-1, 1).isin(*_SENTENCE_ENDS), "truncated"),
        )

    def encode_kind(row: Column, fault: Column) -> Column:
        role_code = when(
            _role_initial(row).isin("s", "u", "a"), _role_initial(row)
        ).otherwise("o")
        fault_code = when(
            fault == "truncated", translate(role_code, "suao", "SUAO")
        ).otherwise(DOOMED)
        return when(fault.isNull(), role_code).otherwise(fault_code)

    end_marker = when(col("section") == col("sections") - 1, END)
    # The explode stops Spark from inlining these lambdas into Python UDF arguments, which fails.
    kinds = explode_outer(
        array(concat_ws("", zip_with("rows", "faults", encode_kind), end_marker))
    )
    return sections.withColumn("faults", transform("rows", detect_fault)).withColumn(
        "kinds", kinds
    )


def _repair_sections(sections: DataFrame) -> DataFrame:
    def sum_over_adjacent_rows(metric: Callable[[Column, Column], Column]) -> Column:
        """Sum `metric(previous, row)` over all rows that have a previous row."""

        def evaluate_row(row: Column, index: Column) -> Column:
            previous_in_section = get("rows", index - 1).dropFields("text", "repeated")
            previous = coalesce(previous_in_section, "previous")
            return when(previous.isNotNull(), metric(previous, row))

        def saturating_add(acc: Column, value: Column) -> Column:
            return coalesce(try_add(acc, value), lit(_MAX_COUNT))

        values = array_compact(transform("rows", evaluate_row))
        return aggregate(values, lit(0).cast("bigint"), saturating_add)

    def count_missing_turns(previous: Column, row: Column) -> Column:
        gap = try_subtract(row["turn"] - 1, previous["turn"])
        return when(previous["turn"] < row["turn"], coalesce(gap, lit(_MAX_COUNT)))

    def is_invalid_transition(previous: Column, row: Column) -> Column:
        return when(
            ~concat(_role_initial(previous), _role_initial(row)).isin(
                *_VALID_ROLE_TRANSITIONS
            ),
            1,
        )

    def count_faults(fault: str) -> Column:
        return (
            F.size(F.filter("faults", lambda x: x == fault)).cast("bigint").alias(fault)
        )

    def build_turn(source: Column) -> Column:
        row = get("rows", source["place"])
        role = coalesce(source["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    def annotate_original(row: Column, fault: Column) -> Column:
        return row.dropFields("text", "repeated").withField("fault", fault)

    @arrow_udf(from_arrow_type(_EDITS_TYPE))
    def compute_edits(kinds: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        # Most conversations share a few row patterns, so memoise the solver within each batch.
        args = (column.to_pylist() for column in (kinds, before, after))
        return pa.array(list(map(cache(cheapest_edits), *args)), _EDITS_TYPE)

    with_edits = _with_faults_and_kinds(sections).withColumn(
        "edits", compute_edits("kinds", "before", "after")
    )
    return with_edits.select(
        col("conversation.id").alias("conv_id"),
        "section",
        "sections",
        transform("edits.sources", build_turn).alias("turns"),
        zip_with("rows", "faults", annotate_original).alias("originals"),
        "edits.audit",
        sum_over_adjacent_rows(count_missing_turns).alias("gaps"),
        *map(count_faults, FAULT_TYPES),
        sum_over_adjacent_rows(is_invalid_transition).alias("illegal"),
        "edits.cost",
    )


def _role_initial(row: Column) -> Column:
    return row["role"].substr(1, 1)


def _collect_ordered(value: Column, order_column: str) -> Column:
    return sort_array(collect_list(struct(order_column, value.alias("value"))))["value"]


def _apply_python_udf(
    func: Callable, return_type: pa.DataType, *columns: str
) -> Column:
    @arrow_udf(from_arrow_type(return_type))
    def apply_to_rows(rows: pa.Array) -> pa.Array:
        return pa.array([func(*row.values()) for row in rows.to_pylist()], return_type)

    return apply_to_rows(struct(*columns))
