"""Parse and validate scanner reports in a single pass.

`from_json` is too permissive for validation: it coerces numbers to strings, ignores trailing
content, and cannot distinguish a missing key (valid) from a null object (invalid). Reports are
therefore parsed as variants, which preserve each value's JSON type.

The variant parser rejects some valid JSON: duplicate keys, deep nesting, and very long strings,
keys or numbers. Only the few reports it rejects are sent to a Python fallback parser, which has no
such limits.
"""

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    coalesce,
    col,
    explode_outer,
    posexplode_outer,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from vulnscope.ingest import strict_json
from vulnscope.schemas import BAD_STRUCTURE, INVALID_JSON, SEVERITY_COUNTERS
from vulnscope.session import stage_as_parquet

# Values of `report_state`, besides INVALID_JSON and BAD_STRUCTURE.
WELL_FORMED = "well_formed"
EMPTY = "empty"

# Intermediate state for reports that Spark could not parse and that await the fallback parser.
_PARSE_FAILED = "refused"

REPORT_SCHEMA = """STRUCT<
    source: STRUCT<target: STRUCT<imageSize: VARIANT>>,
    matches: ARRAY<STRUCT<
        vulnerability: STRUCT<id: VARIANT, severity: VARIANT, fix: STRUCT<state: VARIANT>>,
        artifact: STRUCT<name: VARIANT, version: VARIANT>
    >>
>"""
_REPORT_SHAPE = {
    "source": {"target": {"imageSize": int}},
    "matches": [
        {
            "vulnerability": {"id": str, "severity": str, "fix": {"state": str}},
            "artifact": {"name": str, "version": str},
        }
    ],
}

# String fields extracted from each match, mapped to their JSON paths within the match.
MATCH_FIELDS = {
    "vulnerability_name": "vulnerability.id",
    "severity": "vulnerability.severity",
    "package_name": "artifact.name",
    "package_version": "artifact.version",
    "fix_state": "vulnerability.fix.state",
}
_IMAGE_SIZE_PATH = "source.target.imageSize"

# Paths of optional but non-nullable containers, relative to the report root and the match root.
_REPORT_CONTAINERS = ("", ".source", ".source.target", ".matches")
_MATCH_CONTAINERS = ("", ".vulnerability", ".vulnerability.fix", ".artifact")

# Scanner outputs that count as an empty report, as serialized by Spark.
_EMPTY_VALUES = ("{}", "[]", "null", "false", '""', "0", "0.0", "-0.0")


def parse_reports(
    df: DataFrame,
    json_col: Column,
    fields: Collection[str] = MATCH_FIELDS,
    keep_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Parse `json_col` into `report_state`, `image_size`, `match_count` and `matches`.

    If `keep_cols` is given, all other input columns are dropped. The last three output columns are
    null unless the report is well-formed, so a report is never partially ingested. `matches` is an
    array of structs with the requested `fields`. Other fields are validated but not converted,
    since converting them would account for a third of the work.

    Batch input is parsed eagerly, once, and staged in the shared directory. Parse failures are a
    side output of that pass, and only those rows go through Python. Streaming input has no side
    output, so the fallback UDF runs on every row and receives null unless Spark's parser failed.
    """
    keep_cols = df.columns if keep_cols is None else list(keep_cols)
    spark_parsed = _parse_with_spark(df, json_col, fields, keep_cols)
    if df.isStreaming:
        parsed = _apply_fallback_parser(spark_parsed, fields, keep_cols)
    else:
        staged = stage_as_parquet(spark_parsed, "reports")
        needs_fallback = col("report_state") == _PARSE_FAILED
        fallback_parsed = _apply_fallback_parser(
            staged.where(needs_fallback), fields, keep_cols
        )
        parsed = (
            staged.where(~needs_fallback).drop("_refused").unionByName(fallback_parsed)
        )
    match_count = array_size("matches").cast("bigint").alias("match_count")
    return parsed.select(
        *keep_cols, "report_state", "image_size", match_count, "matches"
    )


def flatten_matches(reports: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode matches into rows of `keep_cols`, index `pos` and match fields, keeping duplicates."""
    # With plain `posexplode`, Spark infers a filter that evaluates the array a second time.
    return (
        reports.select(*keep_cols, posexplode_outer("matches").alias("pos", "match"))
        .where(col("pos").isNotNull())
        .select(*keep_cols, "pos", "match.*")
    )


def severity_count_columns() -> list[Column]:
    """Build the scan history's total and per-severity count columns for a parsed report.

    Every match counts toward the total, but per-severity counts require the exact label.
    """
    count_cols = [
        F.expr(
            f"bigint(size(filter(matches.severity, label -> label = '{label}')))"
        ).alias(col_name)
        for label, col_name in SEVERITY_COUNTERS.items()
    ]
    return [col("match_count").alias("total_vulnerabilities"), *count_cols]


def _parse_with_spark(
    df: DataFrame, json_col: Column, fields: Collection[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Parse reports with Spark's variant parser, keeping the raw text of failures in `_refused`."""
    # The parser stops after the first value. To detect trailing content, wrap the text in an array
    # with its own hash as a sentinel, which is the second element only if nothing trails the value.
    parsed = _with_columns_evaluated_once(
        df.withColumns({"_text": json_col, "_seal": xxhash64(json_col)}),
        _json=F.expr("try_parse_json('[' || _text || ',' || _seal || ']')"),
        _report=F.expr(f"try_variant_get(_json, '$[0]', '{REPORT_SCHEMA}')"),
        _state=F.expr(_report_state_sql()),
    )
    match_sql = _match_struct(
        {name: f"string(match.{MATCH_FIELDS[name]})" for name in fields}
    )
    report_exprs = {
        "image_size": f"bigint(_report.{_IMAGE_SIZE_PATH})",
        "matches": f"coalesce(transform(_report.matches, match -> {match_sql}), array())",
    }
    needs_fallback = (col("_state") == INVALID_JSON) & (col("_text") != "")
    return parsed.select(
        *keep_cols,
        when(needs_fallback, _PARSE_FAILED)
        .otherwise(col("_state"))
        .alias("report_state"),
        *[
            F.expr(f"if(_state = '{WELL_FORMED}', {sql}, NULL) {alias}")
            for alias, sql in report_exprs.items()
        ],
        when(needs_fallback, col("_text").cast("binary")).alias("_refused"),
    )


def _apply_fallback_parser(
    df: DataFrame, fields: Collection[str], keep_cols: Sequence[str]
) -> DataFrame:
    match_sql = _match_struct({name: f"match.{name}" for name in fields})
    return _with_columns_evaluated_once(
        df, _second=_parse_without_limits(col("_refused"))
    ).select(
        *keep_cols,
        coalesce("_second.state", "report_state").alias("report_state"),
        coalesce("image_size", "_second.image_size").alias("image_size"),
        F.expr(
            f"nvl(matches, transform(_second.matches, match -> {match_sql})) AS matches"
        ),
    )


def _match_struct(field_exprs: dict[str, str]) -> str:
    """Build the SQL for a match struct, or `true` if empty, as Parquet disallows empty structs."""
    fields_sql = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
    return f"struct({fields_sql})" if fields_sql else "true"


def _parse_without_limits(json_col: Column) -> Column:
    """Parse a report that Spark rejected into its state and contents. Null input returns null."""
    match_type = pa.struct(dict.fromkeys(MATCH_FIELDS, pa.string()))
    result_type = pa.struct(
        {
            "state": pa.string(),
            "image_size": pa.int64(),
            "matches": pa.list_(match_type),
        }
    )

    def parse_report(payload: bytes) -> dict:
        try:
            report = strict_json.parse(payload.decode())
        except ValueError:
            return {"state": INVALID_JSON}
        if not report or not strict_json.matches_shape(report, _REPORT_SHAPE):
            return {"state": BAD_STRUCTURE if report else EMPTY}
        matches = [
            {
                name: strict_json.get_scalar_at_path(match, path)
                for name, path in MATCH_FIELDS.items()
            }
            for match in report.get("matches", [])
        ]
        image_size = strict_json.get_scalar_at_path(report, _IMAGE_SIZE_PATH)
        return {"state": WELL_FORMED, "image_size": image_size, "matches": matches}

    @arrow_udf(from_arrow_type(result_type))
    def fallback_parser_udf(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [parse_report(p.as_py()) if p.is_valid else None for p in payloads],
            result_type,
        )

    return fallback_parser_udf(json_col)


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through generators so Spark does not inline them into later filters."""
    for name, column in columns.items():
        df = df.withColumn(name, explode_outer(array(column)))
    return df


def _report_state_sql() -> str:
    empty_values = ", ".join(f"'{value}'" for value in _EMPTY_VALUES)
    return f"""CASE
        WHEN NOT try_variant_get(_json, '$[1]', 'bigint') <=> _seal THEN '{INVALID_JSON}'
        WHEN _report.source IS NULL AND _report.matches IS NULL
            AND to_json(variant_get(_json, '$[0]')) IN ({empty_values}) THEN '{EMPTY}'
        WHEN {_type_check_sql()} THEN '{WELL_FORMED}'
        ELSE '{BAD_STRUCTURE}'
    END"""


def _type_check_sql() -> str:
    """Build the SQL predicate that validates a report against the schema.

    Containers must cast successfully or be absent. Scalars must have the expected type or be null.
    """

    def scalar_check_sql(expr: str, expected_type: str) -> str:
        return f"coalesce(schema_of_variant({expr}), 'VOID') IN ('{expected_type}', 'VOID')"

    def container_check_sql(cast_expr: str, path: str) -> str:
        return f"({cast_expr} IS NOT NULL OR variant_get(_json, {path}) IS NULL)"

    match_rules = [
        *(
            container_check_sql(
                f"match{subpath}", f"'$[0].matches[' || pos || ']{subpath}'"
            )
            for subpath in _MATCH_CONTAINERS
        ),
        *(
            scalar_check_sql(f"match.{path}", "STRING")
            for path in MATCH_FIELDS.values()
        ),
    ]
    invalid_matches_sql = (
        f"filter(_report.matches, (match, pos) -> NOT ({' AND '.join(match_rules)}))"
    )
    report_rules = [
        *(
            container_check_sql(f"_report{subpath}", f"'$[0]{subpath}'")
            for subpath in _REPORT_CONTAINERS
        ),
        scalar_check_sql(f"_report.{_IMAGE_SIZE_PATH}", "BIGINT"),
        f"coalesce(array_size({invalid_matches_sql}), 0) = 0",
    ]
    return " AND ".join(report_rules)
