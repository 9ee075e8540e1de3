"""Test report parsing and attempt classification. The malformed reports are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tests.support import (
    at,
    make_attempt,
    make_image,
    match,
    make_report,
    rows,
    write_tables,
)
from vulnscope.ingest import queries, strict_json
from vulnscope.ingest.reports import parse_reports

REPORTS_BY_STATE = {
    "invalid_json": [
        None,
        "",
        " \n",
        '{"matches": [',
        "{'matches': []}",
        '{"matches": [],}',
        '{"matches": []} done',
        '{"matches": []}, 1',
        '{"matches": []}] 1',
        '{"matches": []}{"matches": []}',
        'warning: old\n{"matches": []}',
        '﻿{"matches": []}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "raw\ttab"}',
        '{"a": 1 /* note */}',
    ],
    "empty": ["{}", " { }\n", "[]", "null", "false", "0", "-0", "0.00", "0e3", '""'],
    "bad_structure": [
        "true",
        "7",
        '"text"',
        '"{}"',
        '[{"matches": []}]',
        '{"matches": null}',
        '{"matches": {}}',
        '{"matches": ""}',
        '{"matches": [null]}',
        '{"matches": [{}, []]}',
        '{"matches": [{"vulnerability": null}]}',
        '{"matches": [{"vulnerability": {"fix": null}}]}',
        '{"matches": [{"vulnerability": {"fix": "fixed"}}]}',
        '{"matches": [{"vulnerability": {"id": 5}}]}',
        '{"matches": [{"vulnerability": {"severity": {"level": "High"}}}]}',
        '{"matches": [{"vulnerability": {"fix": {"state": true}}}]}',
        '{"matches": [{"artifact": []}]}',
        '{"matches": [{"artifact": {"version": 1.5}}]}',
        '{"matches": [], "matches": null}',
        '{"source": null}',
        '{"source": {"target": "image"}}',
        '{"source": {"target": {"imageSize": "12"}}}',
        '{"source": {"target": {"imageSize": 1.5}}}',
        '{"source": {"target": {"imageSize": true}}}',
        '{"source": {"target": {"imageSize": 9223372036854775808}}}',
    ],
    "well_formed": [
        '{"note": null}',
        '{"MATCHES": null}',
        ' {"matches": []}\r\n',
        '{"matches": [{}]}',
        '{"matches": null, "matches": []}',
        '{"matches": [{"related": [{"fix": null}], "vulnerability": {"id": null}}]}',
        '{"source": {"target": {"imageSize": null}}}',
        '{"source": {"target": {"imageSize": -9223372036854775808}}}',
    ],
}


def parse(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "place int, text string")
    return parse_reports(df, col("text")).orderBy("place").collect()


@pytest.mark.parametrize("state", REPORTS_BY_STATE)
def test_report_state(spark, state):
    parsed = parse(spark, REPORTS_BY_STATE[state])
    assert {row.text: row.report_state for row in parsed} == dict.fromkeys(
        REPORTS_BY_STATE[state], state
    )
    assert all((row.matches is not None) == (state == "well_formed") for row in parsed)


@pytest.mark.parametrize("state", ["invalid_json", "bad_structure", "well_formed"])
def test_fallback_parser_agrees_with_spark_parser(spark, state):
    # Spark's parser rejects duplicate keys, so adding one forces the fallback.
    texts = [text for text in REPORTS_BY_STATE[state] if text and text.startswith('{"')]
    parsed = parse(spark, ['{"again": 1, "again": 2, ' + text[1:] for text in texts])
    assert [row[2:] for row in parsed] == [row[2:] for row in parse(spark, texts)]


def test_reports_exceeding_spark_parser_limits_are_accepted(spark, tmp_path):
    oversized_fields = [
        f'"x": "{"s" * 21_000_000}"',
        f'"{"k" * 60_000}": 1',
        f'"x": {"9" * 5000}',
    ]
    oversized_fields.append(f'"x": {"[" * 30_000}{"]" * 30_000}')
    texts = [
        f"{{{field}, {make_report(match('V1'), size=5)[1:]}"
        for field in oversized_fields
    ]
    attempts = [make_attempt("a", at(i), text) for i, text in enumerate(texts)]
    data_dir = write_tables(
        tmp_path, scan_attempts=attempts, images=[make_image(1, "a")]
    )
    assert (
        rows(queries.classify_attempts(spark, data_dir), "outcome")
        == [("success",)] * 4
    )
    assert rows(queries.flatten_matches(spark, data_dir)) == [
        ("a", at(i), 0, "V1", "High", "zlib", "1.0", "fixed") for i in range(4)
    ]


def test_deeply_nested_documents_are_parsed_strictly():
    depth = 20_000

    def parse_nested(text):
        value = strict_json.parse('{"n":' * depth + text + "}" * depth)
        for _ in range(depth):
            value = value["n"]
        return value

    valid_json = ' [ {"a" : 1, "a": [ ], "b": {}}, "]", -2.5e3, null, [true] ]'
    assert parse_nested(valid_json) == json.loads(valid_json)
    for invalid_json in (
        "[1,]",
        "[,1]",
        "[1 2]",
        "[1}",
        '{"a"}',
        "{1: 2}",
        '{"a": 1,}',
        "NaN",
        "1}",
    ):
        with pytest.raises(ValueError):
            parse_nested(invalid_json)


def test_escapes_are_decoded_and_duplicate_keys_keep_last_value(spark):
    text = r'{"matches": [{"artifact": {"name": 1, "name": "café \"🐳\"\/"}}]}'
    (parsed,) = parse(spark, [text])
    assert [tuple(row) for row in parsed.matches] == [
        (None, None, 'café "🐳"/', None, None)
    ]


def test_large_report_is_validated_through_last_match(spark):
    padded_matches = [{**match("V1"), "description": "x" * 1000}] * 25_000
    df = spark.createDataFrame(
        zip([make_report(*padded_matches), make_report(*padded_matches, None)]),
        "text string",
    )
    assert rows(
        parse_reports(df, col("text")).select("report_state", "match_count")
    ) == [
        ("bad_structure", None),
        ("well_formed", 25_000),
    ]


REPORT_SHAPE = {
    "source": {"target": {"imageSize": int}},
    "matches": [
        {
            "vulnerability": {"id": str, "severity": str, "fix": {"state": str}},
            "artifact": {"name": str, "version": str},
        }
    ],
}


def matches_shape(value, shape):
    if isinstance(shape, dict):
        return isinstance(value, dict) and all(
            matches_shape(value[key], shape[key]) for key in shape if key in value
        )
    if isinstance(shape, list):
        return isinstance(value, list) and all(
            matches_shape(element, shape[0]) for element in value
        )
    return value is None or type(value) is shape


def mostly_valid_json(shape):
    if isinstance(shape, dict):
        valid_values = st.fixed_dictionaries(
            {}, optional={key: mostly_valid_json(shape[key]) for key in shape}
        )
    elif isinstance(shape, list):
        valid_values = st.lists(mostly_valid_json(shape[0]), max_size=3)
    else:
        valid_values = (
            st.text(max_size=4) if shape is str else st.integers(-(2**63), 2**63 - 1)
        )
    arbitrary_values = st.sampled_from(
        [None, True, 0, 1.5, "", "x", [], [{}], {}, {"other": None}]
    )
    return st.integers(0, 7).flatmap(
        lambda draw: arbitrary_values if draw == 7 else valid_values
    )


@given(values=st.lists(mostly_valid_json(REPORT_SHAPE), min_size=60, max_size=60))
def test_schema_validation_matches_python_reference(spark, values):
    expected = [
        (
            "empty"
            if not value
            else (
                "well_formed" if matches_shape(value, REPORT_SHAPE) else "bad_structure"
            )
        )
        for value in values
    ]
    assert [
        row.report_state for row in parse(spark, map(json.dumps, values))
    ] == expected


def test_first_matching_rule_determines_outcome(spark, tmp_path):
    valid_report = make_report(match("V1"))
    cases = [
        (
            make_attempt(
                "a", at(0), valid_report, pull=1, stderr="x: manifest unknown"
            ),
            "manifest_unknown",
            None,
        ),
        (
            make_attempt("a", at(1), valid_report, pull=1, stderr="manifest  unknown"),
            "download_failed",
            None,
        ),
        (
            make_attempt("a", at(2), valid_report, pull=-9, stderr=None),
            "download_failed",
            None,
        ),
        (
            make_attempt("a", at(3), valid_report, stderr="manifest unknown"),
            "success",
            None,
        ),
        (make_attempt("a", at(4), valid_report, scanner=1), "scan_failed", None),
        (make_attempt("a", at(5), valid_report, scanner=None), "scan_failed", None),
        (make_attempt("A", at(6), "{}"), "scan_failed", None),
        (make_attempt("A", at(7), None), "rejected", "invalid_json"),
        (make_attempt("A", at(8), "[1]"), "rejected", "bad_structure"),
        (make_attempt("A", at(9), valid_report), "rejected", "unknown_image"),
    ]
    attempts = [case[0] for case in cases] * 2
    data_dir = write_tables(
        tmp_path, scan_attempts=attempts, images=[make_image(1, "a")]
    )
    outcomes_df = queries.classify_attempts(spark, data_dir)
    assert rows(outcomes_df, "attempted_at", "outcome", "reject_reason") == [
        (attempt["attempted_at"], outcome, reason) for attempt, outcome, reason in cases
    ]


def test_schema_census_covers_all_depths_and_skips_invalid_json(spark, tmp_path):
    texts = [
        '{"a.b": [[1, 2.5], {"": null}], "k": 1, "k": true}',
        '"x"',
        "NaN",
        "{} 1",
        None,
    ]
    texts.append('{"n":' * 150 + "0" + "}" * 150)
    attempts = [make_attempt("a", at(i), text, pull=1) for i, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, scan_attempts=attempts * 2)
    path_counts = rows(queries.report_schema_census(spark, data_dir))
    assert ("$" + ".n" * 150, "number", 1, 1) in path_counts
    assert [row for row in path_counts if ".n" not in row[0]] == [
        ("$", "object", 2, 2),
        ("$", "string", 1, 1),
        ("$.a.b", "array", 1, 1),
        ("$.a.b[]", "array", 1, 1),
        ("$.a.b[]", "object", 1, 1),
        ("$.a.b[].", "null", 1, 1),
        ("$.a.b[][]", "number", 2, 1),
        ("$.k", "boolean", 1, 1),
    ]


def test_schema_census_handles_12000_nesting_levels(spark, tmp_path):
    attempt = make_attempt("a", at(0), "[" * 12_000 + "]" * 12_000)
    data_dir = write_tables(tmp_path, scan_attempts=[attempt])
    path_counts_df = queries.report_schema_census(spark, data_dir)
    totals_df = path_counts_df.agg(F.sum("occurrences"), F.max(length("json_path")))
    assert rows(totals_df) == [(12_000, 23_999)]
