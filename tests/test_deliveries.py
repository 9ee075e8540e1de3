"""Tests that deduplication and fallback JSON parsing add no data movement for other reports."""

import re

from tests.support import (
    at,
    make_attempt,
    make_image,
    match,
    explain_plan,
    make_report,
    rows,
    write_table,
    write_tables,
)
from vulnscope.ingest import deliveries, outcomes, queries
from vulnscope.schemas import SCAN_ATTEMPTS_SCHEMA, WAREHOUSE_SCHEMAS
from vulnscope.sources.inputs import read_attempts


def sum_plan_metric(df, operator_prefix, metric_name):
    """Execute a DataFrame and sum a metric across matching physical plan operators."""

    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric_name).value()
            if node.nodeName().startswith(operator_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(n)) for n in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def test_deduplication_does_not_sort_or_shuffle_reports(
    spark, awkward_dir, configure, executed_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    final_plan = explain_plan(queries.flatten_matches(spark, awkward_dir))
    dedup_plan, parse_plan = executed_plans
    assert "Exchange" in dedup_plan and "report_json" not in dedup_plan
    assert "parseJson" in parse_plan
    assert not re.search(r"\bExchange|Sort|Aggregate", parse_plan + final_plan)


def test_multi_pass_deduplication_scans_each_file_once(spark, tmp_path, monkeypatch):
    for file_index in range(6):
        records = [
            make_attempt("a", at(minute), make_report())
            for minute in (file_index, file_index, file_index + 1, 99)
        ]
        write_table(tmp_path / f"{file_index}.parquet", "scan_attempts", records)
    monkeypatch.setattr(deliveries, "REPEATS_PER_PASS", 6)
    attempts_df = read_attempts(spark, str(tmp_path))
    pass_dfs = deliveries.deduplicate_deliveries(
        attempts_df, deliveries.list_deliveries(attempts_df)
    )
    assert len(pass_dfs) >= 3
    assert sum(sum_plan_metric(df, "Scan parquet", "numFiles") for df in pass_dfs) == 6
    timestamps = sorted(
        timestamp for df in pass_dfs for (timestamp,) in rows(df, "attempted_at")
    )
    assert timestamps == [at(minute) for minute in (*range(7), 99)]


def test_deduplicates_attempts_from_non_file_sources(spark):
    records = [make_attempt("a", at(1), make_report(match("V1")))] * 3 + [
        make_attempt("a", at(2), pull=1)
    ]
    attempts_df = spark.createDataFrame(records, SCAN_ATTEMPTS_SCHEMA)
    images_df = spark.createDataFrame([make_image(1, "a")], WAREHOUSE_SCHEMAS["images"])
    classified_df = outcomes.classify_attempts(
        attempts_df.union(attempts_df), images_df
    )
    assert rows(classified_df, "outcome", "match_count") == [
        ("download_failed", None),
        ("success", 1),
    ]


def test_only_reports_rejected_by_spark_use_python_fallback(spark, tmp_path):
    # Synthetic reports: one has a duplicate key (still valid JSON) and the other is truncated.
    rejected_reports = [
        '{"x": 1, "x": 2, ' + make_report(match("V2"))[1:],
        make_report(match("V3"))[:-1],
    ]
    reports = (
        [make_report(match("V1"))] * 50
        + rejected_reports
        + [None, "", "{}", '{"matches": 7}']
    )
    records = [
        make_attempt("a", at(n), report_json) for n, report_json in enumerate(reports)
    ]
    matches_df = queries.flatten_matches(
        spark, write_tables(tmp_path, scan_attempts=records * 2)
    )
    assert sum_plan_metric(
        matches_df, "ArrowEvalPython", "pythonNumRowsReceived"
    ) == len(rejected_reports)
    assert rows(matches_df, "vulnerability_name") == [("V1",)] * 50 + [("V2",)]
