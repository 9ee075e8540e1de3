"""The physical plans keep the properties that the queries rely on at scale."""

import re
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_rows,
    parallel_map,
    explain_plan,
    read_records,
    rows,
    write_table,
)
from vulnscope.analytics.exposure import image_finding_profile
from vulnscope.cli import QUERIES
from vulnscope.models import queries as models
from vulnscope.operators import placement
from vulnscope.operators.graphs import build_star_edges
from vulnscope.plans import queries as jobs
from vulnscope.session import run_concurrently
from vulnscope.sources.warehouse import read_warehouse, write_bucketed
from vulnscope.streaming import monitors, tables, timelines


@pytest.fixture
def plans_of(spark, awkward_dir, configure, executed_plans):
    """The plans of a query and of everything it materialises, as if no table were small."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(name):
        final = explain_plan(QUERIES[name](spark, awkward_dir))
        return "\n".join([*executed_plans, final])

    return explain


def test_no_cross_join_and_no_python_call_per_row(spark, plans_of):
    for plan in parallel_map(spark, plans_of, QUERIES):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )


def test_nor_in_what_jobs_streams_and_models_write(
    spark, awkward_dir, tmp_path, executed_plans
):
    plans = executed_plans
    attempts = read_records(awkward_dir, "scan_attempts")
    write_table(tmp_path / "in" / "file", "scan_attempts", attempts)

    def streamed(job, *inputs):
        folders = [f"{tmp_path}/{job.__name__}-{place}" for place in (1, 2)]
        return partial(job, spark, str(tmp_path / "in"), *inputs, *folders)

    batch_jobs = jobs.refresh_audit, jobs.scan_cycle, jobs.warehouse_integrity_audit
    run_concurrently(
        spark,
        *[
            partial(job, spark, awkward_dir)
            for job in (*batch_jobs, models.predict_scan_failure)
        ],
        streamed(tables.ingest_scan_stream, awkward_dir),
        streamed(monitors.stream_critical_alerts, awkward_dir),
        streamed(timelines.stream_failure_bursts),
    )
    assert len(plans) > 50
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", "".join(plans)
    )


@pytest.mark.parametrize(
    "name", ["classify_attempts", "flatten_matches", "rescan_diff"]
)
def test_reports_are_parsed_once(plans_of, name):
    assert plans_of(name).count("parseJson") == 1


def test_pull_errors_are_read_without_the_reports(plans_of):
    assert "report_json" not in plans_of("pull_error_summary")


def test_a_bucketed_copy_is_grouped_and_joined_without_a_shuffle(
    spark, awkward_dir, tmp_path
):
    plain = read_warehouse(spark, awkward_dir)
    profile = image_finding_profile(
        write_bucketed(plain, str(tmp_path), "bucketed_", buckets=4)
    )
    assert "hashpartitioning" not in explain_plan(profile)
    assert_same_rows(profile, image_finding_profile(plain))


@pytest.mark.parametrize(("text_length", "is_broadcast"), [(1, True), (1000, False)])
def test_a_lookup_table_is_broadcast_only_if_small(
    spark, monkeypatch, text_length, is_broadcast
):
    monkeypatch.setattr(placement, "MAX_BROADCAST_BYTES", 10_000)
    large = spark.range(10**12)
    looks_large = spark.range(5 * 10**6).where("id < 50")
    texts = looks_large.selectExpr("id", f"array(repeat('x', {text_length})) AS texts")
    plan = explain_plan(large.join(placement.prepare_lookup_table(texts), "id"))
    assert ("BroadcastExchange" in plan) == is_broadcast


def test_a_hot_key_is_split_when_rows_meet_their_own_aggregate(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    members = spark.range(90_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, id, -1) team"
    )
    links = build_star_edges(members, "id", ["team"]).select(spark_partition_id())
    rows_per_task = Counter(rows(links))
    assert rows_per_task.total() == 59_999 and max(rows_per_task.values()) < 15_000
