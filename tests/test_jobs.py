"""Tests for batch job outputs, reruns and restarts."""

import logging

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_attempt,
    make_finding,
    make_image,
    match,
    make_package,
    make_report,
    rows,
    run_sql,
    make_scan,
    create_writable_location,
    make_vulnerability,
    write_table,
    write_tables,
)
from vulnscope import Store, read_warehouse
from vulnscope.analytics.findings import enrich_findings
from vulnscope.plans import audit, ingestion, publishing, scanning
from vulnscope.sources.inputs import attempts_path, catalog_path
from vulnscope.sql_definitions import load_sql


def assert_same_tables(actual, expected):
    assert actual.tables.keys() == expected.tables.keys()
    for name in actual.tables:
        assert_same_rows(actual.read(name), expected.read(name))


def test_late_arriving_attempt_appends_findings_without_overwriting(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        images=[make_image(1, "a", "scan_failed", last_scanned=at(90), image_size=7)],
        vulnerabilities=[make_vulnerability(1, None)],
        packages=[make_package(1, "zlib")],
        image_vulnerabilities=[make_finding(1, 1, 1, "wont-fix")],
        scan_metadata=[make_scan(1, at(60))],
        scan_attempts=[
            make_attempt("a", at(30), make_report(match("V1"), match("V2"), size=99))
        ],
    )
    location = create_writable_location(spark, data_dir)
    states_df = ingestion.ingest_scan_attempts(spark, attempts_path(data_dir), location)
    assert rows(states_df) == [(1, "a", "scan_failed", True, at(90), 7, 2, 2)]
    findings_df = enrich_findings(read_warehouse(spark, location))
    assert rows(findings_df, "vulnerability_name", "severity", "fix_state") == [
        ("V1", None, "wont-fix"),
        ("V2", "High", "fixed"),
    ]
    original_path, _ = Store.open(spark, location).tables["image_vulnerabilities"]
    assert original_path.endswith("image_vulnerabilities.parquet")


def test_bootstrap_creates_all_tables_and_requires_empty_location(
    spark, awkward_dir, tmp_path
):
    input_paths = catalog_path(awkward_dir), attempts_path(awkward_dir)
    first_run_df = audit.bootstrap_audit(spark, *input_paths, str(tmp_path / "audit"))
    read_warehouse(spark, str(tmp_path / "audit"), verify=True)
    assert_same_rows(
        audit.bootstrap_audit(spark, *input_paths, str(tmp_path / "audit")),
        first_run_df,
    )
    checks_df = publishing.warehouse_integrity_audit(
        spark, f"{tmp_path}/audit", f"{tmp_path}/checks"
    )
    assert checks_df.where("violations > 0 AND check_name LIKE '%without%'").isEmpty()
    with pytest.raises(FileExistsError):
        audit.bootstrap_audit(spark, *input_paths, awkward_dir)


def test_claims_most_pulled_images_first_without_duplicates(spark, tmp_path):
    pull_counts = {"a": None, "b": 0, "c": 7, "d": 7, "e": -1}
    images = [
        make_image(n, name, pull_count=pull_counts[name])
        for n, name in enumerate(pull_counts)
    ]
    images += [
        make_image(8, "busy", "in_progress", pull_count=99),
        make_image(9, "reset", is_scanned=True),
    ]
    data_dir = write_tables(tmp_path, images=images)
    location = create_writable_location(spark, data_dir)

    def claim_batch():
        claimed_df = scanning.claim_scan_batch(spark, location, batch_size=3)
        return "".join(name for _, name in rows(claimed_df, "position", "image_name"))

    assert claim_batch() == "cda"
    assert rows(Store.open(spark, location).read("work_list"), "image_name") == [
        *zip("acd")
    ]
    assert (claim_batch(), claim_batch()) == ("be", "")


def test_restarted_scan_cycle_does_not_claim_second_batch(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path,
        images=[make_image(n, pull_count=10 - n) for n in (1, 2, 3)],
        scan_attempts=[make_attempt("team/app-1", at(1), make_report())],
    )
    location = create_writable_location(spark, data_dir)
    caplog.set_level(logging.INFO, "vulnscope")

    def run_cycle(input_path):
        return rows(scanning.scan_cycle(spark, input_path, location, batch_size=1))

    expected = [(1, "pending", "success", None), (2, "pending", "in_progress", 1)]
    assert run_cycle(attempts_path(data_dir)) == expected
    assert run_cycle(attempts_path(data_dir)) == expected
    assert Store.open(spark, location).last_run == 1 and "is empty" not in caplog.text

    next_attempts_path = write_table(
        tmp_path / "next", "scan_attempts", [make_attempt("team/app-2", at(2), "{}")]
    )
    assert run_cycle(next_attempts_path) == [
        (2, "in_progress", "scan_failed", None),
        (3, "pending", "in_progress", 1),
    ]
    assert "is empty" in caplog.text


def test_scan_cycle_reclaims_requeued_batch(spark, tmp_path):
    data_dir = write_tables(tmp_path, images=[make_image(1)])
    job_args = attempts_path(data_dir), create_writable_location(spark, data_dir)
    for _ in range(2):
        assert rows(scanning.scan_cycle(spark, *job_args)) == [
            (1, "pending", "in_progress", 1)
        ]
        assert rows(scanning.requeue_stalled_images(spark, *job_args), "image_id") == [
            (1,)
        ]


def test_requeue_is_idempotent(spark, awkward_dir, tmp_path):
    job_args = attempts_path(awkward_dir), awkward_dir, str(tmp_path)
    stalled_ids = rows(scanning.requeue_stalled_images(spark, *job_args), "image_id")
    before_df, after_df = (
        read_warehouse(spark, location).images for location in job_args[1:]
    )
    assert (
        stalled_ids and rows(after_df.exceptAll(before_df), "image_id") == stalled_ids
    )
    assert scanning.requeue_stalled_images(spark, *job_args).isEmpty()


@pytest.mark.parametrize("job", [audit.audit_report, publishing.export_findings])
def test_parquet_output_matches_result_after_rerun(
    spark, awkward_dir, sample_dir, tmp_path, job
):
    job(spark, sample_dir, str(tmp_path))
    result_df = job(spark, awkward_dir, str(tmp_path))
    latest_run_dir = max(tmp_path.glob("*/_COMPLETE")).parent
    if job is publishing.export_findings:
        assert rows(pq.read_table(latest_run_dir / "findings")) == rows(result_df)
    else:
        row_counts = rows(result_df, "report", "row_count")
        assert [
            (name, pq.read_table(latest_run_dir / name).num_rows)
            for name, _ in row_counts
        ] == row_counts
    assert_same_rows(result_df, run_sql(awkward_dir, load_sql(job.__name__)))


def test_integrity_audit_writes_keys_of_failing_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        images=[make_image(1, status="success")],
        packages=[make_package(3)],
        image_vulnerabilities=[make_finding(1, 2, 3)],
        scan_metadata=[make_scan(9, at(1))],
    )
    location = create_writable_location(spark, data_dir)
    publishing.warehouse_integrity_audit(spark, location, str(tmp_path / "checks"))
    assert rows(Store.open(spark, str(tmp_path / "checks")).read("violations")) == [
        ("finding_without_vulnerability", 1, 2, 3, None),
        ("more_findings_than_matches", 1, None, None, None),
        ("scan_without_image", 9, None, None, at(1)),
        ("success_without_scan", 1, None, None, None),
    ]
