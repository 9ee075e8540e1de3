"""Test incremental ingestion of report files. The malformed reports are synthetic."""

import pytest

from tests.support import (
    at,
    make_image,
    make_listing,
    match,
    make_report,
    rows,
    create_writable_location,
    write_tables,
)
from tests.test_sources import write_report_files
from vulnscope import Store, read_warehouse
from vulnscope.plans.report_ledger import ingest_new_report_files

ONE = make_report(match("V1")).encode()
TWO = make_report(match("V1"), match("V2")).encode()


@pytest.fixture
def data_dir(tmp_path):
    images = [make_image(1, "a"), make_image(2, "b")]
    return write_tables(
        tmp_path / "tables", images=images, source_catalog=[make_listing("late")]
    )


def test_files_from_interrupted_run_are_ingested_on_retry(
    spark, tmp_path, data_dir, monkeypatch
):
    reports_dir = tmp_path / "reports"
    location = create_writable_location(spark, data_dir)
    reports_dir.mkdir()
    assert ingest_new_report_files(spark, str(reports_dir), location).isEmpty()

    def fail_commit(*_):
        raise RuntimeError("stopped by the test")

    write_report_files(spark, reports_dir, {("a", at(0)): TWO})
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(Store, "_mark_complete", fail_commit)
        ingest_new_report_files(spark, str(reports_dir), location)
    states_df = ingest_new_report_files(spark, str(reports_dir), location)
    assert rows(states_df, "file_bytes", "outcome", "read_round") == [
        (len(TWO), "success", 1)
    ]
    assert read_warehouse(spark, location).findings.count() == 2


def test_repaired_file_with_same_size_is_reingested(spark, tmp_path, data_dir):
    reports_dir = tmp_path / "reports"
    location = create_writable_location(spark, data_dir)
    for content, expected in (bytes(len(TWO)), ("rejected", 1)), (TWO, ("success", 2)):
        write_report_files(spark, reports_dir, {("a", at(0)): content})
        states_df = ingest_new_report_files(spark, str(reports_dir), location)
        assert rows(states_df, "outcome", "read_round") == [expected]
    assert read_warehouse(spark, location).findings.count() == 2
