"""Trial runs of the jobs on a data folder that holds the stored tables and both raw inputs.

The folder is never modified. Each run writes to a new scratch path in the session's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from vulnscope.plans import audit, ingestion, publishing, scanning, upkeep
from vulnscope.session import new_scratch_path
from vulnscope.sources.inputs import attempts_path, catalog_path


def archive_unlisted_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive unlisted and deleted images and return where each image's rows are stored."""
    paths = data_dir, new_scratch_path(spark, "archive"), _create_trial_folder(spark)
    return upkeep.archive_unlisted_images(spark, catalog_path(data_dir), *paths)


def partition_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the growing tables by image and return their row and image counts."""
    return upkeep.partition_tables(spark, data_dir, _create_trial_folder(spark)).drop(
        "buckets"
    )


def claim_scan_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim the 1,000 most-pulled pending images for scanning and return them."""
    return scanning.claim_scan_batch(spark, data_dir, _create_trial_folder(spark))


def scan_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the attempts, claim the next batch and return the status transitions."""
    return scanning.scan_cycle(
        spark, attempts_path(data_dir), data_dir, _create_trial_folder(spark)
    )


def requeue_stalled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue the claimed images that have no usable result and return them."""
    return scanning.requeue_stalled_images(
        spark, attempts_path(data_dir), data_dir, _create_trial_folder(spark)
    )


def ingest_scan_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the attempts to all five tables and return every image's state."""
    return ingestion.ingest_scan_attempts(
        spark, attempts_path(data_dir), data_dir, _create_trial_folder(spark)
    )


def merge_vulnerabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the advisories from new reports and return the vulnerabilities table."""
    return ingestion.merge_vulnerabilities(
        spark, attempts_path(data_dir), data_dir, _create_trial_folder(spark)
    )


def merge_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the package versions from new reports and return the packages table."""
    return ingestion.merge_packages(
        spark, attempts_path(data_dir), data_dir, _create_trial_folder(spark)
    )


def merge_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the findings from new reports and return the inserted ones."""
    return ingestion.merge_findings(
        spark, attempts_path(data_dir), data_dir, _create_trial_folder(spark)
    )


def append_scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the counts of every new successful scan and return the scan history."""
    return ingestion.append_scan_history(
        spark, attempts_path(data_dir), data_dir, _create_trial_folder(spark)
    )


def bootstrap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables from the raw inputs alone and return the most prevalent vulnerabilities."""
    inputs = catalog_path(data_dir), attempts_path(data_dir)
    return audit.bootstrap_audit(spark, *inputs, _create_trial_folder(spark))


def refresh_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vulnerability's prevalence before and after applying both raw inputs."""
    inputs = catalog_path(data_dir), attempts_path(data_dir)
    return audit.refresh_audit(spark, *inputs, data_dir, _create_trial_folder(spark))


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the thirteen audit reports and return each one's row count and control total."""
    return audit.audit_report(spark, data_dir, _create_trial_folder(spark))


def warehouse_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the five tables and return a profile of every column."""
    return publishing.warehouse_snapshot(spark, data_dir, _create_trial_folder(spark))


def export_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the findings as one denormalized table and return it."""
    return publishing.export_findings(spark, data_dir, _create_trial_folder(spark))


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows that fail each cross-table integrity check."""
    return publishing.warehouse_integrity_audit(
        spark, data_dir, _create_trial_folder(spark)
    )


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vulnerability and publisher counts per month, per year and overall."""
    return publishing.approx_reach_rollup(spark, data_dir, _create_trial_folder(spark))


def _create_trial_folder(spark: SparkSession) -> str:
    return new_scratch_path(spark, "trial")
