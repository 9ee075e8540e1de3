"""Read-only queries over the scan attempts in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from vulnscope.ingest import (
    census,
    deliveries,
    diagnostics,
    episodes,
    outcomes,
    reports,
)
from vulnscope.schemas import ATTEMPT_KEY
from vulnscope.sources.inputs import attempts_path, read_attempts
from vulnscope.sources.warehouse import read_warehouse


def classify_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt's outcome and rejection reason, if any."""
    return _load_outcomes(spark, data_dir).select(
        *ATTEMPT_KEY, "outcome", "reject_reason"
    )


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attempts that were delivered more than once, without reading their reports."""
    return deliveries.repeated_deliveries(_load_attempts(spark, data_dir))


def flatten_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid reports into one row per match."""
    valid_reports = outcomes.parse_distinct_valid_reports(
        _load_attempts(spark, data_dir)
    )
    return reports.flatten_matches(valid_reports, *ATTEMPT_KEY)


def scan_severity_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image size and match counts by severity for each valid report."""
    valid_reports = outcomes.parse_valid_reports(
        _load_attempts(spark, data_dir), ["severity"]
    )
    return valid_reports.select(
        *ATTEMPT_KEY, "image_size", *reports.severity_count_columns()
    ).distinct()


def report_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types that occur in the reports."""
    return census.report_schema_census(_load_attempts(spark, data_dir))


def severity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vulnerabilities whose stored severity conflicts with incoming reports."""
    vulnerabilities = read_warehouse(spark, data_dir).vulnerabilities
    return diagnostics.severity_conflicts(
        _load_attempts(spark, data_dir), vulnerabilities
    )


def newly_fixable_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vulnerabilities stored without a fix that incoming reports mark as fixable."""
    warehouse = read_warehouse(spark, data_dir)
    return diagnostics.newly_fixable_findings(
        _load_attempts(spark, data_dir), warehouse
    )


def rescan_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count introduced, resolved, persisting and newly fixable findings per rescanned image."""
    return diagnostics.rescan_diff(
        _load_attempts(spark, data_dir), read_warehouse(spark, data_dir)
    )


def finding_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each vulnerability was opened, closed and reopened, per image and package."""
    return episodes.finding_history(
        _load_attempts(spark, data_dir), read_warehouse(spark, data_dir)
    )


def time_to_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to fix in rescanned images, as one survival curve per severity."""
    return episodes.time_to_fix(
        _load_attempts(spark, data_dir), read_warehouse(spark, data_dir)
    )


def pull_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed pulls by error message pattern."""
    return diagnostics.pull_error_summary(_load_attempts(spark, data_dir))


def attempt_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts, successes and failure streaks for each image name."""
    return diagnostics.attempt_retry_summary(_load_outcomes(spark, data_dir))


def _load_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_attempts(spark, attempts_path(data_dir))


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    images = read_warehouse(spark, data_dir).images
    return outcomes.classify_attempts(_load_attempts(spark, data_dir), images)
