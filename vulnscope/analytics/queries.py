"""Analytics queries over the warehouse tables in a data directory, using default parameters."""

from pyspark.sql import DataFrame, SparkSession

from vulnscope.analytics import (
    exposure,
    history,
    rematching,
    remediation,
    sketches,
)
from vulnscope.sources.inputs import read_advisory_ranges
from vulnscope.sources.warehouse import read_warehouse


def image_finding_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize findings per image, including images with no findings."""
    return exposure.image_finding_profile(read_warehouse(spark, data_dir))


def package_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reach, severity and fix availability per package name."""
    return exposure.package_exposure(read_warehouse(spark, data_dir))


def fix_state_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings and images by severity and fix state, with subtotals."""
    return exposure.fix_state_by_severity(read_warehouse(spark, data_dir))


def staleness_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize exposure by the number of years since an image was last updated."""
    return exposure.staleness_exposure(read_warehouse(spark, data_dir))


def exposure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank correlations of findings with image popularity, size and age."""
    return exposure.exposure_correlations(read_warehouse(spark, data_dir))


def implied_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find images with missing findings for advisories known to affect their package versions."""
    return exposure.implied_findings(read_warehouse(spark, data_dir).findings)


def vulnerability_discovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly scanned images and newly seen vulnerabilities per day."""
    return history.vulnerability_discovery_curve(read_warehouse(spark, data_dir))


def daily_exposure_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposure metrics as of the end of each day."""
    return history.daily_exposure_as_of(read_warehouse(spark, data_dir))


def urgent_fix_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank images with a fixable critical finding by descending pull count."""
    return remediation.urgent_fix_worklist(read_warehouse(spark, data_dir))


def greedy_patch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to 20 packages covering the most images with fixable critical findings."""
    return remediation.greedy_patch_plan(read_warehouse(spark, data_dir))


def package_upgrade_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest upgrade that resolves each package version's critical findings."""
    return remediation.package_upgrade_advice(read_warehouse(spark, data_dir))


def rematch_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match current advisories against stored images and return only the new findings."""
    ranges = read_advisory_ranges(spark, data_dir)
    return rematching.rematch_advisories(read_warehouse(spark, data_dir), ranges)


def unsupported_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored findings that no longer match the current advisory list, with the reason."""
    ranges = read_advisory_ranges(spark, data_dir)
    return rematching.unsupported_findings(read_warehouse(spark, data_dir), ranges)


def patched_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest upgrade with no fixable advisory for each package version in use."""
    ranges = read_advisory_ranges(spark, data_dir)
    return rematching.patched_versions(read_warehouse(spark, data_dir), ranges)


def approx_vulnerability_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct images and publishers affected by each vulnerability."""
    return sketches.approx_vulnerability_reach(read_warehouse(spark, data_dir))
