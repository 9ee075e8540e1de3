"""Run similarity analyses on the warehouse tables in a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from vulnscope.similarity import advisories, bases, copies, outliers
from vulnscope.sources.warehouse import read_warehouse


def shared_finding_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group images that have identical findings."""
    return copies.shared_finding_sets(read_warehouse(spark, data_dir))


def image_copy_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group re-uploads of the same image across publishers."""
    return copies.image_copy_families(read_warehouse(spark, data_dir))


def near_duplicate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each image to another with nearly the same vulnerable packages."""
    return copies.near_duplicate_images(read_warehouse(spark, data_dir).findings)


def inherited_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each image's findings into those inherited from a common base and its own."""
    return bases.inherited_findings(read_warehouse(spark, data_dir).findings)


def base_image_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each finding to the ancestor image that introduced it."""
    return bases.base_image_lineage(read_warehouse(spark, data_dir))


def base_image_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the descendants, pulls and findings attributable to each ancestor image."""
    return bases.base_image_impact(read_warehouse(spark, data_dir))


def vulnerability_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vulnerabilities that often occur in the same images."""
    return advisories.vulnerability_cooccurrence(read_warehouse(spark, data_dir))


def package_advisory_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group package names by the advisories they share."""
    return advisories.package_advisory_groups(read_warehouse(spark, data_dir))


def unusual_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find images whose packages or findings are outliers within their peer group."""
    return outliers.unusual_images(read_warehouse(spark, data_dir))
