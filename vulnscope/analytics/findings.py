"""Helpers for joining findings to the image, vulnerability and package dimensions.

The findings table is by far the largest and can be heavily skewed by vulnerability or package.
It is therefore aggregated before joins wherever possible, and the other side of a join is
broadcast only if its measured size is small.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, explode, lit, sort_array

from vulnscope.functions.numbers import or_zero
from vulnscope.functions.severity import is_critical, is_fixable, severity_rank
from vulnscope.operators.keys import filter_new_rows
from vulnscope.operators.placement import prepare_lookup_table
from vulnscope.sources.warehouse import Warehouse


def scanned_images(images: DataFrame) -> DataFrame:
    """Return images with a completed scan attempt, whether or not it succeeded."""
    return images.where("is_scanned")


def affected_images(findings: DataFrame, images: DataFrame | None = None) -> DataFrame:
    """Return (image, vulnerability) pairs, deduplicated across packages.

    If `images` is given, keep only those images and add their columns. The pairs are shuffled and
    joined as one set per image, bounded by the size of the vulnerabilities table.
    """
    per_image = findings.groupBy("image_id").agg(
        collect_set("vulnerability_id").alias("advisories")
    )
    if images is not None:
        per_image = per_image.join(images, "image_id")
    return per_image.withColumn("vulnerability_id", explode("advisories")).drop(
        "advisories"
    )


def collect_packages_by_image(findings: DataFrame) -> DataFrame:
    """Collect each image's vulnerable packages as sorted `items`, bounded by the package count."""
    packages = sort_array(collect_set("package_id"))
    return findings.groupBy("image_id").agg(packages.alias("items"))


def find_deleted_image_ids(warehouse: Warehouse) -> DataFrame:
    """Return image ids that are referenced by findings but missing from the images table.

    There are few of these ids, so joining findings to them instead of all images avoids a shuffle.
    """
    referenced_ids = warehouse.findings.select("image_id").distinct()
    return prepare_lookup_table(
        filter_new_rows(referenced_ids, warehouse.images, ["image_id"])
    )


def with_finding_counts(images: DataFrame, findings: DataFrame) -> DataFrame:
    """Add a `findings` count to each image, defaulting to 0."""
    counts = findings.groupBy("image_id").agg(count("*").alias("findings"))
    return images.join(counts, "image_id", "left").withColumn(
        "findings", or_zero("findings")
    )


def get_critical_vulnerability_ids(warehouse: Warehouse) -> DataFrame:
    """Return the ids of vulnerabilities whose stored severity is critical."""
    return warehouse.vulnerabilities.where(is_critical()).select("vulnerability_id")


def with_critical_flag(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add a `critical` flag for each row's vulnerability, defaulting to false for unknown ids."""
    flags = get_critical_vulnerability_ids(warehouse).withColumn("critical", lit(True))
    return df.join(flags, "vulnerability_id", "left").fillna({"critical": False})


def with_image_exposure(images: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add each image's `findings` count and a `critical` flag, true if any finding is critical."""
    per_image = (
        with_critical_flag(warehouse.findings, warehouse)
        .groupBy("image_id")
        .agg(count("*").alias("findings"), F.max("critical").alias("critical"))
    )
    return images.join(per_image, "image_id", "left").fillna(
        {"findings": 0, "critical": False}
    )


def get_fixable_critical_findings(warehouse: Warehouse) -> DataFrame:
    """Return critical findings that have a fix, with their package name and version."""
    return (
        warehouse.findings.where(is_fixable())
        .join(
            get_critical_vulnerability_ids(warehouse), "vulnerability_id", "left_semi"
        )
        .join(warehouse.packages, "package_id")
    )


def enrich_findings(warehouse: Warehouse) -> DataFrame:
    """Denormalize findings into a wide table without ids, dropping rows with unmatched keys."""
    ranked = warehouse.vulnerabilities.withColumn("severity_rank", severity_rank())
    return (
        warehouse.findings.join(warehouse.images, "image_id")
        .join(ranked, "vulnerability_id")
        .join(warehouse.packages, "package_id")
        .select(
            "image_name",
            "publisher",
            "created_at",
            "vulnerability_name",
            "severity",
            "severity_rank",
            "package_name",
            "package_version",
            "fix_state",
        )
    )
