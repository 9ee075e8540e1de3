"""Referential integrity and consistency checks across the five warehouse tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, isnull, lit, when

from vulnscope.analytics.findings import find_deleted_image_ids
from vulnscope.functions.images import has_succeeded
from vulnscope.operators.keys import filter_new_rows, union_all
from vulnscope.schemas import (
    FINDING_KEY,
    IN_PROGRESS,
    PENDING,
    SCAN_KEY,
    SEVERITY_COUNTERS,
)
from vulnscope.sources.warehouse import Warehouse

# Check names, grouped by the table they validate.
CHECKS = {
    "image_vulnerabilities": (
        "finding_without_image",
        "finding_without_vulnerability",
        "finding_without_package",
    ),
    "scan_metadata": ("scan_without_image", "counts_differ_from_total"),
    "images": (
        "success_without_scan",
        "flag_contradicts_status",
        "more_findings_than_matches",
    ),
    "vulnerabilities": ("unused_vulnerability",),
    "packages": ("unused_package",),
}


def find_integrity_violations(warehouse: Warehouse) -> DataFrame:
    """Return one row per violation, with the `check_name` and the failing row's key columns."""
    return union_all(
        [
            _find_invalid_findings(warehouse),
            _find_invalid_scans(warehouse),
            _find_invalid_images(warehouse),
            _find_unreferenced_rows(
                warehouse.vulnerabilities, warehouse, "vulnerability"
            ),
            _find_unreferenced_rows(warehouse.packages, warehouse, "package"),
        ]
    )


def summarize_integrity_checks(
    warehouse: Warehouse, violations: DataFrame
) -> DataFrame:
    """Return the number of rows `checked` and the number of `violations` for each check."""
    checked_counts = union_all(
        warehouse.table(table)
        .agg(count("*").alias("checked"))
        .select(explode(lit(list(check_names))).alias("check_name"), "checked")
        for table, check_names in CHECKS.items()
    )
    violation_counts = violations.groupBy("check_name").agg(
        count("*").alias("violations")
    )
    return checked_counts.join(violation_counts, "check_name", "left").fillna(
        {"violations": 0}
    )


def _find_invalid_findings(warehouse: Warehouse) -> DataFrame:
    deleted_image_ids = find_deleted_image_ids(warehouse).withColumn(
        "is_deleted", lit(True)
    )
    findings = warehouse.findings.join(deleted_image_ids, "image_id", "left")
    findings = _with_exists_flag(findings, warehouse.vulnerabilities, "vulnerability")
    findings = _with_exists_flag(findings, warehouse.packages, "package")
    return _explode_failed_checks(
        findings,
        FINDING_KEY,
        finding_without_image=col("is_deleted"),
        finding_without_vulnerability=isnull("has_vulnerability"),
        finding_without_package=isnull("has_package"),
    )


def _find_invalid_scans(warehouse: Warehouse) -> DataFrame:
    severity_total = expr(" + ".join(SEVERITY_COUNTERS.values()))
    return _explode_failed_checks(
        _with_exists_flag(warehouse.scans, warehouse.images, "image"),
        SCAN_KEY,
        scan_without_image=isnull("has_image"),
        counts_differ_from_total=severity_total != col("total_vulnerabilities"),
    )


def _find_invalid_images(warehouse: Warehouse) -> DataFrame:
    findings = warehouse.findings.groupBy("image_id").agg(count("*").alias("findings"))
    scans = warehouse.scans.groupBy("image_id").agg(
        F.sum("total_vulnerabilities").alias("matches")
    )
    is_unfinished = col("download_status").isin(PENDING, IN_PROGRESS)
    return _explode_failed_checks(
        warehouse.images.join(findings, "image_id", "left").join(
            scans, "image_id", "left"
        ),
        ["image_id"],
        success_without_scan=has_succeeded() & isnull("matches"),
        flag_contradicts_status=col("is_scanned") == is_unfinished,
        more_findings_than_matches=expr("nvl(findings, 0) > nvl(matches, 0)"),
    )


def _find_unreferenced_rows(
    dimension: DataFrame, warehouse: Warehouse, entity: str
) -> DataFrame:
    key = f"{entity}_id"
    unreferenced = filter_new_rows(
        dimension, warehouse.findings.select(key).distinct(), [key]
    )
    return unreferenced.select(lit(f"unused_{entity}").alias("check_name"), key)


def _with_exists_flag(df: DataFrame, dimension: DataFrame, entity: str) -> DataFrame:
    """Add a `has_<entity>` flag, which is null if the row's ID is not in the dimension table."""
    key = f"{entity}_id"
    return df.join(dimension.select(key, lit(True).alias(f"has_{entity}")), key, "left")


def _explode_failed_checks(
    df: DataFrame, keys: list[str], **checks: Column
) -> DataFrame:
    failed = array(*[when(is_violated, name) for name, is_violated in checks.items()])
    return df.select(explode(failed).alias("check_name"), *keys).where(
        "check_name IS NOT NULL"
    )
