"""Match an updated advisory list against the known packages of stored images."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    isnull,
    struct,
    when,
)

from vulnscope.analytics.findings import (
    find_deleted_image_ids,
    collect_packages_by_image,
)
from vulnscope.functions.versions import advisory_version_sort_key
from vulnscope.operators.keys import filter_new_rows
from vulnscope.operators.placement import prepare_lookup_table
from vulnscope.schemas import PACKAGE_KEY
from vulnscope.sources.warehouse import Warehouse


def match_advisory_ranges(ranges: DataFrame, packages: DataFrame) -> DataFrame:
    """Return one row per package version and matching advisory, with its `fixed_version`.

    Ranges span `introduced_version` (inclusive) to `fixed_version` (exclusive). A null bound or an
    introduced version of `0` is unbounded. If several ranges match, one with no fix takes
    precedence, then the highest fixed version. The join key is the package name, and neither table
    grows with the registry.
    """
    latest_fix = F.max(struct(isnull("high"), "high", "fixed_version"))["fixed_version"]
    return (
        _join_versions_in_range(_with_version_bounds(ranges), packages)
        .groupBy("package_id", *PACKAGE_KEY, "vulnerability_name")
        .agg(latest_fix.alias("fixed_version"))
    )


def rematch_advisories(warehouse: Warehouse, ranges: DataFrame) -> DataFrame:
    """Return the findings that rescanning all stored images would add, without running any scans.

    `is_new_advisory` is true if no scan has reported the advisory. Versions are compared once per
    package, not per image, and findings are shuffled once, as a short list per image and package.
    """
    advisories = prepare_lookup_table(
        match_advisory_ranges(ranges, warehouse.packages).join(
            warehouse.vulnerabilities.drop("severity"), "vulnerability_name", "left"
        )
    )
    return (
        warehouse.findings.join(warehouse.images, "image_id", "left_semi")
        .groupBy("image_id", "package_id")
        .agg(collect_list("vulnerability_id").alias("known"))
        .join(advisories, "package_id")
        .withColumn("is_new_advisory", isnull("vulnerability_id"))
        .where("is_new_advisory OR NOT array_contains(known, vulnerability_id)")
        .select(
            "image_id",
            "vulnerability_name",
            *PACKAGE_KEY,
            "fixed_version",
            "is_new_advisory"
        )
    )


def unsupported_findings(warehouse: Warehouse, ranges: DataFrame) -> DataFrame:
    """Return stored findings that no longer match the advisory list (possible false positives).

    Returns one row per vulnerability and package version that no range covers, with its count of
    stored `images` and a `reason`: `advisory_not_listed`, `package_not_listed` under that advisory,
    or `version_not_covered`. Findings are aggregated before joining the dimension tables.
    """
    finding_counts = (
        warehouse.findings.join(
            find_deleted_image_ids(warehouse), "image_id", "left_anti"
        )
        .groupBy("vulnerability_id", "package_id")
        .agg(count("*").alias("images"))
        .join(warehouse.vulnerabilities, "vulnerability_id")
        .join(warehouse.packages, "package_id")
    )
    advisory_matches = match_advisory_ranges(ranges, warehouse.packages)
    listed = ranges.groupBy("vulnerability_name").agg(
        collect_set("package_name").alias("listed")
    )
    reason = (
        when(isnull("listed"), "advisory_not_listed")
        .when(array_contains("listed", col("package_name")), "version_not_covered")
        .otherwise("package_not_listed")
    )
    return (
        filter_new_rows(
            finding_counts, advisory_matches, ["vulnerability_name", "package_id"]
        )
        .join(listed, "vulnerability_name", "left")
        .select(
            "vulnerability_name",
            "severity",
            *PACKAGE_KEY,
            reason.alias("reason"),
            "images"
        )
    )


def patched_versions(warehouse: Warehouse, ranges: DataFrame) -> DataFrame:
    """Find the earliest upgrade with no fixable advisory for each package version in `images`.

    One advisory's fixed version may fall within another's range, so overlapping or adjacent ranges
    are merged. `patched_version` is the merged range's upper bound and may not appear in any scan.
    Advisories without a fix are ignored, and versions affected only by those are omitted.
    """
    # Each window partition holds one package's ranges, which do not grow with the image count.
    range_window = Window.partitionBy("package_name").orderBy("low", "high")
    prev_max_high = F.max("high").over(
        range_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_ranges = (
        _with_version_bounds(ranges.drop("vulnerability_name"))
        .where("high IS NOT NULL AND nvl(low < high, true)")
        .withColumn("follows_gap", col("low") > prev_max_high)
        .withColumn("stretch", count_if("follows_gap").over(range_window))
        .groupBy("package_name", "stretch")
        .agg(
            F.min(struct("low"))["low"].alias("low"),
            F.max(struct("high", "fixed_version")).alias("end"),
        )
        .select("package_name", "low", "end.*")
    )
    image_counts = (
        collect_packages_by_image(warehouse.findings)
        .join(warehouse.images, "image_id", "left_semi")
        .select(explode("items").alias("package_id"))
        .groupBy("package_id")
        .agg(count("*").alias("images"))
    )
    return (
        _join_versions_in_range(merged_ranges, warehouse.packages)
        .join(image_counts, "package_id")
        .select(*PACKAGE_KEY, col("fixed_version").alias("patched_version"), "images")
    )


def _with_version_bounds(ranges: DataFrame) -> DataFrame:
    """Deduplicate the ranges and add their version bounds as the sort keys `low` and `high`."""
    low = when(
        col("introduced_version") != "0",
        advisory_version_sort_key("introduced_version"),
    )
    bounds = {"low": low, "high": advisory_version_sort_key("fixed_version")}
    return ranges.distinct().withColumns(bounds)


def _join_versions_in_range(ranges: DataFrame, packages: DataFrame) -> DataFrame:
    return (
        packages.withColumn("version", advisory_version_sort_key("package_version"))
        .join(ranges, "package_name")
        .where("nvl(low <= version, true) AND nvl(version < high, true)")
    )
