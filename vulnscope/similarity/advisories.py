"""Vulnerability co-occurrence and grouping of package names by shared advisories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    expr,
    greatest,
    least,
    struct,
)

from vulnscope.analytics.prevalence import images_per_vulnerability
from vulnscope.operators.graphs import build_star_edges, with_component
from vulnscope.operators.keys import scalar
from vulnscope.operators.placement import prepare_lookup_table
from vulnscope.operators.sets import count_cooccurrences
from vulnscope.session import materialize
from vulnscope.sources.warehouse import Warehouse


def vulnerability_cooccurrence(
    warehouse: Warehouse, min_percent: float = 2
) -> DataFrame:
    """Return vulnerability pairs that co-occur in at least two images and `min_percent` of images.

    Each vulnerability in a frequent pair must itself meet the minimum support. At 2 percent, the
    number that do is at most 50 times the average per image, regardless of the number of images.
    """
    known_findings = warehouse.findings.join(
        warehouse.vulnerabilities, "vulnerability_id", "left_semi"
    )

    def is_frequent(count_column: str) -> Column:
        return (col(count_column) >= 2) & (
            col(count_column) * 100 >= col("images") * min_percent
        )

    frequent_items = prepare_lookup_table(
        images_per_vulnerability(warehouse)
        .withColumn("images", scalar(known_findings, count_distinct("image_id")))
        .where(is_frequent("affected_images"))
        .select(
            "vulnerability_id",
            struct("vulnerability_name", "affected_images"),
            "images",
        )
        .toDF("vulnerability_id", "entry", "images")
    )
    baskets = (
        warehouse.findings.join(frequent_items, "vulnerability_id", "left_semi")
        .groupBy("image_id")
        .agg(collect_set("vulnerability_id").alias("items"))
    )
    return (
        count_cooccurrences(baskets)
        .join(frequent_items.toDF("a", "one", "images"), "a")
        .where(is_frequent("both"))
        .join(frequent_items.drop("images").toDF("b", "other"), "b")
        .withColumns({"one": least("one", "other"), "other": greatest("one", "other")})
        .selectExpr(
            "one.vulnerability_name AS name_a",
            "other.vulnerability_name AS name_b",
            "one.affected_images AS images_a",
            "other.affected_images AS images_b",
            "both AS images_both",
            "images",
        )
        .withColumn(
            "jaccard", expr("images_both / (images_a + images_b - images_both)")
        )
        .withColumn("lift", expr("images_both / images_a * images / images_b"))
        .drop("images")
    )


def package_advisory_groups(warehouse: Warehouse) -> DataFrame:
    """Assign each package name to a connected component of names linked by shared advisories."""
    advisories = materialize(
        warehouse.findings.select("package_id", "vulnerability_id")
        .distinct()
        .join(warehouse.packages.select("package_id", "package_name"), "package_id")
    )
    name_ids = advisories.groupBy("package_name").agg(
        F.min("package_id").alias("name_id")
    )
    affected_names = advisories.join(name_ids, "package_name").select(
        "name_id", "vulnerability_id"
    )
    edges = build_star_edges(affected_names.distinct(), "name_id", ["vulnerability_id"])
    members = materialize(with_component(name_ids, "name_id", edges, "group_id"))

    group_advisories = advisories.join(members, "package_name")
    group_stats = group_advisories.groupBy("group_id").agg(
        F.min("package_name").alias("group_name"),
        count_distinct("name_id").alias("group_size"),
        count_distinct("vulnerability_id").alias("group_vulnerabilities"),
    )
    package_groups = prepare_lookup_table(
        group_advisories.select("package_id", "group_id").distinct()
    )
    image_counts = (
        warehouse.findings.join(package_groups, "package_id")
        .groupBy("group_id")
        .agg(count_distinct("image_id").alias("group_images"))
    )
    return members.join(group_stats.join(image_counts, "group_id"), "group_id").drop(
        "group_id", "name_id"
    )
