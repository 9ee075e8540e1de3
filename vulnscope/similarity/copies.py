"""Detect duplicate and near-duplicate images so that they need to be triaged only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from vulnscope.analytics.findings import collect_packages_by_image
from vulnscope.functions.images import pull_count_weight, repository
from vulnscope.operators.graphs import connected_components, build_star_edges
from vulnscope.operators.placement import prepare_for_skew_join
from vulnscope.operators.sets import (
    deduplicate_sets,
    set_fingerprint,
    find_similar_sets,
)
from vulnscope.session import materialize
from vulnscope.sources.warehouse import Warehouse


def shared_finding_sets(warehouse: Warehouse) -> DataFrame:
    """Summarize each group of two or more images with identical findings."""
    return (
        _with_findings_fingerprint(warehouse)
        .groupBy("finding_set")
        .agg(
            F.min("image_id").alias("first_image_id"),
            count("*").alias("image_count"),
            col("finding_set.size").alias("set_size"),
            count_distinct("publisher").alias("publisher_count"),
            F.sum(pull_count_weight()).alias("total_pulls"),
        )
        .where("image_count > 1")
        .drop("finding_set")
    )


def image_copy_families(warehouse: Warehouse) -> DataFrame:
    """Assign each image to a family of re-uploads, identified by its minimum image ID.

    Images are duplicates if they have the same size and findings, or the same repository name and
    description. A family is a connected component of these matches.
    """
    content_keys = materialize(
        _with_findings_fingerprint(warehouse)
        .select("image_id", "image_size", "finding_set")
        .dropna()
    )
    metadata_keys = warehouse.images.where("short_description != ''").select(
        "image_id", repository().alias("repository"), "short_description"
    )
    content_edges = build_star_edges(
        content_keys, "image_id", ["image_size", "finding_set"]
    )
    metadata_edges = build_star_edges(
        metadata_keys, "image_id", ["repository", "short_description"]
    )
    duplicates = connected_components(content_edges.union(metadata_edges)).toDF(
        "image_id", "family_id"
    )
    duplicate_counts = duplicates.groupBy("family_id").agg(count("*").alias("copies"))
    return (
        warehouse.images.join(duplicates, "image_id", "left")
        .withColumn("family_id", coalesce("family_id", "image_id"))
        .join(prepare_for_skew_join(duplicate_counts), "family_id", "left")
        .selectExpr("image_id", "family_id", "nvl(copies, 0) + 1 AS family_size")
    )


def near_duplicate_images(findings: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Match each image to another with a similar but not identical package set, if one exists."""
    package_sets, members = deduplicate_sets(
        collect_packages_by_image(findings), "image_id"
    )
    neighbours = prepare_for_skew_join(find_similar_sets(package_sets, threshold))
    return members.join(neighbours, "set_id").select(
        "image_id", "neighbour_id", "similarity"
    )


def _with_findings_fingerprint(warehouse: Warehouse) -> DataFrame:
    """Return the images that have findings, with a `finding_set` fingerprint of those findings."""
    fingerprint = set_fingerprint("vulnerability_id", "package_id").alias("finding_set")
    image_fingerprints = warehouse.findings.groupBy("image_id").agg(fingerprint)
    return image_fingerprints.join(warehouse.images, "image_id")
