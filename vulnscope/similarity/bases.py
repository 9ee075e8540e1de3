"""Infer base images and identify the findings inherited from them.

Scan reports do not list layers. However, a derived image retains all of its base image's vulnerable
packages, so a base can be inferred from a package set that is a subset of other images' sets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    map_from_entries,
    min_by,
    struct,
)

from vulnscope.analytics.findings import collect_packages_by_image, with_critical_flag
from vulnscope.functions.images import pull_count_weight
from vulnscope.operators.graphs import ancestor_chains
from vulnscope.operators.keys import scalar
from vulnscope.operators.placement import (
    prepare_lookup_table,
    prepare_for_skew_join,
    repartition_at_least,
)
from vulnscope.operators.sets import (
    find_contained_sets,
    deduplicate_sets,
    find_largest_subsets,
)
from vulnscope.session import materialize
from vulnscope.sources.warehouse import Warehouse

# Findings compress so well that tasks sized by shuffle bytes would each sort many millions of rows.
_FINDINGS_PER_TASK = 1_000_000


def inherited_findings(findings: DataFrame, max_bases: int = 1000) -> DataFrame:
    """Count each image's own findings and those inherited from its largest common base.

    A base is the exact package set of at least two images and at least 1/`max_bases` of all images.
    It is identified by the minimum ID of those images.
    """
    package_sets, members = deduplicate_sets(
        collect_packages_by_image(findings), "image_id"
    )
    image_count = col("owners")
    is_base = (image_count >= 2) & (
        image_count * max_bases >= scalar(package_sets, F.sum("owners"))
    )
    bases = find_largest_subsets(package_sets, is_base).toDF("set_id", "base_id")
    base_packages = package_sets.where(is_base).selectExpr(
        "set_id AS base_id", "explode(items) AS package_id", "true AS inherited"
    )
    return (
        findings.join(
            members.join(prepare_for_skew_join(bases), "set_id", "left"), "image_id"
        )
        .join(prepare_lookup_table(base_packages), ["base_id", "package_id"], "left")
        .groupBy("image_id", "base_id")
        .agg(
            count("inherited").alias("inherited_findings"),
            count_if(isnull("inherited")).alias("own_findings"),
        )
    )


def base_image_lineage(warehouse: Warehouse) -> DataFrame:
    """Return each finding with its image's inferred parent and the ancestor that introduced it.

    The parent is the image whose package set is the largest proper subset of the child's, among
    images that existed at the child's last push. If several images share that set, the earliest
    created is used. The last push is `updated_at`, falling back to `created_at`; a null timestamp
    does not exclude any candidate.

    An image without a parent has `generation` 0. `origin_image_id` is the earliest ancestor that
    contains the finding's package, or the image itself if the finding is not `inherited`.
    """
    images = warehouse.images.selectExpr(
        "image_id", "created_at", "nvl(updated_at, created_at) AS pushed_at"
    )
    image_packages = collect_packages_by_image(warehouse.findings).join(
        images, "image_id"
    )
    package_sets, members = deduplicate_sets(image_packages, "image_id")
    members = materialize(members)
    hierarchy = materialize(
        members.join(_infer_parents(package_sets, members), "image_id", "left")
    )
    lineage = hierarchy.join(
        prepare_for_skew_join(_build_ancestry(package_sets, hierarchy), "parent"),
        "parent",
        "left",
    )
    min_partitions = warehouse.findings.count() // _FINDINGS_PER_TASK + 1
    return (
        repartition_at_least(warehouse.findings, min_partitions, "image_id")
        .join(
            repartition_at_least(
                lineage.fillna({"generation": 0}), min_partitions, "image_id"
            ),
            "image_id",
        )
        .withColumn(
            "origin_generation", expr("nvl(brought_in[package_id], generation)")
        )
        .withColumn("inherited", expr("origin_generation < generation"))
        .join(warehouse.packages, "package_id", "left")
        .selectExpr(
            "image_id",
            "parent AS parent_image_id",
            "generation",
            "vulnerability_id",
            "package_id",
            "package_name",
            "package_version",
            "if(inherited, ancestors[origin_generation], image_id) AS origin_image_id",
            "origin_generation",
            "inherited",
        )
    )


def base_image_impact(warehouse: Warehouse) -> DataFrame:
    """Summarize the downstream findings that patching each ancestor's own packages would fix."""
    return (
        with_critical_flag(base_image_lineage(warehouse).where("inherited"), warehouse)
        .groupBy("origin_image_id", "origin_generation", "image_id")
        .agg(count("*").alias("findings"), count_if("critical").alias("critical"))
        .join(warehouse.images, "image_id")
        .groupBy(col("origin_image_id").alias("image_id"), "origin_generation")
        .agg(
            count("*").alias("descendants"),
            F.sum(pull_count_weight()).alias("descendant_pulls"),
            F.sum("findings").alias("passed_findings"),
            F.sum("critical").alias("passed_critical_findings"),
        )
        .withColumnRenamed("origin_generation", "generation")
        .join(
            warehouse.images.select("image_id", "image_name", "publisher"), "image_id"
        )
    )


def _infer_parents(package_sets: DataFrame, members: DataFrame) -> DataFrame:
    """Return the inferred `parent` and `parent_set` for each image that has a parent."""
    oldest_first = struct(isnull("created_at"), "created_at", "image_id")
    earliest_images = materialize(
        members.groupBy("set_id").agg(
            min_by("image_id", oldest_first).alias("original"),
            F.min("created_at").alias("since"),
        )
    )
    # Images with the same package set can have different push times, so search per image.
    time_columns = "since", "pushed_at"
    image_sets = members.join(
        prepare_for_skew_join(package_sets.join(earliest_images, "set_id"), "set_id"),
        "set_id",
    ).select(col("image_id").alias("set_id"), "items", "original", *time_columns)
    return (
        find_contained_sets(
            image_sets,
            expr("set_id = original"),
            largest=True,
            proper=True,
            times=time_columns,
        )
        .selectExpr("set_id AS image_id", "subset_id AS parent")
        .join(
            earliest_images.selectExpr("set_id AS parent_set", "original AS parent"),
            "parent",
        )
    )


def _build_ancestry(package_sets: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return the `generation` and lineage maps shared by the children of each `parent`.

    `ancestors` maps each generation to an image ID. `brought_in` maps each package ID to the
    generation that introduced it.
    """
    layers = materialize(
        hierarchy.join(
            hierarchy.selectExpr("parent AS image_id").distinct(), "image_id"
        )
        .join(package_sets, "set_id")
        .join(
            package_sets.selectExpr("set_id AS parent_set", "items AS below"),
            "parent_set",
            "left",
        )
        .selectExpr(
            "image_id AS node",
            "parent",
            "nvl(array_except(items, below), items) AS added",
        )
    )
    # A chain's layers are disjoint subsets of its final package set, which bounds both map sizes.
    added_packages_sql = "flatten(collect_list(transform(added, package -> struct(package, generation))))"
    return (
        ancestor_chains(layers)
        .selectExpr("node AS parent", "posexplode(chain) AS (generation, node)")
        .join(layers.drop("parent"), "node")
        .groupBy("parent")
        .agg(
            (F.max("generation") + 1).alias("generation"),
            expr(
                "map_from_entries(collect_list(struct(generation, node))) AS ancestors"
            ),
            map_from_entries(expr(added_packages_sql)).alias("brought_in"),
        )
    )
