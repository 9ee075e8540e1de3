"""Remediation priorities and package upgrade recommendations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_position,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    get,
    last,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from vulnscope.analytics.findings import (
    get_critical_vulnerability_ids,
    get_fixable_critical_findings,
    with_critical_flag,
)
from vulnscope.functions.images import scan_order
from vulnscope.functions.numbers import percent, bounded_count_distinct
from vulnscope.functions.versions import version_sort_key, version_scheme
from vulnscope.operators.cover import greedy_cover
from vulnscope.operators.ordering import with_position
from vulnscope.session import materialize
from vulnscope.sources.warehouse import Warehouse


def urgent_fix_worklist(warehouse: Warehouse) -> DataFrame:
    """Rank images with a fixable critical finding by descending pull count.

    Each row lists the packages to upgrade. The two sets collected per image are bounded by the
    sizes of the vulnerabilities and packages tables.
    """
    worklist = materialize(
        get_fixable_critical_findings(warehouse)
        .groupBy("image_id")
        .agg(
            bounded_count_distinct("vulnerability_id").alias("urgent_vulnerabilities"),
            array_join(sort_array(collect_set("package_name")), ", ").alias(
                "package_names"
            ),
        )
        .join(warehouse.images, "image_id")
        .select(
            "image_name",
            "publisher",
            "pull_count",
            "urgent_vulnerabilities",
            "package_names",
        )
    )
    return with_position(worklist, scan_order()).drop("pull_count")


def greedy_patch_plan(warehouse: Warehouse, max_steps: int = 20) -> DataFrame:
    """Greedily order package names to cover the most images with a fixable critical finding.

    Images that need the same packages are aggregated into one weighted set before the search.
    """
    package_sets = materialize(
        get_fixable_critical_findings(warehouse)
        .groupBy("image_id")
        .agg(sort_array(collect_set("package_name")).alias("items"))
        .groupBy("items")
        .agg(count("*").alias("weight"))
    )
    plan = lit(greedy_cover(package_sets, max_steps)).cast("array<string>")
    first_covering_package = get(array_intersect(plan, "items"), 0)
    # The window sees only one row per step, plus one with a null name for uncovered images.
    step_window = Window.orderBy(asc_nulls_last("step"))
    return (
        package_sets.groupBy(first_covering_package.alias("package_name"))
        .agg(F.sum("weight").alias("new_images"))
        .select(
            array_position(plan, col("package_name")).cast("int").alias("step"), "*"
        )
        .withColumn("cumulative_images", F.sum("new_images").over(step_window))
        .withColumn(
            "reached_percent",
            percent(
                "cumulative_images", F.sum("new_images").over(Window.partitionBy())
            ),
        )
        .where(col("step").isNotNull())
    )


def package_upgrade_advice(warehouse: Warehouse) -> DataFrame:
    """Find the earliest upgrade that resolves each package version's critical findings.

    Candidates are later versions that appear in scans and use the same versioning scheme. The
    recommendation is null if none qualifies. The upgrade may have other critical advisories,
    counted in `upgrade_critical_vulnerabilities`, so `net_critical_findings_shed` is the net
    reduction from upgrading all `affected_images` and can be negative. `critical_free_version` is
    the earliest upgrade with no critical advisories.
    """
    partition_cols = ["package_name", "scheme"]
    critical_id = when(col("critical"), col("vulnerability_id"))
    asc_window = Window.partitionBy(*partition_cols).orderBy(
        "sort_key", "package_version"
    )
    desc_window = Window.partitionBy(*partition_cols).orderBy(desc("release"))
    clean_version = when(size("advisories") == 0, col("package_version"))
    # One row per version, so every window and set below is bounded by the two dimension tables.
    versions = materialize(
        with_critical_flag(warehouse.findings, warehouse)
        .select("package_id", critical_id.alias("advisory"))
        .distinct()
        .groupBy("package_id")
        .agg(collect_list("advisory").alias("advisories"))
        .join(warehouse.packages, "package_id")
        .withColumn("scheme", version_scheme("package_version"))
        .withColumn("sort_key", version_sort_key("package_version"))
        .withColumn("release", row_number().over(asc_window))
        .withColumn(
            "critical_free_version",
            last(clean_version, ignorenulls=True).over(desc_window),
        )
        .drop("sort_key")
    )
    upgrades = versions.selectExpr(
        *partition_cols,
        "release AS clear_release",
        "package_version AS upgrade_version",
        "bigint(size(advisories)) AS upgrade_critical_vulnerabilities",
    )
    critical_counts = (
        warehouse.findings.join(
            get_critical_vulnerability_ids(warehouse), "vulnerability_id"
        )
        .groupBy("package_id")
        .agg(
            count("*").alias("critical_findings"),
            count_distinct("image_id").alias("affected_images"),
        )
    )
    return (
        versions.join(critical_counts, "package_id")
        .join(
            _find_first_unaffected_release(versions, partition_cols),
            "package_id",
            "left",
        )
        .join(upgrades, [*partition_cols, "clear_release"], "left")
        .selectExpr(
            "package_name",
            "package_version",
            "bigint(size(advisories)) AS critical_vulnerabilities",
            "critical_findings",
            "affected_images",
            "upgrade_version",
            "upgrade_critical_vulnerabilities",
            "critical_findings - affected_images * upgrade_critical_vulnerabilities"
            " AS net_critical_findings_shed",
            "critical_free_version",
        )
    )


def _find_first_unaffected_release(
    versions: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """For each affected version, find the first later release that none of its advisories affects.

    Groups each advisory's consecutive releases into ranges (gaps and islands), usually just one.
    Scanning a version's ranges in order finds the first gap without pairwise version comparisons.
    """
    affected_releases = versions.select(
        "package_id",
        *partition_cols,
        "release",
        explode("advisories").alias("advisory"),
    )
    rank = row_number().over(
        Window.partitionBy(*partition_cols, "advisory").orderBy("release")
    )
    affected_ranges = (
        affected_releases.withColumn("run", col("release") - rank)
        .groupBy(*partition_cols, "advisory", "run")
        .agg(F.min("release").alias("first"), F.max("release").alias("last"))
    )
    return (
        affected_releases.join(affected_ranges, [*partition_cols, "advisory"])
        .where("last >= release")
        .groupBy("package_id", "release")
        .agg(sort_array(collect_set(struct("first", "last"))).alias("runs"))
        .selectExpr(
            "package_id",
            """aggregate(
                runs, release, (at, run) -> if(at BETWEEN run.first AND run.last, run.last + 1, at)
            ) AS clear_release""",
        )
    )
