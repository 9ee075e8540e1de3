"""Exposure metrics by image, package and fix state, and correlations with image attributes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count_if,
    datediff,
    explode,
    expr,
    floor,
    inline,
    lit,
    max_by,
    median,
    row_number,
    struct,
    when,
)

from vulnscope.analytics.findings import (
    with_image_exposure,
    with_finding_counts,
    with_critical_flag,
)
from vulnscope.functions.images import has_succeeded
from vulnscope.functions.numbers import or_zero, percent, bounded_count_distinct
from vulnscope.functions.severity import OTHER_RANK, is_fixable, severity_rank
from vulnscope.functions.times import epoch_micros
from vulnscope.operators.distributions import rank_correlation
from vulnscope.operators.keys import scalar, union_all
from vulnscope.operators.placement import prepare_lookup_table
from vulnscope.session import materialize
from vulnscope.sources.warehouse import Warehouse

_DAYS_PER_YEAR = 365


def image_finding_profile(warehouse: Warehouse) -> DataFrame:
    """Return finding, vulnerability, package and fixable counts and worst severity per image."""
    ranks = warehouse.vulnerabilities.select(
        "vulnerability_id", severity_rank().alias("rank")
    )
    counts = {
        "findings": F.count("*"),
        "vulnerability_count": bounded_count_distinct("vulnerability_id"),
        "package_count": bounded_count_distinct("package_id"),
        "fixable_findings": count_if("fixable"),
    }
    profiles = (
        warehouse.findings.withColumn("fixable", is_fixable())
        .join(ranks, "vulnerability_id", "left")
        .groupBy("image_id")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            coalesce(F.min("rank"), lit(OTHER_RANK)).alias("worst_rank"),
        )
    )
    return warehouse.images.join(profiles, "image_id", "left").select(
        "image_id", "download_status", *map(or_zero, counts), "worst_rank"
    )


def package_exposure(warehouse: Warehouse) -> DataFrame:
    """Aggregate findings by package name into affected image, severity and fixability metrics."""
    finding_stats = (
        warehouse.findings.groupBy("package_id", "vulnerability_id")
        .agg(F.count("*").alias("rows"), count_if(is_fixable()).alias("fixable"))
        .join(warehouse.packages, "package_id")
        .groupBy("package_name")
        .agg(
            F.sum("rows").alias("findings"),
            bounded_count_distinct("package_id").alias("version_count"),
            bounded_count_distinct("vulnerability_id").alias("vulnerability_count"),
            percent(F.sum("fixable"), F.sum("rows")).alias("fixable_percent"),
        )
    )
    # Each image's sets are shuffled as one row and are bounded by the number of package names.
    critical_name = when(col("critical"), col("package_name"))
    image_counts = (
        with_critical_flag(warehouse.findings, warehouse)
        .join(warehouse.packages, "package_id")
        .groupBy("image_id")
        .agg(
            collect_set("package_name").alias("held"),
            collect_set(critical_name).alias("hit"),
        )
        .selectExpr("stack(2, held, false, hit, true) AS (names, critical)")
        .select(explode("names").alias("package_name"), "critical")
        .groupBy("package_name")
        .agg(
            count_if(~col("critical")).alias("affected_images"),
            count_if("critical").alias("critical_images"),
        )
    )
    return finding_stats.join(image_counts, "package_name").select(
        "package_name",
        "findings",
        "version_count",
        "vulnerability_count",
        "affected_images",
        "critical_images",
        "fixable_percent",
    )


def fix_state_by_severity(warehouse: Warehouse) -> DataFrame:
    """Count findings and images by severity rank and fix state, with subtotals and a grand total.

    A cube with a distinct count would shuffle every image once per cell. Pivoting the ranks into
    columns reduces this to one row per image and fix state.
    """
    ranks = warehouse.vulnerabilities.select(
        "vulnerability_id", severity_rank().alias("rank")
    )
    ranked_findings = warehouse.findings.join(ranks, "vulnerability_id")
    columns = {f"rank_{rank}": rank for rank in range(1, OTHER_RANK + 1)}
    per_state = ranked_findings.groupBy("image_id", "fix_state").agg(
        F.count("*").alias("any_rank"),
        *[count_if(col("rank") == rank).alias(name) for name, rank in columns.items()],
    )
    columns["any_rank"] = None
    per_image = per_state.groupBy("image_id").agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    cells = [
        struct(lit(rank).cast("int"), F.sum(name), count_if(col(name) > 0))
        for name, rank in columns.items()
    ]
    by_state = col("by_state")
    by_rank = col("severity_rank").isNotNull()
    grain = (
        when(by_state & by_rank, "both")
        .when(by_state, "fix_state")
        .when(by_rank, "severity")
    )
    return (
        union_all([per_state.withColumn("by_state", lit(True)), per_image])
        .groupBy("by_state", "fix_state")
        .agg(array(*cells).alias("cells"))
        .select(
            "*", inline("cells").alias("severity_rank", "findings", "affected_images")
        )
        .where("findings > 0")
        .withColumn("grain", grain.otherwise("all"))
        .select("grain", "severity_rank", "fix_state", "findings", "affected_images")
        .withColumn(
            "percentage", percent("findings", scalar(ranked_findings, F.count("*")))
        )
    )


def staleness_exposure(warehouse: Warehouse) -> DataFrame:
    """Aggregate exposure of succeeded images by whole years from last update to last scan.

    The median keeps one counter per distinct number of findings, not one value per image.
    """
    days = datediff(col("last_scanned").cast("date"), col("updated_at").cast("date"))
    years = when(days < 0, 0).otherwise(floor(days / _DAYS_PER_YEAR)).cast("int")
    return (
        with_image_exposure(warehouse.images.where(has_succeeded()), warehouse)
        .groupBy(years.alias("stale_years"))
        .agg(
            F.count("*").alias("image_count"),
            avg("findings").alias("mean_findings"),
            median("findings").alias("median_findings"),
            percent(count_if("critical"), F.count("*")).alias("critical_percent"),
        )
    )


def exposure_correlations(warehouse: Warehouse) -> DataFrame:
    """Compute rank correlations of succeeded images' findings with pulls, size and timestamps."""
    measures = {
        "pull_count": col("pull_count"),
        "image_size": col("image_size"),
        "created_at": epoch_micros("created_at"),
        "updated_at": epoch_micros("updated_at"),
    }
    images = materialize(
        with_finding_counts(
            warehouse.images.where(has_succeeded()), warehouse.findings
        ).select("findings", *[value.alias(name) for name, value in measures.items()])
    )
    unpivoted = images.unpivot("findings", list(measures), "measure", "value")
    correlations = rank_correlation(unpivoted, "value", "findings", ["measure"])
    return (
        images.agg(*[F.count(name).alias(name) for name in measures])
        .unpivot([], None, "measure", "image_count")
        .join(correlations.select("measure", "spearman"), "measure", "left")
    )


def implied_findings(findings: DataFrame) -> DataFrame:
    """Find images missing advisories that other images report for the same package version.

    An image's stored findings are a subset of those expected for its packages, so each implied
    count is expected minus stored. Expected findings are never materialized: 64-bit masks encode
    each package's advisories. Bit counts are summed for findings; for vulnerabilities, the masks
    are combined with bitwise OR before counting.
    """
    image_columns = ["image_id", "stored_findings", "stored_vulnerabilities"]
    return (
        findings.groupBy("image_id")
        .agg(
            F.count("*").alias("stored_findings"),
            bounded_count_distinct("vulnerability_id").alias("stored_vulnerabilities"),
            collect_set("package_id").alias("held"),
        )
        .select(*image_columns, explode("held").alias("package_id"))
        .join(prepare_lookup_table(_build_advisory_bitmasks(findings)), "package_id")
        .groupBy(*image_columns, "home", "word")
        .agg(
            expr("sum(bit_count(mask)) AS expected"),
            expr("bit_count(bit_or(mask)) AS known"),
        )
        .groupBy(*image_columns)
        .agg(
            expr("sum(expected) - stored_findings").alias("implied_findings"),
            expr("sum(known) - stored_vulnerabilities").alias(
                "implied_vulnerabilities"
            ),
        )
        .where("implied_findings > 0")
        .drop("stored_vulnerabilities")
    )


def _build_advisory_bitmasks(findings: DataFrame) -> DataFrame:
    """Encode each package's advisories as one 64-bit `mask` per `home` and `word`.

    An advisory's bit position is assigned within its `home`, the affected package with the most
    advisories. Packages with more advisories therefore get denser bitmasks.
    """
    advisories = materialize(
        findings.select("package_id", "vulnerability_id").distinct()
    )
    home_window = Window.partitionBy("home").orderBy("vulnerability_id")
    bit_positions = (
        advisories.join(advisories.groupBy("package_id").count(), "package_id")
        .groupBy("vulnerability_id")
        .agg(max_by("package_id", struct("count", "package_id")).alias("home"))
        .withColumn("bit", row_number().over(home_window))
    )
    return (
        advisories.join(bit_positions, "vulnerability_id")
        .groupBy("package_id", "home", expr("bit DIV 64").alias("word"))
        .agg(expr("bit_or(shiftleft(1L, bit % 64))").alias("mask"))
    )
