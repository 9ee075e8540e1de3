"""Detect outliers among images on the same platform, which may signal tampering or broken scans."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expm1,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    log1p,
    log2,
    percentile_approx,
    struct,
    when,
)

from vulnscope.analytics.findings import with_critical_flag
from vulnscope.functions.images import has_succeeded
from vulnscope.operators.keys import union_all
from vulnscope.operators.ordering import with_position
from vulnscope.operators.placement import prepare_lookup_table, prepare_for_skew_join
from vulnscope.session import materialize
from vulnscope.sources.warehouse import Warehouse

# A package is foreign to a platform if the share of an image's peers that contain it is at most the
# rare threshold. It is a core package if the share is at least the core threshold.
_RARE_PACKAGE_SHARE = 0.02
_CORE_PACKAGE_SHARE = 0.9

# Maps each signal to the reasons reported when an image is (far above, far below) its peers.
_SIGNAL_REASONS = {
    "findings": ("many_findings", "few_findings"),
    "critical_findings": ("many_critical_findings", None),
    "foreign_packages": ("foreign_packages", None),
    "missing_packages": ("missing_core_packages", None),
}

# An image without findings can only be compared with images of similar size.
_SIZE_SIGNAL_REASONS = {"findings": (None, "few_findings_for_size")}

# Lower bound on the log-scale spread, so that an image is not flagged for a count that differs by
# one or two from otherwise identical peers.
_MIN_SPREAD = 0.35
_IQR_PER_STDDEV = 1.349


def unusual_images(
    warehouse: Warehouse, threshold: float = 3.5, prior_peers: int = 4
) -> DataFrame:
    """Return images whose absolute robust z-score is at least `threshold` for any signal.

    Images with findings are scored on all signals against peers on the same platform. An image's
    platform is the one most of its packages belong to, named after the platform's most common
    package. Platform quartiles are shrunk towards the global quartiles, which carry the weight of
    `prior_peers` peers, so even small platforms have a usable baseline. A successful scan without
    findings has no platform: it is compared with all images of similar size and has a null
    `platform_package`. Each row gives the highest-scoring `reason`, its `score`, the image's
    `observed` count and the `typical` count for its peers.
    """
    summaries = (
        with_critical_flag(warehouse.findings, warehouse)
        .groupBy("image_id")
        .agg(
            count("*").alias("findings"),
            count_if("critical").alias("critical_findings"),
            collect_set("package_id").alias("held"),
        )
    )
    size_class = floor(log2(greatest("image_size", lit(1)))).alias("size_class")
    profiles = materialize(
        warehouse.images.join(summaries, "image_id", "left")
        .where(has_succeeded() | col("findings").isNotNull())
        .select(*summaries.columns, size_class)
        .fillna({"findings": 0})
    )
    package_frequencies = _explode_packages(profiles).groupBy("package_id").count()
    ranked_packages = with_position(
        package_frequencies, [desc("count"), desc("package_id")]
    )
    platforms = prepare_lookup_table(
        ranked_packages.selectExpr("package_id", "position AS platform")
    )
    platform_names = platforms.join(warehouse.packages, "package_id").selectExpr(
        "platform", "package_name || ' ' || package_version AS platform_package"
    )

    platform_profiles = materialize(_with_platform(profiles, platforms))
    signals = materialize(_with_package_signals(platform_profiles))
    find_outliers = partial(
        _find_strongest_deviations, threshold=threshold, prior_peers=prior_peers
    )
    platform_outliers = find_outliers(signals, "platform", _SIGNAL_REASONS)
    size_outliers = find_outliers(profiles, "size_class", _SIZE_SIGNAL_REASONS)
    return (
        union_all(
            [
                platform_outliers,
                size_outliers.join(platform_profiles, "image_id", "left_anti"),
            ]
        )
        .join(warehouse.images, "image_id")
        .join(platform_names, "platform", "left")
        .select(
            "image_id",
            "image_name",
            "publisher",
            "platform_package",
            "peers",
            "strongest.*",
        )
    )


def _explode_packages(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("package_id", explode("held")).drop("held")


def _with_platform(profiles: DataFrame, platforms: DataFrame) -> DataFrame:
    """Return the images that have packages, with their assigned `platform` and number of `peers`.

    Images are first grouped by their most common package. A broken scan may have missed that very
    package, so images are then reassigned by weighted vote. Each package votes for the group where
    it occurs most often, weighted by the share of that group's other members that contain it.
    """
    initial_assignments = materialize(
        _explode_packages(profiles)
        .join(platforms, "package_id")
        .groupBy("image_id")
        .agg(F.min("platform").alias("platform"))
    )
    votes = prepare_lookup_table(
        _explode_packages(
            profiles.join(_with_peer_count(initial_assignments), "image_id")
        )
        .groupBy("package_id", "platform", "peers")
        .count()
        .withColumn("weight", expr("(count - 1) / greatest(peers, 1)"))
        .groupBy("package_id")
        .agg(F.max(struct("count", "weight", "platform")).alias("vote"))
        .select("package_id", "vote.platform", "vote.weight")
    )
    final_assignments = materialize(
        _explode_packages(profiles)
        .join(votes, "package_id")
        .groupBy("image_id", "platform")
        .agg(F.round(F.sum("weight"), 9).alias("weight"))
        .groupBy("image_id")
        .agg(expr("min_by(platform, struct(-weight, platform)) AS platform"))
    )
    return profiles.join(_with_peer_count(final_assignments), "image_id")


def _with_peer_count(assignments: DataFrame) -> DataFrame:
    peer_counts = assignments.groupBy("platform").agg((count("*") - 1).alias("peers"))
    return assignments.join(prepare_for_skew_join(peer_counts), "platform")


def _with_package_signals(platform_profiles: DataFrame) -> DataFrame:
    common_packages = prepare_lookup_table(
        _explode_packages(platform_profiles)
        .groupBy("platform", "peers", "package_id")
        .count()
        .where(col("count") - 1 > col("peers") * _RARE_PACKAGE_SHARE)
        .withColumn("core", col("count") >= (col("peers") + 1) * _CORE_PACKAGE_SHARE)
        .select("platform", "package_id", "core")
    )
    core_counts = common_packages.groupBy("platform").agg(
        count_if("core").alias("core_size")
    )
    return (
        _explode_packages(platform_profiles)
        .join(common_packages, ["platform", "package_id"], "left")
        .groupBy(*platform_profiles.drop("held").columns)
        .agg(
            count_if(isnull("core")).alias("foreign_packages"),
            count_if("core").alias("core_held"),
        )
        .join(prepare_for_skew_join(core_counts), "platform", "left")
        .withColumn("missing_packages", expr("nvl(core_size, 0) - core_held"))
    )


def _find_strongest_deviations(
    counts: DataFrame,
    group: str,
    measured: Mapping[str, tuple],
    threshold: float,
    prior_peers: int,
) -> DataFrame:
    signals = counts.unpivot(["image_id", group], list(measured), "signal", "observed")
    quartiles = percentile_approx("observed", [0.25, 0.5, 0.75])
    global_quartiles = signals.groupBy("signal").agg(quartiles.alias("overall"))
    baselines = (
        signals.groupBy(group, "signal")
        .agg(quartiles.alias("own"), (count("*") - 1).alias("peers"))
        .join(broadcast(global_quartiles), "signal")
    )

    def estimate_log_quartile(index: int) -> Column:
        group_value, global_value = (
            log1p(col(name)[index]) for name in ("own", "overall")
        )
        shrinkage = prior_peers / greatest(col("peers") + prior_peers, lit(1))
        return group_value + shrinkage * (global_value - group_value)

    q1, median, q3 = map(estimate_log_quartile, range(3))
    spread = greatest((q3 - q1) / _IQR_PER_STDDEV, lit(_MIN_SPREAD))
    z_score = (log1p("observed") - median) / spread
    typical_count = F.round(expm1(median)).cast("bigint")
    reasons = [
        when(
            col("signal") == signal,
            when(z_score > 0, high_reason).otherwise(low_reason),
        )
        for signal, (high_reason, low_reason) in measured.items()
    ]
    return (
        signals.join(
            prepare_for_skew_join(baselines, group, "signal"), [group, "signal"]
        )
        .withColumns({"score": F.abs(z_score), "typical": typical_count})
        .withColumn("reason", coalesce(*reasons))
        .where((col("score") >= threshold) & col("reason").isNotNull())
        .groupBy("image_id", group, "peers")
        .agg(F.max(struct("score", "reason", "observed", "typical")).alias("strongest"))
    )
