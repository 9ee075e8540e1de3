"""Track when each vulnerability was introduced, resolved and reintroduced in an image.

Stored findings are append-only and do not record fixes, so the history is derived from each
image's sequence of reports.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    floor,
    inline,
    lag,
    lead,
    lit,
    nullif,
    product,
    rank,
    row_number,
    when,
)

from vulnscope.analytics.findings import find_deleted_image_ids
from vulnscope.functions.severity import severity_rank
from vulnscope.functions.times import MICROS_PER_HOUR, epoch_micros
from vulnscope.ingest.merge import get_latest_scan_times
from vulnscope.ingest.outcomes import classify_with_reports, filter_successful
from vulnscope.operators.ordering import with_running_aggregates
from vulnscope.operators.placement import broadcast_if_small, prepare_lookup_table
from vulnscope.schemas import PACKAGE_KEY
from vulnscope.session import materialize, stage_as_parquet
from vulnscope.sources.warehouse import Warehouse

_EXPOSURE_KEY = ["image_id", "vulnerability_name", "package_name"]
_IS_NEW_ATTEMPT = "last_stored_scan IS NULL OR attempted_at > last_stored_scan"

# Skew threshold: an image with more reports, matches and stored findings is split across tasks.
MAX_ROWS_PER_IMAGE = 100_000


def finding_history(attempts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return one row per episode: consecutive observations of a vulnerability in a package name.

    An image's stored findings form its first observation, which has a null timestamp. Each
    successful attempt after its last stored scan adds another. A row holds the episode number, the
    first and last observation times, and `closed_at`: the time of the next observation without the
    vulnerability, or null while the episode is open.
    """
    stored_exposures = _get_stored_exposures(warehouse)
    episodes, rescanned_ids = _build_rescan_episodes(
        attempts, warehouse, stored_exposures
    )
    # Most images have no new report. Each of their exposures is one open episode with null times.
    not_rescanned = stored_exposures.join(rescanned_ids, "image_id", "left_anti")
    unchanged = _deduplicate_by_sort(
        not_rescanned.join(find_deleted_image_ids(warehouse), "image_id", "left_anti")
    )
    return episodes.unionByName(
        unchanged.withColumn("episode", lit(1)), allowMissingColumns=True
    )


def time_to_fix(attempts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Estimate the fraction of episodes still open by `severity_rank` and elapsed whole `hours`.

    Averaging closed episodes would underestimate the time to fix, since the slowest are still open.
    This uses the Kaplan-Meier estimator instead: an open episode is `at_risk` until its last
    observation and is then `censored`. Episodes that originate in stored findings have no known
    start and are excluded. Severity comes from the stored vulnerability; unknown ones rank last.
    """
    episodes, _ = _build_rescan_episodes(
        attempts, warehouse, _get_stored_exposures(warehouse)
    )
    hours = floor((epoch_micros("until") - epoch_micros("opened_at")) / MICROS_PER_HOUR)
    duration_counts = (
        episodes.where("opened_at IS NOT NULL")
        .withColumn("until", coalesce("closed_at", "last_seen_at"))
        .groupBy("vulnerability_name", hours.alias("hours"))
        .agg(count("*").alias("ended"), count("closed_at").alias("closed"))
        .join(warehouse.vulnerabilities, "vulnerability_name", "left")
        .groupBy(severity_rank().alias("severity_rank"), "hours")
        .agg(F.sum("ended").alias("ended"), F.sum("closed").alias("closed"))
    )
    # Each window partition has at most one row per elapsed hour, regardless of the image count.
    severity_window = Window.partitionBy("severity_rank")
    at_risk = F.sum("ended").over(severity_window.orderBy(desc("hours")))
    conditional_survival = 1 - col("closed") / col("at_risk")
    return duration_counts.withColumn("at_risk", at_risk).select(
        "severity_rank",
        "hours",
        "at_risk",
        "closed",
        (col("ended") - col("closed")).alias("censored"),
        product(conditional_survival)
        .over(severity_window.orderBy("hours"))
        .alias("share_open"),
    )


def _get_stored_exposures(warehouse: Warehouse) -> DataFrame:
    """Return stored findings with their vulnerability and package ids resolved to names.

    Both lookup tables scale with the number of advisories, not the number of images.
    """
    vulnerabilities = warehouse.vulnerabilities.select(
        "vulnerability_id", "vulnerability_name"
    )
    packages = warehouse.packages.select("package_id", "package_name")
    return (
        warehouse.findings.join(broadcast_if_small(vulnerabilities), "vulnerability_id")
        .join(broadcast_if_small(packages), "package_id")
        .select(*_EXPOSURE_KEY)
    )


def _deduplicate_by_sort(exposures: DataFrame) -> DataFrame:
    """Deduplicate exposures with a sort instead of a hash aggregate.

    Duplicates are rare, so `distinct` would hold nearly a whole file split in its hash table.
    """
    window = Window.partitionBy("image_id", "package_name").orderBy(
        "vulnerability_name"
    )
    is_first = row_number().over(window) == rank().over(window)
    return exposures.withColumn("is_first", is_first).where("is_first").drop("is_first")


def _build_rescan_episodes(
    attempts: DataFrame, warehouse: Warehouse, stored_exposures: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the episodes and the ids of the images that have a new report."""
    fields = ["vulnerability_name", *PACKAGE_KEY]
    not_null_sql = " AND ".join(f"m.{name} IS NOT NULL" for name in fields)
    exposures_sql = f"""array_distinct(transform(
        filter(matches, m -> {not_null_sql}),
        m -> struct(m.vulnerability_name AS vulnerability_name, m.package_name AS package_name)
    ))"""
    reports = stage_as_parquet(
        filter_successful(
            classify_with_reports(attempts, warehouse.images, fields)
        ).selectExpr(
            "image_id", "attempted_at", "match_count", f"{exposures_sql} AS exposures"
        ),
        "observations",
    )
    rescans = materialize(
        reports.groupBy("image_id")
        .agg(F.max("attempted_at").alias("attempted_at"))
        .join(get_latest_scan_times(warehouse.scans), "image_id", "left")
        .where(_IS_NEW_ATTEMPT)
        .select("image_id", "last_stored_scan")
    )
    rescanned_ids = broadcast_if_small(rescans.select("image_id"))
    stored_exposures = stage_as_parquet(
        stored_exposures.join(rescanned_ids, "image_id", "left_semi"), "exposures"
    )

    skewed_ids = prepare_lookup_table(_find_skewed_images(reports, stored_exposures))
    regular_dfs = [
        df.join(skewed_ids, "image_id", "left_anti")
        for df in (reports, stored_exposures)
    ]
    skewed_dfs = [
        df.join(skewed_ids, "image_id", "left_semi")
        for df in (reports, stored_exposures)
    ]
    episodes = _build_episodes_by_image(*regular_dfs, rescans)
    return (
        episodes.unionByName(_build_episodes_by_range(*skewed_dfs, rescans)),
        rescanned_ids,
    )


def _find_skewed_images(reports: DataFrame, stored_exposures: DataFrame) -> DataFrame:
    """Return the ids of the few images whose history is too large to sort in one task."""
    sizes = reports.selectExpr("image_id", "match_count + 1 AS size").union(
        stored_exposures.selectExpr("image_id", "1 AS size")
    )
    totals = sizes.groupBy("image_id").agg(F.sum("size").alias("size"))
    return totals.where(col("size") > MAX_ROWS_PER_IMAGE).select("image_id")


def _build_episodes_by_image(
    reports: DataFrame, stored_exposures: DataFrame, rescans: DataFrame
) -> DataFrame:
    """Build episodes with a single shuffle by image, performed before reports are exploded."""
    baseline = stored_exposures.selectExpr(
        "image_id", "array(struct(vulnerability_name, package_name)) AS exposures"
    )
    # Rows that share a timestamp, such as all stored exposures, count as one observation.
    attempted_at = col("attempted_at")
    step = col("step")
    image_window = Window.partitionBy("image_id").orderBy(
        attempted_at.desc_nulls_last()
    )
    observations = (
        reports.unionByName(baseline, allowMissingColumns=True)
        .join(rescans, "image_id")
        .where(f"attempted_at IS NULL OR {_IS_NEW_ATTEMPT}")
        .withColumns(
            {
                "step": -dense_rank().over(image_window),
                "later": lag(attempted_at).over(image_window),
            }
        )
        .withColumn("next_at", F.min(nullif("later", attempted_at)).over(image_window))
    )

    exposure_window = Window.partitionBy(*_EXPOSURE_KEY).orderBy(step)
    is_episode_start = coalesce(lag(step).over(exposure_window) < step - 1, lit(True))
    is_episode_end = coalesce(lead(step).over(exposure_window) > step + 1, lit(True))
    running_aggregates = {
        "episode": count_if("opens").over(exposure_window).cast("int"),
        "opened_at": F.max(when(col("opens"), attempted_at)).over(exposure_window),
    }
    return (
        observations.select(
            "image_id", inline("exposures"), step, attempted_at, "next_at"
        )
        .withColumns({"opens": is_episode_start, "closes": is_episode_end})
        .withColumns(running_aggregates)
        .where("closes")
        .selectExpr(
            *_EXPOSURE_KEY,
            *running_aggregates,
            "attempted_at AS last_seen_at",
            "next_at AS closed_at",
        )
    )


def _build_episodes_by_range(
    reports: DataFrame, stored_exposures: DataFrame, rescans: DataFrame
) -> DataFrame:
    """Build episodes for skewed images in several shuffles that each split an image across tasks."""
    scan_times = (
        reports.join(rescans, "image_id")
        .where(_IS_NEW_ATTEMPT)
        .select("image_id", "attempted_at")
    )
    steps = materialize(
        with_running_aggregates(
            scan_times, ["image_id"], ["attempted_at"], F.sum, step=lit(1)
        )
    )
    observations = (
        reports.join(steps, ["image_id", "attempted_at"])
        .select("image_id", inline("exposures"), "step")
        .union(stored_exposures.withColumn("step", lit(0)))
    )
    return _build_episodes_from_boundaries(observations, steps)


def _build_episodes_from_boundaries(
    observations: DataFrame, steps: DataFrame
) -> DataFrame:
    """Build episodes from their start and end steps, so no task holds an image's full history."""
    boundaries = materialize(
        observations.selectExpr(
            *_EXPOSURE_KEY, "stack(2, step, true, step + 1, false) AS (step, opens)"
        )
        .groupBy(*_EXPOSURE_KEY, "step")
        .agg(F.min("opens").alias("opens"), F.max("opens").alias("is_seen"))
        .where("opens = is_seen")
    )
    episodes = (
        with_running_aggregates(
            boundaries, _EXPOSURE_KEY, ["step"], F.sum, episode=col("opens").cast("int")
        )
        .groupBy(*_EXPOSURE_KEY, col("episode").cast("int").alias("episode"))
        .agg(F.min("step").alias("first"), F.max("step").alias("next"))
        .withColumn("last", col("next") - 1)
    )
    time_cols = {"first": "opened_at", "last": "last_seen_at", "next": "closed_at"}
    for step_col, time_col in time_cols.items():
        episodes = episodes.join(
            steps.toDF("image_id", time_col, step_col), ["image_id", step_col], "left"
        )
    return episodes.select(*_EXPOSURE_KEY, "episode", *time_cols.values())
