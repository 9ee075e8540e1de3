"""Daily trends in scan coverage and vulnerability exposure.

Cumulative totals use windows over one row per calendar day, regardless of the size of the tables.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    max_by,
    sequence,
)

from vulnscope.analytics.findings import affected_images
from vulnscope.functions.numbers import or_zero
from vulnscope.sources.warehouse import Warehouse


def vulnerability_discovery_curve(warehouse: Warehouse) -> DataFrame:
    """Count newly scanned images and the vulnerabilities first seen in them, per day."""
    first_scans = warehouse.scans.groupBy("image_id").agg(
        F.min("scanned_at").cast("date").alias("scan_day")
    )
    daily_discoveries = (
        affected_images(warehouse.findings, first_scans)
        .groupBy("vulnerability_id")
        .agg(F.min("scan_day").alias("scan_day"))
        .groupBy("scan_day")
        .agg(count("*").alias("new_vulnerabilities"))
    )
    day_window = Window.orderBy("scan_day")
    return (
        first_scans.groupBy("scan_day")
        .agg(count("*").alias("new_images"))
        .join(daily_discoveries, "scan_day", "left")
        .withColumn("new_vulnerabilities", or_zero("new_vulnerabilities"))
        .withColumn("cumulative_images", F.sum("new_images").over(day_window))
        .withColumn(
            "cumulative_vulnerabilities", F.sum("new_vulnerabilities").over(day_window)
        )
    )


def daily_exposure_as_of(warehouse: Warehouse) -> DataFrame:
    """Compute end-of-day exposure metrics from each image's latest scan as of that day.

    To avoid expanding to one row per image per day, each scan contributes its delta from the
    image's previous scan, and the daily deltas are summed cumulatively.
    """
    metrics = {
        "known_images": "1",
        "clean_images": "int(total = 0)",
        "critical_images": "int(critical > 0)",
        "total_matches": "total",
        "critical_matches": "critical",
    }
    # Keep only the latest scan per image and day.
    latest_daily_scans = (
        warehouse.scans.groupBy("image_id", col("scanned_at").cast("date").alias("day"))
        .agg(
            max_by("total_vulnerabilities", "scanned_at").alias("total"),
            max_by("critical_count", "scanned_at").alias("critical"),
        )
        .withColumns({name: expr(sql) for name, sql in metrics.items()})
    )
    image_window = Window.partitionBy("image_id").orderBy("day")
    deltas = {
        name: col(name) - lag(name, default=0).over(image_window) for name in metrics
    }
    day_window = Window.orderBy("day")
    return (
        latest_daily_scans.withColumns(deltas)
        .groupBy("day")
        .agg(*[F.sum(name).alias(name) for name in metrics])
        .withColumns({name: F.sum(name).over(day_window) for name in metrics})
        .withColumn("holds_until", coalesce(lead("day").over(day_window) - 1, "day"))
        .select(explode(sequence("day", "holds_until")).alias("as_of_day"), *metrics)
    )
