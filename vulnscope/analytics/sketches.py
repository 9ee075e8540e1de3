"""Approximate distinct counts from HyperLogLog sketches, which stay small for any input size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring_index,
    when,
    xxhash64,
)

from vulnscope.sources.warehouse import Warehouse

# A sketch has 2 ** lgConfigK registers. The standard error is 1.6% at 12 and 0.8% at 14.
_REACH_LG_CONFIG_K = 12
_SUMMARY_LG_CONFIG_K = 14


def approx_vulnerability_reach(warehouse: Warehouse) -> DataFrame:
    """Count findings and estimate distinct affected images and publishers per vulnerability."""
    return (
        warehouse.findings.join(_hash_publishers(warehouse.images), "image_id")
        .groupBy("vulnerability_id")
        .agg(
            count("*").alias("findings"),
            hll_sketch_agg("image_id", _REACH_LG_CONFIG_K).alias("images"),
            hll_sketch_agg("publisher", _REACH_LG_CONFIG_K).alias("publishers"),
        )
        .select(
            "vulnerability_id",
            "findings",
            _estimate_distinct_count("images"),
            _estimate_distinct_count("publishers"),
        )
        .join(warehouse.vulnerabilities, "vulnerability_id")
        .select("vulnerability_name", "findings", "approx_images", "approx_publishers")
    )


def build_monthly_reach_sketches(warehouse: Warehouse) -> DataFrame:
    """Count findings and build vulnerability and publisher sketches per image creation `month`."""
    month = expr("format_string('%04d-%02d', year(created_at), month(created_at))")
    images = _hash_publishers(warehouse.images).where(col("created_at").isNotNull())
    return (
        warehouse.findings.join(images.withColumn("month", month), "image_id")
        .groupBy("month")
        .agg(
            count("*").alias("findings"),
            hll_sketch_agg("vulnerability_id", _SUMMARY_LG_CONFIG_K).alias(
                "vulnerabilities"
            ),
            hll_sketch_agg("publisher", _SUMMARY_LG_CONFIG_K).alias("publishers"),
        )
    )


def roll_up_reach(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up the monthly sketches into estimates per month, per year and overall (`all`)."""
    periods = array("month", substring_index("month", "-", 1), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("findings").alias("findings"),
            hll_union_agg("vulnerabilities").alias("vulnerabilities"),
            hll_union_agg("publishers").alias("publishers"),
        )
        .select(
            "period",
            "findings",
            _estimate_distinct_count("vulnerabilities"),
            _estimate_distinct_count("publishers"),
        )
    )


def _hash_publishers(images: DataFrame) -> DataFrame:
    """Hash non-null publishers so that the empty string, which sketches ignore, is counted."""
    has_publisher = col("publisher").isNotNull()
    return images.withColumn("publisher", when(has_publisher, xxhash64("publisher")))


def _estimate_distinct_count(sketch_col: str) -> Column:
    return hll_sketch_estimate(sketch_col).alias(f"approx_{sketch_col}")
