"""Streaming metrics and alerts over incoming attempts, backed by Spark's state store."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    when,
)
from pyspark.sql.types import StructType

from vulnscope.functions.severity import is_critical
from vulnscope.functions.times import MICROS_PER_HOUR, period_start
from vulnscope.ingest.outcomes import (
    parse_valid_reports,
    parse_attempts,
    reject_unknown_images,
)
from vulnscope.ingest.reports import flatten_matches
from vulnscope.operators.keys import filter_new_rows
from vulnscope.schemas import SUCCESS
from vulnscope.session import materialize
from vulnscope.sources.inputs import stream_attempts
from vulnscope.sources.store import Changes, Store
from vulnscope.sources.warehouse import Warehouse, prepare_for_lookups, read_warehouse
from vulnscope.streaming.sink import (
    process_available_batches,
    upsert_streaming_aggregate,
)

_HOURLY_SCHEMA = (
    "hour_start timestamp_ntz, outcome string, attempts bigint, matches bigint"
)
_ALERT_SCHEMA = (
    "image_name string, vulnerability_name string, publisher string, pull_count bigint"
)


def stream_hourly_outcomes(
    spark: SparkSession,
    arrivals: str,
    location: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update `hourly_outcomes` with attempt and stored match counts per hour and outcome."""
    load_warehouse = _make_lookup_loader(spark, location, files_per_batch, "images")
    attempts_df = parse_attempts(stream_attempts(spark, arrivals, files_per_batch))
    table_name = "hourly_outcomes"
    schema = StructType.fromDDL(_HOURLY_SCHEMA)

    def build_changes(store: Store, batch_df: DataFrame) -> Changes:
        metrics_df = store.read_or_empty(table_name, schema).unionByName(
            hourly_outcomes(batch_df, load_warehouse())
        )
        return Changes(
            replace={table_name: _sum_metrics(metrics_df, "hour_start", "outcome")}
        )

    updated_store = process_available_batches(
        attempts_df, Store.open(spark, output), checkpoint, build_changes
    )
    return updated_store.read_or_empty(table_name, schema)


def hourly_outcomes(parsed_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count attempts and stored matches per hour and outcome in the output of `parse_attempts`.

    Pre-aggregating by image name reduces frequently scanned images to a few rows before the join.
    """
    metrics_df = parsed_df.withColumns(
        {
            "hour_start": period_start("attempted_at", MICROS_PER_HOUR),
            "attempts": lit(1),
            "matches": col("match_count"),
        }
    )
    per_image_df = materialize(
        _sum_metrics(metrics_df, "image_name", "hour_start", "outcome", "reject_reason")
    )
    images_df = warehouse.rows_of(
        "images",
        _materialize_distinct_keys(per_image_df, "image_name"),
        ["image_name", "image_id"],
    )
    outcomes_df = reject_unknown_images(
        per_image_df.join(images_df, "image_name", "left")
    )
    stored_matches = when(col("outcome") == SUCCESS, col("matches")).otherwise(0)
    return _sum_metrics(
        outcomes_df.withColumn("matches", stored_matches), "hour_start", "outcome"
    )


def stream_vulnerability_reach(
    spark: SparkSession,
    arrivals: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update `vulnerability_reach` with match and distinct image counts per vulnerability.

    Structured Streaming supports deduplication but not exact distinct counts. Each report emits one
    event for the attempt and one per vulnerability found in the image. After deduplication, plain
    counts of the two event types are exact.
    """
    events = expr("""array_prepend(
            transform(array_distinct(names), name -> named_struct(
                'attempted_at', CAST(NULL AS TIMESTAMP_NTZ), 'sighted', name, 'names', array(name)
            )),
            named_struct('attempted_at', attempted_at, 'sighted', string(NULL), 'names', names)
        )""")
    reach_df = (
        parse_valid_reports(
            stream_attempts(spark, arrivals, files_per_batch), ["vulnerability_name"]
        )
        .withColumn("names", array_compact("matches.vulnerability_name"))
        .select("image_name", inline(events))
        .dropDuplicates(["image_name", "attempted_at", "sighted"])
        .withColumn("vulnerability_name", explode("names"))
        .groupBy("vulnerability_name")
        .agg(
            count("attempted_at").alias("matches"),
            count("sighted").alias("affected_images"),
            F.min("attempted_at").alias("first_seen"),
            F.max("attempted_at").alias("last_seen"),
        )
    )
    return upsert_streaming_aggregate(
        reach_df, ["vulnerability_name"], "vulnerability_reach", output, checkpoint
    )


def stream_critical_alerts(
    spark: SparkSession,
    arrivals: str,
    location: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append to `critical_alerts` when a report first shows a critical vulnerability in an image.

    Findings already stored at `location` when the job starts do not trigger alerts.
    """
    load_warehouse = _make_lookup_loader(
        spark, location, files_per_batch, "images", "image_vulnerabilities"
    )
    join_keys = ["image_id", "vulnerability_name"]
    attempts_df = stream_attempts(spark, arrivals, files_per_batch)
    reports_df = parse_valid_reports(attempts_df, ["vulnerability_name", "severity"])
    detections_df = (
        flatten_matches(reports_df, "image_name")
        .where(is_critical() & col("vulnerability_name").isNotNull())
        .select("image_name", "vulnerability_name")
        .dropDuplicates()
    )
    schema = StructType.fromDDL(_ALERT_SCHEMA)

    # Only first detections are joined to the images, however often an image is scanned.
    def build_changes(_: Store, batch_df: DataFrame) -> Changes:
        warehouse = load_warehouse()
        new_detections_df = materialize(batch_df)
        images_df = warehouse.rows_of(
            "images", _materialize_distinct_keys(new_detections_df, "image_name")
        )
        enriched_df = materialize(
            new_detections_df.join(images_df, "image_name").select(
                "image_id", *schema.names
            )
        )
        findings_df = warehouse.rows_of(
            "image_vulnerabilities", _materialize_distinct_keys(enriched_df, "image_id")
        )
        existing_df = findings_df.join(warehouse.vulnerabilities, "vulnerability_id")
        alerts_df = filter_new_rows(enriched_df, existing_df, join_keys)
        return Changes(
            append={"critical_alerts": alerts_df.select(schema.fieldNames())}
        )

    updated_store = process_available_batches(
        detections_df, Store.open(spark, output), checkpoint, build_changes
    )
    return updated_store.read_or_empty("critical_alerts", schema)


def _make_lookup_loader(
    spark: SparkSession, location: str, files_per_batch: int | None, *table_names: str
) -> Callable[[], Warehouse]:
    """Return a cached loader for the current snapshot that avoids a full scan per micro-batch.

    Unpartitioned tables are partitioned on first use, unless a single batch processes all files.
    """
    warehouse = read_warehouse(spark, location)
    return cache(
        lambda: (
            prepare_for_lookups(warehouse.store, *table_names)
            if files_per_batch
            else warehouse
        )
    )


def _materialize_distinct_keys(df: DataFrame, column: str) -> DataFrame:
    return materialize(df.select(column).distinct())


def _sum_metrics(metrics_df: DataFrame, *group_columns: str) -> DataFrame:
    return metrics_df.groupBy(*group_columns).agg(
        *[F.sum(name).alias(name) for name in ("attempts", "matches")]
    )
