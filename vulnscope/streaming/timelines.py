"""Results that one late row can rearrange: bursts of failures, and the wait for the next attempt.

Both keep their distinct events in a table and, with every batch, work out the result for just the
keys that the batch touches. Events and results are partitioned by key, so the others are not read.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, lag, when
from pyspark.sql.types import StructType

from vulnscope.functions.images import namespace
from vulnscope.functions.times import MICROS_PER_MINUTE, epoch_micros, period_start
from vulnscope.ingest.outcomes import pull_failed
from vulnscope.operators.keys import filter_new_rows, other_rows
from vulnscope.operators.ordering import with_running_aggregates
from vulnscope.schemas import ATTEMPT_KEY
from vulnscope.session import materialize
from vulnscope.sources.inputs import stream_attempts, stream_catalog
from vulnscope.sources.partitions import HashedTable, plan_partitioning
from vulnscope.sources.store import Changes, Store
from vulnscope.streaming.sink import process_available_batches

BURST_GAP_MINUTES = 30

_RESULT_SCHEMAS = {
    "failure_bursts": "image_namespace string, first_at timestamp_ntz, last_at timestamp_ntz, "
    "failures bigint, image_count bigint",
    "scan_lag": "image_name string, updated_at timestamp_ntz, first_attempt_at timestamp_ntz, "
    "lag_seconds bigint",
}


def stream_failure_bursts(
    spark: SparkSession,
    arrivals: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the table `failure_bursts` of runs of failed pulls per namespace, such as outages."""
    failures = (
        stream_attempts(spark, arrivals, files_per_batch)
        .where(pull_failed())
        .select(namespace().alias("image_namespace"), *ATTEMPT_KEY)
    )
    return _maintain_derived_table(
        failures, "image_namespace", failure_bursts, output, checkpoint
    )


def stream_scan_lag(
    spark: SparkSession,
    listing_arrivals: str,
    attempt_arrivals: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the table `scan_lag` of how long each push waited until its image was next tried."""
    pushes = stream_catalog(spark, listing_arrivals, files_per_batch).selectExpr(
        "image_name", "updated_at AS happened_at", "true AS is_push"
    )
    attempts = stream_attempts(spark, attempt_arrivals, files_per_batch).selectExpr(
        "image_name", "attempted_at AS happened_at", "false AS is_push"
    )
    return _maintain_derived_table(
        pushes.dropna().union(attempts), "image_name", scan_lag, output, checkpoint
    )


def failure_bursts(
    failures: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Group distinct failures into bursts in which none follows the last by more than the gap.

    Failures in one time slot of the gap's length always belong together. They are reduced to slots
    first, so even the busiest namespace has no more rows to order than the calendar has slots.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    slotted = failures.withColumn("slot", period_start("attempted_at", gap))
    time = epoch_micros("attempted_at")
    in_order = Window.partitionBy("image_namespace").orderBy("slot")
    bursts = (
        slotted.groupBy("image_namespace", "slot")
        .agg(F.min(time).alias("first"), F.max(time).alias("last"))
        .withColumn("after_pause", col("first") - lag("last").over(in_order) > gap)
        .select(
            "image_namespace",
            "slot",
            count_if("after_pause").over(in_order).alias("burst"),
        )
    )
    return (
        slotted.join(bursts, ["image_namespace", "slot"])
        .groupBy("image_namespace", "burst")
        .agg(
            F.min("attempted_at").alias("first_at"),
            F.max("attempted_at").alias("last_at"),
            count("*").alias("failures"),
            count_distinct("image_name").alias("image_count"),
        )
        .drop("burst")
    )


def scan_lag(events: DataFrame) -> DataFrame:
    """For each distinct push, the first attempt on its image from then on, and the wait for it.

    Pushes and attempts share one timeline that is read backwards, so they are never paired up.
    """
    timeline = with_running_aggregates(
        events,
        by=["image_name"],
        order=[desc("happened_at"), "is_push"],
        combine=F.min,
        first_attempt_at=when(~col("is_push"), col("happened_at")),
    )
    return timeline.where("is_push").selectExpr(
        "image_name",
        "happened_at AS updated_at",
        "first_attempt_at",
        "bigint(first_attempt_at - happened_at) AS lag_seconds",
    )


def _maintain_derived_table(
    events: DataFrame,
    key: str,
    derive: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
) -> DataFrame:
    """Keep the table named after `derive` equal to its result on all distinct events so far."""
    name = derive.__name__
    schemas = {
        name: StructType.fromDDL(_RESULT_SCHEMAS[name]),
        f"{name}_events": events.schema,
    }

    def tables(store: Store) -> list[HashedTable]:
        return [
            HashedTable(store, table, schema, key) for table, schema in schemas.items()
        ]

    def changes_of(store: Store, batch: DataFrame) -> Changes:
        (results, log), arrived = tables(store), materialize(batch.distinct())
        touched = materialize(arrived.select(key).distinct())
        earlier = log.rows_of(touched)
        derived = derive(earlier.unionByName(arrived).distinct())
        return log.adding(
            filter_new_rows(arrived, earlier, events.columns)
        ) | results.rewriting(
            touched, lambda rows: other_rows(rows, touched).unionByName(derived)
        )

    store = Store.open(events.sparkSession, output)
    if regrouping := plan_partitioning(*tables(store)):
        store = store.commit(regrouping)
    return process_available_batches(
        events, store, checkpoint, changes_of
    ).read_or_empty(name, schemas[name])
