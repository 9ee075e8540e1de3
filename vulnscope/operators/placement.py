"""Broadcast and partitioning helpers for cases where Spark's own estimates are unreliable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StringType, StructField

from vulnscope.session import materialize, get_task_count

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_FIELD_OVERHEAD_BYTES = 8
_ROW_OVERHEAD_BYTES = 16

_ROWS_PER_ORDERED_TASK = 20_000
_MAX_ORDERED_TASKS = 4_096


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialise the smaller side of a join and broadcast it if it is within the size limit."""
    return broadcast_if_small(materialize(df))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of `table` is within `MAX_BROADCAST_BYTES`.

    Estimating the size scans the table, so it should be cheap to read. Spark overestimates the
    output of aggregations and joins, and only learns the true size after shuffling the large side.
    Tables over the limit fall back to a shuffle join.
    """
    if table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return prepare_for_skew_join(table)
    row_bytes = sum(map(_estimate_field_bytes, table.schema), lit(_ROW_OVERHEAD_BYTES))
    (total_bytes,) = table.agg(F.sum(row_bytes)).first()
    return (
        broadcast(table)
        if (total_bytes or 0) <= MAX_BROADCAST_BYTES
        else prepare_for_skew_join(table)
    )


def prepare_for_skew_join(summary: DataFrame, *keys: str) -> DataFrame:
    """Repartition an aggregate so that AQE can handle skew in a join on its grouping keys.

    Spark splits a skewed partition only when both join sides come directly from a shuffle. An
    aggregate is already partitioned by its keys, so a hot key would otherwise end up in one task.
    Pass `keys` if the other columns are nondeterministic across task retries.
    """
    return summary.repartition(xxhash64(*(keys or summary.columns)))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small, compute-heavy rows with an explicit count to prevent AQE coalescing."""
    return df.repartition(get_task_count(df.sparkSession), *keys)


def repartition_at_least(df: DataFrame, min_partitions: int, *keys: str) -> DataFrame:
    """Repartition like `spread`, but into at least `min_partitions` to keep task size bounded."""
    return df.repartition(max(min_partitions, get_task_count(df.sparkSession)), *keys)


def repartition_deterministically(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort rows with distinct keys so that the layout depends only on the keys.

    Spark ML samples and aggregates per partition, so its results depend on the input layout.
    """
    num_partitions = min(df.count() // _ROWS_PER_ORDERED_TASK + 1, _MAX_ORDERED_TASKS)
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        content = col(field.name)
    elif isinstance(field.dataType, AtomicType):
        return lit(_FIELD_OVERHEAD_BYTES)
    else:
        content = to_json(field.name)
    return (
        coalesce(octet_length(content), lit(0)).cast("bigint") + _FIELD_OVERHEAD_BYTES
    )
