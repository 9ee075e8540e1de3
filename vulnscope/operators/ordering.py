"""Ranking and running aggregates that avoid processing a whole table or group in a single task.

Spark sorts each window partition in a single task. These operators instead use evenly sized range
partitions, compute results within each one, and carry one row of totals forward to the next.
A skewed group simply spans more partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from vulnscope.session import materialize, get_task_count

SortOrder = Sequence[Column | str]

# Largest k for which the top rows are ranked in a single task.
_SINGLE_TASK_ROWS = 10_000


def top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top `k` rows by `order`, with a 1-based `position` as the first column."""
    if k <= _SINGLE_TASK_ROWS:
        position = row_number().over(Window.orderBy(*order))
        ranked = df.orderBy(*order).limit(k).withColumn("position", position)
    else:
        ranked = with_position(df, order).where(col("position") <= k)
    return ranked.select(col("position").cast("int"), *df.columns)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `position`.

    Spark limits each group to `k` rows per task before the shuffle, but only for `k` up to
    `windowGroupLimitThreshold`. For larger `k`, groups are salted and pre-filtered per salt value.
    """
    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(xxhash64(*df.columns), lit(get_task_count(spark)))
        df = _filter_top_k_by_window(df, [*by, salt], order, k).drop("position")
    return _filter_top_k_by_window(df, by, order, k)


def with_position(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add a consecutive, 1-based global row number as the bigint column `position`."""
    numbered = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    cumulative_rows = F.sum("rows").over(Window.orderBy("_range"))
    partition_offsets = (
        numbered.groupBy("_range")
        .agg(count("*").alias("rows"), F.max("_row").alias("last_row"))
        .select("_range", (cumulative_rows - col("last_row")).alias("_shift"))
    )
    # Safe to broadcast: there is only one offset per shuffle partition.
    return numbered.join(broadcast(partition_offsets), "_range").select(
        (col("_row") + col("_shift")).alias("position"), *df.columns
    )


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    combine: Callable[[Column], Column],
    **values: Column,
) -> DataFrame:
    """Add a running aggregate of each of `values` per `by` group, including the current row.

    `combine` must be `F.sum`, `F.min` or `F.max`. The window frame is row-based, so rows that tie
    in `order` are accumulated one at a time.
    """
    merge = {F.sum: _add_ignoring_nulls, F.min: least, F.max: greatest}[combine]
    partitioned = materialize(
        df.withColumns(values)
        .repartitionByRange(*by, *order)
        .withColumn("_range", spark_partition_id())
    )

    group_window = Window.partitionBy(*by).orderBy("_range")
    prefix_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggs = struct(
        *[combine(col(name)).over(prefix_window).alias(name) for name in values]
    )
    # Only a partition's first group can continue from an earlier partition, so this has at most
    # one row per shuffle partition.
    prefix_totals = (
        partitioned.groupBy("_range", *by)
        .agg(*[combine(col(name)).alias(name) for name in values])
        .withColumns(
            {"_carry": prefix_aggs, "_continues": row_number().over(group_window) > 1}
        )
        .where("_continues")
        .select(struct("_range", *by).alias("_part"), "_carry")
    )

    local_window = (
        Window.partitionBy("_range", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = [merge(col(name), col("_carry")[name]).alias(name) for name in values]
    return (
        partitioned.withColumns(
            {name: combine(col(name)).over(local_window) for name in values}
        )
        .withColumn("_part", struct("_range", *by))
        .join(broadcast(prefix_totals), "_part", "left")
        .select(*df.columns, *totals)
    )


def _filter_top_k_by_window(
    df: DataFrame, by: SortOrder, order: SortOrder, k: int
) -> DataFrame:
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).where(col("position") <= k)


def _add_ignoring_nulls(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
