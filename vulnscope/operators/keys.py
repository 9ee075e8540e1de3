"""Key-based filtering, surrogate id assignment and summary joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from vulnscope.operators.placement import broadcast_if_small, prepare_lookup_table

# Number of independent hash buckets used to assign new ids. Fixed so that ids do not depend on
# cluster size.
_ID_BUCKETS = 4096

# Incrementing past this id risks 64-bit overflow, so new ids count down from the minimum instead.
_MAX_CONTINUABLE_ID = 2**62


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in `existing`."""
    return incoming.join(existing.select(*keys), list(keys), "left_anti")


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `table` that match `keys` (left semi join).

    `keys` should be materialised because it is scanned first to estimate its size. A small key set
    is broadcast, so a large table is filtered as it is read and unmatched rows are never shuffled.
    """
    return table.join(broadcast_if_small(keys), keys.columns, "left_semi").select(
        table.columns
    )


def other_rows(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `table` that do not match `keys`, the complement of `filter_by_keys`."""
    return table.join(broadcast_if_small(keys), keys.columns, "left_anti").select(
        table.columns
    )


def assign_surrogate_ids(
    df: DataFrame, keys: Sequence[str], existing_ids: DataFrame
) -> DataFrame:
    """Assign each row a surrogate id outside the range of the single-column `existing_ids`.

    Rows must have distinct keys. Each id is derived from the key's hash bucket and its rank within
    that bucket. Each task processes only a few buckets, and the same set of keys gets the same ids
    across runs and retries.
    """
    (id_col,) = existing_ids.columns
    max_id = coalesce(F.max(id_col), lit(0))
    ascending = struct(max_id.alias("start"), lit(1).alias("direction"))
    descending = struct(F.min(id_col).alias("start"), lit(-1).alias("direction"))
    id_range = scalar(
        existing_ids,
        when(max_id <= _MAX_CONTINUABLE_ID, ascending).otherwise(descending),
    )

    rank = row_number().over(Window.partitionBy("_lane").orderBy(*keys)).cast("bigint")
    return (
        df.withColumn("_lane", pmod(xxhash64(*keys), lit(_ID_BUCKETS)))
        .withColumn("_offset", (rank - 1) * _ID_BUCKETS + col("_lane") + 1)
        .select(
            (id_range["start"] + id_range["direction"] * col("_offset")).alias(id_col),
            *df.columns
        )
    )


def scalar(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of `df` as a scalar subquery usable in any other DataFrame."""
    return df.agg(aggregate).scalar()


def join_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join `summary`, which has one row per non-null `by` key, or a single row if `by` is empty."""
    if by:
        return df.join(prepare_lookup_table(summary), list(by))
    summary_struct = summary.select(struct(*summary.columns)).scalar()
    return df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
