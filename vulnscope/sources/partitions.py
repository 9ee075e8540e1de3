"""Tables hash-partitioned by key, so that small batches read and write only a few partitions.

Partitions are ordinary Parquet directories such as `partition=5-of-16`. A job prunes partitions by
hashing the keys it needs, and changes rows by overwriting only the affected partitions.
The partition count is derived from the table's size on every full rewrite.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, concat_ws, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from vulnscope.operators.keys import filter_by_keys
from vulnscope.sources import files
from vulnscope.sources.store import PARTITION_COLUMN, Changes, PartitionOverwrite, Store

MIN_BUCKETS = 16
TARGET_BUCKET_BYTES = 128 * 1024 * 1024

# Repartition a table when its target bucket count reaches this multiple of its current count.
_BUCKET_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class HashedTable:
    """A table in a store whose rows are bucketed by a hash of `key`.

    `group` is an SQL expression that gives each row a short label. Each group has its own buckets.
    A table with a different layout is read in full, and is partitioned when a row changes.
    """

    store: Store
    name: str
    schema: StructType
    key: str
    group: str | None = None

    @cached_property
    def buckets(self) -> int | None:
        """The current bucket count, or None if the stored rows are not bucketed."""
        partitions = self.store.partitions(self.name)
        if None in partitions:
            return None
        return int(partitions.pop().rpartition("-")[2]) if partitions else MIN_BUCKETS

    def needs_partitioning(self, max_runs: float = math.inf) -> bool:
        """Return whether the table is unbucketed, has far too few buckets or has too many runs."""
        if not self.buckets or len(self.store.tables.get(self.name, ())) > max_runs:
            return True
        return self._buckets_for_size >= self.buckets * _BUCKET_GROWTH_FACTOR

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table has not been written yet."""
        return self.store.read_or_empty(self.name, self.schema)

    def read_group(self, group: str) -> DataFrame:
        """Read the rows of one group, pruning the partitions of all other groups."""
        df = self._read_where(lambda partition: partition.startswith(f"{group}-"))
        return df if self.buckets else df.where(expr(self.group) == group)

    def read_buckets(self, keys: DataFrame) -> DataFrame:
        """Read all rows in the buckets that `keys` hash to."""
        if not self.buckets or not self.store.partitions(self.name):
            return self.read()
        bucket_ids = _collect_distinct_values(keys, self._bucket(self.buckets))
        return self._read_where(
            lambda partition: int(partition.split("-")[-3]) in bucket_ids
        )

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Read the rows that match `keys`, which is evaluated twice and should be materialised."""
        return filter_by_keys(self.read_buckets(keys), keys)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Partition `df` for a full table rewrite, preserving any extra columns."""
        return self._arranged(df, self._buckets_for_size)

    def replacing(self, df: DataFrame) -> Changes:
        """Return a change set that replaces the whole table with `df`."""
        return Changes(replace={self.name: self.arranged(df)})

    def adding(self, df: DataFrame) -> Changes:
        """Return a change set that appends `df`, using the table's buckets if it has any."""
        append_df = self._arranged(df, self.buckets) if self.buckets else df
        return Changes(append={self.name: append_df})

    def rewriting(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> Changes:
        """Return a change set that applies `transform` to the affected partitions only.

        `affected_df` holds the rows that `transform` deletes, inserts or updates, including the old
        and new versions of updated rows. Only the key and group columns are required.
        """
        if not self.buckets:
            return self.replacing(transform(self.read()))
        partitions = _collect_distinct_values(
            affected_df, self._partition(self.buckets)
        )
        if not partitions:
            return Changes()
        rewritten_df = self._arranged(
            transform(self._read_where(partitions.__contains__)), self.buckets
        )
        return Changes(
            overwrite={self.name: PartitionOverwrite(partitions, rewritten_df)}
        )

    @cached_property
    def _buckets_for_size(self) -> int:
        total_bytes = sum(
            files.get_total_bytes(self.store.spark, f)
            for f in self.store.folders(self.name)
        )
        return max(MIN_BUCKETS, math.ceil(total_bytes / TARGET_BUCKET_BYTES))

    def _read_where(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        partitions = filter(partition_filter, self.store.partitions(self.name) - {None})
        return self.store.read_or_empty(self.name, self.schema, only=list(partitions))

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(
            xxhash64(col(self.key).cast(self.schema[self.key].dataType)), num_buckets
        )

    def _partition(self, num_buckets: int) -> Column:
        group_exprs = [expr(self.group)] if self.group else []
        return concat_ws(
            "-", *group_exprs, self._bucket(num_buckets), lit(f"of-{num_buckets}")
        )

    def _arranged(self, df: DataFrame, num_buckets: int) -> DataFrame:
        """Rebalance rows by partition. Spark splits large partitions across several tasks."""
        return df.withColumn(PARTITION_COLUMN, self._partition(num_buckets)).hint(
            "rebalance", PARTITION_COLUMN
        )


def plan_partitioning(*tables: HashedTable, max_runs: float = math.inf) -> Changes:
    """Return a change set that rewrites the tables that need partitioning."""
    tables_to_rewrite = [
        table for table in tables if table.needs_partitioning(max_runs)
    ]
    return reduce(
        operator.or_,
        [table.replacing(table.read()) for table in tables_to_rewrite],
        Changes(),
    )


def _collect_distinct_values(df: DataFrame, partition_expr: Column) -> set:
    """Collect distinct values to the driver: at most one per table partition, for any row count."""
    return set(df.agg(collect_set(partition_expr)).first()[0])
