"""Read and write the five warehouse tables as a set of DataFrames."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, inline, lit, struct

from vulnscope.operators.keys import filter_by_keys, union_all
from vulnscope.operators.placement import broadcast_if_small
from vulnscope.schemas import (
    ID_SCHEMA,
    QUARANTINE_TABLE,
    STORED_TABLE_SCHEMAS,
    WAREHOUSE_SCHEMAS,
)
from vulnscope.session import create_empty_df, run_concurrently, new_scratch_path
from vulnscope.sources import files
from vulnscope.sources.partitions import HashedTable, plan_partitioning
from vulnscope.sources.store import Changes, Store, StoreError

# Tables that keep growing, mapped to the lookup key they are hash-partitioned by.
PARTITION_KEYS = {
    "images": "image_name",
    "image_vulnerabilities": "image_id",
    "scan_metadata": "image_id",
    QUARANTINE_TABLE: "image_name",
}

# Pending images are partitioned separately from finished ones, which claims never modify.
WAITING, FINISHED = "waiting", "finished"
_PARTITION_GROUP_EXPRS = {"images": f"if(is_scanned, '{FINISHED}', '{WAITING}')"}

# Two rows holding the minimum and maximum ids ever used in the partitioned tables.
RESERVED_IDS_TABLE = "reserved_ids"


class IncompleteWarehouseError(StoreError):
    """A location is missing a table or column, or a column has the wrong type."""


class Warehouse:
    """A consistent snapshot of the star schema. Tables are loaded lazily."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self.table = cache(read_table)

    @staticmethod
    def of(**tables: DataFrame) -> Warehouse:
        """Build a warehouse from arbitrary DataFrames keyed by table name."""
        return Warehouse(tables.__getitem__)

    @property
    def images(self) -> DataFrame:
        """One row per image: its listing and its scan state."""
        return self.table("images")

    @property
    def vulnerabilities(self) -> DataFrame:
        """One row per advisory, with the severity first seen."""
        return self.table("vulnerabilities")

    @property
    def packages(self) -> DataFrame:
        """One row per package version that has an advisory."""
        return self.table("packages")

    @property
    def findings(self) -> DataFrame:
        """The table `image_vulnerabilities`: one row per vulnerability in a package of an image."""
        return self.table("image_vulnerabilities")

    @property
    def scans(self) -> DataFrame:
        """The table `scan_metadata`: one row of match counts per successful scan."""
        return self.table("scan_metadata")

    def tables(self) -> dict[str, DataFrame]:
        """Return all five tables keyed by name."""
        return {name: self.table(name) for name in WAREHOUSE_SCHEMAS}

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for `spark.sql`."""
        for name, table in self.tables().items():
            table.createOrReplaceTempView(name)

    def rows_of(
        self, name: str, keys: DataFrame, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows matching the materialized `keys`, optionally projected to `columns`.

        The scan is pruned as far as the storage layout allows.
        """
        matched_df = filter_by_keys(self._rows_near(name, keys, columns), keys)
        return matched_df.select(*columns) if columns else matched_df

    def rows_of_each(
        self, keys: DataFrame, **table_columns: Sequence[str]
    ) -> list[DataFrame]:
        """Like `rows_of` for several tables and their columns, sizing `keys` for broadcast once."""
        lookups = [
            partial(self._rows_near, name, keys, table_columns[name])
            for name in table_columns
        ]
        keys_df, *candidate_dfs = run_concurrently(
            keys.sparkSession, partial(broadcast_if_small, keys), *lookups
        )
        return [
            df.join(keys_df, keys.columns, "left_semi").select(*columns)
            for df, columns in zip(candidate_dfs, table_columns.values())
        ]

    def rows_per_image(self, name: str) -> DataFrame:
        """Return a table's row `count` per `image_id`."""
        return self.table(name).groupBy("image_id").count()

    def used_ids(self, *columns: str) -> DataFrame:
        """Return id column values spanning all ids in use, including orphaned foreign keys."""
        return union_all(
            self._ids_in(name, id_columns)
            for name, schema in WAREHOUSE_SCHEMAS.items()
            if (id_columns := [column for column in columns if column in schema.names])
        )

    def _rows_near(
        self, name: str, keys: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Return a superset of the table's rows that match `keys`."""
        return self.table(name)

    def _ids_in(self, name: str, columns: Sequence[str]) -> DataFrame:
        return self.table(name).select(*columns)


class StoredWarehouse(Warehouse):
    """A warehouse backed by a `Store`, with partition pruning and partition-level updates."""

    def __init__(
        self, store: Store, read_table: Callable[[str], DataFrame] | None = None
    ):
        super().__init__(read_table or store.read)
        self.store = store

    def hashed(self, name: str) -> HashedTable:
        """Return the `HashedTable` for a table in `PARTITION_KEYS`."""
        layout = PARTITION_KEYS[name], _PARTITION_GROUP_EXPRS.get(name)
        return HashedTable(self.store, name, STORED_TABLE_SCHEMAS[name], *layout)

    def waiting_images(self) -> DataFrame:
        """Return the images without a finished attempt, whether claimed or not."""
        self.store.require("images")
        return self.hashed("images").read_group(WAITING)

    def adding(self, new_rows: Mapping[str, DataFrame]) -> Changes:
        """Build a change set that appends rows to the given tables."""
        appends = [
            (
                self.hashed(name).adding(df)
                if name in PARTITION_KEYS
                else Changes({}, {name: df})
            )
            for name, df in new_rows.items()
        ]
        return reduce(operator.or_, appends, Changes())

    def creating(self, *names: str) -> Changes:
        """Build a change set that creates an empty table for each name missing from the store."""
        missing = [name for name in names if name not in self.store.tables]
        return self.adding(
            {
                n: create_empty_df(self.store.spark, STORED_TABLE_SCHEMAS[n])
                for n in missing
            }
        )

    def reserving(self, *extra_ids: DataFrame) -> Changes:
        """Build a change set that reserves the range covering all used ids and `extra_ids`.

        Later jobs can then allocate ids without scanning the partitioned tables. The range is
        trusted until a table is fully rewritten, so any job that adds images must refresh it.
        """
        ids_df = union_all([self.used_ids(*ID_SCHEMA.names), *extra_ids]).select(
            ID_SCHEMA.names
        )
        return Changes(replace={RESERVED_IDS_TABLE: compute_min_max(ids_df)})

    def used_ids(self, *columns: str) -> DataFrame:
        reserved_df = self.store.read_or_empty(RESERVED_IDS_TABLE, ID_SCHEMA).select(
            *columns
        )
        return super().used_ids(*columns).unionByName(reserved_df)

    def has_reserved(self, name: str) -> bool:
        """Return whether the reserved id range covers the table's ids."""
        base_runs = self.store.born
        return name in PARTITION_KEYS and base_runs.get(
            RESERVED_IDS_TABLE, -1
        ) >= base_runs.get(name, 0)

    def _rows_near(
        self, name: str, keys: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        can_prune = (
            name in self.store.tables and PARTITION_KEYS.get(name) in keys.columns
        )
        return self.hashed(name).read_buckets(keys) if can_prune else self.table(name)

    def _ids_in(self, name: str, columns: Sequence[str]) -> DataFrame:
        if self.has_reserved(name):
            return create_empty_df(self.store.spark, ID_SCHEMA).select(*columns)
        return super()._ids_in(name, columns)


class _IdRangeObserver:
    """Collects a table's minimum and maximum ids as observed metrics while `rows` is written."""

    def __init__(self, rows: DataFrame):
        self._seen = Observation()
        bounds = [
            array(F.min(n), F.max(n)).alias(n)
            for n in ID_SCHEMA.names
            if n in rows.columns
        ]
        self.rows = rows.observe(self._seen, *bounds)

    def ends(self) -> DataFrame:
        """Return each id column's min and max as two rows. Blocks until `rows` has been written."""
        bounds = [
            lit(min_max).cast("array<bigint>").alias(n)
            for n, min_max in self._seen.get.items()
        ]
        bounds_df = self.rows.sparkSession.range(1, numPartitions=1).select(bounds)
        return bounds_df.select(inline(arrays_zip(*bounds_df.columns)))


def read_warehouse(
    spark: SparkSession, location: str, verify: bool = False
) -> StoredWarehouse:
    """Read the latest snapshot of the tables at a location.

    Reading with a declared schema fills missing columns with nulls. `verify` validates the file
    schemas first and raises if a table or column is missing or a column has the wrong type.
    """
    store = Store.open(spark, location)
    if verify and (errors := _find_schema_errors(store)):
        raise IncompleteWarehouseError(f"{location} lacks {', '.join(errors)}")
    return StoredWarehouse(store)


def write_warehouse(warehouse: Warehouse, location: str) -> None:
    """Write the five tables as plain `<table>.parquet` directories, which must not exist yet."""
    writes = [
        partial(table.write.parquet, f"{location}/{name}.parquet")
        for name, table in warehouse.tables().items()
    ]
    run_concurrently(warehouse.images.sparkSession, *writes)


def write_bucketed(
    warehouse: Warehouse, location: str, prefix: str, buckets: int
) -> Warehouse:
    """Save a copy for heavy analysis as new catalog tables named `<prefix><table>`, and return it.

    Images, findings and scans are bucketed identically by image id. This avoids a shuffle when
    grouping findings by image and joining them to the other two, the first step of most analyses.
    """
    for name, table in warehouse.tables().items():
        writer = table.write
        if "image_id" in table.columns:
            writer = table.repartition(buckets, "image_id").write
            writer = writer.bucketBy(buckets, "image_id").sortBy("image_id")
        writer.saveAsTable(
            f"{prefix}{name}", "parquet", path=f"{location}/{name}.parquet"
        )
    return read_catalog_tables(warehouse.images.sparkSession, prefix)


def read_catalog_tables(spark: SparkSession, prefix: str) -> Warehouse:
    """Read the `<prefix><table>` tables from Spark's catalog. The prefix may include a database."""
    return Warehouse(lambda name: spark.table(f"{prefix}{name}"))


def read_warehouse_or_empty(store: Store) -> StoredWarehouse:
    """Read a store's tables, treating missing tables as empty."""
    return StoredWarehouse(
        store, lambda name: store.read_or_empty(name, STORED_TABLE_SCHEMAS[name])
    )


def ensure_partitioned(
    store: Store,
    names: Sequence[str] = tuple(PARTITION_KEYS),
    max_runs: float = math.inf,
) -> Store:
    """Prepare the store for small batches by partitioning the given tables and reserving ids.

    The first call takes one pass over the tables; later calls are no-ops while they stay prepared.
    Id ranges are observed during the rewrite to avoid a second scan.
    """
    warehouse = read_warehouse_or_empty(store)
    rewrites = plan_partitioning(*map(warehouse.hashed, names), max_runs=max_runs)
    if not rewrites and all(map(warehouse.has_reserved, PARTITION_KEYS)):
        return store
    observers = {
        name: _IdRangeObserver(df)
        for name, df in rewrites.replace.items()
        if name in WAREHOUSE_SCHEMAS and not warehouse.has_reserved(name)
    }

    def get_id_source(name: str) -> DataFrame:
        return observers[name].ends() if name in observers else warehouse.table(name)

    observed_rewrites = Changes(
        replace={name: observer.rows for name, observer in observers.items()}
    )
    changes = rewrites | observed_rewrites | warehouse.creating(*names)
    return store.commit(
        changes, "partitioned", then=StoredWarehouse(store, get_id_source).reserving
    )


def prepare_for_lookups(store: Store, *names: str) -> StoredWarehouse:
    """Return a warehouse optimized for repeated lookups of a few images in the given tables.

    Unpartitioned tables are first copied into hash buckets in the shared scratch directory and
    kept until the application exits. Nothing is written to the store's own location.
    """
    warehouse = StoredWarehouse(store)
    unpartitioned = [
        table for table in map(warehouse.hashed, names) if not table.buckets
    ]
    if not unpartitioned:
        return warehouse
    scratch_path = files.qualify_path(
        store.spark, new_scratch_path(store.spark, "lookups")
    )
    scratch_store = Store(store.spark, scratch_path, store.tables).commit(
        plan_partitioning(*unpartitioned)
    )
    files.remove_on_exit(store.spark, scratch_path)
    return StoredWarehouse(scratch_store)


def compute_min_max(ids_df: DataFrame) -> DataFrame:
    """Return each column's minimum and maximum as two rows, computed in a single pass."""
    bounds = [
        struct(*[agg_fn(name).alias(name) for name in ids_df.columns])
        for agg_fn in (F.min, F.max)
    ]
    return ids_df.agg(array(*bounds).alias("ends")).select(inline("ends"))


def _find_schema_errors(store: Store) -> list[str]:
    errors = []
    for name, expected_schema in WAREHOUSE_SCHEMAS.items():
        if name not in store.tables:
            errors.append(f"table {name}")
            continue
        for folder in store.folders(name):
            actual_dtypes = store.spark.read.parquet(folder).dtypes
            errors += [
                f"column {name}.{field.name} of type {field.dataType.simpleString()}"
                for field in expected_schema
                if (field.name, field.dataType.simpleString()) not in actual_dtypes
            ]
    return errors
