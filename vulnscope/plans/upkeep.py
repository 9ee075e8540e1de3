"""Table maintenance jobs: partition the warehouse and archive images that no longer exist."""

import operator
import uuid
from functools import partial, reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit
from pyspark.sql.types import StringType, StructField, StructType

from vulnscope.analytics.findings import enrich_findings
from vulnscope.catalog.listings import named_catalog_rows
from vulnscope.operators.keys import filter_new_rows, other_rows, union_all
from vulnscope.operators.placement import broadcast_if_small
from vulnscope.schemas import IN_PROGRESS, WAREHOUSE_SCHEMAS
from vulnscope.session import materialize, run_concurrently
from vulnscope.sources.database import DatabaseTable
from vulnscope.sources.inputs import read_catalog
from vulnscope.sources.store import (
    PARTITION_COLUMN,
    Changes,
    PartitionOverwrite,
    Store,
    StoreError,
)
from vulnscope.sources.warehouse import (
    PARTITION_KEYS,
    StoredWarehouse,
    Warehouse,
    ensure_partitioned,
    read_warehouse,
    read_warehouse_or_empty,
)

# Tables with per-image rows, mapped to the suffix of their row count columns in the summary.
_IMAGE_TABLE_COUNT_COLUMNS = {
    "images": "images",
    "image_vulnerabilities": "findings",
    "scan_metadata": "scans",
}

_SETTLED_SUFFIX = "-settled"


def partition_tables(
    spark: SparkSession, location: str, target: str | None = None, max_runs: int = 100
) -> DataFrame:
    """Partition the per-image tables so that small batches and lookups can prune partitions.

    An already partitioned table is rewritten only if it has outgrown its buckets, or if more than
    `max_runs` batches have each added small files to it. Returns one row per table with its
    resulting `buckets`, `row_count` and number of distinct `image_keys`.
    """
    store = Store.for_update(spark, location, target).require("images")
    warehouse = read_warehouse_or_empty(ensure_partitioned(store, max_runs=max_runs))
    return union_all(
        warehouse.table(name).agg(
            lit(name).alias("table_name"),
            lit(warehouse.hashed(name).buckets).alias("buckets"),
            count("*").alias("row_count"),
            count_distinct(key).alias("image_keys"),
        )
        for name, key in PARTITION_KEYS.items()
    )


def image_findings(spark: SparkSession, location: str, image_name: str) -> DataFrame:
    """Return the findings for one image, pruning partitions where the tables are partitioned."""
    warehouse = read_warehouse(spark, location)
    lookup_key = spark.range(1, numPartitions=1).select(
        lit(image_name).alias("image_name")
    )
    image = materialize(warehouse.rows_of("images", lookup_key))
    return enrich_findings(
        Warehouse.of(
            images=image,
            image_vulnerabilities=warehouse.rows_of(
                "image_vulnerabilities", image.select("image_id")
            ),
            vulnerabilities=warehouse.vulnerabilities,
            packages=warehouse.packages,
        )
    )


def archive_unlisted_images(
    spark: SparkSession,
    catalog: str | DatabaseTable,
    location: str,
    archive: str,
    target: str | None = None,
) -> DataFrame:
    """Archive images that are missing from a full catalog crawl, along with all their rows.

    `find_images_to_archive` selects the images. The archive contains the tables `images`,
    `image_vulnerabilities` and `scan_metadata`, each with an extra `reason` column. Archived IDs
    are never reused.

    Rows are copied to the archive and then deleted from the warehouse, each in an atomic commit.
    Between the two commits, or after a failure there, an image is complete in both places. Each
    move has its own archive partition, which a rerun overwrites if the move is incomplete. This
    prevents duplicates even if the catalog or the tables have since changed.

    Returns every image ID in either location with its name, reason and resulting row counts:
    `kept_images`, `kept_findings`, `kept_scans` and the matching `archived_*` columns.
    """
    store = Store.for_update(spark, location, target).require("images")
    archive_store = Store.open(spark, archive)
    if (
        archive_store.location == store.location
        or archive_store.born
        or None in archive_store.partitions("images")
    ):
        raise StoreError(f"{archive} holds tables that are not an archive")

    warehouse = read_warehouse_or_empty(store)
    to_archive = materialize(
        find_images_to_archive(warehouse, read_catalog(spark, catalog))
    )
    source_id = sha256(store.location.encode()).hexdigest()[:16]
    incomplete_move_id = _find_incomplete_move(archive_store, store, source_id)
    if incomplete_move_id or not to_archive.isEmpty():
        move_id = incomplete_move_id or f"{source_id}-{uuid.uuid4().hex}"
        archive_store = archive_store.commit(
            _build_copy_changes(warehouse, to_archive, move_id), move_id
        )
        store = store.commit(_build_delete_changes(warehouse, to_archive), move_id)
        archive_store = archive_store.commit_once(
            f"{move_id}{_SETTLED_SUFFIX}", lambda _: Changes()
        )
    return _summarize_row_locations(
        read_warehouse_or_empty(store), _as_archive_warehouse(archive_store)
    )


def read_archive(spark: SparkSession, archive: str) -> Warehouse:
    """Read the archived images, findings and scans, each row with its archive `reason`."""
    return _as_archive_warehouse(Store.open(spark, archive))


def find_images_to_archive(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Return the `image_id`, `reason` and stored columns of each image to archive.

    An image is `unlisted` if no listing matches its name exactly and it is not being scanned. A
    catalog with no names is treated as a failed crawl and marks nothing as unlisted. An orphaned
    ID, referenced by findings or scans but missing from `images`, is marked `deleted`.
    """
    listed_names = named_catalog_rows(listings).select("image_name")
    idle_images = warehouse.images.where(col("download_status") != IN_PROGRESS)
    candidates = idle_images.limit(0) if listed_names.isEmpty() else idle_images
    unlisted = filter_new_rows(candidates, listed_names.distinct(), ["image_name"])
    referenced_ids = warehouse.findings.select("image_id").union(
        warehouse.scans.select("image_id")
    )
    deleted = filter_new_rows(referenced_ids.distinct(), warehouse.images, ["image_id"])
    return union_all(
        df.withColumn("reason", lit(reason))
        for reason, df in {"unlisted": unlisted, "deleted": deleted}.items()
    )


def _find_incomplete_move(
    archive_store: Store, store: Store, source_id: str
) -> str | None:
    """Return the ID of this source's latest move if its rows were copied but never deleted."""
    last_note = next(
        (note for note in reversed(archive_store.notes) if note.startswith(source_id)),
        _SETTLED_SUFFIX,
    )
    return (
        None
        if last_note.endswith(_SETTLED_SUFFIX) or last_note in store.notes
        else last_note
    )


def _build_copy_changes(
    warehouse: StoredWarehouse, to_archive: DataFrame, move_id: str
) -> Changes:
    reasons = broadcast_if_small(to_archive.select("image_id", "reason"))

    def build_overwrite(name: str) -> PartitionOverwrite:
        bucket_rows = warehouse.hashed(name).read_buckets(
            _archive_keys_for_table(name, to_archive)
        )
        return PartitionOverwrite(
            [move_id],
            bucket_rows.join(reasons, "image_id").withColumn(
                PARTITION_COLUMN, lit(move_id)
            ),
        )

    return Changes(
        overwrite={name: build_overwrite(name) for name in _IMAGE_TABLE_COUNT_COLUMNS}
    )


def _build_delete_changes(warehouse: StoredWarehouse, to_archive: DataFrame) -> Changes:
    drop_archived = partial(other_rows, keys=to_archive.select("image_id"))
    rewrites = [
        partial(
            warehouse.hashed(name).rewriting,
            _archive_keys_for_table(name, to_archive),
            drop_archived,
        )
        for name in _IMAGE_TABLE_COUNT_COLUMNS
    ]
    return reduce(
        operator.or_,
        run_concurrently(to_archive.sparkSession, *rewrites),
        warehouse.reserving(),
    )


def _archive_keys_for_table(name: str, to_archive: DataFrame) -> DataFrame:
    return to_archive.dropna(subset=PARTITION_KEYS[name])


def _as_archive_warehouse(archive_store: Store) -> Warehouse:
    def read_table(name: str) -> DataFrame:
        schema = StructType(
            [*WAREHOUSE_SCHEMAS[name], StructField("reason", StringType())]
        )
        return archive_store.read_or_empty(name, schema)

    return Warehouse(read_table)


def _summarize_row_locations(retained: Warehouse, archived: Warehouse) -> DataFrame:
    tables = {
        f"{prefix}_{suffix}": warehouse.table(name)
        for prefix, warehouse in {"kept": retained, "archived": archived}.items()
        for name, suffix in _IMAGE_TABLE_COUNT_COLUMNS.items()
    }

    def count_rows_per_image(count_column: str, table: DataFrame) -> DataFrame:
        keys = [
            key for key in ("image_id", "image_name", "reason") if key in table.columns
        ]
        return table.groupBy(keys).agg(count("*").alias(count_column))

    return (
        union_all(
            count_rows_per_image(column, table) for column, table in tables.items()
        )
        .groupBy("image_id")
        .agg(
            *[F.max(column).alias(column) for column in ("image_name", "reason")],
            *[coalesce(F.sum(column), lit(0)).alias(column) for column in tables],
        )
    )
