"""Streaming jobs that update the warehouse tables.

Each job first ensures that the tables are partitioned by image. A micro-batch then reads only the
partitions containing its images, and rewrites only the `images` partitions with changed rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from vulnscope.catalog.listings import UNCHANGED, upsert_catalog, winning_listings
from vulnscope.ingest.batch import ingest
from vulnscope.operators.keys import other_rows
from vulnscope.plans.ingestion import get_image_states, ingest_changes
from vulnscope.plans.scanning import differs_only_by_claims
from vulnscope.schemas import LISTING_COLUMNS
from vulnscope.session import materialize
from vulnscope.sources.inputs import stream_attempts, stream_catalog, with_delivery_key
from vulnscope.sources.store import Changes, Store
from vulnscope.sources.warehouse import ensure_partitioned, read_warehouse_or_empty
from vulnscope.streaming.sink import StoreSink, process_available_batches


def ingest_scan_stream(
    spark: SparkSession,
    arrivals: str,
    location: str,
    checkpoint: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest incoming scan attempts into all five tables and return each image's final state.

    The job ends once all available input is processed. With `poll_seconds`, it runs until stopped.
    """
    stream_args = arrivals, location, checkpoint, target, files_per_batch, poll_seconds
    start_scan_stream(spark, *stream_args).awaitTermination()
    return get_image_states(
        read_warehouse_or_empty(Store.open(spark, target or location))
    )


def start_scan_stream(
    spark: SparkSession,
    arrivals: str,
    location: str,
    checkpoint: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> StreamingQuery:
    """Start the streaming query for `ingest_scan_stream` and return it without blocking.

    The tables are the only state: attempts are deduplicated against them, and a late-arriving
    attempt adds its findings and history without overwriting newer data.

    Images may be claimed concurrently. A micro-batch that conflicts with a claim reuses its parsed
    reports and new rows, so the retry is fast enough to commit before the next claim.
    """
    last_batch_df = last_store = ingestion = None

    def plan_batch_changes(store: Store, batch_df: DataFrame) -> Changes:
        nonlocal last_batch_df, last_store, ingestion
        warehouse = read_warehouse_or_empty(store)
        if batch_df is last_batch_df and differs_only_by_claims(store, last_store):
            ingestion = ingestion.after_claims(warehouse)
        else:
            ingestion = ingest(warehouse, batch_df)
        last_batch_df, last_store = batch_df, store
        return ingest_changes(warehouse, ingestion)

    store = ensure_partitioned(
        Store.for_update(spark, location, target).require("images")
    )
    attempts_df = with_delivery_key(stream_attempts(spark, arrivals, files_per_batch))
    return StoreSink(store, checkpoint, plan_batch_changes).start(
        attempts_df, poll_seconds=poll_seconds
    )


def stream_catalog_upsert(
    spark: SparkSession,
    arrivals: str,
    location: str,
    checkpoint: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming listings into the images table and return its final listing values.

    A listing overwrites stored values even if it is older, but must not replace a higher-ranked
    listing from the same crawl. The streaming state therefore holds the top listing per image name.
    """

    def plan_batch_changes(store: Store, batch_df: DataFrame) -> Changes:
        warehouse = read_warehouse_or_empty(store)
        listings_df = materialize(batch_df)
        existing_df = materialize(
            warehouse.rows_of("images", listings_df.select("image_name"))
        )
        merged_df = upsert_catalog(
            existing_df, listings_df, warehouse.used_ids("image_id")
        )
        changed_df = merged_df.where(col("change_type") != UNCHANGED).select(
            existing_df.columns
        )
        upserts_df = materialize(changed_df)
        upsert_ids_df = upserts_df.select("image_id")
        return warehouse.reserving(upsert_ids_df) | warehouse.hashed(
            "images"
        ).rewriting(
            upserts_df, lambda df: other_rows(df, upsert_ids_df).unionByName(upserts_df)
        )

    initial_store = ensure_partitioned(
        Store.for_update(spark, location, target), ["images"]
    )
    top_listings_df = winning_listings(stream_catalog(spark, arrivals, files_per_batch))
    images_df = read_warehouse_or_empty(
        process_available_batches(
            top_listings_df, initial_store, checkpoint, plan_batch_changes, "update"
        )
    ).images
    return images_df.select(
        "image_id", "image_name", *LISTING_COLUMNS, "download_status"
    )
