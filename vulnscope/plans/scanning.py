"""Jobs that claim images for scanning, ingest scan results and requeue stalled images.

These jobs read only unscanned images and rewrite only the partitions in which one of them changes.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, struct, to_json

from vulnscope.catalog import backlog
from vulnscope.ingest.batch import ingest
from vulnscope.ingest.outcomes import classify_attempts
from vulnscope.operators.keys import union_all
from vulnscope.operators.sets import set_fingerprint
from vulnscope.plans.ingestion import build_append_changes, get_image_states
from vulnscope.schemas import ATTEMPT_KEY, IN_PROGRESS, PENDING, WORK_LIST_SCHEMA
from vulnscope.session import create_empty_df, materialize
from vulnscope.sources.inputs import read_attempts
from vulnscope.sources.store import Changes, Store
from vulnscope.sources.warehouse import read_warehouse_or_empty

logger = logging.getLogger(__name__)

_CLAIM_NOTE_PREFIX = "claim-"


def claim_scan_batch(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    batch_size: int = backlog.BATCH_SIZE,
    claim_id: str | None = None,
) -> DataFrame:
    """Claim the most-pulled pending images, publish them as `work_list` and return them.

    Safe to run concurrently with ingestion: if ingestion commits first, the claim is retried on the
    updated tables. Reusing a `claim_id` at the same location returns that claim's images without
    claiming any more, so an interrupted caller can safely retry.
    """

    def build_claim_changes(store: Store) -> Changes:
        warehouse = read_warehouse_or_empty(store)
        batch = _build_work_list(store, warehouse.waiting_images(), batch_size)
        return Changes(replace={"work_list": batch}) | warehouse.hashed(
            "images"
        ).rewriting(
            _as_unscanned(batch), lambda images: backlog.mark_in_progress(images, batch)
        )

    claim_note = f"{_CLAIM_NOTE_PREFIX}{claim_id or uuid.uuid4().hex}"
    committed = Store.for_update(spark, location, target).commit_once(
        claim_note, build_claim_changes
    )
    claim_paths = [
        path
        for path, note in committed.versions("work_list").items()
        if note == claim_note
    ]
    return _with_written_status(_read_work_lists(spark, claim_paths), committed).select(
        "position", "image_id", "image_name", "pull_count", "download_status"
    )


def differs_only_by_claims(store: Store, previous: Store) -> bool:
    """Return whether `claim_scan_batch` made every commit since a previous snapshot of the store."""
    return all(
        note.startswith(_CLAIM_NOTE_PREFIX)
        for note in store.notes[len(previous.notes) :]
    )


def claimed_image_states(spark: SparkSession, location: str) -> DataFrame:
    """Return each image's state with the round and position of its latest claim.

    Rounds number the location's work lists from 1. Both values are null for images never claimed.
    """
    store = Store.open(spark, location).require("images")
    latest_claim = F.max(struct("claim_round", col("position").alias("claim_position")))
    claims = _read_work_lists(spark, list(store.versions("work_list"))).groupBy(
        "image_id"
    )
    states = get_image_states(read_warehouse_or_empty(store))
    joined = states.join(claims.agg(latest_claim.alias("claim")), "image_id", "left")
    return joined.select(*states.columns, "claim.*")


def scan_cycle(
    spark: SparkSession,
    attempts: str,
    location: str,
    target: str | None = None,
    batch_size: int = backlog.BATCH_SIZE,
    cycle_id: str | None = None,
) -> DataFrame:
    """Ingest scan results, claim the next batch and return the status changes.

    The cycle is skipped if it is already the latest commit, so a restart does not claim a second
    batch. A cycle is identified by `cycle_id`, which defaults to a fingerprint of its attempts.
    """
    store = Store.for_update(spark, location, target).require("images")
    scan_attempts = read_attempts(spark, attempts)
    cycle_note = f"cycle-{cycle_id or _fingerprint_attempts(scan_attempts)}"
    if cycle_note not in store.notes[-1:]:
        store = store.commit(
            _build_scan_cycle_changes(store, scan_attempts, batch_size), cycle_note
        )

    pending_count = backlog.pending_images(
        read_warehouse_or_empty(store).waiting_images()
    ).count()
    logger.info(
        "The backlog %s",
        f"holds {pending_count} more images" if pending_count else "is empty",
    )
    return store.read("status_changes")


def requeue_stalled_images(
    spark: SparkSession, attempts: str, location: str, target: str | None = None
) -> DataFrame:
    """Requeue claimed images that have no usable result. Run this after the scanners stop."""
    warehouse = read_warehouse_or_empty(Store.for_update(spark, location, target))
    unscanned = warehouse.waiting_images()
    outcomes = classify_attempts(
        read_attempts(spark, attempts), backlog.claimed_images(unscanned)
    )
    stalled = materialize(backlog.stalled_images(unscanned, outcomes))
    requeue_changes = warehouse.hashed("images").rewriting(
        _as_unscanned(stalled), lambda images: backlog.mark_pending(images, stalled)
    )
    return _with_written_status(
        stalled, warehouse.store.commit(requeue_changes)
    ).select("image_id", "image_name", "download_status", "rejected_attempts")


def _build_work_list(store: Store, images: DataFrame, batch_size: int) -> DataFrame:
    batch = backlog.next_scan_batch(images, batch_size)
    versions = store.versions("work_list")
    return materialize(batch.withColumn("claim_round", lit(len(versions) + 1)))


def _read_work_lists(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return create_empty_df(spark, WORK_LIST_SCHEMA)
    return spark.read.schema(WORK_LIST_SCHEMA).parquet(*paths)


def _as_unscanned(images: DataFrame) -> DataFrame:
    return images.select("image_name", lit(False).alias("is_scanned"))


def _build_scan_cycle_changes(
    store: Store, attempts: DataFrame, batch_size: int
) -> Changes:
    warehouse = read_warehouse_or_empty(store)
    ingestion = ingest(warehouse, attempts)
    batch = _build_work_list(
        store, ingestion.applied_to(warehouse.waiting_images()), batch_size
    )
    image_changes = warehouse.hashed("images").rewriting(
        union_all([ingestion.affected_images(), _as_unscanned(batch)]),
        lambda images: backlog.mark_in_progress(ingestion.applied_to(images), batch),
    )
    status_changes = (
        ingestion.revised.join(batch.select("image_id", "position"), "image_id", "full")
        .selectExpr(
            "image_id",
            f"nvl(before.download_status, '{PENDING}') AS status_before",
            f"nvl2(position, '{IN_PROGRESS}', download_status) AS status_after",
            "position AS claim_position",
        )
        .where("status_before != status_after")
    )
    output_changes = Changes(
        replace={"work_list": batch, "status_changes": status_changes}
    )
    return image_changes | build_append_changes(warehouse, ingestion) | output_changes


def _fingerprint_attempts(attempts: DataFrame) -> str:
    keys = attempts.select(*ATTEMPT_KEY).distinct()
    return keys.agg(md5(to_json(set_fingerprint(*ATTEMPT_KEY)))).first()[0]


def _with_written_status(df: DataFrame, store: Store) -> DataFrame:
    return df.join(
        store.read("images").select("image_id", "download_status"), "image_id"
    )
