"""Incremental ingestion from a folder to which scanners continuously add report files.

The folder can quickly grow to millions of reports, but each run needs only the newest. The
`report_ledger` table records every processed file and its outcome. It is committed together with
the findings, so after an interruption a file is either both ingested and recorded, or neither.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct

from vulnscope.ingest.batch import ingest
from vulnscope.operators.keys import filter_by_keys, scalar
from vulnscope.plans.ingestion import ingest_changes
from vulnscope.schemas import ATTEMPT_KEY, REPORT_LEDGER_SCHEMA, UNKNOWN_IMAGE
from vulnscope.session import materialize, stage_as_parquet
from vulnscope.sources.report_files import list_scan_reports, read_scan_reports
from vulnscope.sources.store import Changes, Store
from vulnscope.sources.walk import FileTree
from vulnscope.sources.warehouse import StoredWarehouse, read_warehouse_or_empty

LEDGER_TABLE = "report_ledger"

# The outcome of a file whose path lacks an image name or timestamp.
UNATTRIBUTED = "unattributed"

_FILE_KEY = ["report_path", "file_bytes", "modified_ns"]


def ingest_new_report_files(
    spark: SparkSession,
    folder: str | FileTree,
    location: str,
    target: str | None = None,
) -> DataFrame:
    """Ingest the report files that no earlier run has processed, without opening the others.

    A file is identified by its path, size and modification time, so it is reprocessed if it was
    read while still being written or has been corrected since. A file rejected for an unknown image
    is also reprocessed once that image is in the catalog. Existing quarantine rows are retained. A
    run with no files to process writes nothing.

    Returns every file currently in the folder with its `outcome`, its `reject_reason` and the
    1-based `read_round` in which it was last read.
    """
    store = Store.for_update(spark, location, target).require("images")
    stored = read_warehouse_or_empty(store)
    files = list_scan_reports(spark, folder)
    pending_files = materialize(_find_files_to_process(stored, files))
    if not pending_files.isEmpty():
        reports = stage_as_parquet(
            read_scan_reports(spark, folder, pending_files), "files"
        )
        ingestion = ingest(stored, reports.dropna(subset=ATTEMPT_KEY))
        ledger_changes = Changes(
            append={
                LEDGER_TABLE: _build_ledger_entries(
                    store, pending_files, reports, ingestion.outcomes
                )
            }
        )
        store = store.commit(ingest_changes(stored, ingestion) | ledger_changes)
    return _with_latest_entry(files, store).drop("modified_ns")


def _find_files_to_process(stored: StoredWarehouse, files: DataFrame) -> DataFrame:
    """Return files that are new, modified, or were rejected for an image that is now known."""
    is_unprocessed = isnull("outcome")
    had_unknown_image = col("reject_reason") == UNKNOWN_IMAGE
    file_states = _with_latest_entry(files, stored.store)
    candidates = materialize(file_states.where(is_unprocessed | had_unknown_image))
    retry_candidates = candidates.where(had_unknown_image)
    image_names = materialize(retry_candidates.select("image_name").distinct())
    known_images = materialize(stored.rows_of("images", image_names, ["image_name"]))
    return candidates.where(is_unprocessed).union(
        filter_by_keys(retry_candidates, known_images)
    )


def _build_ledger_entries(
    store: Store, pending_files: DataFrame, reports: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Build the ledger rows for the files processed in this run.

    Each row records the size actually read and the modification time from the earlier listing, so
    a file that changed in between is reprocessed.
    """
    ledger = store.read_or_empty(LEDGER_TABLE, REPORT_LEDGER_SCHEMA)
    last_round = scalar(ledger, coalesce(F.max("read_round"), lit(0)))
    processed_files = reports.join(
        pending_files.select("report_path", "modified_ns"), "report_path"
    )
    return processed_files.join(outcomes, ATTEMPT_KEY, "left").select(
        *_FILE_KEY,
        coalesce("outcome", lit(UNATTRIBUTED)).alias("outcome"),
        "reject_reason",
        (last_round + 1).alias("read_round"),
    )


def _with_latest_entry(files: DataFrame, store: Store) -> DataFrame:
    entry = max_by(struct("outcome", "reject_reason", "read_round"), "read_round")
    latest_entries = (
        store.read_or_empty(LEDGER_TABLE, REPORT_LEDGER_SCHEMA)
        .groupBy(_FILE_KEY)
        .agg(entry.alias("entry"))
    )
    return files.join(latest_entries, _FILE_KEY, "left").select(
        *files.columns, "entry.*"
    )
