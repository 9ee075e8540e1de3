"""Jobs that ingest scan attempts into the stored tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, when

from vulnscope.functions.numbers import or_zero
from vulnscope.ingest import merge
from vulnscope.ingest.batch import Ingestion, ingest, new_star_rows, taken_ids
from vulnscope.ingest.outcomes import classify_with_reports, filter_successful
from vulnscope.ingest.reports import MATCH_FIELDS, WELL_FORMED, parse_reports
from vulnscope.schemas import (
    ATTEMPT_KEY,
    FINDING_KEY,
    PACKAGE_KEY,
    SCAN_KEY,
    STORED_TABLE_SCHEMAS,
)
from vulnscope.session import materialize, stage_as_parquet
from vulnscope.sources.inputs import read_attempts
from vulnscope.sources.report_files import list_scan_reports, read_scan_reports
from vulnscope.sources.store import Changes, Store
from vulnscope.sources.walk import FileTree
from vulnscope.sources.warehouse import (
    StoredWarehouse,
    Warehouse,
    read_warehouse_or_empty,
)

UNATTRIBUTED_FILES = "unattributed_files"

STATE_COLUMNS = (
    "image_id",
    "image_name",
    "download_status",
    "is_scanned",
    "last_scanned",
    "image_size",
)


def ingest_scan_attempts(
    spark: SparkSession, attempts: str, location: str, target: str | None = None
) -> DataFrame:
    """Apply a batch of attempts to all five tables and return every image's committed state."""
    store = Store.for_update(spark, location, target).require("images")
    stored = read_warehouse_or_empty(store)
    committed = store.commit(
        ingest_changes(stored, ingest(stored, read_attempts(spark, attempts)))
    )
    return get_image_states(Warehouse(committed.read))


def ingest_report_files(
    spark: SparkSession,
    folder: str | FileTree,
    location: str,
    target: str | None = None,
) -> DataFrame:
    """Apply a folder of report files to all five tables and account for every file.

    Returns one row per image name found in `images` or in a file path, with its `files` and
    `rejected_files` counts and its committed state. Files whose path lacks an image name or
    timestamp are listed in `unattributed_files`. Each file is read once and staged as Parquet in
    the shared folder for all downstream steps.
    """
    store = Store.for_update(spark, location, target).require("images")
    stored = read_warehouse_or_empty(store)
    reports = stage_as_parquet(read_scan_reports(spark, folder), "files")
    ingestion = ingest(stored, reports.dropna(subset=ATTEMPT_KEY))
    is_unattributed = isnull("image_name") | isnull("attempted_at")
    unattributed_files = reports.where(is_unattributed).select(
        col("report_path").alias("path"), "file_bytes"
    )
    changes = ingest_changes(stored, ingestion) | Changes(
        replace={UNATTRIBUTED_FILES: unattributed_files}
    )
    committed = store.commit(changes)

    file_counts = (
        reports.join(ingestion.outcomes, ATTEMPT_KEY)
        .groupBy("image_name")
        .agg(count("*").alias("files"), count("reject_reason").alias("rejected_files"))
    )
    states = get_image_states(Warehouse(committed.read)).drop("image_id")
    return file_counts.join(states, "image_name", "full").fillna(
        0, ["files", "rejected_files", "findings", "scans"]
    )


def inspect_report_files(spark: SparkSession, folder: str | FileTree) -> DataFrame:
    """List a folder's report files, with the image size and match count of the well-formed ones."""
    reports = read_scan_reports(spark, folder)
    passthrough_columns = [*ATTEMPT_KEY, "file_bytes"]
    return parse_reports(reports, col("report_json"), (), passthrough_columns).select(
        *passthrough_columns,
        (col("report_state") == WELL_FORMED).alias("well_formed"),
        "image_size",
        "match_count",
    )


def report_file_backlog(
    spark: SparkSession, folder: str | FileTree, location: str
) -> DataFrame:
    """Return the ingestion state of each report file in a folder, without opening the files.

    A file's `state` is `stored` if its attempt is in the scan history, `quarantined` if it is only
    in the quarantine table, `unattributed` if its path lacks an image name or timestamp, and
    `unstored` otherwise. An empty report, such as `{}`, stays unstored as it adds no history row.
    """
    stored = read_warehouse_or_empty(Store.open(spark, location).require("images"))
    files = materialize(list_scan_reports(spark, folder).drop("modified_ns"))
    image_names = materialize(files.select("image_name").dropna().distinct())
    images = materialize(
        stored.rows_of("images", image_names, ["image_id", "image_name"])
    )
    scans = stored.rows_of("scan_metadata", images.select("image_id"), SCAN_KEY)
    history = scans.join(images, "image_id").selectExpr(
        "image_name", "scanned_at AS attempted_at", "true AS in_history"
    )
    quarantined = stored.rows_of("quarantine", image_names, ATTEMPT_KEY).withColumn(
        "rejected", lit(True)
    )
    state = (
        when(isnull("image_name") | isnull("attempted_at"), "unattributed")
        .when(col("in_history"), "stored")
        .when(col("rejected"), "quarantined")
        .otherwise("unstored")
    )
    return (
        files.join(history, ATTEMPT_KEY, "left")
        .join(quarantined, ATTEMPT_KEY, "left")
        .select(*files.columns, state.alias("state"))
    )


def ingest_changes(stored: StoredWarehouse, ingestion: Ingestion) -> Changes:
    """Build a change set that appends new rows and rewrites the affected `images` partitions."""
    image_changes = stored.hashed("images").rewriting(
        ingestion.affected_images(), ingestion.applied_to
    )
    return image_changes | build_append_changes(stored, ingestion)


def build_append_changes(stored: StoredWarehouse, ingestion: Ingestion) -> Changes:
    """Build the change set for all tables except `images`.

    A table with no new rows is written only if it does not exist yet.
    """
    return stored.creating(*STORED_TABLE_SCHEMAS.keys() - {"images"}) | stored.adding(
        ingestion.added
    )


def get_image_states(warehouse: Warehouse) -> DataFrame:
    """Return every image's scan state with its counts of stored findings and scans."""
    return with_stored_counts(warehouse.images.select(*STATE_COLUMNS), warehouse)


def with_stored_counts(images: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add each image's `findings` and `scans` counts."""
    for table, count_column in ("image_vulnerabilities", "findings"), (
        "scan_metadata",
        "scans",
    ):
        counts = warehouse.rows_per_image(table).withColumnRenamed(
            "count", count_column
        )
        images = images.join(counts, "image_id", "left").withColumn(
            count_column, or_zero(count_column)
        )
    return images


def merge_vulnerabilities(
    spark: SparkSession, attempts: str, location: str, target: str | None = None
) -> DataFrame:
    """Insert only new advisories and return the updated table with an `is_new` flag."""
    stored, outcomes = _open(
        spark, attempts, location, target, ["vulnerability_name", "severity"]
    )
    matches = merge.get_successful_matches(outcomes)
    used_ids = stored.used_ids("vulnerability_id")
    new_vulnerabilities = merge.find_new_vulnerabilities(
        stored.vulnerabilities, matches, used_ids
    )
    return _append_and_flag_new(
        stored, "vulnerabilities", new_vulnerabilities, ["vulnerability_id"]
    )


def merge_packages(
    spark: SparkSession, attempts: str, location: str, target: str | None = None
) -> DataFrame:
    """Insert only new package versions and return the updated table with an `is_new` flag."""
    stored, outcomes = _open(spark, attempts, location, target, PACKAGE_KEY)
    matches = merge.get_successful_matches(outcomes)
    used_ids = stored.used_ids("package_id")
    new_packages = merge.find_new_packages(stored.packages, matches, used_ids)
    return _append_and_flag_new(stored, "packages", new_packages, ["package_id"])


def append_scan_history(
    spark: SparkSession, attempts: str, location: str, target: str | None = None
) -> DataFrame:
    """Append only the new scans' counts and return the updated history with an `is_new` flag."""
    stored, outcomes = _open(spark, attempts, location, target, ["severity"])
    new_scans = merge.find_new_scans(stored.scans, outcomes)
    return _append_and_flag_new(stored, "scan_metadata", new_scans, SCAN_KEY)


def merge_findings(
    spark: SparkSession, attempts: str, location: str, target: str | None = None
) -> DataFrame:
    """Insert new findings and any missing advisories and packages that they reference.

    Returns the new findings with advisory and package ids resolved to names.
    """
    stored, classified = _open(spark, attempts, location, target, MATCH_FIELDS)
    outcomes = stage_as_parquet(classified, "outcomes")
    table = "image_vulnerabilities"
    scanned_image_ids = materialize(
        filter_successful(outcomes).select("image_id").distinct()
    )
    existing_findings = stored.rows_of(table, scanned_image_ids, FINDING_KEY)
    new_rows = new_star_rows(stored, outcomes, existing_findings, taken_ids(stored))
    new_findings = materialize(new_rows.get(table, stored.findings.limit(0)))
    create_changes = stored.creating("vulnerabilities", "packages")
    committed = stored.store.commit(
        create_changes | stored.adding({**new_rows, table: new_findings})
    )
    return (
        new_findings.join(committed.read("vulnerabilities"), "vulnerability_id")
        .join(committed.read("packages"), "package_id")
        .select("image_id", "vulnerability_name", *PACKAGE_KEY, "fix_state")
    )


def _open(
    spark: SparkSession,
    attempts: str,
    location: str,
    target: str | None,
    fields: Collection[str],
) -> tuple[StoredWarehouse, DataFrame]:
    stored = read_warehouse_or_empty(
        Store.for_update(spark, location, target).require("images")
    )
    return stored, classify_with_reports(
        read_attempts(spark, attempts), stored.images, fields
    )


def _append_and_flag_new(
    stored: StoredWarehouse, table: str, new_rows: DataFrame, key_columns: list[str]
) -> DataFrame:
    existing_keys = stored.table(table).select(*key_columns, lit(False).alias("is_new"))
    updated_table = stored.store.commit(stored.adding({table: new_rows})).read(table)
    return updated_table.join(existing_keys, key_columns, "left").fillna(
        {"is_new": True}
    )
