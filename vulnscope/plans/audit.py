"""End-to-end audit jobs: initial load, recurring refresh and report publishing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from vulnscope.analytics import population, prevalence, publishers, summary, trends
from vulnscope.ingest.batch import ingest
from vulnscope.operators.keys import union_all
from vulnscope.plans.ingestion import build_append_changes
from vulnscope.plans.migration import IMAGE_COLUMNS, merged_images
from vulnscope.schemas import SEVERITY_COUNTERS
from vulnscope.session import run_concurrently
from vulnscope.sources.database import DatabaseTable
from vulnscope.sources.inputs import read_attempts, read_catalog
from vulnscope.sources.store import Changes, Store
from vulnscope.sources.warehouse import (
    PARTITION_KEYS,
    StoredWarehouse,
    Warehouse,
    read_warehouse,
    read_warehouse_or_empty,
)

# The reports of an audit, each with the column whose sum serves as its control total.
REPORTS = (
    (summary.severity_distribution, "vulnerability_count"),
    (prevalence.top_vulnerabilities_by_occurrence, "occurrence_count"),
    (prevalence.vulnerability_prevalence, "affected_images"),
    (trends.vulnerability_trend, "smoothed_percentage"),
    (publishers.publisher_exposure_fit, "fitted"),
    (summary.scan_coverage, "scanned_images"),
    (summary.severity_totals, "match_count"),
    (publishers.top_publishers, "image_count"),
    (population.creation_histogram, "image_count"),
    (population.creation_density, "scaled_density"),
    (population.pull_count_stats, "mean_pulls"),
    (population.pull_count_log_histogram, "image_count"),
    (population.pull_count_log_density, "density"),
)

# The columns that the reports read, by table.
REPORT_COLUMNS = {
    "images": ["image_id", "publisher", "created_at", "pull_count", "is_scanned"],
    "vulnerabilities": ["vulnerability_id", "vulnerability_name", "severity"],
    "image_vulnerabilities": ["image_id", "vulnerability_id"],
    "scan_metadata": ["total_vulnerabilities", *SEVERITY_COUNTERS.values()],
}

_BOOTSTRAP_NOTE = "bootstrap"


def bootstrap_audit(
    spark: SparkSession, catalog: str | DatabaseTable, attempts: str, location: str
) -> DataFrame:
    """Create the five tables at an empty location and return the most prevalent vulnerabilities."""
    store = Store.open(spark, location)
    is_rerun = _BOOTSTRAP_NOTE in store.notes[-1:]
    if store.tables and not is_rerun:
        raise FileExistsError(
            f"{location} already holds tables; use refresh_audit to update them"
        )
    changes = build_refresh_changes(read_warehouse_or_empty(store), catalog, attempts)
    committed = store.commit(changes, _BOOTSTRAP_NOTE)
    return prevalence.vulnerability_prevalence(Warehouse(committed.read))


def refresh_audit(
    spark: SparkSession,
    catalog: str | DatabaseTable,
    attempts: str,
    location: str,
    target: str | None = None,
) -> DataFrame:
    """Merge a new catalog, ingest new attempts and return the changes in prevalence."""
    store = Store.for_update(spark, location, target)
    committed = store.commit(
        build_refresh_changes(read_warehouse_or_empty(store), catalog, attempts)
    )
    return prevalence.prevalence_change(
        read_warehouse_or_empty(store), Warehouse(committed.read)
    )


def audit_report(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Publish all reports from one snapshot and return each one's row count and control total.

    Each report is a plain Parquet folder `<output>/run-<number>/<report>`. The complete run with
    the highest number is the current one.
    """
    return publish_reports(read_warehouse(spark, location), output)


def publish_reports(warehouse: Warehouse, output: str) -> DataFrame:
    """Publish the same reports as `audit_report` from any `Warehouse`."""
    spark = warehouse.images.sparkSession
    run_concurrently(
        spark, *[partial(warehouse.table, name) for name in REPORT_COLUMNS]
    )
    report_names = [build_report.__name__ for build_report, _ in REPORTS]
    reports = run_concurrently(
        spark, *[partial(build_report, warehouse) for build_report, _ in REPORTS]
    )
    published = Store.open(spark, output).write(**dict(zip(report_names, reports)))
    return union_all(
        published.read(build_report.__name__, report.schema).agg(
            lit(build_report.__name__).alias("report"),
            count("*").alias("row_count"),
            F.sum(col(control_column).cast("double")).alias("total"),
        )
        for (build_report, control_column), report in zip(REPORTS, reports)
    )


def build_refresh_changes(
    stored: StoredWarehouse, catalog: str | DatabaseTable, attempts: str
) -> Changes:
    """Build a single change set from the catalog and the scan attempts.

    The catalog is merged first so that attempts can match newly listed images.
    """
    spark = stored.store.spark
    merged = merged_images(
        stored.images, read_catalog(spark, catalog), stored.used_ids("image_id")
    )
    images = merged.select(IMAGE_COLUMNS)
    ingestion = ingest(stored, read_attempts(spark, attempts), images)
    image_changes = stored.hashed("images").replacing(ingestion.applied_to(images))
    new_rows = [
        df for name, df in ingestion.added.items() if name not in PARTITION_KEYS
    ]
    return (
        image_changes
        | build_append_changes(stored, ingestion)
        | stored.reserving(images, *new_rows)
    )
