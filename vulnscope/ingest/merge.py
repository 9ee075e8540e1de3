"""Compute the inserts and updates for each stored table from classified attempts.

Four of the tables are append-only, so their functions return only the rows to insert. Existing rows
take precedence over incoming rows, and the earliest incoming match is kept. This makes the merge
idempotent and independent of row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, struct, when

from vulnscope.ingest.outcomes import filter_successful
from vulnscope.ingest.reports import flatten_matches, severity_count_columns
from vulnscope.operators.keys import (
    filter_new_rows,
    filter_by_keys,
    assign_surrogate_ids,
)
from vulnscope.schemas import (
    ATTEMPT_KEY,
    FINDING_KEY,
    PACKAGE_KEY,
    REJECTED,
    SCAN_KEY,
    SUCCESS,
)
from vulnscope.session import materialize


def get_successful_matches(outcomes: DataFrame) -> DataFrame:
    """Return the matches from successful attempts, each with its image id."""
    return flatten_matches(filter_successful(outcomes), "image_id", *ATTEMPT_KEY)


def find_new_vulnerabilities(
    existing: DataFrame, matches: DataFrame, used_ids: DataFrame
) -> DataFrame:
    """Return vulnerabilities not yet stored, with surrogate ids and their earliest severity."""
    key_cols = ["vulnerability_name"]
    new_vulnerabilities = (
        filter_new_rows(matches.dropna(subset=key_cols), existing, key_cols)
        .groupBy(*key_cols)
        .agg(_first_seen("severity", "attempted_at", "image_name", "pos"))
    )
    return assign_surrogate_ids(new_vulnerabilities, key_cols, used_ids)


def find_new_packages(
    existing: DataFrame, matches: DataFrame, used_ids: DataFrame
) -> DataFrame:
    """Return package versions not yet stored, with surrogate ids."""
    new_packages = filter_new_rows(
        matches.select(*PACKAGE_KEY).dropna().distinct(), existing, PACKAGE_KEY
    )
    return assign_surrogate_ids(new_packages, PACKAGE_KEY, used_ids)


def resolve_match_keys(
    matches: DataFrame, vulnerabilities: DataFrame, packages: DataFrame
) -> DataFrame:
    """Add the vulnerability and package ids to matches. A match with a null key is dropped."""
    vulnerability_ids = vulnerabilities.select("vulnerability_name", "vulnerability_id")
    return matches.join(vulnerability_ids, "vulnerability_name").join(
        packages, PACKAGE_KEY
    )


def find_new_findings(existing: DataFrame, resolved_matches: DataFrame) -> DataFrame:
    """Return findings not yet stored, each with its earliest fix state."""
    findings = resolved_matches.groupBy(*FINDING_KEY).agg(
        _first_seen("fix_state", "attempted_at", "pos")
    )
    return filter_new_rows(findings, existing, FINDING_KEY)


def find_new_scans(existing: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return match counts for each successful attempt not yet in the scan history."""
    scan_counts = filter_successful(outcomes).select(
        "image_id", col("attempted_at").alias("scanned_at"), *severity_count_columns()
    )
    return filter_new_rows(scan_counts, existing, SCAN_KEY)


def filter_to_batch_images(
    existing: DataFrame, batch: DataFrame, key: str = "image_id"
) -> DataFrame:
    """Filter stored rows to the images in a batch, matching on `key`."""
    return filter_by_keys(existing, materialize(batch.select(key).distinct()))


def get_latest_scan_times(scans: DataFrame) -> DataFrame:
    """Return each image's latest scan time as `last_stored_scan`."""
    return scans.groupBy("image_id").agg(F.max("scanned_at").alias("last_stored_scan"))


def compute_image_updates(
    images: DataFrame, outcomes: DataFrame, scans: DataFrame
) -> DataFrame:
    """Return the updated image rows, each with its previous values in a `before` struct.

    The latest non-rejected attempt sets the status and marks the image as scanned, even if it
    failed. The latest success sets the size, even to null. Neither overwrites newer stored state,
    so attempts may arrive out of order.
    """
    successful_attempt = when(
        col("outcome") == SUCCESS, struct("attempted_at", "image_size")
    )
    latest_attempts = (
        outcomes.where(col("outcome") != REJECTED)
        .groupBy("image_id")
        .agg(
            F.max(struct("attempted_at", "outcome")).alias("attempt"),
            F.max(successful_attempt).alias("success"),
        )
        .join(get_latest_scan_times(scans), "image_id", "left")
    )
    should_update_status = _is_after("attempt.attempted_at", "last_scanned")
    should_update_size = _is_after("success.attempted_at", "last_stored_scan")
    updates = {
        "download_status": when(should_update_status, col("attempt.outcome")),
        "last_scanned": when(should_update_status, col("attempt.attempted_at")),
        "is_scanned": when(should_update_status, True),
        "image_size": when(should_update_size, col("success.image_size")),
    }
    return (
        images.withColumn("before", struct(*images.columns))
        .join(latest_attempts, "image_id")
        .where(should_update_status | should_update_size)
        .withColumns(
            {name: update.otherwise(col(name)) for name, update in updates.items()}
        )
        .select(*images.columns, "before")
    )


def _first_seen(value_col: str, *order_cols: str) -> Column:
    return min_by(value_col, struct(*order_cols)).alias(value_col)


def _is_after(incoming_col: str, stored_col: str) -> Column:
    return expr(
        f"{incoming_col} > {stored_col} OR ({incoming_col} IS NOT NULL AND {stored_col} IS NULL)"
    )
