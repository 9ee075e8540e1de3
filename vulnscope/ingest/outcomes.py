"""Classify the outcome of each attempt to pull and scan an image."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from vulnscope.ingest.deliveries import (
    ensure_file_positions,
    deduplicate_deliveries,
    list_deliveries,
)
from vulnscope.ingest.reports import EMPTY, MATCH_FIELDS, WELL_FORMED, parse_reports
from vulnscope.operators.keys import union_all
from vulnscope.operators.placement import broadcast_if_small, prepare_lookup_table
from vulnscope.schemas import (
    ATTEMPT_KEY,
    DELIVERY_KEY,
    DOWNLOAD_FAILED,
    MANIFEST_UNKNOWN,
    QUARANTINE_TABLE,
    REJECTED,
    SCAN_FAILED,
    STORED_TABLE_SCHEMAS,
    SUCCESS,
    UNKNOWN_IMAGE,
)

# The registry's error message for an image with no default tag.
_MANIFEST_UNKNOWN_MESSAGE = "manifest unknown"


def pull_failed() -> Column:
    """Check whether the image pull failed."""
    return col("pull_exit_code") != 0


def is_manifest_unknown() -> Column:
    """Check whether the pull's stderr contains the exact text "manifest unknown"."""
    return col("pull_stderr").contains(_MANIFEST_UNKNOWN_MESSAGE)


def scanner_succeeded() -> Column:
    """Check whether the pull and the scan both exited with 0. Otherwise the report is ignored."""
    return (col("pull_exit_code") == 0) & col("scan_exit_code").eqNullSafe(0)


def parse_valid_reports(
    attempts: DataFrame, fields: Collection[str] = MATCH_FIELDS
) -> DataFrame:
    """Parse the well-formed reports of completed scans, including duplicate deliveries."""
    return (
        parse_reports(
            attempts.where(scanner_succeeded()), col("report_json"), fields, ATTEMPT_KEY
        )
        .where(col("report_state") == WELL_FORMED)
        .drop("report_state")
    )


def parse_distinct_valid_reports(
    attempts: DataFrame, fields: Collection[str] = MATCH_FIELDS
) -> DataFrame:
    """Deduplicate completed scans and parse their well-formed reports, even for unknown images."""
    completed_scans = ensure_file_positions(attempts).where(scanner_succeeded())
    deduplicated_dfs = deduplicate_deliveries(
        completed_scans, list_deliveries(completed_scans)
    )
    return union_all(parse_valid_reports(df, fields) for df in deduplicated_dfs)


def classify_attempts(attempts: DataFrame, images: DataFrame) -> DataFrame:
    """Return each distinct attempt with `image_id`, `outcome`, `reject_reason` and `match_count`.

    Pull failures take precedence over scan failures, which take precedence over rejected reports.
    """
    image_ids = images.select("image_name", "image_id")
    return reject_unknown_images(
        parse_attempts(attempts).join(image_ids, "image_name", "left")
    ).select(*ATTEMPT_KEY, "image_id", "outcome", "reject_reason", "match_count")


def classify_with_reports(
    attempts: DataFrame, images: DataFrame, fields: Collection[str] = MATCH_FIELDS
) -> DataFrame:
    """Classify attempts like `classify_attempts`, also returning `image_size` and `matches`."""
    attempts = ensure_file_positions(attempts)
    deliveries = list_deliveries(attempts)
    parsed = parse_attempts(attempts, fields, deliveries)
    return reject_unknown_images(
        parsed.join(resolve_image_ids(deliveries, images), ATTEMPT_KEY, "left")
    )


def resolve_image_ids(deliveries: DataFrame, images: DataFrame) -> DataFrame:
    """Build a lookup table from attempt key to `image_id` for attempts on known images.

    If the lookup is too large to broadcast, parsed reports are shuffled by image name and attempt
    time. This join key avoids skew even when one image has most of the attempts.
    """
    attempt_keys = deliveries.where("NOT is_repeat").select(*ATTEMPT_KEY)
    return prepare_lookup_table(
        attempt_keys.join(images.select("image_name", "image_id"), "image_name")
    )


def filter_successful(outcomes: DataFrame) -> DataFrame:
    """Filter to successful attempts, the only ones whose reports are stored."""
    return outcomes.where(col("outcome") == SUCCESS)


def get_rejected_attempts(attempts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one quarantine row per rejected attempt, preserving its raw input."""
    reasons = outcomes.where(col("outcome") == REJECTED).select(
        *DELIVERY_KEY, "reject_reason"
    )
    if "report_path" not in attempts.columns:
        attempts = attempts.withColumn("report_path", lit(None).cast("string"))
    rejected = attempts.drop("reject_reason").join(
        broadcast_if_small(reasons), DELIVERY_KEY
    )
    return rejected.select(STORED_TABLE_SCHEMAS[QUARANTINE_TABLE].names)


def parse_attempts(
    attempts: DataFrame,
    fields: Collection[str] = (),
    deliveries: DataFrame | None = None,
) -> DataFrame:
    """Parse each distinct attempt's report and derive its `outcome`, assuming its image is known.

    Reports are parsed map-side, so raw JSON is never shuffled. Batch input is deduplicated before
    parsing, and streaming input after. Pass `deliveries` to reuse an existing `list_deliveries`
    result for a batch.
    """
    failure = (
        when(pull_failed() & is_manifest_unknown(), MANIFEST_UNKNOWN)
        .when(pull_failed(), DOWNLOAD_FAILED)
        .when(~scanner_succeeded(), SCAN_FAILED)
    )
    state = col("report_state")
    report_outcome = when(state == EMPTY, SCAN_FAILED).when(
        state != WELL_FORMED, REJECTED
    )
    outcome = coalesce("failure", report_outcome, lit(SUCCESS))

    def parse_and_classify(df: DataFrame, *key_cols: str) -> DataFrame:
        json_col = when(scanner_succeeded(), col("report_json"))
        return (
            parse_reports(
                df.withColumn("failure", failure),
                json_col,
                fields,
                [*key_cols, "failure"],
            )
            .withColumns(
                {"outcome": outcome, "reject_reason": when(outcome == REJECTED, state)}
            )
            .select(
                *key_cols,
                "outcome",
                "reject_reason",
                "image_size",
                "match_count",
                "matches"
            )
        )

    if attempts.isStreaming:
        return parse_and_classify(attempts, *ATTEMPT_KEY).dropDuplicates(ATTEMPT_KEY)
    attempts = ensure_file_positions(attempts)
    deliveries = list_deliveries(attempts) if deliveries is None else deliveries
    deduplicated_dfs = deduplicate_deliveries(attempts, deliveries)
    return union_all(
        parse_and_classify(df, *ATTEMPT_KEY, *DELIVERY_KEY) for df in deduplicated_dfs
    )


def reject_unknown_images(outcomes: DataFrame) -> DataFrame:
    """Reject the otherwise successful attempts whose `image_id` is null."""
    is_unknown = (col("outcome") == SUCCESS) & isnull("image_id")
    updates = {"outcome": REJECTED, "reject_reason": UNKNOWN_IMAGE}
    return outcomes.withColumns(
        {
            name: when(is_unknown, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )
