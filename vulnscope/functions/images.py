"""Column expressions for the images table."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    greatest,
    length,
    lit,
    substring_index,
    when,
)

from vulnscope.schemas import FAILURE_STATUSES, PENDING, SUCCESS


def is_pending() -> Column:
    """Return whether the image awaits a scan, excluding manual resets still marked `is_scanned`."""
    return ~col("is_scanned") & (col("download_status") == PENDING)


def has_succeeded() -> Column:
    """Return whether the image's latest completed attempt stored a report."""
    return col("download_status") == SUCCESS


def has_failed() -> Column:
    """Return whether the image's latest completed attempt failed during the pull or the scan."""
    return col("download_status").isin(*FAILURE_STATUSES)


def scan_order() -> list[Column]:
    """Return the sort order for scanning: pull count descending (null as 0), then image name."""
    return [coalesce("pull_count", lit(0)).desc(), asc("image_name")]


def pull_count_weight() -> Column:
    """Return the pull count as a weight, treating null and negative counts as 0."""
    return greatest("pull_count", lit(0))


def popularity_stratum() -> Column:
    """Return the number of digits in the pull count, or 0 for an image with no pulls."""
    pull_count = col("pull_count")
    return when(pull_count > 0, length(pull_count.cast("string"))).otherwise(0)


def namespace() -> Column:
    """Return the image name before the first slash, or an empty string if there is no slash."""
    name = col("image_name")
    return when(name.contains("/"), substring_index(name, "/", 1)).otherwise("")


def repository() -> Column:
    """Return the image name after the last slash, or the full name if there is no slash."""
    return substring_index("image_name", "/", -1)
