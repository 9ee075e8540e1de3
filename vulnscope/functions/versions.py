"""Sort keys for comparing package versions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

# Pre-release tags, which sort before the corresponding final release.
_PRERELEASE_PATTERN = r"[-_.~]?(?<![a-z])(alpha|beta|dev|pre|rc|snapshot)(?![a-z])"

# Sort precedence of version part types: 1.0~rc1 < 1.0 < 1.0-r1 < 1.0.1.
_TILDE, _END, _SUFFIX, _NUMBER = range(4)


def version_scheme(column: str) -> Column:
    """Detect the versioning scheme. Versions are only comparable within the same scheme."""
    version = col(column)
    return (
        when(version.rlike(r"-r[0-9]+$"), "apk")
        .when(version.rlike(r"^v[0-9]"), "module")
        .when(version.rlike(r"^[0-9]+:|^[0-9].*-[0-9]"), "distribution")
        .when(version.rlike(r"^[0-9]"), "upstream")
    )


def version_sort_key(column: str) -> Column:
    """Build a key that sorts versions by epoch, then by part, comparing numbers numerically."""
    version = regexp_replace(lower(column), r"^v", "")
    return _build_sort_key(
        regexp_replace(version, _PRERELEASE_PATTERN, "~$1"), r"[0-9]+|[a-z]+|[-+~]"
    )


def advisory_version_sort_key(column: str) -> Column:
    """Build a version sort key for advisory ranges, using only numbers and tildes.

    The epoch is compared first, then each part from left to right: tilde < end of version < number.
    All other characters are separators, so `1.2-r3` equals `1.2.3`.
    """
    return _build_sort_key(col(column), r"[0-9]+|~")


def _build_sort_key(version: Column, part_pattern: str) -> Column:
    version = when(version.rlike(r"^[0-9]+:"), version).otherwise(
        concat(lit("0:"), version)
    )
    parts = regexp_extract_all(version, lit(part_pattern), 0)
    return transform(array_append(parts, ""), _part_sort_key)


def _part_sort_key(part: Column) -> Column:
    # Compare numbers by length, then lexicographically, because casting could overflow.
    is_number = part.rlike(r"^[0-9]")
    text = regexp_replace(part, r"^0+", "")
    part_type = (
        when(part == "~", _TILDE).when(part == "", _END).when(is_number, _NUMBER)
    )
    return struct(
        part_type.otherwise(_SUFFIX).alias("kind"),
        when(is_number, length(text)).otherwise(0).alias("digits"),
        text.alias("text"),
    )
