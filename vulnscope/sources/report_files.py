"""Read scanner output stored as one JSON file per report.

A report's content does not reliably identify its image, so the name is encoded in the path:

    <folder>/<any subfolders>/image-<URL-encoded name>@2025-01-02T15.57.23.993234.json

Encoded names too long for one file name span directories: `image-<start>@/image-<rest>@...`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    translate,
    try_url_decode,
    try_validate_utf8,
    url_encode,
    xxhash64,
)

from vulnscope.schemas import DELIVERY_KEY
from vulnscope.sources.walk import FileTree

_PREFIX, _SUFFIX = "image-", ".json"
_NAME_CHARACTERS_PER_SEGMENT = 180
_REPORT_PATH_PATTERN = (
    rf"((?:/{_PREFIX}[^/@]*@)+)([0-9-]+T[0-9]{{2}})\.([0-9]{{2}})\.([0-9.]+)\.json$"
)


def report_file_path(subfolders: int = 256) -> Column:
    """Build a report's relative path from the `image_name` and `attempted_at` columns.

    Files are hash-distributed across `subfolders` directories, which are listed in parallel.
    """
    encoded_name = replace(url_encode("image_name"), lit("*"), lit("%2A"))
    segments = regexp_replace(
        encoded_name, rf"(.{{{_NAME_CHARACTERS_PER_SEGMENT}}})", f"$1@/{_PREFIX}"
    )
    timestamp = translate(col("attempted_at").cast("string"), " :", "T.")
    subfolder = pmod(xxhash64("image_name", "attempted_at"), lit(subfolders))
    return format_string(
        f"%03d/{_PREFIX}%s@%s{_SUFFIX}", subfolder, segments, timestamp
    )


def list_scan_reports(spark: SparkSession, folder: str | FileTree) -> DataFrame:
    """List all JSON files without opening them.

    Returns `image_name`, `attempted_at`, `report_path`, `file_bytes` and `modified_ns`. The name
    or timestamp is null if it cannot be parsed from the path.
    """
    tree = _as_file_tree(spark, folder)
    files_df = tree.walk(spark, _SUFFIX)
    return files_df.select(
        *_parse_attempt_key(), _report_path(tree), "file_bytes", "modified_ns"
    )


def read_scan_reports(
    spark: SparkSession, folder: str | FileTree, only: DataFrame | None = None
) -> DataFrame:
    """Read each file from `list_scan_reports` as a completed attempt, with its path and size.

    Malformed content never fails the read: `report_json` is null for invalid UTF-8, and an empty
    file left by a scanner crash yields an empty report. The directory is listed once, eagerly, but
    every action on the result rereads the files. Pass materialised rows of `list_scan_reports` as
    `only` to skip the listing and open just those files.
    """
    tree = _as_file_tree(spark, folder)
    relative_path = substr("report_path", lit(len(tree.location) + 1))
    files_df = (
        tree.walk(spark, _SUFFIX)
        if only is None
        else only.withColumn("path", relative_path)
    )
    key_exprs = xxhash64("path"), lit(0).cast("bigint")
    return tree.read(files_df).select(
        *_parse_attempt_key(),
        lit(0).alias("pull_exit_code"),
        lit(None).cast("string").alias("pull_stderr"),
        lit(0).alias("scan_exit_code"),
        try_validate_utf8(col("content").cast("string")).alias("report_json"),
        _report_path(tree),
        length("content").cast("bigint").alias("file_bytes"),
        *[expr.alias(name) for expr, name in zip(key_exprs, DELIVERY_KEY)],
    )


def _as_file_tree(spark: SparkSession, folder: str | FileTree) -> FileTree:
    return folder if isinstance(folder, FileTree) else FileTree.at(spark, folder)


def _parse_attempt_key() -> list[Column]:
    name_segments, *timestamp_parts = [
        regexp_extract("path", _REPORT_PATH_PATTERN, group) for group in range(1, 5)
    ]
    encoded_name = regexp_replace(nullif(name_segments, lit("")), f"/{_PREFIX}|@", "")
    return [
        try_url_decode(encoded_name).alias("image_name"),
        concat_ws(":", *timestamp_parts)
        .try_cast("timestamp_ntz")
        .alias("attempted_at"),
    ]


def _report_path(tree: FileTree) -> Column:
    return concat(lit(tree.location), "path").alias("report_path")
