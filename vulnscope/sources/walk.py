"""Distributed listing and reading of directory trees with many small files.

Spark's built-in readers collect every path on the driver and skip empty files. This module keeps
the paths in a DataFrame throughout, so it scales to any file count and includes empty files.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vulnscope.operators.keys import union_all
from vulnscope.session import stage_as_parquet, get_task_count
from vulnscope.sources import files

# A task with more pending directories than this defers them to the next pass.
_FOLDERS_TO_FOLLOW = 4

_FILE_ENTRY_SCHEMA = "path string, file_bytes long, modified_ns long"
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 * 1024 * 1024
_BYTES_PER_TASK = 128 * 1024 * 1024

# Opening a file takes about as long as reading this many bytes, so a task opens several at a time.
_FILE_OPEN_COST_BYTES = 16 * 1024
_MAX_OPEN_FILES = 8

# Hadoop URI schemes mapped to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class FileTree:
    """The files under `location`, which executors access at `root` on PyArrow filesystem `system`.

    Instantiate it directly to use custom credentials or another filesystem implementation.
    """

    location: str
    system: FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> FileTree:
        """Open a directory on a mounted disk, HDFS, S3, Google Cloud Storage or Azure."""
        location = files.qualify_path(spark, folder)
        scheme, host, path = re.fullmatch(
            r"([^:]+):(?://([^/]*))?(.*)", location, re.S
        ).groups("")
        fs, root = FileSystem.from_uri(
            f"{_SCHEME_ALIASES.get(scheme, scheme)}://{host}{quote(path)}"
        )
        if fs.get_file_info(root).type != FileType.Directory:
            raise FileNotFoundError(f"{location} is not a folder")
        return cls(location, fs, root.rstrip("/"))

    def walk(self, spark: SparkSession, suffix: str = "") -> DataFrame:
        """Recursively list the `path`, `file_bytes` and `modified_ns` of files ending in `suffix`.

        Paths are relative to the root and start with a slash. Modification times are nanoseconds
        since the Unix epoch, or 0 if the filesystem does not record them.

        Each pass lists the directories found by the previous one in parallel, and only their count
        reaches the driver. As in Spark, names starting with `_` or `.` are skipped.
        Each directory is listed by a single task. On a mounted disk this uses constant memory; on
        other filesystems, spread millions of files across subdirectories.
        """
        fs, root = self.system, self.root

        def list_children(folder: str) -> Iterator[list[FileInfo]]:
            if not isinstance(fs, LocalFileSystem):
                yield fs.get_file_info(
                    FileSelector(root + folder, allow_not_found=True)
                )
                return
            with suppress(FileNotFoundError), os.scandir(f"{root}{folder}/") as listing:
                while paths := [
                    entry.path for entry in islice(listing, _ENTRIES_PER_BATCH)
                ]:
                    yield fs.get_file_info(paths)

        def to_record_batches(entries: list[tuple]) -> Iterator[pa.RecordBatch]:
            fields = {
                "path": pa.string(),
                "file_bytes": pa.int64(),
                "modified_ns": pa.int64(),
            }
            table = pa.Table.from_struct_array(pa.array(entries, pa.struct(fields)))
            return table.to_batches(_ENTRIES_PER_BATCH)

        def walk_subtree(start_folder: str) -> Iterator[pa.RecordBatch]:
            pending_folders = [start_folder]
            while pending_folders:
                folder = pending_folders.pop()
                for infos in list_children(folder):
                    entries = []
                    for info in infos:
                        if info.base_name.startswith(("_", ".")):
                            continue
                        path = f"{folder}/{info.base_name}"
                        if info.type == FileType.Directory:
                            pending_folders.append(path)
                        elif info.is_file and path.endswith(suffix):
                            entries.append((path, info.size, info.mtime_ns or 0))
                    if len(pending_folders) > _FOLDERS_TO_FOLLOW:
                        entries += [(path, None, None) for path in pending_folders]
                        pending_folders.clear()
                    yield from to_record_batches(entries)

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for folder in batch["path"].to_pylist():
                    yield from walk_subtree(folder)

        folders_df = spark.range(1, numPartitions=1).selectExpr("'' AS path")
        folder_count = 1
        file_dfs = []
        while folder_count:
            repartitioned_df = folders_df.repartition(
                min(folder_count, get_task_count(spark)), "path"
            )
            listing_df = stage_as_parquet(
                repartitioned_df.mapInArrow(list_folders, _FILE_ENTRY_SCHEMA), "paths"
            )
            file_dfs.append(listing_df.where("file_bytes IS NOT NULL"))
            folders_df = listing_df.where("file_bytes IS NULL").select("path")
            folder_count = folders_df.count()
        return union_all(file_dfs)

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Return the `path` and full `content` of each file in a `walk` result or a subset of one.

        Files are repartitioned by count and total size, regardless of directory. Files deleted
        since the listing are skipped.
        """
        fs, root = self.system, self.root

        def read_content(path: str) -> bytes | None:
            try:
                with fs.open_input_stream(root + path, compression=None) as file:
                    return file.readall()
            except FileNotFoundError:
                return None

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
                for batch in batches:
                    cumulative_bytes = accumulate(batch["file_bytes"].to_pylist())
                    entries = zip(cumulative_bytes, batch["path"].to_pylist())
                    for _, chunk in groupby(
                        entries, lambda entry: entry[0] // _BYTES_PER_BATCH
                    ):
                        paths = [path for _, path in chunk]
                        contents = pa.array(
                            list(pool.map(read_content, paths)), pa.binary()
                        )
                        yield pa.record_batch(
                            {"path": paths, "content": contents}
                        ).drop_null()

        (cost_bytes,) = (
            listing_df.agg(F.sum(col("file_bytes") + _FILE_OPEN_COST_BYTES))
            .fillna(1)
            .first()
        )
        min_partitions = min(
            get_task_count(listing_df.sparkSession),
            math.ceil(cost_bytes / _BYTES_PER_BATCH),
        )
        num_partitions = max(min_partitions, math.ceil(cost_bytes / _BYTES_PER_TASK))
        repartitioned_df = listing_df.select("path", "file_bytes").repartition(
            num_partitions, "path"
        )
        return repartitioned_df.mapInArrow(read_files, "path string, content binary")
