"""A directory of Parquet tables with atomic multi-table commits.

One scanner report touches five tables, and Parquet cannot be updated in place. Each job run
therefore writes plain Parquet to its own directory and adds a commit marker once all writes finish.
Readers skip runs without a marker. No files are overwritten or deleted.

    <location>/run-00000007/<table>/             full table replacement
    <location>/run-00000007/<table>.added/       or: appended rows
    <location>/run-00000007/<table>.partitions/  or: partition overwrites
    <location>/run-00000007/_COMPLETE[-<note>]

DataFrames with a `partition` column are written to Spark's usual `partition=<value>` directories. A
table is always the union of some of these directories, so reading it takes a single Parquet scan.

Plain `<table>.parquet` files in a location are read as is. A location with an `_ORIGIN` file
inherits the tables of the base location named in that file, which must not change afterwards.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vulnscope.schemas import STORED_TABLE_SCHEMAS
from vulnscope.session import create_empty_df, run_concurrently
from vulnscope.sources import files

logger = logging.getLogger(__name__)

PARTITION_COLUMN = "partition"

_STARTED = "_STARTED"
_MARKER = "_COMPLETE"
_ORIGIN = "_ORIGIN"
_EMPTIED = "_EMPTIED"
_ADDED, _PARTITIONS = ".added", ".partitions"


class StoreError(Exception):
    """A location is not in the state that a job requires."""


class MissingTableError(StoreError):
    """The requested table does not exist at the location."""


class ConcurrentWriteError(StoreError):
    """Another job has written to the location since this one read it. Nothing was published."""


class PartitionOverwrite(NamedTuple):
    """Replacement `rows` for the partitions in `names`. Those without new rows are truncated."""

    names: Collection[str]
    rows: DataFrame


class Run(NamedTuple):
    """A committed run and the names of its subdirectories."""

    number: int
    note: str
    entries: Collection[str]


@dataclass(frozen=True)
class Changes:
    """Replacements, appends and partition overwrites, keyed by table. Combine with `|`."""

    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    overwrite: Mapping[str, PartitionOverwrite] = field(default_factory=dict)

    def __or__(self, other: Changes) -> Changes:
        return Changes(
            {**self.replace, **other.replace},
            {**self.append, **other.append},
            {**self.overwrite, **other.overwrite},
        )

    def __bool__(self) -> bool:
        return bool(self.replace or self.append or self.overwrite)


@dataclass(frozen=True)
class Store:
    """A snapshot of a location: each table's data directories and the committed runs in order.

    `born` maps each table to the number of the run that last replaced it in full. Runs after
    `last_complete`, up to `last_run`, had no marker when listed: they aborted or are in progress.
    """

    spark: SparkSession
    location: str
    tables: Mapping[str, tuple[str, ...]]
    born: Mapping[str, int] = field(default_factory=dict)
    runs: tuple[Run, ...] = ()
    last_complete: int = 0
    last_run: int = 0
    # Committed directories are immutable, so later snapshots share this partition listing cache.
    _listed: dict[str, tuple[set, set]] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Store:
        """Load the latest committed snapshot of a location."""
        location = files.qualify_path(spark, location)
        names = sorted(files.list_names(spark, location))
        plain_tables = [
            name for name in STORED_TABLE_SCHEMAS if f"{name}.parquet" in names
        ]
        store = cls(
            spark,
            location,
            {name: (f"{location}/{name}.parquet",) for name in plain_tables},
        )
        if _ORIGIN in names:
            origin = cls.open(spark, files.read_text(spark, f"{location}/{_ORIGIN}"))
            store = replace(
                origin, location=location, runs=(), last_complete=origin.last_run
            )
        for run in filter(re.compile(r"run-\d{8}").fullmatch, names):
            store = store._after_run(int(run[4:]))
        return store

    @classmethod
    def for_update(
        cls, spark: SparkSession, location: str, target: str | None = None
    ) -> Store:
        """Open `location` for writing or, if given, `target` with `location` as its base."""
        store = cls.open(spark, target or location)
        if any(
            f"{store.location}/{name}.parquet" in store.tables[name]
            for name in store.tables
        ):
            # Direct readers of those files would silently get stale rows.
            raise StoreError(
                f"{store.location} holds plain Parquet tables; name another target"
            )
        if target and not store.tables and cls.open(spark, location).tables:
            files.create_text_file(
                spark, f"{target}/{_ORIGIN}", files.qualify_path(spark, location)
            )
            return cls.open(spark, target)
        return store

    @property
    def notes(self) -> tuple[str, ...]:
        """The notes of the committed runs, in order."""
        return tuple(run.note for run in self.runs)

    def refreshed(self) -> Store:
        """Return the latest snapshot without relisting runs already known to be committed."""
        store, run_number = self, self.last_complete + 1
        while run_number <= self.last_run or files.exists(
            self.spark, self._run_folder(run_number)
        ):
            store = store._after_run(run_number)
            run_number = run_number + 1
        return store

    def require(self, name: str) -> Store:
        """Return this store, or raise `MissingTableError` if the table does not exist."""
        if name not in self.tables:
            raise MissingTableError(f"{self.location} has no table {name}")
        return self

    def partitions(self, name: str) -> set[str | None]:
        """Return a table's non-empty partitions. None represents unpartitioned files."""
        return set().union(*self._current(name).values())

    def folders(self, name: str, only: Collection[str] | None = None) -> list[str]:
        """Return a table's active Parquet paths, optionally pruned to the partitions in `only`."""
        paths = []
        partition_filter = None if only is None else {None, *only}
        for folder, active in self._current(name).items():
            selected = active if partition_filter is None else active & partition_filter
            if selected and selected == self._list(folder)[0]:
                paths.append(folder)
            else:
                paths += [
                    f"{folder}/{PARTITION_COLUMN}={partition}"
                    for partition in sorted(selected)
                ]
        return paths

    def versions(self, name: str) -> dict[str, str]:
        """Map the path of each full version of a table at this location to its commit note."""
        runs = [run for run in self.runs if name in run.entries]
        return {f"{self._run_folder(run.number)}/{name}": run.note for run in runs}

    def read(
        self,
        name: str,
        schema: StructType | None = None,
        only: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table, or `only` some partitions, with the given, declared or inferred schema."""
        folders = self.require(name).folders(name, only)
        # Spark's partition discovery would reject partition directories at different depths.
        is_partitioned = bool(self.partitions(name) - {None})
        reader = self.spark.read.option("recursiveFileLookup", is_partitioned)
        schema = schema or STORED_TABLE_SCHEMAS.get(name)
        if not folders:
            return create_empty_df(self.spark, schema or StructType())
        return (reader.schema(schema) if schema else reader).parquet(*folders)

    def read_or_empty(
        self, name: str, schema: StructType, only: Collection[str] | None = None
    ) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table does not exist yet."""
        table_exists = name in self.tables
        return (
            self.read(name, schema, only)
            if table_exists
            else create_empty_df(self.spark, schema)
        )

    def write(self, **tables: DataFrame) -> Store:
        """Replace the given tables in a single commit."""
        return self.commit(Changes(replace=tables))

    def commit(
        self,
        changes: Changes,
        note: str = "",
        then: Callable[[], Changes] | None = None,
    ) -> Store:
        """Commit the changes as one run. A restarted job can use `note` to detect the commit.

        Uses optimistic concurrency control. Raises `ConcurrentWriteError` if another job has
        written since this snapshot, or starts to during the commit, as its updates could be lost.

        `then` is called after the write and returns changes to other tables for the same run.
        """
        run_number = self.last_run + 1
        run = self._begin(run_number)
        self._write_changes(changes, run)
        if then:
            self._write_changes(then(), run)
        self._check_alone(before=run_number + 1)
        self._mark_complete(run, note)
        logger.info("Wrote %s", run)
        return self._after_run(run_number)

    def commit_once(
        self,
        note: str,
        build_changes: Callable[[Store], Changes],
        max_attempts: int = 3,
    ) -> Store:
        """Commit changes against the latest snapshot, using `note` as an idempotency key.

        On a write conflict, rebuild the changes and retry, up to `max_attempts` attempts in total.
        """
        store = self.refreshed()
        if note in store.notes:
            return store
        try:
            return store.commit(build_changes(store), note)
        except ConcurrentWriteError as error:
            if max_attempts <= 1:
                raise
            logger.info("%s; starting over", error)
            return store.commit_once(note, build_changes, max_attempts - 1)

    def _run_folder(self, run_number: int) -> str:
        return f"{self.location}/run-{run_number:08d}"

    def _after_run(self, run_number: int) -> Store:
        """Return this snapshot advanced by one run, listing only that run's directory."""
        run = self._run_folder(run_number)
        tables = dict(self.tables)
        base_runs = dict(self.born)
        names = files.list_names(self.spark, run)
        marker = next((name for name in names if name.startswith(_MARKER)), None)
        if not marker:
            return replace(self, last_run=run_number)
        entries = _filter_visible_names(names)
        for entry in entries:
            name, is_incremental, _ = entry.partition(".")
            if is_incremental:
                tables[name] = (*tables.get(name, ()), f"{run}/{entry}")
            else:
                tables[name], base_runs[name] = (f"{run}/{entry}",), run_number
        runs = (*self.runs, Run(run_number, unquote(marker.partition("-")[2]), entries))
        return replace(
            self,
            tables=tables,
            born=base_runs,
            runs=runs,
            last_complete=run_number,
            last_run=run_number,
        )

    def _current(self, name: str) -> dict[str, set[str | None]]:
        """Map each directory of a table to its partitions that no later run has overwritten."""
        active, superseded = {}, set()
        for folder in reversed(self.tables.get(name, ())):
            written, truncated = self._list(folder)
            active[folder] = written - superseded
            if folder.endswith(_PARTITIONS):
                superseded |= written | truncated
        return dict(reversed(active.items()))

    def _list(self, folder: str) -> tuple[set[str | None], set[str]]:
        """Return the partitions a data directory contains and those it marks as truncated."""
        if folder.endswith(".parquet"):
            return {None}, set()
        if folder not in self._listed:
            names = files.list_names(self.spark, folder)
            written = {
                name.partition(f"{PARTITION_COLUMN}=")[2] or None
                for name in _filter_visible_names(names)
            }
            text = (
                files.read_text(self.spark, f"{folder}/{_EMPTIED}")
                if _EMPTIED in names
                else ""
            )
            self._listed[folder] = written, set(text.split())
        return self._listed[folder]

    def _write_changes(self, changes: Changes, run: str) -> None:
        outputs = {
            **changes.replace,
            **{f"{n}{_ADDED}": df for n, df in changes.append.items()},
        }
        run_concurrently(
            self.spark,
            *[partial(_write, df, f"{run}/{entry}") for entry, df in outputs.items()],
            *[
                partial(self._overwrite, overwrite, f"{run}/{name}{_PARTITIONS}")
                for name, overwrite in changes.overwrite.items()
            ],
        )

    def _overwrite(self, overwrite: PartitionOverwrite, folder: str) -> None:
        _write(overwrite.rows, folder)
        written, truncated = self._list(folder)
        if unexpected := written - set(overwrite.names):
            raise StoreError(
                f"{folder} would replace partitions that were not read: {unexpected}"
            )
        truncated.update(set(overwrite.names) - written)
        if truncated:
            files.create_text_file(
                self.spark, f"{folder}/{_EMPTIED}", "\n".join(sorted(truncated))
            )

    def _begin(self, run_number: int) -> str:
        """Create and claim a run directory. If two jobs race for it, at most one succeeds."""
        self._check_alone(before=run_number)
        run = self._run_folder(run_number)
        start_marker = f"{_STARTED}-{uuid.uuid4().hex}"
        files.create_text_file(self.spark, f"{run}/{start_marker}", "")
        if files.list_names(self.spark, run) != [start_marker]:
            raise ConcurrentWriteError(f"Another job is writing {run}")
        return run

    def _check_alone(self, before: int) -> None:
        """Raise if a pending run has since committed, or run number `before` has started."""
        pending_runs = range(self.last_complete + 1, self.last_run + 1)
        any_committed = any(
            self._after_run(number).last_complete == number for number in pending_runs
        )
        if any_committed or files.exists(self.spark, self._run_folder(before)):
            raise ConcurrentWriteError(
                f"Another job has written to {self.location} meanwhile"
            )

    def _mark_complete(self, run: str, note: str) -> None:
        files.create_text_file(
            self.spark, f"{run}/{_MARKER}{note and '-'}{quote(note, safe='')}", ""
        )


def _write(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(
        folder,
        partitionBy=PARTITION_COLUMN if PARTITION_COLUMN in rows.columns else None,
    )


def _filter_visible_names(names: list[str]) -> list[str]:
    return [name for name in names if not name.startswith(("_", "."))]
