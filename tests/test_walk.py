"""Test recursive file listing and reading on the executors."""

import os
from collections import Counter

import pytest
from pyarrow import fs

from tests.support import (
    at,
    make_image,
    match,
    make_report,
    rows,
    create_writable_location,
    write_tables,
)
from tests.test_sources import write_report_files
from vulnscope.plans import ingestion
from vulnscope.sources import walk
from vulnscope.sources.walk import FileTree


def write_files(root, contents):
    for path, content in contents.items():
        (root / path[1:]).parent.mkdir(parents=True, exist_ok=True)
        (root / path[1:]).write_bytes(content)


def test_walk_handles_wide_and_deep_trees_and_special_characters(spark, tmp_path):
    contents = {f"/{a}/{b}/r.json": b"x" * a for a in range(6) for b in range(6)}
    contents |= {
        "/deep" * 30 + "/r.json": b"deep",
        "/a b%20+é?#*.json/[x].json": b"\xff",
    }
    skipped = dict.fromkeys(
        ["/_temporary/r.json", "/0/.r.json", "/0/r.json.part"], b"no"
    )
    root = tmp_path / "a tree %41"
    write_files(root, contents | skipped)
    (root / "nothing here").mkdir()

    tree = FileTree.at(spark, str(root))
    listing = tree.walk(spark, ".json")
    assert rows(listing) == sorted(
        (path, len(content), (root / path[1:]).stat().st_mtime_ns)
        for path, content in contents.items()
    )
    assert rows(tree.read(listing)) == sorted(contents.items())
    stale_listing = spark.createDataFrame([("/gone.json", 5, 0)], listing.schema)
    assert tree.read(stale_listing).isEmpty()


def test_large_directory_is_listed_in_batches(spark, tmp_path, monkeypatch):
    class BatchLimitedFileSystem(fs.LocalFileSystem):
        def get_file_info(self, paths):
            assert len(paths) <= 7
            return super().get_file_info(paths)

        def __reduce__(self):
            return BatchLimitedFileSystem, ()

    monkeypatch.setattr(walk, "_ENTRIES_PER_BATCH", 7)
    paths = [f"/{n}.json" for n in range(100)] + [f"/{n}/r.json" for n in range(23)]
    write_files(tmp_path, dict.fromkeys(paths, b""))
    tree = FileTree(str(tmp_path), BatchLimitedFileSystem(), str(tmp_path))
    assert rows(tree.walk(spark), "path") == sorted(zip(paths))


def test_empty_directory_has_no_reports_and_missing_directory_raises(spark, tmp_path):
    assert ingestion.inspect_report_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        ingestion.inspect_report_files(spark, str(tmp_path / "missing"))


def recording_filesystem(log_path):
    """Return a local file system that logs the PID and path of each listing and file open."""
    local_fs = fs.LocalFileSystem()

    def log_access(path):
        with open(log_path, "a") as log_file:
            print(os.getpid(), path, file=log_file)

    methods = dict.fromkeys(fs.FileSystemHandler.__abstractmethods__) | {
        "get_type_name": lambda _: "watched",
        "get_file_info_selector": lambda _, selector: log_access(selector.base_dir)
        or local_fs.get_file_info(selector),
        "open_input_stream": lambda _, path: log_access(path)
        or local_fs.open_input_stream(path),
    }
    return fs.PyFileSystem(type("WatchedDisk", (fs.FileSystemHandler,), methods)())


def test_ingestion_accesses_each_path_once_and_only_on_executors(spark, tmp_path):
    # The truncated and empty reports are synthetic test cases.
    reports = [make_report(match("V1")).encode(), b'{"matches": [', b""] * 8
    reports_dir = tmp_path / "reports"
    log_path = tmp_path / "log"
    write_report_files(
        spark, reports_dir, {("a", at(n)): report for n, report in enumerate(reports)}
    )
    write_report_files(spark, reports_dir / "again", {("a", at(0)): reports[0]})
    location = create_writable_location(
        spark, write_tables(tmp_path / "tables", images=[make_image(1, "a")])
    )

    tree = FileTree(
        str(reports_dir), recording_filesystem(str(log_path)), str(reports_dir)
    )
    states = ingestion.ingest_report_files(spark, tree, location)
    assert rows(states, "files", "rejected_files", "scans") == [(25, 16, 8)]
    pids, paths = zip(
        *[line.split(" ", 1) for line in log_path.read_text().splitlines()]
    )
    assert Counter(paths) == Counter(map(str, [reports_dir, *reports_dir.rglob("*")]))
    assert str(os.getpid()) not in pids
