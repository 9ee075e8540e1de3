"""Test that streaming results are independent of batching and survive failures around commits."""

from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows_ignoring_new_ids,
    assert_same_rows,
    at,
    make_attempt,
    make_finding,
    make_image,
    make_listing,
    match,
    make_package,
    read_records,
    make_report,
    rows,
    rows_written_by_last_run,
    run_sql,
    make_scan,
    make_vulnerability,
    write_table,
    write_tables,
)
from vulnscope import Store
from vulnscope.plans import scanning, upkeep
from vulnscope.sources import files, warehouse
from vulnscope.sql_definitions import load_sql
from vulnscope.streaming import monitors, tables, timelines

MICROSECOND = timedelta(microseconds=1)


class StreamingDirs:
    """Input, output and checkpoint directories for a stream, with a helper to add input files."""

    def __init__(self, root):
        self.output = str(root / "output")
        self.checkpoint = str(root / "checkpoint")
        self.attempts = str(root / "scan_attempts")
        self.listings = str(root / "source_catalog")
        self._root, self._files = root, 0
        (root / "scan_attempts").mkdir()
        (root / "source_catalog").mkdir()

    def deliver(self, table, *batches):
        for records in batches:
            self._files += 1
            staged = Path(
                write_table(self._root / f"{self._files}.parquet", table, records)
            )
            (self._root / table / staged.name).hardlink_to(staged)


@pytest.fixture
def folders(tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "2")
    return StreamingDirs(tmp_path)


@pytest.fixture
def stop_twice(monkeypatch):
    """Run a job twice, injecting a failure just before a batch commit and then just after it."""
    mark_complete = Store._mark_complete

    def run_with_failures(job):
        for after_commit in (False, True):

            def inject_failure(store, run, note, after_commit=after_commit):
                is_batch = note.startswith("stream-")
                if after_commit or not is_batch:
                    mark_complete(store, run, note)
                if is_batch:
                    raise RuntimeError("stopped by the test")

            with monkeypatch.context() as patch:
                patch.setattr(Store, "_mark_complete", inject_failure)
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    job()

    return run_with_failures


def test_streaming_ingestion_matches_batch_ingestion(
    spark, awkward_dir, folders, stop_twice
):
    def job():
        return tables.ingest_scan_stream(
            spark, folders.attempts, awkward_dir, folders.checkpoint, folders.output, 1
        )

    attempts = read_records(awkward_dir, "scan_attempts")
    folders.deliver("scan_attempts", attempts[150:], attempts[:80], attempts[60:170])
    stop_twice(job)
    expected = run_sql(awkward_dir, load_sql("ingest_scan_attempts"))
    for _ in range(2):
        assert_same_rows(job(), expected)
        # One run for the initial table partitioning, plus one per micro-batch.
        assert len(Store.open(spark, folders.output).notes) == 4

    quarantine = Store.open(spark, folders.output).read("quarantine")
    outcomes = rows(run_sql(awkward_dir, load_sql("classify_attempts")))
    assert rows(quarantine, "image_name", "attempted_at", "reject_reason") == [
        (name, time, reason) for name, time, _, reason in outcomes if reason
    ]


def test_streaming_catalog_upsert_matches_batch_merge(
    spark, awkward_dir, folders, stop_twice
):
    def job():
        return tables.stream_catalog_upsert(
            spark, folders.listings, awkward_dir, folders.checkpoint, folders.output, 1
        )

    listings = read_records(awkward_dir, "source_catalog")
    folders.deliver("source_catalog", listings[::3])
    initial_ids = rows(job(), "image_name", "image_id")
    folders.deliver("source_catalog", listings[1::3], listings[2::3])
    stop_twice(job)
    merged = job()
    expected = run_sql(awkward_dir, load_sql("merged_images")).select(merged.columns)
    assert_same_rows_ignoring_new_ids(merged, expected, awkward_dir, "images")
    assert set(initial_ids) <= set(rows(merged, "image_name", "image_id"))


def test_hourly_outcomes_handle_late_and_duplicate_attempts(
    spark, tmp_path, folders, stop_twice
):
    location = write_tables(tmp_path / "tables", images=[make_image(1, "a")])

    def job():
        return monitors.stream_hourly_outcomes(
            spark, folders.attempts, location, folders.output, folders.checkpoint, 1
        )

    assert job().isEmpty()
    report = make_report(match("V1"), match("V1"))
    on_the_hour = make_attempt("a", at(60), report)
    folders.deliver(
        "scan_attempts",
        [
            on_the_hour,
            make_attempt("a", at(60) - MICROSECOND, report),
            make_attempt("b", at(61), report),
        ],
        [
            on_the_hour,
            make_attempt("a", at(119), '{"note": 1}'),
            make_attempt("a", at(-600_000), pull=1),
        ],
    )
    stop_twice(job)
    assert rows(job()) == [
        (at(-600_000), "download_failed", 1, 0),
        (at(0), "success", 1, 2),
        (at(60), "rejected", 1, 0),
        (at(60), "success", 2, 2),
    ]


def test_vulnerability_reach_matches_full_aggregation(
    spark, awkward_dir, folders, stop_twice
):
    def job():
        return monitors.stream_vulnerability_reach(
            spark, folders.attempts, folders.output, folders.checkpoint, 1
        )

    attempts = read_records(awkward_dir, "scan_attempts")
    folders.deliver("scan_attempts", attempts[100:], attempts[:140])
    stop_twice(job)
    matches_by_advisory = defaultdict(list)
    for name, time, _, advisory, *_ in rows(
        run_sql(awkward_dir, load_sql("flatten_matches"))
    ):
        matches_by_advisory[advisory].append((time, name))
    assert rows(job()) == sorted(
        (
            advisory,
            len(matches),
            len({name for _, name in matches}),
            min(matches)[0],
            max(matches)[0],
        )
        for advisory, matches in matches_by_advisory.items()
        if advisory is not None
    )


def test_each_alert_is_emitted_once_in_its_first_batch(
    spark, tmp_path, folders, stop_twice
):
    location = write_tables(
        tmp_path / "tables",
        images=[make_image(1, "a", publisher="p", pull_count=3), make_image(2, "b")],
        vulnerabilities=[make_vulnerability(1, "Low", "known")],
        image_vulnerabilities=[make_finding(1, 1, 99)],
    )

    def job():
        return monitors.stream_critical_alerts(
            spark, folders.attempts, location, folders.output, folders.checkpoint, 1
        )

    match_without_package = {"vulnerability": {"id": "fresh", "severity": "CRITICAL"}}
    other_matches = (
        match("known", "Critical"),
        match("padded", "Critical "),
        match(None, "Critical"),
    )
    report = make_report(
        match_without_package, match("fresh", "critical"), *other_matches
    )
    folders.deliver(
        "scan_attempts",
        [make_attempt("a", at(1), report), make_attempt("unlisted", at(1), report)],
    )
    assert rows(job()) == [("a", "fresh", "p", 3)]
    folders.deliver(
        "scan_attempts",
        [make_attempt("a", at(2), report), make_attempt("b", at(0), report)],
    )
    stop_twice(job)
    assert rows(job()) == [
        ("a", "fresh", "p", 3),
        ("b", "fresh", None, None),
        ("b", "known", None, None),
    ]


def test_late_failure_merges_two_bursts(spark, folders, stop_twice):
    def job():
        return timelines.stream_failure_bursts(
            spark, folders.attempts, folders.output, folders.checkpoint, 1
        )

    def make_failure(name, time):
        return make_attempt(name, time, pull=1)

    isolated_failures = [
        make_failure("plain", at(0)),
        make_failure("/x", at(30) + MICROSECOND),
    ]
    team_attempts = [
        make_failure("team/a", at(10)),
        make_failure("team/a", at(70)),
        make_attempt("team/a", at(40)),
    ]
    folders.deliver("scan_attempts", isolated_failures + team_attempts)
    assert len(rows(job())) == 4
    folders.deliver(
        "scan_attempts", [make_failure("team/b/c", at(40)), team_attempts[0]]
    )
    stop_twice(job)
    assert rows(job()) == [
        ("", at(0), at(0), 1, 1),
        ("", at(30) + MICROSECOND, at(30) + MICROSECOND, 1, 1),
        ("team", at(10), at(70), 3, 2),
    ]


def test_scan_lag_matches_pushes_to_attempts_in_any_arrival_order(
    spark, folders, stop_twice
):
    def job():
        return timelines.stream_scan_lag(
            spark,
            folders.listings,
            folders.attempts,
            folders.output,
            folders.checkpoint,
            1,
        )

    def make_push(name, time):
        return make_listing(name, updated_at=time)

    folders.deliver(
        "scan_attempts", [make_attempt("a", at(50)), make_attempt("b", at(5), pull=1)]
    )
    folders.deliver(
        "source_catalog",
        [make_push("a", at(0)), make_push("a", None), make_push(None, at(0))],
    )
    assert rows(job()) == [("a", at(0), at(50), 3000)]
    folders.deliver("scan_attempts", [make_attempt("a", at(2) - MICROSECOND)])
    folders.deliver(
        "source_catalog",
        [make_push("a", at(n)) for n in (0, 1, 51)] + [make_push("b", at(5))],
    )
    stop_twice(job)
    assert rows(job()) == [
        ("a", at(0), at(2) - MICROSECOND, 119),
        ("a", at(1), at(2) - MICROSECOND, 59),
        ("a", at(51), None, None),
        ("b", at(5), at(5), 0),
    ]


def test_small_batch_reads_and_writes_only_affected_partitions(
    spark, tmp_path, folders, rows_read
):
    location = write_tables(
        tmp_path / "tables",
        images=[
            make_image(n, status="success" if n % 2 else "pending") for n in range(5000)
        ],
        vulnerabilities=[make_vulnerability(1)],
        packages=[make_package(1, "zlib")],
        image_vulnerabilities=[
            make_finding(n, v, 1) for n in range(5000) for v in (1, 77_777)
        ],
        scan_metadata=[make_scan(n, at(-9)) for n in range(5000)],
    )
    upkeep.partition_tables(spark, location, folders.output)
    rows_read.clear()

    report = make_report(match("V1"), match("V2"))
    folders.deliver("scan_attempts", [make_attempt("team/app-2", at(2), report)])
    paths = folders.attempts, folders.output, folders.checkpoint
    tables.start_scan_stream(spark, *paths).awaitTermination()
    assert 0 < rows_read["image_vulnerabilities"] < 10_000 / 12
    assert 0 < rows_read["scan_metadata"] < 5000 / 12

    written = rows_written_by_last_run(folders.output)
    # The image's bucket is read twice: once for the lookup and once for the rewrite.
    assert rows_read["images"] / 2 == written.pop("images.partitions") < 5000 / 12
    assert written == {
        "vulnerabilities.added": 1,
        "image_vulnerabilities.added": 1,
        "scan_metadata.added": 1,
    }
    stored = warehouse.read_warehouse(spark, folders.output)
    assert rows(stored.images.groupBy("download_status").count()) == [
        ("pending", 2499),
        ("success", 2501),
    ]
    # The orphaned id in the findings is not reused, even though the batch did not scan for it.
    assert max(rows(stored.vulnerabilities, "vulnerability_id")) > (77_777,)


def test_small_catalog_batch_reads_only_affected_partitions(
    spark, tmp_path, folders, rows_read
):
    location = write_tables(
        tmp_path / "tables",
        images=[make_image(n) for n in range(5000)],
        image_vulnerabilities=[make_finding(n, 1, 1) for n in (1, 99_999)],
    )
    upkeep.partition_tables(spark, location, folders.output)
    rows_read.clear()
    folders.deliver(
        "source_catalog", [make_listing("new/one")], [make_listing("new/two")]
    )
    paths = folders.listings, folders.output, folders.checkpoint
    merged = tables.stream_catalog_upsert(spark, *paths, files_per_batch=1)
    # Each batch reads one bucket twice, and the returned result reads the full table.
    assert (
        rows_read["images"] - 5002 < 4 * 5000 / 12
        and not rows_read["image_vulnerabilities"]
    )
    (first_id,), (second_id,) = rows(
        merged.where("image_name LIKE 'new/%'"), "image_id"
    )
    assert 99_999 < first_id < second_id


def test_alerts_scan_unpartitioned_tables_once_then_prune_partitions(
    spark, tmp_path, folders, rows_read
):
    location = write_tables(
        tmp_path / "tables",
        images=[make_image(n) for n in range(5000)],
        vulnerabilities=[make_vulnerability(1)],
        image_vulnerabilities=[make_finding(n, 1, 1) for n in range(1, 5000)],
    )
    files_before = sorted(Path(location).iterdir())
    args = folders.attempts, location, folders.output, folders.checkpoint, 1
    assert monitors.stream_critical_alerts(spark, *args).isEmpty() and not rows_read

    report = make_report(match("V1", "Critical"))
    folders.deliver(
        "scan_attempts",
        *[[make_attempt(f"team/app-{n}", at(n), report)] for n in range(3)],
    )
    alerts = monitors.stream_critical_alerts(spark, *args)
    assert rows(alerts, "image_name", "vulnerability_name") == [("team/app-0", "V1")]
    for table in "images", "image_vulnerabilities":
        assert 0 < rows_read[table] - 5000 < 3 * 5000 / 12
    assert sorted(Path(location).iterdir()) == files_before


def test_small_batch_rewrites_only_affected_scan_lag_partition(spark, folders):
    args = folders.listings, folders.attempts, folders.output, folders.checkpoint
    folders.deliver(
        "source_catalog",
        [make_listing(f"app-{n}", updated_at=at(0)) for n in range(5000)],
    )
    timelines.stream_scan_lag(spark, *args)
    folders.deliver("scan_attempts", [make_attempt("app-7", at(1))])
    assert timelines.stream_scan_lag(spark, *args).count() == 5000
    written = rows_written_by_last_run(folders.output)
    assert written.pop("scan_lag.partitions") < 5000 / 12
    assert written == {"scan_lag_events.added": 1}


def test_batch_does_not_list_previous_run_directories(spark, folders, monkeypatch):
    listed_dirs, list_names = [], files.list_names
    monkeypatch.setattr(
        files,
        "list_names",
        lambda *args: listed_dirs.append(args[1]) or list_names(*args),
    )
    folders.deliver(
        "scan_attempts", *[[make_attempt("team/a", at(n), pull=1)] for n in range(3)]
    )
    paths = folders.attempts, folders.output, folders.checkpoint
    bursts = timelines.stream_failure_bursts(spark, *paths, files_per_batch=1)
    assert rows(bursts) == [("team", at(0), at(2), 3, 1)]
    # Each run directory is listed at the start and end of its run, and each table directory once.
    listing_counts = Counter(
        path.partition(f"{folders.output}/")[2] for path in listed_dirs
    )
    assert {name: n for name, n in listing_counts.items() if n > 1} == {
        f"run-0000000{number}": 2 for number in (1, 2, 3)
    }


@pytest.fixture
def backlog_dir(tmp_path):
    images = [make_image(n, name, pull_count=9 - n) for n, name in enumerate("abcd")]
    return write_tables(tmp_path / "tables", images=images)


def claim_one(spark, location, claim_id=None):
    claimed = scanning.claim_scan_batch(
        spark, location, batch_size=1, claim_id=claim_id
    )
    return rows(claimed, "image_name")


def read_image_states(spark, location):
    states = scanning.claimed_image_states(spark, location)
    return rows(
        states, "image_name", "download_status", "findings", "scans", "claim_round"
    )


def test_images_can_be_claimed_while_stream_is_active(spark, backlog_dir, folders):
    paths = folders.attempts, backlog_dir, folders.checkpoint, folders.output
    folders.deliver(
        "scan_attempts", [make_attempt("a", at(1), make_report(match("V1")))]
    )
    stream = tables.start_scan_stream(spark, *paths, poll_seconds=0)
    try:
        stream.processAllAvailable()
        assert claim_one(spark, folders.output, "first") == [("b",)]
        assert claim_one(spark, folders.output, "second") == [("c",)]
        folders.deliver(
            "scan_attempts",
            [make_attempt("b", at(2), make_report(match("V1"), match("V2")))],
        )
        while len(Store.open(spark, folders.output).notes) < 5:
            stream.processAllAvailable()
        assert stream.isActive
    finally:
        stream.stop()
    assert claim_one(spark, folders.output, "first") == [("b",)]
    assert read_image_states(spark, folders.output) == [
        ("a", "success", 1, 1, None),
        ("b", "success", 2, 1, 1),
        ("c", "in_progress", 0, 0, 2),
        ("d", "pending", 0, 0, None),
    ]


@pytest.mark.parametrize("tries", [1, 2])
def test_batch_does_not_overwrite_concurrent_claim(
    spark, backlog_dir, folders, monkeypatch, tries
):
    def job():
        paths = folders.attempts, backlog_dir, folders.checkpoint, folders.output
        tables.ingest_scan_stream(spark, *paths)

    def ingest_with_concurrent_claim(*args, ingest_changes=tables.ingest_changes):
        changes = ingest_changes(*args)
        claim_one(spark, folders.output, "the only one")
        return changes

    folders.deliver(
        "scan_attempts", [make_attempt("b", at(1), make_report(match("V1")))]
    )
    monkeypatch.setattr(tables, "ingest_changes", ingest_with_concurrent_claim)
    monkeypatch.setattr(Store.commit_once, "__defaults__", (tries,))
    if tries == 1:
        with pytest.raises(StreamingQueryException, match="Another job has written"):
            job()
        assert warehouse.read_warehouse(spark, folders.output).findings.isEmpty()
    job()
    assert read_image_states(spark, folders.output)[:3] == [
        ("a", "in_progress", 0, 0, 1),
        ("b", "success", 1, 1, None),
        ("c", "pending", 0, 0, None),
    ]


def test_readers_see_complete_batch_before_stream_finishes(
    spark, tmp_path, folders, stop_twice
):
    location = write_tables(tmp_path / "tables", images=[make_image(1, "a")])
    folders.deliver(
        "scan_attempts", [make_attempt("a", at(9), make_report(match("V1")))]
    )
    paths = folders.attempts, location, folders.checkpoint, folders.output
    stop_twice(lambda: tables.ingest_scan_stream(spark, *paths))
    stored = warehouse.read_warehouse(spark, folders.output)
    assert (
        rows(stored.images, "last_scanned")
        == rows(stored.scans, "scanned_at")
        == [(at(9),)]
    )


@pytest.mark.parametrize(
    "job", [monitors.stream_hourly_outcomes, monitors.stream_critical_alerts]
)
def test_skewed_image_key_is_aggregated_before_joins(
    spark, tmp_path, folders, configure, monkeypatch, job
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    location = write_tables(
        tmp_path / "tables", images=[make_image(n) for n in range(50)]
    )
    report = make_report(match("V1", "Critical"))
    names = [f"team/app-{n % 2 * n}" for n in range(50)]
    folders.deliver(
        "scan_attempts",
        [make_attempt(name, at(n), report) for n, name in enumerate(names)],
    )
    dataframe_cls = type(spark.range(0))
    hot_key_counts = []

    def join_spy(left, right, on, *how, join=dataframe_cls.join):
        assert not left.isStreaming
        if on == "image_name":
            hot_key_counts.extend(
                df.where("image_name = 'team/app-0'").count() for df in (left, right)
            )
        return join(left, right, on, *how)

    monkeypatch.setattr(dataframe_cls, "join", join_spy)
    job(spark, folders.attempts, location, folders.output, folders.checkpoint)
    assert set(hot_key_counts) == {1}


def test_job_preserves_session_config(spark, awkward_dir, folders):
    conf_before = spark.conf.getAll
    folders.deliver("scan_attempts", [make_attempt("a", at(0), make_report())])
    args = folders.attempts, awkward_dir, folders.output, folders.checkpoint
    monitors.stream_hourly_outcomes(spark, *args)
    assert spark.conf.getAll == conf_before
    assert len(list(Path(folders.checkpoint).glob("state/0/[0-9]*"))) == 2
