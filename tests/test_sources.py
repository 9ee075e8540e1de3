"""Test the table store, report files, JDBC tables and the shared checkpoint directory."""

import re
import shutil
from collections import defaultdict
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from tests.samples import TEXTS
from tests.support import (
    assert_same_rows,
    at,
    make_image,
    match,
    count_parquet_rows,
    explain_plan,
    make_report,
    rows,
    make_scan,
    create_writable_location,
    write_tables,
)
from vulnscope import Store, read_warehouse, session, write_warehouse
from vulnscope.plans import ingestion, publishing
from vulnscope.plans.audit import refresh_audit
from vulnscope.sources import database
from vulnscope.sources import store as store_module
from vulnscope.sources.database import DatabaseTable, Insert, Merge, write_atomically
from vulnscope.sources.inputs import catalog_path, read_catalog
from vulnscope.sources.report_files import report_file_path
from vulnscope.sources.store import (
    Changes,
    ConcurrentWriteError,
    MissingTableError,
    PartitionOverwrite,
    StoreError,
)
from vulnscope.sources.warehouse import IncompleteWarehouseError


def read_values(store, table="numbers"):
    return [value for (value,) in rows(store.read(table))]


def test_appended_rows_are_readable_after_relocating_store(spark, tmp_path):
    store = Store.open(spark, str(tmp_path / "here")).write(numbers=spark.range(2))
    store.commit(Changes(append={"numbers": spark.range(2, 4)}), "batch 7/9")
    new_location = str(shutil.copytree(tmp_path / "here", tmp_path / "over there"))
    relocated_store = Store.open(spark, new_location)
    assert (relocated_store.notes, read_values(relocated_store)) == (
        ("", "batch 7/9"),
        [0, 1, 2, 3],
    )
    assert all("over there" in folder for folder in relocated_store.tables["numbers"])


def test_partition_overwrite_replaces_all_rows_in_partition(spark, tmp_path):
    def make_df(*records):
        return spark.createDataFrame(records, "value int, partition string")

    store = Store.open(spark, str(tmp_path)).write(
        numbers=make_df((1, "a"), (2, "b"), (3, "c"))
    )
    store = store.commit(Changes(append={"numbers": make_df((4, "a"), (5, "b"))}))
    store = store.commit(
        Changes(overwrite={"numbers": PartitionOverwrite("bc", make_df((6, "b")))})
    )
    store = store.commit(Changes(append={"numbers": make_df((7, "c"))}))
    for snapshot in store, Store.open(spark, str(tmp_path)):
        assert read_values(snapshot) == [1, 4, 6, 7]
        assert rows(snapshot.read("numbers", only=["b", "c"])) == [(6,), (7,)]
    assert count_parquet_rows(*store.folders("numbers")) == 4

    with pytest.raises(StoreError, match="partitions that were not read"):
        store.commit(
            Changes(overwrite={"numbers": PartitionOverwrite("b", make_df((8, "a")))})
        )
    assert read_values(Store.open(spark, str(tmp_path))) == [1, 4, 6, 7]


def test_stale_writer_is_rejected_before_writing(spark, tmp_path):
    stale_store = Store.open(spark, str(tmp_path)).write(numbers=spark.range(1))
    stale_store.write(numbers=spark.range(2))
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(ConcurrentWriteError):
        stale_store.write(others=spark.range(3))
    assert set(tmp_path.rglob("*")) == paths_before
    assert read_values(stale_store.refreshed().write(others=spark.range(3))) == [0, 1]


@pytest.mark.parametrize("later_begins_in_time", [True, False])
def test_one_of_two_concurrent_writers_fails(
    spark, tmp_path, monkeypatch, later_begins_in_time
):
    first_writer = Store.open(spark, str(tmp_path))
    later_writers = []

    def write_then_open_second_writer(*args, write=store_module._write):
        monkeypatch.undo()
        write(*args)
        later_writers.append(Store.open(spark, str(tmp_path)))
        if later_begins_in_time:
            later_writers[0].write(numbers=spark.range(2))

    monkeypatch.setattr(store_module, "_write", write_then_open_second_writer)
    with pytest.raises(ConcurrentWriteError):
        first_writer.write(numbers=spark.range(1))
        later_writers[0].write(numbers=spark.range(2))
    latest_store = Store.open(spark, str(tmp_path))
    assert (len(latest_store.notes), read_values(latest_store)) == (
        1,
        [0, 1] if later_begins_in_time else [0],
    )


def test_failed_commit_leaves_no_visible_changes(spark, tmp_path):
    store = Store.open(spark, str(tmp_path)).write(numbers=spark.range(1))
    failing_df = spark.range(1).select(raise_error("stopped").cast("int").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.write(numbers=spark.range(5), others=failing_df)
    assert read_values(Store.open(spark, str(tmp_path))) == [0]
    with pytest.raises(MissingTableError):
        Store.open(spark, str(tmp_path)).read("others")
    assert read_values(
        Store.open(spark, str(tmp_path)).write(numbers=spark.range(2))
    ) == [0, 1]


def test_updating_plain_parquet_tables_requires_separate_target(spark, tmp_path):
    data_dir = write_tables(tmp_path, images=[make_image(1)])
    with pytest.raises(StoreError, match="another target"):
        Store.for_update(spark, data_dir)
    target_warehouse = read_warehouse(
        spark, create_writable_location(spark, data_dir), verify=True
    )
    assert rows(target_warehouse.images, "image_id") == [(1,)]


def test_snapshot_preserves_values_and_is_queryable_with_sql(
    spark, awkward_dir, tmp_path
):
    publishing.warehouse_snapshot(spark, awkward_dir, str(tmp_path))
    for name, expected_df in read_warehouse(spark, awkward_dir).tables().items():
        assert_same_rows(spark.sql(f"SELECT * FROM {name}"), expected_df)
        assert all(str(tmp_path) in file for file in spark.table(name).inputFiles())


def test_snapshot_with_missing_table_or_column_is_rejected(
    spark, awkward_dir, tmp_path
):
    images = pq.read_table(f"{awkward_dir}/images.parquet").drop_columns("publisher")
    pq.write_table(images, tmp_path / "images.parquet")
    with pytest.raises(
        IncompleteWarehouseError, match="images.publisher.*table packages"
    ):
        read_warehouse(spark, str(tmp_path), verify=True)
    with pytest.raises(MissingTableError):
        write_warehouse(read_warehouse(spark, str(tmp_path)), str(tmp_path / "copy"))


def write_report_files(spark, reports_dir, contents):
    keys_df = spark.createDataFrame(
        list(contents), "image_name string, attempted_at timestamp_ntz"
    )
    for name, timestamp, path in keys_df.withColumn(
        "path", report_file_path()
    ).collect():
        Path(reports_dir, path).parent.mkdir(parents=True, exist_ok=True)
        Path(reports_dir, path).write_bytes(contents[name, timestamp])


def test_report_file_path_round_trips_names_and_timestamps(spark, tmp_path):
    names = TEXTS + [
        "a/b/c",
        "_x",
        ".",
        "..",
        "a+b %2F*",
        "x@2025.json",
        "{a,b}=:",
        "é" * 300,
    ]
    timestamps = [at(0), datetime(2024, 3, 10, 2, 30, 0, 120)]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 999999))
    report_bytes = make_report(match("é"), match("V2"), size=2**40).encode()
    contents = {
        (name, timestamp): report_bytes for name in names for timestamp in timestamps
    }
    write_report_files(spark, tmp_path / "image-reports", contents)
    files_df = ingestion.inspect_report_files(spark, str(tmp_path / "image-reports"))
    assert rows(files_df) == sorted(
        (*key, len(report_bytes), True, 2**40, 2) for key in contents
    )


def test_invalid_report_files_are_tracked(spark, tmp_path):
    # The truncated, non-UTF-8 and empty files are synthetic.
    valid_report = make_report(match("V1"), size=5).encode()
    contents = {
        "a": valid_report,
        "b": valid_report[:-9],
        "c": b'{"note": "\xff"}',
        "d/e +%": b"",
        "unlisted": valid_report,
    }
    reports_dir = tmp_path / "the reports"
    write_report_files(
        spark,
        reports_dir,
        {(name, at(1)): content for name, content in contents.items()},
    )
    (reports_dir / "stray.json").write_bytes(valid_report)
    files_df = ingestion.inspect_report_files(spark, str(reports_dir))
    assert rows(files_df.where("file_bytes = 0")) == [
        ("d/e +%", at(1), 0, False, None, None)
    ]

    images = [
        make_image(*id_and_name)
        for id_and_name in enumerate(["a", "b", "c", "d/e +%", "idle"])
    ]
    location = create_writable_location(
        spark, write_tables(tmp_path / "tables", images=images)
    )
    states_df = ingestion.ingest_report_files(spark, str(reports_dir), location)
    assert rows(
        states_df,
        "image_name",
        "files",
        "rejected_files",
        "download_status",
        "findings",
    ) == [
        ("a", 1, 0, "success", 1),
        ("b", 1, 1, "pending", 0),
        ("c", 1, 1, "pending", 0),
        ("d/e +%", 1, 1, "pending", 0),
        ("idle", 0, 0, "pending", 0),
        ("unlisted", 1, 1, None, 0),
    ]
    store = Store.open(spark, location)
    assert rows(
        store.read("quarantine"), "image_name", "report_json", "reject_reason"
    ) == [
        ("b", valid_report[:-9].decode(), "invalid_json"),
        ("c", None, "invalid_json"),
        ("d/e +%", "", "invalid_json"),
        ("unlisted", valid_report.decode(), "unknown_image"),
    ]
    assert [Path(path).name for path, _ in rows(store.read("unattributed_files"))] == [
        "stray.json"
    ]
    ((undecodable_path,),) = rows(
        store.read("quarantine").where("report_json IS NULL"), "report_path"
    )
    assert Path(undecodable_path.removeprefix("file:")).read_bytes() == contents["c"]

    write_report_files(spark, reports_dir, {("a", at(2)): valid_report})
    backlog_df = ingestion.report_file_backlog(spark, str(reports_dir), location)
    assert rows(backlog_df, "image_name", "state") == [
        ("a", "stored"),
        ("a", "unstored"),
        *[(name, "quarantined") for name in ("b", "c", "d/e +%", "unlisted")],
        (None, "unattributed"),
    ]


@pytest.fixture
def url(tmp_path):
    """Return the JDBC URL of a per-test, in-memory Derby database."""
    return f"jdbc:derby:memory:{tmp_path.name};create=true"


@pytest.fixture
def databases(spark, awkward_dir, url):
    """Return a crawler table loaded with the edge-case catalog and an audit table not yet created."""
    crawler_table = DatabaseTable(url, "listings", connections=3)
    crawler_table.append(read_catalog(spark, catalog_path(awkward_dir)))
    return crawler_table, DatabaseTable(url, "images", connections=3)


def test_partitioned_jdbc_read_returns_each_row_once(spark, awkward_dir, databases):
    fetched_df = read_catalog(spark, databases[0])
    assert_same_rows(fetched_df, read_catalog(spark, catalog_path(awkward_dir)))
    dated_df = fetched_df.where("created_at IS NOT NULL")
    assert dated_df.select(spark_partition_id()).distinct().count() == 3


def test_outliers_do_not_skew_jdbc_partitions(spark, url):
    outliers = [-(2**63), 2**63 - 1, 2**40, None]
    source_df = spark.createDataFrame(zip([*range(1000), *outliers]), "n bigint")
    table = DatabaseTable(url, "numbers", connections=4)
    table.append(source_df)
    fetched_df = table.read(spark, source_df.schema, "n")
    assert_same_rows(fetched_df, source_df)
    assert max(rows(fetched_df.groupBy(spark_partition_id()).count(), "count")) < (380,)


def test_task_retry_does_not_duplicate_rows(spark, url, monkeypatch):
    table = DatabaseTable(url, "numbers")
    original_append = DatabaseTable.append
    tables_with_duplicates = []

    def append_with_duplicates_once(target, df):
        original_append(target, df)
        if not tables_with_duplicates and not df.isEmpty():
            tables_with_duplicates.append(target.name)
            original_append(target, df.limit(2))

    monkeypatch.setattr(DatabaseTable, "append", append_with_duplicates_once)
    write_atomically(Insert(table, spark.range(5)))
    assert tables_with_duplicates and rows(spark.read.jdbc(url, "numbers")) == [
        *zip(range(5))
    ]
    user_tables_query = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t"
    assert rows(spark.read.jdbc(url, user_tables_query)) == [("NUMBERS",)]


def test_failed_write_rolls_back_all_tables(spark, url):
    first_table = DatabaseTable(url, "one")
    second_table = DatabaseTable(url, "other")
    columns = "id BIGINT PRIMARY KEY, label VARCHAR(9)"
    ddl_statements = [
        f"CREATE TABLE {table.name} ({columns})"
        for table in (first_table, second_table)
    ]
    database._transact(spark, first_table, ddl_statements)
    old_df, new_df = (
        spark.range(1).withColumn("label", lit(label)) for label in ("old", "new")
    )
    write_atomically(Insert(first_table, old_df), Insert(second_table, old_df))
    with pytest.raises(Exception, match="duplicate key"):
        write_atomically(
            Merge(first_table, new_df, ["label"]), Insert(second_table, new_df)
        )
    assert rows(spark.read.jdbc(url, "one")) == [(0, "old")]


@pytest.fixture
def fetched(monkeypatch):
    """Record the columns and row count of each fetch, keyed by database table."""
    fetches = defaultdict(list)
    original_fetch = DatabaseTable._fetch

    def record_fetch(table, *args):
        result_df = original_fetch(table, *args)
        (read_schema,) = re.findall(
            r"ReadSchema: struct<(.*)>", explain_plan(result_df)
        )
        fetches[table.name].append(
            (set(re.findall(r"(\w+):", read_schema)), result_df.count())
        )
        return result_df

    monkeypatch.setattr(DatabaseTable, "_fetch", record_fetch)
    return fetches


@pytest.fixture
def statements(monkeypatch):
    """Record all SQL statements that modify a database."""
    recorded = []
    original_transact = database._transact
    monkeypatch.setattr(
        database,
        "_transact",
        lambda *args: recorded.extend(args[2]) or original_transact(*args),
    )
    return recorded


def test_merge_does_not_overwrite_concurrent_insert_with_same_key(spark, url):
    table = DatabaseTable(url, "labels")
    table.append(spark.createDataFrame([(1, "theirs")], "id bigint, label string"))
    table.create_index(spark, ["id"], unique=True)
    incoming_df = spark.createDataFrame(
        [(1, "ours", True)], "id bigint, label string, is_new boolean"
    )
    with pytest.raises(Exception, match="duplicate key"):
        write_atomically(Merge(table, incoming_df, ["label"], is_new="is_new"))
    assert rows(spark.read.jdbc(url, "labels")) == [(1, "theirs")]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert session.new_scratch_path(spark, "work").startswith(f"{checkpoint_dir}/work-")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
