"""Tests for streaming scan results into a database. Malformed reports are synthetic test data."""

from collections import Counter

import pytest
from pyspark.sql.types import StructType

from tests.support import (
    at,
    match,
    rows,
    write_table,
)
from vulnscope import read_warehouse
from vulnscope.sources import database
from vulnscope.sources.database import DatabaseTable


@pytest.fixture
def url(tmp_path):
    return f"jdbc:derby:{tmp_path}/database;create=true"


@pytest.fixture
def stream(tmp_path, url):
    """Return the arguments for a stream that reads one file per micro-batch."""
    return str(tmp_path / "arrivals"), url, str(tmp_path / "checkpoint"), 1


@pytest.fixture
def fetched(monkeypatch):
    """Track the number of rows fetched from each database table."""
    row_counts = Counter()
    original_fetch = DatabaseTable._fetch

    def fetch_spy(table, *args):
        df = original_fetch(table, *args)
        row_counts.update({table.name: df.count()})
        return df

    monkeypatch.setattr(DatabaseTable, "_fetch", fetch_spy)
    return row_counts


def deliver(tmp_path, file_index, records):
    return write_table(
        tmp_path / "arrivals" / f"{file_index}.parquet", "scan_attempts", records
    )


@pytest.mark.parametrize("kind", ["CLOB", "VARCHAR(999)"])
def test_name_lookup_returns_unique_exact_matches_despite_loose_collation(
    spark, url, kind, fetched, monkeypatch
):
    monkeypatch.setattr(database, "_ROWS_PER_CONNECTION", 3)
    expected_names = [
        "a",
        "a ",
        "a  ",
        "",
        "it's {é}",
        "x" * 255,
        "x" * 256,
        "𝄞" * 64,
        "b" + " " * 300,
    ]
    other_names = ["A", "a   ", "x" * 257, *(f"app-{n}" for n in range(500))]
    table = DatabaseTable(url, "images")
    schema = StructType.fromDDL("image_name string")
    database._transact(spark, table, [f'CREATE TABLE images ("image_name" {kind})'])
    table.append(spark.createDataFrame(zip(expected_names + other_names), schema))
    names_df = spark.createDataFrame(
        zip([*expected_names, "a", "absent", None]), schema
    )
    assert rows(table.read_named(names_df, schema)) == sorted(zip(expected_names))
    assert fetched["images"] < 30


def test_looks_up_keys_across_multiple_connections(spark, url, monkeypatch):
    monkeypatch.setattr(database, "_ROWS_PER_CONNECTION", 10)
    table = DatabaseTable(url, "numbers")
    ids_df = spark.range(100)
    table.append(ids_df)
    assert (
        rows(table.read_matching(ids_df.where("id % 3 = 0"), ids_df.schema))
        == rows(ids_df)[::3]
    )
