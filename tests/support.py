"""Helpers for building small test tables and comparing results."""

import json
import math
import os
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from vulnscope.schemas import (
    ADVISORY_RANGES_SCHEMA,
    SCAN_ATTEMPTS_SCHEMA,
    SEVERITY_COUNTERS,
    SOURCE_CATALOG_SCHEMA,
    WAREHOUSE_SCHEMAS,
)
from vulnscope.session import run_concurrently
from vulnscope.sources.store import Store

SCHEMAS = {
    "source_catalog": SOURCE_CATALOG_SCHEMA,
    "scan_attempts": SCAN_ATTEMPTS_SCHEMA,
    "advisory_ranges": ADVISORY_RANGES_SCHEMA,
    **WAREHOUSE_SCHEMAS,
}


def sample_data_dir(name):
    """Return the path of the named sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def at(minutes):
    """Return the timestamp `minutes` minutes after 2025-01-01 00:00."""
    return datetime(2025, 1, 1) + timedelta(minutes=minutes)


def make_image(image_id, name=None, status="pending", **columns):
    return {
        "image_id": image_id,
        "image_name": f"team/app-{image_id}" if name is None else name,
        "download_status": status,
        "is_scanned": status not in ("pending", "in_progress"),
        **columns,
    }


def make_listing(name, **columns):
    return {"image_name": name, **columns}


def make_vulnerability(vulnerability_id, severity="High", name=None):
    return {
        "vulnerability_id": vulnerability_id,
        "vulnerability_name": f"V{vulnerability_id}" if name is None else name,
        "severity": severity,
    }


def make_package(package_id, name=None, version="1.0"):
    name = f"lib{package_id}" if name is None else name
    return {"package_id": package_id, "package_name": name, "package_version": version}


def make_finding(image_id, vulnerability_id, package_id, fix_state="fixed"):
    return {
        "image_id": image_id,
        "vulnerability_id": vulnerability_id,
        "package_id": package_id,
        "fix_state": fix_state,
    }


def make_scan(image_id, scanned_at, total=0, **counters):
    default_counters = dict.fromkeys(SEVERITY_COUNTERS.values(), 0)
    key = {"image_id": image_id, "scanned_at": scanned_at}
    return {**key, "total_vulnerabilities": total, **default_counters, **counters}


def make_advisory_range(name, package_name, introduced=None, fixed=None):
    return dict(
        zip(ADVISORY_RANGES_SCHEMA.names, (name, package_name, introduced, fixed))
    )


def match(name, severity="High", package_name="zlib", version="1.0", fix_state="fixed"):
    return {
        "vulnerability": {
            "id": name,
            "severity": severity,
            "fix": {"state": fix_state},
        },
        "artifact": {"name": package_name, "version": version},
    }


def make_report(*matches, size=None):
    return json.dumps({"source": {"target": {"imageSize": size}}, "matches": matches})


def make_attempt(name, attempted_at, report_json=None, pull=0, stderr="", scanner=0):
    return {
        "image_name": name,
        "attempted_at": attempted_at,
        "pull_exit_code": pull,
        "pull_stderr": stderr,
        "scan_exit_code": scanner,
        "report_json": report_json,
    }


def write_table(path, table_name, records):
    """Write records to one Parquet file using the table's schema. Missing columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[table_name])), path
    )
    return str(path)


def write_tables(data_dir, **tables):
    """Write all tables to a data directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(Path(data_dir) / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def create_writable_location(spark, data_dir):
    """Return a new store location for jobs to update, based on the Parquet tables in `data_dir`."""
    return Store.for_update(spark, data_dir, f"{data_dir}/audit").location


def read_records(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def parallel_map(spark, func, items):
    """Apply `func` to each item concurrently, since small jobs leave most cores idle."""
    return run_concurrently(spark, *[partial(func, item) for item in items])


def on_all_data(test):
    """Decorate a `(spark, data_dir)` test to run on the sample, edge-case and empty datasets."""

    def wrapper(spark, data_dirs):
        parallel_map(spark, partial(test, spark), data_dirs)

    return wrapper


def explain_plan(df):
    """Return the output of `explain("formatted")` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def rows(result, *columns):
    """Collect a DataFrame or Arrow table, or selected columns, as sorted tuples (nulls last)."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def collect_ordered_rows(df, *columns):
    """Collect tuples like `rows`, but preserve the DataFrame's row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def count_parquet_rows(*paths):
    """Count the rows in all Parquet files at or under the given paths."""
    roots = [Path(str(path).removeprefix("file:")) for path in paths]
    files = [
        file
        for root in roots
        for file in (root, *root.rglob("*.parquet"))
        if file.is_file()
    ]
    return sum(pq.read_metadata(file).num_rows for file in files)


def rows_written_by_last_run(location):
    run_dir = max(Path(location).glob("*/_COMPLETE*")).parent
    return {
        entry.name: count_parquet_rows(entry)
        for entry in run_dir.iterdir()
        if entry.is_dir()
    }


def assert_same_rows(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = (
        x if isinstance(x, pa.Table) else x.toArrow() for x in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_same_rows_ignoring_new_ids(merged, expected, data_dir, table_name):
    """Assert that rows match, ignoring the values of newly assigned IDs in the first column.

    Existing rows must keep their IDs. New IDs must be non-null, unique and not already referenced.
    """
    merged = merged.toArrow()
    id_column = expected.column_names[0]
    existing_ids, referenced_ids = (
        {row[id_column] for row in read_records(data_dir, name)}
        for name in (table_name, "image_vulnerabilities")
    )
    ids = merged[id_column].to_pylist()
    assert None not in ids and len(set(ids)) == len(ids)
    assert not (set(ids) - existing_ids) & referenced_ids

    def mask_new_ids(result):
        masked_ids = [
            value if value in existing_ids else None
            for value in result[id_column].to_pylist()
        ]
        return result.set_column(0, id_column, pa.array(masked_ids, pa.int64()))

    assert_same_rows(mask_new_ids(merged), mask_new_ids(expected))


def _sort_key(row):
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
