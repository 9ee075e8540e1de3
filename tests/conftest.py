"""Shared fixtures for the Spark session and test data directories."""

import re
from collections import Counter

import pytest
from hypothesis import settings
from pyspark.sql import DataFrameReader

from tests import samples
from tests.support import sample_data_dir, count_parquet_rows, write_tables
from vulnscope import build_session

settings.register_profile(
    "spark", max_examples=5, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Tests run many short queries, so the optimising JIT compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
                f" -Dderby.system.home={tmp_path_factory.mktemp('derby')}"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the session time zone, so use one with daylight saving.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE coalescing so small inputs span all shuffle partitions, as large inputs would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def rows_read(monkeypatch):
    """Count rows per table in the Parquet files passed to Spark (an upper bound on rows scanned)."""
    row_counts = Counter()
    original_parquet = DataFrameReader.parquet

    def read_and_count(reader, *paths, **options):
        for path in paths:
            if table_match := re.search(r"/run-\d{8}/(\w+)|/(\w+)\.parquet$", path):
                row_counts[table_match[1] or table_match[2]] += count_parquet_rows(path)
        return original_parquet(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count)
    return row_counts


@pytest.fixture
def executed_plans(spark, monkeypatch):
    """Record the physical plan of every checkpointed or written DataFrame, in call order."""
    df_class, plans = type(spark.range(0)), []

    def record_plan(action):
        return lambda df: plans.append(
            df._jdf.queryExecution().simpleString()
        ) or action(df)

    monkeypatch.setattr(df_class, "checkpoint", record_plan(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(record_plan(df_class.write.fget)))
    return plans


@pytest.fixture(scope="session")
def sample_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dirs(sample_dir, awkward_dir, empty_dir):
    return sample_dir, awkward_dir, empty_dir
