"""Vulnerability audits of container image registries on Apache Spark.

The library merges crawled image catalogs, schedules scans, ingests scanner reports into a
star schema and analyses the results. See README.md for the available jobs and queries.
"""

from vulnscope.session import build_session
from vulnscope.sources.store import Store
from vulnscope.sources.warehouse import Warehouse, read_warehouse, write_warehouse

__all__ = ["Store", "Warehouse", "build_session", "read_warehouse", "write_warehouse"]
