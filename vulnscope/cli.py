"""Command-line interface with one subcommand per job, plus `query` for read-only queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from vulnscope.analytics import queries as analytics
from vulnscope.catalog import queries as catalog
from vulnscope.ingest import queries as ingest
from vulnscope.models import queries as models
from vulnscope.plans import (
    audit,
    database_claims,
    databases,
    ingestion,
    migration,
    publishing,
    report_ledger,
    scanning,
    upkeep,
)
from vulnscope.session import build_session
from vulnscope.similarity import queries as similarity
from vulnscope.sources.database import DatabaseTable
from vulnscope.sources.store import Store, StoreError
from vulnscope.streaming import monitors, tables, timelines
from vulnscope.streaming.databases import ingest_database_stream

Command = Callable[..., DataFrame]


def get_public_functions(*modules: ModuleType) -> dict[str, Command]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = get_public_functions(catalog, ingest, analytics, similarity)

JOBS = (
    audit.bootstrap_audit,
    audit.refresh_audit,
    audit.audit_report,
    migration.migrate_catalog,
    migration.migrate_catalog_counts,
    migration.copy_catalog,
    databases.import_database,
    databases.export_database,
    databases.sync_catalog_database,
    databases.sync_audit_database,
    databases.ingest_database_attempts,
    databases.database_image_states,
    databases.database_audit_report,
    database_claims.claim_database_batch,
    database_claims.requeue_database_images,
    scanning.claim_scan_batch,
    scanning.claimed_image_states,
    scanning.scan_cycle,
    scanning.requeue_stalled_images,
    ingestion.ingest_scan_attempts,
    ingestion.ingest_report_files,
    report_ledger.ingest_new_report_files,
    ingestion.inspect_report_files,
    ingestion.report_file_backlog,
    upkeep.partition_tables,
    upkeep.image_findings,
    upkeep.archive_unlisted_images,
    publishing.warehouse_snapshot,
    publishing.export_findings,
    publishing.warehouse_integrity_audit,
    publishing.approx_reach_rollup,
    tables.ingest_scan_stream,
    tables.stream_catalog_upsert,
    ingest_database_stream,
    monitors.stream_hourly_outcomes,
    monitors.stream_vulnerability_reach,
    monitors.stream_critical_alerts,
    timelines.stream_failure_bursts,
    timelines.stream_scan_lag,
    *get_public_functions(models).values(),
)


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a read-only query against a data directory."""
    return QUERIES[name](spark, data_dir)


def table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a published table, such as a report, the worklist or the quarantine table."""
    return Store.open(spark, location).read(table)


def folders(spark: SparkSession, location: str) -> DataFrame:
    """List the Parquet directories that make up the current tables at a location."""
    store = Store.open(spark, location)
    rows = [
        (name, folder)
        for name in sorted(store.tables)
        for folder in store.folders(name)
    ]
    return spark.createDataFrame(rows, "table string, folder string")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then print the first rows or save the full result as Parquet."""
    arguments = vars(_build_parser().parse_args(argv))
    command, save_to, show = (
        arguments.pop(option) for option in ("command", "save_to", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("vulnscope").setLevel(logging.INFO)

    try:
        result = command(
            SparkSession.getActiveSession() or build_session(), **arguments
        )
    except (StoreError, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"vulnscope: {error}") from error
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(show, truncate=150)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vulnscope",
        description="Vulnerability audits of container image registries on Apache Spark.",
        epilog="A database table is written as <JDBC URL>#<table>.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (query, table, folders, *JOBS):
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save-to", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a positional argument, or as an option if it has a default."""
    arg_types = getattr(parameter.annotation, "__args__", (parameter.annotation,))
    convert = (
        int
        if int in arg_types
        else _path_or_table if DatabaseTable in arg_types else str
    )
    if parameter.name == "name":
        names = sorted(QUERIES)
        parser.add_argument(
            "name", choices=names, metavar="name", help=", ".join(names)
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=convert)
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(flag, type=convert, default=parameter.default)


def _path_or_table(address: str) -> str | DatabaseTable:
    if not address.startswith("jdbc:"):
        return address
    url, separator, table = address.rpartition("#")
    if not separator:
        raise argparse.ArgumentTypeError("a database address must end in #<table>")
    return DatabaseTable(url, table)
