"""Snapshots, exports and checks of the stored tables, as plain Parquet that any tool can read.

Each export is written to `<output>/run-<number>/<table>`. A rerun uses the next number, so exports
never share a folder. The highest-numbered run with a `_COMPLETE` marker is the current one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit

from vulnscope.analytics import integrity, sketches
from vulnscope.analytics.findings import enrich_findings
from vulnscope.operators.keys import union_all
from vulnscope.sources.store import Store
from vulnscope.sources.warehouse import read_warehouse, write_warehouse


def warehouse_snapshot(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Copy the five tables to a new location, register SQL views and profile every column."""
    write_warehouse(read_warehouse(spark, location, verify=True), output)
    snapshot = read_warehouse(spark, output, verify=True)
    snapshot.create_views()
    return union_all(
        _profile_columns(name, table) for name, table in snapshot.tables().items()
    )


def export_findings(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Publish a denormalized `findings` table, with names instead of ids."""
    enriched_findings = enrich_findings(read_warehouse(spark, location))
    return Store.open(spark, output).write(findings=enriched_findings).read("findings")


def warehouse_integrity_audit(
    spark: SparkSession, location: str, output: str
) -> DataFrame:
    """Publish the keys of inconsistent rows as `violations` and return their count per check."""
    warehouse = read_warehouse(spark, location)
    published = Store.open(spark, output).write(
        violations=integrity.find_integrity_violations(warehouse)
    )
    return integrity.summarize_integrity_checks(warehouse, published.read("violations"))


def approx_reach_rollup(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Publish compact `monthly_reach` sketches and return their estimates for every period."""
    monthly_sketches = sketches.build_monthly_reach_sketches(
        read_warehouse(spark, location)
    )
    published = Store.open(spark, output).write(monthly_reach=monthly_sketches)
    return sketches.roll_up_reach(published.read("monthly_reach"))


def _profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    profiles = [expr(f"""named_struct(
                'column_name', '{column}',
                'row_count', count(*),
                'null_count', count(*) - count({column}),
                'distinct_count', count(DISTINCT {column})
            )""") for column in df.columns]
    return df.agg(array(*profiles).alias("columns")).select(
        lit(table_name).alias("table_name"), inline("columns")
    )
