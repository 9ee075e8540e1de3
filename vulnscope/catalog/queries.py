"""Catalog queries over a data directory containing the warehouse tables and crawled listings."""

from pyspark.sql import DataFrame, SparkSession
from vulnscope.sources.inputs import catalog_path, read_catalog
from vulnscope.sources.warehouse import read_warehouse


def _load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_catalog(spark, catalog_path(data_dir))
