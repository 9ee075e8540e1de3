"""Raw input readers for crawled listings and scan attempts (batch or streaming), and advisories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from vulnscope.schemas import (
    ADVISORY_RANGES_SCHEMA,
    DELIVERY_KEY,
    SCAN_ATTEMPTS_SCHEMA,
    SOURCE_CATALOG_SCHEMA,
)
from vulnscope.session import materialize
from vulnscope.sources.database import DatabaseTable


def catalog_path(data_dir: str) -> str:
    """Return the path to the crawled listings in a data directory."""
    return f"{data_dir}/source_catalog.parquet"


def attempts_path(data_dir: str) -> str:
    """Return the path to the scan attempts in a data directory."""
    return f"{data_dir}/scan_attempts.parquet"


def read_catalog(spark: SparkSession, source: str | DatabaseTable) -> DataFrame:
    """Read crawled listings from a Parquet path or a table in the crawler's database.

    Database reads are materialised eagerly so that a job sees one snapshot of an ongoing crawl.
    """
    if isinstance(source, DatabaseTable):
        return materialize(
            source.read(spark, SOURCE_CATALOG_SCHEMA, split_by="created_at")
        )
    return spark.read.schema(SOURCE_CATALOG_SCHEMA).parquet(source)


def read_attempts(spark: SparkSession, path: str) -> DataFrame:
    """Read scan attempts from Parquet and add their delivery key."""
    return with_delivery_key(spark.read.schema(SCAN_ATTEMPTS_SCHEMA).parquet(path))


def with_delivery_key(df: DataFrame) -> DataFrame:
    """Add the delivery key (file path hash and row index) to rows read directly from Parquet."""
    key_exprs = xxhash64("_metadata.file_path"), col("_metadata.row_index")
    return df.withColumns(dict(zip(DELIVERY_KEY, key_exprs)))


def read_advisory_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the package version ranges affected by the scanner's advisories from `data_dir`."""
    return spark.read.schema(ADVISORY_RANGES_SCHEMA).parquet(
        f"{data_dir}/advisory_ranges.parquet"
    )


def stream_catalog(
    spark: SparkSession, folder: str, files_per_batch: int | None
) -> DataFrame:
    """Stream listings from Parquet files as they arrive in a directory."""
    return _read_parquet_stream(spark, folder, SOURCE_CATALOG_SCHEMA, files_per_batch)


def stream_attempts(
    spark: SparkSession, folder: str, files_per_batch: int | None
) -> DataFrame:
    """Stream scan attempts from Parquet files as they arrive in a directory."""
    return _read_parquet_stream(spark, folder, SCAN_ATTEMPTS_SCHEMA, files_per_batch)


def _read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
