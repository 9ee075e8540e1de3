"""Small synthetic corpora and shared test helpers."""

import contextlib
import io
import random

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from vulnscope.sql_definitions import load_sql

SYLLABLES = "an ba co de el fi go hu is ka lo me nu or pa ri so tu ve é".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    id block bucket values tags row key label draw position part path tokens identity epochs rest
    document budget count total copy class_id fingerprint home size version shard rank features
    formatted ordered escaped seed word cutoff a b
""".split()


def generate_words(seed, num_words):
    """Generate a list of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def documents(spark, texts):
    """Create a documents DataFrame from (ID, text) pairs or a dict mapping ID to text."""
    records = list(texts.items() if isinstance(texts, dict) else texts)
    return spark.createDataFrame(records, "doc_id bigint, text string")


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns}
    )


def plan_of(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def run_sql(data_dir, table_name, query_name):
    """Run a named SQL definition in DuckDB against one table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return pa.table(connection.sql(load_sql(query_name)))
