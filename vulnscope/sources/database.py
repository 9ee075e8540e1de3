"""Parallel JDBC reads and writes for relational database tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, closing, contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if, octet_length, pmod, when, xxhash64
from pyspark.sql.types import StructType

from vulnscope.operators.keys import filter_by_keys, union_all
from vulnscope.session import materialize, stage_as_parquet
from vulnscope.sources.store import ConcurrentWriteError

# An oversized range is split into this many subranges, which are then recounted.
_SPLITS_PER_RANGE = 8
_MAX_STAGING_ATTEMPTS = 3

# Staging column that holds the merge key for existing rows and null for new rows.
_STORED_KEY_COLUMN = "stored_key"

# Number of staged rows or lookup keys required for each additional connection.
_ROWS_PER_CONNECTION = 10_000

# Name length, in bytes, that every database can index.
_MAX_NAME_BYTES = 255

# JDBC type codes for CLOB and NCLOB, which must be cast before comparison.
_LARGE_TEXT_TYPES = (2005, 2011)


@dataclass(frozen=True)
class DatabaseTable:
    """A reference to a database table, with its JDBC connection settings.

    `properties` are passed to Spark's JDBC source, for example `user` and `password`. Each read or
    write opens at most `connections` concurrent connections, plus one for null split values.
    """

    url: str = field(repr=False)
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, spark: SparkSession, schema: StructType, split_by: str) -> DataFrame:
        """Read the `schema` columns in balanced ranges of a timestamp or integer column."""
        return self._fetch(
            spark, schema, self._ranges(spark, *self._quoted(spark, [split_by]))
        )

    def read_matching(self, keys: DataFrame, schema: StructType) -> DataFrame:
        """Eagerly read the `schema` columns of the rows that match `keys`.

        `keys` has one integer or timestamp column. It is written to a staging table so that the
        semi join runs in the database, with one key range per connection.
        """
        spark = keys.sparkSession
        with _staging_table(self, keys.dropna().distinct()) as staging:
            staging.create_index(spark, keys.columns, unique=True)
            (table_key,), (staging_key,) = (
                table._quoted(spark, keys.columns) for table in (self, staging)
            )
            semi_joins = [
                f"{table_key} IN (SELECT {staging_key} FROM {staging.name} WHERE {condition})"
                for condition in staging._ranges(spark, staging_key)[1:]
            ]
            return stage_as_parquet(
                self._fetch(spark, schema, semi_joins), "matching-rows"
            )

    def read_named(self, names: DataFrame, schema: StructType) -> DataFrame:
        """Like `read_matching`, but for a materialised string column that must also be in `schema`.

        A database may ignore case or trailing spaces, so its semi join can return false positives.
        Each connection queries one hash bucket of names, and Spark keeps only that bucket's exact
        matches. Names too long to index are matched against all rows with long names.
        """
        spark, (column,) = names.sparkSession, names.columns
        (table_key,) = self._quoted(spark, [column])
        is_short = octet_length(column) <= _MAX_NAME_BYTES
        short_count, long_count = names.agg(
            count_if(is_short), count_if(~is_short)
        ).first()
        num_buckets = self._connections_for(short_count)
        bucket = when(is_short, pmod(xxhash64(column), num_buckets)).otherwise(
            num_buckets
        )

        type_options = {"createTableColumnTypes": f"wanted VARCHAR({_MAX_NAME_BYTES})"}
        lookup_df = names.where(is_short).select(
            col(column).alias("wanted"), bucket.alias("lane")
        )
        with _staging_table(
            replace(self, properties={**self.properties, **type_options}), lookup_df
        ) as staging:
            staging.create_index(spark, lookup_df.columns)
            subquery_prefix = staging._sql(
                spark, f"SELECT {{wanted}} FROM {staging.name} WHERE {{lane}}"
            )
            key_expr = self._comparable(spark, table_key)
            conditions = [
                f"{key_expr} IN ({subquery_prefix} = {bucket_id})"
                for bucket_id in range(num_buckets)
            ]
            if long_count:
                conditions.append(
                    f"{{fn LENGTH({table_key} || '.')}} > {_MAX_NAME_BYTES // 4}"
                )
            candidates_df = union_all(
                self._fetch(spark, schema, [condition]).where(bucket == bucket_id)
                for bucket_id, condition in enumerate(conditions)
            )
            return stage_as_parquet(filter_by_keys(candidates_df, names), "named-rows")

    def where(self, spark: SparkSession, condition: str) -> DatabaseTable:
        """Return a derived table filtered by `condition`, which refers to columns as `{name}`."""
        subquery = (
            f"(SELECT * FROM {self.name} WHERE {self._sql(spark, condition)}) narrowed"
        )
        return replace(self, name=subquery)

    def nth_greatest(self, spark: SparkSession, expression: str, n: int) -> int | None:
        """Return an integer expression's `n`-th greatest value, or None if there are fewer rows."""
        sorted_query = f"SELECT {self._sql(spark, expression)} AS v FROM {self.name} ORDER BY v DESC"
        nth_df = self._query(
            spark, f"({sorted_query} OFFSET {n - 1} ROWS FETCH FIRST 1 ROWS ONLY) nth"
        )
        return next((int(value) for (value,) in nth_df.collect()), None)

    def count(self, spark: SparkSession) -> int:
        """Return the row count, computed in the database."""
        return int(
            self._query(
                spark, f"(SELECT COUNT(*) AS n FROM {self.name}) counts"
            ).first()[0]
        )

    def count_by(self, spark: SparkSession, column: str) -> DataFrame:
        """Return the row `count` per value of an integer column, aggregated in the database."""
        (key,) = self._quoted(spark, [column])
        count_query = f"SELECT {key} AS k, COUNT(*) AS n FROM {self.name}"
        counts_df = union_all(
            self._query(
                spark, f"({count_query} WHERE {condition} GROUP BY {key}) counts"
            )
            for condition in self._ranges(spark, key)
        )
        return _cast_to_bigint(counts_df, [column, "count"])

    def extremes(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """Return the min and max of integer columns as two rows, computed in the database."""
        quoted_columns = self._quoted(spark, columns)

        def build_aggregate_query(agg_func: str) -> str:
            select_list = ", ".join(
                f"{agg_func}({column}) AS v{n}"
                for n, column in enumerate(quoted_columns)
            )
            return f"SELECT {select_list} FROM {self.name}"

        bounds_df = self._query(
            spark,
            f"({build_aggregate_query('MIN')} UNION ALL {build_aggregate_query('MAX')}) ends",
        )
        return _cast_to_bigint(bounds_df, columns)

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists, using the same check as Spark's JDBC writer."""
        jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        scala_properties = spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = jdbc.JdbcOptionsInWrite(self.url, self.name, scala_properties)
        with _open_connection(spark, self) as conn:
            return jdbc.JdbcUtils.tableExists(conn, options)

    def create_index(
        self, spark: SparkSession, columns: Sequence[str], unique: bool = False
    ) -> None:
        """Create an index on `columns` so that lookups avoid a full table scan."""
        index_clause = f"{'UNIQUE ' * unique}INDEX {self.name.rpartition('.')[2]}_key"
        column_list = ", ".join(self._quoted(spark, columns))
        _transact(
            spark, self, [f"CREATE {index_clause} ON {self.name} ({column_list})"]
        )

    def schema(self, spark: SparkSession) -> StructType:
        """Return the full table schema as reported by the database."""
        return self._query(spark, self.name).schema

    def append(self, rows: DataFrame) -> None:
        """Append rows in one transaction per connection, creating the table if it is missing."""
        rows.write.jdbc(self.url, self.name, "append", self._options())

    def _connections_for(self, rows: int) -> int:
        return min(self.connections, rows // _ROWS_PER_CONNECTION + 1)

    def _options(self) -> dict[str, str]:
        return {
            "numPartitions": str(self.connections),
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "batchsize": "10000",
            # A database may ignore case or trailing spaces, so compare all strings in Spark.
            "pushDownPredicate": "false",
            **self.properties,
        }

    def _query(self, spark: SparkSession, source: str) -> DataFrame:
        return spark.read.jdbc(self.url, source, properties=self._options())

    def _fetch(
        self, spark: SparkSession, schema: StructType, conditions: list[str]
    ) -> DataFrame:
        """Read only the `schema` columns, using one connection per condition."""
        options = self._options()
        df = spark.read.jdbc(
            self.url, self.name, predicates=conditions, properties=options
        )
        return df.select([col(f.name).cast(f.dataType).alias(f.name) for f in schema])

    def _quoted(self, spark: SparkSession, columns: Sequence[str]) -> list[str]:
        """Return quoted SQL identifiers for `columns`, matching their case in the database."""
        quote = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        names_by_lowercase = {
            name.lower(): name for name in self.schema(spark).fieldNames()
        }
        return [
            quote + names_by_lowercase[column.lower()] + quote for column in columns
        ]

    def _sql(self, spark: SparkSession, template: str, prefix: str = "") -> str:
        """Render an SQL template, replacing each `{name}` with the quoted column identifier."""
        names = re.findall(r"\{(\w+)\}", template)
        columns = [prefix + column for column in self._quoted(spark, names)]
        return template.format_map(dict(zip(names, columns)))

    def _comparable(self, spark: SparkSession, column: str) -> str:
        """Make a text column comparable with `=`. Cast only CLOBs, as a cast prevents index use."""
        with _open_connection(spark, self) as conn, closing(
            conn.createStatement()
        ) as jdbc_statement:
            result_set = jdbc_statement.executeQuery(
                f"SELECT {column} FROM {self.name} WHERE 1 = 0"
            )
            is_clob = result_set.getMetaData().getColumnType(1) in _LARGE_TEXT_TYPES
        return f"CAST({column} AS VARCHAR({_MAX_NAME_BYTES}))" if is_clob else column

    def _ranges(self, spark: SparkSession, column: str) -> list[str]:
        """Build range predicates that cover every row exactly once, even with concurrent inserts.

        The first predicate selects nulls. A histogram computed in the database is refined until no
        bin is oversized, so a few outliers cannot skew most rows onto one connection.
        """
        bins = self._measure(spark, column, []) if self.connections > 1 else []
        rows_per_partition = sum(count for *_, count in bins) / self.connections
        while oversized := [
            (lo, hi)
            for lo, hi, count in bins
            if lo < hi and count > rows_per_partition / 2
        ]:
            steps = range(1, _SPLITS_PER_RANGE + 1)
            split_points = {
                lo + (hi - lo) * step // len(steps)
                for lo, hi in oversized
                for step in steps
            }
            bins = self._measure(
                spark, column, sorted(split_points | {lo for lo, *_ in bins})
            )

        lower_bounds = {}
        for (lo, _, count), running_total in zip(
            bins, accumulate(count for *_, count in bins)
        ):
            lower_bounds.setdefault(
                (running_total - count / 2) // rows_per_partition, _to_sql_literal(lo)
            )
        predicates = [f"{column} IS NULL"]
        for start, end in pairwise([None, *list(lower_bounds.values())[1:], None]):
            lower = f"{column} >= {start}" if start else f"{column} IS NOT NULL"
            predicates.append(f"{lower} AND {column} < {end}" if end else lower)
        return predicates

    def _measure(self, spark: SparkSession, column: str, cuts: list) -> list[Row]:
        """Return a sorted histogram: the min, max and row count of each bin delimited by `cuts`."""
        when_clauses = "".join(
            f" WHEN {column} < {_to_sql_literal(cut)} THEN {n}"
            for n, cut in enumerate(cuts)
        )
        bin_expr = f"CASE{when_clauses} ELSE {len(cuts)} END" if cuts else "0"
        histogram_query = f"""(
            SELECT MIN(v) AS lo, MAX(v) AS hi, COUNT(*) AS n
            FROM (SELECT {column} AS v, {bin_expr} AS cell FROM {self.name}) cells
            WHERE v IS NOT NULL
            GROUP BY cell
        ) counts"""
        return sorted(self._query(spark, histogram_query).collect())


@dataclass(frozen=True)
class Insert:
    """Rows to insert into a table, which is created if it is missing."""

    table: DatabaseTable
    rows: DataFrame

    def staged_rows(self) -> DataFrame:
        """Create the target table if it is missing and return the rows to stage."""
        self.table.append(self.rows.limit(0))
        return self.rows

    def statement(self, staging: DatabaseTable) -> str:
        """Build the `INSERT` statement that copies the staged rows to the target table."""
        spark = self.rows.sparkSession
        columns = self.rows.columns
        target, source = (
            ", ".join(t._quoted(spark, columns)) for t in (self.table, staging)
        )
        return f"INSERT INTO {self.table.name} ({target}) SELECT {source} FROM {staging.name}"


@dataclass(frozen=True)
class Merge:
    """A set-based `MERGE` (upsert) keyed on the first column of `rows`, an indexed integer.

    Only the `updated` columns of existing rows are set, preserving concurrent writes to the other
    columns. With `only_if_later`, a row is updated only if that column's value increases. Rows
    flagged by `is_new` are inserted in full and never match an existing row: if another writer
    has inserted the same key, the table's unique index fails the transaction.

    `expecting` is an optimistic concurrency check in `DatabaseTable.where` syntax. Unless every row
    matches an existing row that still satisfies it, the transaction is rolled back with a
    `ConcurrentWriteError`. Existing rows that fail the `only_where` condition are simply skipped.
    """

    table: DatabaseTable
    rows: DataFrame
    updated: Sequence[str]
    is_new: str | None = None
    only_if_later: str | None = None
    expecting: str | None = None
    only_where: str | None = None

    def staged_rows(self) -> DataFrame:
        """Return the rows to stage, with a merge key that is null for new rows."""
        key = col(self.rows.columns[0])
        stored_key = when(~col(self.is_new), key) if self.is_new else key
        return self.rows.select(stored_key.alias(_STORED_KEY_COLUMN), *self._columns())

    def statement(self, staging: DatabaseTable) -> str:
        """Build the `MERGE` statement that applies the staged rows to the target table."""
        spark = self.rows.sparkSession
        columns = self._columns()
        key, *target_columns = self.table._quoted(
            spark, [self.rows.columns[0], *columns]
        )
        stored_key, *staging_columns = staging._quoted(
            spark, [_STORED_KEY_COLUMN, *columns]
        )
        target = dict(zip(columns, target_columns))
        source = {c: f"s.{s}" for c, s in zip(columns, staging_columns)}

        matched_clause = "WHEN MATCHED"
        if sequence_col := self.only_if_later:
            matched_clause += f" AND (t.{target[sequence_col]} IS NULL OR t.{target[sequence_col]} < {source[sequence_col]})"
        for condition in filter(None, (self.expecting, self.only_where)):
            matched_clause += f" AND ({self.table._sql(spark, condition, 't.')})"
        assignments = ", ".join(
            f"{target[name]} = {source[name]}" for name in self.updated
        )
        clauses = [
            f"MERGE INTO {self.table.name} t USING {staging.name} s ON t.{key} = s.{stored_key}",
            f"{matched_clause} THEN UPDATE SET {assignments}",
        ]
        if self.is_new:
            clauses.append(f"WHEN NOT MATCHED AND s.{stored_key} IS NULL THEN")
            clauses.append(
                f"INSERT ({', '.join(target_columns)}) VALUES ({', '.join(source.values())})"
            )
        return " ".join(clauses)

    def _columns(self) -> list[str]:
        return (
            self.rows.drop(self.is_new).columns if self.is_new else list(self.updated)
        )


def write_atomically(*writes: Insert | Merge) -> None:
    """Apply inserts and merges to tables in one database, atomically and in order.

    The executors load staging tables in parallel, then a single transaction applies the staged
    rows to the target tables. Only the staging tables are ever dropped.
    """
    spark = writes[0].rows.sparkSession
    statements = []
    row_counts = {}
    with ExitStack() as stack:
        for write in writes:
            staging = stack.enter_context(
                _staging_table(write.table, write.staged_rows())
            )
            statements.append(write.statement(staging))
            if isinstance(write, Merge) and write.expecting:
                row_counts[statements[-1]] = staging.count(spark)
        _transact(spark, writes[0].table, statements, row_counts)


@contextmanager
def _staging_table(table: DatabaseTable, rows: DataFrame) -> Iterator[DatabaseTable]:
    """Yield a temporary staging table alongside `table` that contains exactly `rows`.

    The row count is verified because a task lost just after commit is retried, writing duplicates.
    """
    spark, rows = rows.sparkSession, materialize(rows)
    expected_count = rows.count()
    table = replace(table, connections=table._connections_for(expected_count))
    repartitioned_df = rows.repartition(table.connections, *rows.columns)
    for _ in range(_MAX_STAGING_ATTEMPTS):
        staging = replace(table, name=f"{table.name}_{uuid.uuid4().hex[:12]}")
        staging.append(rows.limit(0))
        try:
            staging.append(repartitioned_df)
            if staging.count(spark) == expected_count:
                yield staging
                return
        finally:
            _transact(spark, staging, [f"DROP TABLE {staging.name}"])
    raise RuntimeError(f"Tasks kept writing rows for {table.name} twice")


def _open_connection(
    spark: SparkSession, address: DatabaseTable
) -> AbstractContextManager:
    """Open a connection using the JDBC driver that Spark has loaded."""
    properties = spark._jvm.java.util.Properties()
    properties.putAll(dict(address.properties))
    return closing(
        spark._jvm.java.sql.DriverManager.getConnection(address.url, properties)
    )


def _transact(
    spark: SparkSession,
    address: DatabaseTable,
    statements: Sequence[str],
    row_counts: Mapping[str, int] | None = None,
) -> None:
    """Run SQL in one transaction. Statements in `row_counts` must affect exactly that many rows."""
    with _open_connection(spark, address) as conn:
        conn.setAutoCommit(False)
        try:
            for statement in statements:
                with closing(conn.createStatement()) as jdbc_statement:
                    jdbc_statement.execute(statement)
                    update_count = jdbc_statement.getUpdateCount()
                if update_count != (row_counts or {}).get(statement, update_count):
                    raise ConcurrentWriteError(
                        f"Another job has changed {address.name} meanwhile"
                    )
            conn.commit()
        finally:
            conn.rollback()


def _cast_to_bigint(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    return rows.select(
        [col(c).cast("bigint").alias(n) for c, n in zip(rows.columns, names)]
    )


def _to_sql_literal(value: int | datetime) -> str:
    return f"{{ts '{value}'}}" if isinstance(value, datetime) else str(value)
