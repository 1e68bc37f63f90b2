"""Read from and write to SQL databases through Spark's JDBC connector.

The database's JDBC driver must be on Spark's classpath.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.types import StructType

from standin.model.catalog import Catalog
from standin.model.types import DeclaredType, TypeFamily
from standin.session import create_local_df
from standin.sources.extracts import catalog_from_rows
from standin.sources.tables import StagedLoad

BATCH_SIZE = 10_000
MAX_STAGING_ATTEMPTS = 3
LOADS_TABLE = "standin_loads"
"""Metadata table that records load tags. It is created on the first tagged load."""

_HISTOGRAM_BINS = 1024

# SQL expression for a per-row random number between 0 and 1, keyed by the dialect name in the JDBC URL.
RANDOM_NUMBERS = {
    "db2": "RAND()",
    "derby": "RANDOM()",
    "h2": "RAND()",
    "mariadb": "RAND()",
    "mysql": "RAND()",
    "oracle": "DBMS_RANDOM.VALUE",
    "postgresql": "RANDOM()",
    "sqlserver": "RAND(CHECKSUM(NEWID()))",
}


class SqlDatabase:
    """A single schema in a SQL database.

    Args:
        url: The JDBC URL.
        schema: The schema name exactly as stored in the database. Defaults to the connection's current schema.
        properties: Connection properties, such as ``user`` and ``password``.
        max_connections: The maximum number of connections per scan or load.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str | None = None,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = max_connections
        with self._connection() as connection:
            self._quote = connection.getMetaData().getIdentifierQuoteString()
            self.schema = schema or connection.getSchema()

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()

    def quoted(self, name: str) -> str:
        """Quote an identifier for this database."""
        return self._quote + name.replace(self._quote, self._quote * 2) + self._quote

    def qualified(self, table: str) -> str:
        """Return the quoted, schema-qualified table name."""
        return ".".join(self.quoted(name) for name in (self.schema, table) if name)

    def execute(self, *statements: str) -> None:
        """Run the statements in one transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def first_values(self, sql: str, limit: int = 0) -> list[str | None]:
        """Return the first column of a small query result as strings. The database applies ``limit`` if nonzero."""
        with self._connection() as connection:
            statement = connection.createStatement()
            statement.setMaxRows(limit)
            result_set = statement.executeQuery(sql)
            return [
                value
                for (value,) in _fetch_rows(
                    result_set, result_set.getMetaData().getColumnLabel(1)
                )
            ]

    def columns(self, table: str) -> list[Row]:
        """Return the table's column metadata as catalog rows, or an empty list if the table does not exist."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            table_ref = (connection.getCatalog(), self.schema, table)
            pk_positions = dict(
                _fetch_rows(metadata.getPrimaryKeys(*table_ref), "COLUMN_NAME KEY_SEQ")
            )
            column_rows = _fetch_rows(
                metadata.getColumns(*table_ref, "%"),
                "TABLE_NAME COLUMN_NAME TYPE_NAME COLUMN_SIZE DECIMAL_DIGITS ORDINAL_POSITION IS_NULLABLE",
            )
        return [
            Row(
                table_name=table,
                column_name=name,
                ordinal_position=int(position),
                declared_type=_format_sql_type(type_name, size, scale),
                is_nullable=nullable != "NO",
                pk_position=int(pk_positions.get(name, 0)),
            )
            for table_name, name, type_name, size, scale, position, nullable in column_rows
            if table_name == table
        ]

    def catalog(self) -> Catalog:
        """Build a catalog of the base tables, with their columns and keys, from JDBC metadata."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            schema_ref = (connection.getCatalog(), self.schema)
            table_rows = _fetch_rows(
                metadata.getTables(*schema_ref, "%", None), "TABLE_NAME TABLE_TYPE"
            )
            tables = [
                name
                for name, table_type in table_rows
                if table_type in ("TABLE", "PARTITIONED TABLE") and name != LOADS_TABLE
            ]
            foreign_key_rows = [
                Row(
                    table_name=table,
                    constraint_name=constraint,
                    key_position=int(position),
                    column_name=column,
                    ref_table=parent,
                    ref_column=parent_column,
                )
                for table in tables
                for parent, parent_column, column, position, constraint in _fetch_rows(
                    metadata.getImportedKeys(*schema_ref, table),
                    "PKTABLE_NAME PKCOLUMN_NAME FKCOLUMN_NAME KEY_SEQ FK_NAME",
                )
            ]
        return catalog_from_rows(
            (column for table in tables for column in self.columns(table)),
            foreign_key_rows,
        )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return the result as a DataFrame."""
        return self.spark.read.jdbc(
            self.url, f"({sql}) query_result", properties=self.properties
        )

    def count(self, table: str) -> int:
        """Return the table's exact row count, computed in the database."""
        return int(
            self.query(f"SELECT COUNT(*) AS n FROM {self.qualified(table)}").first()[0]
        )

    def sample(self, table: str, percent: float) -> DataFrame:
        """Sample roughly ``percent`` percent of a ``scan``. The database draws a new sample on every evaluation.

        Raises:
            ValueError: The database dialect is not in ``RANDOM_NUMBERS``.
        """
        dialect = self.url.split(":")[1]
        if dialect not in RANDOM_NUMBERS:
            raise ValueError(
                f"cannot sample within a {dialect} database; learn from a scan of it instead"
            )
        return self.scan(table, where=f"{RANDOM_NUMBERS[dialect]} <= {percent / 100}")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(fetchsize=BATCH_SIZE, preferTimestampNTZ=True)

    def scan(
        self, table: str, partition_column: str | None = None, where: str = "1 = 1"
    ) -> DataFrame:
        """Read the table over parallel connections, range-partitioned on an integer or text column.

        ``partition_column`` defaults to the first column whose values spread over most of the
        connections, trying the primary key first. Partitions have similar row counts. The outer ranges
        are unbounded and the first includes nulls, so every row is read exactly once. ``where`` is a
        predicate in the database's SQL dialect.
        """
        qualified_name, column, boundaries = self.qualified(table), None, []
        splitters = {
            TypeFamily.INTEGER: self._even_cuts,
            TypeFamily.CHAR: self._text_cuts,
            TypeFamily.UUID: self._text_cuts,
        }
        for column_info in sorted(
            self.columns(table), key=lambda row: (not row.pk_position, row.pk_position)
        ):
            family = DeclaredType.named(column_info.declared_type).family
            # Not every database can sort long text columns, but those that allow them in a key can.
            splitter = (
                self._text_cuts
                if family is TypeFamily.TEXT and column_info.pk_position
                else splitters.get(family)
            )
            if (
                splitter
                and partition_column in (None, column_info.column_name)
                and len(boundaries) < self.connections // 2
            ):
                if len(
                    candidate_boundaries := splitter(
                        qualified_name, self.quoted(column_info.column_name)
                    )
                ) > len(boundaries):
                    column, boundaries = (
                        self.quoted(column_info.column_name),
                        candidate_boundaries,
                    )
        inner_ranges = (
            f"{column} >= {low} AND {column} < {high}"
            for low, high in pairwise(boundaries)
        )
        ranges = (
            [
                f"({column} < {boundaries[0]} OR {column} IS NULL)",
                *inner_ranges,
                f"{column} >= {boundaries[-1]}",
            ]
            if boundaries
            else []
        )
        predicates = [
            f"{range_predicate} AND ({where})" for range_predicate in ranges
        ] or [where]
        return self._reader().jdbc(
            self.url, qualified_name, predicates=predicates, properties=self.properties
        )

    def _text_cuts(self, table: str, column: str) -> list[str]:
        """Return SQL literals that split a text column into similarly sized ranges under the database's collation."""
        [total] = self.first_values(f"SELECT COUNT({column}) AS n FROM {table}")
        boundaries: list[str] = []
        while len(boundaries) < self.connections - 1:
            predicate = (
                f"{column} > {boundaries[-1]}"
                if boundaries
                else f"{column} IS NOT NULL"
            )
            offset_clause = (
                f"OFFSET {int(total) // self.connections} ROWS FETCH FIRST 1 ROW ONLY"
            )
            values = self.first_values(
                f"SELECT {column} AS k FROM {table} WHERE {predicate} ORDER BY 1 {offset_clause}"
            )
            if not values:
                break
            boundaries.append(_sql_string_literal(values[0]))
        return boundaries

    def _even_cuts(self, table: str, column: str) -> list[int]:
        """Return boundaries that split an integer column into similarly sized ranges, using in-database histograms."""
        aggregates = "MIN(k) AS low_end, MAX(k) AS high_end, COUNT(k) AS n"
        min_value, max_value, total = self.query(
            f"SELECT {aggregates} FROM (SELECT {column} AS k FROM {table}) keyed"
        ).first()
        rows_per_partition = int(total) // self.connections + 1

        def iter_bins(low: int, high: int) -> Iterator[tuple[int, int]]:
            bin_expr = f"FLOOR({column} / {(high - low) // _HISTOGRAM_BINS + 1})"
            binned_sql = f"SELECT {column} AS k, {bin_expr} AS place FROM {table} WHERE {column} BETWEEN {low} AND {high}"
            histogram = self.query(
                f"SELECT {aggregates} FROM ({binned_sql}) binned GROUP BY place"
            ).collect()
            for bin_min, bin_max, row_count in sorted(histogram):
                yield from (
                    iter_bins(bin_min, bin_max)
                    if row_count > rows_per_partition and len(histogram) > 1
                    else [(bin_min, row_count)]
                )

        lower_bounds, cumulative_count = {}, 0
        for bin_min, row_count in iter_bins(min_value, max_value) if total else ():
            lower_bounds.setdefault(cumulative_count // rows_per_partition, bin_min)
            cumulative_count += row_count
        return list(lower_bounds.values())[1:]

    def table(self, name: str, schema: StructType | None = None) -> SqlTable:
        """Return the named table as a load target. It does not have to exist yet."""
        return SqlTable(self, name, schema)

    def publish(
        self,
        staged_loads: Mapping[str, StagedLoad],
        replace: bool,
        tags: Mapping[str, str | None],
    ) -> None:
        """Insert staged rows and record their tags in one transaction. Tables must be ordered parents first.

        With ``replace``, the transaction first deletes existing rows, children first, to satisfy foreign keys.
        """
        loads_table = self.qualified(LOADS_TABLE)
        if any(map(tags.get, staged_loads)) and not self.columns(LOADS_TABLE):
            self.execute(
                f"CREATE TABLE {loads_table} (table_name VARCHAR(256) NOT NULL, tag VARCHAR(256))"
            )
        statements = [
            f"DELETE FROM {self.qualified(table)}"
            for table in reversed(list(staged_loads))
            if replace
        ]
        has_loads_table = bool(self.columns(LOADS_TABLE))
        for table, staged in staged_loads.items():
            statements.append(self.table(table).insertion(staged))
            name_literal = _sql_string_literal(table)
            tag_literal = _sql_string_literal(tags.get(table))
            if has_loads_table and (replace or not self.table(table).has_rows()):
                statements.append(
                    f"DELETE FROM {loads_table} WHERE table_name = {name_literal}"
                )
            if has_loads_table:
                statements.append(
                    f"INSERT INTO {loads_table} VALUES ({name_literal}, {tag_literal})"
                )
        self.execute(*statements)


class SqlTable:
    """A database table with atomic loads.

    Spark commits each partition separately, so rows are written to a staging table and then copied
    to the target in one transaction. A missing target table is created from the DataFrame's schema.
    """

    def __init__(
        self, database: SqlDatabase, name: str, schema: StructType | None = None
    ):
        self._database = database
        self._name = name
        self._schema = schema

    def has_rows(self) -> bool:
        """Return whether the table exists and is non-empty."""
        database = self._database
        table = self._database.qualified(self._name)
        return bool(
            database.columns(self._name)
            and database.first_values(f"SELECT 1 AS n FROM {table}", 1)
        )

    def tags(self) -> list[str | None]:
        """Return the tag of each load since the table was last empty. Untracked rows count as one untagged load."""
        database = self._database
        if not self.has_rows():
            return []
        sql = f"SELECT tag FROM {database.qualified(LOADS_TABLE)} WHERE table_name = {_sql_string_literal(self._name)}"
        return (
            database.first_values(sql) if database.columns(LOADS_TABLE) else []
        ) or [None]

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        if self._schema is not None and not self._database.columns(self._name):
            return create_local_df(self._database.spark, [], self._schema)
        return self._database.scan(self._name)

    def _write(self, rows: DataFrame, table: str) -> None:
        database = self._database
        writer = rows.write.options(
            batchsize=BATCH_SIZE, numPartitions=database.connections
        )
        writer.jdbc(
            database.url, database.qualified(table), properties=database.properties
        )

    def stage(self, rows: DataFrame) -> StagedLoad:
        """Write the rows to a new staging table.

        A task that is lost after committing is retried and writes duplicate rows. A row count check
        detects this before the target table is modified, and staging is retried.
        """
        expected_count = rows.count()
        for _ in range(MAX_STAGING_ATTEMPTS):
            staged = StagedLoad(
                f"staging_{uuid.uuid4().hex[:12]}", expected_count, rows.schema
            )
            counts_match = False
            try:
                self._write(rows, staged.place)
                if counts_match := self._database.count(staged.place) == expected_count:
                    return staged
            finally:
                if not counts_match:
                    self.release(staged)
        raise RuntimeError(
            f"the {expected_count} rows for {self._name} never arrived exactly once"
        )

    def read_staged(self, staged: StagedLoad) -> DataFrame:
        """Read staged rows so they can be validated before publishing."""
        return self._database.scan(staged.place)

    def publish(
        self, staged: StagedLoad, replace: bool = False, tag: str | None = None
    ) -> None:
        """Insert staged rows into the table in one transaction, subject to the table's constraints."""
        self._database.publish({self._name: staged}, replace, {self._name: tag})

    def insertion(self, staged: StagedLoad) -> str:
        """Build the ``INSERT ... SELECT`` statement for a staged load, creating the target table if it is missing."""
        database = self._database
        if not database.columns(self._name):
            self._write(create_local_df(database.spark, [], staged.schema), self._name)
        types = {
            column.column_name: column.declared_type
            for column in database.columns(self._name)
        }
        target = database.qualified(self._name)
        column_names = staged.schema.names
        if unknown_columns := set(column_names) - set(types):
            raise ValueError(
                f"{self._name} has no column {', '.join(sorted(unknown_columns))}"
            )
        select_exprs = (
            _cast_to_declared_type(database.quoted(name), types[name])
            for name in column_names
        )
        return (
            f"INSERT INTO {target} ({', '.join(map(database.quoted, column_names))}) "
            f"SELECT {', '.join(select_exprs)} FROM {database.qualified(staged.place)}"
        )

    def release(self, staged: StagedLoad) -> None:
        """Drop the staging table created by ``stage``."""
        if self._database.columns(staged.place):
            self._database.execute(
                f"DROP TABLE {self._database.qualified(staged.place)}"
            )


def create_embedded_database(spark: SparkSession) -> SqlDatabase:
    """Create an empty in-memory Derby database in the driver JVM, for testing in local mode. It opens no port."""
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return SqlDatabase(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def _fetch_rows(result_set: Any, column_names: str) -> list[tuple]:
    """Fetch the space-separated ``column_names`` from a JDBC result set as strings, then close it."""
    rows = []
    while result_set.next():
        rows.append(tuple(result_set.getString(name) for name in column_names.split()))
    result_set.close()
    return rows


def _sql_string_literal(text: str | None) -> str:
    return "NULL" if text is None else "'" + text.replace("'", "''") + "'"


def _cast_to_declared_type(column: str, declared: str) -> str:
    """Return SQL that converts a staged column to its target type. Only types Spark stores as strings need a cast."""
    family = DeclaredType.named(declared).family
    if family in (
        TypeFamily.TIME,
        TypeFamily.INTERVAL,
        TypeFamily.UUID,
        TypeFamily.INET,
    ):
        # Spark stages these as CLOBs, which not every database can cast directly.
        return f"CAST(TRIM(CAST({column} AS CHAR(64))) AS {declared})"
    return (
        f"CAST({column} AS {declared})"
        if family in (TypeFamily.JSON, TypeFamily.OTHER)
        else column
    )


def _format_sql_type(type_name: str, size: str | None, scale: str | None) -> str:
    """Format a SQL type name with its length, or precision and scale, where applicable."""
    family = DeclaredType.named(type_name).family
    if (
        not size
        or not 0 < int(size) < 2**31 - 1
        or family not in (TypeFamily.CHAR, TypeFamily.NUMERIC)
    ):
        return type_name.lower()
    return (
        f"{type_name.lower()}({size})"
        if family is TypeFamily.CHAR
        else f"{type_name.lower()}({size},{scale or 0})"
    )
