"""Read a directory of extracts: one ``NAME.parquet`` per table, including the catalog and dictionary tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from standin.model.catalog import Catalog, ForeignKey, Table
from standin.model.dictionary import Dictionary, DictionaryEntry
from standin.session import run_concurrently
from standin.sources.files import Folder

_METADATA_SCHEMAS = {
    "catalog_columns": (
        "table_schema string, table_name string, column_name string, ordinal_position int, "
        "declared_type string, is_nullable boolean, pk_position int"
    ),
    "catalog_foreign_keys": (
        "table_schema string, table_name string, constraint_name string, key_position int, "
        "column_name string, ref_table string, ref_column string"
    ),
    "domain_lists": (
        "rule_no bigint, domain_name string, tier string, table_prefix string, "
        "name_pattern string, choices array<string>"
    ),
}


class Extracts:
    """Reader for an extract directory. Only metadata (one row per column or dictionary entry) is collected."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def _read(self, name: str, schema: StructType | str | None) -> DataFrame:
        """Read a Parquet extract. Passing a schema avoids a schema inference job."""
        return self.spark.read.load(f"{self.path}/{name}.parquet", "parquet", schema)

    def table(self, name: str) -> DataFrame:
        """Read a table, preserving its stored column order."""
        return self._read(name, _METADATA_SCHEMAS.get(name))

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Read several tables concurrently and return them keyed by name."""
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, (partial(self.table, name) for name in names)
                ),
            )
        )

    def stored(self, names: Iterable[str]) -> list[str]:
        """Filter the table names to those that exist in the directory."""
        existing_files = set(Folder(self.spark, self.path).names())
        return [name for name in names if f"{name}.parquet" in existing_files]

    def count(self, name: str) -> int:
        """Return a table's exact row count from Parquet metadata, without reading any columns."""
        return self._read(name, StructType()).count()

    def counts(self, *names: str) -> dict[str, int]:
        """Return the row counts of several tables, keyed by name."""
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, (partial(self.count, name) for name in names)
                ),
            )
        )

    def catalog(self, schema: str, foreign_keys: bool = True) -> Catalog:
        """Load the catalog for one schema from ``catalog_columns`` and, optionally, ``catalog_foreign_keys``."""

        def collect_schema_rows(name: str) -> list[Row]:
            df = self.table(name)
            return df.filter(df.table_schema == schema).collect()

        names = (
            ["catalog_columns", "catalog_foreign_keys"]
            if foreign_keys
            else ["catalog_columns"]
        )
        catalog = catalog_from_rows(
            *run_concurrently(
                self.spark, (partial(collect_schema_rows, name) for name in names)
            )
        )
        if not catalog:
            raise ValueError(f"the catalog in {self.path} has no schema {schema}")
        return catalog

    def dictionary(self, domain: str | None = None) -> Dictionary:
        """Load all of ``domain_lists`` into a ``Dictionary`` with ``domain`` as the active domain."""
        rows = sorted(self.table("domain_lists").collect(), key=lambda row: row.rule_no)
        return Dictionary(
            tuple(DictionaryEntry(*row[:-1], tuple(row.choices or ())) for row in rows),
            domain,
        )


def catalog_from_rows(
    column_rows: Iterable[Row], foreign_key_rows: Iterable[Row] = ()
) -> Catalog:
    """Build a catalog from one row per declared column and one row per foreign key column, in any order."""
    rows_by_table = defaultdict(list)
    rows_by_constraint = defaultdict(list)
    for row in sorted(column_rows, key=lambda row: row.ordinal_position):
        rows_by_table[row.table_name].append(row)
    for row in sorted(foreign_key_rows, key=lambda row: row.key_position):
        rows_by_constraint[row.constraint_name, row.table_name, row.ref_table].append(
            row
        )

    def build_table(name: str, rows: list[Row]) -> Table:
        types = {row.column_name: row.declared_type for row in rows}
        not_null = [row.column_name for row in rows if not row.is_nullable]
        primary_key = sorted(
            (row.pk_position, row.column_name) for row in rows if row.pk_position
        )
        return Table.declare(
            name, types, [column for _, column in primary_key], not_null
        )

    return Catalog(
        (build_table(name, rows) for name, rows in rows_by_table.items()),
        (
            ForeignKey(
                name,
                child,
                [row.column_name for row in rows],
                parent,
                [row.ref_column for row in rows],
            )
            for (name, child, parent), rows in rows_by_constraint.items()
        ),
    )
