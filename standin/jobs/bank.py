"""Shared configuration for the bank extracts, and inputs for the data generation jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from importlib import resources

import yaml
from pyspark.sql import DataFrame, SparkSession

from standin.functions.sql import alias_expressions, literal, quoted
from standin.model.catalog import Catalog
from standin.model.dictionary import Dictionary
from standin.plans.blueprint import Blueprint
from standin.plans.settings import Settings
from standin.session import run_concurrently, union_all
from standin.sources.extracts import Extracts
from standin.sources.tables import FolderDatabase

DOMAIN = "retail_bank"
STORED_TABLES = (
    "bank_company",
    "bank_currency",
    "bank_customer",
    "bank_account",
    "bank_account_details",
    "bank_arrangement",
    "bank_atm_transaction",
)
SETTINGS = Settings.from_document(
    yaml.safe_load(resources.files(__package__).joinpath("bank.yaml").read_text())
)


@dataclass(frozen=True)
class JobInputs:
    """A schema's catalog, the bank settings with the data dictionary, and source row counts for sizing tables."""

    catalog: Catalog
    settings: Settings
    rows: Mapping[str, int]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        schema: str,
        *tables_to_count: str,
        lists: bool = True,
        keys: bool = True,
    ) -> JobInputs:
        """Read the inputs concurrently. ``lists=False`` skips the dictionary and ``keys=False`` skips foreign keys."""
        extracts = Extracts(spark, data_dir)
        read_tasks = [
            lambda: extracts.catalog(schema, foreign_keys=keys),
            lambda: extracts.dictionary(DOMAIN) if lists else Dictionary(),
            lambda: extracts.counts(*tables_to_count),
        ]
        catalog, dictionary, row_counts = run_concurrently(spark, read_tasks)
        return cls(catalog, SETTINGS.with_rules(dictionary=dictionary), row_counts)

    def blueprint(self, sizes: Mapping[str, int] | int, **rules) -> Blueprint:
        """Build a blueprint from per-table row counts, or one count for all tables, and any value rule overrides."""
        sizes = dict.fromkeys(self.catalog, sizes) if isinstance(sizes, int) else sizes
        return Blueprint(self.catalog, sizes, self.settings.with_rules(**rules).rules)


def ceil_div(dividend: int, divisor: int) -> int:
    """Return the quotient, rounded up."""
    return -(-dividend // divisor)


def read_with_new_row_flag(
    target: FolderDatabase, table_names: Iterable[str], tag: str, columns: Sequence[str]
) -> DataFrame:
    """Union the tables, adding ``table_name`` and ``is_new`` (written under ``tag``). Missing columns are null."""

    def read_flagged_rows(name: str, is_new: bool) -> DataFrame:
        table = target.table(name)
        df = table.read(
            [path for path in table.paths() if (path in table.paths(tag)) == is_new]
        )
        column_exprs = {
            column: quoted(column) if column in df.columns else "NULL"
            for column in columns
        }
        return df.selectExpr(
            *alias_expressions(
                {"table_name": literal(name), "is_new": literal(is_new), **column_exprs}
            )
        )

    return union_all(
        read_flagged_rows(name, is_new)
        for name in table_names
        for is_new in (False, True)
    )
