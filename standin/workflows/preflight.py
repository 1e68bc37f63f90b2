"""Validate the catalog, settings and stored keys before a run, reporting all problems at once."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from standin.model.catalog import Catalog
from standin.model.dependencies import DependencyGraph
from standin.operators.cells import Tables
from standin.operators.key_checks import compute_key_stats
from standin.plans.settings import Settings
from standin.session import create_local_df, union_all

log = logging.getLogger(__name__)


class Finding(NamedTuple):
    """A single warning or failure. ``affected_rows`` is set only for findings on stored rows."""

    finding: str
    table_name: str
    constraint_name: str = ""
    severity: str = "FAIL"
    affected_rows: int | None = None


@dataclass(frozen=True)
class PreflightReport:
    """All findings from a preflight check."""

    findings: list[Finding]

    @property
    def passed(self) -> bool:
        """Whether there are no failures. Warnings are allowed."""
        return all(finding.severity != "FAIL" for finding in self.findings)

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per finding."""
        schema = "finding string, table_name string, constraint_name string, severity string, affected_rows bigint"
        return create_local_df(spark, self.findings, schema)


def preflight(
    catalog: Catalog, settings: Settings, stored_dfs: Tables
) -> PreflightReport:
    """Validate a catalog, its size settings and the key constraints of ``stored_dfs``. Nothing is written."""
    report = PreflightReport(
        [
            *_check_declarations(catalog, settings),
            *(_check_stored_rows(catalog, stored_dfs) if stored_dfs else ()),
        ]
    )
    log.info(
        "preflight %s with %d findings",
        "passed" if report.passed else "failed",
        len(report.findings),
    )
    return report


def _check_declarations(catalog: Catalog, settings: Settings) -> Iterator[Finding]:
    dependencies = DependencyGraph(catalog)
    for name, table in catalog.items():
        if not table.primary_key:
            yield Finding("no_primary_key", name, severity="WARN")
        is_root = dependencies.deferred.issuperset(catalog.keys_of(name))
        if is_root and name not in settings.anchors and name not in settings.ratios:
            yield Finding("root_without_anchor", name, severity="WARN")
    for key in catalog.foreign_keys:
        if key in dependencies.deferred:
            yield Finding("deferred_key", key.table, key.name, "WARN")
        if key.parent not in catalog:
            yield Finding("unknown_parent", key.table, key.name)
    yield from (
        Finding("unknown_anchor", table)
        for table in settings.anchors
        if table not in catalog
    )
    for table, ratio in settings.ratios.items():
        if table not in catalog or ratio.parent not in catalog:
            yield Finding("unknown_ratio", table)


def _check_stored_rows(catalog: Catalog, stored_dfs: Tables) -> Iterator[Finding]:
    primary_keys = {
        table: catalog[table].primary_key
        for table in stored_dfs
        if catalog[table].primary_key
    }
    foreign_keys = [key for key in catalog.foreign_keys if key.parent in catalog]

    def compute_stats(is_composite: bool) -> DataFrame:
        selected_primary_keys = {
            table: columns
            for table, columns in primary_keys.items()
            if (len(columns) > 1) == is_composite
        }
        return compute_key_stats(
            stored_dfs,
            selected_primary_keys,
            [key for key in foreign_keys if (len(key.columns) > 1) == is_composite],
        )

    # Computing key stats pads every row to the width of the widest key, so composite keys are processed separately.
    for stats in union_all(map(compute_stats, (False, True))).collect():
        if stats.constraint_name:
            violation_counts = {"orphan": stats.orphan_rows}
        else:
            violation_counts = {
                "null_key": stats.null_rows,
                "duplicate_key": stats.surplus_rows,
            }
        for finding, num_rows in violation_counts.items():
            if num_rows:
                yield Finding(
                    finding,
                    stats.table_name,
                    stats.constraint_name,
                    affected_rows=num_rows,
                )
