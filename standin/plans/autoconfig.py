"""Infer initial settings from catalog metadata alone."""

from __future__ import annotations

import math
import re
from datetime import date
from importlib import resources

import yaml

from standin.model.catalog import Catalog
from standin.model.dictionary import SECTIONS, Dictionary
from standin.plans.blueprint import Blueprint
from standin.plans.sizing import DEFAULT_ROOT_ROWS, ratio_by_name

GENERAL_DOMAIN = "general"
PEAK_TABLES = 3
PEAK_FACTOR = 3.0
GROWTH_FACTOR = 2.0


def _load_builtin_domains() -> dict:
    return yaml.safe_load(
        resources.files(__package__)
        .joinpath("domains.yaml")
        .read_text(encoding="utf-8")
    )


def built_in_dictionary(domain: str) -> Dictionary:
    """Load the bundled value lists for ``core_banking``, ``commerce``, ``insurance``, ``healthcare`` or ``general``."""
    return Dictionary.from_document(_load_builtin_domains()).using(domain)


def infer_domain(catalog: Catalog) -> str:
    """Return the bundled domain with the most keyword matches in the table and column names."""
    names = [
        name
        for table in catalog.values()
        for name in (table.name, *(column.name for column in table.columns))
    ]
    words = {
        word.removesuffix("s")
        for name in names
        for word in re.findall("[a-z]+", name.lower())
    }
    scores = {
        domain: sum(word.removesuffix("s") in words for word in keywords)
        for domain, keywords in _load_builtin_domains()["telling_words"].items()
    }
    best_domain = max(scores, key=scores.get)
    return best_domain if scores[best_domain] > 1 else GENERAL_DOMAIN


def guess_settings(
    catalog: Catalog, root_rows: int = DEFAULT_ROOT_ROWS, as_of: date | None = None
) -> dict:
    """Build the contents of a starter settings file, including the dictionary and scenarios, for manual tuning.

    Inferred values are listed per table or column so that each can be edited independently.
    """
    domain, (row_counts, ratios) = infer_domain(catalog), _infer_sizes(
        catalog, root_rows
    )
    value_lists = _infer_value_lists(catalog, built_in_dictionary(domain))
    return {
        "generation": {"seed": 42, "as_of": as_of or "today"},
        "anchor_entities": {
            table: root_rows for table in row_counts if table not in ratios
        },
        "ratios": ratios,
        "domain_profile": domain,
        "domains": {domain: {SECTIONS["table"]: value_lists}},
        "scenarios": _infer_scenarios(catalog, row_counts, value_lists),
    }


def _infer_sizes(
    catalog: Catalog, root_rows: int
) -> tuple[dict[str, int], dict[str, dict]]:
    """Return each table's row count, and each child table's parent and ratio.

    The ratio is inferred from the child's name. A one-to-one or junction table is sized from a parent in
    its primary key, with the ratio capped at the number of key combinations of its other identifying parents.
    """
    blueprint = Blueprint(catalog, {})
    row_counts = {}
    ratios = {}
    for table in blueprint.dependencies.order:
        parent = blueprint.dependencies.first_parent(table)
        ratio = ratio_by_name(table)
        leading_keys = [
            keys[0]
            for keys in blueprint.families(table)
            if keys[0] in blueprint.identifying_keys(table)
        ]
        if identifying_parents := [
            key.parent for key in leading_keys if key.parent in row_counts
        ]:
            parent, *other_parents = identifying_parents
            ratio = max(
                1, min(ratio, math.prod(row_counts[other] for other in other_parents))
            )
        if parent:
            ratios[table] = {"parent": parent, "ratio": ratio}
        row_counts[table] = row_counts[parent] * ratio if parent else root_rows
    return row_counts, ratios


def _infer_value_lists(
    catalog: Catalog, dictionary: Dictionary
) -> dict[str, dict[str, list[str]]]:
    """Return value lists by table and column. Tables match by prefix, so ``x_details`` must come before ``x``."""
    value_lists: dict[str, dict[str, list[str]]] = {}
    for table in sorted(catalog, reverse=True):
        for column in catalog.value_columns(table):
            if choices := dictionary.choices(table, column):
                value_lists.setdefault(table, {})[column.name] = choices
    return value_lists


def _infer_scenarios(
    catalog: Catalog,
    row_counts: dict[str, int],
    value_lists: dict[str, dict[str, list[str]]],
) -> dict:
    """Build default scenarios: a peak in the largest leaf tables, growth of the most referenced table, and final statuses."""

    def can_grow(table: str) -> bool:
        return bool(catalog.counter_columns(table)) or not catalog[table].primary_key

    reference_counts = {
        table: sum(key.parent == table for key in catalog.foreign_keys)
        for table in catalog
        if can_grow(table)
    }
    largest_leaves = sorted(
        (table for table in reference_counts if not reference_counts[table]),
        key=lambda table: -row_counts[table],
    )
    most_referenced = sorted(
        reference_counts, key=lambda table: -reference_counts[table]
    )
    final_statuses = {
        table: {
            column: choices[-1:]
            for column, choices in by_column.items()
            if "status" in column.lower()
        }
        for table, by_column in value_lists.items()
    }
    return {
        "peak_activity": {
            "description": "The busiest tables triple within the last 30 days",
            "volume_skews": dict.fromkeys(largest_leaves[:PEAK_TABLES], PEAK_FACTOR),
            "date_context": {"date_range_years": 0},
        },
        "rapid_growth": {
            "description": "The table that most others depend on doubles within half a year",
            "volume_skews": dict.fromkeys(most_referenced[:1], GROWTH_FACTOR),
            "date_context": {"date_range_years": 0.5},
        },
        "wind_down": {
            "description": "Every status is at its final value",
            "column_overrides": {
                table: by_column
                for table, by_column in final_statuses.items()
                if by_column
            },
        },
    }
