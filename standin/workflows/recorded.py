"""Record a named run and later reproduce exactly the same database from that record alone."""

from __future__ import annotations

import dataclasses
import re
from dataclasses import asdict
from datetime import date

from standin.model.catalog import Catalog
from standin.model.dictionary import Dictionary, DictionaryEntry
from standin.model.profile import ColumnProfile
from standin.plans.blueprint import Blueprint
from standin.plans.rules import ValueRules
from standin.plans.scenario import Scenario, parse_optional_date
from standin.plans.seeds import table_seeds
from standin.plans.sizing import TableSize
from standin.sources.files import VersionedDocument
from standin.workflows.loading import Target
from standin.workflows.runs import Manifest, Workspace, run_blueprint


def with_table_seeds(blueprint: Blueprint, seed: int | None = None) -> Blueprint:
    """Return a copy of the blueprint with per-table seeds derived from ``seed``, which defaults to its global seed."""
    seed = blueprint.rules.seed if seed is None else seed
    rules = dataclasses.replace(
        blueprint.rules,
        seed=seed,
        table_seeds=table_seeds(seed, blueprint.dependencies),
    )
    return Blueprint(blueprint.catalog, blueprint.sizes, rules)


def record_run(
    workspace: Workspace,
    name: str,
    blueprint: Blueprint,
    target: Target | None = None,
    replace: bool = False,
) -> Manifest:
    """Run the blueprint with per-table seeds, then record it, replacing any earlier record with the same name."""
    record_store = _get_record_store(workspace, name)
    blueprint = with_table_seeds(blueprint)
    manifest = run_blueprint(workspace, blueprint, target, replace, record=name)
    record_store.save(_to_record(blueprint))
    return manifest


def load_recorded_blueprint(workspace: Workspace, name: str) -> Blueprint:
    """Load the blueprint of a recorded run. The original catalog and settings are not required."""
    record = _get_record_store(workspace, name).latest()
    if record is None:
        raise ValueError(f"no run is recorded as {name} in {workspace.path}")
    blueprint = _from_record(record)
    if _fingerprints(blueprint) != record["fingerprints"]:
        raise ValueError(
            f"{name} was recorded by a version of this library that generates other rows"
        )
    return blueprint


def reproduce_run(
    workspace: Workspace,
    name: str,
    output_workspace: Workspace | None = None,
    target: Target | None = None,
) -> Manifest:
    """Reproduce a recorded run in its original workspace or ``output_workspace``, overwriting the target's rows."""
    return run_blueprint(
        output_workspace or workspace,
        load_recorded_blueprint(workspace, name),
        target,
        replace=True,
        record=name,
    )


def _get_record_store(workspace: Workspace, name: str) -> VersionedDocument:
    if not re.fullmatch(r"\w[\w.-]*", name):
        raise ValueError(
            f"a record's name may have letters, digits, dots and hyphens, unlike {name!r}"
        )
    return VersionedDocument(workspace.spark, f"{workspace.path}/records/{name}")


def _fingerprints(blueprint: Blueprint) -> dict[str, str]:
    return {table: blueprint.fingerprint(table) for table in blueprint.tables}


def _to_record(blueprint: Blueprint) -> dict:
    rules = blueprint.rules
    return {
        "sizes": {table: asdict(size) for table, size in blueprint.sizes.items()},
        "fingerprints": _fingerprints(blueprint),
        "rules": asdict(
            dataclasses.replace(rules, profile=list(rules.profile.values()))
        ),
        "catalog": blueprint.catalog.to_document(),
    }


def _from_record(record: dict) -> Blueprint:
    def parse_dictionary(data: dict) -> Dictionary:
        entries = (
            DictionaryEntry(**entry | {"choices": tuple(entry["choices"])})
            for entry in data["entries"]
        )
        return Dictionary(tuple(entries), data["domain"])

    def parse_date_fields(data: dict, *field_names: str) -> dict:
        return data | {name: parse_optional_date(data[name]) for name in field_names}

    rules = record["rules"]
    scenario = record["rules"]["scenario"]
    profiles = (
        ColumnProfile(**parse_date_fields(column, "min_date", "max_date"))
        for column in rules["profile"]
    )
    parsed_fields = {
        "as_of": date.fromisoformat(rules["as_of"]),
        "dictionary": parse_dictionary(rules["dictionary"]),
        "profile": {
            (column.table_name, column.column_name): column for column in profiles
        },
        "scenario": Scenario(
            **parse_date_fields(scenario, "last_day")
            | {"lists": parse_dictionary(scenario["lists"])}
        ),
    }
    sizes = {table: TableSize(**size) for table, size in record["sizes"].items()}
    return Blueprint(
        Catalog.from_document(record["catalog"]),
        sizes,
        ValueRules(**rules | parsed_fields),
    )
