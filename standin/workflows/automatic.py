"""Generate and load a database from just a catalog, saving the inferred settings for later runs."""

from __future__ import annotations

from datetime import date

import yaml
from pyspark.sql import DataFrame, SparkSession

from standin.model.catalog import Catalog
from standin.plans.autoconfig import guess_settings
from standin.plans.blueprint import Blueprint
from standin.plans.settings import Settings
from standin.plans.sizing import DEFAULT_ROOT_ROWS
from standin.session import create_local_df
from standin.sources.files import Folder, read_yaml
from standin.workflows.loading import Target
from standin.workflows.runs import Workspace, generate_database

SETTINGS_FILE = "settings.yaml"


def configure_and_generate(
    workspace: Workspace,
    catalog: Catalog,
    root_rows: int = DEFAULT_ROOT_ROWS,
    target: Target | None = None,
    as_of: date | None = None,
) -> Settings:
    """Infer settings, save them in the workspace, generate and load the database from that file, and return them.

    The file contains the dictionary, the table sizes and some scenarios. This run applies no scenario.

    Raises:
        FileExistsError: The workspace already has a ``SETTINGS_FILE``, which may contain manual edits.
    """
    settings_yaml = yaml.safe_dump(
        guess_settings(catalog, root_rows, as_of), sort_keys=False
    )
    Folder(workspace.spark, workspace.path).write_text(SETTINGS_FILE, settings_yaml)
    settings = Settings.from_document(
        read_yaml(workspace.spark, f"{workspace.path}/{SETTINGS_FILE}")
    )
    generate_database(workspace, catalog, settings, target)
    return settings


def describe_settings(
    spark: SparkSession, catalog: Catalog, settings: Settings
) -> DataFrame:
    """Summarize the effective settings for each table.

    Each row has the table's domain, the parent and ratio that determine its size, the columns that have a
    value list, and the scenarios that change its size or value lists. Names are sorted and comma-separated.
    """
    base_blueprint = settings.blueprint(catalog)
    scenario_blueprints = {
        name: settings.blueprint(catalog, name) for name in sorted(settings.scenarios)
    }

    def get_value_lists(blueprint: Blueprint, table: str) -> dict[str, list[str]]:
        choices = {
            column.name: blueprint.rules.choices(table, column)
            for column in catalog.value_columns(table)
        }
        return {name: values for name, values in sorted(choices.items()) if values}

    def describe_table(table: str) -> tuple:
        ratio = settings.ratios.get(table)
        base_config = (
            base_blueprint.rows(table),
            get_value_lists(base_blueprint, table),
        )
        overriding_scenarios = [
            name
            for name, variant in scenario_blueprints.items()
            if (variant.rows(table), get_value_lists(variant, table)) != base_config
        ]
        sizing = (ratio.parent, float(ratio.ratio)) if ratio else (None, None)
        return (
            table,
            base_blueprint.rules.domain,
            *sizing,
            ",".join(get_value_lists(base_blueprint, table)),
            ",".join(overriding_scenarios),
        )

    settings_schema = "domain_name string, parent_table string, ratio double, listed_columns string, scenarios string"
    return create_local_df(
        spark, map(describe_table, catalog), f"table_name string, {settings_schema}"
    )
