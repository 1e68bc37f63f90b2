"""Standin: generate, profile and check relational test data with Spark."""

from standin.model.catalog import Catalog, ForeignKey, Table
from standin.model.dictionary import Dictionary
from standin.operators.generate import (
    Generation,
    generate_like,
    generate_table,
    generate_tables,
)
from standin.operators.growth import Growth, count_free_keys
from standin.operators.pools import KeyPool
from standin.operators.profiling import learn_profile
from standin.plans.autoconfig import built_in_dictionary, guess_settings
from standin.plans.blueprint import Blueprint
from standin.plans.rules import ValueRules
from standin.plans.scenario import Scenario
from standin.plans.settings import Settings
from standin.plans.sizing import Ratio
from standin.session import build_session
from standin.sources.csv import read_csv, write_csv
from standin.sources.extracts import Extracts
from standin.sources.jdbc import SqlDatabase
from standin.sources.tables import CsvTable, FolderDatabase, StoredTable
from standin.workflows.automatic import configure_and_generate
from standin.workflows.chunks import generate_in_bulk, load_and_cut
from standin.workflows.learning import SavedProfile, learn_database
from standin.workflows.loading import load_delivery, load_tables
from standin.workflows.preflight import preflight
from standin.workflows.recorded import record_run, reproduce_run
from standin.workflows.stored_pools import StoredPool
from standin.workflows.updates import append_generated_rows

__all__ = [
    "Blueprint",
    "Catalog",
    "CsvTable",
    "Dictionary",
    "Extracts",
    "FolderDatabase",
    "ForeignKey",
    "Generation",
    "Growth",
    "KeyPool",
    "Ratio",
    "SavedProfile",
    "Scenario",
    "Settings",
    "SqlDatabase",
    "StoredPool",
    "StoredTable",
    "Table",
    "ValueRules",
    "build_session",
    "built_in_dictionary",
    "configure_and_generate",
    "count_free_keys",
    "generate_in_bulk",
    "generate_like",
    "generate_table",
    "generate_tables",
    "guess_settings",
    "learn_database",
    "learn_profile",
    "load_and_cut",
    "load_delivery",
    "load_tables",
    "preflight",
    "read_csv",
    "record_run",
    "reproduce_run",
]
