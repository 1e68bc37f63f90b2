"""Generate, profile and check relational test data with Spark."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import yaml
from pyspark.sql import DataFrame, SparkSession

from standin.model.catalog import Catalog
from standin.model.dictionary import Dictionary
from standin.operators.sampling import DEFAULT_SAMPLE_SIZE
from standin.plans.autoconfig import built_in_dictionary, guess_settings
from standin.plans.settings import Settings
from standin.plans.sizing import DEFAULT_ROOT_ROWS
from standin.session import build_session, run_concurrently
from standin.sources.csv import BYTES_PER_FILE, read_csv
from standin.sources.extracts import Extracts
from standin.sources.files import Folder, read_yaml
from standin.sources.jdbc import SqlDatabase
from standin.sources.tables import (
    FolderDatabase,
    GeneratedCsvTable,
    GzippedCsvTable,
    StoredTable,
)
from standin.workflows.automatic import configure_and_generate
from standin.workflows.chunks import load_and_cut
from standin.workflows.learning import SavedProfile, learn_database
from standin.workflows.loading import Target, load_delivery
from standin.workflows.preflight import preflight
from standin.workflows.recorded import record_run, reproduce_run
from standin.workflows.runs import (
    Manifest,
    RunFailed,
    Workspace,
    largest_tables,
    refresh_database,
    run_blueprint,
)
from standin.workflows.updates import append_generated_rows

log = logging.getLogger(__name__)

FORMATS = {"csv": GeneratedCsvTable, "csv.gz": GzippedCsvTable, "parquet": StoredTable}


@dataclass(frozen=True)
class Source:
    """A catalog, the ways to read those of its tables that are ``stored``, and any dictionary kept with them."""

    catalog: Catalog
    stored: Sequence[str] = ()
    read: Callable[[str], DataFrame] | None = None
    count: Callable[[str], int] | None = None
    dictionary: Dictionary = Dictionary()
    sample: Callable[[str, float], DataFrame] | None = None


class Commands:
    """One method per command. Each returns the process's exit status."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options

    def generate(self) -> int:
        """Generate every table as files, and load them if there is a target."""
        source = self._source()
        options = self.options
        workspace = self._workspace()
        live_rows = self._live_rows(source) if options.auto_size else None
        blueprint = self._settings(source).blueprint(
            source.catalog, options.scenario, live_rows
        )
        if options.record:
            return self._report(
                record_run(
                    workspace,
                    options.record,
                    blueprint,
                    self._target(),
                    options.replace,
                )
            )
        return self._report(
            run_blueprint(workspace, blueprint, self._target(), options.replace)
        )

    def refresh(self) -> int:
        """Note schema changes, size tables like the source and replace the target's rows."""
        source = self._source()
        workspace = self._workspace()
        scenario = self.options.scenario
        settings = self._settings(source)
        live_rows = self._live_rows(source)
        return self._report(
            refresh_database(
                workspace, source.catalog, live_rows, self._target(), settings, scenario
            )
        )

    def reproduce(self) -> int:
        """Rebuild a recorded run."""
        return self._report(
            reproduce_run(self._workspace(), self.options.record, target=self._target())
        )

    def auto(self) -> int:
        """Guess settings, save them in the workspace, and generate and load from them."""
        workspace = self._workspace()
        configure_and_generate(
            workspace, self._source().catalog, self.options.root_rows, self._target()
        )
        return self._report(workspace.manifests.latest())

    def top_up(self) -> int:
        """Add generated rows to the tables of a filled target."""
        source, options = self._source(), self.options
        rows = dict(options.rows)
        rules = self._settings(source).rules
        return _print_counts(
            append_generated_rows(
                self._target(), source.catalog, rows, rules, options.name, options.pools
            )
        )

    def deliver(self) -> int:
        """Append a folder of TABLE.parquet and TABLE.csv to a filled target, and quarantine what it must refuse."""
        catalog = self._source().catalog
        options = self.options
        delivered = {}
        for name in Folder(self.spark, options.delivery).names():
            (table, _, kind), path = name.rpartition("."), f"{options.delivery}/{name}"
            if kind == "csv":
                delivered[table] = read_csv(self.spark, [path], catalog[table].schema)
            elif kind == "parquet":
                delivered[table] = self.spark.read.parquet(path)
        quarantine = FolderDatabase(self.spark, options.quarantine)
        precedence = _group_columns_by_table(options.precedence)
        return _print_counts(
            load_delivery(
                delivered, self._target(), catalog, quarantine, options.name, precedence
            )
        )

    def import_csv(self) -> int:
        """Load one large CSV file into a table, and cut it into pieces that each load alone."""
        options = self.options
        schema = self._source().catalog[self.options.table].schema
        table = FolderDatabase(self.spark, options.target).table(options.table)
        return _print_counts(
            load_and_cut(options.file, schema, table, options.pieces, options.max_bytes)
        )

    def learn(self) -> int:
        """Profile the source's tables and save the profile."""
        source, options = self._source(), self.options
        if options.sample_at_source and source.sample is None:
            raise ValueError("only a SQL database can sample its own rows")
        learning = learn_database(
            source.read,
            options.tables or source.stored,
            SavedProfile(self.spark, options.profile),
            sample_size=options.sample_size or None,
            exclude=_group_columns_by_table(options.exclude),
            count=source.count,
            sample_at_source=source.sample if options.sample_at_source else None,
            catalog=source.catalog,
        )
        return 1 if learning.skipped else 0

    def preflight(self) -> int:
        """Check the catalog, the size settings and the stored keys."""
        source = self._source()
        settings = Settings.from_document(read_yaml(self.spark, *self.options.settings))
        report = preflight(
            source.catalog,
            settings,
            {table: source.read(table) for table in source.stored},
        )
        report.frame(self.spark).show(len(report.findings), truncate=False)
        print("passed" if report.passed else "failed")
        return 0 if report.passed else 1

    def configure(self) -> int:
        """Print settings that are guessed from the catalog."""
        print(
            yaml.safe_dump(
                guess_settings(self._source().catalog, self.options.root_rows),
                sort_keys=False,
            )
        )
        return 0

    def _database(self, url: str, schema: str | None) -> SqlDatabase:
        properties = (
            read_yaml(self.spark, self.options.connection)
            if self.options.connection
            else {}
        )
        return SqlDatabase(
            self.spark,
            url,
            schema,
            {name: str(value) for name, value in properties.items()},
        )

    def _source(self) -> Source:
        place = self.options.source
        schema = self.options.schema
        if place.startswith("jdbc:"):
            database = self._database(place, schema)
            catalog = database.catalog()
            return Source(
                catalog,
                list(catalog),
                database.scan,
                database.count,
                sample=database.sample,
            )
        if place.endswith((".yaml", ".yml", ".json")):
            return Source(Catalog.from_document(read_yaml(self.spark, place)))
        extracts = Extracts(self.spark, place)
        catalog = extracts.catalog(schema)
        dictionary = (
            extracts.dictionary() if extracts.stored(["domain_lists"]) else Dictionary()
        )
        return Source(
            catalog,
            extracts.stored(catalog),
            extracts.table,
            extracts.count,
            dictionary,
        )

    def _live_rows(self, source: Source) -> dict[str, int]:
        counts = run_concurrently(
            self.spark, (partial(source.count, table) for table in source.stored)
        )
        return dict(zip(source.stored, counts))

    def _settings(self, source: Source) -> Settings:
        options, changes = self.options, {}
        settings = Settings.from_document(read_yaml(self.spark, *options.settings))
        if options.seed is not None:
            changes["seed"] = options.seed
        if options.domain:
            own = (
                known
                for known in (settings.rules.dictionary, source.dictionary)
                if options.domain in known.domains
            )
            changes["dictionary"] = next(
                own, built_in_dictionary(options.domain)
            ).using(options.domain)
        if options.profile:
            changes["profile"] = SavedProfile(self.spark, options.profile).load()
        return settings.with_rules(**changes)

    def _workspace(self) -> Workspace:
        return Workspace(
            self.spark, self.options.workspace, FORMATS[self.options.format]
        )

    def _target(self) -> Target | None:
        place = self.options.target
        if place is None or self.options.dry_run:
            return None
        if place.startswith("jdbc:"):
            return self._database(place, self.options.target_schema)
        return FolderDatabase(self.spark, place)

    def _report(self, manifest: Manifest) -> int:
        largest_tables(self.spark, manifest).show(truncate=False)
        return 0


def _group_columns_by_table(names: Sequence[str]) -> dict[str, list[str]]:
    """The columns of each table, from names like ``TABLE.COLUMN``."""
    columns: dict[str, list[str]] = {}
    for name in names:
        table, _, column = name.partition(".")
        columns.setdefault(table, []).append(column)
    return columns


def _table_and_rows(text: str) -> tuple[str, int]:
    table, rows = text.split("=")
    return table, int(rows)


def _print_counts(counts: Mapping[str, int]) -> int:
    for name, count in counts.items():
        print(f"{name}\t{count}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    connection, source, settings, rules, output, filled = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    connection.add_argument(
        "--connection",
        metavar="FILE",
        help="YAML file of JDBC properties, such as user",
    )
    source.add_argument(
        "source",
        help="a JDBC URL, a folder of extracts, or a catalog in a YAML or JSON file",
    )
    source.add_argument("--schema", help="the schema to take from the source")
    settings.add_argument(
        "--settings",
        nargs="+",
        default=[],
        metavar="FILE",
        help="sizes, dictionary and scenarios",
    )
    rules.add_argument(
        "--domain",
        help="a domain of the settings, of the extracts, or else a bundled one",
    )
    rules.add_argument(
        "--profile", metavar="FOLDER", help="take values from this saved profile"
    )
    rules.add_argument("--seed", type=int)
    output.add_argument(
        "--workspace",
        required=True,
        metavar="FOLDER",
        help="where files and manifests go",
    )
    output.add_argument(
        "--format",
        choices=FORMATS,
        default="csv",
        help="the format of the generated files",
    )
    output.add_argument("--target", help="a JDBC URL or a folder to load")
    output.add_argument("--target-schema", help="the schema to load in a JDBC target")
    output.add_argument(
        "--dry-run",
        action="store_true",
        help="write the files and leave the target alone",
    )
    filled.add_argument(
        "--target",
        required=True,
        help="the JDBC URL or the folder of the filled database",
    )
    filled.add_argument("--target-schema", help="the schema to load in a JDBC target")
    filled.set_defaults(dry_run=False)

    parser = argparse.ArgumentParser(prog="standin", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        method: Callable, *groups: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = method.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=method.__doc__, parents=[*groups, connection]
        )
        added.set_defaults(run=method)
        return added

    generate = command(Commands.generate, source, settings, rules, output)
    generate.add_argument(
        "--auto-size",
        action="store_true",
        help="size tables by live counts and by their names",
    )
    generate.add_argument(
        "--replace",
        action="store_true",
        help="replace the target's rows instead of appending",
    )
    generate.add_argument(
        "--record", metavar="NAME", help="record the run under this name"
    )
    for varied in (
        generate,
        command(Commands.refresh, source, settings, rules, output),
    ):
        varied.add_argument("--scenario", help="one of the settings' scenarios")
    command(Commands.reproduce, output).add_argument(
        "record", help="the name that the run was recorded under"
    )
    top_up = command(Commands.top_up, source, settings, rules, filled)
    top_up.add_argument(
        "--rows",
        nargs="+",
        type=_table_and_rows,
        required=True,
        metavar="TABLE=N",
        help="rows to add",
    )
    top_up.add_argument(
        "--name",
        help="a name under which the run can be repeated without adding its rows twice",
    )
    top_up.add_argument(
        "--pools",
        metavar="FOLDER",
        help="where to keep the parents' key pools for the next run",
    )
    deliver = command(Commands.deliver, source, filled)
    deliver.add_argument(
        "--delivery", required=True, metavar="FOLDER", help="the delivered tables"
    )
    deliver.add_argument("--name", required=True, help="the delivery's name")
    deliver.add_argument(
        "--quarantine", required=True, metavar="FOLDER", help="where refused rows go"
    )
    deliver.add_argument(
        "--precedence",
        nargs="+",
        default=[],
        metavar="TABLE.COLUMN",
        help="the least wins a key",
    )
    import_csv = command(Commands.import_csv, source)
    import_csv.add_argument("--file", required=True, help="the CSV file")
    import_csv.add_argument(
        "--table", required=True, help="the declared table that it holds"
    )
    import_csv.add_argument(
        "--target", required=True, metavar="FOLDER", help="the database to load"
    )
    import_csv.add_argument(
        "--pieces", required=True, metavar="FOLDER", help="a new folder for the pieces"
    )
    import_csv.add_argument(
        "--max-bytes",
        type=int,
        default=BYTES_PER_FILE,
        help="the limit on a piece's size",
    )
    learn = command(Commands.learn, source)
    learn.add_argument(
        "--profile", required=True, metavar="FOLDER", help="where to save the profile"
    )
    learn.add_argument("--tables", nargs="+", help="learn only these tables")
    learn.add_argument(
        "--sample-size",
        type=int,
        default=DEFAULT_SAMPLE_SIZE,
        help="rows per table; 0 for all",
    )
    learn.add_argument(
        "--sample-at-source",
        action="store_true",
        help="let the database draw; not repeatable",
    )
    learn.add_argument(
        "--exclude",
        nargs="+",
        default=[],
        metavar="TABLE.COLUMN",
        help="sensitive columns",
    )
    command(Commands.preflight, source, settings)
    for guessing in (
        command(Commands.configure, source),
        command(Commands.auto, source, output),
    ):
        guessing.add_argument(
            "--root-rows",
            type=int,
            default=DEFAULT_ROOT_ROWS,
            help="rows of each root table",
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return options.run(
            Commands(SparkSession.getActiveSession() or build_session(), options)
        )
    except RunFailed as failure:
        log.error("the run failed: %s", failure)
        return 1
