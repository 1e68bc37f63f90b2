"""Profile a source database and save the profile for later data synthesis."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from standin.model.catalog import Catalog
from standin.model.profile import Profile
from standin.operators.profiling import learn_profile, profile_to_df, profile_from_df
from standin.operators.sampling import Sample, draw_sample, sample_percent
from standin.session import run_concurrently, short_error_message, materialize
from standin.sources.files import Folder
from standin.sources.tables import JsonTable

log = logging.getLogger(__name__)

# Matches Spark error conditions and JDBC exceptions for a missing, corrupt or inaccessible source.
_SOURCE_ERROR_PATTERN = re.compile(
    r"\[(PATH_NOT_FOUND|TABLE_OR_VIEW_NOT_FOUND|UNABLE_TO_INFER_SCHEMA|CANNOT_READ_FILE_FOOTER|FAILED_READ_FILE"
    r"|FAILED_JDBC)\b|SQL\w*Exception"
)
_SKIPPED_FILE = "_skipped.json"


class SavedProfile:
    """A profile stored as JSON at full precision, one line per column."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = JsonTable(spark, path)

    def save(self, profile: Profile, skipped: Mapping[str, str] | None = None) -> None:
        """Overwrite the saved profile, recording the reason for each skipped table."""
        staged = self._table.stage(profile_to_df(self.spark, profile))
        Folder(self.spark, f"{self._table.path}/{staged.place}").write_text(
            _SKIPPED_FILE, json.dumps(skipped or {})
        )
        self._table.publish(staged, replace=True)

    def skipped(self) -> dict[str, str]:
        """Return the error message for each table that was skipped because it could not be read."""
        [path] = self._table.paths()
        return json.loads(Folder(self.spark, path).read_text(_SKIPPED_FILE))

    def frame(self) -> DataFrame:
        """Return the saved profile as a DataFrame."""
        return self._table.read()

    def load(self) -> Profile:
        """Load the saved profile for use in ``ValueRules``."""
        return profile_from_df(self.frame())


@dataclass
class LearningResult:
    """The skipped tables and samples from a profiling run, keyed by table name."""

    skipped: dict[str, str] = field(default_factory=dict)
    samples: dict[str, Sample] = field(default_factory=dict)


def learn_database(
    read_table: Callable[[str], DataFrame],
    tables: Iterable[str],
    saved: SavedProfile,
    *,
    sample_size: int | None = None,
    exclude: Mapping[str, Collection[str]] | None = None,
    quartiles: bool = True,
    seed: int = 42,
    count: Callable[[str], int] | None = None,
    sample_at_source: Callable[[str, float], DataFrame] | None = None,
    catalog: Catalog | None = None,
) -> LearningResult:
    """Profile the tables and save the result.

    Missing or corrupt tables are skipped and recorded in the saved profile. Any other error
    is raised and leaves the saved profile unchanged.

    Args:
        read_table: Returns a table's DataFrame by name, e.g. ``Extracts.table`` or ``SqlDatabase.scan``.
        sample_size: Approximate number of rows to sample per table. By default all rows are profiled.
        exclude: Sensitive columns by table. They are never read, so none of their values are saved.
        quartiles: Whether to compute quartiles, which synthesis does not need.
        count: Returns a table's row count without a scan, e.g. ``SqlDatabase.count``.
        sample_at_source: Returns a percentage of a table's rows, e.g. ``SqlDatabase.sample``. This pushes
            sampling down to the source, but ``seed`` no longer makes the sample reproducible.
        catalog: Provides the declared column lengths.
    """
    table_names = list(tables)
    result = LearningResult()
    if unknown_tables := set(exclude or ()) - set(table_names):
        raise ValueError(
            f"cannot exclude columns of {', '.join(sorted(unknown_tables))}: not among the tables to learn"
        )

    def run_or_skip(table: str, action: Callable[[], Any]) -> Any:
        try:
            return action()
        except (PySparkException, Py4JJavaError) as error:
            if not _SOURCE_ERROR_PATTERN.search(str(error)):
                raise
            log.warning("skipping %s: %s", table, short_error_message(error))
            result.skipped[table] = short_error_message(error)
            return None

    def drop_excluded_columns(table: str, df: DataFrame) -> DataFrame:
        excluded_cols = (exclude or {}).get(table, ())
        if unknown_cols := set(excluded_cols) - set(df.columns):
            raise ValueError(
                f"cannot exclude {', '.join(sorted(unknown_cols))}: {table} has no such column"
            )
        return df.drop(*excluded_cols)

    def sample_table(table: str) -> Sample:
        if sample_at_source is None:
            return draw_sample(
                drop_excluded_columns(table, read_table(table)),
                sample_size,
                seed,
                count(table) if count else None,
            )
        total_rows = count(table) if count else read_table(table).count()
        percent = sample_percent(total_rows, sample_size)
        return Sample(
            materialize(drop_excluded_columns(table, sample_at_source(table, percent)))[
                0
            ],
            total_rows,
            percent,
        )

    def read_profiling_input(table: str) -> DataFrame:
        if sample_size is None:
            return drop_excluded_columns(table, read_table(table))
        result.samples[table] = sample_table(table)
        return result.samples[table].rows

    read_tasks = (
        partial(run_or_skip, name, partial(read_profiling_input, name))
        for name in table_names
    )
    readable_dfs = {
        name: df
        for name, df in zip(table_names, run_concurrently(saved.spark, read_tasks))
        if df is not None
    }
    try:
        profile = learn_profile(readable_dfs, quartiles) if readable_dfs else {}
    except (PySparkException, Py4JJavaError) as error:
        if not _SOURCE_ERROR_PATTERN.search(str(error)):
            raise
        # The tables are profiled in shared passes, so retry each one separately to isolate the corrupt table.
        profile = {}
        for name, df in readable_dfs.items():
            profile |= (
                run_or_skip(name, partial(learn_profile, {name: df}, quartiles)) or {}
            )
    if set(table_names) <= set(result.skipped):
        raise RuntimeError(
            f"no table could be read, so the saved profile is left as it is: {result.skipped}"
        )
    table_defs = (catalog or {}).values()
    max_lengths = {
        (table.name, column.name): column.type.length
        for table in table_defs
        for column in table.columns
    }
    saved.save(
        {
            key: replace(column, max_length=max_lengths.get(key))
            for key, column in profile.items()
        },
        result.skipped,
    )
    return result
