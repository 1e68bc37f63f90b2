"""File-based tables with atomic loads.

Each load is a regular Spark write to a new subdirectory, committed by adding a small JSON file to
the table's commit log. Readers never see a partial load, a table can be overwritten from its own
rows, and overwriting deletes no files. Each commit lists only the loads it adds and removes.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from threading import Lock

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from standin.functions.sql import quoted
from standin.session import run_concurrently, create_local_df, write_with_metrics
from standin.sources.csv import read_written, write_chunks, write_csv
from standin.sources.files import VersionedDocument, Folder

_PARTITION_COL = "standin_part"


@dataclass(frozen=True)
class StagedLoad:
    """A load that is written but not yet committed, with optional per-column min/max statistics."""

    place: str
    rows: int
    schema: StructType
    bounds: dict[str, list] = field(default_factory=dict)


@dataclass
class _TableSnapshot:
    """Table state after replaying ``changes`` commits: the active loads by path and every tag ever committed."""

    changes: int = 0
    schema: StructType | None = None
    loads: dict[str, dict] = field(default_factory=dict)
    seen: set[str] = field(default_factory=set)


class StoredTable:
    """A Parquet table backed by a commit log. Concurrent writers are not supported.

    ``schema`` is used for reads until the first load is committed. A load may have a *tag*, such
    as a delivery name, which lets a rerun detect work that is already done.
    """

    format = "parquet"

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._schema = schema
        self._changes = VersionedDocument(spark, f"{self.path}/_contents")
        self._known, self._lock = _TableSnapshot(), Lock()

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer for the rows. Parquet uses Zstandard compression unless the session sets a codec."""
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        return (
            rows.write.option("compression", codec)
            if self.format == "parquet"
            else rows.write
        )

    def _write(self, rows: DataFrame, path: str) -> None:
        self._writer(rows).save(path, self.format)

    def _read(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _contents(self) -> _TableSnapshot:
        """Return the current snapshot, reading only the commits added since the last call."""
        with self._lock:
            snapshot = self._known
            while commit := self._changes.version(snapshot.changes + 1):
                for folder in commit["removed"]:
                    del snapshot.loads[f"{self.path}/{folder}"]
                snapshot.loads |= {
                    f"{self.path}/{load['folder']}": load for load in commit["added"]
                }
                snapshot.seen |= {load["tag"] for load in commit["added"]}
                snapshot.schema = (
                    StructType.fromJson(commit["schema"])
                    if commit["added"]
                    else snapshot.schema
                )
                snapshot.changes += 1
            return snapshot

    def paths(self, tag: str | None = None) -> list[str]:
        """Return the directories of the active loads, optionally filtered by tag, for other tools to read."""
        return [
            path
            for path, load in self._contents().loads.items()
            if tag in (None, load["tag"])
        ]

    def paths_near(
        self, rows: DataFrame, column: str, partition_expr: Column
    ) -> list[str]:
        """Prune ``paths`` to those whose bounds on ``column`` may overlap ``rows``, without opening their data files.

        ``rows`` is summarized as one min/max range per value of ``partition_expr``, which must increase
        monotonically with ``column``. An outlier then matches only nearby loads instead of widening one global range.
        """
        bounds_by_path = {
            path: load["bounds"].get(column)
            for path, load in self._contents().loads.items()
            if load["rows"]
        }
        ranges = (
            [
                bounds
                for _, _, bounds in _parts(
                    rows.dropna(subset=quoted(column)), column, partition_expr
                )
            ]
            if bounds_by_path
            else []
        )
        if not all(ranges):
            return list(bounds_by_path)
        lower_bounds, upper_bounds = (
            sorted(bounds[i] for bounds in ranges) for i in (0, 1)
        )

        def overlaps(low: int | str, high: int | str) -> bool:
            index = bisect_left(upper_bounds, low)
            return index < len(lower_bounds) and lower_bounds[index] <= high

        return [
            path
            for path, bounds in bounds_by_path.items()
            if not bounds or overlaps(*bounds)
        ]

    def unused_paths(self) -> list[str]:
        """Return the directories of replaced and failed loads. Delete them only when no reader or writer is active."""
        active_folders = {
            load["folder"].partition("/")[0] for load in self._contents().loads.values()
        }
        names = Folder(self.spark, self.path).names()
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("load-") and name not in active_folders
        ]

    def row_count(self, paths: Sequence[str] | None = None) -> int:
        """Return the row count recorded at write time for all active loads, or only those in ``paths``."""
        loads = self._contents().loads
        return sum(loads[path]["rows"] for path in (loads if paths is None else paths))

    def tags(self) -> list[str | None]:
        """Return the tag of each active load."""
        return [load["tag"] for load in self._contents().loads.values()]

    def has_seen(self, tag: str) -> bool:
        """Return whether a load with this tag was ever published, even if it has since been replaced."""
        return tag in self._contents().seen

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only the loads in ``paths``. Later loads do not affect the DataFrame."""
        schema = self._contents().schema or self._schema
        if schema is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        paths = self.paths() if paths is None else paths
        return (
            self._read(paths, schema)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def stage(self, rows: DataFrame) -> StagedLoad:
        """Write the rows to a new directory that is invisible to readers until published."""
        folder = _new_load_folder_name()
        metrics = write_with_metrics(
            rows,
            lambda observed_df: self._write(observed_df, f"{self.path}/{folder}"),
            rows=F.count("*"),
        )
        return StagedLoad(folder, metrics["rows"], rows.schema)

    def stage_parts(
        self,
        rows: DataFrame,
        column: str,
        partition_expr: Column,
        without: Sequence[str] = (),
    ) -> list[StagedLoad]:
        """Stage one load per integer value of ``partition_expr``, with bounds on ``column`` for ``paths_near`` pruning.

        Only Parquet is partitioned; other formats produce a single load without bounds. Columns in
        ``without`` can be used in ``partition_expr`` but are not written.
        """
        if self.format != "parquet":
            return [self.stage(rows.drop(*without))]
        folder = _new_load_folder_name()
        schema = rows.drop(*without).schema
        partitioned_df = rows.withColumn(
            _PARTITION_COL, F.coalesce(partition_expr.cast("long"), F.lit(0))
        ).drop(*without)
        self._writer(partitioned_df).partitionBy(_PARTITION_COL).parquet(
            f"{self.path}/{folder}"
        )
        partition_stats = _parts(
            self._read([f"{self.path}/{folder}"], partitioned_df.schema),
            column,
            F.col(_PARTITION_COL),
        )
        staged_loads = [
            StagedLoad(
                f"{folder}/{_PARTITION_COL}={partition}",
                count,
                schema,
                {column: bounds},
            )
            for partition, count, bounds in partition_stats
        ]
        return staged_loads or [StagedLoad(folder, 0, schema)]

    def read_staged(self, staged: StagedLoad) -> DataFrame:
        """Read staged rows so they can be validated before publishing."""
        return self._read([f"{self.path}/{staged.place}"], staged.schema)

    def publish(
        self, staged: StagedLoad, replace: bool = False, tag: str | None = None
    ) -> None:
        """Atomically append a staged load, or overwrite the table with it if ``replace`` is set."""
        self.swap(self.paths() if replace else [], [staged], tag)

    def swap(
        self,
        paths: Sequence[str],
        staged_loads: Sequence[StagedLoad],
        tag: str | None = None,
    ) -> None:
        """Atomically remove the loads in ``paths`` and add ``staged_loads``, which must share a schema."""
        snapshot = self._contents()
        removed = sorted({snapshot.loads[path]["folder"] for path in paths})
        has_remaining_loads = len(removed) < len(snapshot.loads)
        if (
            staged_loads
            and has_remaining_loads
            and snapshot.schema.simpleString() != staged_loads[0].schema.simpleString()
        ):
            raise ValueError(
                f"cannot append {staged_loads[0].schema.simpleString()} to {self.path}, which has other columns"
            )
        commit = {
            "removed": removed,
            "added": [
                {
                    "folder": load.place,
                    "rows": load.rows,
                    "bounds": load.bounds,
                    "tag": tag,
                }
                for load in staged_loads
            ],
            "schema": staged_loads[0].schema.jsonValue() if staged_loads else None,
        }
        self._changes.save(commit, snapshot.changes + 1)

    def release(self, staged: StagedLoad) -> None:
        """No-op: a staged directory is either already committed or invisible to readers."""

    def append(self, rows: DataFrame, tag: str | None = None) -> int:
        """Append the rows and return the number written."""
        staged = self.stage(rows)
        self.publish(staged, tag=tag)
        return staged.rows

    def replace(self, rows: DataFrame, tag: str | None = None) -> int:
        """Overwrite the table and return the number of rows written. ``rows`` may be derived from ``read``."""
        staged = self.stage(rows)
        self.publish(staged, replace=True, tag=tag)
        return staged.rows

    def clear(self) -> None:
        """Remove all rows from the table."""
        self.swap(self.paths(), [])


def _new_load_folder_name() -> str:
    return f"load-{uuid.uuid4().hex[:12]}"


def _parts(
    rows: DataFrame, column: str, partition_expr: Column
) -> list[tuple[int, int, list | None]]:
    """Return each partition's value, row count and ``column`` bounds (None unless JSON preserves the type's order)."""
    values_df = rows.select(partition_expr, quoted(column)).toDF("part", "value")
    partition_stats = (
        values_df.groupBy("part")
        .agg(F.count("*"), F.min("value"), F.max("value"))
        .collect()
    )
    serializers = {int: int, str: str, date: date.isoformat}
    return [
        (
            partition,
            count,
            (
                list(map(serializers[type(low)], (low, high)))
                if type(low) in serializers
                else None
            ),
        )
        for partition, count, low, high in sorted(partition_stats)
    ]


class CsvTable(StoredTable):
    """A table stored as size-limited CSV files for database bulk loading."""

    format = "csv"

    def _write(self, rows: DataFrame, path: str) -> None:
        write_csv(rows, path)

    def _read(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return read_written(self.spark, paths, schema)


class GeneratedCsvTable(CsvTable):
    """A CSV table for generated rows. Tasks are sized in advance, so each writes one file without counting bytes."""

    def _write(self, rows: DataFrame, path: str) -> None:
        write_chunks(rows, path)


class GzippedCsvTable(GeneratedCsvTable):
    """A gzipped CSV table for generated rows, for runs where plain CSV would be several times the target's size."""

    format = "csv.gz"

    def _write(self, rows: DataFrame, path: str) -> None:
        write_chunks(rows, path, compressed=True)


class JsonTable(StoredTable):
    """A table stored as JSON Lines files."""

    format = "json"

    def _read(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).json(list(paths), mode="FAILFAST")


class FolderDatabase:
    """A directory with one stored table per subdirectory."""

    def __init__(
        self, spark: SparkSession, path: str, kind: type[StoredTable] = StoredTable
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._kind = kind

    def table(self, name: str, schema: StructType | str | None = None) -> StoredTable:
        """Return the named table. It does not have to exist yet."""
        if "/" in name or not name.strip("."):
            raise ValueError(f"the table name {name!r} cannot be a folder's name")
        return self._kind(self.spark, f"{self.path}/{name}", schema)

    def read(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read several tables concurrently and return them keyed by name, in the given order."""
        tables = {name: self.table(name) for name in names}
        return dict(
            zip(
                tables,
                run_concurrently(self.spark, (table.read for table in tables.values())),
            )
        )

    def publish(
        self,
        staged_loads: Mapping[str, StagedLoad],
        replace: bool,
        tags: Mapping[str, str | None],
    ) -> None:
        """Publish each table's staged load. No foreign keys are enforced, so tables are committed independently."""
        for name, staged in staged_loads.items():
            self.table(name).publish(staged, replace, tags.get(name))
