"""Tables, columns and keys of a database schema."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql.types import StructField, StructType

from standin.model.types import DeclaredType


@dataclass(frozen=True)
class Column:
    """A column definition."""

    name: str
    type: DeclaredType
    nullable: bool = True


@dataclass(frozen=True)
class Table:
    """A table definition with ordered columns and an optional primary key."""

    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for name in self.primary_key:
            self.column(name)

    @classmethod
    def declare(
        cls,
        name: str,
        types: Mapping[str, str],
        primary_key: Sequence[str] = (),
        not_null: Collection[str] = (),
    ) -> Table:
        """Build a table from column names and type names. Primary key columns are implicitly NOT NULL."""
        required = {*primary_key, *not_null}
        columns = (
            Column(column, DeclaredType.named(type_name), column not in required)
            for column, type_name in types.items()
        )
        return cls(name, tuple(columns), tuple(primary_key))

    @classmethod
    def like(
        cls,
        name: str,
        schema: StructType,
        primary_key: Sequence[str] = (),
        not_null: Collection[str] = (),
        types: Mapping[str, str] | None = None,
    ) -> Table:
        """Build a table from a Spark schema.

        Files do not record keys, NOT NULL constraints or lengths, so the caller supplies them.
        ``types`` overrides the type of individual columns.
        """
        inferred_types = {
            field.name: DeclaredType.of_field(field).name for field in schema
        }
        return cls.declare(
            name, {**inferred_types, **(types or {})}, primary_key, not_null
        )

    @property
    def schema(self) -> StructType:
        """The Spark schema used to store the table."""
        return StructType(
            [StructField(column.name, column.type.stored) for column in self.columns]
        )

    def column(self, name: str) -> Column:
        """Return the column with the given name."""
        for column in self.columns:
            if column.name == name:
                return column
        raise ValueError(f"table {self.name} has no column {name}")


@dataclass(frozen=True, order=True)
class ForeignKey:
    """A named foreign key constraint: ``columns`` of ``table`` reference ``parent_columns`` of ``parent``."""

    name: str
    table: str
    columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str]

    def __post_init__(self) -> None:
        if not self.columns or len(self.columns) != len(self.parent_columns):
            raise ValueError(
                f"foreign key {self.name} must pair each of its columns with a parent column"
            )
        object.__setattr__(self, "columns", tuple(self.columns))
        object.__setattr__(self, "parent_columns", tuple(self.parent_columns))


class Catalog(Mapping[str, Table]):
    """The tables of a schema, keyed by name, and the foreign keys between them.

    A foreign key may reference an undeclared parent table, so that checks can report it.
    """

    def __init__(
        self, tables: Iterable[Table], foreign_keys: Iterable[ForeignKey] = ()
    ):
        self._tables = {
            table.name: table for table in sorted(tables, key=lambda table: table.name)
        }
        self.foreign_keys = tuple(sorted(foreign_keys))
        for key in self.foreign_keys:
            for name in key.columns:
                self[key.table].column(name)

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            raise KeyError(f"table {name} is not declared")
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Catalog) and (dict(self), self.foreign_keys) == (
            dict(other),
            other.foreign_keys,
        )

    def keys_of(self, table: str) -> list[ForeignKey]:
        """Return the table's foreign keys, sorted by constraint name."""
        return [key for key in self.foreign_keys if key.table == table]

    def key_columns(self, table: str) -> set[str]:
        """Return the columns that are part of a primary or foreign key, or are referenced by a foreign key."""
        fk_columns = (name for key in self.keys_of(table) for name in key.columns)
        referenced_columns = (
            name
            for key in self.foreign_keys
            if key.parent == table
            for name in key.parent_columns
        )
        return {*self[table].primary_key, *fk_columns, *referenced_columns}

    def counter_columns(self, table: str) -> list[Column]:
        """Return the primary key columns that are generated from a sequence rather than inherited from a parent."""
        fk_columns = {name for key in self.keys_of(table) for name in key.columns}
        return [
            self[table].column(name)
            for name in self[table].primary_key
            if name not in fk_columns
        ]

    def value_columns(self, table: str) -> list[Column]:
        """Return the table's non-key columns."""
        key_columns = self.key_columns(table)
        return [
            column for column in self[table].columns if column.name not in key_columns
        ]

    def to_document(self) -> dict:
        """Serialize the catalog to a dict that can be written as JSON or YAML."""
        return {
            "tables": {
                table.name: {
                    "types": {
                        column.name: column.type.name for column in table.columns
                    },
                    "primary_key": list(table.primary_key),
                    "not_null": [
                        column.name for column in table.columns if not column.nullable
                    ],
                }
                for table in self.values()
            },
            "foreign_keys": [
                {
                    **asdict(key),
                    "columns": list(key.columns),
                    "parent_columns": list(key.parent_columns),
                }
                for key in self.foreign_keys
            ],
        }

    @classmethod
    def from_document(cls, document: Mapping) -> Catalog:
        """Deserialize a catalog from the output of ``to_document``."""
        return cls(
            (
                Table.declare(name, **table)
                for name, table in document["tables"].items()
            ),
            (ForeignKey(**key) for key in document.get("foreign_keys", ())),
        )
