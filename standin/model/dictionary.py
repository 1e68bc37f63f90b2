"""Value dictionaries: lists of business values, matched to columns by name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from standin.model.catalog import Column

# Match tiers in descending precedence, each mapped to its section of a dictionary file.
SECTIONS = {
    "table": "table_prefix_overrides",
    "exact": "column_patterns",
    "suffix": "suffix_patterns",
    "substring": "substring_patterns",
}
TIERS = tuple(SECTIONS)


@dataclass(frozen=True)
class DictionaryEntry:
    """A list of values and the column pattern it applies to. Repeating a value increases its sampling weight."""

    rule_no: int
    domain: str
    tier: str
    table_prefix: str
    pattern: str
    choices: tuple[str, ...]

    def matches(self, table: str, column: str) -> bool:
        """Return whether the entry applies to the column. Matching is case-insensitive and patterns are literal."""
        name = column.lower()
        pattern = self.pattern.lower()
        if self.tier == "suffix":
            return name.endswith(pattern)
        if self.tier == "substring":
            return pattern in name
        return name == pattern and (
            self.tier == "exact" or table.lower().startswith(self.table_prefix.lower())
        )


@dataclass(frozen=True)
class Dictionary:
    """Dictionary entries for any number of business domains, one of which is active.

    A domain with no entries is valid: its columns fall back to name- and type-based rules.
    """

    entries: tuple[DictionaryEntry, ...] = ()
    domain: str | None = None

    @property
    def domains(self) -> set[str]:
        """The domains that have entries."""
        return {entry.domain for entry in self.entries}

    def using(self, domain: str) -> Dictionary:
        """Return a copy of the dictionary with the given domain active."""
        return replace(self, domain=domain)

    def entry(self, table: str, column: str) -> DictionaryEntry | None:
        """Return the first matching entry by tier, then by file order. An empty list shadows later matches."""
        matches = (
            entry
            for entry in self.entries
            if entry.domain == self.domain and entry.matches(table, column)
        )
        return min(
            matches,
            key=lambda entry: (TIERS.index(entry.tier), entry.rule_no),
            default=None,
        )

    def listed(self, table: str, column: str) -> tuple[str, ...]:
        """Return all dictionary values for the column, or an empty tuple if no entry matches."""
        entry = self.entry(table, column)
        return entry.choices if entry else ()

    def choices(self, table: str, column: Column) -> list[str]:
        """Return the dictionary values that are valid for the column's declared type."""
        return [
            choice
            for choice in self.listed(table, column.name)
            if column.type.holds(choice)
        ]

    @classmethod
    def from_document(cls, document: Mapping) -> Dictionary:
        """Build a dictionary from a parsed file containing ``domain_profile`` and the sections under ``domains``."""
        entries: list[DictionaryEntry] = []
        for domain, sections in (document.get("domains") or {}).items():
            for tier, section in SECTIONS.items():
                content = (sections or {}).get(section) or {}
                for prefix, patterns in (
                    content if tier == "table" else {"": content}
                ).items():
                    for pattern, values in (patterns or {}).items():
                        entries.append(
                            DictionaryEntry(
                                len(entries) + 1,
                                domain,
                                tier,
                                prefix,
                                str(pattern),
                                _as_text(values),
                            )
                        )
        return cls(tuple(entries), document.get("domain_profile"))


def _as_text(values: Iterable | None) -> tuple[str, ...]:
    return tuple(str(value) for value in values or () if value is not None)
