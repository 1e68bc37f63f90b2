"""Run settings and their conversion to a blueprint."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from standin.model.catalog import Catalog
from standin.model.dictionary import Dictionary
from standin.plans.blueprint import Blueprint
from standin.plans.rules import ValueRules
from standin.plans.scenario import Scenario, parse_optional_date
from standin.plans.sizing import Ratio, configured_sizes, inferred_sizes


@dataclass(frozen=True)
class Settings:
    """Table sizes, value rules and available scenarios for a run.

    Attributes:
        anchors: Fixed row counts.
        ratios: Row counts relative to another table.
        lookup_tables: Reference tables, such as currencies, that ``scaled`` leaves unchanged.
    """

    anchors: Mapping[str, int] = field(default_factory=dict)
    ratios: Mapping[str, Ratio] = field(default_factory=dict)
    rules: ValueRules = field(default_factory=ValueRules)
    scenarios: Mapping[str, Scenario] = field(default_factory=dict)
    lookup_tables: frozenset[str] = frozenset()

    @classmethod
    def from_document(cls, config: Mapping) -> Settings:
        """Parse the contents of a settings file (see the README for the format). Unknown sections are ignored."""
        generation_config = config.get("generation") or {}
        option_names = ("seed", "null_probability", "plain", "combined_keys")
        rule_options = {
            name: generation_config[name]
            for name in option_names
            if name in generation_config
        }
        as_of = parse_optional_date(generation_config.get("as_of")) or date.today()
        return cls(
            anchors=config.get("anchor_entities") or {},
            ratios={
                table: Ratio(**ratio)
                for table, ratio in (config.get("ratios") or {}).items()
            },
            rules=ValueRules(
                as_of=as_of, dictionary=Dictionary.from_document(config), **rule_options
            ),
            scenarios={
                name: Scenario.from_document(name, scenario_config)
                for name, scenario_config in (config.get("scenarios") or {}).items()
            },
            lookup_tables=frozenset(config.get("lookup_tables") or ()),
        )

    def with_rules(self, **overrides) -> Settings:
        """Return a copy with the given ``ValueRules`` fields replaced, such as ``dictionary``."""
        return replace(self, rules=replace(self.rules, **overrides))

    def scaled(self, factor: int) -> Settings:
        """Return a copy with anchor and scenario row counts multiplied by ``factor``, except for lookup tables."""

        def scale_counts(row_counts: Mapping[str, int]) -> dict[str, int]:
            return {
                table: count if table in self.lookup_tables else count * factor
                for table, count in row_counts.items()
            }

        scenarios = {
            name: replace(scenario, rows=scale_counts(scenario.rows))
            for name, scenario in self.scenarios.items()
        }
        return replace(self, anchors=scale_counts(self.anchors), scenarios=scenarios)

    def blueprint(
        self,
        catalog: Catalog,
        scenario: str | None = None,
        live_rows: Mapping[str, int] | None = None,
    ) -> Blueprint:
        """Build a blueprint by sizing the catalog's tables and applying the named scenario, if any.

        If ``live_rows`` is given, even as an empty mapping, tables with no configured size are sized
        from the live row counts or from their names instead of from fixed defaults.
        """
        if scenario is not None and scenario not in self.scenarios:
            raise ValueError(
                f"unknown scenario {scenario}; the settings have: {', '.join(self.scenarios) or 'none'}"
            )
        rules = (
            self.rules
            if scenario is None
            else replace(self.rules, scenario=self.scenarios[scenario])
        )
        if live_rows is None:
            sizes = configured_sizes(catalog, self.anchors, self.ratios)
        else:
            sizes = inferred_sizes(catalog, live_rows, self.anchors, self.ratios)
        return Blueprint(catalog, rules.scenario.resize(sizes), rules)
