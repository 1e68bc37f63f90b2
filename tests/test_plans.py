"""Table sizing, scenarios, seeds and inferred settings."""

from dataclasses import replace
from datetime import date

import pytest
import yaml

from standin import (
    Catalog,
    ForeignKey,
    Ratio,
    Scenario,
    Settings,
    Table,
    guess_settings,
)
from standin.functions.values import DateRange
from standin.model.dependencies import DependencyGraph
from standin.plans.autoconfig import infer_domain
from standin.plans.seeds import derive_seed, table_seeds
from standin.plans.sizing import TableSize, scale_row_count, ratio_by_name
from tests.schemas import SMALL_BANK, SMALL_BANK_SETTINGS
from tests.support import AS_OF

TABLES = [
    "company",
    "currency",
    "country",
    "customer",
    "account",
    "account_details",
    "atm_transaction",
]


def sizes(settings, **options):
    return list(map(settings.blueprint(SMALL_BANK, **options).rows, TABLES))


def test_anchor_row_counts_apply_to_any_table():
    assert sizes(SMALL_BANK_SETTINGS) == [5, 20, 25, 300, 600, 600, 12_000]


def test_unconfigured_child_tables_default_to_three_rows_per_parent():
    assert sizes(replace(SMALL_BANK_SETTINGS, anchors={"company": 5})) == [
        5,
        15,
        25,
        15,
        45,
        45,
        900,
    ]


def test_sizes_are_inferred_from_table_names_without_settings_or_live_counts():
    assert sizes(Settings(), live_rows={}) == [50, 500, 1000, 2500, 7500, 7500, 112_500]


def test_live_fan_out_is_rounded_down_to_a_minimum_of_one():
    live_counts = {"company": 10, "currency": 3, "customer": 29, "account": 100}
    assert sizes(Settings(), live_rows=live_counts) == [10, 10, 200, 20, 60, 60, 900]


def test_ratio_can_reference_a_table_later_in_load_order():
    assert sizes(Settings({"company": 1}, {"currency": Ratio("customer", 2.5)}))[
        :2
    ] == [1, 7]


def test_rejects_settings_for_undeclared_tables():
    with pytest.raises(ValueError, match="branch"):
        sizes(Settings({"branch": 5}))


def test_one_to_one_table_defaults_to_one_row_per_parent():
    tables = (Table.declare(name, {"id": "int8"}, ["id"]) for name in ("main", "extra"))
    catalog = Catalog(tables, [ForeignKey("fk", "extra", ["id"], "main", ["id"])])
    assert Settings({"main": 7}).blueprint(catalog).sizes["extra"] == TableSize(
        7, "one_to_one", 1
    )
    live_blueprint = Settings().blueprint(
        catalog, live_rows={"main": 100, "extra": 700}
    )
    assert live_blueprint.sizes["extra"] == TableSize(100, "one_to_one", 1)
    with pytest.raises(ValueError, match="7 possible keys"):
        Settings({"main": 7}, {"extra": Ratio("main", 2)}).blueprint(catalog).formulas(
            "extra"
        )


def test_junction_table_size_exceeding_key_space_is_rejected_not_capped():
    tables = [
        Table.declare(name, dict.fromkeys(name, "int8"), list(name))
        for name in ("a", "b", "ab")
    ]
    catalog = Catalog(
        tables, [ForeignKey(name, "ab", [name], name, [name]) for name in "ab"]
    )
    blueprint = Settings({"a": 10, "b": 2}).blueprint(catalog)
    assert blueprint.rows("ab") == 30
    with pytest.raises(ValueError, match="20 possible keys"):
        blueprint.formulas("ab")


@pytest.mark.parametrize(
    ("table", "ratio"),
    [("ORDER_ENTRY", 10), ("account_history", 3), ("x_log", 5), ("other", 5)],
)
def test_ratio_comes_from_first_matching_keyword_in_table_name(table, ratio):
    assert ratio_by_name(table) == ratio


def test_scale_factors_avoid_floating_point_error():
    assert [
        scale_row_count(100, 1.15),
        scale_row_count(100, 0.001),
        scale_row_count(0, 3),
    ] == [115, 1, 0]


def test_scenario_overrides_then_scales_row_counts_without_resizing_children():
    scenario = Scenario(
        "grow",
        rows={"account": 1000, "elsewhere": 1},
        factors={"account": 2.0, "country": 0.5},
    )
    settings = replace(
        SMALL_BANK_SETTINGS,
        scenarios={"grow": scenario},
        lookup_tables=frozenset({"company"}),
    )
    assert sizes(settings, scenario="grow") == [5, 20, 12, 300, 2000, 600, 12_000]
    assert sizes(settings.scaled(10), scenario="grow") == [
        5,
        200,
        12,
        3000,
        20_000,
        6000,
        120_000,
    ]
    with pytest.raises(ValueError, match="unknown scenario"):
        sizes(settings, scenario="shrink")


@pytest.mark.parametrize(
    ("dates", "period"),
    [
        ({}, None),
        ({"date_range_years": 0}, DateRange(date(2023, 12, 2), AS_OF)),
        (
            {"date_range_years": 0.5, "reference_date": "today"},
            DateRange(date(2023, 7, 3), AS_OF),
        ),
        (
            {"reference_date": "2020-06-30"},
            DateRange(date(2015, 7, 2), date(2020, 6, 30)),
        ),
    ],
)
def test_scenario_date_range(dates, period):
    assert (
        Scenario.from_document("any", {"date_context": dates}).period(AS_OF) == period
    )


def test_child_seed_is_derived_from_first_parent_seed():
    seeds = table_seeds(42, DependencyGraph(SMALL_BANK))
    assert seeds["company"] == derive_seed("42:0:company")
    assert seeds["account"] == derive_seed(f"42:3:account:{seeds['customer']}")
    assert len(set(seeds.values())) == len(TABLES) and all(
        0 <= seed < 2**31 for seed in seeds.values()
    )


@pytest.mark.parametrize(
    ("names", "domain"),
    [
        ("orders carts", "commerce"),
        ("patient ward", "healthcare"),
        ("policies claims", "insurance"),
        ("a", "general"),
    ],
)
def test_infers_domain_from_table_names(names, domain):
    assert (
        infer_domain(
            Catalog(Table.declare(name, {"id": "int8"}) for name in names.split())
        )
        == domain
    )


def test_inferred_settings_round_trip_through_yaml_and_support_every_scenario():
    settings = Settings.from_document(
        yaml.safe_load(yaml.safe_dump(guess_settings(SMALL_BANK, 2), sort_keys=False))
    )
    assert settings.rules.dictionary.domain == "core_banking"
    assert "ACTIVE" in settings.rules.dictionary.listed("company", "record_status")
    assert sizes(settings) == [2, 20, 40, 100, 300, 300, 4500]
    baseline = settings.blueprint(SMALL_BANK)
    for name in settings.scenarios:
        variant = settings.blueprint(SMALL_BANK, name)
        assert any(
            variant.fingerprint(table) != baseline.fingerprint(table)
            for table in TABLES
        )


def test_inferred_ratio_fits_junction_table_key_space():
    link = Table.declare("client_link", {"a": "int8", "b": "int8"}, ["a", "b"])
    foreign_keys = [
        ForeignKey(name, "client_link", [name], name, ["id"]) for name in "ab"
    ]
    catalog = Catalog(
        [link, *(Table.declare(name, {"id": "int8"}, ["id"]) for name in "ab")],
        foreign_keys,
    )
    assert [
        guess_settings(catalog, count)["ratios"]["client_link"]["ratio"]
        for count in (0, 3, 99)
    ] == [1, 3, 50]
