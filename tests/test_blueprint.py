"""Test blueprint validation, fingerprints and dependency ordering. These tests do not need Spark."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from standin import Blueprint, Catalog, ForeignKey, built_in_dictionary
from standin.model.dependencies import DependencyGraph
from tests.schemas import SMALL_BANK, SMALL_BANK_SETTINGS, make_catalog


@pytest.mark.parametrize("sizes", [{"company": -1}, {"branch": 1}])
def test_rejects_negative_sizes_and_undeclared_tables(sizes):
    with pytest.raises(ValueError, match="cannot generate"):
        Blueprint(SMALL_BANK, sizes)


def test_rejects_column_in_multiple_foreign_keys():
    base_catalog = make_catalog(a={}, b={}, child={"up": "a"})
    catalog = Catalog(
        base_catalog.values(),
        [
            *base_catalog.foreign_keys,
            ForeignKey("second", "child", ["up"], "b", ["id"]),
        ],
    )
    with pytest.raises(ValueError, match="several foreign keys"):
        Blueprint(catalog, dict.fromkeys(catalog, 5)).formulas("child")


def test_rejects_circular_primary_key_references():
    foreign_keys = [
        ForeignKey(child, child, ["id"], parent, ["id"])
        for child, parent in ("ab", "ba")
    ]
    with pytest.raises(ValueError, match="from itself"):
        Blueprint(
            Catalog(make_catalog(a={}, b={}).values(), foreign_keys), {"a": 5, "b": 5}
        ).formulas("a")


@pytest.mark.parametrize(
    ("change", "affected"),
    [
        ({}, set()),
        ({"as_of": date(2020, 1, 1)}, {"customer", "account", "atm_transaction"}),
        ({"dictionary": built_in_dictionary("core_banking")}, {"company"}),
        ({"table_seeds": {"account": 7}}, {"account"}),
        ({"seed": 7}, set(SMALL_BANK)),
    ],
)
def test_fingerprint_changes_only_for_affected_tables(change, affected):
    before = SMALL_BANK_SETTINGS.blueprint(SMALL_BANK)
    after = SMALL_BANK_SETTINGS.with_rules(**change).blueprint(SMALL_BANK)
    assert {
        table
        for table in SMALL_BANK
        if before.fingerprint(table) != after.fingerprint(table)
    } == affected


FOREIGN_KEY_STRATEGY = st.dictionaries(
    st.sampled_from("xyz"), st.sampled_from([*"abcd", "a?", "b?", "c?", "d?"])
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.fixed_dictionaries(dict.fromkeys("abcd", FOREIGN_KEY_STRATEGY)))
def test_dependency_graph_sorts_topologically_and_defers_only_nullable_keys(
    foreign_keys_by_table,
):
    catalog = make_catalog(**foreign_keys_by_table)
    graph = DependencyGraph(catalog)
    for position, table in enumerate(graph.order):
        assert set(graph.parents(table)) <= set(graph.order[:position])
    assert all(
        catalog[key.table].column(key.columns[0]).nullable for key in graph.deferred
    )
