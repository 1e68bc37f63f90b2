"""Tests for foreign keys that share columns, using stored parent tables and fully generated databases."""

import random
from collections import Counter
from itertools import permutations, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from standin import (
    Blueprint,
    Catalog,
    ForeignKey,
    KeyPool,
    Table,
    ValueRules,
    generate_table,
    generate_tables,
)
from standin.model.families import (
    group_overlapping_keys,
    find_dependent_keys,
    find_key_cycles,
)
from standin.operators import joins, pools, rings
from standin.operators.growth import Growth, count_free_keys
from standin.operators.key_checks import audit_keys
from standin.session import create_local_df, materialize
from tests.faults import losing_shuffle_output
from tests.support import (
    AS_OF,
    assert_proportions,
    get_physical_plan,
    rows_of,
    count_shuffled_rows,
)

RULES = ValueRules(as_of=AS_OF)


def make_foreign_keys(*column_sets):
    return [
        ForeignKey(columns, "child", list(columns), f"parent_{columns}", list(columns))
        for columns in column_sets
    ]


def make_parent_dataframes(spark, parents, partitions=1):
    return {
        name: create_local_df(
            spark, keys, ", ".join(f"{column} string" for column in name)
        ).repartition(partitions)
        for name, keys in parents.items()
    }


def drawn(spark, rows, partitions=1, **parents):
    """Generate a child table with one foreign key per parent. Each letter of a parent's name is a key column."""
    columns = dict.fromkeys(sorted("".join(parents)), "text")
    blueprint = Blueprint(
        Catalog([Table.declare("child", columns)], make_foreign_keys(*parents)),
        {"child": rows},
        RULES,
    )
    return generate_table(
        spark,
        blueprint,
        "child",
        pools=make_parent_dataframes(spark, parents, partitions),
        partitions=partitions,
    )


def _company_table(name, primary_key, *other_columns):
    types = {
        column: "varchar(12)" if column == "co" else "int8"
        for column in (*primary_key, *other_columns)
    }
    return Table.declare(
        name, types, primary_key, not_null=set(other_columns) - {"main"}
    )


def _company_foreign_key(table, parent, column=None):
    parent_id_columns = [] if parent == "company" else [parent]
    columns = ["co", column] if column else ["co", *parent_id_columns]
    return ForeignKey(
        f"{table}_{column or parent}",
        table,
        columns,
        parent,
        ["co", *parent_id_columns],
    )


COMPANY_CATALOG = Catalog(
    [
        _company_table("company", ["co"]),
        _company_table("currency", ["co", "currency"]),
        _company_table("customer", ["co", "customer"]),
        _company_table("account", ["co", "account"], "currency", "customer", "main"),
        _company_table("terms", ["co", "account"], "currency"),
        _company_table("entry", ["entry"], "co", "account"),
    ],
    [
        *(
            _company_foreign_key(table, "company")
            for table in ("currency", "customer", "account", "terms")
        ),
        *(
            _company_foreign_key("account", parent)
            for parent in ("currency", "customer")
        ),
        *(_company_foreign_key("terms", parent) for parent in ("account", "currency")),
        _company_foreign_key("account", "account", "main"),
        _company_foreign_key("entry", "account"),
    ],
)
ROW_COUNTS = {
    "company": 6,
    "currency": 5,
    "customer": 40,
    "account": 300,
    "terms": 300,
    "entry": 900,
}


def test_overlapping_keys_are_grouped_and_ordered_by_dependency():
    ab, xy, cd, bc, b = keys = make_foreign_keys("ab", "xy", "cd", "bc", "b")
    assert group_overlapping_keys(keys) == [(ab, cd, bc, b), (xy,)]
    assert find_dependent_keys([ab, cd, bc, b]) == {
        ab: [bc, b],
        bc: [cd],
        cd: [],
        b: [],
    }
    with pytest.raises(ValueError, match="in a ring"):
        find_dependent_keys(make_foreign_keys("ab", "bc", "cd", "da"))
    assert len(find_dependent_keys(make_foreign_keys("ab", "bc", "ca", "abc"))) == 4


def test_both_foreign_keys_resolve_when_shared_column_is_skewed(
    spark, monkeypatch, without_automatic_broadcasts
):
    accounts = [("big", str(number)) for number in range(90)] + [
        ("Big", "1"),
        ("small", "1"),
        ("small", "2"),
    ]
    currencies = [
        ("big", "EUR"),
        ("Big", "EUR"),
        ("Big", "USD"),
        *(("small", code) for code in ("CHF", "JPY", "EUR")),
    ]
    invalid_accounts = [
        ("no currency", "1"),
        ("", "1"),
        (None, "1"),
        ("big", None),
        ("big", ""),
    ]
    parents = {
        "cn": accounts + accounts[:5] + invalid_accounts,
        "cx": [*currencies, ("no account", "EUR"), ("", "EUR")],
    }
    rows = rows_of(drawn(spark, 60_000, **parents))
    currency_counts = Counter(company for company, _ in currencies)
    assert_proportions(
        rows,
        {
            (*account, code): 1 / currency_counts[co]
            for account in accounts
            for co, code in currencies
            if co == account[0]
        },
    )
    assert len(rows) == 60_000

    for module in (pools, joins):
        monkeypatch.setattr(module, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    shuffled_df = drawn(spark, 60_000, 7, **parents)
    assert rows_of(shuffled_df) == rows
    assert "LeftAnti" in get_physical_plan(
        shuffled_df
    ) and "Window" not in get_physical_plan(shuffled_df)


def test_key_chain_excludes_unmatched_parent_keys(spark):
    parents = {
        "ab": ["ap", "bq", "cr"],
        "bc": ["pu", "pv", "qw", "px"],
        "cd": ["u1", "u2", "v3", "z4"],
        "d": "13",
    }
    assert_proportions(
        rows_of(drawn(spark, 2000, **parents)), [tuple("apu1"), tuple("apv3")]
    )


def test_three_key_cycle_is_detected_in_any_key_order():
    for names in permutations(["ab", "bc", "ca", "ax", "c"]):
        dependents = find_dependent_keys(make_foreign_keys(*names))
        [cycle] = [
            [anchor_key, *cycle]
            for anchor_key in dependents
            for cycle in find_key_cycles(dependents[anchor_key], anchor_key)
        ]
        assert {key.name for key in cycle} == {"ab", "bc", "ca"}


@given(
    st.lists(
        st.frozensets(st.sampled_from("abcde"), min_size=1, max_size=3),
        min_size=3,
        max_size=7,
        unique=True,
    )
)
def test_every_column_is_populated_by_exactly_one_key_or_cycle(column_sets):
    key_group = max(
        group_overlapping_keys(
            make_foreign_keys(*("".join(sorted(columns)) for columns in column_sets))
        ),
        key=len,
    )
    try:
        dependents = find_dependent_keys(key_group)
    except ValueError:
        return

    def get_descendant_columns(anchor_key):
        added_columns = {
            frozenset(key.columns).difference(anchor_key.columns)
            for key in dependents[anchor_key]
        }
        return [
            name
            for names in (
                *added_columns,
                *map(get_descendant_columns, dependents[anchor_key]),
            )
            for name in names
        ]

    assert sorted(
        [*key_group[0].columns, *get_descendant_columns(key_group[0])]
    ) == sorted({n for key in key_group for n in key.columns})


def reference_cycle_probabilities(ab, bc, ca):
    """Compute the relative probability of each valid (a, b, c) by brute force.

    Sampling is uniform over the (a, b) pairs that have a matching c, then uniform over those values of c.
    """
    valid_triples = {
        (a, b, c)
        for a, b in ab
        for other_b, c in bc
        if b == other_b and (c, a) in ca and all((a, b, c))
    }
    match_counts = Counter(row[:2] for row in valid_triples)
    return {row: 1 / match_counts[row[:2]] for row in valid_triples}


def test_cycle_sampling_matches_brute_force_regardless_of_partitioning(
    spark, monkeypatch
):
    rng = random.Random(1)
    values = [*"0123456789uvwxyz", "", None]
    pairs = list(product(values, values))
    parents = {
        name: [pair for pair in pairs if "0" in pair or rng.random() < 0.3]
        for name in ("ab", "bc", "ca")
    }
    parents["bc"] += parents["bc"][:20]
    expected_weights = reference_cycle_probabilities(**parents)
    rows = rows_of(drawn(spark, 40_000, **parents))
    assert len(rows) == 40_000 and set(rows) == set(expected_weights)
    assert_proportions(rows, expected_weights)

    monkeypatch.setattr(rings, "TRIES_PER_SLICE", 3)
    with losing_shuffle_output(spark) as lost_outputs:
        assert rows_of(drawn(spark, 40_000, 5, **parents)) == rows
    assert lost_outputs


def test_cycle_finds_only_common_value_of_two_long_candidate_lists(
    spark, monkeypatch, without_automatic_broadcasts
):
    for module in (pools, joins):
        monkeypatch.setattr(module, "BROADCAST_BYTES", 0)
    evens, odds = ([str(number) for number in range(start, 100, 2)] for start in (0, 1))
    parents = {
        "ab": ["ap", "aq"],
        "bc": [*product("pq", evens), ("p", "51")],
        "ca": list(product(odds, "a")),
    }
    assert rows_of(drawn(spark, 50, **parents)) == [("a", "p", "51")] * 50


def test_cycle_can_have_upstream_and_dependent_keys(spark):
    parents = {
        "axy": ["a12", "b12", "c12"],
        "ab": ["ap", "aq", "bp", "cq"],
        "ac": ["au", "av", "aw", "bv", "cv"],
        "bc": ["pu", "pv", "pw", "qu"],
        "cd": ["u1", "u2", "v3"],
    }
    expected_weights = {
        "apu112": 1,
        "apu212": 1,
        "apv312": 2,
        "aqu112": 2,
        "aqu212": 2,
        "bpv312": 8,
    }
    assert_proportions(
        ["".join(row) for row in rows_of(drawn(spark, 8000, **parents))],
        expected_weights,
    )


def test_dense_cycle_does_not_enumerate_all_combinations(spark):
    pairs = list(product(map(str, range(100)), repeat=2))
    rows = []
    shuffled_count = count_shuffled_rows(
        spark,
        lambda: rows.extend(rows_of(drawn(spark, 3000, ab=pairs, bc=pairs, ca=pairs))),
    )
    assert len(rows) == 3000 and shuffled_count < 100**3 / 5
    assert_proportions([c for _, _, c in rows], map(str, range(100)))


def test_cycle_with_short_candidate_lists_resolves_without_lookups(
    spark, monkeypatch, without_automatic_broadcasts
):
    for module in (pools, joins):
        monkeypatch.setattr(module, "BROADCAST_BYTES", 0)
    pairs = list(product("123456", repeat=2))
    rows = []
    shuffled_count = count_shuffled_rows(
        spark,
        lambda: rows.extend(
            rows_of(drawn(spark, 20_000, ab=pairs, bc=pairs, ca=pairs))
        ),
    )
    assert len(rows) == 20_000 and shuffled_count < 2.5 * 20_000
    assert_proportions([c for _, _, c in rows], "123456")


def test_precomputed_cycle_matches_equal_search_results(spark, monkeypatch):
    rng = random.Random(3)
    parents = {
        name: rng.sample(list(product("1234567", repeat=2)), 22)
        for name in ("ab", "bc", "ca")
    }
    precomputed_rows = rows_of(drawn(spark, 2000, **parents))
    monkeypatch.setattr(rings, "SHORT_RUN", 3)
    assert rows_of(drawn(spark, 2000, **parents)) == precomputed_rows


def test_rejects_unsatisfiable_and_unsupported_cycles(spark):
    parents = {"ab": ["ap", "bq"], "bc": ["pu", "qv"], "ca": ["va", "ub"]}
    with pytest.raises(
        ValueError,
        match="parent_ab has no complete key that agrees with parent_bc and parent_ca",
    ):
        drawn(spark, 5, **parents)
    catalog = Catalog(
        [Table.declare("child", dict.fromkeys("abc", "text"), list("abc"))],
        make_foreign_keys(*parents),
    )
    with pytest.raises(ValueError, match="cannot be sides of a ring"):
        generate_table(
            spark,
            Blueprint(catalog, {"child": 1}),
            "child",
            pools=make_parent_dataframes(spark, parents),
        )


def test_column_with_two_parents_samples_from_key_intersection(spark):
    keys = [
        ForeignKey(parent, "child", ["id"], parent, ["id"])
        for parent in ("one", "other")
    ]
    blueprint = Blueprint(
        Catalog([Table.declare("child", {"id": "int8"})], keys), {"child": 500}, RULES
    )
    parents = {
        "one": KeyPool.of(spark.range(0, 30, 2)),
        "other": spark.range(0, 30, 3).selectExpr("int(id)"),
    }
    assert_proportions(
        rows_of(generate_table(spark, blueprint, "child", pools=parents)),
        list(zip(range(0, 30, 6))),
    )


@pytest.mark.parametrize("rows", [0, 5])
def test_rejects_parents_with_disjoint_shared_column_values(spark, rows):
    with pytest.raises(
        ValueError, match="parent_cn has no complete key that agrees with parent_cx"
    ):
        drawn(spark, rows, cn=["a1"], cx=["b1"])


def test_multi_company_schema_has_no_key_violations_after_generation_and_append(spark):
    tables = generate_tables(spark, Blueprint(COMPANY_CATALOG, ROW_COUNTS, RULES))
    stored_tables = {name: materialize(df)[0] for name, df in tables.items()}
    growth = Growth(stored_tables, COMPANY_CATALOG, ROW_COUNTS, RULES)
    extended_tables = {
        name: materialize(df.union(growth.new_rows(name)))[0]
        for name, df in stored_tables.items()
    }
    for factor, database in enumerate((stored_tables, extended_tables), 1):
        audit_rows = rows_of(audit_keys(database, COMPANY_CATALOG))
        assert audit_rows == [
            (name, factor * count, factor * count, 0, 0)
            for name, count in sorted(ROW_COUNTS.items())
        ]


def test_fingerprint_tracks_upstream_tables_of_pooled_keys():
    before, after = (
        Blueprint(COMPANY_CATALOG, ROW_COUNTS | {"customer": count}, RULES)
        for count in (40, 41)
    )
    changed_tables = {
        table
        for table in COMPANY_CATALOG
        if before.fingerprint(table) != after.fingerprint(table)
    }
    assert changed_tables == {"customer", "account", "terms", "entry"}


def test_junction_table_enumerates_only_key_combinations_within_same_company(spark):
    parents = {
        "cm": [
            ("a", "1"),
            ("a", "2"),
            ("a", "3"),
            ("b", "1"),
            ("b", "2"),
            ("c", "1"),
            ("alone", "1"),
        ],
        "cn": [("a", "x"), ("a", "y"), ("b", "x"), ("b", "y"), ("b", "z"), ("c", "x")],
        "co": [("a", "p"), ("b", "p"), ("b", "q"), ("c", "p")],
        "c": "abc",
    }
    valid_keys = {
        (c, m, n, o)
        for (c, m), (d, n), (e, o), f in product(*parents.values())
        if c == d == e == f
    }
    child = Table.declare("child", dict.fromkeys("cmno", "text"), list("cmno"))
    catalog = Catalog([child], make_foreign_keys(*parents))
    existing_keys = [tuple("a1xp"), tuple("a1zp")]
    stored_tables = {
        f"parent_{name}": df
        for name, df in make_parent_dataframes(spark, parents).items()
    }
    stored_tables["child"] = create_local_df(spark, existing_keys, child.schema)

    assert count_free_keys(stored_tables, catalog, "child") == len(valid_keys) - 1 == 18
    assert rows_of(
        Growth(stored_tables, catalog, {"child": 18}).new_rows("child")
    ) == sorted(valid_keys - set(existing_keys))
    with pytest.raises(ValueError, match="it has 19 possible keys"):
        generate_table(
            spark,
            Blueprint(catalog, {"child": 20}),
            "child",
            pools=make_parent_dataframes(spark, parents),
        )
    assert (
        count_free_keys(
            stored_tables | {"parent_c": stored_tables["parent_c"].limit(0)},
            catalog,
            "child",
        )
        == 0
    )
