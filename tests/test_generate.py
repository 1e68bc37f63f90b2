"""Tests for table generation: determinism, type bounds, key uniqueness and referential integrity."""

import re
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from standin import (
    Blueprint,
    Catalog,
    Dictionary,
    ForeignKey,
    Table,
    ValueRules,
    generate_like,
    generate_table,
)
from standin.model.profile import ColumnProfile
from standin.operators.generate import generate_children, generate_tables
from standin.operators.growth import generate_additional_rows
from standin.operators.profiling import learn_profile
from standin.plans.scenario import Scenario
from standin.session import create_local_df
from tests.schemas import SMALL_BANK, SMALL_BANK_SETTINGS, make_catalog
from tests.support import (
    AS_OF,
    UUID4_PATTERN,
    assert_proportions,
    assert_uniform,
    collect_columns,
    generate_columns,
    get_physical_plan,
    rows_of,
)

BLUEPRINT = SMALL_BANK_SETTINGS.blueprint(SMALL_BANK)
RULES = ValueRules(as_of=AS_OF)


def assert_valid_keys(spark, blueprint):
    tables = {
        table: collect_columns(df)
        for table, df in generate_tables(spark, blueprint).items()
    }

    def get_keys(table, columns):
        return list(zip(*(tables[table][name] for name in columns)))

    for table in tables:
        primary_keys = get_keys(table, blueprint.catalog[table].primary_key)
        assert len({key for key in primary_keys if None not in key}) == blueprint.rows(
            table
        )
    for fk in blueprint.catalog.foreign_keys:
        if fk in blueprint.dependencies.deferred:
            assert all(None in values for values in get_keys(fk.table, fk.columns))
        else:
            assert set(get_keys(fk.table, fk.columns)) <= set(
                get_keys(fk.parent, fk.parent_columns)
            )


def test_generation_uses_no_shuffles_joins_or_python_udfs(spark):
    for df in generate_tables(spark, BLUEPRINT).values():
        assert not re.search("Exchange|Join|Python", get_physical_plan(df))
    assert_valid_keys(spark, BLUEPRINT)


def test_rows_are_independent_of_partitioning_range_and_projection(spark):
    all_rows = rows_of(generate_table(spark, BLUEPRINT, "account", partitions=1))
    assert (
        rows_of(generate_table(spark, BLUEPRINT, "account", partitions=7)) == all_rows
    )
    assert (
        rows_of(generate_table(spark, BLUEPRINT, "account", start=123, stop=456))
        == all_rows[123:456]
    )
    projected_df = generate_table(
        spark, BLUEPRINT, "account", columns=["code", "balance"]
    )
    assert rows_of(projected_df) == [(row[0], row[3]) for row in all_rows]


def test_values_depend_on_seed_but_not_on_other_columns(spark):
    baseline = generate_columns(spark, {"a": "text"}, 50)["a"]
    assert generate_columns(spark, {"b": "text", "a": "text"}, 50)["a"] == baseline
    assert generate_columns(spark, {"a": "text"}, 50, seed=43)["a"] != baseline


def test_last_row_of_huge_table_is_generated_without_preceding_rows(spark):
    row_counts = {
        "company": 5,
        "currency": 20,
        "customer": 10**10,
        "account": 10**11,
        "account_details": 10**12,
    }
    blueprint = Blueprint(
        SMALL_BANK, row_counts, replace(RULES, combined_keys=["account_details"])
    )
    assert (
        rows_of(generate_table(spark, blueprint, "account", start=10**11 - 1))[0][0]
        == "ACCT100000000000"
    )
    assert (
        rows_of(generate_table(spark, blueprint, "account", stop=1))[0][0]
        == "ACCT00000001"
    )
    last_detail_df = generate_table(
        spark, blueprint, "account_details", start=10**12 - 1
    )
    assert rows_of(last_detail_df) == [("ACCT100000000000", 10, 1)]


@pytest.mark.parametrize(
    ("table", "declared", "first", "last"),
    [
        ("customer", "varchar(12)", "CUST00000001", "CUST00001000"),
        ("customer", "varchar(8)", "CUST1", "CUST1000"),
        ("customer", "char(6)", "1", "1000"),
        ("fx_desk", "text", "FXD00000001", "FXD00001000"),
        ("any", "numeric(6,2)", Decimal(1), Decimal(1000)),
        ("any", "date", date(2010, 1, 1), date(2012, 9, 26)),
        ("any", "timestamp", datetime(2010, 1, 1), datetime(2010, 1, 1, 0, 16, 39)),
    ],
)
def test_sequential_keys(spark, table, declared, first, last):
    keys = generate_columns(spark, {"key": declared}, 1000, table, ["key"])["key"]
    assert (keys[0], keys[-1], len(set(keys))) == (first, last, 1000)


def test_plain_keys_use_table_name_prefix(spark):
    generated = generate_columns(
        spark, {"key": "varchar(20)"}, 1, "bank_customer", ["key"], plain=True
    )
    assert generated["key"] == ["BANK0000000001"]


def test_combined_keys_enumerate_all_composite_key_combinations(spark):
    types = {"a": "int1", "b": "char(1)", "c": "bool"}
    generated = generate_columns(
        spark, types, 127 * 9 * 2, primary_key="abc", combined_keys=["sample"]
    )
    assert len(set(zip(*generated.values()))) == 127 * 9 * 2


def test_key_scheme_does_not_change_on_counter_overflow(spark):
    line = Table.declare(
        "line", {"id": "int8", "m": "int1", "s": "int1"}, ["id", "m", "s"]
    )
    catalog = Catalog(
        [*make_catalog(head={}).values(), line],
        [ForeignKey("fk", "line", ["id"], "head", ["id"])],
    )

    def generate_first_rows(row_count, **rule_overrides):
        blueprint = Blueprint(
            catalog, {"head": 50, "line": row_count}, replace(RULES, **rule_overrides)
        )
        return rows_of(generate_table(spark, blueprint, "line", stop=127))

    assert sorted(row[1:] for row in generate_first_rows(127)) == [
        (n, n) for n in range(1, 128)
    ]
    with pytest.raises(ValueError, match="127 possible keys.*combined_keys"):
        generate_first_rows(128)
    assert generate_first_rows(127, combined_keys=["line"]) == generate_first_rows(
        128, combined_keys=["line"]
    )


@pytest.mark.parametrize(
    ("precision", "scale"), [(20, 12), (10, 9), (38, 30), (38, 38)]
)
def test_decimal_digits_are_uniform_across_full_scale(spark, precision, scale):
    values = generate_columns(spark, {"x": f"numeric({precision},{scale})"})["x"]
    assert 0 <= min(values) and max(values) <= min(
        10 ** (precision - scale) - 1 or 1, 9_999_999
    )
    for position in range(scale):
        assert_proportions(
            [f"{value:f}".split(".")[1][position] for value in values], "0123456789"
        )


@pytest.mark.parametrize("declared", ["int1", "varchar(2)", "numeric(4,2)"])
def test_row_count_exceeding_key_space_raises(spark, declared):
    with pytest.raises(ValueError, match="possible keys"):
        generate_columns(spark, {"key": declared}, 128, primary_key=["key"])


def test_junction_table_capacity_equals_parent_key_combinations(spark):
    catalog = Catalog(
        [
            *make_catalog(a={}, b={}).values(),
            Table.declare("link", {"a": "int8", "b": "int8"}, ["a", "b"]),
        ],
        [
            ForeignKey(f"link_{parent}", "link", [parent], parent, ["id"])
            for parent in "ab"
        ],
    )
    assert_valid_keys(spark, Blueprint(catalog, {"a": 10, "b": 5, "link": 50}))
    with pytest.raises(ValueError, match="50 possible keys"):
        generate_table(spark, Blueprint(catalog, {"a": 10, "b": 5, "link": 51}), "link")


def test_empty_parent_table_raises_unless_child_is_empty(spark):
    catalog = make_catalog(parent={}, child={"up": "parent?"})
    with pytest.raises(ValueError, match="has none"):
        generate_table(spark, Blueprint(catalog, {"parent": 0, "child": 1}), "child")
    assert (
        generate_table(
            spark, Blueprint(catalog, {"parent": 0, "child": 0}), "child"
        ).count()
        == 0
    )


def test_referenced_non_primary_key_column_is_treated_as_unique_key(spark):
    tables = [
        Table.declare(name, {"id": "int8", "token": "uuid"}, ["id"])
        for name in ("parent", "child")
    ]
    catalog = Catalog(
        tables, [ForeignKey("fk", "child", ["token"], "parent", ["token"])]
    )
    assert_valid_keys(spark, Blueprint(catalog, {"parent": 20, "child": 200}))


@st.composite
def random_blueprints(draw):
    """Generate blueprints with mixed key types, shared or extended parent keys, and possibly cyclic foreign keys."""
    key_types = st.sampled_from(
        ["int2", "uuid", "varchar(3)", "text", "numeric(5,1)", "date"]
    )
    primary_keys = {}
    row_counts = {}
    foreign_keys = []
    for table in "abcd"[: draw(st.integers(1, 4))]:
        owner = draw(st.sampled_from([None, *primary_keys]))
        shares_owner_key = owner is not None and draw(st.booleans())
        primary_keys[table] = primary_keys.get(owner, {}) | (
            {} if shares_owner_key else {f"{table}_id": draw(key_types)}
        )
        row_counts[table] = draw(
            st.integers(1, row_counts[owner] if shares_owner_key else 60)
        )
        if owner:
            foreign_keys.append(
                ForeignKey(
                    f"{table}_owner",
                    table,
                    list(primary_keys[owner]),
                    owner,
                    list(primary_keys[owner]),
                )
            )
    tables = []
    for table, pk_columns in primary_keys.items():
        parent = draw(st.sampled_from(list(primary_keys)))
        fk_columns = {
            f"to_{name}": sql_type for name, sql_type in primary_keys[parent].items()
        }
        foreign_keys.append(
            ForeignKey(
                f"{table}_link",
                table,
                list(fk_columns),
                parent,
                list(primary_keys[parent]),
            )
        )
        tables.append(
            Table.declare(
                table,
                pk_columns | fk_columns,
                list(pk_columns),
                fk_columns if draw(st.booleans()) else (),
            )
        )
    return Blueprint(Catalog(tables, foreign_keys), row_counts)


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(random_blueprints())
def test_keys_are_valid_for_any_schema(spark, blueprint):
    assert_valid_keys(spark, blueprint)


def test_column_type_limits_take_precedence_over_name_rules(spark):
    types = {
        "update_count": "int1",
        "mandate": "varchar(4)",
        "price": "numeric(4,2)",
        "rate": "numeric(3,3)",
        "tenor": "numeric(2,0)",
        "m": "varchar(5)",
        "s": "char(1)",
        "share": "numeric(2,2)",
        "tiny": "numeric(38,30)",
    }
    generated = generate_columns(spark, types)
    assert_uniform(generated["update_count"], 1, 127)
    assert all(re.fullmatch("[A-Z]{4}", code) for code in generated["mandate"])
    assert_uniform(generated["price"], 0, 99, decimals=2)
    assert_uniform(generated["rate"], 0.001, 0.999, decimals=3)
    assert_proportions(generated["tenor"], [1, 3, 6, 12, 24, 36, 60])
    assert_proportions(generated["m"], map(str, range(1, 11)))
    assert_proportions(generated["s"], "YN")
    assert_uniform(generated["share"], 0, 0.99, decimals=2)
    assert_uniform(map(int, generated["tiny"]), 0, 9_999_999)


def test_timestamps_and_intervals_are_uniform(spark):
    generated = generate_columns(
        spark,
        {"at": "timestamptz", "wait": "interval day to second"},
        as_of=date(2010, 1, 2),
    )
    timestamps = [
        ts.astimezone(timezone.utc).replace(tzinfo=None) for ts in generated["at"]
    ]
    assert_uniform(timestamps, datetime(2010, 1, 1), datetime(2010, 1, 2))
    assert_proportions(generated["wait"], map(timedelta, range(1, 366)))


def test_dictionary_values_are_cast_and_incompatible_values_are_skipped(spark):
    column_patterns = {
        "due": ["2024-02-29", "never"],
        "renewal_date": ["YES", "NO"],
        "ok": [True],
        "weird name": ["it's"],
    }
    dictionary = Dictionary.from_document(
        {"domain_profile": "d", "domains": {"d": {"column_patterns": column_patterns}}}
    )
    types = {"due": "date", "renewal_date": "date", "ok": "bool", "weird name": "text"}
    generated = generate_columns(spark, types, dictionary=dictionary)
    assert [set(generated[name]) for name in ("due", "ok", "weird name")] == [
        {date(2024, 2, 29)},
        {True},
        {"it's"},
    ]
    assert_uniform(generated["renewal_date"], date(2010, 1, 1), AS_OF)


def test_scenario_overrides_domain_and_column_values(spark):
    domains = {
        name: {"column_patterns": {"a": [name], "b": [name]}}
        for name in ("usual", "other")
    }
    dictionary = Dictionary.from_document(
        {"domain_profile": "usual", "domains": domains}
    )
    scenario = Scenario.from_document(
        "s", {"domain": "other", "column_overrides": {"sample": {"B": ["own"]}}}
    )
    generated = generate_columns(
        spark, {"a": "text", "b": "text"}, 1, dictionary=dictionary, scenario=scenario
    )
    assert generated == {"a": ["other"], "b": ["own"]}


def test_profile_edge_cases(spark):
    def make_numeric_stats(min_value, max_value, mean, stddev):
        return {
            "kind": "numeric",
            "min_value": min_value,
            "max_value": max_value,
            "mean_value": mean,
            "stddev_value": stddev,
        }

    column_specs = {
        "constant": ("float8", make_numeric_stats(0.123456, 0.123456, 0.123456, 0.0)),
        "narrow": ("int1", make_numeric_stats(0.0, 1e6, 120.0, 50.0)),
        "at_limit": ("numeric(18,2)", make_numeric_stats(9e15, 1e16, 1e16, 1.0)),
        "overflowing": ("float8", make_numeric_stats(-1e300, 1e300, 0.0, float("inf"))),
        "one_day": ("date", {"kind": "date", "min_date": AS_OF, "max_date": AS_OF}),
        "short": (
            "varchar(2)",
            {
                "kind": "categorical",
                "top_values": ["long", "", "a"],
                "weights": [0.6, 0.3, 0.1],
            },
        ),
        "raw": ("bytea", {"kind": "high_cardinality", "top_values": ["00ff", ""]}),
    }
    profile = {
        ("sample", name): ColumnProfile(
            "sample", name, row_count=9, null_rate=0.5, **stats
        )
        for name, (_, stats) in column_specs.items()
    }
    generated = generate_columns(
        spark,
        {name: sql_type for name, (sql_type, _) in column_specs.items()},
        profile=profile,
    )
    assert (set(generated["constant"]), set(generated["one_day"])) == (
        {0.123456},
        {AS_OF},
    )
    assert max(generated["narrow"]) == 127 and max(generated["at_limit"]) < 10**16
    assert_proportions([value > 0 for value in generated["overflowing"]], [True, False])
    assert_proportions(generated["short"], {"": 3, "a": 1})
    assert_proportions(generated["raw"], [b"\x00\xff", b""])


def test_profile_based_values_are_independent_of_source_partitioning(spark):
    source_df = spark.range(20_000).selectExpr(
        "CAST(pow(id, 3) * 7.77 AS DECIMAL(18, 2)) AS balance"
    )

    def generate_synthetic_rows(num_partitions):
        profile = learn_profile(
            {"t": source_df.repartition(num_partitions)}, quartiles=False
        )
        return rows_of(generate_like(source_df, "t", rules=ValueRules(profile=profile)))

    assert generate_synthetic_rows(1) == generate_synthetic_rows(7)


def test_all_null_or_nan_source_columns_generate_nulls(spark):
    source_df = spark.range(50).selectExpr(
        "double('NaN') AS score", "string(NULL) AS spare"
    )
    rules = ValueRules(profile=learn_profile({"t": source_df}))
    assert set(rows_of(generate_like(source_df, "t", rules=rules))) == {(None, None)}


def test_generate_like_preserves_declared_lengths(spark):
    source_df = spark.range(30).selectExpr("id", "'x' AS code")
    source_df = source_df.withMetadata(
        "code", {"__CHAR_VARCHAR_TYPE_STRING": "char(3)"}
    )
    generated = collect_columns(
        generate_like(source_df, "t", ["id"], not_null=["code"])
    )
    assert generated["id"] == list(range(1, 31)) and {
        len(code) for code in generated["code"]
    } == {3}


def test_additional_rows_continue_string_key_sequence_and_reference_existing_parents(
    spark,
):
    existing_df = create_local_df(
        spark, zip(["CUST00000041", "legacy", None]), "code string"
    )
    companies_df = create_local_df(spark, zip(["X", "Y", ""]), "code string")
    generated = collect_columns(
        generate_additional_rows(
            existing_df, SMALL_BANK, "customer", 40, {"company": companies_df}, RULES
        )
    )
    assert sorted(generated["code"]) == [
        f"CUST{number:08d}" for number in range(42, 82)
    ]
    assert set(generated["company"]) == {"X", "Y"}


@pytest.mark.parametrize(
    "declared",
    ["int2", "numeric(6,1)", "varchar(7)", "uuid", "date", "timestamp", "timestamptz"],
)
def test_incremental_generation_matches_full_generation(spark, declared):
    catalog = Catalog(
        [Table.declare("entry", {"key": declared, "note": "text"}, ["key"])]
    )
    existing_df, full_df = (
        generate_table(spark, Blueprint(catalog, {"entry": row_count}, RULES), "entry")
        for row_count in (30, 50)
    )
    assert rows_of(
        existing_df.union(
            generate_additional_rows(existing_df, catalog, "entry", 20, {}, RULES)
        )
    ) == rows_of(full_df)


def test_child_rows_are_independent_of_other_parent_rows(spark):
    child_table = Table.declare(
        "child", {"id": "int8", "n": "int4", "uid": "uuid"}, not_null=["uid"]
    )

    def generate_child_rows(parent_df, rules=RULES):
        return rows_of(generate_children(parent_df, child_table, ["id"], "n", 3, rules))

    child_rows = generate_child_rows(spark.range(10))
    assert [row[:2] for row in child_rows] == [
        (parent_id, n) for parent_id in range(10) for n in (1, 2, 3)
    ]
    assert (
        len({uid for _, _, uid in child_rows if re.fullmatch(UUID4_PATTERN, uid)}) == 30
    )
    assert (
        generate_child_rows(spark.range(4, 5))
        == child_rows[12:15]
        != generate_child_rows(spark.range(4, 5), replace(RULES, seed=1))
    )
