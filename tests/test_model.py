"""Types, catalogs, load order, dictionaries and schema changes. These tests do not need a Spark session."""

import pytest
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    FloatType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from standin import Blueprint, Catalog, Dictionary, ForeignKey, Table
from standin.model.dependencies import DependencyGraph
from standin.model.types import DeclaredType, TypeFamily
from tests.schemas import SMALL_BANK, make_catalog


@pytest.mark.parametrize(
    ("name", "family", "stored", "length"),
    [
        ("int2", TypeFamily.INTEGER, ShortType(), None),
        ("BIGSERIAL", TypeFamily.INTEGER, LongType(), None),
        ("numeric(18, 2)", TypeFamily.NUMERIC, DecimalType(18, 2), None),
        ("numeric(7)", TypeFamily.NUMERIC, DecimalType(7, 0), None),
        ("numeric", TypeFamily.NUMERIC, DecimalType(10, 2), None),
        ("numeric(1000,0)", TypeFamily.NUMERIC, DecimalType(38, 0), None),
        ("character varying(12)", TypeFamily.CHAR, StringType(), 12),
        ("varchar", TypeFamily.CHAR, StringType(), None),
        ("timestamp(6) with time zone", TypeFamily.TIMESTAMP, TimestampType(), None),
        ("point", TypeFamily.OTHER, StringType(), None),
    ],
)
def test_parses_type_names(name, family, stored, length):
    assert DeclaredType.named(name) == DeclaredType(name, family, stored, length)


@pytest.mark.parametrize("name", ["_int4", "text[]", "array<int>", "struct<a:int>"])
def test_nested_types_can_be_declared_but_not_generated(name):
    blueprint = Blueprint(Catalog([Table.declare("t", {"items": name})]), {"t": 1})
    with pytest.raises(ValueError, match="t.items has the nested type"):
        blueprint.formulas("t")


@pytest.mark.parametrize(
    ("name", "held", "refused"),
    [
        ("varchar(3)", ["", "äöü", "a  "], ["abcd"]),
        ("int2", ["-32768", "7"], ["32768", "1.0", "soon", "", "1_0", "٣"]),
        ("numeric(4,2)", ["99.99", "-5"], ["100", "NaN"]),
        ("date", ["2024-02-29"], ["2023-02-29", "20240101", "YES"]),
        ("timestamp", ["2024-01-01", "2024-01-01 23:59:59"], ["2024-01-01 25:00:00"]),
        ("bool", ["True", "f", "YES"], ["maybe"]),
        ("jsonb", ['{"a": 1}'], ["{"]),
        ("inet", ["192.0.2.1"], ["192.0.2.256"]),
    ],
)
def test_type_accepts_only_valid_values(name, held, refused):
    assert list(filter(DeclaredType.named(name).holds, held + refused)) == held


def test_table_from_spark_schema_preserves_types():
    types = [
        ByteType(),
        FloatType(),
        DecimalType(5, 1),
        TimestampType(),
        TimestampNTZType(),
    ]
    types += [
        StringType(),
        BinaryType(),
        DayTimeIntervalType(),
        BooleanType(),
        DateType(),
    ]
    schema = StructType(
        [StructField(f"c{index}", data_type) for index, data_type in enumerate(types)]
    )
    assert Table.like("t", schema).schema == schema


def test_catalog_serialization_round_trip():
    assert (
        Catalog.from_document(SMALL_BANK.to_document())
        == SMALL_BANK
        != Catalog(SMALL_BANK.values())
    )


def test_keys_must_reference_declared_columns():
    with pytest.raises(ValueError, match="no column b"):
        Table.declare("t", {"a": "int8"}, ["b"])
    with pytest.raises(ValueError, match="no column b"):
        Catalog(
            [Table.declare("t", {"a": "int8"})],
            [ForeignKey("fk", "t", ["b"], "t", ["a"])],
        )


def test_nullable_foreign_key_in_a_cycle_is_deferred():
    dependencies = DependencyGraph(SMALL_BANK)
    assert [key.name for key in dependencies.deferred] == ["currency_fk2"]
    assert dependencies.order[:5] == [
        "company",
        "currency",
        "customer",
        "account",
        "country",
    ]
    assert dependencies.first_parent("account") == "customer"


def test_parallel_foreign_keys_and_self_references_are_each_deferred():
    catalog = make_catalog(
        a={"b1": "b?", "b2": "b?", "boss": "a?"}, b={"a1": "a"}, c={"a1": "a?"}
    )
    assert {key.columns[0] for key in DependencyGraph(catalog).deferred} == {
        "b1",
        "b2",
        "boss",
    }


def test_non_nullable_foreign_key_cycle_is_ordered_without_deferring():
    dependencies = DependencyGraph(make_catalog(a={"b1": "b"}, b={"a1": "a"}))
    assert (dependencies.deferred, dependencies.levels) == (set(), {"a": 0, "b": 1})


DICTIONARY = Dictionary.from_document(
    {
        "domain_profile": "bank",
        "domains": {
            "bank": {
                "substring_patterns": {"zip": ["Z"], "priority": ["LOW"]},
                "suffix_patterns": {"_status": ["SUFFIX"], "_code": None},
                "column_patterns": {"STATUS": ["EXACT"], "days": [2, "soon"]},
                "table_prefix_overrides": {
                    "cust": {"own_status": ["FIRST"]},
                    "customer": {"own_status": ["HIDDEN"]},
                },
            },
            "farm": {"suffix_patterns": {"_status": ["SOWN"]}},
        },
    }
)


@pytest.mark.parametrize(
    ("table", "column", "listed"),
    [
        ("Customer_details", "own_status", ("FIRST",)),
        ("orders", "own_status", ("SUFFIX",)),
        ("orders", "Status", ("EXACT",)),
        ("orders", "print_priority_band", ("LOW",)),
        ("orders", "zip_code", ()),
        ("orders", "other", ()),
    ],
)
def test_dictionary_lookup(table, column, listed):
    assert DICTIONARY.listed(table, column) == listed


def test_dictionary_domains_are_isolated_and_choices_match_the_column_type():
    assert DICTIONARY.using("farm").listed("customer", "own_status") == ("SOWN",)
    assert DICTIONARY.using("unknown").listed("customer", "own_status") == ()
    assert DICTIONARY.choices(
        "t", Table.declare("t", {"days": "int4"}).column("days")
    ) == ["2"]
