"""Small catalogs shared across tests."""

from standin import Catalog, ForeignKey, Ratio, Settings, Table, ValueRules
from tests.support import AS_OF


def make_catalog(**tables):
    """Build a catalog of ``id``-keyed tables from ``{column: parent}`` foreign keys; a ``?`` suffix means nullable."""
    table_defs, foreign_keys = [], []
    for name, parent_by_column in tables.items():
        not_null_columns = [
            column
            for column, parent in parent_by_column.items()
            if not parent.endswith("?")
        ]
        table_defs.append(
            Table.declare(
                name,
                dict.fromkeys(["id", *parent_by_column], "int8"),
                ["id"],
                not_null_columns,
            )
        )
        for column, parent in parent_by_column.items():
            foreign_keys.append(
                ForeignKey(
                    f"{name}_{column}", name, [column], parent.rstrip("?"), ["id"]
                )
            )
    return Catalog(table_defs, foreign_keys)


def _bank_table(name, primary_key=("code",), **column_types):
    parents = _BANK_PARENTS.get(name, [])
    columns = dict.fromkeys([*primary_key, *parents], "varchar(20)") | column_types
    return Table.declare(
        name, columns, primary_key, not_null=set(parents) - {"country"}
    )


_BANK_PARENTS = {
    "currency": ["company", "country"],
    "country": ["company", "currency"],
    "customer": ["company"],
    "account": ["customer", "currency"],
    "account_details": ["account"],
    "atm_transaction": ["account"],
}
SMALL_BANK = Catalog(
    [
        _bank_table("company", record_status="varchar(10)"),
        _bank_table("currency", mid_rate="numeric(12,6)"),
        _bank_table("country"),
        _bank_table("customer", date_of_birth="date"),
        _bank_table("account", balance="numeric(18,2)", opening_date="date"),
        _bank_table("account_details", ["account", "m", "s"], m="int4", s="int4"),
        _bank_table(
            "atm_transaction", ["id"], id="int8", kind="varchar(20)", at="timestamp"
        ),
    ],
    [
        ForeignKey(f"{table}_fk{index}", table, [parent], parent, ["code"])
        for table, parents in _BANK_PARENTS.items()
        for index, parent in enumerate(parents, 1)
    ],
)
SMALL_BANK_SETTINGS = Settings(
    anchors={"company": 5, "customer": 300, "account": 600, "currency": 20},
    ratios={
        "account_details": Ratio("account", 1),
        "atm_transaction": Ratio("account", 20),
        "country": Ratio("company", 5),
    },
    rules=ValueRules(as_of=AS_OF),
)
