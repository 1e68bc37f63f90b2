"""Parse delivered CSV records and validate them against the target table's schema.

Input columns are ``chunk_id``, ``record_no`` (0 is the chunk's header) and ``csv_text``. A redelivered
record has the same ``chunk_id`` and ``record_no`` as the original.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.functions.csv_fields import (
    parse_field,
    is_well_formed,
    split_record,
    unquote_field,
)
from standin.functions.sql import alias_expressions, sql_call, literal, quoted
from standin.model.catalog import Table
from standin.operators.joins import lookup_join
from standin.operators.membership import prefilter_by_keys
from standin.session import checkpoint_with_metrics, materialize

RECORD_ID_COLS = ["chunk_id", "record_no"]


def get_data_records(chunks_df: DataFrame) -> DataFrame:
    """Drop header rows and deduplicate redelivered records."""
    return (
        chunks_df.select(*RECORD_ID_COLS, "csv_text")
        .filter("record_no != 0")
        .dropDuplicates(RECORD_ID_COLS)
    )


def validate_records(
    records_df: DataFrame, table: Table, whole_seconds: bool = False
) -> DataFrame:
    """Add a typed ``row`` to valid records, and the first error's ``reason`` and ``column_name`` to invalid ones.

    The reason is ``field_count``, ``null_value`` or ``bad_value``. Values are never trimmed or repaired.
    With ``whole_seconds``, a timestamp with fractional seconds is a bad value.
    """
    fields = [f"field_{i}" for i in range(len(table.columns))]
    error_cases = [f"WHEN size(raw) != {len(fields)} THEN array('field_count', NULL)"]
    struct_args = []
    for field, column in zip(fields, table.columns):
        name = literal(column.name)
        if not column.nullable:
            error_cases.append(f"WHEN {field} IS NULL THEN array('null_value', {name})")
        format_check = is_well_formed(field, column.type, whole_seconds)
        error_cases.append(
            f"WHEN {field} IS NOT NULL AND NOT {format_check} THEN array('bad_value', {name})"
        )
        struct_args.append(f"{name}, {parse_field(field, column.type.stored)}")
    first_error = f"CASE {' '.join(error_cases)} END"

    # Exploding a single-element array forces Spark to evaluate the expression once. A plain column
    # would be inlined into every downstream filter, re-splitting the record for each field checked.
    split_df = records_df.selectExpr(
        "*", f"explode(array({split_record('csv_text')})) AS raw"
    )
    field_exprs = {
        field: unquote_field(f"get(raw, {i})") for i, field in enumerate(fields)
    }
    validated_df = split_df.selectExpr("*", *alias_expressions(field_exprs)).selectExpr(
        "*", f"explode(array({first_error})) AS fault"
    )
    return validated_df.selectExpr(
        *map(quoted, records_df.columns),
        "fault[0] AS reason",
        "fault[1] AS column_name",
        f"IF(fault IS NULL, {sql_call('named_struct', struct_args)}, NULL) AS row",
    )


def reject_duplicate_keys(
    validated_df: DataFrame, table: Table, existing_df: DataFrame | None = None
) -> DataFrame:
    """Mark valid records as ``duplicate_key`` if their primary key is in ``existing_df`` or an earlier valid record.

    Duplicates are detected from the key and record ID columns alone, and only the duplicated keys are
    joined back. Existing keys are prefiltered by the incoming keys before the shuffle. A heavily
    repeated key does not cause task skew.
    """
    if not table.primary_key:
        return validated_df
    key_cols = [f"_key_{i}" for i in range(len(table.primary_key))]
    keyed_df = validated_df.withColumns(
        {alias: F.col("row")[name] for alias, name in zip(key_cols, table.primary_key)}
    )
    keys_df = keyed_df.filter("reason IS NULL").select(
        *key_cols, F.struct(*RECORD_ID_COLS).alias("place")
    )
    if existing_df is not None:
        existing_keys_df = prefilter_by_keys(
            existing_df.select(*map(quoted, table.primary_key)),
            keys_df.select(*key_cols),
        )
        keys_df = keys_df.unionByName(existing_keys_df, allowMissingColumns=True)
    retained_id = F.expr("IF(count(place) = count(*), min(place), NULL) AS _winner")
    duplicates_df = keys_df.groupBy(*key_cols).agg(
        retained_id, F.expr("count(*) > 1 AND count(place) > 0 AS _contested")
    )
    retained_id_exprs = (
        f"_winner.{name} AS _winning_{name}" for name in RECORD_ID_COLS
    )
    duplicates_df = duplicates_df.filter("_contested").selectExpr(
        *key_cols, "_contested", *retained_id_exprs
    )
    duplicates_df, metrics = checkpoint_with_metrics(duplicates_df, rows=F.count("*"))

    is_retained = " AND ".join(f"_winning_{name} <=> {name}" for name in RECORD_ID_COLS)
    is_duplicate = F.expr(f"reason IS NULL AND _contested AND NOT ({is_retained})")
    error_cols = {
        "reason": F.when(is_duplicate, "duplicate_key").otherwise(F.col("reason")),
        "column_name": F.when(is_duplicate, ",".join(table.primary_key)).otherwise(
            F.col("column_name")
        ),
    }
    return (
        lookup_join(keyed_df, duplicates_df, key_cols, metrics["rows"])
        .withColumns(error_cols)
        .select(*validated_df.columns)
    )


def validate_chunks(
    chunks_df: DataFrame,
    table: Table,
    whole_seconds: bool = False,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Validate each data record's fields and primary key uniqueness, parsing each record only once."""
    validated_df, _ = materialize(
        validate_records(get_data_records(chunks_df), table, whole_seconds)
    )
    return reject_duplicate_keys(validated_df, table, existing_df)


def accepted_rows(validated_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the typed columns of the valid records, preceded by any ``passthrough_cols``."""
    return validated_df.filter("reason IS NULL").select(*passthrough_cols, "row.*")


def rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the invalid records with their original CSV text and rejection reason."""
    return validated_df.filter("reason IS NOT NULL").select(
        *RECORD_ID_COLS, "reason", "column_name", "csv_text"
    )
