"""Compute quartiles of numeric columns without sorting or shuffling the values.

The lower quartile of n values is the value at 0-based sorted position n/4 and the upper quartile the
value at 3n/4, both rounded down. For example, the values 1 to 8 give 3 and 7.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from standin.operators.cells import ColumnSelection, Tables, is_number, get_session
from standin.session import create_local_df

BINS = 65_536
"""Number of bins per range in each refinement pass. A range with at most this many values is grouped by exact value."""

# Log-scale bins with a relative width of 0.1% work for any column without knowing its range. The offset keeps
# the logarithm of the smallest double positive, so that the bin's sign separates negative from positive values.
_MAGNITUDE_BIN = (
    "IF(value = 0, 0, bigint(signum(value)) * floor((ln(abs(value)) + 750) * 1000))"
)
_SEARCH_SCHEMA = "slot int, quarter int, position bigint, low double, high double, size bigint, total bigint"
_BIN_STATS_EXPRS = ("min(value) AS low", "max(value) AS high", "count(*) AS size")


def find_quartiles(tables: Tables, rank_error: float = 0.0) -> DataFrame:
    """Compute ``value_count``, ``p25`` and ``p75`` over the finite values of every numeric column.

    Each pass builds histograms and narrows the search to the bin containing the target position, until
    that bin's minimum is the quartile. Only bin counts are shuffled, and two rows per column are collected.
    Exact quartiles typically take two passes for millions of rows, and four for a trillion.

    Args:
        rank_error: Allowed rank error, as a fraction of the value count. The result is always a value
            from the column. At 0.001, most columns finish after the first pass and are not scanned again.
    """
    spark = get_session(tables)
    selection = ColumnSelection.of(tables, is_number)
    histogram_df = (
        selection.numbers()
        .groupBy("slot", F.expr(_MAGNITUDE_BIN))
        .agg(*map(F.expr, _BIN_STATS_EXPRS))
    )
    per_quartile_df = histogram_df.selectExpr("*", "explode(array(1, 3)) AS quarter")
    with_totals_df = per_quartile_df.selectExpr(
        "*", "sum(size) OVER (PARTITION BY slot, quarter) AS total"
    )
    quartile_bins = _bins_at_positions(
        with_totals_df.selectExpr("*", "total * quarter div 4 AS position")
    )

    def needs_refinement(bin_row: Row) -> bool:
        return (
            bin_row.low < bin_row.high and bin_row.position > rank_error * bin_row.total
        )

    while pending_bins := list(filter(needs_refinement, quartile_bins.values())):
        ranges_df = F.broadcast(create_local_df(spark, pending_bins, _SEARCH_SCHEMA))
        values_df = selection.numbers({bin_row.slot for bin_row in pending_bins}).join(
            ranges_df, "slot"
        )
        refined_bin = F.expr(
            f"IF(size <= {BINS}, value, floor((value - low) / (high - low) * {BINS}))"
        )
        grouped_values = values_df.filter("value BETWEEN low AND high").groupBy(
            "slot", "quarter", "position", "total", refined_bin
        )
        quartile_bins |= _bins_at_positions(
            grouped_values.agg(*map(F.expr, _BIN_STATS_EXPRS))
        )

    def get_column_stats(slot: int) -> tuple:
        p25_bin = quartile_bins.get((slot, 1))
        p75_bin = quartile_bins.get((slot, 3))
        return (p25_bin.total, p25_bin.low, p75_bin.low) if p25_bin else (0, None, None)

    rows = (
        (*names, *get_column_stats(slot))
        for slot, names in enumerate(selection.columns)
    )
    return create_local_df(
        spark,
        rows,
        "table_name string, column_name string, value_count bigint, p25 double, p75 double",
    )


def _bins_at_positions(histogram_df: DataFrame) -> dict[tuple[int, int], Row]:
    """Return the bin containing ``position`` for each ``(slot, quarter)``, with ``position`` made relative to that bin."""
    offset_expr = "position + size - sum(size) OVER (PARTITION BY slot, quarter ORDER BY low) AS position"
    with_offsets_df = histogram_df.selectExpr(
        "slot", "quarter", offset_expr, "low", "high", "size", "total"
    )
    return {
        (row.slot, row.quarter): row
        for row in with_offsets_df.filter("position BETWEEN 0 AND size - 1").collect()
    }
