"""Best-fit packing of pieces into training sequences, in bulk-synchronous steps (after Ding et al., 2024).

Each step applies best-fit-decreasing to a whole length band of the longest pending pieces at once:

1. Open as many new sequences as these pieces are guaranteed to need.
2. Range-partition and sort the pieces together with the gaps (free space) of open sequences, longest first.
3. Sweep in that order, assigning each piece to the smallest free gap that fits it.
   When pieces compete for a gap, the higher-ranked piece gets it and the others take the next one.
4. Shrink the gaps, and repeat with the unplaced pieces and the next band.

The sweep is equivalent to bracket matching, with gaps as opening and pieces as closing brackets. It needs
only the running depth at the start of each range partition, so all partitions are processed in parallel.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from standin.llm.execution import unique_column_name
from standin.operators.joins import broadcast_if_small
from standin.session import checkpoint_with_metrics, create_local_df, union_all

ROWS_PER_TASK = 100_000

_FEW_PIECES, _MANY_PIECES = 5, 32


def pack_pieces(pieces: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to rows with a ``length`` from 1 to ``max_tokens``.

    Every row is placed exactly once, including duplicates, and its other columns are preserved; existing
    ``sequence_id`` and ``offset`` columns are replaced. Ties are broken by input order. Empty input
    produces no sequences. Pieces of equal length are spread across range partitions regardless of skew,
    and only counts per length and partition are collected to the driver.

    Raises:
        ValueError: If a length is null or out of range.
    """
    key_col = unique_column_name(pieces, "piece_key")
    pieces, metrics = checkpoint_with_metrics(
        pieces.drop("sequence_id", "offset").withColumn(
            key_col, F.monotonically_increasing_id()
        ),
        unfit=F.count_if(
            ~F.coalesce(F.col("length").between(1, max_tokens), F.lit(False))
        ),
        last_key=F.max(key_col),
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces have no length from 1 to {max_tokens}"
        )

    # Each state row is either a pending piece or the gap of an open sequence, keyed by the piece or sequence id.
    queue = pieces.selectExpr(
        "false AS is_gap", f"{key_col} AS id", "int(length) AS size"
    )
    placements = [
        queue.filter(F.col("size") == max_tokens).selectExpr(
            "id", "id AS sequence_id", "0L AS offset"
        )
    ]
    state, (queued_counts, _), band_ceiling = (
        queue.limit(0),
        _counts(queue, max_tokens),
        max_tokens - 1,
    )
    next_sequence_id = (metrics["last_key"] or 0) + 1
    while True:
        pending_counts, gap_counts = _counts(state, max_tokens)
        pending_counts[: band_ceiling + 1] = queued_counts[: band_ceiling + 1]
        if not pending_counts.any():
            break
        shortest, longest = np.flatnonzero(pending_counts)[[0, -1]].tolist()
        band_floor = compute_band_floor(longest, max_tokens)
        band_pieces, band_ceiling, pending_counts[: band_floor + 1] = (
            queue.filter(F.col("size").between(band_floor + 1, band_ceiling)),
            band_floor,
            0,
        )
        first_new_id = next_sequence_id
        next_sequence_id = next_sequence_id + min_sequences_needed(
            pending_counts, gap_counts
        )
        new_sequences = pieces.sparkSession.range(
            first_new_id, next_sequence_id
        ).selectExpr("true", "id", f"{max_tokens}")
        sorted_state = _sort_pieces_and_gaps(
            state.filter(F.col("size") >= shortest)
            .union(band_pieces)
            .union(new_sequences),
            longest,
        )
        step_result = _stored(
            _apply_placements(_match_pieces_to_gaps(sorted_state), max_tokens)
        )
        placements.append(
            step_result.filter("sequence_id IS NOT NULL").select(
                "id", "sequence_id", "offset"
            )
        )
        state = step_result.filter("sequence_id IS NULL").select("is_gap", "id", "size")
    return pieces.join(
        union_all(placements).withColumnRenamed("id", key_col), key_col
    ).drop(key_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group packed ``token_pieces`` by ``sequence_id`` into its ``length``, ``doc_ids`` and concatenated ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("parts.doc_id").alias("doc_ids"),
        ids.alias("ids"),
    )


def compute_band_floor(longest: int, max_tokens: int) -> int:
    """Return the exclusive lower bound on the lengths placed in the same step as the longest piece.

    Long pieces share a band only if the same number of each fits in a sequence. Otherwise the shorter
    ones would take slots in new sequences before trying the gaps left by the longer ones.
    Short pieces waste little space either way, so they use wider bands to reduce the number of steps.
    """
    pieces_per_sequence = max_tokens // longest
    if pieces_per_sequence <= _FEW_PIECES:
        return max_tokens // (pieces_per_sequence + 1)
    return longest // 2 if pieces_per_sequence < _MANY_PIECES else 0


def min_sequences_needed(pending_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, given piece and gap counts by size.

    Pieces of at least a given size fit only in gaps of at least that size, which gives one bound
    by total tokens and another by piece count.
    """
    sizes = np.arange(len(pending_counts))
    capacity = len(pending_counts) - 1
    token_bound = -(
        -np.cumsum(((pending_counts - gap_counts) * sizes)[::-1]).max() // capacity
    )
    suffix_counts = np.cumsum(pending_counts[::-1])[::-1]
    count_bounds = (
        -((gap_counts @ (sizes // size) - suffix_counts[size]) // (capacity // size))
        for size in np.flatnonzero(pending_counts)
    )
    return int(max(0, token_bound, *count_bounds))


def _counts(state: DataFrame, max_tokens: int) -> np.ndarray:
    """Count the pieces (row 0) and gaps (row 1) of each size."""
    counts = np.zeros((2, max_tokens + 1), np.int64)
    for is_gap, size, count in state.groupBy("is_gap", "size").count().collect():
        counts[int(is_gap), size] = count
    return counts


def _stored(df: DataFrame) -> DataFrame:
    """Checkpoint and coalesce based on row count, to avoid many tiny tasks in later steps, which have few rows."""
    df, metrics = checkpoint_with_metrics(df, rows=F.count("*"))
    return df.coalesce(metrics["rows"] // ROWS_PER_TASK + 2)


def _sort_pieces_and_gaps(state: DataFrame, longest: int) -> DataFrame:
    """Sort pieces and gaps by descending size, adding a partition id (``range``) and a position (``place``).

    Positions are consecutive within a partition. A gap with ``room`` for several of the longest pieces is
    exploded into that many slots, so that short pieces do not need one step each. Its slots are adjacent,
    so they receive pieces of similar length.
    """
    slots_expr = (
        f"explode(sequence(1, IF(is_gap, greatest(1, size div {longest}), 1))) AS seat"
    )
    exploded = state.selectExpr("*", "size AS room", slots_expr).drop("seat")
    order = [F.desc("size"), F.desc("is_gap"), F.asc("id")]
    sorted_state = exploded.repartitionByRange(*order).sortWithinPartitions(*order)
    return _stored(
        sorted_state.withColumns(
            {"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )


def _match_pieces_to_gaps(sorted_state: DataFrame) -> DataFrame:
    """Add the ``gap`` assigned to each piece, or null if there is none. Slot rows reference their own gap.

    The depth increases at each slot and decreases at each piece. The nearest free slot before a piece
    is the last one at the same level. Each level has at most one slot and one piece of each size.
    """
    runs = sorted_state.groupBy("range", "size", "is_gap").agg(
        F.min("place").alias("first"), F.count("*").alias("rows")
    )
    depth, run_starts = 0, []
    for run in sorted(runs.collect(), key=lambda run: run.first):
        run_starts.append((run.range, run.size, run.is_gap, run.first, depth))
        depth += run.rows if run.is_gap else -run.rows
    depths = create_local_df(
        sorted_state.sparkSession,
        run_starts,
        "range int, size int, is_gap boolean, first long, depth long",
    )

    level = F.expr("IF(is_gap, depth + (place - first) + 1, depth - (place - first))")
    own_gap = F.when(F.col("is_gap"), F.struct("id", "room"))
    gap = F.coalesce(
        own_gap, F.lag(own_gap).over(Window.partitionBy(level).orderBy("place"))
    )
    with_depths = sorted_state.join(
        broadcast_if_small(depths, len(run_starts)), ["range", "size", "is_gap"]
    )
    return with_depths.select("is_gap", "id", "size", gap.alias("gap"))


def _apply_placements(matched: DataFrame, max_tokens: int) -> DataFrame:
    """Return the next state plus the newly placed pieces, the only rows with a ``sequence_id`` and an ``offset``."""
    # An unmatched piece gets its own window partition. In all other partitions, pieces sort before slots.
    gap_window = Window.partitionBy(F.coalesce("gap.id", "id")).orderBy("is_gap", "id")
    used_tokens = F.sum(F.when(F.col("is_gap"), 0).otherwise(F.col("size"))).over(
        gap_window
    )
    return (
        matched.withColumns(
            {"taken": used_tokens, "is_last": F.lead("id").over(gap_window).isNull()}
        )
        .filter("NOT is_gap OR is_last AND taken < gap.room")
        .selectExpr(
            "is_gap",
            "id",
            "int(IF(is_gap, gap.room - taken, size)) AS size",
            "IF(is_gap, NULL, gap.id) AS sequence_id",
            f"IF(is_gap, NULL, {max_tokens} - gap.room + taken - size) AS offset",
        )
    )
