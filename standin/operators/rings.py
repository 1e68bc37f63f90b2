"""Resolve cycles of overlapping foreign keys: given (account, merchant), find a currency that both have.

Each *member* of a cycle gives a row one contiguous range of its key pool. A *solution* is a value present
in all of those ranges. Valid combinations can far outnumber the keys, so they are never fully enumerated.
Instead, each row samples a few keys from its shortest range and looks them up in the other members. If none
match, it retries with more attempts, scanning the whole range once the attempt count reaches its length.
Either way, every solution is equally likely and a row is dropped only if it has none. The cost per row
depends on its shortest range, not its longest.

Most ranges are short. If all ranges of a leading key are short, its solutions are precomputed from the
ranges' values, and rows that sample that key pick one of them without a lookup.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from standin.functions.draws import RandomStream
from standin.functions.sql import format_column_list, quoted
from standin.operators.joins import lookup_join
from standin.operators.membership import all_not_null_expr
from standin.operators.pools import ORDINAL_COL, KeyPool
from standin.session import checkpoint_with_metrics, union_all

ATTEMPTS_GROWTH_FACTOR = 8
TRIES_PER_SLICE = 4096
SHORT_RUN = 64


class CycleMember(NamedTuple):
    """One foreign key in a cycle.

    ``keys`` holds the pool's keys under the child table's column names. ``start`` and ``length`` name
    the columns that define a row's range in the pool, and ``added`` names the columns the member adds.
    """

    pool: KeyPool
    keys: DataFrame
    start: str
    length: str
    added: Sequence[str]

    @property
    def values(self) -> str:
        """Name of the array column that holds a short range's ``added`` values, sorted by ordinal."""
        return f"_values{self.start}"

    def with_values(
        self, ranges_df: DataFrame, shared_cols: Sequence[str]
    ) -> DataFrame:
        """Add the ``values`` column to ranges identified by ``shared_cols``. It is null for long ranges."""
        group_cols = list(map(quoted, shared_cols))
        added_sql = format_column_list(self.added)
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(ORDINAL_COL)
        )
        first_keys_df = self.keys.withColumn(ORDINAL_COL, row_number).filter(
            F.col(ORDINAL_COL) <= SHORT_RUN
        )
        entries = f"sort_array(collect_list(named_struct('place', {ORDINAL_COL}, 'value', struct({added_sql}))))"
        values_df = first_keys_df.groupBy(*group_cols).agg(
            F.expr(entries)["value"].alias(self.values)
        )
        values_if_short = F.when(
            F.col(quoted(self.length)) <= SHORT_RUN, F.col(quoted(self.values))
        )
        return ranges_df.join(values_df, list(shared_cols)).withColumn(
            self.values, values_if_short
        )

    def joined(self, rows: DataFrame, ordinal_col: str, on: Sequence[str]) -> DataFrame:
        """Join to the pool by the ``on`` columns to add each row's missing key columns and ``ordinal_col``."""
        lookup_df = self.keys.withColumnRenamed(ORDINAL_COL, ordinal_col).drop(
            *set(rows.columns).difference(on)
        )
        # Checkpoint first: a large-pool lookup scans its input several times, and chained lookups multiply that.
        return lookup_join(
            rows if self.pool.is_small else checkpoint_with_metrics(rows)[0],
            lookup_df,
            on,
            self.pool.size,
        )


def solutions_column_name(members: Sequence[CycleMember]) -> str:
    """Return the name of the precomputed solutions column, which is null for leading keys with a long range."""
    return f"_closings{members[0].start}"


def filter_solvable_keys(
    keys: DataFrame, members: Sequence[CycleMember], rng: RandomStream
) -> DataFrame:
    """Keep the leading keys that have a solution, replacing the ``values`` columns with the solutions column."""
    solutions_col = solutions_column_name(members)
    solutions = F.col(quoted(solutions_col))
    keys = keys.withColumn(solutions_col, F.expr(_closings(members)))
    keys, metrics = checkpoint_with_metrics(
        keys.drop(*(member.values for member in members)),
        unlisted=F.count_if(solutions.isNull()),
    )
    precomputed_df = keys.filter(F.size(solutions) > 0)
    if not metrics["unlisted"]:
        return precomputed_df
    # One solution proves a key is usable. Search on copies of the range columns, since the pool needs the full ranges.
    trial_members = [
        member._replace(start=f"_trial{member.start}", length=f"_trial{member.length}")
        for member in members
    ]
    trial_cols = {
        f"_trial{name}": F.col(quoted(name))
        for member in members
        for name in (member.start, member.length)
    }
    return precomputed_df.unionByName(
        _search_solutions(
            keys.filter(solutions.isNull()).withColumns(trial_cols), trial_members, rng
        ).drop(*trial_cols)
    )


def resolve_cycle(
    rows: DataFrame,
    members: Sequence[CycleMember],
    rng: RandomStream,
    leading_keys_df: DataFrame,
) -> DataFrame:
    """Populate the ``added`` columns and narrow each row's ranges to the keys with those values.

    Rows must be distinct, and each must have a key from ``leading_keys_df``, the output of ``filter_solvable_keys``.
    """
    solutions_col = quoted(solutions_column_name(members))
    first_member = members[0]
    if leading_keys_df.filter(f"{solutions_col} IS NULL").isEmpty():
        return _pick_precomputed_solution(rows, members, rng)
    rows, _ = checkpoint_with_metrics(rows)
    searched_df = first_member.joined(
        _search_solutions(rows.filter(f"{solutions_col} IS NULL"), members, rng),
        first_member.start,
        [first_member.start],
    )
    return _pick_precomputed_solution(
        rows.filter(f"{solutions_col} IS NOT NULL"), members, rng
    ).unionByName(searched_df)


def _closings(members: Sequence[CycleMember]) -> str:
    """Build SQL for a row's array of solutions, which is null unless all of its ranges are short.

    Each solution holds its offset in the first shortest range (``tried``), its offset in each range, and its values.
    """
    array_cols = [quoted(member.values) for member in members]
    added_cols = list(map(quoted, members[0].added))
    lengths = format_column_list(member.length for member in members)
    match_condition = " AND ".join(
        f"_other.{name} = _own.{name}" for name in added_cols
    )

    def build_offsets_expr(probe_col: str) -> str:
        offsets = {
            col: f"int(array_position(transform({col}, _other -> {match_condition}), true)) - 1"
            for col in array_cols
        }
        return f"transform({probe_col}, (_own, _try) -> array(_try, {', '.join((offsets | {probe_col: '_try'}).values())}))"

    cases = " ".join(
        f"WHEN {quoted(member.length)} THEN {build_offsets_expr(col)}"
        for member, col in zip(members, array_cols)
    )
    matches = (
        f"filter(CASE least({lengths}) {cases} END, _places -> array_min(_places) >= 0)"
    )
    fields = [
        "'tried', _places[0]",
        *(f"'place_{i}', _places[{i + 1}]" for i in range(len(members))),
    ]
    fields += [
        f"'value_{i}', {array_cols[0]}[_places[1]].{name}"
        for i, name in enumerate(added_cols)
    ]
    is_short = f"greatest({lengths}) <= {SHORT_RUN}"
    return f"IF({is_short}, transform({matches}, _places -> named_struct({', '.join(fields)})), NULL)"


def _pick_precomputed_solution(
    rows: DataFrame, members: Sequence[CycleMember], rng: RandomStream
) -> DataFrame:
    """Resolve rows from their precomputed solutions, picking the same one that ``_search_solutions`` would."""
    solutions_col = quoted(solutions_column_name(members))
    length = f"least({format_column_list(member.length for member in members)})"
    pass_exprs, num_attempts = [], 1
    while num_attempts < SHORT_RUN:
        num_attempts *= ATTEMPTS_GROWTH_FACTOR
        offset, rank = _offset_and_rank_exprs(
            length, num_attempts, rng.stream(num_attempts)
        )
        attempt = f"named_struct('rank', {rank}, 'entry', array_position({solutions_col}.tried, int({offset})))"
        attempts = f"transform(sequence(0L, least({length}, {num_attempts}L) - 1), _try -> {attempt})"
        pass_exprs.append(
            f"array_min(filter({attempts}, _attempt -> _attempt.entry > 0)).entry"
        )
    rows = rows.withColumn(
        "_closing",
        F.expr(f"element_at({solutions_col}, int(coalesce({', '.join(pass_exprs)})))"),
    )
    solution = F.col("_closing")
    columns = {name: solution[f"value_{i}"] for i, name in enumerate(members[0].added)}
    for i, member in enumerate(members):
        columns[member.start] = F.col(quoted(member.start)) + solution[f"place_{i}"]
        columns[member.length] = F.lit(1).cast("long")
    return rows.withColumns(columns).drop("_closing")


def _offset_and_rank_exprs(
    length: str, num_attempts: int, rng: RandomStream
) -> tuple[str, str]:
    """Build SQL for attempt ``_try``'s offset in a range of ``length`` and its random rank among the row's attempts."""
    attempt_rng = replace(rng, row=f"{rng.row}, _try")
    return (
        f"IF({length} <= {num_attempts}L, _try, {attempt_rng.below(length)})",
        attempt_rng.stream("rank").bits(),
    )


def _search_solutions(
    rows: DataFrame, members: Sequence[CycleMember], rng: RandomStream
) -> DataFrame:
    """Narrow each row's ranges to one matching key per member, dropping rows that have no solution.

    Rows must be distinct. The result depends on ``rng`` and the pools, not on partitioning. Each pass
    is checkpointed to shared storage, and only unresolved rows continue to the next.
    """
    input_cols = list(map(quoted, rows.columns))
    min_length = f"least({format_column_list(member.length for member in members)})"
    is_unresolved = F.col("_closing").isNull()
    rows, resolved_dfs, num_attempts = (
        checkpoint_with_metrics(rows)[0],
        [],
        ATTEMPTS_GROWTH_FACTOR,
    )
    while True:
        attempts_df = union_all(
            _evaluate_attempts(rows, members, i, num_attempts, rng.stream(num_attempts))
            for i in range(len(members))
        )
        needs_retry = is_unresolved & (F.expr(min_length) > num_attempts)
        selected_df = attempts_df.groupBy(*input_cols).agg(
            F.min("_closing")["ordinals"].alias("_closing")
        )
        selected_df, metrics = checkpoint_with_metrics(
            selected_df, going_on=F.count_if(needs_retry)
        )
        resolved_dfs.append(selected_df.filter(~is_unresolved))
        if not metrics["going_on"]:
            break
        rows, num_attempts = (
            selected_df.filter(needs_retry).select(*input_cols),
            num_attempts * ATTEMPTS_GROWTH_FACTOR,
        )

    starts = {member.start: F.col("_closing")[i] for i, member in enumerate(members)}
    lengths = {member.length: F.lit(1).cast("long") for member in members}
    return union_all(resolved_dfs).withColumns(starts | lengths).select(*input_cols)


def _evaluate_attempts(
    rows: DataFrame,
    members: Sequence[CycleMember],
    place: int,
    num_attempts: int,
    rng: RandomStream,
) -> DataFrame:
    """Evaluate the attempts of the rows whose first shortest range is in ``members[place]``.

    An attempt that matches in all members gets a ``_closing`` struct with a random ``rank`` and its
    ``ordinals`` in each member's pool.
    """
    member = members[place]
    ordinal_cols = [f"_ordinal_{i}" for i in range(len(members))]
    lengths = f"array({format_column_list(other.length for other in members)})"
    length = quoted(member.length)
    attempts_df = _explode_attempts(
        rows.filter(f"array_position({lengths}, array_min({lengths})) = {place + 1}"),
        length,
        num_attempts,
    )

    offset, rank = _offset_and_rank_exprs(length, num_attempts, rng)
    attempts_df = attempts_df.selectExpr(
        "*", f"{quoted(member.start)} + {offset} AS {ordinal_cols[place]}"
    )
    attempts_df = member.joined(attempts_df, ordinal_cols[place], [ordinal_cols[place]])
    for other, ordinal_col in zip(members, ordinal_cols):
        if other is not member:
            attempts_df = other.joined(
                attempts_df, ordinal_col, other.keys.drop(ORDINAL_COL).columns
            )
    solution = f"named_struct('rank', {rank}, 'ordinals', array({format_column_list(ordinal_cols)}))"
    return attempts_df.selectExpr(
        *map(quoted, rows.columns),
        f"IF({all_not_null_expr(ordinal_cols)}, {solution}, NULL) AS _closing",
    )


def _explode_attempts(rows: DataFrame, length: str, num_attempts: int) -> DataFrame:
    """Emit one row per 0-based attempt ``_try``, capped at the range length. Large counts are spread across tasks."""
    last_attempt = f"(least({length}, {num_attempts}L) - 1)"
    if num_attempts <= TRIES_PER_SLICE:
        return rows.selectExpr("*", f"explode(sequence(0L, {last_attempt})) AS _try")
    slices_df = rows.selectExpr(
        "*", f"explode(sequence(0L, {last_attempt}, {TRIES_PER_SLICE}L)) AS _slice"
    )
    # Slices are small but expensive to process, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    attempts_expr = f"explode(sequence(_slice, least(_slice + {TRIES_PER_SLICE - 1}, {last_attempt}))) AS _try"
    return (
        slices_df.repartition(num_partitions, *map(quoted, slices_df.columns))
        .selectExpr("*", attempts_expr)
        .drop("_slice")
    )
