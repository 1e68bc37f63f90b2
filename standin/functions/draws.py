"""Counter-based random number generation.

Each random value is a hash of its scope (seed, table, column) and its row identifier. Values are
independent of partitioning, row order and task retries, and any row can be recomputed in isolation.
See Salmon et al., "Parallel Random Numbers: As Easy as 1, 2, 3" (SC 2011).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from statistics import NormalDist

from standin.functions.sql import sql_call, literal

# Coefficients approximating the inverse normal CDF, constant term first. Odeh and Evans,
# "Algorithm AS 70: The Percentage Points of the Normal Distribution" (1974); error below 1.5e-8.
_NORMAL_NUMERATOR = (
    -0.322232431088,
    -1.0,
    -0.342242088547,
    -0.0204231210245,
    -0.453642210148e-4,
)
_NORMAL_DENOMINATOR = (
    0.0993484626060,
    0.588581570495,
    0.531103462366,
    0.103537752850,
    0.38560700634e-2,
)
_SHUFFLE_ROUNDS = 8


@dataclass(frozen=True)
class RandomStream:
    """A deterministic random number stream with one value per row. Sampling methods return SQL expressions.

    Attributes:
        scope: Stream identifier. Streams with different scopes are independent.
        row: Comma-separated SQL expressions that identify a row.
        shared: Common subexpressions, keyed by intermediate column name. Callers must select these
            columns before selecting the expressions that reference them.
    """

    scope: str
    row: str
    shared: dict[str, str] = field(default_factory=dict, compare=False)

    def stream(self, label: str | int) -> RandomStream:
        """Derive an independent substream for the same rows."""
        return replace(self, scope=f"{self.scope}:{label}")

    def bits(self) -> str:
        """Generate 64 random bits. Values are collision-free when rows are identified by a single bigint."""
        salt = int.from_bytes(
            hashlib.sha256(self.scope.encode()).digest()[:8], "big", signed=True
        )
        return f"xxhash64({literal(salt)}, {self.row})"

    def below(self, bound: int | str) -> str:
        """Sample a uniform bigint from 0 to ``bound - 1``. The bound may be a SQL expression."""
        return f"(shiftrightunsigned({self.bits()}, 1) % {bound if isinstance(bound, str) else literal(bound)})"

    def permuted(self, index: str, size: int) -> str:
        """Map ``index`` through a random permutation of 0 to ``size - 1``.

        Rows with the same ``row`` value use the same permutation. Indices are laid out in a near-square
        grid whose last row may be incomplete. Grid rows and columns are rotated alternately, each by its
        own random offset. This forms a Feistel network, so the mapping is a bijection.
        """
        width = literal(math.isqrt(size - 1) + 1)
        grid_row = f"(spot div {width})"
        grid_col = f"(spot % {width})"

        def rotate(coord: str, fixed_coord: str, length: str) -> str:
            return f"({coord} + {replace(self, row=f'{self.row}, turn, {fixed_coord}').below(length)}) % {length}"

        row_length = f"least({width}, {literal(size)} - {grid_row} * {width})"
        col_height = f"(({literal(size - 1)} - {grid_col}) div {width} + 1)"
        row_rotation = (
            f"{grid_row} * {width} + {rotate(grid_col, grid_row, row_length)}"
        )
        col_rotation = (
            f"{rotate(grid_row, grid_col, col_height)} * {width} + {grid_col}"
        )
        round_fn = f"(spot, turn) -> IF(turn % 2 = 0, {row_rotation}, {col_rotation})"
        # coalesce makes the result non-nullable, so a join won't duplicate the expression in an IS NOT NULL filter.
        return f"coalesce(aggregate(sequence(1, {_SHUFFLE_ROUNDS}), bigint({index}), {round_fn}), 0L)"

    def between(self, low: int, high: int) -> str:
        """Sample a uniform bigint from ``low`` to ``high``, inclusive."""
        offset = self.below(high - low + 1)
        return f"({offset} + {literal(low)})" if low else offset

    def real(self, low: float = 0.0, high: float = 1.0) -> str:
        """Sample a uniform double between ``low`` and ``high``."""
        step = high / 2**52 - low / 2**52
        return f"((shiftrightunsigned({self.bits()}, 12) + 0.5D) * {literal(step)} + {literal(float(low))})"

    def chance(self, probability: float) -> str:
        """Sample a boolean that is true with the given probability."""
        if not 0 <= probability <= 1:
            raise ValueError(f"{probability} is not a probability")
        if probability in (0, 1):
            return literal(probability == 1)
        return f"({self.bits()} < {literal(int(probability * 2**64) - 2**63)})"

    def pick(self, values: Sequence[str]) -> str:
        """Sample uniformly from the given SQL literals."""
        return f"{sql_call('array', values)}[{self.below(len(values))}]"

    def weighted(self, values: Sequence[str], weights: Sequence[float]) -> str:
        """Sample from the given SQL literals in proportion to their weights, which need not sum to 1.

        Uses Walker's alias method, which takes two draws and two lookups regardless of the number of values.
        """
        accept_probs, aliases = _build_alias_table(weights)
        is_accepted = f"{self.stream('keep').real()} < {self.pick([literal(prob) for prob in accept_probs])}"
        return f"IF({is_accepted}, {self.pick(values)}, {self.pick([values[alias] for alias in aliases])})"

    def bounded_normal(self, dist: NormalDist, low: float, high: float) -> str:
        """Sample from a normal distribution truncated to the bounds, using inverse transform sampling."""
        centered_prob = self.real(dist.cdf(low) - 0.5, dist.cdf(high) - 0.5)
        tail_col = f"_tail_{len(self.shared)}"
        self.shared[tail_col] = (
            f"sqrt(-2D * ln(greatest(0.5D - abs({centered_prob}), 1e-20D)))"
        )
        abs_z = f"({tail_col} + {_evaluate_polynomial(_NORMAL_NUMERATOR, tail_col)} / {_evaluate_polynomial(_NORMAL_DENOMINATOR, tail_col)})"
        return f"({literal(dist.mean)} + {literal(dist.stdev)} * signum({centered_prob}) * {abs_z})"

    def or_null(self, value: str, probability: float) -> str:
        """Replace the value with null with the given probability."""
        return (
            f"IF({self.stream('null').chance(probability)}, NULL, {value})"
            if probability
            else value
        )


def _evaluate_polynomial(coefficients: Sequence[float], x: str) -> str:
    constant, *higher_order = coefficients
    return (
        f"({literal(constant)} + {x} * {_evaluate_polynomial(higher_order, x)})"
        if higher_order
        else literal(constant)
    )


def _build_alias_table(weights: Sequence[float]) -> tuple[list[float], list[int]]:
    """Return each index's acceptance probability and the alias index to use on rejection."""
    mean = sum(weights) / len(weights)
    accept_probs = [weight / mean for weight in weights]
    aliases = list(range(len(weights)))
    underfull = [index for index, prob in enumerate(accept_probs) if prob < 1]
    overfull = [index for index, prob in enumerate(accept_probs) if prob >= 1]
    while underfull and overfull:
        underfull_index = underfull.pop()
        overfull_index = overfull[-1]
        aliases[underfull_index] = overfull_index
        accept_probs[overfull_index] -= 1 - accept_probs[underfull_index]
        if accept_probs[overfull_index] < 1:
            underfull.append(overfull.pop())
    return accept_probs, aliases
