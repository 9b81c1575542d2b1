"""Linear recurrences over the events of a sequence, exact for sequences of any length.

Most pattern queries on an uncertain sequence can be computed with a small state vector that each
event updates linearly. A whole sequence is folded directly. Each block of a split sequence is folded once
per slot to build its transfer matrix, and the matrices are multiplied in block order.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from fogtrail.functions.evaluation import evaluate_once
from fogtrail.operators.blocks import Blocks
from fogtrail.operators.folds import SqlFold
from fogtrail.scaling.distribution import union_all


@dataclass(frozen=True)
class Semiring:
    """SQL expressions for a semiring over slot values: its two identities and its operations on ``u`` and ``v``."""

    zero: str = "0D"
    one: str = "1D"
    plus: str = "u + v"
    times: str = "u * v"


@dataclass(frozen=True)
class Recurrence:
    """A state vector initialized to one in slot 0 and zero elsewhere, and updated by each entry of ``steps``.

    Attributes:
        size: SQL over the key columns for the number of slots.
        slot: SQL for the new value of slot ``k`` after step ``s``. It must be linear in the previous state ``x``.
    """

    size: str
    slot: str
    semiring: Semiring = Semiring()

    def final_states(self, blocks: Blocks) -> DataFrame:
        """Return one row per sequence in ``blocks``, with its keys and the ``state`` after the last step."""
        parts = []
        if blocks.whole is not None:
            parts.append(
                blocks.whole.selectExpr(
                    *blocks.keys,
                    f"{evaluate_once(self._fold(self._unit('0')))} AS state",
                )
            )
        if blocks.split is not None:
            parts.append(
                compute_final_states(blocks, self._matrix(), self.size, self.semiring)
            )
        return union_all(parts)

    def running_states(
        self,
        blocks: Blocks,
        backward: bool = False,
        until: str = "false",
        start: str | None = None,
    ) -> Blocks:
        """Add ``states``, where entry ``i`` is the state before ``steps[i]`` and the last entry is the final state.

        With ``backward``, blocks are processed in reverse, and ``steps`` must also be in descending order. Blocks
        whose incoming state ``x`` satisfies the SQL predicate ``until`` are dropped. ``start`` names a key column
        with the sequence's initial state.
        """
        fold = make_matrix_product_fold(self.size, self.semiring)
        with_carry = blocks.with_carry(
            self._matrix(),
            replace(fold, start=f"array({start})") if start else fold,
            backward,
        )
        with_carry = with_carry.where(f"NOT exists(carry, x -> {until})")
        next_state_sql = self._fold("element_at(seen, -1)", "array(step)")
        states_sql = f"aggregate(steps, carry, (seen, step) -> concat(seen, array({next_state_sql})))"
        return with_carry.select(
            "* EXCEPT (carry)", f"{evaluate_once(states_sql)} AS states"
        )

    def _unit(self, slot: str) -> str:
        return _unit(slot, self.size, self.semiring)

    def _fold(self, state: str, steps: str = "steps") -> str:
        return f"aggregate({steps}, {state}, (x, s) -> transform(x, (old, k) -> {self.slot}))"

    def _matrix(self) -> str:
        return f"transform(sequence(0, {self.size} - 1), entry -> {self._fold(self._unit('entry'))})"


def compute_final_states(
    blocks: Blocks, matrix_sql: str, size_sql: str, semiring: Semiring = Semiring()
) -> DataFrame:
    """Return the keys and final ``state`` of each split sequence by multiplying its blocks' transfer matrices."""
    merged = blocks.merge_split(
        matrix_sql, make_matrix_product_fold(size_sql, semiring)
    )
    return merged.selectExpr(*blocks.keys, f"{evaluate_once('merged[0]')} AS state")


def _unit(slot: str, size_sql: str, semiring: Semiring) -> str:
    return f"transform(sequence(0, {size_sql} - 1), k -> IF(k = {slot}, {semiring.one}, {semiring.zero}))"


def make_matrix_product_fold(size_sql: str, semiring: Semiring = Semiring()) -> SqlFold:
    """Build a fold that multiplies transfer matrices, starting from the unit row vector for slot 0."""
    terms_sql = (
        f"zip_with(a_row, transform(b, b_row -> b_row[j]), (u, v) -> {semiring.times})"
    )
    entry_sql = f"aggregate({terms_sql}, {semiring.zero}, (u, v) -> {semiring.plus})"
    return SqlFold(
        f"array({_unit('0', size_sql, semiring)})",
        f"transform(a, a_row -> transform(a_row, (old, j) -> {entry_sql}))",
    )


N_ELEMENTS_SQL = "size(split(pattern, '[|]'))"

# Slot k is the probability that the pattern's first k elements have occurred. A step that matches element
# k (``s.hits[k - 1]``) interpolates it towards slot k - 1, weighted by the step's probability.
MATCH_RECURRENCE = Recurrence(
    size=f"{N_ELEMENTS_SQL} + 1",
    slot="IF(k > 0 AND s.hits[k - 1], old + s.prob * (x[k - 1] - old), old)",
)


def extract_match_probs(states: DataFrame) -> DataFrame:
    """Replace ``state`` with its last slot as ``prob``, keeping only the rows where it is positive."""
    matched = states.where("element_at(state, -1) > 0")
    return matched.selectExpr(
        "* EXCEPT (state)", "least(element_at(state, -1), 1D) AS prob"
    )
