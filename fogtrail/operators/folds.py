"""Folds that combine the summaries of adjacent sequence segments. The operation must be associative."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from fogtrail.kernels.segments import SparseProbabilities, fold_vectors
from fogtrail.scaling.distribution import map_batches

# Maximum total number of vector entries per row, assuming every vector is dense.
MAX_ROW_ENTRIES = 1 << 21

VECTOR_TYPE = "array<struct<member: int, prob: double>>"


@dataclass(frozen=True)
class SqlFold:
    """A fold over summaries of any SQL type.

    Attributes:
        start: SQL expression for the initial value. May reference the key columns.
        combine: SQL expression that merges summary ``a`` with the next segment's summary ``b``.
    """

    start: str
    combine: str

    def fan_in(self, limit: int) -> int:
        return limit

    def total(self, nodes: DataFrame) -> DataFrame:
        """Replace the ``summaries`` array with ``folded``, the result of reducing it to one value."""
        return nodes.selectExpr(
            "* EXCEPT (summaries)",
            f"{self._fold(_SUMMARIES_TAIL_SQL, 'summaries[0]')} AS folded",
        )

    def running(self, nodes: DataFrame) -> DataFrame:
        """Replace the ``summaries`` array with ``folded``, its running aggregates (an inclusive prefix scan)."""
        append_sql = (
            f"concat(seen, array({self._fold('array(next)', 'element_at(seen, -1)')}))"
        )
        running = f"aggregate({_SUMMARIES_TAIL_SQL}, slice(summaries, 1, 1), (seen, next) -> {append_sql})"
        return nodes.selectExpr("* EXCEPT (summaries)", f"{running} AS folded")

    def _fold(self, summaries_sql: str, initial_sql: str) -> str:
        return f"aggregate({summaries_sql}, {initial_sql}, (a, b) -> {self.combine})"


@dataclass(frozen=True)
class VectorFold:
    """A fold over sparse vectors of ``width`` probabilities, storing only the positive entries."""

    width: int
    combine: Callable[[SparseProbabilities, SparseProbabilities], SparseProbabilities]

    @property
    def start(self) -> str:
        return f"CAST(array() AS {VECTOR_TYPE})"

    def fan_in(self, limit: int) -> int:
        return max(2, min(limit, MAX_ROW_ENTRIES // max(self.width, 1)))

    def total(self, nodes: DataFrame) -> DataFrame:
        return self._apply(nodes, False, f"folded {VECTOR_TYPE}")

    def running(self, nodes: DataFrame) -> DataFrame:
        return self._apply(nodes, True, f"folded array<{VECTOR_TYPE}>")

    def _apply(self, nodes: DataFrame, running: bool, result_schema: str) -> DataFrame:
        batch_fn = partial(fold_vectors, combine=self.combine, running=running)
        return map_batches(
            nodes,
            nodes.drop("summaries").columns,
            ["summaries"],
            batch_fn,
            result_schema,
        )


Fold = SqlFold | VectorFold

_SUMMARIES_TAIL_SQL = "slice(summaries, 2, size(summaries))"
