"""User-supplied patterns and their IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fogtrail.operators.candidates import normalize
from fogtrail.scaling.distribution import broadcast_if_small


class Watchlist:
    """The well-formed rows of a table with ``pattern_id`` and ``pattern`` columns.

    Operators process each normalized pattern in ``patterns`` once, even if several IDs share it. Their results
    are then mapped back to the IDs.
    """

    def __init__(self, table: DataFrame) -> None:
        self.entries = normalize(table.select("pattern_id", "pattern"))
        self.patterns = self.entries.select("pattern")

    def label(
        self,
        result: DataFrame,
        pattern_col: str = "pattern",
        id_col: str = "pattern_id",
    ) -> DataFrame:
        """Replace a pattern column with pattern IDs, returning one row per matching ID."""
        labelled = result.join(
            broadcast_if_small(self.entries.toDF(id_col, pattern_col)), pattern_col
        )
        return labelled.select(
            *(id_col if name == pattern_col else name for name in result.columns)
        )

    def label_all(self, result: DataFrame) -> DataFrame:
        """Like :meth:`label` for one row of metrics per pattern, filling in zeros for missing patterns."""
        return self.entries.join(result, "pattern", "left").drop("pattern").fillna(0)
