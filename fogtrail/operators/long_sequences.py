"""Support counting for split sequences during mining, used when there are too many to defer.

Their occurrence lists stay in blocks and are extended by joins on the parent patterns, so the cost scales
with the actual occurrences and no sequence is reassembled in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.functions import patterns as P
from fogtrail.operators.blocks import Blocks, Transform
from fogtrail.operators.index import OccurrenceIndex
from fogtrail.scaling.distribution import (
    broadcast_if_small,
    tiled_join,
    total_bytes_sql,
)
from fogtrail.scaling.scratch import materialize, materialize_with_aggregates

CountResult = tuple[DataFrame, OccurrenceIndex | None]


@dataclass(frozen=True)
class SplitCounter:
    """Adds the contribution of split sequences to ``supports`` computed over whole sequences.

    :meth:`items` and :meth:`children` return the frequent patterns and their split-sequence index, if any.

    Attributes:
        with_bar: Adds the ``bar`` column, each row's minimum support threshold.
        by: Grouping columns. Support is counted separately for each group.
    """

    with_bar: Transform
    allow_repeats: bool = False
    by: Sequence[str] = ()

    def items(self, supports: DataFrame, blocks: Blocks) -> CountResult:
        return self._settle(
            supports,
            (
                None
                if blocks.split is None
                else OccurrenceIndex.of_items(blocks.only_split())
            ),
        )

    def children(
        self, supports: DataFrame, parent_index: OccurrenceIndex | None
    ) -> CountResult:
        """Find frequent child patterns, given the previous level's index over the split sequences."""
        if parent_index is None:
            return self._settle(supports, None)
        candidates, stats = materialize_with_aggregates(
            self.candidates(supports, parent_index), n_held="count_if(slack > 0)"
        )
        return self._settle(
            candidates,
            (
                parent_index.advance(candidates.where("slack > 0"))
                if stats.n_held
                else None
            ),
        )

    def candidates(
        self, supports: DataFrame, parent_index: OccurrenceIndex
    ) -> DataFrame:
        """Return child patterns that could be frequent given ``slack``, an upper bound on split-sequence support."""
        pattern_keys = [*self.by, "pattern"]
        parent_summary = parent_index.summary()
        parent_supports = self.with_bar(
            parent_summary.groupBy(*pattern_keys).agg(F.sum("prob").alias("held"))
        )
        parent_supports, stats = materialize_with_aggregates(
            parent_supports,
            n_strong="count_if(held >= bar)",
            n_bytes=total_bytes_sql(parent_supports),
        )
        for side, parent in (("left", P.drop_last()), ("right", P.drop_first())):
            lookup = parent_supports.selectExpr(
                *self.by, "pattern AS parent", f"held AS {side}_held"
            )
            lookup = broadcast_if_small(lookup, stats.n_bytes)
            supports = supports.withColumn("parent", parent).join(
                lookup, [*self.by, "parent"], "left"
            )
        candidates = supports.selectExpr(
            *pattern_keys,
            "support",
            "least(coalesce(left_held, 0), coalesce(right_held, 0)) AS slack",
        )
        if stats.n_strong:
            frequent_parents = materialize(
                parent_summary.join(
                    parent_supports.where("held >= bar"), pattern_keys, "left_semi"
                )
            )
            aggregates = F.expr("max(support) AS support"), F.expr(
                "min(slack) AS slack"
            )
            candidates = (
                candidates.unionByName(self._held_together(frequent_parents))
                .groupBy(*pattern_keys)
                .agg(*aggregates)
            )
        return self.with_bar(candidates).where("support + slack >= bar").drop("bar")

    def _held_together(self, parents: DataFrame) -> DataFrame:
        """Generate candidates whose parents co-occur in a sequence in a valid order, with ``support`` set to 0."""
        keys = parents.drop(
            "pattern", "n_starts", "first_eid", "last_eid", "prob"
        ).columns
        parent = F.struct("pattern", "first_eid", "last_eid", "prob")
        left = parents.select(
            *keys,
            F.coalesce(P.drop_first(), F.lit("")).alias("overlap"),
            parent.alias("l"),
            P.head(),
        )
        right = parents.select(
            *keys,
            F.coalesce(P.drop_last(), F.lit("")).alias("overlap"),
            parent.alias("r"),
        )
        pairs = tiled_join(
            left.toDF(*keys, "overlap", "l", "head"),
            right,
            [*keys, "overlap"],
            "l",
            "r",
        )
        sequence_extension_sql = f"IF(head = '', l.pattern != r.pattern OR {self.allow_repeats}, endswith(head, '|'))"
        itemset_extension_sql = (
            "IF(head = '', l.pattern < r.pattern, endswith(head, ','))"
        )
        separators_sql = f"""array(
            IF(l.first_eid < r.last_eid AND {sequence_extension_sql}, '|', NULL),
            IF(l.first_eid <= r.last_eid AND r.first_eid <= l.last_eid AND {itemset_extension_sql}, ',', NULL))"""
        children = pairs.selectExpr(
            "*", f"explode({separators_sql}) AS separator"
        ).where("separator IS NOT NULL")
        pattern = F.expr(
            "concat(IF(head = '', l.pattern || separator, head), r.pattern) AS pattern"
        )
        bounds = children.groupBy(*self.by, pattern).agg(
            F.expr("sum(least(l.prob, r.prob)) AS slack")
        )
        return (
            self.with_bar(bounds)
            .where("slack >= bar")
            .selectExpr(*self.by, "pattern", "0D AS support", "slack")
        )

    def _settle(
        self, supports: DataFrame, index: OccurrenceIndex | None
    ) -> CountResult:
        pattern_keys = [*self.by, "pattern"]
        supports = supports.select(*pattern_keys, "support")
        if index is not None:
            index = index.materialized()
            partial_supports = supports.union(
                index.summary().select(*pattern_keys, "prob")
            )
            supports = partial_supports.groupBy(*pattern_keys).agg(
                F.sum("support").alias("support")
            )
        frequent = materialize(
            self.with_bar(supports).where("support >= bar AND support > 0").drop("bar")
        )
        return frequent, index and index.only(frequent.select(*pattern_keys))
