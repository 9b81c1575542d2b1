"""The occurrence index: each pattern's possible start positions and match probabilities per sequence.

The index for each pattern length is built from the previous one, without rescanning the sequences. It
does not require a broadcast, so it supports pattern sets of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fogtrail.functions import patterns as P
from fogtrail.functions.evaluation import evaluate_once
from fogtrail.kernels import index as kernel
from fogtrail.kernels import scans
from fogtrail.operators.blocks import Blocks
from fogtrail.operators.folds import SqlFold
from fogtrail.operators.matching import match_patterns
from fogtrail.operators.recurrence import MATCH_RECURRENCE
from fogtrail.operators.scan import (
    START_LIST,
    STARTS,
    SUPPORT,
    PatternScan,
    sum_partial_supports,
)
from fogtrail.scaling.distribution import (
    fits_broadcast_limit,
    map_batches,
    spread,
    tiled_join,
)

# Folded in reverse block order: ``found`` is the pattern's probability from a segment's own starts, and
# ``quiet`` is the probability that none of them exists, in which case only later segments can match.
OWN_STARTS = """struct(
    aggregate(starts, 1D, (quiet, s) -> quiet * (1 - s.prob)) AS quiet,
    starts[0].suffix_prob AS found)"""
LATER_STARTS = SqlFold(
    start="struct(1D AS quiet, 0D AS found)",
    combine="struct(a.quiet * b.quiet AS quiet, b.found + b.quiet * a.found AS found)",
)
NEAREST_VALUE = SqlFold(start="0D", combine="coalesce(b, a)")


@dataclass(frozen=True)
class OccurrenceIndex:
    """An occurrence list of ``starts``, ordered by eid, for each sequence, block and ``pattern``.

    A start is an event that contains the first element and after which the remaining elements can occur. It
    stores its ``eid`` and ``prob``, the probability ``rest_prob`` that the remaining elements occur strictly
    after it, and the probability ``suffix_prob`` that the full pattern occurs from that event onward.

    Attributes:
        is_grouped: Whether each whole sequence's lists are contiguous, so :meth:`advance` needs no shuffle.
    """

    blocks: Blocks
    is_grouped: bool = False

    @classmethod
    def of_items(cls, sequences: Blocks) -> OccurrenceIndex:
        """Build the index of all single-item patterns from the blocks of a sequence database."""

        def find_item_starts(df: DataFrame) -> DataFrame:
            return map_batches(
                df,
                [*sequences.keys, "block"],
                ["events"],
                scans.item_starts,
                START_LIST,
            )

        return cls(
            _complete_suffix_probs(sequences.map(find_item_starts, "pattern")),
            is_grouped=True,
        )

    @classmethod
    def of_patterns(cls, sequences: Blocks, patterns: DataFrame) -> OccurrenceIndex:
        """Build the index of arbitrary normalized patterns without storing their parents' index."""
        scan = PatternScan.of(patterns)
        if scan is None:
            return cls(_trace_starts(match_patterns(sequences, patterns)))
        return cls(scan.starts(sequences), is_grouped=scan.has_one_length())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OccurrenceIndex:
        return cls(Blocks.load(spark, path))

    def save(self, path: str) -> None:
        self.blocks.save(path)

    def materialized(self) -> OccurrenceIndex:
        """Return this index grouped by sequence and checkpointed, ready for building the next level."""
        grouped = self.blocks.map_each(self._grouped, lambda df: df)
        return OccurrenceIndex(grouped.materialized(), is_grouped=True)

    def only(self, wanted: DataFrame) -> OccurrenceIndex:
        """Filter the occurrence lists with a left semi join on all columns of ``wanted``."""
        can_broadcast = fits_broadcast_limit(wanted)
        filter_df = F.broadcast(wanted) if can_broadcast else wanted
        filtered = self.blocks.map(
            lambda df: df.join(filter_df, wanted.columns, "left_semi").select(
                df.columns
            )
        )
        return OccurrenceIndex(filtered, self.is_grouped and can_broadcast)

    def starts(self) -> DataFrame:
        """Return one row per start: keys, ``pattern``, ``eid``, ``prob``, ``rest_prob`` and ``suffix_prob``."""
        return self.blocks.rows().select(*self.blocks.keys, F.inline("starts"))

    def summary(self) -> DataFrame:
        """Return ``n_starts``, their ``first_eid`` and ``last_eid``, and ``prob`` per sequence and pattern."""
        block_stats = self.blocks.select(
            *self.blocks.keys,
            "bigint(size(starts)) AS n_starts",
            "starts[0].eid AS first_eid",
            "element_at(starts, -1).eid AS last_eid",
            "starts[0].suffix_prob AS prob",
        )
        return block_stats.per_sequence(
            "sum(n_starts)",
            "min(first_eid)",
            "max(last_eid)",
            "min_by(prob, first_eid)",
        )

    def scores_from(self, eids: Sequence[int]) -> DataFrame:
        """Return each positive ``prob`` per sequence, pattern and ``from_eid``, using events from that eid onward."""
        score_sql = "struct({0}L AS from_eid, get(filter(starts, s -> s.eid >= {0}L), 0).suffix_prob AS prob)"
        scores = self.blocks.select(
            *self.blocks.keys,
            f"inline(array({', '.join(map(score_sql.format, eids))}))",
        )
        return scores.map(lambda df: df.where("prob > 0"), "from_eid").per_sequence(
            "max(prob)"
        )

    def advance(self, candidates: DataFrame) -> OccurrenceIndex:
        """Build the index of ``candidates`` whose two parents are both in this index.

        A sequence extension such as ``a|b`` is a strict as-of join of the parents' starts, and an itemset
        extension such as ``a,b`` keeps the events at which both start.
        """
        scan = None if self.blocks.whole is None else PatternScan.of(candidates)
        keys = self._sequence_keys()
        if scan is None:
            return OccurrenceIndex(_advance_by_join(self.blocks, candidates))
        members = pa.array(scan.number, pa.string())
        batch_fn = partial(
            kernel.advance,
            keys=keys,
            lattice=scan.lattice,
            members=members,
            names=scan.names,
        )
        occurrences = self._grouped(self.blocks.whole)
        whole_df = map_batches(
            occurrences, [*keys, "block"], ["pattern", "starts"], batch_fn, START_LIST
        )
        split_blocks = _advance_by_join(self.blocks.only_split(), candidates)
        return OccurrenceIndex(
            replace(split_blocks, whole=whole_df), is_grouped=scan.has_one_length()
        )

    def extension_supports(
        self, allow_repeats: bool, by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute all child pattern supports over whole sequences. Indexed patterns must have the same length."""
        keys = self._sequence_keys()
        occurrences = self._grouped(self.blocks.whole)
        batch_fn = partial(
            kernel.extension_supports,
            keys=keys,
            by=list(by),
            allow_repeats=allow_repeats,
        )
        return sum_partial_supports(
            map_batches(
                occurrences,
                by,
                occurrences.drop(*by, "block").columns,
                batch_fn,
                SUPPORT,
            )
        )

    def _sequence_keys(self) -> list[str]:
        return [key for key in self.blocks.keys if key != "pattern"]

    def _grouped(self, whole: DataFrame) -> DataFrame:
        keys = self._sequence_keys()
        return (
            whole
            if self.is_grouped
            else spread(whole, keys).sortWithinPartitions(*keys)
        )


def _trace_starts(runs: Blocks) -> Blocks:
    """Find starts by scanning runs in reverse, so state slot ``k`` is the probability of the last ``k`` elements."""
    reversed_sql = "transform(reverse(steps), s -> struct(s.eid AS eid, s.prob AS prob, reverse(s.hits) AS hits))"
    starts_sql = """reverse(filter(
        transform(steps, (s, i) -> struct(
            s.eid AS eid,
            s.prob AS prob,
            IF(element_at(s.hits, -1), least(element_at(states[i], -2), 1D), 0D) AS rest_prob,
            least(element_at(states[i + 1], -1), 1D) AS suffix_prob)),
        s -> s.rest_prob > 0))"""
    states = MATCH_RECURRENCE.running_states(
        runs.select("* EXCEPT (steps)", f"{evaluate_once(reversed_sql)} AS steps"),
        backward=True,
    )
    return states.select(
        *runs.keys, "block", f"{evaluate_once(starts_sql)} AS starts"
    ).where("size(starts) > 0")


def _advance_by_join(occurrences: Blocks, candidates: DataFrame) -> Blocks:
    """Index each candidate by joining its parents' occurrence lists. The right parent may be in a later block."""
    block_keys, candidates = [*occurrences.keys, "block"], candidates.select("pattern")
    has_rows = occurrences.whole is not None or occurrences.split is not None
    can_broadcast, candidates = (
        has_rows
        and fits_broadcast_limit(candidates.selectExpr("*", "pattern AS parent")),
        candidates.distinct(),
    )

    def get_parent_starts(parent: Column, df: DataFrame, alias: str) -> DataFrame:
        df = df.withColumnRenamed("pattern", "parent")
        children = candidates.withColumn("parent", parent)
        if can_broadcast:
            joined = df.join(F.broadcast(children), "parent")
        else:
            joined = tiled_join(
                df,
                children,
                ["parent"],
                ", ".join(df.drop("starts").columns),
                "pattern",
            )
        return spread(
            joined.select(*block_keys, F.col("starts").alias(alias)), block_keys
        )

    def join_parents(df: DataFrame, how: str) -> DataFrame:
        left = get_parent_starts(P.drop_last(), df, "left_starts")
        right = get_parent_starts(P.drop_first(), df, "right_starts")
        return left.join(right, block_keys, how).withColumn(
            "gap", (P.extension_type() == "sequence").cast("int")
        )

    pairs = occurrences.map_each(
        partial(join_parents, how="inner"), partial(join_parents, how="full")
    )
    pairs = pairs.with_carry(
        "right_starts[0].suffix_prob", NEAREST_VALUE, backward=True
    )
    input_cols = ["left_starts", "right_starts", "gap", "carry"]
    joinable = pairs.where("left_starts IS NOT NULL")
    return _complete_suffix_probs(
        joinable.map(
            lambda df: map_batches(df, block_keys, input_cols, kernel.join_rows, STARTS)
        )
    )


def _complete_suffix_probs(occurrences: Blocks) -> Blocks:
    """Update block-local ``suffix_prob`` values to account for starts in later blocks."""
    if occurrences.split is None:
        return occurrences
    with_carry = (
        occurrences.only_split()
        .with_carry(OWN_STARTS, LATER_STARTS, backward=True)
        .split
    )
    with_carry = with_carry.withColumn("carry", F.col("carry.found"))
    updated = map_batches(
        with_carry,
        [*occurrences.keys, "block"],
        ["starts", "carry"],
        kernel.refold,
        STARTS,
    )
    return replace(occurrences, split=updated)
