"""Level-wise mining of the patterns whose expected support reaches a threshold.

A pattern's support never exceeds that of its two parents, so candidates of each length are generated from the
frequent patterns of the previous length, and only within sequences that contain both parents. After length 1,
passes read a projection onto the frequent items, which the index method periodically advances to longer patterns.

Long sequences are handled separately, because they contain nearly every candidate but contribute at most 1 each
to any support. The search runs on the other sequences with that much slack, and the long sequences are then scored
block by block for the remaining candidates only. At a low threshold the slack would prune too few candidates, so
long sequences are counted at every length instead, still in blocks. The result is exact either way.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fogtrail.functions import patterns as P
from fogtrail.functions.evaluation import double
from fogtrail.functions.probability import (
    DEFAULT_MIN_SUPPORT,
    Threshold,
    effective_threshold,
)
from fogtrail.operators.index import OccurrenceIndex
from fogtrail.operators.long_sequences import SplitCounter
from fogtrail.operators.projection import Projection
from fogtrail.operators.scan import PatternScan, compute_item_supports
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.operators.sieve import (
    BloomFilterPass,
    fits_bloom_filter,
    pairs_are_sparse,
)
from fogtrail.operators.support import score_blocks
from fogtrail.scaling.distribution import (
    broadcast_if_small,
    total_bytes_sql,
    compute_aggregates,
    union_all,
)
from fogtrail.scaling.scratch import materialize, materialize_with_aggregates

DEFAULT_MAX_LENGTH = 20
METHODS = ("scan", "index")

# Slack above this fraction of the threshold costs more than counting the long sequences at every length.
CHEAP_SLACK = 0.25

# Patterns that need slack to reach the threshold may outnumber the confirmed ones by at most this many.
SPARE_DOUBTFUL = 200

# Maximum number of candidates in a pass that counts several lengths at once.
LOOK_AHEAD_CANDIDATES = 50_000

# Above this many candidates per length, they are counted as integer codes, at the cost of an extra Python step.
SPELLED_CANDIDATES = 10_000_000

# When pairs rarely repeat, a Bloom filter pass is faster than a broadcast above this many pairs or parents.
SPARSE_PAIRS = 10_000_000
SPARSE_PARENTS = 100_000

# Rejoining one length's frequent occurrence lists within a task is cheaper than writing and rereading them.
# The index method therefore checkpoints its lists only once they are this many lengths past the last checkpoint.
LENGTHS_PER_STORE = 2

# Upper bounds loosen with every length, so exact supports are needed after mining this many lengths from bounds.
LENGTHS_ON_BOUNDS = 3


def mine(
    database: SequenceDatabase,
    min_support: Threshold | float = DEFAULT_MIN_SUPPORT,
    max_length: int = DEFAULT_MAX_LENGTH,
    *,
    method: str = "scan",
    allow_repeats: bool = False,
    by: Sequence[str] = (),
    items: DataFrame | None = None,
) -> DataFrame:
    """Return all frequent patterns as ``pattern``, ``length`` and ``support``.

    Args:
        database: The sequences to mine.
        min_support: An inclusive expected count, or a threshold that scales with the number of sequences.
        max_length: Maximum number of items in a pattern.
        method: ``scan`` starts each pass from the frequent items of the sequences; ``index`` maintains the
            occurrence lists of the frequent patterns, which is faster for long patterns. Both return the same rows.
        allow_repeats: Also mine patterns such as ``a|a``, where an element starts with the last item of the
            previous element.
        by: Key columns of the database to group by. Groups are mined independently in the same passes, and
            these columns come first in the result.
        items: A DataFrame with an ``item`` column. If given, only patterns of these items are mined.
    """
    return Miner(
        database,
        min_support,
        max_length,
        method=method,
        allow_repeats=allow_repeats,
        by=by,
    ).run(items)


def validate_options(
    method: str, max_length: int, methods: Sequence[str] = METHODS
) -> None:
    if method not in methods:
        raise ValueError(f"unknown method {method!r}; choose from {', '.join(methods)}")
    if not isinstance(max_length, int) or max_length < 1:
        raise ValueError(
            f"max_length must be an integer of at least 1, got {max_length!r}"
        )


@dataclass(frozen=True)
class _PassResult:
    """The checkpointed candidates that remain after one pass.

    Attributes:
        length: The last pattern length that the pass covered.
        n_longest: Number of remaining candidates of that length.
        n_doubtful: Number of those that reach the threshold only with their slack.
        n_unsettled: Number of rows, of any length, that still have slack.
        n_bytes: Total size of all patterns.
        longest_bytes: Total size of the longest patterns.
        split_index: Occurrence index of the longest patterns over the split sequences, if the pass built one.
    """

    rows: DataFrame
    length: int
    n_longest: int
    n_doubtful: int
    n_unsettled: int
    n_bytes: int
    longest_bytes: int
    split_index: OccurrenceIndex | None = None

    @classmethod
    def of(cls, rows: DataFrame, length: int) -> _PassResult:
        rows, stats = materialize_with_aggregates(
            rows.withColumn("length", P.length()),
            n_longest=f"count_if(length = {length})",
            n_doubtful=f"count_if(length = {length} AND support < bar)",
            n_unsettled="count_if(slack > 0)",
            n_bytes=total_bytes_sql(rows.select("pattern")),
            longest_bytes=total_bytes_sql(
                rows.select("pattern"), where=f"length = {length}"
            ),
        )
        return cls(rows, length, *stats)

    def longest(self) -> DataFrame:
        return self.rows.where(f"length = {self.length}").select("pattern")


class ViableCandidates(NamedTuple):
    """Candidate ``rows`` up to ``length`` whose ``support`` plus ``slack`` reaches the threshold ``bar``."""

    rows: DataFrame
    length: int
    n_bytes: int


class Miner:
    """A single mining run; see :func:`mine` for the arguments.

    Intermediate rows have ``support`` (counted so far), ``slack`` (the most that long sequences can
    still add) and ``bar`` (the support threshold).

    With ``max_gap``, passes discard the starts that have no continuation within that many eids. The support of a
    multi-element pattern is then an upper bound on its gap-constrained support; see :meth:`hopefuls`.
    """

    def __init__(
        self,
        database: SequenceDatabase,
        min_support: Threshold | float = DEFAULT_MIN_SUPPORT,
        max_length: int = DEFAULT_MAX_LENGTH,
        *,
        method: str = "scan",
        allow_repeats: bool = False,
        by: Sequence[str] = (),
        max_gap: int | None = None,
    ) -> None:
        validate_options(method, max_length)
        self.threshold = Threshold.of(min_support)
        self.max_gap = max_gap
        self.max_length = max_length
        self.method = method
        self.allow_repeats = allow_repeats
        self.by = list(by)
        self._index: OccurrenceIndex | None = None
        self._n_candidates = 0.0
        self._has_slack = True
        self._has_all_pairs = False
        self._has_all_parents = False
        self._is_sparse = False
        self._bars, slack_ratio = self._measure_bars(database)
        self.database = database.stored()
        self._follows_split = slack_ratio > CHEAP_SLACK
        self._projection = Projection(self.database.blocks.whole, self.by)

    def run(self, items: DataFrame | None = None) -> DataFrame:
        initial, self._has_all_pairs = next(self._passes(None, 1, exact=False)), True
        self._has_all_parents = items is None and not self.max_gap
        if items is not None:
            initial = _PassResult.of(
                initial.rows.join(
                    items.selectExpr("item AS pattern"), "pattern", "left_semi"
                ),
                1,
            )
        passes = [initial, *self._passes(initial, self.max_length, exact=False)]
        rows = union_all(result.rows for result in passes)
        if any(result.n_unsettled for result in passes):
            rows = materialize(
                self._settle(rows, sum(result.n_bytes for result in passes))
            )
        return self._result(rows)

    def levels(
        self,
        mined_length: int = 0,
        last_level: DataFrame | None = None,
        until: int | None = None,
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield each length after ``mined_length``, up to ``until``, with its final rows as soon as it is mined."""
        result = (
            _PassResult.of(self._with_bars(last_level), mined_length)
            if mined_length
            else None
        )
        self._has_all_parents, self._has_all_pairs = (
            not (mined_length or self.max_gap),
            mined_length < 2,
        )
        for result in self._passes(
            result, min(until or self.max_length, self.max_length), exact=True
        ):
            for length in range(mined_length + 1, result.length + 1):
                yield length, self._result(result.rows).where(F.col("length") == length)
            mined_length = result.length

    def hopefuls(
        self, mined_length: int = 0, last_level: DataFrame | None = None
    ) -> ViableCandidates | None:
        """Return the viable candidates for the next few lengths after ``mined_length``, for the caller to score.

        ``last_level`` contains the caller's confirmed patterns of that length. Returns None if they have no children.
        """
        previous = (
            _PassResult.of(self._with_bars(last_level), mined_length)
            if mined_length
            else None
        )
        until = min(
            mined_length + (1 if self._follows_split else LENGTHS_ON_BOUNDS),
            self.max_length,
        )
        if not (passes := list(self._passes(previous, until, exact=False))):
            return None
        return ViableCandidates(
            union_all(result.rows for result in passes),
            until,
            sum(result.n_bytes for result in passes),
        )

    def _passes(
        self, result: _PassResult | None, last_length: int, exact: bool
    ) -> Iterator[_PassResult]:
        """Resume from ``result``, yielding once per pass over the data. With ``exact``, each pass resolves all slack."""
        while result is None or (result.n_longest and result.length < last_length):
            supports, length = self._grow(result, last_length)
            if supports is None:
                return
            if self._follows_split:
                result = self._add_split(supports, result)
            else:
                result = self._add_slack(supports, length, exact)
            yield result

    def _add_slack(self, supports: DataFrame, length: int, exact: bool) -> _PassResult:
        result = _PassResult.of(
            self._with_bars(supports).where("support + slack >= bar"), length
        )
        too_many_unconfirmed = (
            result.n_doubtful > result.n_longest - result.n_doubtful + SPARE_DOUBTFUL
        )
        if result.n_unsettled and (exact or too_many_unconfirmed):
            return _PassResult.of(self._settle(result.rows, result.n_bytes), length)
        return result

    def _add_split(
        self, supports: DataFrame, parents: _PassResult | None
    ) -> _PassResult:
        split = self.database.blocks.only_split()
        counter = SplitCounter(
            lambda rows: self._with_bars(rows, with_slack=False),
            self.allow_repeats,
            self.by,
        )
        if parents is None:
            rows, index = counter.items(supports, split)
        else:
            parent_index = (
                parents.split_index
                or OccurrenceIndex.of_patterns(split, parents.longest()).materialized()
            )
            rows, index = counter.children(supports, parent_index)
        if index is None:
            # The split sequences contain no frequent pattern of this length, so they cannot contain a longer one.
            self._follows_split, self._has_slack = False, False
        rows = self._with_bars(rows, with_slack=False).withColumn("slack", F.expr("0L"))
        return replace(
            _PassResult.of(rows, parents.length + 1 if parents else 1),
            split_index=index,
        )

    def _grow(
        self, previous: _PassResult | None, last_length: int
    ) -> tuple[DataFrame | None, int]:
        """Return whole-sequence supports for the next lengths (None if no candidates) and the last length covered."""
        whole = self.database.blocks.only_whole()
        if previous is None:
            return compute_item_supports(whole.whole, self.by), 1
        parents = previous.longest()
        can_use_bloom = (
            self.method == "scan"
            and not self.by
            and fits_bloom_filter(self.database.spark, previous.n_longest)
        )
        if previous.length == 1:
            self._is_sparse = can_use_bloom and self._has_sparse_pairs(previous)
        prefer_bloom = (
            can_use_bloom
            and self._is_sparse
            and (previous.length == 1 or previous.n_longest > SPARSE_PARENTS)
        )
        if (
            not prefer_bloom
            and (scan := PatternScan.of(parents, previous.longest_bytes)) is not None
        ):
            self._index = None
            return self._grow_in_place(scan, previous.length, last_length)
        if can_use_bloom:
            self._index, length = None, previous.length + 1
            bloom_pass = BloomFilterPass(
                whole.whole,
                self._floor(),
                self.allow_repeats,
                self._n_pairs,
                self._is_sparse,
                self._has_all_parents,
            )
            return bloom_pass.supports(
                parents,
                previous.n_longest,
                length,
                length if self._follows_split else last_length,
            )
        index = (
            OccurrenceIndex.of_patterns(whole, parents)
            if self._index is None
            else self._index.advance(parents)
        )
        self._index = index.materialized()
        return (
            self._index.extension_supports(self.allow_repeats, self.by),
            previous.length + 1,
        )

    def _has_sparse_pairs(self, items: _PassResult) -> bool:
        """Return whether there are many pairs and nearly all will be pruned for occurring in only one sequence."""
        if self.max_gap or self._floor() <= 1 or items.n_longest**2 <= SPARSE_PAIRS:
            return False
        return self._n_pairs > SPARSE_PAIRS and pairs_are_sparse(
            items.rows, self._n_pairs
        )

    def _grow_in_place(
        self, scan: PatternScan, mined_length: int, last_length: int
    ) -> tuple[DataFrame | None, int]:
        """Implement :meth:`_grow` for parents that are small enough to broadcast."""
        n_lengths, is_last = self._plan_pass(scan, mined_length, last_length)
        if not n_lengths:
            return None, mined_length
        # Under a gap constraint, the outer items of a frequent triple need not be a frequent pair.
        has_all_pairs = self._has_all_pairs and not self.max_gap
        scan = replace(
            scan,
            lattice=scan.lattice._replace(
                has_all_pairs=has_all_pairs, max_gap=self.max_gap
            ),
        )
        target_length = mined_length if self.method == "index" else 1
        stored_length = self._projection.length
        if not is_last and (
            not stored_length or target_length - stored_length >= LENGTHS_PER_STORE
        ):
            self._projection = self._projection.onto(scan, target_length)
        if n_lengths == 1 and self._n_candidates > SPELLED_CANDIDATES and not self.by:
            n_children = int(
                min(self._n_candidates, self._n_pairs)
                if mined_length == 1
                else self._n_candidates
            )
            return (
                self._projection.child_supports(
                    scan, self._floor(), self.allow_repeats, n_children
                ),
                mined_length + 1,
            )
        return (
            self._projection.extension_supports(
                scan, mined_length + n_lengths, self.allow_repeats
            ),
            mined_length + n_lengths,
        )

    def _plan_pass(
        self, scan: PatternScan, mined_length: int, last_length: int
    ) -> tuple[int, bool]:
        """Return the number of lengths the next pass counts and whether it is guaranteed to be the last pass.

        Once the search narrows, a single pass counts several lengths, capped by the previous pass's candidate count.
        """
        counts = list(
            itertools.takewhile(
                bool,
                itertools.islice(
                    scan.lattice.descendant_counts(), last_length - mined_length
                ),
            )
        )
        budget = (
            0 if self._follows_split else min(self._n_candidates, LOOK_AHEAD_CANDIDATES)
        )
        n_lengths = int(
            max(
                bool(counts),
                sum(total <= budget for total in itertools.accumulate(counts)),
            )
        )
        self._n_candidates = sum(counts[:n_lengths])
        return (
            n_lengths,
            mined_length + n_lengths == last_length
            or mined_length > 1
            and n_lengths == len(counts),
        )

    def _settle(self, rows: DataFrame, n_bytes: int) -> DataFrame:
        """Replace each row's slack with the exact support from long sequences, then apply the threshold."""
        scores = score_blocks(
            self.database.blocks.only_split(), rows.where("slack > 0"), n_bytes
        )
        split_supports = scores.groupBy(*self.by, "pattern").agg(
            F.expr("sum(prob) AS added")
        )
        resolved = rows.join(split_supports, [*self.by, "pattern"], "left").withColumns(
            {
                "support": F.expr("support + IF(slack > 0, coalesce(added, 0), 0)"),
                "slack": F.expr("0L"),
            }
        )
        return resolved.drop("added").where("support >= bar AND support > 0")

    def _measure_bars(
        self, database: SequenceDatabase
    ) -> tuple[DataFrame | None, float]:
        """Return the threshold and slack per group (None if ungrouped) and the maximum slack-to-threshold ratio."""
        if not self.by:
            return None, database.n_split / max(self._bar(database.n_sequences), 1)
        groups = database.sizes.groupBy(*self.by)
        thresholds = groups.agg(
            self._bar(F.count("*")).alias("bar"),
            F.expr("count_if(is_split) AS n_split"),
        )
        ratio_sql = "coalesce(max(n_split / greatest(bar, 1)), 0)"
        thresholds, stats = materialize_with_aggregates(
            thresholds, share=ratio_sql, n_bytes=total_bytes_sql(thresholds)
        )
        return broadcast_if_small(thresholds, stats.n_bytes), stats.share

    @cached_property
    def _n_pairs(self) -> int:
        """Number of pairs of item rows that belong to the same whole sequence."""
        return compute_aggregates(
            self.database.sizes.where("NOT is_split"),
            n="coalesce(sum(n_rows * (n_rows - 1) div 2), 0)",
        ).n

    def _bar(self, n_sequences: Column | int) -> Column | float:
        return effective_threshold(
            self.threshold.at(n_sequences), self.threshold.decimals
        )

    def _floor(self) -> float:
        """Return the minimum support required from whole sequences, even if every long sequence contributes 1."""
        return self._bar(self.database.n_sequences) - (
            self.database.n_split if self._has_slack else 0
        )

    def _with_bars(self, supports: DataFrame, with_slack: bool = True) -> DataFrame:
        if self.by:
            rows = supports.join(self._bars, self.by)
        else:
            threshold_sql = double(self._bar(self.database.n_sequences))
            rows = supports.selectExpr(
                "*", f"{threshold_sql} AS bar", f"{self.database.n_split}L AS n_split"
            )
        if with_slack:
            rows = rows.withColumn(
                "slack", F.expr("n_split" if self._has_slack else "0L")
            )
        return rows.drop("n_split")

    def _result(self, rows: DataFrame) -> DataFrame:
        return rows.where("support > 0").select(
            *self.by, "pattern", "length", "support"
        )
