"""Incremental maintenance of results, processing only the sequences that changed.

Expected support is a sum over sequences, so an update subtracts the changed sequences' old contributions
and adds their new ones. As in the event stores, reapplying a version is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fogtrail.functions.probability import (
    Threshold,
    effective_threshold,
    meets_threshold,
)
from fogtrail.operators.mining import DEFAULT_MAX_LENGTH, mine
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.operators.support import containment, expected_support, filter_frequent
from fogtrail.scaling.distribution import broadcast_if_small, checksum, run_concurrently
from fogtrail.scaling.scratch import materialize
from fogtrail.sources.folders import pin_parameters
from fogtrail.sources.versioned import VersionedTable

DEFAULT_MARGIN = 0.25

# Minimum threshold for mining a batch. Below it, a few similar sequences would make every pattern frequent.
LEAST_BATCH_SUPPORT = 5.0


class RunningSupport:
    """Running totals of ``support`` and ``n_sids`` by pattern and, optionally, by the date column ``period``."""

    def __init__(
        self, spark: SparkSession, path: str, period: str | None = None
    ) -> None:
        schema = (
            f"{period} date, " * bool(period)
            + "pattern string, support double, n_sids bigint"
        )
        self.table = VersionedTable(
            spark,
            path,
            schema,
            [period, "pattern"] if period else ["pattern"],
            period=period,
        )

    def update(
        self, version: int, old_scores: DataFrame, new_scores: DataFrame
    ) -> None:
        """Apply the delta between the changed sequences' old and new scores. Only affected rows are written."""
        if version in self.table.versions:
            return
        key = self.table.key
        aggs = (F.expr("sum(support) AS support"), F.expr("sum(n_sids) AS n_sids"))
        additions = new_scores.selectExpr(*key, "prob AS support", "1L AS n_sids")
        deltas = materialize(
            additions.union(old_scores.selectExpr(*key, "-prob", "-1L"))
            .groupBy(*key)
            .agg(*aggs)
        )
        changed_keys = deltas.select(*key)
        totals = (
            deltas.union(self.table.read(version, changed_keys))
            .groupBy(*key)
            .agg(*aggs)
            .where("n_sids > 0")
        )
        self.table.upsert(
            version,
            totals.withColumn("support", F.expr("greatest(support, 0D)")),
            replaces=changed_keys,
        )


class IncrementalItemProbabilities:
    """Additive aggregates per sid and item, from which individual events can be retracted.

    The probability that an item is absent is the product of ``1 - prob``. It is stored as a sum of logarithms, with
    events of probability 1 counted separately, so an event can be updated without reading the others.
    """

    SUMS = {
        "n_events": "1L",
        "n_certain": "bigint(prob = 1)",
        "log_missed": "IF(prob < 1, log1p(-prob), 0D)",
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "sid bigint, pattern string, n_events bigint, n_certain bigint, log_missed double"
        self.table = VersionedTable(
            spark, path, schema, ["sid", "pattern"], hashed="sid"
        )

    def exchange(
        self, version: int, old_events: DataFrame, new_events: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Replace old events with new ones, and return ``sid, pattern, prob`` for their items before and after."""

        def to_signed_terms(events: DataFrame, sign: int) -> DataFrame:
            signed_exprs = (
                f"{sign} * {expr} AS {name}" for name, expr in self.SUMS.items()
            )
            return events.selectExpr("sid", "explode(items) AS pattern", *signed_exprs)

        def sum_by_key(df: DataFrame) -> DataFrame:
            return materialize(
                df.groupBy(*key).agg(*(F.sum(name).alias(name) for name in self.SUMS))
            )

        key = self.table.key
        deltas = sum_by_key(
            to_signed_terms(new_events, 1).union(to_signed_terms(old_events, -1))
        )
        before, after = deltas.limit(0), deltas
        if self.table.versions:
            before = materialize(
                self.table.read(version, broadcast_if_small(deltas.select(*key)))
            )
            after = sum_by_key(deltas.unionByName(before))
        self.table.upsert(version, after)
        prob = "IF(n_certain > 0, 1D, greatest(-expm1(log_missed), 0D)) AS prob"
        return tuple(
            totals.where("n_events > 0").selectExpr(*key, prob)
            for totals in (before, after)
        )


class IncrementalScores:
    """Incrementally maintained per-sequence ``scores`` and total ``supports`` for a fixed list of patterns."""

    def __init__(self, spark: SparkSession, path: str, patterns: DataFrame) -> None:
        self.patterns = patterns
        self.scores = VersionedTable(
            spark,
            f"{path}/scores",
            "sid bigint, pattern string, prob double",
            ["sid", "pattern"],
            hashed="sid",
        )
        self._running = RunningSupport(spark, f"{path}/supports")
        pin_parameters(
            spark,
            self.scores.path,
            patterns=checksum(patterns.select("pattern").distinct()),
        )

    def supports(self, before: int | None = None) -> DataFrame:
        return self._running.table.read(before)

    def refresh(
        self, version: int, events: DataFrame, changed_sids: DataFrame | None = None
    ) -> None:
        """Rescore ``changed_sids`` (all sids by default). ``events`` must contain all of their current events."""
        if version in self.scores.versions and version in self._running.table.versions:
            return
        old_scores = self.scores.read(version, changed_sids)
        new_scores = materialize(
            containment(SequenceDatabase.from_events(events), self.patterns)
        )
        run_concurrently(
            events.sparkSession,
            lambda: self._running.update(version, old_scores, new_scores),
            lambda: self.scores.upsert(version, new_scores, replaces=old_scores),
        )


class IncrementalPatterns:
    """An incrementally maintained mining result for a database that only grows.

    Exact support is tracked for every pattern that reaches a ``ceiling``, initially a fraction ``margin`` below the
    threshold. Each batch raises the ceiling by an allowance proportional to its size. An untracked pattern can exceed
    it only by gaining at least that allowance, so only the changed sequences are mined, and the full history is
    scanned only for such patterns. A full recomputation is needed only when the ceiling reaches the threshold.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_support: Threshold | float,
        max_length: int = DEFAULT_MAX_LENGTH,
        margin: float = DEFAULT_MARGIN,
    ) -> None:
        if not 0 <= margin < 1:
            raise ValueError(f"the margin must lie in [0, 1), got {margin}")
        self.threshold = Threshold.of(min_support)
        self.max_length = max_length
        self.margin = margin
        self.table = VersionedTable(
            spark, path, "pattern string, support double", ["pattern"]
        )
        pin_parameters(spark, path, threshold=self.threshold, max_length=max_length)

    def frequent(self, before: int | None = None) -> DataFrame:
        min_support = self.threshold.at(self._state(before)["n_sequences"])
        return filter_frequent(
            self.table.read(before), min_support, self.threshold.decimals
        )

    def changes(self, version: int) -> DataFrame:
        """Return a version's diff: ``old_support``, ``new_support`` and a ``status`` of added, dropped or kept."""
        old = self.frequent(version).toDF("pattern", "old_support")
        new = self.frequent(version + 1).toDF("pattern", "new_support")
        status = "CASE WHEN old_support IS NULL THEN 'added' WHEN new_support IS NULL THEN 'dropped' ELSE 'kept' END"
        return old.join(new, "pattern", "full").withColumn("status", F.expr(status))

    def update(
        self,
        version: int,
        n_new: int,
        n_changed: int,
        everything: Callable[[], SequenceDatabase],
        changed_now: Callable[[], SequenceDatabase],
        changed_before: Callable[[], SequenceDatabase] | None = None,
    ) -> None:
        """Update the result for ``n_changed`` sequences, ``n_new`` of them new. Databases are built only if needed."""
        if version in self.table.versions:
            return
        state, tracked = self._state(), self.table.read()
        n_sequences = state["n_sequences"] + n_new
        cutoff = effective_threshold(
            self.threshold.at(n_sequences), self.threshold.decimals
        )
        allowance = self._allowance(
            cutoff - state["ceiling"],
            cutoff * n_changed / max(n_sequences, 1),
            n_changed,
        )
        if allowance is None or not state["n_sequences"]:
            ceiling = max(0.0, (1 - self.margin) * cutoff)
            current = mine(everything(), ceiling, self.max_length).select(
                "pattern", "support"
            )
        else:
            ceiling = state["ceiling"] + allowance
            batch = changed_now().stored()
            candidates = tracked.select("pattern")
            if allowance < n_changed:
                candidates = materialize(
                    candidates.union(
                        mine(batch, allowance, self.max_length).select("pattern")
                    ).distinct()
                )
            gains = _compute_support_gains(
                candidates, batch, changed_before and changed_before()
            )
            current = tracked.join(gains, "pattern", "left").selectExpr(
                "pattern", "support + coalesce(gain, 0)"
            )
            promoted = materialize(
                gains.where(meets_threshold("gain", allowance)).join(
                    tracked, "pattern", "left_anti"
                )
            )
            if not promoted.isEmpty():
                current = current.union(
                    expected_support(everything(), promoted).drop("n_sids")
                )
            current = materialize(
                filter_frequent(current.toDF("pattern", "support"), ceiling)
            )
        self.table.upsert(
            version, current, tracked, n_sequences=n_sequences, ceiling=ceiling
        )

    def _allowance(
        self, headroom: float, prorated_threshold: float, n_changed: int
    ) -> float | None:
        """Return the batch's share of the ``headroom`` below the threshold, or None if too little remains."""
        target_allowance = max(
            (1 - self.margin) * prorated_threshold, LEAST_BATCH_SUPPORT
        )
        min_allowance = min(n_changed, max(target_allowance / 2, LEAST_BATCH_SUPPORT))
        return (
            min(n_changed, target_allowance, headroom)
            if min_allowance < headroom
            else None
        )

    def _state(self, before: int | None = None) -> dict:
        """Return the sequence count and ``ceiling``, the upper bound on the support of any untracked pattern."""
        versions = [
            version
            for version in self.table.versions
            if before is None or version < before
        ]
        return (
            self.table.note(versions[-1])
            if versions
            else {"n_sequences": 0, "ceiling": 0.0}
        )


def _compute_support_gains(
    patterns: DataFrame, after: SequenceDatabase, before: SequenceDatabase | None
) -> DataFrame:
    """Compute each pattern's ``gain`` in support between two snapshots of the same sequences."""
    contributions = containment(after, patterns).select("pattern", "prob")
    if before is not None:
        contributions = contributions.union(
            containment(before, patterns).selectExpr("pattern", "-prob")
        )
    return materialize(
        contributions.groupBy("pattern").agg(F.expr("sum(prob) AS gain"))
    )
