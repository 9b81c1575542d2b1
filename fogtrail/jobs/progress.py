"""Incremental pattern matching over a growing event store, with cost proportional to the batch size.

The only state needed to process later events is the probability that a sequence contains each pattern prefix.
This small vector is stored per sequence and combined with the vector computed from each new batch. History is
read only for sequences with late-arriving rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fogtrail.analysis.occurrences import alert_threshold, find_first_alerts
from fogtrail.functions.evaluation import double
from fogtrail.jobs.event_stores import EventStore
from fogtrail.operators.folds import VECTOR_TYPE
from fogtrail.operators.scan import PatternScan
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.operators.support import containment
from fogtrail.scaling.distribution import (
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
    checksum,
    run_concurrently,
    distinct_keys,
    prepare_join_side,
)
from fogtrail.scaling.scratch import materialize, materialize_with_aggregates
from fogtrail.sources.folders import pin_parameters
from fogtrail.sources.versioned import VersionedTable

EMPTY_VECTOR_SQL = f"CAST(array() AS {VECTOR_TYPE})"


class MatchProgressTracker:
    """Track the ``last_eid`` and pattern probability vector (``held``) of each ``sid`` in an event ``store``.

    If the pattern set is too large to broadcast, no vectors are stored and affected sequences are fully rescored.
    """

    def __init__(
        self, spark: SparkSession, path: str, store: EventStore, patterns: DataFrame
    ) -> None:
        self.store = store
        self.patterns = patterns
        self._scan = PatternScan.of(patterns)
        self.table = VersionedTable(
            spark,
            path,
            f"sid bigint, last_eid bigint, held {VECTOR_TYPE}",
            ["sid"],
            hashed="sid",
        )
        patterns_checksum = checksum(patterns.select("pattern").distinct())
        pin_parameters(
            spark, path, patterns=patterns_checksum, has_vectors=self._scan is not None
        )

    def change(self, version: int, batch_df: DataFrame) -> BatchUpdate:
        """Compute the sequence updates for ``version`` from the valid item rows in ``batch_df``.

        This writes no tables and reads only earlier versions, so it can run while the store merges the same rows.
        The result must not be used until that merge completes.
        """
        if self._scan is None:
            return FullRescore(
                self.store, version, distinct_keys(batch_df, ["sid"]), self.patterns
            )
        return self._continue(version, batch_df.select("sid", "eid", "item", "prob"))

    def commit(
        self, version: int, update: BatchUpdate, write_derived: Callable[[], None]
    ) -> None:
        """Upsert the new vectors while ``write_derived`` writes the downstream outputs. Safe to replay."""
        if isinstance(update, FullRescore):
            write_derived()
            return
        vectors = update.steps.select("sid", "last_eid", "held")
        run_concurrently(
            vectors.sparkSession,
            lambda: self.table.upsert(version, vectors),
            write_derived,
        )

    def _continue(self, version: int, items_df: DataFrame) -> IncrementalUpdate:
        eid_ranges = prepare_join_side(
            items_df.groupBy("sid").agg(
                F.min("eid").alias("first_new"), F.max("eid").alias("last_new")
            )
        )
        affected = eid_ranges.join(
            self.table.read(version, eid_ranges.select("sid")), "sid", "left"
        ).selectExpr(
            "sid",
            "greatest(last_eid, last_new) AS last_eid",
            "coalesce(first_new <= last_eid, false) AS is_late",
            f"coalesce(held, {EMPTY_VECTOR_SQL}) AS before",
        )
        affected, (n_late,) = materialize_with_aggregates(
            affected, n_late="count_if(is_late)"
        )
        if n_late:
            late_sids = broadcast_if_small(
                affected.where("is_late").select("sid"), 2 * ROW_OVERHEAD_BYTES * n_late
            )
            history = self.store.events(version, late_sids).selectExpr(
                "sid", "eid", "explode(items) AS item", "prob"
            )
            items_df = items_df.union(materialize(history))
        database = SequenceDatabase.from_rows(items_df).stored()
        affected = affected.withColumn(
            "entering", F.expr(f"IF(is_late, {EMPTY_VECTOR_SQL}, before)")
        )
        steps = materialize(self._scan.continued(affected, database.blocks))
        return IncrementalUpdate(steps, database, self._scan, self.patterns)


@dataclass(frozen=True)
class IncrementalUpdate:
    """Per-sequence state changes produced by one batch.

    Attributes:
        steps: Probability vectors per ``sid``: prior to the batch (``before``), prior to the events in
            ``database`` (``entering``), and after the batch (``held``).
    """

    steps: DataFrame
    database: SequenceDatabase
    scan: PatternScan
    patterns: DataFrame

    def scores(self) -> tuple[DataFrame, DataFrame]:
        """Return the ``(sid, pattern, prob)`` scores before and after the batch."""
        return tuple(
            self.scan.spelled(self.steps, ["sid"], vector_col)
            for vector_col in ("before", "held")
        )

    def alerts(self, level: float) -> DataFrame:
        """Return new or possibly changed alerts, scanning events only where the threshold was crossed."""
        threshold = double(alert_threshold(level))
        reached = self.steps.selectExpr(
            "sid",
            "entering",
            f"inline(filter(held, entry -> entry.prob >= {threshold}))",
        )
        initial_state_sql = "concat(array(1D), transform(beginnings, m -> coalesce(map_from_entries(entering)[m], 0D)))"
        states = reached.join(self.scan.beginnings(reached.sparkSession), "member")
        crossed = states.selectExpr(
            "sid", "pattern", f"{initial_state_sql} AS entered"
        ).where(f"element_at(entered, -1) < {threshold}")
        row_bytes_sql = (
            f"{2 * ROW_OVERHEAD_BYTES}L + octet_length(pattern) + 8 * size(entered)"
        )
        crossed, stats = materialize_with_aggregates(
            crossed, n_bytes=f"coalesce(sum({row_bytes_sql}), 0)"
        )
        return find_first_alerts(
            self.database,
            self.patterns,
            level,
            broadcast_if_small(crossed, stats.n_bytes),
        )


@dataclass(frozen=True)
class FullRescore:
    """Fallback that recomputes scores and alerts from the full history of the ``touched`` sids."""

    store: EventStore
    version: int
    touched: DataFrame
    patterns: DataFrame

    def scores(self) -> tuple[DataFrame, DataFrame]:
        return tuple(
            containment(self._history(self.version + offset), self.patterns)
            for offset in (0, 1)
        )

    def alerts(self, level: float) -> DataFrame:
        return find_first_alerts(self._history(self.version + 1), self.patterns, level)

    def _history(self, before_version: int) -> SequenceDatabase:
        return SequenceDatabase.from_events(
            materialize(self.store.events(before_version, self.touched))
        )


BatchUpdate = IncrementalUpdate | FullRescore
