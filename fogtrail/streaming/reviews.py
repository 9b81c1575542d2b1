"""Incrementally update item supports from a stream of reviews of stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fogtrail.functions.probability import DEFAULT_MIN_SUPPORT
from fogtrail.jobs.event_stores import ReviewedEvents
from fogtrail.jobs.maintenance import IncrementalItemProbabilities, RunningSupport
from fogtrail.operators.support import filter_frequent
from fogtrail.scaling.distribution import distinct_keys
from fogtrail.streaming.feeds import StreamJob


class ReviewCorrections(StreamJob):
    """Maintains each frequent ``item`` and its ``support`` as reviews arrive. Stale reviews are ignored.

    Each batch reads only the reviewed events, not their full sequences.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_support: float = DEFAULT_MIN_SUPPORT
    ) -> None:
        super().__init__(spark, path)
        self.min_support = min_support
        self.store = ReviewedEvents(spark, path)
        self.chances = IncrementalItemProbabilities(spark, f"{path}/chances")
        self.supports = RunningSupport(spark, f"{path}/supports")

    def create(self, valid_df: DataFrame) -> None:
        """Initialize the event store and supports from valid item rows. Call this before applying any reviews."""
        self.store.create(valid_df)
        self._recount(0, self.store.events(0), self.store.events(1))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.supports.table.versions:
            raise ValueError(
                f"{self.path} holds no events to review; call create first"
            )
        version = batch_id + 1
        old_events_df = self.store.events(
            version, distinct_keys(batch_df, ["sid", "eid"])
        )
        self._recount(version, old_events_df, self.store.apply(version, batch_df))

    def result(self) -> DataFrame:
        return filter_frequent(self.supports.table.read(), self.min_support).selectExpr(
            "pattern AS item", "support"
        )

    def _recount(
        self, version: int, old_events_df: DataFrame, new_events_df: DataFrame
    ) -> None:
        self.supports.update(
            version, *self.chances.exchange(version, old_events_df, new_events_df)
        )
