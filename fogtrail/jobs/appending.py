"""A persisted sequence database whose mining result is updated with each batch of item rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fogtrail.functions.probability import Threshold
from fogtrail.jobs.event_stores import EventStore
from fogtrail.jobs.maintenance import DEFAULT_MARGIN, IncrementalPatterns
from fogtrail.operators.mining import DEFAULT_MAX_LENGTH
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.scaling.distribution import distinct_keys


class IncrementalDatabase:
    """An event ``store`` and its frequent ``patterns``, which always match a full recomputation."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_support: Threshold | float,
        max_length: int = DEFAULT_MAX_LENGTH,
        margin: float = DEFAULT_MARGIN,
    ) -> None:
        self.store = EventStore(spark, f"{path}/events")
        self.patterns = IncrementalPatterns(
            spark, f"{path}/patterns", min_support, max_length, margin
        )

    def append(self, version: int, rows: DataFrame) -> DataFrame:
        """Merge a batch of valid rows, new or late-arriving, and return the changes to the frequent patterns."""
        self.store.merge(version, rows)
        changed_sids = distinct_keys(rows, ["sid"])
        old_events = self.store.events(version, changed_sids)
        n_changed = changed_sids.count()
        self.patterns.update(
            version,
            n_new=n_changed - old_events.select("sid").distinct().count(),
            n_changed=n_changed,
            everything=lambda: SequenceDatabase.from_events(
                self.store.events(version + 1)
            ),
            changed_now=lambda: SequenceDatabase.from_events(
                self.store.events(version + 1, changed_sids)
            ),
            changed_before=lambda: SequenceDatabase.from_events(old_events),
        )
        return self.patterns.changes(version)
