"""Streaming jobs that update results from item rows, handling late, out-of-order and duplicate data."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fogtrail.functions.probability import DEFAULT_MIN_SUPPORT, Threshold
from fogtrail.jobs.event_stores import EventStore
from fogtrail.jobs.maintenance import RunningSupport
from fogtrail.jobs.progress import BatchUpdate, MatchProgressTracker
from fogtrail.operators.mining import mine
from fogtrail.operators.observations import unusable, usable
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.operators.support import filter_frequent, score_items
from fogtrail.operators.watchlist import Watchlist
from fogtrail.scaling.distribution import run_concurrently, distinct_keys
from fogtrail.scaling.scratch import materialize
from fogtrail.sources.folders import pin_parameters
from fogtrail.sources.tables import SCHEMAS
from fogtrail.sources.versioned import VersionedTable
from fogtrail.streaming.feeds import StreamJob


class EventTable(StreamJob):
    """Upserts valid rows into an event ``store`` and writes invalid rows to a ``quarantine`` table.

    Subclasses derive a result in :meth:`prepare` and :meth:`refresh`. They may partition rows by ``period``:
    a date column name and the SQL expression that computes it. Rows with a null date are skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str, period: tuple[str, str] | None = None
    ) -> None:
        super().__init__(spark, path)
        self.period = period
        self.store = EventStore(spark, f"{path}/events", period and period[0])
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", f"{SCHEMAS['observations']}, status string"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = usable(batch_df)
        if self.period:
            period_col, period_sql = self.period
            valid_df = valid_df.withColumn(period_col, F.expr(period_sql)).dropna(
                subset=period_col
            )
        prepared, *_ = run_concurrently(
            self.spark,
            lambda: self.prepare(valid_df, batch_id),
            lambda: self.store.merge(batch_id, valid_df),
            lambda: self.quarantine.replace(batch_id, unusable(batch_df)),
        )
        self.refresh(prepared, batch_id)

    def prepare(self, valid_df: DataFrame, batch_id: int) -> Any:
        """Hook that runs while the store merges ``valid_df``. It may read earlier versions but must not write."""

    def refresh(self, prepared: Any, batch_id: int) -> None:
        """Hook called with the result of :meth:`prepare` after the batch is committed to the store."""

    def result(self) -> DataFrame:
        return self.store.events().selectExpr(
            "sid", "eid", "array_join(items, ',') AS itemset", "prob", "n_rows"
        )


class DailyItemSupport(EventTable):
    """Maintains daily frequent items as ``observed_on``, ``item``, ``support`` and ``n_sids``."""

    def __init__(
        self, spark: SparkSession, path: str, min_support: float = DEFAULT_MIN_SUPPORT
    ) -> None:
        super().__init__(spark, path, ("observed_on", "to_date(observed_at)"))
        self.min_support = min_support
        self.supports = RunningSupport(spark, f"{path}/supports", "observed_on")

    def prepare(self, valid_df: DataFrame, batch_id: int) -> DataFrame:
        return distinct_keys(valid_df, self.store.keys)

    def refresh(self, affected_keys_df: DataFrame, batch_id: int) -> None:
        keys = self.store.keys
        old_df, new_df = (
            score_items(self.store.events(before, affected_keys_df), keys)
            for before in (batch_id, batch_id + 1)
        )
        self.supports.update(batch_id, old_df, new_df)

    def result(self) -> DataFrame:
        return filter_frequent(
            self.supports.table.read(), self.min_support
        ).withColumnRenamed("pattern", "item")


class WatchlistSupport(EventTable):
    """Maintains ``support`` and ``n_sids`` per watchlist ``pattern_id``. Reads a sid's history only for late rows."""

    def __init__(self, spark: SparkSession, path: str, watchlist: Watchlist) -> None:
        super().__init__(spark, path)
        self.watchlist = watchlist
        self.progress = MatchProgressTracker(
            spark, f"{path}/scores", self.store, watchlist.patterns
        )
        self.supports = RunningSupport(spark, f"{path}/supports")

    def prepare(self, valid_df: DataFrame, batch_id: int) -> BatchUpdate:
        return self.progress.change(batch_id, valid_df)

    def refresh(self, update: BatchUpdate, batch_id: int) -> None:
        self.progress.commit(
            batch_id, update, lambda: self.supports.update(batch_id, *update.scores())
        )

    def result(self) -> DataFrame:
        return self.watchlist.label_all(self.supports.table.read())


class PatternAlerts(EventTable):
    """Maintains one alert per ``sid`` and watchlist ``pattern_id`` whose probability has reached ``level``.

    New rows never decrease a probability, so late data can move an alert earlier but cannot retract it.
    """

    def __init__(
        self, spark: SparkSession, path: str, watchlist: Watchlist, level: float = 0.9
    ) -> None:
        super().__init__(spark, path)
        self.watchlist, self.level = watchlist, level
        schema = "sid bigint, pattern string, alert_eid bigint, prob double"
        self.alerts = VersionedTable(
            spark, f"{path}/alerts", schema, ["sid", "pattern"], hashed="sid"
        )
        self.progress = MatchProgressTracker(
            spark, f"{path}/scores", self.store, watchlist.patterns
        )
        pin_parameters(spark, self.alerts.path, level=level)

    def prepare(self, valid_df: DataFrame, batch_id: int) -> BatchUpdate:
        return self.progress.change(batch_id, valid_df)

    def refresh(self, update: BatchUpdate, batch_id: int) -> None:
        self.progress.commit(
            batch_id,
            update,
            lambda: self.alerts.upsert(batch_id, update.alerts(self.level)),
        )

    def result(self) -> DataFrame:
        return self.watchlist.label(self.alerts.read())


class SlidingPatterns(EventTable):
    """Mines frequent patterns in sliding windows starting each Monday: ``window_start``, ``pattern``, ``support``.

    All windows affected by a batch are recomputed together; other windows are unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_support: Threshold | float,
        max_length: int,
        weeks: int = 2,
    ) -> None:
        super().__init__(
            spark, path, ("week_start", "trunc(to_date(observed_at), 'week')")
        )
        self.threshold = Threshold.of(min_support)
        self.max_length = max_length
        self.weeks = weeks
        schema = "window_start date, pattern string, support double"
        key = ["window_start", "pattern"]
        self.patterns = VersionedTable(
            spark, f"{path}/patterns", schema, key, period="window_start"
        )
        pin_parameters(
            spark,
            self.patterns.path,
            threshold=self.threshold,
            max_length=max_length,
            weeks=weeks,
        )

    def prepare(self, valid_df: DataFrame, batch_id: int) -> DataFrame:
        return distinct_keys(self._in_windows(valid_df), ["window_start"])

    def refresh(self, windows_df: DataFrame, batch_id: int) -> None:
        weeks_sql = f"explode(sequence(window_start, window_start + {7 * self.weeks - 1}, INTERVAL 7 DAYS)) AS week_start"
        weeks_df = distinct_keys(windows_df.selectExpr(weeks_sql), ["week_start"])
        events_df = materialize(
            self.store.events(batch_id + 1, weeks_df).drop("n_rows", "changed_in")
        )
        events_df = self._in_windows(events_df).join(
            windows_df, "window_start", "left_semi"
        )
        database = SequenceDatabase.from_rows(
            events_df.withColumn("item", F.explode("items")), ["window_start", "sid"]
        )
        patterns_df = mine(
            database, self.threshold, self.max_length, by=["window_start"]
        ).drop("length")
        self.patterns.upsert(
            batch_id, patterns_df, replaces=self.patterns.read(batch_id, windows_df)
        )

    def result(self) -> DataFrame:
        return self.patterns.read()

    def _in_windows(self, df: DataFrame) -> DataFrame:
        window_starts = (
            F.date_sub("week_start", 7 * week_offset)
            for week_offset in range(self.weeks)
        )
        return df.withColumn("window_start", F.explode(F.array(*window_starts)))
