"""Versioned event stores that are updated by incoming batches and reviews.

Every change has an increasing version, such as a batch or micro-batch ID. Only the affected events
are written, and only the eid ranges that contain them are read. Updates are idempotent: reapplying a version
is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fogtrail.operators.reviews import latest_reviews, find_unusable_reviews
from fogtrail.operators.sequences import merge_events
from fogtrail.scaling.distribution import distinct_keys
from fogtrail.scaling.scratch import materialize
from fogtrail.sources.tables import SCHEMAS
from fogtrail.sources.versioned import VersionedTable

EVENT_SCHEMA = "sid bigint, eid bigint, items array<string>, prob double"


class EventStore:
    """Events built from item rows that may be late, split across batches or duplicated.

    ``n_rows`` counts the rows received for an event, and ``changed_in`` is the last version that created
    it, added an item to it or increased its probability.

    Args:
        period: Optional date column to partition by. Each value behaves like a separate store.
    """

    def __init__(
        self, spark: SparkSession, path: str, period: str | None = None
    ) -> None:
        self.keys = [period, "sid"] if period else ["sid"]
        schema = (
            f"{period} date, " * bool(period)
            + f"{EVENT_SCHEMA}, n_rows bigint, changed_in bigint"
        )
        partitioning = {"period": period} if period else {"ranged": "eid"}
        self.table = VersionedTable(
            spark, path, schema, [*self.keys, "eid"], hashed="sid", **partitioning
        )

    def events(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        return self.table.read(before, only)

    def merge(self, version: int, rows: DataFrame) -> None:
        """Aggregate valid item rows into events and upsert them."""
        if version in self.table.versions:
            return
        key = self.table.key
        incoming = materialize(
            merge_events(rows, self.keys, F.expr("count(*) AS n_rows"))
        )
        existing = self.events(version, incoming.select(*key)).select(
            *key, F.struct("*").alias("known")
        )
        merged = incoming.join(existing, key, "left").selectExpr(
            *key,
            "IF(known IS NULL, items, sort_array(array_union(known.items, items))) AS items",
            "greatest(known.prob, prob) AS prob",
            "coalesce(known.n_rows, 0) + n_rows AS n_rows",
            f"""IF(prob <= known.prob AND size(array_except(items, known.items)) = 0, known.changed_in, {version}L)
                AS changed_in""",
        )
        self.table.upsert(version, merged)

    def summary(self) -> DataFrame:
        """Return ``n_events``, ``n_items``, ``expected_events`` and the ``last_changed`` version per sequence."""
        aggs = (
            "count(*) AS n_events",
            "sum(size(items)) AS n_items",
            "sum(prob) AS expected_events",
        )
        return (
            self.events()
            .groupBy(*self.keys)
            .agg(*map(F.expr, aggs), F.expr("max(changed_in) AS last_changed"))
        )


class ReviewedEvents:
    """Events stored with the review that currently applies to each.

    A rejected event is soft-deleted: it is excluded from :meth:`events`, but its row is kept with probability 0
    because a later review may restore it. Reviews that cannot be applied are logged in ``set_aside``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        review_field = (
            "review struct<reviewed_at: timestamp_ntz, review_id: bigint, prob: double>"
        )
        self.table = VersionedTable(
            spark,
            f"{path}/events",
            f"{EVENT_SCHEMA}, {review_field}",
            ["sid", "eid"],
            hashed="sid",
            ranged="eid",
        )
        self.set_aside = VersionedTable(
            spark, f"{path}/set_aside", f"{SCHEMAS['event_reviews']}, status string"
        )

    def events(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the non-rejected events with their applied ``review_id``, if any."""
        return (
            self.table.read(before, only)
            .where("prob > 0")
            .selectExpr("* EXCEPT (review)", "review.review_id")
        )

    def create(self, rows: DataFrame) -> None:
        """Aggregate valid item rows into events and write them as version 0."""
        self.table.replace(0, merge_events(rows))

    def apply(self, version: int, reviews: DataFrame) -> DataFrame:
        """Apply each event's latest valid review, unless a newer one has already been applied.

        Returns ``sid``, ``eid``, ``items`` and ``prob`` of the reviewed, non-rejected events. The table is read once.
        """
        existing = materialize(
            self.table.read(version, distinct_keys(reviews, ["sid", "eid"]))
        )
        joined = existing.withColumnRenamed("review", "applied").join(
            latest_reviews(reviews), ["sid", "eid"], "left"
        )
        is_newer = "review IS NOT NULL AND (applied IS NULL OR review > applied)"
        updates = joined.where(is_newer).select(
            "sid", "eid", "items", "review.prob", "review"
        )
        self.set_aside.replace(version, find_unusable_reviews(reviews, existing))
        self.table.upsert(version, updates)
        return joined.selectExpr(
            "sid", "eid", "items", f"IF({is_newer}, review.prob, prob) AS prob"
        ).where("prob > 0")
