"""Reviews that override an event's probability: ``confirm`` sets it to 1, ``reject`` to 0, ``rescore`` to a new value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVIEWED_PROB_SQL = """CASE
    WHEN verdict = 'confirm' THEN 1D
    WHEN verdict = 'reject' THEN 0D
    WHEN verdict = 'rescore' AND new_prob > 0 AND new_prob <= 1 THEN new_prob END"""


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return each event's latest valid ``review``, a struct of ``reviewed_at``, ``review_id`` and the new ``prob``.

    The fields are ordered by precedence, so the greater of two such structs is the one that applies.
    """
    valid = reviews.withColumn("prob", F.expr(REVIEWED_PROB_SQL)).where(
        "prob IS NOT NULL"
    )
    return valid.groupBy("sid", "eid").agg(
        F.expr("max(struct(reviewed_at, review_id, prob)) AS review")
    )


def find_unusable_reviews(reviews: DataFrame, events: DataFrame) -> DataFrame:
    """Return the reviews that cannot be applied, with ``status`` set to ``invalid`` or ``unknown_event``."""
    is_valid = F.expr(REVIEWED_PROB_SQL).isNotNull()
    unmatched = reviews.where(is_valid).join(events, ["sid", "eid"], "left_anti")
    invalid = reviews.where(~is_valid).withColumn("status", F.lit("invalid"))
    return invalid.unionByName(unmatched.withColumn("status", F.lit("unknown_event")))
