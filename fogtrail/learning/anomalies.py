"""Anomaly detection based on how poorly the frequent patterns explain a sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.functions import patterns as P
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.operators.support import containment, score_items, sum_scores
from fogtrail.scaling.distribution import prepare_join_side, with_rank
from fogtrail.scaling.scratch import materialize

# Smoothing pseudo-count of items, so that a single rare item does not rank a very short sequence first.
PRIOR_ITEMS = 5


def rank_anomalies(database: SequenceDatabase, patterns: DataFrame) -> DataFrame:
    """Return every sequence with its ``place``, ``surprise``, ``explained_share`` and ``expected_items``.

    An item is explained to the extent that its sequence contains one of the frequent multi-item ``patterns``
    that includes it. The unexplained probability is weighted by the item's self-information in bits.
    ``surprise`` is that cost per expected item, and ``place`` 1 is the most anomalous sequence.
    """
    database, keys = database.stored(), list(database.keys)
    item_probs = materialize(score_items(database.events(), keys))
    item_bits = sum_scores(item_probs).selectExpr(
        "pattern", f"log2({database.n_sequences + 1} / (support + 0.5)) AS bits"
    )
    matches = containment(database, patterns.where(P.length() > 1))
    matches = matches.select(
        *keys,
        F.explode(F.array_distinct(P.items())).alias("pattern"),
        F.col("prob").alias("explained"),
    )
    items = item_probs.unionByName(matches, allowMissingColumns=True).groupBy(
        *keys, "pattern"
    )
    items = items.agg(
        F.expr("max(prob) AS prob"),
        F.expr("least(coalesce(max(explained), 0), max(prob)) AS explained"),
    )
    scored = (
        items.join(prepare_join_side(item_bits), "pattern")
        .groupBy(*keys)
        .agg(
            F.expr(
                f"sum((prob - explained) * bits) / (sum(prob) + {PRIOR_ITEMS}) AS surprise"
            ),
            F.expr("sum(explained) / sum(prob) AS explained_share"),
            F.expr("sum(prob) AS expected_items"),
        )
    )
    ranked = with_rank(scored, [F.round("surprise", 9).desc(), *keys], "place")
    return ranked.select(
        *keys, "place", "surprise", "explained_share", "expected_items"
    )
