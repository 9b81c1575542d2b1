"""Mine patterns by frequentness probability: the probability that the true support count meets the threshold."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.functions.probability import (
    Threshold,
    effective_threshold,
    meets_threshold,
)
from fogtrail.operators.mining import DEFAULT_MAX_LENGTH, mine
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.operators.support import containment
from fogtrail.scaling.distribution import broadcast_if_small
from fogtrail.scaling.scratch import materialize

# A count falls outside this radius of its mean with probability below 1e-7. On a window that wide, its
# characteristic function is negligible after ``HARMONICS`` harmonics, regardless of the variance.
TAIL_RADIUS_SQL = "bigint(ceil(6 * sqrt(variance) + 8))"
HARMONICS = 32


def mine_probably_frequent(
    database: SequenceDatabase,
    min_count: Threshold | float,
    confidence: float = 0.9,
    max_length: int = DEFAULT_MAX_LENGTH,
) -> DataFrame:
    """Mine patterns whose support count reaches ``min_count`` with probability at least ``confidence``.

    Returns ``pattern``, ``support`` and ``frequentness``. The search is pruned by expected support, using
    Markov's inequality and the fact that the median of a count lies within 1 of its mean.
    """
    if not 0 < confidence <= 1:
        raise ValueError(f"confidence must lie in (0, 1], got {confidence}")
    database = database.stored()
    required_count = max(
        1,
        math.ceil(
            effective_threshold(Threshold.of(min_count).at(database.n_sequences))
        ),
    )
    min_support = max(
        confidence * required_count, required_count - 1 if confidence > 0.5 else 0
    )
    tail_probs = compute_tail_probabilities(
        containment(database, mine(database, min_support, max_length)), required_count
    )
    frequent = tail_probs.where(meets_threshold("frequentness", confidence, decimals=6))
    return frequent.withColumn(
        "frequentness", F.greatest("frequentness", F.lit(confidence))
    )


def compute_tail_probabilities(scores: DataFrame, min_count: int) -> DataFrame:
    """Return each pattern's ``support`` and ``frequentness``, the probability of a count of at least ``min_count``.

    The count's characteristic function is a product over sequences, so its modulus and angle are plain
    aggregates. Inverting it gives the tail probability to about six decimals without collecting a pattern's scores.
    """
    scores = materialize(scores.select("pattern", "prob"))
    moments = scores.groupBy("pattern").agg(
        F.expr("sum(prob) AS support"), F.expr("sum(prob * (1 - prob)) AS variance")
    )
    # Of the ``width`` counts in the window, the last ``n_enough`` are at least ``min_count``.
    windows = materialize(
        moments.selectExpr(
            "pattern",
            "support",
            f"2 * {TAIL_RADIUS_SQL} + 1 AS width",
            f"greatest(0, least(width, bigint(round(support)) + {TAIL_RADIUS_SQL} - {min_count} + 1)) AS n_enough",
        )
    )
    borderline = broadcast_if_small(
        windows.where("n_enough BETWEEN 1 AND width - 1").drop("support")
    )
    factors = (
        scores.join(borderline, "pattern")
        .selectExpr(
            "*", f"explode(sequence(1, least({HARMONICS}, width div 2))) AS harmonic"
        )
        .selectExpr("pattern", "n_enough", "prob", "2 * pi() * harmonic / width AS t")
        .selectExpr("*", "1 - prob + prob * cos(t) AS re", "prob * sin(t) AS im")
    )
    harmonics = factors.groupBy("pattern", "n_enough", "t").agg(
        F.product(F.hypot("re", "im")).alias("modulus"),
        F.expr("sum(atan2(im, re)) AS angle"),
    )
    term_sql = f"2 * modulus * cos(angle - t * ({min_count} + (n_enough - 1) / 2)) * sin(t * n_enough / 2) / sin(t / 2)"
    fourier_sums = harmonics.groupBy("pattern").agg(F.expr(f"sum({term_sql}) AS waves"))
    tail_sql = "greatest(0D, least(1D, (n_enough + coalesce(waves, 0)) / width))"
    return windows.join(fourier_sums, "pattern", "left").selectExpr(
        "pattern", "support", f"{tail_sql} AS frequentness"
    )
