"""Which frequent patterns owe their support to the order of events rather than to chance.

The null hypothesis is that each sequence's events could have come in any order. A few random reorderings
give every sequence's mean and variance under it. Sequences are independent, so the sums of both describe
the null distribution of a support, which is close to normal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.functions import patterns as P
from fogtrail.functions.evaluation import double
from fogtrail.functions.probability import Threshold
from fogtrail.operators.blocks import Blocks
from fogtrail.operators.mining import DEFAULT_MAX_LENGTH, mine
from fogtrail.operators.sequences import SequenceDatabase, transform_events_sql
from fogtrail.operators.support import containment, score_blocks
from fogtrail.scaling.distribution import compute_aggregates, with_rank
from fogtrail.scaling.scratch import materialize


def significant_patterns(
    database: SequenceDatabase,
    min_support: Threshold | float,
    false_discovery_rate: float = 0.05,
    n_shuffles: int = 4,
    max_length: int = DEFAULT_MAX_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """``pattern``, ``support``, ``chance_support``, ``z_score`` and ``p_value`` of the discoveries.

    Only frequent patterns are tested, so each p-value is conditional on having reached the threshold;
    otherwise patterns that became frequent by luck would look significant. Patterns of one element do
    not depend on order and are left out.
    """
    if n_shuffles < 2:
        raise ValueError("a variance needs at least 2 shuffles")
    database = database.stored()
    threshold = Threshold.of(min_support)
    patterns = mine(database, threshold, max_length).where(P.n_elements() > 1)
    per_sequence = (
        _score_permutations(database, patterns, n_shuffles, seed)
        .groupBy(*database.keys, "pattern")
        .agg(
            F.expr(f"sum(prob) / {n_shuffles} AS mean"),
            F.expr("sum(prob * prob) AS squares"),
        )
    )
    chance = per_sequence.groupBy("pattern").agg(
        F.expr("sum(mean) AS chance_support"),
        F.expr(
            f"sum(squares - {n_shuffles} * mean * mean) / {n_shuffles - 1} AS variance"
        ),
    )
    # The mean is an estimate too, and one unseen sequence's worth of variance keeps the spread positive.
    deviation = f"sqrt((variance + 0.25) * (1 + 1 / {n_shuffles}))"
    tested = (
        patterns.join(chance, "pattern", "left")
        .fillna(0, ["chance_support", "variance"])
        .selectExpr(
            "pattern",
            "support",
            "chance_support",
            f"(support - chance_support) / {deviation} AS z_score",
            f"({double(threshold.at(database.n_sequences))} - chance_support) / {deviation} AS z_threshold",
        )
    )
    p_value = f"least(exp({log_normal_tail('z_score')} - {log_normal_tail('z_threshold')}), 1D)"
    return filter_by_fdr(
        tested.selectExpr("* EXCEPT (z_threshold)", f"{p_value} AS p_value"),
        false_discovery_rate,
    )


def filter_by_fdr(tests: DataFrame, false_discovery_rate: float) -> DataFrame:
    """The rows whose ``p_value`` passes the Benjamini-Yekutieli procedure, which allows dependent tests."""
    ranked = with_rank(materialize(tests), ["p_value"], "rank")
    family = compute_aggregates(ranked, weight="count(*) * sum(1 / rank)").weight or 1.0
    passes = f"p_value <= rank * {double(false_discovery_rate / family)}"
    n_kept = compute_aggregates(
        ranked, n=f"coalesce(max(rank) FILTER (WHERE {passes}), 0)"
    ).n
    return ranked.where(F.col("rank") <= n_kept).drop("rank")


def log_normal_tail(z: str) -> str:
    """SQL for the logarithm of the standard normal's upper tail, within 0.3% (Borjesson and Sundberg, 1979)."""
    beyond = f"(-{z} * {z} / 2 - ln(sqrt(2 * pi()) * (0.661 * abs({z}) + 0.339 * sqrt({z} * {z} + 5.51))))"
    return f"IF({z} >= 0, {beyond}, log1p(-exp({beyond})))"


def _score_permutations(
    database: SequenceDatabase, patterns: DataFrame, n_shuffles: int, seed: int
) -> DataFrame:
    """Scores after giving every event a hash as its eid. Only long sequences need a shuffle for that."""
    keys = (*database.keys, "shuffle_no")
    copies = database.blocks.select(
        "*", f"explode(sequence(1, {n_shuffles})) AS shuffle_no"
    )
    moved = transform_events_sql(eid=f"xxhash64({', '.join(keys)}, e.eid, {seed})")
    scores = score_blocks(
        Blocks(keys, copies.whole.withColumn("events", F.expr(f"sort_array({moved})"))),
        patterns,
    )
    if copies.split is None:
        return scores
    long_ones = SequenceDatabase.from_events(
        copies.split.selectExpr(*keys, f"inline({moved})"), keys
    )
    return scores.unionByName(containment(long_ones, patterns))
