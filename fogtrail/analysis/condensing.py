"""Condense a mining result to its closed, maximal or representative patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.functions import patterns as P
from fogtrail.functions.probability import meets_threshold
from fogtrail.scaling.distribution import create_local_df, spread, union_all
from fogtrail.scaling.scratch import materialize


def closed_patterns(patterns: DataFrame, ratio: float = 0.95) -> DataFrame:
    """Drop each pattern that has a one-item extension with at least ``ratio`` times its ``support``."""
    subpatterns = patterns.select(
        F.explode(P.single_item_deletions()).alias("pattern"), "support"
    )
    extension_supports = subpatterns.groupBy("pattern").agg(
        F.expr("max(support) AS extended")
    )
    joined = patterns.join(extension_supports, "pattern", "left").fillna(0, "extended")
    return joined.where(~meets_threshold("extended", ratio * F.col("support"))).drop(
        "extended"
    )


def maximal_patterns(patterns: DataFrame) -> DataFrame:
    """Keep the patterns of a complete mining result that are not subpatterns of any other.

    Deleting one item at a time generates every subpattern. Intermediate patterns may have a repeated item
    and so be missing from the result; those are shortened further.
    """
    subpattern_levels, frontier = [], patterns
    while not subpattern_levels or not frontier.isEmpty():
        subpatterns = materialize(
            frontier.select(
                F.explode(P.single_item_deletions()).alias("pattern")
            ).distinct()
        )
        subpattern_levels.append(subpatterns)
        frontier = subpatterns.where(P.has_repeat()).join(
            patterns, "pattern", "left_anti"
        )
    return patterns.join(union_all(subpattern_levels), "pattern", "left_anti")


def select_representative_patterns(scores: DataFrame, n: int) -> DataFrame:
    """Greedily select up to ``n`` patterns by coverage gain, returning ``pattern``, ``pick_no`` and ``gain``.

    Coverage is the sum over sequences of the largest ``prob`` of any selected pattern. Gains are compared at six
    decimals, with ties broken by ascending pattern. Scores are grouped by sequence once, so each iteration is a
    scan that shuffles one partial sum per pattern and task.
    """
    keys = scores.drop("pattern", "prob").columns
    sequence_scores = (
        spread(scores, keys)
        .groupBy(*keys)
        .agg(F.expr("collect_list(struct(pattern, prob)) AS held"))
    )
    sequence_scores = materialize(sequence_scores.select("held"))
    selected: list[tuple[str, int, float]] = []
    while len(selected) < n:
        selected_scores = F.filter(
            "held",
            lambda score: score.pattern.isin([pattern for pattern, *_ in selected]),
        )
        coverage = F.coalesce(F.array_max(selected_scores.prob), F.lit(0.0)).alias(
            "covered"
        )
        candidates = sequence_scores.select("held", coverage).select(
            "covered", F.inline("held")
        )
        gains = (
            candidates.where("prob > covered")
            .groupBy("pattern")
            .agg(F.expr("sum(prob - covered) AS gain"))
        )
        best = (
            gains.where("round(gain, 6) > 0")
            .orderBy(F.round("gain", 6).desc(), "pattern")
            .first()
        )
        if best is None:
            break
        selected.append((best.pattern, len(selected) + 1, best.gain))
    return create_local_df(
        scores.sparkSession, selected, "pattern string, pick_no int, gain double"
    )
