"""Compare pattern support between groups of sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fogtrail.functions.probability import Threshold, meets_threshold
from fogtrail.operators.mining import DEFAULT_MAX_LENGTH, mine
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.operators.support import containment, expected_support


def compute_holdout_retention(
    training: SequenceDatabase,
    holdout: SequenceDatabase,
    min_support: Threshold | float,
    max_length: int = DEFAULT_MAX_LENGTH,
) -> DataFrame:
    """Mine patterns from ``training`` and recompute their support on ``holdout``.

    ``retention`` is the holdout support rate divided by the training support rate. It is near 1 for a
    pattern that generalises, and null if the holdout set is empty.
    """
    supports = _mine_and_recount(training, holdout, min_support, max_length).toDF(
        "pattern", "mined_support", "holdout_support"
    )
    retention = f"try_divide(holdout_support, {holdout.n_sequences}) / (mined_support / {training.n_sequences})"
    return supports.withColumn("retention", F.expr(retention))


def contrast_patterns(
    cases: SequenceDatabase,
    controls: SequenceDatabase,
    min_support: Threshold | float,
    min_growth: float = 2.0,
    max_length: int = DEFAULT_MAX_LENGTH,
) -> DataFrame:
    """Return patterns frequent in ``cases`` with at least ``min_growth`` times their support rate in ``controls``."""
    supports = _mine_and_recount(cases, controls, min_support, max_length).toDF(
        "pattern", "case_support", "control_support"
    )
    growth = _smoothed_rate("case_support", cases.n_sequences) / _smoothed_rate(
        "control_support", controls.n_sequences
    )
    return supports.withColumn("growth", growth).where(
        meets_threshold("growth", min_growth)
    )


def emerging_patterns(
    database: SequenceDatabase,
    is_late_col: str,
    min_support: Threshold | float,
    min_change: float = 2.0,
    max_length: int = DEFAULT_MAX_LENGTH,
) -> DataFrame:
    """Return patterns frequent in either of two periods whose rate rose or fell by at least a factor of ``min_change``.

    ``is_late_col`` names the boolean key column that marks the later period. Both periods are mined in one run.
    """
    database = database.stored()
    n_late = database.sizes.where(is_late_col).count()
    scores = containment(
        database, mine(database, min_support, max_length, by=[is_late_col])
    )
    supports = scores.groupBy("pattern").agg(
        F.expr(f"sum(IF({is_late_col}, 0, prob)) AS early_support"),
        F.expr(f"sum(IF({is_late_col}, prob, 0)) AS late_support"),
    )
    supports = supports.withColumn(
        "growth",
        _smoothed_rate("late_support", n_late)
        / _smoothed_rate("early_support", database.n_sequences - n_late),
    )
    return supports.where(meets_threshold("greatest(growth, 1 / growth)", min_change))


def _mine_and_recount(
    source: SequenceDatabase,
    comparison: SequenceDatabase,
    min_support: Threshold | float,
    max_length: int,
) -> DataFrame:
    patterns = mine(source, min_support, max_length)
    comparison_supports = expected_support(comparison, patterns).selectExpr(
        "pattern", "support AS other"
    )
    return patterns.join(comparison_supports, "pattern", "left").selectExpr(
        "pattern", "support", "coalesce(other, 0D)"
    )


def _smoothed_rate(support_col: str, n_sequences: int) -> Column:
    """Return support per sequence with add-one smoothing, so that ratios are defined for absent patterns."""
    return (F.col(support_col) + 1) / (n_sequences + 1)
