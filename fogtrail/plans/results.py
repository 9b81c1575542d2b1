"""Pipelines that tune a mining run and condense, validate, compare and update its results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fogtrail.analysis import comparison, condensing, planning, rules, significance
from fogtrail.functions.probability import Threshold
from fogtrail.jobs.appending import IncrementalDatabase
from fogtrail.operators.mining import mine
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.operators.support import containment, filter_frequent
from fogtrail.plans.inputs import (
    MIN_SUPPORT,
    IS_HELD_OUT_SQL,
    read_observed_rows,
    read_observed_sequences,
)
from fogtrail.scaling.scratch import new_scratch_path
from fogtrail.sources.tables import read_table
from fogtrail.sources.text import read_pattern_lines, write_pattern_lines


def estimate_pair_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items and two-item patterns, to size a run in advance."""
    return planning.estimate_pair_counts(read_observed_rows(spark, data_dir))


def mining_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidates and frequent patterns per length, to show where the search expands and terminates."""
    return planning.build_level_report(
        read_observed_sequences(spark, data_dir), MIN_SUPPORT
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frequent patterns at support thresholds from 4% down to 0.25% of the sequences."""
    thresholds = {
        divisor: Threshold(5, one_in=divisor) for divisor in (25, 50, 100, 200, 400)
    }
    sweep = planning.threshold_sweep(
        read_observed_sequences(spark, data_dir), thresholds
    )
    return sweep.withColumnRenamed("label", "divisor")


def raise_stored_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the frequent patterns as text, then filter that output at a higher threshold without re-mining."""
    database = SequenceDatabase.from_rows(
        read_observed_rows(spark, data_dir).where(r"NOT item RLIKE '[\r\n]'")
    )
    path = new_scratch_path(spark, "patterns")
    write_pattern_lines(mine(database, MIN_SUPPORT), path, single_file=False)
    return filter_frequent(
        read_pattern_lines(spark, path),
        Threshold(5, one_in=50).at(database.n_sequences),
    )


def score_mined_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-sequence containment probability of each frequent pattern of three or more items."""
    database = read_observed_sequences(spark, data_dir).stored()
    return containment(database, mine(database, MIN_SUPPORT).where("length >= 3"))


def closed_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent patterns for which no one-item extension retains at least 95% of the support."""
    return condensing.closed_patterns(
        mine(read_observed_sequences(spark, data_dir), MIN_SUPPORT), ratio=0.95
    ).drop("length")


def maximal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent patterns that are not contained in any other frequent pattern."""
    return condensing.maximal_patterns(
        mine(read_observed_sequences(spark, data_dir), MIN_SUPPORT)
    )


def representative_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 20 frequent patterns of three or more items that together best cover the sequences."""
    return condensing.select_representative_patterns(
        score_mined_patterns(spark, data_dir), 20
    )


def sequential_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate sequential rules and their lift from the frequent patterns, with a minimum confidence of 0.3."""
    database = read_observed_sequences(spark, data_dir)
    return rules.sequential_rules(
        mine(database, MIN_SUPPORT), database.n_sequences, min_confidence=0.3
    )


def significant_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent patterns that are significant against random orderings, at a 5% false discovery rate."""
    return significance.significant_patterns(
        read_observed_sequences(spark, data_dir), MIN_SUPPORT, false_discovery_rate=0.05
    )


def validate_patterns_on_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine patterns from 80% of the sequences and validate them on the 20% holdout set."""
    database = read_observed_sequences(spark, data_dir).stored()
    return comparison.compute_holdout_retention(
        database.where(f"NOT {IS_HELD_OUT_SQL}"),
        database.where(IS_HELD_OUT_SQL),
        MIN_SUPPORT,
    )


def contrast_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine patterns that are frequent in failed devices and at least twice as common as in healthy ones."""
    outcomes = read_table(spark, data_dir, "subjects").select("sid", "failed")
    database = (
        read_observed_sequences(spark, data_dir)
        .with_key("failed", "coalesce(failed, -1)", outcomes)
        .stored()
    )
    failed_db = database.where("failed = 1")
    healthy_db = database.where("failed = 0")
    contrasts = comparison.contrast_patterns(
        failed_db, healthy_db, Threshold(5, one_in=100), min_growth=2
    )
    return contrasts.toDF("pattern", "failed_support", "sound_support", "growth")


def emerging_patterns(
    spark: SparkSession, data_dir: str, late_from: str = "2025-03-17"
) -> DataFrame:
    """Mine patterns whose support rate at least doubled or halved in the period starting on ``late_from``."""
    rows = read_observed_rows(spark, data_dir).dropna(subset="observed_at")
    rows = rows.selectExpr("*", f"observed_at >= timestamp_ntz'{late_from}' AS is_late")
    return comparison.emerging_patterns(
        SequenceDatabase.from_rows(rows, ["is_late", "sid"]), "is_late", MIN_SUPPORT
    )


def update_patterns_after_append(
    spark: SparkSession, data_dir: str, new_from: str = "2025-03-24"
) -> DataFrame:
    """Store the results for rows received before ``new_from``, append later rows and return the pattern changes."""
    rows = read_observed_rows(spark, data_dir)
    is_new_sql = f"received_at >= timestamp_ntz'{new_from}'"
    database = IncrementalDatabase(
        spark, new_scratch_path(spark, "growing"), MIN_SUPPORT
    )
    database.append(0, rows.where(f"NOT {is_new_sql}"))
    return database.append(1, rows.where(is_new_sql))
