"""Pipelines that score watchlist patterns against all sequences and lookups against a single sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fogtrail.analysis import monitoring, occurrences
from fogtrail.analysis.gaps import score_gap_constrained_patterns
from fogtrail.analysis.influence import prioritize_events_for_review
from fogtrail.analysis.overlap import compute_joint_support
from fogtrail.functions import patterns as P
from fogtrail.jobs.event_stores import ReviewedEvents
from fogtrail.jobs.maintenance import IncrementalScores
from fogtrail.operators import candidates
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.operators.support import (
    score_lookups,
    containment,
    expected_support,
    filter_frequent,
    sum_scores,
)
from fogtrail.plans.inputs import (
    read_observed_rows,
    read_observed_sequences,
    read_watchlist,
)
from fogtrail.scaling.distribution import distinct_keys
from fogtrail.scaling.scratch import new_scratch_path
from fogtrail.sources.tables import read_table

MAX_GAPS = [5, 30, 240, 1440]


def sequence_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nonzero containment probabilities per sequence and watchlist pattern."""
    watchlist = read_watchlist(spark, data_dir)
    return watchlist.label(
        containment(read_observed_sequences(spark, data_dir), watchlist.patterns)
    )


def score_pattern_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the containment probability for each requested (pattern, sequence) pair."""
    lookups = read_table(spark, data_dir, "pattern_lookups")
    return score_lookups(read_observed_sequences(spark, data_dir), lookups).select(
        "lookup_id", "prob"
    )


def frequent_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct watchlist patterns whose expected support meets the default threshold of 1.2."""
    raw_watchlist = read_table(spark, data_dir, "watchlist")
    candidates.malformed(raw_watchlist).write.parquet(
        new_scratch_path(spark, "quarantine")
    )
    supports = expected_support(
        read_observed_sequences(spark, data_dir), candidates.normalize(raw_watchlist)
    )
    return filter_frequent(supports).drop("n_sids")


def probability_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist pattern's support with the reported probabilities and with constant 0.5, 0.8 and 1."""
    watchlist = read_watchlist(spark, data_dir)
    constant_probs = {"support_50": 0.5, "support_80": 0.8}
    database = read_observed_sequences(spark, data_dir)
    return watchlist.label_all(
        monitoring.support_at_probabilities(
            database, watchlist.patterns, constant_probs
        )
    )


def support_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% interval for the true number of sequences that contain each watchlist pattern."""
    watchlist = read_watchlist(spark, data_dir)
    return watchlist.label_all(
        monitoring.support_bounds(
            read_observed_sequences(spark, data_dir), watchlist.patterns
        )
    )


def top_sequences_per_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sequences by containment probability for each watchlist pattern."""
    watchlist = read_watchlist(spark, data_dir)
    top_sequences = monitoring.likeliest_sequences(
        containment(read_observed_sequences(spark, data_dir), watchlist.patterns), 10
    )
    return watchlist.label(top_sequences).select("pattern_id", "place", "sid", "prob")


def containment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of each watchlist pattern's nonzero containment probabilities, to set alert thresholds."""
    watchlist = read_watchlist(spark, data_dir)
    scores = containment(read_observed_sequences(spark, data_dir), watchlist.patterns)
    return watchlist.label(
        monitoring.score_quantiles(scores, {"p10": 0.1, "p50": 0.5, "p90": 0.9})
    )


def weekly_pattern_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist pattern's support and rate for every Monday-to-Sunday week that has events."""
    watchlist = read_watchlist(spark, data_dir)
    rows = read_observed_rows(spark, data_dir).withColumn(
        "week_start", F.trunc(F.to_date("observed_at"), "week")
    )
    database = SequenceDatabase.from_rows(
        rows.dropna(subset="observed_at"), ["week_start", "sid"]
    )
    return watchlist.label(
        monitoring.support_by_group(database, watchlist.patterns, "week_start")
    )


def pattern_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a funnel for each watchlist pattern with the expected number of sequences reaching each step."""
    watchlist = read_watchlist(spark, data_dir)
    return watchlist.label(
        monitoring.funnel(read_observed_sequences(spark, data_dir), watchlist.patterns)
    )


def pending_pattern_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return early warnings for sequences missing only the last of three or more steps, with probability >= 0.6."""
    watchlist = read_watchlist(spark, data_dir)
    patterns = watchlist.patterns.where(P.n_elements() >= 3)
    return watchlist.label(
        monitoring.pending_completions(
            read_observed_sequences(spark, data_dir), patterns, 0.6
        )
    )


def support_by_max_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the support of two-step watchlist patterns under each gap constraint in ``MAX_GAPS``."""
    two_step_patterns = read_watchlist(spark, data_dir).entries.where(
        P.n_elements() == 2
    )
    supports = sum_scores(
        score_gap_constrained_patterns(
            read_observed_sequences(spark, data_dir), two_step_patterns, MAX_GAPS
        ),
        ["max_gap"],
    )
    pattern_gaps = two_step_patterns.withColumn("max_gap", F.explode(F.lit(MAX_GAPS)))
    return (
        pattern_gaps.join(supports, ["pattern", "max_gap"], "left")
        .select("pattern_id", "max_gap", "support")
        .fillna(0)
    )


def likeliest_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each match by listing the events of the watchlist pattern's most probable occurrence in the sequence."""
    watchlist = read_watchlist(spark, data_dir)
    matches = occurrences.find_most_probable_matches(
        read_observed_sequences(spark, data_dir), watchlist.patterns
    )
    return watchlist.label(
        matches.withColumn(
            "eids", F.array_join(F.col("eids").cast("array<string>"), ",")
        )
    )


def pattern_completion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean time from the start of a sequence to the first completion of each watchlist pattern."""
    watchlist = read_watchlist(spark, data_dir)
    return watchlist.label(
        occurrences.compute_completion_times(
            read_observed_sequences(spark, data_dir), watchlist.patterns
        )
    )


def expected_pattern_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and per-sequence maximum of each watchlist pattern's expected occurrence count."""
    watchlist = read_watchlist(spark, data_dir)
    repeats = occurrences.compute_expected_repeats(
        read_observed_sequences(spark, data_dir), watchlist.patterns
    ).groupBy("pattern")
    return watchlist.label(
        repeats.agg(
            F.sum("repeats").alias("total_repeats"),
            F.max("repeats").alias("max_repeats"),
        )
    )


def pattern_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant watchlist entries: pairs of pattern IDs with an expected joint support of at least 1.2."""
    watchlist = read_watchlist(spark, data_dir)
    joint_supports = compute_joint_support(
        read_observed_sequences(spark, data_dir), watchlist.patterns
    )
    joint_supports = joint_supports.withColumn(
        "is_same", F.expr("left_pattern = right_pattern")
    )
    pairs = watchlist.label(
        watchlist.label(joint_supports, "left_pattern", "a"), "right_pattern", "b"
    )
    pairs = pairs.where("a < b OR NOT is_same")
    return pairs.selectExpr(
        "least(a, b) AS left_id",
        "greatest(a, b) AS right_id",
        "joint_support",
        "jaccard",
    )


def prioritize_event_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose review would reduce the variance of the watchlist supports by at least 0.01."""
    return prioritize_events_for_review(
        read_observed_sequences(spark, data_dir),
        read_watchlist(spark, data_dir).patterns,
        0.01,
    )


def refresh_support_after_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist pattern's support before and after reviews, rescoring only the reviewed sequences."""
    watchlist = read_watchlist(spark, data_dir)
    reviews = read_table(spark, data_dir, "event_reviews")
    state_dir = new_scratch_path(spark, "watched")
    store = ReviewedEvents(spark, state_dir)
    scores = IncrementalScores(spark, state_dir, watchlist.patterns)
    store.create(read_observed_rows(spark, data_dir))
    scores.refresh(0, store.events())
    store.apply(1, reviews)
    reviewed_sids = distinct_keys(reviews, ["sid"])
    scores.refresh(1, store.events(only=reviewed_sids), reviewed_sids)
    supports_before = scores.supports(before=1).selectExpr(
        "pattern", "support AS support_before"
    )
    return watchlist.label_all(
        supports_before.join(
            scores.supports().selectExpr("pattern", "support AS support_after"),
            "pattern",
            "full",
        )
    )
