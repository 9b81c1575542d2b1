"""Pattern mining pipelines for the observations table and other sequence sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fogtrail.analysis import frequentness, top_k
from fogtrail.analysis.gaps import mine_gap_constrained_patterns
from fogtrail.analysis.planning import mine_sample
from fogtrail.analysis.rules import mine_precursors
from fogtrail.functions import patterns as P
from fogtrail.functions.probability import Threshold
from fogtrail.jobs.resumable import mine_with_checkpoints
from fogtrail.jobs.tables import mine_table
from fogtrail.operators.mining import mine
from fogtrail.operators.observations import roll_up, with_probability
from fogtrail.operators.records import find_record_errors, clean_records
from fogtrail.operators.sequences import SequenceDatabase, merge_events
from fogtrail.operators.sessions import sessionize
from fogtrail.plans.inputs import (
    MIN_SUPPORT,
    read_observed_rows,
    read_observed_sequences,
)
from fogtrail.scaling.distribution import run_concurrently
from fogtrail.scaling.scratch import materialize, new_scratch_path
from fogtrail.sources.histories import build_part_rows, build_purchase_rows
from fogtrail.sources.tables import read_validated_table, read_table
from fogtrail.sources.text import assign_sequence_ids, parse_sequence_lines


def mine_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sequences from raw observations, then mine, write and return their frequent patterns."""
    return mine_table(
        read_table(spark, data_dir, "observations"),
        new_scratch_path(spark, "mined"),
        MIN_SUPPORT,
    )


def mine_observations_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the observations with the index method, which extends the previous level's occurrence lists."""
    observations = read_table(spark, data_dir, "observations")
    return mine_table(
        observations, new_scratch_path(spark, "mined"), MIN_SUPPORT, method="index"
    )


def mine_sequence_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine nested sequence records with per-event probabilities, writing record errors to quarantine."""
    records = read_validated_table(spark, data_dir, "sequence_records", spread=True)
    quarantine_path = new_scratch_path(spark, "quarantine")
    database, _ = run_concurrently(
        spark,
        lambda: SequenceDatabase.from_sequences(clean_records(records), ["record_id"]),
        lambda: find_record_errors(records).write.parquet(quarantine_path),
    )
    return mine(database, MIN_SUPPORT).drop("length")


def mine_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine in two runs: stop after the length-2 patterns, then resume from the checkpoint."""
    database = read_observed_sequences(spark, data_dir).stored()
    checkpoint_path = new_scratch_path(spark, "run")
    mine_with_checkpoints(database, checkpoint_path, MIN_SUPPORT, stop_after=2)
    return mine_with_checkpoints(database, checkpoint_path, MIN_SUPPORT)


def mine_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all frequent patterns, flagging those in which an item repeats consecutively."""
    patterns = mine(
        read_observed_sequences(spark, data_dir), MIN_SUPPORT, allow_repeats=True
    )
    return patterns.select("pattern", "support", P.has_repeat().alias("has_repeat"))


def mine_certain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine a deterministic baseline: treat events with probability >= 0.5 as certain and drop the rest."""
    likely_events = materialize(
        merge_events(read_observed_rows(spark, data_dir)).where("prob >= 0.5")
    )
    patterns = mine(
        SequenceDatabase.from_events(with_probability(likely_events, 1.0)),
        MIN_SUPPORT,
        allow_repeats=True,
    )
    return patterns.selectExpr("pattern", "bigint(round(support)) AS n_sids")


def mine_order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine product-type patterns at a minimum support of half the customers, with purchase probability 0.5."""
    purchases = build_purchase_rows(
        *(read_table(spark, data_dir, name) for name in ("orders", "lineitem", "part"))
    )
    database = SequenceDatabase.from_rows(with_probability(materialize(purchases), 0.5))
    return mine(database, Threshold(0, one_in=2), max_length=4).drop("length")


def mine_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine part-level purchase patterns with the default threshold, maximum length and probability."""
    purchases = build_part_rows(
        *(read_table(spark, data_dir, name) for name in ("orders", "lineitem"))
    )
    return mine(
        SequenceDatabase.from_rows(with_probability(materialize(purchases))),
        Threshold(decimals=6),
    )


def mine_large_alphabet_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine items and pairs at the default threshold from the sequence lines, where pairs are sparse."""
    parsed = parse_sequence_lines(
        read_table(spark, data_dir, "sequence_lines", spread=True)
    )
    return mine(assign_sequence_ids(parsed.accepted), max_length=2).drop("length")


def mine_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the events and mine patterns, counting support over sessions instead of sequences."""
    events = materialize(
        sessionize(
            read_observed_sequences(spark, data_dir), max_pause=30, max_events=100
        )
    )
    return mine(
        SequenceDatabase.from_events(events, ["sid", "session_no"]),
        MIN_SUPPORT,
        max_length=5,
    ).drop("length")


def mine_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine each cohort's frequent patterns in a single run, scaling the threshold to the cohort size."""
    cohorts = read_table(spark, data_dir, "subjects").select("sid", "cohort")
    database = read_observed_sequences(spark, data_dir).with_key(
        "cohort", "coalesce(cohort, 'unknown')", cohorts
    )
    patterns = mine(database, Threshold(5, one_in=100), by=["cohort"])
    cohort_sizes = database.sizes.groupBy("cohort").count()
    return patterns.join(cohort_sizes, "cohort").selectExpr(
        "cohort", "pattern", "support", "support / count AS rate"
    )


def mine_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent patterns after rolling each item up to its catalog category."""
    rows = roll_up(
        read_observed_rows(spark, data_dir), read_table(spark, data_dir, "item_catalog")
    )
    database = SequenceDatabase.from_rows(
        materialize(rows.select("sid", "eid", "item", "prob"))
    )
    return mine(database, Threshold(5, one_in=50), max_length=5).drop("length")


def mine_fault_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine patterns of up to four non-fault items that precede a fault, using a low support threshold."""
    faults = (
        read_table(spark, data_dir, "item_catalog")
        .where("severity = 'fault'")
        .select("item")
    )
    rules = mine_precursors(
        read_observed_sequences(spark, data_dir),
        faults,
        Threshold(5, one_in=500),
        max_length=4,
    )
    return rules.selectExpr(
        "antecedent AS precursor", "consequent AS fault", "support", "confidence"
    )


def mine_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the 100 highest-support patterns of three or more items."""
    return top_k.mine_top_k(
        read_observed_sequences(spark, data_dir), k=100, min_length=3
    )


def mine_gap_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent patterns of up to three items with a maximum gap of 10 eids between steps."""
    return mine_gap_constrained_patterns(
        read_observed_sequences(spark, data_dir), MIN_SUPPORT, max_gap=10, max_length=3
    )


def mine_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequent patterns from a 10% sample, with a minimum of about 2,000 sequences."""
    return mine_sample(
        read_observed_rows(spark, data_dir), MIN_SUPPORT, rate=0.1, min_sequences=2000
    )


def mine_probably_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine patterns whose true support meets the threshold with probability at least 0.9."""
    return frequentness.mine_probably_frequent(
        read_observed_sequences(spark, data_dir), MIN_SUPPORT, confidence=0.9
    )
