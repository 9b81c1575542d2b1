"""Pipelines that validate raw input and transform it into events, sequences and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fogtrail.analysis.planning import profile_sequence_lengths
from fogtrail.jobs.event_stores import ReviewedEvents
from fogtrail.jobs.files import audit_sequence_lines
from fogtrail.jobs.tables import ingest, validate
from fogtrail.operators.observations import fill_probabilities
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.operators.sessions import sessionize, summarize_sessions
from fogtrail.plans.inputs import read_observed_rows, read_observed_sequences
from fogtrail.scaling.scratch import new_scratch_path
from fogtrail.sources.tables import read_validated_table, read_table, write_table

ITEMSET = "array_join(items, ',') AS itemset"


def audit_sequence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, repairable, blank and malformed lines per sequence file, as a check before a long run."""
    return audit_sequence_lines(
        read_table(spark, data_dir, "sequence_lines", spread=True),
        new_scratch_path(spark, "quarantine"),
    )


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid observations and violations of each validation rule per arrival day."""
    return validate(
        read_validated_table(spark, data_dir, "observations"),
        new_scratch_path(spark, "validated"),
    )


def assign_event_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each item its event's maximum reported probability (0.8 if none) and quarantine rejected rows."""
    filled_df, rejected_df = fill_probabilities(
        read_table(spark, data_dir, "observations")
    )
    rejected_df.write.parquet(new_scratch_path(spark, "quarantine"))
    return filled_df


def build_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the observations as a sequence database, reload it and return its numbered events."""
    output_dir = new_scratch_path(spark, "sequences")
    ingest(read_table(spark, data_dir, "observations"), output_dir).save(
        f"{output_dir}/database"
    )
    events = SequenceDatabase.load(spark, f"{output_dir}/database").numbered_events()
    return events.selectExpr("sid", "int(event_no) AS event_no", "eid", ITEMSET, "prob")


def apply_event_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each event's latest valid review (confirm, rescore or delete) and return the resulting events."""
    store = ReviewedEvents(spark, new_scratch_path(spark, "reviewed"))
    store.create(read_observed_rows(spark, data_dir))
    store.apply(1, read_table(spark, data_dir, "event_reviews"))
    return store.events().selectExpr("sid", "eid", ITEMSET, "prob", "review_id")


def split_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sequences into sessions at gaps over 30 or after 100 events, then write and summarize them."""
    events = sessionize(
        read_observed_sequences(spark, data_dir), max_pause=30, max_events=100
    )
    sessions = summarize_sessions(
        write_table(events, new_scratch_path(spark, "sessions"))
    )
    return sessions.withColumn("session_no", F.col("session_no").cast("int"))


def sequence_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile sequence size and density by length bucket, to check for skew before choosing parameters."""
    return profile_sequence_lengths(read_observed_sequences(spark, data_dir))
