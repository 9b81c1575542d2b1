"""Queries that train and apply models based on patterns, item transitions and event reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fogtrail.learning.anomalies import rank_anomalies
from fogtrail.learning.calibration import Calibration
from fogtrail.learning.classification import PatternClassifier
from fogtrail.learning.clustering import segment_sequences
from fogtrail.learning.prediction import NextItemModel, without_last_event
from fogtrail.operators.mining import mine
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.plans.inputs import (
    MIN_SUPPORT,
    IS_HELD_OUT_SQL,
    read_observed_rows,
    read_observed_sequences,
    read_watchlist,
)
from fogtrail.scaling.scratch import materialize, new_scratch_path
from fogtrail.sources.tables import read_table


def classify_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each device's failure probability with a saved model fitted on the training split only."""
    outcomes = read_table(spark, data_dir, "subjects").select("sid", "failed")
    label_sql = "IF(failed IN (0, 1), failed, -1)"
    database = (
        read_observed_sequences(spark, data_dir)
        .with_key("failed", label_sql, outcomes)
        .stored()
    )
    split_sql = f"CASE WHEN failed < 0 THEN 'unlabelled' WHEN {IS_HELD_OUT_SQL} THEN 'test' ELSE 'train' END"
    model_path = new_scratch_path(spark, "classifier")
    PatternClassifier.fit(
        database.where(f"{split_sql} = 'train'"), label="failed"
    ).save(model_path)
    return (
        PatternClassifier.load(spark, model_path)
        .score(database)
        .selectExpr("sid", f"{split_sql} AS split", "score")
    )


def predict_next_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top five items for the masked last event of each held-out sequence, training on the others."""
    database = read_observed_sequences(spark, data_dir).stored()
    model = NextItemModel.fit(database.where(f"NOT {IS_HELD_OUT_SQL}"), n_items=5)
    return model.predict(without_last_event(database.where(IS_HELD_OUT_SQL).blocks))


def cluster_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sequences into eight segments by their watchlist patterns, and write the centroids as a table."""
    segments = segment_sequences(
        read_observed_sequences(spark, data_dir),
        read_watchlist(spark, data_dir).patterns,
        8,
    )
    segments.means.write.parquet(new_scratch_path(spark, "segment-means"))
    return segments.members


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibration curve for reported probabilities, fitted on confirmed and rejected events."""
    return Calibration.fit(
        read_observed_rows(spark, data_dir),
        read_table(spark, data_dir, "event_reviews"),
    ).curve()


def mine_calibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent patterns after calibrating the reported probabilities against the event reviews."""
    rows = read_observed_rows(spark, data_dir)
    calibration = Calibration.fit(rows, read_table(spark, data_dir, "event_reviews"))
    return mine(
        SequenceDatabase.from_events(materialize(calibration.apply(rows))), MIN_SUPPORT
    )


def unusual_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sequences by anomaly score, which measures how poorly the frequent patterns explain them."""
    database = read_observed_sequences(spark, data_dir).stored()
    return rank_anomalies(database, mine(database, MIN_SUPPORT))
