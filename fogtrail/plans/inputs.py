"""Input readers and thresholds shared by the predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fogtrail.functions.probability import Threshold
from fogtrail.operators.observations import usable
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.operators.watchlist import Watchlist
from fogtrail.sources.tables import read_table

# 0.5% of the sequences, plus five so that patterns in a small table are not frequent by chance alone.
MIN_SUPPORT = Threshold(5, one_in=200)

# Hold out 20% of the sequences from training for evaluation.
IS_HELD_OUT_SQL = "sid % 5 = 0"


def read_observed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable(read_table(spark, data_dir, "observations"))


def read_observed_sequences(spark: SparkSession, data_dir: str) -> SequenceDatabase:
    return SequenceDatabase.from_rows(read_observed_rows(spark, data_dir))


def read_watchlist(spark: SparkSession, data_dir: str) -> Watchlist:
    return Watchlist(read_table(spark, data_dir, "watchlist"))
