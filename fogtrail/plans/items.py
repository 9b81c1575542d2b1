"""Queries for single items, itemsets and candidate patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fogtrail.analysis import successions
from fogtrail.operators import candidates, matching
from fogtrail.operators.mining import mine
from fogtrail.operators.records import clean_records
from fogtrail.operators.sequences import merge_events
from fogtrail.operators.support import (
    count_items,
    filter_frequent,
    score_items,
    sum_scores,
)
from fogtrail.plans.inputs import (
    MIN_SUPPORT,
    read_observed_rows,
    read_observed_sequences,
    read_watchlist,
)
from fogtrail.scaling.scratch import new_scratch_path
from fogtrail.sources.tables import read_table

PARENTS = ("pattern", "drop_last", "drop_first", "extension")


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events containing each item in the nested records, regardless of their probability."""
    return count_items(_read_record_events(spark, data_dir))


def item_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each sequence and item, the probability that the item appeared at least once."""
    return score_items(
        merge_events(read_observed_rows(spark, data_dir))
    ).withColumnRenamed("pattern", "item")


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items whose expected support meets the default threshold of 1.2 sequences."""
    return filter_frequent(
        sum_scores(score_items(merge_events(read_observed_rows(spark, data_dir))))
    ).drop("n_sids")


def match_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events in the nested records that contain an element of a watchlist pattern."""
    itemsets = read_watchlist(spark, data_dir).patterns.selectExpr(
        "explode(split(pattern, '[|]')) AS itemset"
    )
    matches = matching.match_itemsets(_read_record_events(spark, data_dir), itemsets)
    return matches.select("record_id", "eid", "itemset", "prob")


def direct_successions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directly-follows graph of the items, keeping edges with an expected count of at least 1.2."""
    return successions.direct_successions(read_observed_sequences(spark, data_dir))


def describe_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct normalized lookup patterns with their counts, sizes and parents."""
    lookups = read_table(spark, data_dir, "pattern_lookups")
    candidates.malformed(lookups).write.parquet(new_scratch_path(spark, "quarantine"))
    return candidates.add_pattern_metadata(
        candidates.normalize(lookups)
        .groupBy("pattern")
        .agg(F.count("*").alias("n_lookups"))
    )


def pair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate all two-item candidates from the frequent items, whether or not they occur."""
    items = mine(read_observed_sequences(spark, data_dir), MIN_SUPPORT, max_length=1)
    return candidates.add_pattern_metadata(
        candidates.generate_pair_candidates(items)
    ).select(*PARENTS)


def extend_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate all three-item candidates whose two parents are frequent, whether or not the candidates occur."""
    pairs = mine(
        read_observed_sequences(spark, data_dir), MIN_SUPPORT, max_length=2
    ).where("length = 2")
    return candidates.add_pattern_metadata(candidates.extend(pairs)).select(*PARENTS)


def _read_record_events(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "sequence_records", spread=True)
    return clean_records(records).select("record_id", F.inline("events"))
