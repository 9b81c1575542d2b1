"""Queries that build, extend and read the occurrence index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fogtrail.functions import patterns as P
from fogtrail.jobs.tables import mine_and_index
from fogtrail.operators.index import OccurrenceIndex
from fogtrail.operators.index_mining import mine_next_level
from fogtrail.operators.mining import mine
from fogtrail.operators.support import filter_frequent, sum_scores
from fogtrail.operators.watchlist import Watchlist
from fogtrail.plans.inputs import MIN_SUPPORT, read_observed_sequences, read_watchlist
from fogtrail.scaling.scratch import new_scratch_path
from fogtrail.sources.tables import read_table

# Start eid, in minutes, of each of the four weeks of observations.
WEEK_STARTS = [week * 7 * 24 * 60 for week in range(4)]


def item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the single-item index and return, per occurrence, the item's probability at or after that event."""
    index = _save_and_reload(
        spark, OccurrenceIndex.of_items(read_observed_sequences(spark, data_dir).blocks)
    )
    return index.starts().selectExpr(
        "sid", "pattern AS item", "eid", "prob", "suffix_prob"
    )


def sequence_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start positions of watchlist patterns that prepend a single-item event to a shorter pattern."""
    return _get_watchlist_starts(spark, data_dir, "sequence")


def itemset_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start positions of watchlist patterns that add one item to the first event of a shorter pattern."""
    return _get_watchlist_starts(spark, data_dir, "itemset")


def advance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index of frequent three-item patterns by self-joining the saved pair index."""
    database = read_observed_sequences(spark, data_dir).stored()
    min_support = MIN_SUPPORT.at(database.n_sequences)
    frequent_pairs = mine(database, MIN_SUPPORT, max_length=2).where("length = 2")
    pair_index = _save_and_reload(
        spark, OccurrenceIndex.of_patterns(database.blocks, frequent_pairs)
    )
    return _save_and_reload(
        spark, mine_next_level(pair_index, min_support).index
    ).starts()


def index_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sequence's containment probability and range of start eids from the saved watchlist index."""
    watchlist = read_watchlist(spark, data_dir)
    return watchlist.label(_build_watchlist_index(spark, data_dir, watchlist).summary())


def frequent_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supports of at least 1.2, counted from each week onward, using the saved watchlist index."""
    watchlist = read_watchlist(spark, data_dir)
    supports = sum_scores(
        _build_watchlist_index(spark, data_dir, watchlist).scores_from(WEEK_STARTS),
        ["from_eid"],
    )
    return watchlist.label(filter_frequent(supports)).select(
        "pattern_id", "from_eid", "support", "n_sids"
    )


def mine_with_occurrence_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the frequent patterns and their index, and count each pattern's sequences and start positions."""
    patterns, index = mine_and_index(
        read_table(spark, data_dir, "observations"),
        new_scratch_path(spark, "mined"),
        MIN_SUPPORT,
    )
    counts = (
        index.summary()
        .groupBy("pattern")
        .agg(F.count("*").alias("n_sids"), F.sum("n_starts").alias("n_starts"))
    )
    return patterns.drop("length").join(counts, "pattern")


def _get_watchlist_starts(
    spark: SparkSession, data_dir: str, extension: str
) -> DataFrame:
    watchlist = read_watchlist(spark, data_dir)
    patterns = watchlist.patterns.where(P.extension_type() == extension)
    return watchlist.label(
        OccurrenceIndex.of_patterns(
            read_observed_sequences(spark, data_dir).blocks, patterns
        ).starts()
    )


def _build_watchlist_index(
    spark: SparkSession, data_dir: str, watchlist: Watchlist
) -> OccurrenceIndex:
    return _save_and_reload(
        spark,
        OccurrenceIndex.of_patterns(
            read_observed_sequences(spark, data_dir).blocks, watchlist.patterns
        ),
    )


def _save_and_reload(spark: SparkSession, index: OccurrenceIndex) -> OccurrenceIndex:
    path = new_scratch_path(spark, "index")
    index.save(path)
    return OccurrenceIndex.load(spark, path)
