"""Containment probabilities and expected support of given patterns.

Events exist independently. A sequence contains a pattern if the pattern's elements are subsets of
existing events with strictly increasing eids. Expected support sums that probability over sequences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.functions import patterns as P
from fogtrail.functions.probability import (
    DEFAULT_DECIMALS,
    DEFAULT_MIN_SUPPORT,
    at_least_one,
    meets_threshold,
)
from fogtrail.operators.blocks import Blocks
from fogtrail.operators.matching import match_patterns, match_requests
from fogtrail.operators.recurrence import MATCH_RECURRENCE, extract_match_probs
from fogtrail.operators.scan import PatternScan
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.scaling.distribution import broadcast_if_small, prepare_join_side
from fogtrail.scaling.scratch import materialize, materialize_with_aggregates

# Approximate number of patterns a scan can score in a block for the cost of joining and folding one pattern.
SCAN_ADVANTAGE = 100


def containment(database: SequenceDatabase, patterns: DataFrame) -> DataFrame:
    """Return keys, ``pattern`` and ``prob`` for every sequence in which a normalized pattern can occur."""
    return score_blocks(database.blocks, patterns)


def score_blocks(
    blocks: Blocks, patterns: DataFrame, n_bytes: int | None = None
) -> DataFrame:
    """Compute :func:`containment` with one broadcast scan if the patterns' measured size is small, else with joins."""
    scan = PatternScan.of(patterns, n_bytes)
    if scan is not None:
        return scan.scores(blocks)
    return extract_match_probs(
        MATCH_RECURRENCE.final_states(
            match_patterns(blocks, patterns.select("pattern"))
        )
    )


def score_lookups(database: SequenceDatabase, lookups: DataFrame) -> DataFrame:
    """Add ``prob`` to lookup rows, each holding the keys of one sequence and a raw ``pattern``.

    ``prob`` is null for a malformed pattern, and 0 if the pattern cannot occur or the sequence is unknown.
    Requests are deduplicated before scoring.
    """
    join_keys = [*database.keys, "pattern"]
    normalized = lookups.withColumn(
        "pattern", F.when(P.is_well_formed(), P.normalize_pattern())
    )
    keys_not_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in join_keys))
    requests = materialize(
        normalized.where(keys_not_null).select(*join_keys).distinct()
    )
    scores = prepare_join_side(_score_requests(database.stored(), requests))
    scored_lookups = normalized.where(keys_not_null).join(scores, join_keys, "left")
    all_lookups = scored_lookups.unionByName(
        normalized.where(~keys_not_null), allowMissingColumns=True
    )
    return all_lookups.withColumn(
        "prob", F.expr("IF(pattern IS NULL, NULL, coalesce(prob, 0D))")
    )


def sum_scores(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate expected ``support`` and the contributing sequence count ``n_sids`` per ``by`` group and pattern."""
    return scores.groupBy(*by, "pattern").agg(
        F.expr("sum(prob) AS support"), F.expr("count(*) AS n_sids")
    )


def expected_support(
    database: SequenceDatabase, patterns: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute expected support with :func:`sum_scores`, omitting patterns that cannot occur."""
    return sum_scores(containment(database, patterns), by)


def filter_frequent(
    patterns: DataFrame,
    min_support: float = DEFAULT_MIN_SUPPORT,
    decimals: int = DEFAULT_DECIMALS,
) -> DataFrame:
    """Keep the rows whose ``support`` is positive and meets an absolute, inclusive threshold."""
    return patterns.where(meets_threshold("support", min_support, decimals))


def score_items(events: DataFrame, keys: Sequence[str] = ("sid",)) -> DataFrame:
    """Compute :func:`containment` for all single items. Event order is irrelevant, so a plain aggregation suffices."""
    exploded = events.selectExpr(*keys, "prob", "explode(items) AS pattern")
    return exploded.groupBy(*keys, "pattern").agg(at_least_one("prob").alias("prob"))


def count_items(events: DataFrame) -> DataFrame:
    """Return the number ``n`` of events containing each ``item``, regardless of their probability."""
    return (
        events.selectExpr("explode(items) AS item")
        .groupBy("item")
        .agg(F.expr("count(*) AS n"))
    )


def _score_requests(database: SequenceDatabase, requests: DataFrame) -> DataFrame:
    """Fold each request over its sequence, or scan split sequences for all their requested patterns if cheaper."""
    blocks = database.blocks
    keys = list(database.keys)
    if database.n_split:
        split_requests, (n_requests,) = materialize_with_aggregates(
            requests.join(
                broadcast_if_small(database.sizes.where("is_split")), keys, "left_semi"
            ),
            n="count(*)",
        )
        if (
            database.n_split * split_requests.select("pattern").distinct().count()
            <= SCAN_ADVANTAGE * n_requests
        ):
            split_scores = score_blocks(blocks.only_split(), split_requests).join(
                split_requests, [*keys, "pattern"], "left_semi"
            )
            return split_scores.unionByName(
                extract_match_probs(
                    MATCH_RECURRENCE.final_states(
                        match_requests(blocks.only_whole(), requests)
                    )
                )
            )
    return extract_match_probs(
        MATCH_RECURRENCE.final_states(match_requests(blocks, requests))
    )
