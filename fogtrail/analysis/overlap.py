"""Measure how often pairs of patterns co-occur in the same sequence."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.functions.probability import DEFAULT_MIN_SUPPORT, meets_threshold
from fogtrail.kernels import overlap
from fogtrail.operators.blocks import Blocks
from fogtrail.operators.matching import match_patterns
from fogtrail.operators.recurrence import extract_match_probs, compute_final_states
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.operators.support import expected_support, filter_frequent, score_blocks
from fogtrail.scaling.distribution import (
    broadcast_if_small,
    prepare_join_side,
    map_batches,
    spread,
    tiled_join,
    union_all,
)
from fogtrail.scaling.limits import Limits
from fogtrail.scaling.scratch import materialize_with_aggregates

PAIR_COLUMNS = ["left_pattern", "right_pattern"]
PAIR_SCHEMA = "left_pattern string, right_pattern string"

# Patterns per side of the tile of pairs that one task evaluates over a chunk of a long sequence.
PATTERNS_PER_TILE = 24

# At or above this probability a pattern is treated as certain: the joint probability equals the other
# pattern's, up to the precision of a sum of doubles.
CERTAINTY_THRESHOLD = 1 - 1e-14


def compute_joint_support(
    database: SequenceDatabase,
    patterns: DataFrame,
    min_support: float = DEFAULT_MIN_SUPPORT,
) -> DataFrame:
    """Return pairs ``left_pattern <= right_pattern`` with their ``joint_support`` and ``jaccard`` similarity.

    Joint support is the expected number of sequences that contain both patterns. They may share events, so in
    general they are evaluated together. Only individually frequent patterns are paired, and only in sequences
    where both can occur. Pairs are generated inside the tasks, which emit partial sums.
    """
    database, keys = database.stored(), list(database.keys)
    supports = prepare_join_side(
        filter_frequent(expected_support(database, patterns), min_support).drop(
            "n_sids"
        )
    )
    runs = spread(match_patterns(database.blocks.only_whole(), supports).whole, keys)
    runs = runs.sortWithinPartitions(*keys, "pattern")
    kernel = partial(overlap.pair_sums, keys=keys)
    terms = [
        supports.selectExpr(
            "pattern AS left_pattern", "pattern AS right_pattern", "support AS prob"
        ),
        map_batches(
            runs, [], [*keys, "pattern", "steps"], kernel, f"{PAIR_SCHEMA}, prob double"
        ),
    ]
    if database.n_split:
        terms += _compute_split_pair_probabilities(
            database.blocks.only_split(), supports
        )
    joint = (
        union_all(terms)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.expr("sum(prob) AS joint_support"))
    )
    joint = joint.where(meets_threshold("joint_support", min_support))
    for side in ("left", "right"):
        joint = joint.join(
            supports.toDF(f"{side}_pattern", f"{side}_support"), f"{side}_pattern"
        )
    jaccard = "IF(left_pattern = right_pattern, 1D, joint_support / (left_support + right_support - joint_support))"
    return joint.selectExpr(
        *PAIR_COLUMNS, "joint_support", f"least({jaccard}, 1D) AS jaccard"
    )


def _compute_split_pair_probabilities(
    blocks: Blocks, patterns: DataFrame
) -> list[DataFrame]:
    """Compute the joint probabilities of pairs of distinct patterns in the split sequences."""
    keys = list(blocks.keys)
    is_uncertain = f"prob < {CERTAINTY_THRESHOLD}D"
    n_uncertain_sql = f"approx_count_distinct(IF({is_uncertain}, pattern, NULL))"
    scores, stats = materialize_with_aggregates(
        score_blocks(blocks, patterns), n_open=n_uncertain_sql
    )
    left, right = (
        scores.toDF(*keys, f"{side}_pattern", f"{side}_prob")
        for side in ("left", "right")
    )
    pairs = tiled_join(left, right, keys, *PAIR_COLUMNS).where(
        "left_pattern < right_pattern"
    )
    trivial_pairs = pairs.where(
        f"greatest(left_prob, right_prob) >= {CERTAINTY_THRESHOLD}D"
    )
    terms = [
        trivial_pairs.selectExpr(*PAIR_COLUMNS, "least(left_prob, right_prob) AS prob")
    ]
    if stats.n_open:
        uncertain = scores.where(is_uncertain).drop("prob")
        terms.append(
            _multiply_transfer_matrices(
                blocks, uncertain, math.ceil(stats.n_open / PATTERNS_PER_TILE)
            ).select(*PAIR_COLUMNS, "prob")
        )
    return terms


def _multiply_transfer_matrices(
    blocks: Blocks, uncertain: DataFrame, n_tiles: int
) -> DataFrame:
    """Multiply each pair's transfer matrices, one per chunk of blocks. A task handles one chunk and tile of pairs."""
    keys = list(blocks.keys)
    blocks_per_chunk = Limits.of(uncertain.sparkSession).fan_in
    chunk_id = F.expr(f"block div {blocks_per_chunk} AS block")
    uncertain = broadcast_if_small(uncertain)
    matched = match_patterns(blocks, uncertain).split.join(
        uncertain, [*keys, "pattern"], "left_semi"
    )
    # A pattern needs a row even in chunks where it has no steps, since the other pattern in a pair may advance.
    placeholders = blocks.split.select(*keys, chunk_id).distinct().join(uncertain, keys)
    runs = matched.select(*keys, chunk_id, "pattern", "steps").unionByName(
        placeholders, allowMissingColumns=True
    )
    runs = runs.groupBy(*keys, "block", "pattern").agg(
        F.expr("flatten(sort_array(collect_list(steps))) AS steps")
    )
    tile_exprs = (
        f"pmod(hash(pattern), {n_tiles}) AS tile",
        f"explode(sequence(0, {n_tiles - 1})) AS partner",
    )
    runs = runs.selectExpr("*", *tile_exprs).withColumn(
        "meeting", F.expr("string(sort_array(array(tile, partner)))")
    )
    group_keys = [*keys, "block", "meeting"]
    transfers = map_batches(
        spread(runs, group_keys).sortWithinPartitions(*group_keys, "pattern"),
        [*keys, "block"],
        ["meeting", "tile", "partner", "pattern", "steps"],
        partial(overlap.pair_transfers, keys=group_keys),
        f"{PAIR_SCHEMA}, size int, matrix array<array<double>>",
    )
    chunks = Blocks(
        (*keys, *PAIR_COLUMNS, "size"),
        None,
        transfers,
        math.ceil(blocks.n_blocks / blocks_per_chunk),
    )
    return extract_match_probs(compute_final_states(chunks, "matrix", "size"))
