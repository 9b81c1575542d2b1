"""Measure the sensitivity of pattern support to individual events and prioritize events for manual review."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.functions.probability import meets_threshold
from fogtrail.kernels import swings
from fogtrail.operators.blocks import Blocks
from fogtrail.operators.matching import RUN_SCHEMA, match_patterns
from fogtrail.operators.recurrence import N_ELEMENTS_SQL, make_matrix_product_fold
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.scaling.distribution import prepare_join_side, map_batches, union_all

SENSITIVITY_SCHEMA = "eid bigint, prob double, swing double"
TRANSFER_MATRICES_SCHEMA = (
    "from_earlier array<array<double>>, from_later array<array<double>>"
)


def compute_event_sensitivities(
    database: SequenceDatabase, patterns: DataFrame
) -> DataFrame:
    """Return ``eid``, ``prob`` and ``swing`` per sequence, distinct pattern and event, where ``swing`` is positive.

    ``swing`` is the sensitivity: the containment probability if the event exists, minus that if it does not.
    """
    parts = [
        match_patterns(
            database.blocks.only_whole(),
            patterns,
            swings.step_swings,
            SENSITIVITY_SCHEMA,
        ).whole
    ]
    if database.n_split:
        parts.append(
            _compute_split_sensitivities(database.blocks.only_split(), patterns)
        )
    return union_all(
        part.select(*database.keys, "pattern", "eid", "prob", "swing") for part in parts
    )


def prioritize_events_for_review(
    database: SequenceDatabase, patterns: DataFrame, min_drop: float = 0.0
) -> DataFrame:
    """Return the uncertain events whose review would reduce the patterns' support variance by at least ``min_drop``.

    ``support_swing`` sums an event's sensitivities, and ``variance_drop`` is ``prob * (1 - prob)`` times the sum of
    their squares. Each pattern is weighted by its number of rows in ``patterns``.
    """
    pattern_counts = prepare_join_side(
        patterns.groupBy("pattern").agg(F.count("*").alias("times"))
    )
    uncertain = (
        compute_event_sensitivities(database, pattern_counts)
        .where("prob < 1")
        .join(pattern_counts, "pattern")
    )
    events = uncertain.groupBy(*database.keys, "eid", "prob").agg(
        F.expr("sum(times * swing) AS support_swing"),
        F.expr("prob * (1 - prob) * sum(times * swing * swing) AS variance_drop"),
    )
    return events.where(meets_threshold("variance_drop", min_drop))


def _compute_split_sensitivities(blocks: Blocks, patterns: DataFrame) -> DataFrame:
    """Compute sensitivities independently per block, using prefix and suffix products of the transfer matrices."""
    runs = match_patterns(
        blocks,
        patterns,
        swings.with_transfers,
        f"{RUN_SCHEMA}, {TRANSFER_MATRICES_SCHEMA}",
    ).materialized()
    block_keys = [*runs.keys, "block"]
    compute_carries = partial(
        runs.carries, fold=make_matrix_product_fold(N_ELEMENTS_SQL)
    )
    prefixes = compute_carries("from_earlier").selectExpr(
        *block_keys, "carry[0] AS earlier"
    )
    suffixes = compute_carries("from_later", backward=True).selectExpr(
        *block_keys, "carry[0] AS later"
    )
    runs_with_context = runs.join_split(prefixes.join(suffixes, block_keys))
    return map_batches(
        runs_with_context,
        block_keys,
        ["steps", *swings.SIDES],
        swings.step_swings,
        SENSITIVITY_SCHEMA,
    )
