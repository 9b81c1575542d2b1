"""Score and mine patterns under a maximum gap constraint.

An occurrence satisfies the constraint if each element's event has an eid from 1 to ``max_gap`` above the
previous one's. Any such choice of events counts, and other events may lie in between.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fogtrail.functions import patterns as P
from fogtrail.functions.probability import Threshold, at_least_one
from fogtrail.kernels import gaps
from fogtrail.operators.blocks import Blocks
from fogtrail.operators.matching import match_patterns
from fogtrail.operators.mining import DEFAULT_MAX_LENGTH, ViableCandidates, Miner
from fogtrail.operators.recurrence import N_ELEMENTS_SQL
from fogtrail.operators.scan import sum_partial_supports
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.operators.support import filter_frequent, score_blocks
from fogtrail.scaling.distribution import (
    prepare_join_side,
    map_batches,
    spread,
    top_per_group,
    total_bytes_sql,
    compute_aggregates,
    union_all,
)
from fogtrail.scaling.limits import Limits
from fogtrail.scaling.scratch import materialize, materialize_with_aggregates

SCORE_SCHEMA = "max_gap bigint, prob double"
RELEVANT_STEPS_TYPE = "array<struct<eid: bigint, prob: double, reach: array<bigint>>>"
STATE_SCHEMA = (
    "prob double, waiting array<struct<until: array<bigint>, weight: double>>"
)


def score_gap_constrained_patterns(
    database: SequenceDatabase, patterns: DataFrame, max_gaps: Sequence[int]
) -> DataFrame:
    """Return keys, ``pattern``, ``max_gap`` and the ``prob`` of any gap-constrained occurrence, where positive."""
    _validate_max_gap(min(max_gaps))
    blocks = database.blocks
    max_gaps = sorted(set(max_gaps))
    n_bytes = compute_aggregates(
        patterns, n_bytes=total_bytes_sql(patterns.select("pattern"))
    ).n_bytes
    scores = _score_whole_sequences(blocks, patterns, max_gaps, n_bytes)
    if blocks.split is not None:
        split = (
            blocks.only_split()
            if database.is_stored
            else blocks.only_split().materialized()
        )
        scores = scores.unionByName(
            _score_split_sequences(split, patterns, max_gaps, n_bytes)
        )
    return scores.where("prob > 0")


def mine_gap_constrained_patterns(
    database: SequenceDatabase,
    min_support: Threshold | float,
    max_gap: int,
    max_length: int = DEFAULT_MAX_LENGTH,
    *,
    method: str = "scan",
    allow_repeats: bool = False,
) -> DataFrame:
    """Return ``pattern`` and ``support`` for the patterns that are frequent under the gap constraint.

    Exact probabilities are expensive, so the search uses upper bounds: its passes only pair events within the gap
    limit, and otherwise cost the same as those of :func:`~fogtrail.operators.mining.mine`, whose options apply.
    Every few lengths, the remaining candidates are scored exactly in one pass. A gap-constrained occurrence contains
    such occurrences of both parents, so the search continues from the confirmed patterns alone without missing any.
    """
    _validate_max_gap(max_gap)
    miner = Miner(
        database,
        min_support,
        max_length,
        method=method,
        allow_repeats=allow_repeats,
        max_gap=max_gap,
    )
    threshold = miner.threshold
    levels = []
    candidates = miner.hopefuls()
    while candidates is not None:
        supports = _compute_exact_supports(miner.database.blocks, candidates, max_gap)
        frequent = filter_frequent(
            supports, threshold.at(database.n_sequences), threshold.decimals
        )
        frequent = frequent.withColumn("is_longest", P.length() == candidates.length)
        frequent, (n_longest,) = materialize_with_aggregates(
            frequent, n_longest="count_if(is_longest)"
        )
        levels.append(frequent.drop("is_longest"))
        if not n_longest or candidates.length == max_length:
            break
        candidates = miner.hopefuls(
            candidates.length, frequent.where("is_longest").drop("is_longest")
        )
    return union_all(levels)


def _validate_max_gap(max_gap: int) -> None:
    if max_gap < 1:
        raise ValueError(f"a gap limit must be at least 1, got {max_gap}")


def _compute_exact_supports(
    blocks: Blocks, candidates: ViableCandidates, max_gap: int
) -> DataFrame:
    """Compute exact supports. Single-element patterns have no gaps, so the support counted by the search is reused."""
    rows = candidates.rows
    has_gaps = P.n_elements() > 1
    scores = [
        _score_whole_sequences(
            blocks, rows.where(has_gaps), [max_gap], candidates.n_bytes
        )
    ]
    if blocks.split is not None:
        unresolved = rows.where(has_gaps | (F.col("slack") > 0))
        scores.append(
            _score_split_sequences(
                blocks.only_split(), unresolved, [max_gap], candidates.n_bytes
            )
        )
    single_element_supports = rows.where(~has_gaps).select("pattern", "support")
    return sum_partial_supports(
        single_element_supports.union(union_all(scores).select("pattern", "prob"))
    )


def _score_blocks(
    blocks: Blocks, patterns: DataFrame, max_gaps: list[int], n_bytes: int
) -> Blocks:
    kernel = partial(gaps.run_probabilities, max_gaps=max_gaps)
    return match_patterns(blocks, patterns, kernel, SCORE_SCHEMA, n_bytes=n_bytes)


def _score_whole_sequences(
    blocks: Blocks, patterns: DataFrame, max_gaps: list[int], n_bytes: int
) -> DataFrame:
    return _score_blocks(blocks.only_whole(), patterns, max_gaps, n_bytes).whole.drop(
        "block"
    )


def _score_split_sequences(
    blocks: Blocks, patterns: DataFrame, max_gaps: list[int], n_bytes: int
) -> DataFrame:
    """Score runs that span blocks.

    Occurrences within different blocks are independent. Single-element patterns have no cross-block occurrences,
    and in a long sequence the within-block ones often give a longer pattern probability 1 already. The remaining
    runs are split into independent segments, most of which lie within one cell (a range of eids).
    """
    run_keys = [*blocks.keys, "pattern"]
    keys = [*run_keys, "max_gap"]
    within_block = (
        _score_blocks(blocks, patterns, max_gaps, n_bytes)
        .split.groupBy(*keys)
        .agg(at_least_one().alias("prob"))
    )
    within_block = within_block.withColumn(
        "is_decided", (F.col("prob") >= 1) | (P.n_elements() == 1)
    )
    within_block, (n_unresolved,) = materialize_with_aggregates(
        within_block, n_open="count_if(NOT is_decided)"
    )
    resolved = within_block.where("is_decided").select(*keys, "prob")
    unresolved = within_block.where("NOT is_decided").select(*keys)
    if not n_unresolved:
        return resolved
    unresolved = prepare_join_side(
        unresolved.join(score_blocks(blocks, unresolved), run_keys, "left_semi")
    )
    if unresolved.isEmpty():
        return resolved
    cells = _split_runs_into_cells(
        match_patterns(blocks, unresolved).split.join(unresolved, run_keys), keys
    )
    segment_scores = [
        cells,
        _follow(_find_cross_cell_pieces(cells, keys), [*keys, "piece"]),
    ]
    combined = (
        union_all(part.select(*keys, "prob") for part in segment_scores)
        .groupBy(*keys)
        .agg(at_least_one().alias("prob"))
    )
    return resolved.unionByName(combined)


def _split_runs_into_cells(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Partition runs by eid range into cells that overlap their neighbours; see :func:`gaps.split_cells`."""
    span_sql = f"bigint(max_gap) * ({N_ELEMENTS_SQL} - 1) AS span"
    steps = runs.selectExpr(
        *keys,
        span_sql,
        f"8 * span + {Limits.of(runs.sparkSession).block_events} AS width",
        "steps",
    )
    cell_range_sql = "sequence(coalesce(try_add(s.eid, -span), s.eid) div width, coalesce(try_add(s.eid, span), s.eid) div width)"
    replicated = steps.selectExpr(
        "*",
        f"explode(array_distinct(flatten(transform(steps, s -> {cell_range_sql})))) AS cell",
    )
    replicated = replicated.withColumn(
        "steps", F.expr(f"filter(steps, s -> array_contains({cell_range_sql}, cell))")
    )
    cell_keys = [*keys, "width", "cell"]
    cells = (
        spread(replicated, cell_keys)
        .groupBy(*cell_keys)
        .agg(F.expr("flatten(sort_array(collect_list(steps))) AS steps"))
    )
    cells = cells.withColumn(
        "own", F.expr("filter(steps.eid, eid -> eid div width = cell)")
    ).where("size(own) > 0")
    cells = cells.withColumn(
        "own", F.expr("struct(array_min(own) AS first, array_max(own) AS last)")
    )
    output_schema = (
        f"prob double, head {RELEVANT_STEPS_TYPE}, tail {RELEVANT_STEPS_TYPE}"
    )
    return materialize(
        map_batches(
            cells, [*keys, "cell"], ["steps", "own"], gaps.split_cells, output_schema
        )
    )


def _find_cross_cell_pieces(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Return the ``steps`` per ``cell`` of each cross-cell segment, identified in ``piece`` by its starting cell."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_starts = cells.select(
        *keys,
        "cell",
        F.max(F.expr("IF(size(tail) > 0, cell, NULL)"))
        .over(preceding_window)
        .alias("piece"),
    )
    heads = cells.join(segment_starts, [*keys, "cell"]).selectExpr(
        *keys, "piece", "cell", "head AS steps"
    )
    tails = cells.selectExpr(*keys, "cell AS piece", "cell", "tail AS steps")
    return heads.union(tails).where("size(steps) > 0")


def _follow(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Score each segment by processing its cells in bounded batches, materializing its state between batches."""
    cells_per_batch = Limits.of(cells.sparkSession).fan_in
    initial_state_sql = (
        "array(struct(cast(array() AS array<bigint>) AS until, 1D AS weight))"
    )
    states, finished = None, []
    while True:
        batch = (
            top_per_group(spread(cells, keys), keys, ["cell"], cells_per_batch + 1)
            .groupBy(*keys)
            .agg(
                F.expr(
                    f"flatten(sort_array(collect_list(IF(place <= {cells_per_batch}, steps, NULL)))) AS steps"
                ),
                F.expr(f"max(IF(place > {cells_per_batch}, cell, NULL)) AS next_cell"),
            )
        )
        if states is None:
            batch = batch.selectExpr(
                "*", "0D AS prob", f"{initial_state_sql} AS waiting"
            )
        else:
            batch = batch.join(states.drop("next_cell"), keys)
        updated = map_batches(
            batch,
            [*keys, "next_cell"],
            ["prob", "waiting", "steps"],
            gaps.continue_pieces,
            STATE_SCHEMA,
        )
        is_unfinished = "next_cell IS NOT NULL AND size(waiting) > 0"
        updated, (n_unfinished,) = materialize_with_aggregates(
            updated, n=f"count_if({is_unfinished})"
        )
        finished.append(updated.where(f"NOT ({is_unfinished})").select(*keys, "prob"))
        if not n_unfinished:
            return union_all(finished)
        states = updated.where(is_unfinished)
        remaining = cells.join(
            prepare_join_side(states.select(*keys, "next_cell")), keys
        ).where("cell >= next_cell")
        cells = materialize(remaining.drop("next_cell"))
