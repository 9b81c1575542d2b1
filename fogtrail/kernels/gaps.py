"""Occurrence probabilities under a maximum gap constraint, computed for a batch of runs.

With a gap constraint, matching depends on when each pattern prefix last ended. Each step is first assigned a
``reach`` per pattern element: the distance to the last step that could extend the occurrence within the gap,
0 for the final element, or -1 if the step is not part of any valid occurrence. A run is split into independent
pieces at boundaries that no reach crosses. The state of a piece is a probability distribution over the eids
after which each prefix expires. State transitions are vectorised across all pieces.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fogtrail.kernels.segments import (
    Batches,
    to_padded_matrix,
    run_offsets,
    to_list_array,
    parent_indices,
    to_struct_array,
    with_columns,
)

# A non-occurrence probability below this cannot change the occurrence probability in double precision.
NEGLIGIBLE_PROBABILITY = 2.0**-54

NEVER = np.iinfo(np.int64).min


class _Steps(NamedTuple):
    run: np.ndarray
    piece: np.ndarray
    eid: np.ndarray
    prob: np.ndarray
    reach: np.ndarray

    def where(self, selection: np.ndarray) -> _Steps:
        return _Steps(*(values[selection] for values in self))


class _States(NamedTuple):
    piece: np.ndarray
    until: np.ndarray
    weight: np.ndarray

    def where(self, selection: np.ndarray) -> _States:
        return _States(*(values[selection] for values in self))


def run_probabilities(batches: Batches, max_gaps: Sequence[int]) -> Batches:
    """For each gap limit, replace ``steps`` with ``max_gap`` and the ``prob`` of an occurrence within that limit."""
    for batch, max_gap in (
        (batch, max_gap) for batch in batches for max_gap in max_gaps
    ):
        batch = with_columns(batch, max_gap=np.full(len(batch), max_gap))
        yield with_columns(
            batch.drop_columns(["steps"]),
            prob=_union_piece_probabilities(_find_relevant_steps(batch), len(batch)),
        )


def split_cells(batches: Batches) -> Batches:
    """Split the ``steps`` in each cell's ``own`` eid range by piece. Other steps belong to neighbouring cells.

    ``prob`` is the occurrence probability over pieces fully inside the cell. ``head`` lists the steps that continue
    a piece from an earlier cell, and ``tail`` those of a piece that starts here and extends into a later cell.
    """
    for batch in batches:
        steps, (first_eid, last_eid) = _find_relevant_steps(batch), (
            eids.to_numpy() for eids in batch["own"].flatten()
        )
        is_earlier, is_later = (
            steps.eid < first_eid[steps.run],
            steps.eid > last_eid[steps.run],
        )
        starts_earlier, ends_later = (
            np.bincount(steps.piece, is_outside)[steps.piece] > 0
            for is_outside in (is_earlier, is_later)
        )

        def collect_cell_steps(mask: np.ndarray) -> pa.ListArray:
            run, _, eid, prob, reach = steps.where(mask & ~is_earlier & ~is_later)
            return to_list_array(
                to_struct_array(eid=eid, prob=prob, reach=_rows(reach)),
                np.bincount(run, minlength=len(batch)),
            )

        prob = _union_piece_probabilities(
            steps.where(~starts_earlier & ~ends_later), len(batch)
        )
        passthrough = batch.drop_columns(["steps", "own"])
        yield with_columns(
            passthrough,
            prob=prob,
            head=collect_cell_steps(starts_earlier),
            tail=collect_cell_steps(ends_later & ~starts_earlier),
        )


def continue_pieces(batches: Batches) -> Batches:
    """Update each piece's ``prob`` and partial match states (``waiting``) with its next ``steps``."""
    for batch in batches:
        piece, (eid, prob, reach) = (
            parent_indices(batch["steps"]),
            batch["steps"].flatten().flatten(),
        )
        expiry, weight = batch["waiting"].flatten().flatten()
        width = max(
            reach.value_lengths().to_numpy().max(),
            expiry.value_lengths().to_numpy().max() + 1,
        )
        steps = _Steps(
            piece,
            piece,
            eid.to_numpy(),
            prob.to_numpy(),
            to_padded_matrix(reach, width, -1),
        )
        match_prob = batch["prob"].to_numpy().copy()
        states = _States(
            parent_indices(batch["waiting"]),
            to_padded_matrix(expiry, width - 1, NEVER),
            weight.to_numpy(),
        )
        states = _follow(steps, states, match_prob)
        partial_matches = to_struct_array(
            until=_rows(states.until), weight=states.weight
        )
        partial_matches = to_list_array(
            partial_matches, np.bincount(states.piece, minlength=len(batch))
        )
        yield with_columns(
            batch.drop_columns(["steps"]), prob=match_prob, waiting=partial_matches
        )


def _union_piece_probabilities(steps: _Steps, n_runs: int) -> np.ndarray:
    piece_starts = run_offsets(steps.piece)[:-1]
    match_prob = np.zeros(len(piece_starts))
    initial_expiry = np.full((len(piece_starts), steps.reach.shape[1] - 1), NEVER)
    _follow(
        steps,
        _States(
            np.arange(len(piece_starts)), initial_expiry, np.ones(len(piece_starts))
        ),
        match_prob,
    )
    with np.errstate(divide="ignore"):
        return 0.0 - np.expm1(
            np.bincount(steps.run[piece_starts], np.log1p(-match_prob), n_runs)
        )


def _follow(steps: _Steps, states: _States, match_prob: np.ndarray) -> _States:
    """Advance each piece's ``states`` through its steps, accumulating complete matches in ``match_prob`` in place."""
    offsets = run_offsets(steps.piece)
    finished = [states.where(slice(0))]
    position = 0
    while len(states.piece):
        piece, expiry, weight = states
        step_idx = offsets[piece] + position
        position = position + 1
        eid = steps.eid[step_idx, None]
        prob = steps.prob[step_idx]
        reach = steps.reach[step_idx]
        expiry = np.where(expiry >= eid, expiry, NEVER)
        extends = reach >= 0
        extends[:, 1:] &= expiry != NEVER
        completes = (extends & (reach == 0)).any(axis=1)
        np.add.at(match_prob, piece, weight * prob * completes)
        absent = _States(piece, expiry, weight * (1 - prob))
        present = _States(
            piece,
            np.where(extends[:, :-1], eid + reach[:, :-1], expiry),
            weight * prob * ~completes,
        )
        states = _merge_states(absent, present)
        states = states.where(
            states.weight > match_prob[states.piece] * NEGLIGIBLE_PROBABILITY / 1024
        )
        is_finished = offsets[states.piece] + position == offsets[states.piece + 1]
        if is_finished.any():
            finished.append(states.where(is_finished))
            states = states.where(~is_finished)
    np.minimum(match_prob, 1.0, out=match_prob)
    return _merge_states(*finished)


def _merge_states(*parts: _States) -> _States:
    """Concatenate states, sort them by piece, and merge duplicates by summing their weights."""
    states = _States(*map(np.concatenate, zip(*parts)))
    piece, expiry, weight = states.where(np.lexsort((*states.until.T, states.piece)))
    is_group_start = np.ones(len(piece), bool)
    is_group_start[1:] = (piece[1:] != piece[:-1]) | (expiry[1:] != expiry[:-1]).any(
        axis=1
    )
    group_starts = np.flatnonzero(is_group_start)
    return _States(
        piece[group_starts], expiry[group_starts], np.add.reduceat(weight, group_starts)
    )


def _rows(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _find_relevant_steps(batch: pa.RecordBatch) -> _Steps:
    """Return the steps that belong to at least one occurrence satisfying the gap constraint."""
    steps = batch["steps"].flatten()
    run = parent_indices(batch["steps"])
    eid = steps.field("eid").to_numpy()
    max_gap = batch["max_gap"].to_numpy()[run]
    widths = steps.field("hits").value_lengths().to_numpy()
    hits = to_padded_matrix(steps.field("hits"), widths.max(initial=1), False)

    # Put all runs on one timeline: run boundaries and eid deltas above every gap limit get the same capped delta.
    delta_cap = int(max_gap.max(initial=0)) + 1
    eid_delta = np.minimum(np.diff(eid, prepend=0).view(np.uint64), delta_cap).astype(
        np.int64
    )
    times = np.cumsum(np.where(np.diff(run, prepend=-1) != 0, delta_cap, eid_delta))
    for i in range(1, hits.shape[1]):
        prev_times = np.append(0, times[hits[:, i - 1]])
        hits[:, i] &= (
            times - prev_times[np.searchsorted(prev_times, times) - 1] <= max_gap
        )
    reach = np.where(hits, 0, -1)
    for i in range(hits.shape[1] - 2, -1, -1):
        next_times = np.append(0, times[reach[:, i + 1] >= 0])
        distance = (
            next_times[np.searchsorted(next_times, times + max_gap, side="right") - 1]
            - times
        )
        reach[:, i] = np.where(
            hits[:, i] & (i < widths - 1),
            np.where(distance > 0, distance, -1),
            reach[:, i],
        )
    max_reached_time = np.maximum.accumulate(np.append(0, times + reach.max(axis=1)))[
        :-1
    ]
    all_steps = _Steps(
        run,
        np.cumsum(max_reached_time < times),
        eid,
        steps.field("prob").to_numpy(),
        reach,
    )
    return all_steps.where((reach >= 0).any(axis=1))
