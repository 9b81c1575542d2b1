"""Sensitivity (swing) of a pattern's occurrence probability to each event of a run.

An event is pivotal exactly when it contains a pattern element such that the earlier events match just the prefix
before that element, and the later events, scanned backward, just the suffix after it. The two sides are
independent, so one forward and one backward pass give the swings of all events.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fogtrail.kernels.segments import (
    Batches,
    fold_backward,
    to_list_array,
    parent_indices,
    slice_by_cost,
    with_columns,
)

# Number of matrix cells (steps x pattern elements) held in memory at once.
CELLS_PER_SLICE = 1 << 21

SIDES = ("earlier", "later")


def step_swings(batches: Batches) -> Batches:
    """Explode each run's ``steps`` into one row of ``eid``, ``prob`` and ``swing`` per step with a non-zero swing.

    If a run is one block of a sequence, ``earlier`` and ``later`` hold the states carried in from the other blocks.
    """
    for runs in _batch_runs_by_size(batches):
        forward, backward = (runs.wait(side, runs.entering(side))[0] for side in SIDES)
        swing = (runs.hits * forward * backward).sum(axis=1)
        step_idx = np.flatnonzero(swing)
        keys = runs.batch.select(
            [name for name in runs.batch.schema.names if name not in ("steps", *SIDES)]
        )
        rows = keys.take(parent_indices(runs.batch["steps"])[step_idx])
        yield with_columns(
            rows,
            eid=runs.eid[step_idx],
            prob=runs.prob[step_idx],
            swing=swing[step_idx],
        )


def with_transfers(batches: Batches) -> Batches:
    """Add each run's forward and backward state transition matrices as ``from_earlier`` and ``from_later``."""
    for runs in _batch_runs_by_size(batches):
        yield with_columns(
            runs.batch, **{f"from_{side}": runs.transfers(side) for side in SIDES}
        )


def _batch_runs_by_size(batches: Batches) -> Iterator[_Runs]:
    """Yield the non-empty runs in bounded batches, grouped by number of pattern elements."""
    for batch in batches:
        n_elements = pc.count_substring(batch["pattern"], "|").to_numpy() + 1
        n_steps = batch["steps"].value_lengths().to_numpy().astype(np.int64)
        for size in np.unique(n_elements).tolist():
            row_idx = np.flatnonzero((n_elements == size) & (n_steps > 0))
            for chunk in slice_by_cost(
                (n_steps[row_idx] + size) * size, CELLS_PER_SLICE
            ):
                yield _Runs(batch.take(row_idx[chunk]), size)


class _Runs:
    """Runs of patterns with ``size`` elements. In state ``k``, exactly ``k`` elements are matched from one side."""

    def __init__(self, batch: pa.RecordBatch, size: int) -> None:
        eid, prob, hits = batch["steps"].flatten().flatten()
        self.batch = batch
        self.size = size
        self.eid = eid.to_numpy()
        self.prob = prob.to_numpy()
        self.hits = hits.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        self._moves = self.hits * self.prob[:, None]
        self._n_steps = batch["steps"].value_lengths().to_numpy()

    def entering(self, side: str) -> np.ndarray:
        if side not in self.batch.schema.names:
            return self._certainly(0)
        return self.batch[side].flatten().to_numpy().reshape(-1, self.size)

    def wait(
        self, side: str, initial_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Propagate ``initial_states`` through each run, starting from ``side``.

        Returns each element's probability of being the next to match at each step, and each run's final state.
        """
        if side == "later":
            step_states, final_states = _propagate_backward(
                self._moves[:, ::-1], self._n_steps, initial_states
            )
            return step_states[:, ::-1], final_states
        step_states, final_states = _propagate_backward(
            self._moves[::-1], self._n_steps[::-1], initial_states[::-1]
        )
        return step_states[::-1], final_states[::-1]

    def transfers(self, side: str) -> pa.ListArray:
        matrices = np.stack(
            [
                self.wait(side, self._certainly(state_idx))[1]
                for state_idx in range(self.size)
            ],
            axis=1,
        )
        sizes = np.full(len(self.batch), self.size)
        return to_list_array(
            to_list_array(matrices.ravel(), np.repeat(sizes, self.size)), sizes
        )

    def _certainly(self, state_idx: int) -> np.ndarray:
        return np.broadcast_to(
            np.arange(self.size) == state_idx, (len(self.batch), self.size)
        )


def _propagate_backward(
    advance_probs: np.ndarray, n_steps: np.ndarray, initial_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Scan each run backward. Step ``i`` advances state ``k`` with probability ``advance_probs[i, k]``."""
    offsets = np.append(0, np.cumsum(n_steps + 1))
    advance_probs = np.insert(advance_probs, np.cumsum(n_steps), 0, axis=0)
    states = np.empty_like(advance_probs)
    inflow = np.zeros(len(advance_probs))
    for state_idx, advance_prob in enumerate(advance_probs.T):
        inflow[offsets[1:] - 1] = initial_states[:, state_idx]
        states[:, state_idx] = fold_backward(inflow, 1 - advance_prob, offsets)
        inflow = advance_prob * np.roll(states[:, state_idx], -1)
    return np.delete(states, offsets[:-1], axis=0), states[offsets[:-1]]
