"""Joint occurrence probabilities of two patterns over the same events, for all pairs of runs in a sequence.

Slot ``(i, j)`` of a pair's state is the probability that ``i`` elements of the left pattern and ``j`` of the
right pattern have occurred. The slots of all pairs are stored in one array and updated together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fogtrail.kernels.index import rebatch_by_group
from fogtrail.kernels.segments import (
    Batches,
    to_padded_matrix,
    to_list_array,
    parent_indices,
    expand_ranges,
    slice_by_cost,
    with_columns,
)

# Per-slice budgets for the pairs generated and for the steps and slots held in memory.
PAIRS_PER_SLICE = 1 << 19
CELLS_PER_SLICE = 1 << 21


def pair_sums(batches: Batches, keys: Sequence[str]) -> Batches:
    """Yield partial ``(left_pattern, right_pattern, prob)`` sums.

    The input runs must cover whole sequences and be sorted by ``keys`` and pattern.
    """
    for batch, group_start in rebatch_by_group(batches, keys):
        runs = _Runs(batch)
        run_idx = np.arange(len(batch))
        marginal_prob = runs.both_occur(run_idx, run_idx)
        encoded = pc.dictionary_encode(batch["pattern"])
        names = encoded.dictionary
        code = encoded.indices.to_numpy().astype(np.int64)
        for left, right in _iter_group_pairs(group_start):
            # Patterns that share no event are independent.
            prob = marginal_prob[left] * marginal_prob[right]
            maybe_dependent = np.flatnonzero(
                (runs.signature[left] & runs.signature[right] != 0) & (prob > 0)
            )
            prob[maybe_dependent] = runs.both_occur(
                left[maybe_dependent], right[maybe_dependent]
            )
            pairs, pair = np.unique(
                code[left] * len(names) + code[right], return_inverse=True
            )
            columns = [
                *map(names.take, np.divmod(pairs, len(names))),
                np.bincount(pair, prob).astype(float),
            ]
            yield pa.record_batch(columns, ["left_pattern", "right_pattern", "prob"])


def pair_transfers(batches: Batches, keys: Sequence[str]) -> Batches:
    """Yield the ``size`` and transfer ``matrix`` of each pair in a ``block``, from runs sorted by ``keys`` and pattern.

    A run is paired with the runs whose ``tile`` equals its ``partner``. Block 0 always starts in slot 0, so only
    its first matrix row is computed.
    """
    for batch, group_start in rebatch_by_group(batches, keys):
        runs = _Runs(batch)
        passthrough = batch.drop_columns(
            ["meeting", "tile", "partner", "pattern", "steps"]
        )
        tile, partner, block = (
            batch[name].to_numpy() for name in ("tile", "partner", "block")
        )
        for left, right in _iter_group_pairs(group_start):
            left, right = (side[partner[left] == tile[right]] for side in (left, right))
            size = runs.n_stages[left] * runs.n_stages[right]
            n_rows = np.where(block[left] == 0, 1, size)
            for pair, states in runs.follow(left, right, n_rows):
                matrix = np.zeros((size[pair] ** 2).sum())
                n_cells = size[pair] ** 2
                matrix[
                    expand_ranges(np.cumsum(n_cells) - n_cells, (n_rows * size)[pair])[
                        1
                    ]
                ] = states
                yield with_columns(
                    passthrough.take(left[pair]),
                    left_pattern=batch["pattern"].take(left[pair]),
                    right_pattern=batch["pattern"].take(right[pair]),
                    size=size[pair].astype(np.int32),
                    matrix=to_list_array(
                        to_list_array(matrix, np.repeat(size[pair], size[pair])),
                        size[pair],
                    ),
                )


def _iter_group_pairs(
    group_start: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row with all preceding rows in its group, given the start index of each row's group."""
    n_preceding = np.arange(len(group_start)) - group_start
    for part in slice_by_cost(n_preceding, PAIRS_PER_SLICE):
        right, left = expand_ranges(group_start[part], n_preceding[part])
        yield left, right + part.start


class _Runs:
    def __init__(self, batch: pa.RecordBatch) -> None:
        eid, prob, hits = batch["steps"].flatten().flatten()
        self.n_stages = (
            pc.count_substring(batch["pattern"], "|").to_numpy().astype(np.int64) + 2
        )
        self._n_steps = batch["steps"].value_lengths().to_numpy()
        self._first_step = np.cumsum(self._n_steps) - self._n_steps
        self._prob = prob.to_numpy()
        self._event = np.unique(eid.to_numpy(), return_inverse=True)[1]
        # Entry (s, i) is true if step s transitions into stage i. The last row is a sentinel for events outside a run.
        self._enters = np.pad(
            to_padded_matrix(hits, self.n_stages.max() - 1, False), ((0, 1), (1, 0))
        )
        self.signature = np.zeros(len(batch), np.int64)
        np.bitwise_or.at(
            self.signature, parent_indices(batch["steps"]), 1 << self._event % 63
        )

    def both_occur(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        prob = np.zeros(len(left))
        for pair, states in self.follow(left, right, np.ones_like(left)):
            prob[pair] = states[
                np.cumsum(self.n_stages[left[pair]] * self.n_stages[right[pair]]) - 1
            ]
        return np.minimum(prob, 1.0)

    def follow(
        self, left: np.ndarray, right: np.ndarray, n_rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of pair indices with their flattened final states, starting from each of the first ``n_rows`` slots."""
        n_steps = self._n_steps[left] + self._n_steps[right]
        size = self.n_stages[left] * self.n_stages[right]
        by_length = np.argsort(-n_steps)
        for part in slice_by_cost((n_steps + size**2)[by_length], CELLS_PER_SLICE):
            pair = by_length[part]
            yield pair, self._follow(left[pair], right[pair], n_rows[pair])

    def _follow(
        self, left: np.ndarray, right: np.ndarray, n_rows: np.ndarray
    ) -> np.ndarray:
        n_steps, prob, (left_idx, right_idx) = self._merge(left, right)
        size = self.n_stages[left] * self.n_stages[right]
        pair, cell = expand_ranges(np.zeros_like(size), n_rows * size)
        # Sort by descending step count so that the slots with steps remaining always form a prefix.
        order = np.argsort(-n_steps[pair], kind="stable")
        pair, (row, slot) = pair[order], np.divmod(cell[order], size[pair[order]])
        stride = self.n_stages[left][pair]
        first_step = (np.cumsum(n_steps) - n_steps)[pair]
        (j, i), state, state_idx = (
            np.divmod(slot, stride),
            (row == slot).astype(float),
            np.arange(len(pair)),
        )
        transitions, left_idx, right_idx = self._enters.ravel(), *(
            idx * self._enters.shape[1] for idx in (left_idx, right_idx)
        )
        for position, n in enumerate(
            np.searchsorted(-n_steps[pair], -np.arange(n_steps.max())).tolist()
        ):
            step = first_step[:n] + position
            source = (
                state_idx[:n]
                - transitions[left_idx[step] + i[:n]]
                - stride[:n] * transitions[right_idx[step] + j[:n]]
            )
            state[:n] += prob[step] * (state[source] - state[:n])
        return state[np.argsort(order)]

    def _merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
        """Merge each pair's events and return their count, their probabilities and their step index on each side."""
        (a, a_step), (b, b_step) = (
            expand_ranges(self._first_step[side], self._n_steps[side])
            for side in (left, right)
        )
        step = np.append(a_step, b_step)
        n_events = len(self._event)
        merged, inverse = np.unique(
            np.append(a, b) * n_events + self._event[step], return_inverse=True
        )
        prob = np.empty(len(merged))
        steps = np.full((2, len(merged)), n_events)
        prob[inverse], steps[np.repeat([0, 1], [len(a), len(b)]), inverse] = (
            self._prob[step],
            step,
        )
        return np.bincount(merged // max(n_events, 1), minlength=len(left)), prob, steps
