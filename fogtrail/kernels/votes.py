"""Local aggregation of weighted votes, so that only the top N per history are shuffled."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from fogtrail.kernels.segments import parent_indices, expand_ranges, slice_by_cost

# Number of terms and sums held in memory at once.
VOTES_PER_SLICE = 1 << 17

# Votes are compared at this many decimal places, so that summation order cannot affect tie-breaking.
VOTE_DECIMALS = 9


def select_top_votes(
    histories: pa.Table, successors: pa.Table, keys: Sequence[str], n: int
) -> pa.Table:
    """Return ``keys``, ``code`` and ``vote`` for each history's top ``n`` positive votes. Smaller codes win ties.

    ``entries`` holds ``(source, weight)`` in ``histories``, and ``(code, rate)`` per ``source`` in ``successors``.
    """
    empty = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    top_votes = (
        _iter_top_votes(histories, successors.sort_by("source"), n)
        if len(histories) and len(successors)
        else ()
    )
    history_idx, code, vote = map(np.concatenate, zip(empty, *top_votes))
    return pa.table(
        {key: histories[key].take(history_idx) for key in keys}
        | {"code": code, "vote": vote}
    )


def _iter_top_votes(
    histories: pa.Table, successors: pa.Table, n: int
) -> Iterator[tuple[np.ndarray, ...]]:
    history_entries, successor_entries = (
        table["entries"].combine_chunks() for table in (histories, successors)
    )
    source, weight, target, rate = (
        field.to_numpy()
        for entries in (history_entries, successor_entries)
        for field in entries.flatten().flatten()
    )
    history_offsets, successor_offsets = (
        np.append(0, np.cumsum(entries.value_lengths().to_numpy()))
        for entries in (history_entries, successor_entries)
    )
    start, end = (
        successor_offsets[
            np.searchsorted(successors["source"].to_numpy(), source, side)
        ]
        for side in ("left", "right")
    )
    targets, col_idx = np.unique(target, return_inverse=True)
    history_idx = parent_indices(history_entries)
    n_terms = end - start
    n_targets = len(targets)
    for chunk in slice_by_cost(
        np.bincount(history_idx, n_terms, len(history_entries)) + n_targets,
        VOTES_PER_SLICE,
    ):
        entry_slice = slice(history_offsets[chunk.start], history_offsets[chunk.stop])
        row_idx = np.arange(chunk.stop - chunk.start)
        entry_idx, successor_idx = expand_ranges(
            start[entry_slice], n_terms[entry_slice]
        )
        flat_idx = ((history_idx[entry_slice] - chunk.start) * n_targets)[
            entry_idx
        ] + col_idx[successor_idx]
        votes = np.bincount(
            flat_idx,
            weight[entry_slice][entry_idx] * rate[successor_idx],
            len(row_idx) * n_targets,
        ).reshape(-1, n_targets)
        rounded = np.floor(votes * 10**VOTE_DECIMALS + 0.5)
        for _ in range(min(n, n_targets)):
            best_col = rounded.argmax(axis=1)
            positive_rows = np.flatnonzero(rounded[row_idx, best_col] > 0)
            yield positive_rows + chunk.start, targets[best_col[positive_rows]], votes[
                positive_rows, best_col[positive_rows]
            ]
            rounded[row_idx, best_col] = 0
