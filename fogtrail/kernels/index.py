"""Kernels that join stored occurrence lists to build the lists for the next pattern length."""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fogtrail.kernels.lattice import Lattice, build_lattice
from fogtrail.kernels.occurrences import Occurrences, ParentOccurrences
from fogtrail.kernels.scans import (
    build_index_rows,
    compute_partial_sums,
    build_start_lists,
)
from fogtrail.kernels.segments import Batches, with_columns

# Number of occurrence lists to buffer before joining, so that more terms are summed at once.
GATHERED_LISTS = 1 << 16


def extension_supports(
    batches: Batches, keys: Sequence[str], by: Sequence[str], allow_repeats: bool
) -> Batches:
    """Yield partial ``(pattern, support)`` sums for all child patterns. Input patterns must have the same length."""
    for batch, group_ids in rebatch_by_group(batches, keys):
        encoded = pc.dictionary_encode(batch["pattern"])
        patterns = encoded.dictionary.to_pylist()
        lattice, member_ids = build_lattice(patterns)
        length = len(lattice.codes)
        code_idx = np.array([member_ids[pattern] for pattern in patterns])[
            encoded.indices.to_numpy()
        ] - lattice.offset(length)
        parents, _ = _read(batch["starts"], group_ids, lattice.codes[-1][code_idx])
        children = ParentOccurrences(parents).all_children(
            lattice, length + 1, allow_repeats
        )
        yield from compute_partial_sums(batch.select(by), lattice, length + 1, children)


def advance(
    batches: Batches,
    keys: Sequence[str],
    lattice: Lattice,
    members: pa.Array,
    names: pa.Array,
) -> Batches:
    """Join parent occurrence lists to yield ``(pattern, starts)`` for the ``members`` with an entry in ``names``."""
    for batch, group_ids in rebatch_by_group(batches, keys):
        member_ids = pc.index_in(batch["pattern"], members).fill_null(-1).to_numpy()
        for length, codes in enumerate(lattice.codes[:-1], 1):
            code_idx = member_ids - lattice.offset(length)
            row_idx = np.flatnonzero((code_idx >= 0) & (code_idx < len(codes)))
            parents, eids = _read(
                batch["starts"].take(row_idx),
                group_ids[row_idx],
                codes[code_idx[row_idx]],
            )
            for children in ParentOccurrences(parents).listed_children(
                lattice, length + 1
            ):
                patterns = names.take(lattice.members(length + 1, children.code))
                yield build_index_rows(
                    batch.drop_columns(["pattern", "starts"]), children, patterns, eids
                )


def join_rows(batches: Batches) -> Batches:
    """Join parent lists into each child's ``starts``. ``carry`` is the right parent's probability in later blocks."""
    for batch in batches:
        parent_starts = pa.concat_arrays(
            [batch["left_starts"], batch["right_starts"].drop_null()]
        )
        row_idx = np.arange(len(batch))
        parents, eids = _read(
            parent_starts, np.arange(len(parent_starts)), np.arange(len(parent_starts))
        )
        has_right = batch["right_starts"].is_valid().to_numpy(zero_copy_only=False)
        right_idx = np.where(has_right, len(batch) + np.cumsum(has_right) - 1, -1)
        children = ParentOccurrences(parents).join(
            row_idx,
            right_idx,
            batch["gap"].to_numpy(),
            row_idx,
            batch["carry"].to_numpy(),
        )
        rows = batch.drop_columns(["left_starts", "right_starts", "gap", "carry"]).take(
            children.block
        )
        yield with_columns(rows, starts=build_start_lists(children, eids))


def refold(batches: Batches) -> Batches:
    """Recompute each row's ``starts`` to account for ``carry``, the pattern's probability in later blocks."""
    for batch in batches:
        row_idx = np.arange(len(batch))
        old, eids = _read(batch["starts"], row_idx, row_idx)
        new = Occurrences.folded(
            row_idx,
            row_idx,
            old.bounds,
            old.event,
            old.prob,
            old.rest_prob,
            batch["carry"].to_numpy(),
        )
        yield with_columns(
            batch.drop_columns(["starts", "carry"]), starts=build_start_lists(new, eids)
        )


def _read(
    starts: pa.ListArray, block: np.ndarray, code: np.ndarray
) -> tuple[Occurrences, np.ndarray]:
    """Convert ``starts`` to occurrences whose events are indices into the returned array of distinct eids."""
    eid, *probs = (column.to_numpy() for column in starts.flatten().flatten())
    eids, event_idx = np.unique(eid, return_inverse=True)
    return (
        Occurrences(
            block,
            code,
            np.append(0, np.cumsum(starts.value_lengths().to_numpy())),
            event_idx,
            *probs,
        ),
        eids,
    )


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows already grouped by ``keys`` so that no group spans two batches.

    Yields each batch with a group ID per row: the index of the first row in its group.
    """

    def find_group_starts(batch: pa.RecordBatch) -> np.ndarray:
        key_changed = functools.reduce(
            pc.or_, (pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys)
        )
        return np.maximum.accumulate(
            np.arange(len(batch))
            * np.append(True, key_changed.to_numpy(zero_copy_only=False))
        )

    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        pending.append(batch)
        if sum(map(len, pending)) >= GATHERED_LISTS:
            combined = pa.concat_batches(pending)
            group_starts = find_group_starts(combined)
            pending = [combined[group_starts[-1] :]]
            if group_starts[-1]:
                yield combined[: group_starts[-1]], group_starts[: group_starts[-1]]
    if pending:
        combined = pa.concat_batches(pending)
        yield combined, find_group_starts(combined)
