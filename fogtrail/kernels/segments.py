"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array."""

from __future__ import annotations

import functools
import gc
import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

# Threshold above the number of objects Python freezes by default and below the number any worker has imported.
IMPORTED_OBJECTS = 10_000


def in_worker(task: Callable[[Batches], Batches], batches: Batches) -> Batches:
    """Exclude the worker's imported objects from garbage collection, then run ``task``.

    Spark runs GC after every task, and traversing the pandas and PyArrow objects takes longer than a short task.
    """
    if gc.get_freeze_count() < IMPORTED_OBJECTS:
        gc.freeze()
    return task(batches)


def parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each value in the flattened ``lists``."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def expand_ranges(
    begin: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ranges ``[begin, begin + count)`` and return ``(range_indices, values)``."""
    return np.repeat(np.arange(len(count)), count), spans(begin, count)


def spans(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Return the values of :func:`expand_ranges` without the range indices."""
    shifts = np.repeat(begin - np.cumsum(count) + count, count)
    return np.arange(len(shifts)) + shifts


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal non-negative values, followed by the total length."""
    return np.append(np.flatnonzero(np.diff(values, prepend=-1) != 0), len(values))


def slice_by_cost(cost: np.ndarray, budget: float) -> Iterator[slice]:
    """Split indices into consecutive slices whose total cost exceeds ``budget`` by at most one element's cost."""
    offsets = run_offsets((np.cumsum(cost) - cost) // max(budget, 1))
    return map(slice, offsets[:-1], offsets[1:])


def fold_backward(
    terms: np.ndarray, coeffs: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Solve the recurrence ``x[i] = terms[i] + coeffs[i] * x[i + 1]`` within each list by recursive doubling."""
    x, coeffs = terms.copy(), coeffs.copy()
    coeffs[bounds[1:] - 1] = 0
    stride = 1
    # Whole-array updates are cheaper while many entries are pending; the last few are updated by index.
    while 8 * np.count_nonzero(coeffs > 0) > len(coeffs):
        x[:-stride] += coeffs[:-stride] * x[stride:]
        coeffs[:-stride] = coeffs[:-stride] * coeffs[stride:]
        stride *= 2
    pending = np.flatnonzero(coeffs > 0)
    while pending.size:
        factor = coeffs[pending]
        next_idx = pending + stride
        x[pending] += factor * x[next_idx]
        coeffs[pending] = factor = factor * coeffs[next_idx]
        pending, stride = pending[factor > 0], 2 * stride
    return x


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)


def to_padded_matrix(lists: pa.ListArray, width: int, fill_value) -> np.ndarray:
    """Return a matrix with one row per list, right-padded to ``width`` with ``fill_value``."""
    lengths = lists.value_lengths().to_numpy()
    matrix = np.full((len(lists), width), fill_value)
    matrix[expand_ranges(np.zeros_like(lengths), lengths)] = lists.flatten().to_numpy(
        zero_copy_only=False
    )
    return matrix


def find_equal_ranges(
    keys: np.ndarray, probe_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order of ``keys``, plus each probe key's start offset and match count in the sorted keys."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    begin = np.searchsorted(sorted_keys, probe_keys)
    return order, begin, np.searchsorted(sorted_keys, probe_keys, side="right") - begin


def build_membership_filter(keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build an approximate membership test for ``keys``. It allows false positives but is far faster than a search."""
    flags = np.zeros(16 << len(keys).bit_length(), bool)
    flags[keys & len(flags) - 1] = True
    return lambda values: flags[values & len(flags) - 1]


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def with_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


class SparseProbabilities(NamedTuple):
    """A sparse probability vector that stores its positive entries, sorted by ``member``."""

    member: np.ndarray
    prob: np.ndarray

    @classmethod
    def each_of(cls, lists: pa.ListArray) -> Iterator[SparseProbabilities]:
        ends = np.cumsum(lists.value_lengths().to_numpy())
        return map(
            cls,
            *(
                np.split(column.to_numpy(), ends)[:-1]
                for column in lists.flatten().flatten()
            ),
        )

    def at(self, members: np.ndarray) -> np.ndarray:
        pos = np.searchsorted(self.member, members)
        return np.append(self.prob, 0.0)[pos] * (
            np.append(self.member, 0)[pos] == members
        )

    def nested(self, lengths: np.ndarray) -> pa.ListArray:
        return to_list_array(
            to_struct_array(member=self.member.astype(np.int32), prob=self.prob),
            lengths,
        )


def fold_vectors(batches: Batches, combine: Callable, running: bool) -> Batches:
    """Reduce each row's sparse vectors with ``combine``, replacing the ``summaries`` column with ``folded``.

    If ``running`` is true, ``folded`` holds all running totals instead of only the final one.
    """
    for batch in batches:
        folded = []
        for row in batch["summaries"]:
            vectors = SparseProbabilities.each_of(row.values)
            folded += (
                itertools.accumulate(vectors, combine)
                if running
                else [functools.reduce(combine, vectors)]
            )
        vectors = SparseProbabilities(*map(np.concatenate, zip(*folded))).nested(
            [len(total.member) for total in folded]
        )
        lengths = batch["summaries"].value_lengths().to_numpy()
        yield with_columns(
            batch.drop_columns(["summaries"]),
            folded=to_list_array(vectors, lengths) if running else vectors,
        )
