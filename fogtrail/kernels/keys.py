"""Bucket large volumes of uniformly distributed integer keys by their high bits. Keys are shuffled as raw bytes."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from fogtrail.kernels.segments import Batches, run_offsets
from fogtrail.kernels.tallies import find_row_starts

# Number of keys to sort at once, which is also the approximate maximum bucket size.
SORTED_KEYS = 1 << 20

# Maximum bytes per row, so that a full batch of rows stays small.
ROW_BYTES = 1024

PACKED = "bucket bigint, keys binary"


def pack(parts: Iterable[np.ndarray], low_bits: int, kind: type) -> Batches:
    """Pack unsigned keys into ``PACKED`` rows, bucketed by the bits above ``low_bits`` and truncated to dtype ``kind``.

    At most two copies of each key are kept per chunk, so hot keys do not skew their buckets.
    """
    for chunk in _coalesce_chunks(parts):
        keys = _drop_excess_duplicates(chunk)
        bucket = (keys >> low_bits).view(np.int64)
        truncated = keys.astype(kind, copy=False)
        row_starts = find_row_starts(bucket, ROW_BYTES // truncated.itemsize)
        offsets = (
            np.append(row_starts, len(truncated)).astype(np.int32) * truncated.itemsize
        )
        packed_keys = pa.Array.from_buffers(
            pa.binary(),
            len(row_starts),
            [None, pa.py_buffer(offsets), pa.py_buffer(truncated)],
        )
        yield pa.record_batch({"bucket": bucket[row_starts], "keys": packed_keys})


def group_by_bucket(
    batches: Batches, kind: type
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each bucket with its keys in chunks. The ``PACKED`` rows of each bucket must be contiguous."""
    for bucket, group in itertools.groupby(
        _iter_bucket_chunks(batches, kind), lambda pair: pair[0]
    ):
        yield bucket, _coalesce_chunks(keys for _, keys in group)


def repeated(batches: Batches) -> Batches:
    """Yield each duplicated key in a ``code`` column. Keys must have been packed with 32 low bits."""
    for bucket, chunks in group_by_bucket(batches, np.uint32):
        keys = np.zeros(0, np.uint32)
        for chunk in chunks:
            keys = _drop_excess_duplicates(np.append(keys, chunk))
        yield pa.record_batch(
            {"code": keys[1:][keys[1:] == keys[:-1]].astype(np.int64) | bucket << 32}
        )


def _iter_bucket_chunks(
    batches: Batches, kind: type
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in filter(len, batches):
        bucket = batch["bucket"].to_numpy()
        packed_keys = batch["keys"].cast(pa.large_binary())
        _, offsets, data = packed_keys.buffers()
        offsets = np.frombuffer(offsets, np.int64)[packed_keys.offset :]
        for start, end in itertools.pairwise(run_offsets(bucket)):
            yield int(bucket[start]), np.frombuffer(
                data[offsets[start] : offsets[end]], kind
            )


def _coalesce_chunks(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    pending, n_pending = [], 0
    for part in parts:
        pending.append(part)
        n_pending += len(part)
        if n_pending >= SORTED_KEYS:
            combined = np.concatenate(pending)
            pending = []
            n_pending = 0
            yield combined
    if n_pending:
        yield np.concatenate(pending)


def _drop_excess_duplicates(keys: np.ndarray) -> np.ndarray:
    keys.sort()
    excess_idx = np.flatnonzero(keys[2:] == keys[:-2])
    return np.delete(keys, excess_idx) if len(excess_idx) else keys
