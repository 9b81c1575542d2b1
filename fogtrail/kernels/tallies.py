"""Large-scale sums by integer code. Terms are packed into arrays, since shuffling one row per term costs far more."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from fogtrail.kernels.segments import Batches, run_offsets, to_list_array, expand_ranges

# Number of terms sorted at once, which is also roughly the number of codes per bucket.
TERMS_PER_SORT = 1 << 19

# Maximum number of terms per row, so that a full batch of rows stays small.
TERMS_PER_ROW = 64

# Multiplying by this odd constant modulo 2**64 spreads codes evenly. The modular inverse recovers the code.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))

PACKED_SCHEMA = "bucket bigint, codes array<bigint>, sums array<double>"

Terms = tuple[np.ndarray, np.ndarray]


def pack_partial_sums(terms: Iterable[Terms], n_buckets: int) -> Batches:
    """Pre-aggregate ``(codes, values)`` into ``PACKED_SCHEMA`` rows. A code maps to the same bucket in every task."""

    def pack_chunk(codes: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        hashes, sums = _sum_by_code(codes.view(np.uint64) * HASH_MULTIPLIER, values)
        buckets = ((hashes >> 32) * n_buckets >> 32).view(np.int64)
        row_starts = find_row_starts(buckets, TERMS_PER_ROW)
        lengths = np.diff(row_starts, append=len(sums))
        codes = (hashes * HASH_MULTIPLIER_INVERSE).view(np.int64)
        return pa.record_batch(
            {
                "bucket": buckets[row_starts],
                "codes": to_list_array(codes, lengths),
                "sums": to_list_array(sums, lengths),
            }
        )

    # Unlike a for loop, starmap releases each chunk's arrays before the next chunk is built.
    return itertools.starmap(pack_chunk, _coalesce_chunks(terms))


def merge_partial_sums(batches: Batches, min_support: float) -> Batches:
    """Merge ``PACKED_SCHEMA`` rows into ``(code, support)`` totals, keeping those of at least ``min_support``.

    Rows of the same bucket must be contiguous.
    """
    for _, chunks in itertools.groupby(
        _iter_bucket_chunks(batches), lambda chunk: chunk[0]
    ):
        codes, sums = np.zeros(0, np.int64), np.zeros(0)
        for chunk_codes, chunk_sums in _coalesce_chunks(terms for _, terms in chunks):
            codes, sums = _sum_by_code(
                np.append(codes, chunk_codes), np.append(sums, chunk_sums)
            )
        yield pa.record_batch(
            {"code": codes[sums >= min_support], "support": sums[sums >= min_support]}
        )


def find_row_starts(buckets: np.ndarray, max_per_row: int) -> np.ndarray:
    """Return the start offsets of rows that each hold at most ``max_per_row`` consecutive entries of one bucket."""
    offsets = run_offsets(buckets)
    run_idx, row_idx = expand_ranges(
        np.zeros(len(offsets) - 1, int), -(-np.diff(offsets) // max_per_row)
    )
    return offsets[run_idx] + row_idx * max_per_row


def _iter_bucket_chunks(batches: Batches) -> Iterator[tuple[int, Terms]]:
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        for start, end in itertools.pairwise(run_offsets(buckets)):
            yield buckets[start], tuple(
                batch[name][start:end].flatten().to_numpy()
                for name in ("codes", "sums")
            )


def _coalesce_chunks(terms: Iterable[Terms]) -> Iterator[Terms]:
    pending, n_pending = [], 0
    for chunk in terms:
        pending.append(chunk)
        n_pending += len(chunk[0])
        if n_pending >= TERMS_PER_SORT:
            combined = tuple(map(np.concatenate, zip(*pending)))
            pending = []
            n_pending = 0
            yield combined
    if n_pending:
        yield tuple(map(np.concatenate, zip(*pending)))


def _sum_by_code(codes: np.ndarray, values: np.ndarray) -> Terms:
    order = np.argsort(codes)
    codes = codes[order]
    group_starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[group_starts], np.add.reduceat(values[order], group_starts)
