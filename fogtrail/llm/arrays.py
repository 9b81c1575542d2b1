"""Utilities for processing batches of texts as flat NumPy arrays, avoiding per-character and per-word loops.

Throughout this module, ``offsets`` has ``n + 1`` entries for ``n`` texts: text ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers with well-distributed bits: the 32- and 64-bit golden ratio and SplitMix64 finaliser constants.
GOLDEN_32 = np.uint32(0x9E3779B1)
GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian word.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

SLICE_BYTES = 1 << 19

# Per-row overhead added to the text size, so that slices of very short texts are also bounded.
ROW_BYTES = 64


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices of similar size, up to roughly ``target_bytes``. Texts are never split."""
    offsets = offsets_of(pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES)
    n_slices = -(-offsets[-1] // target_bytes)
    return itertools.starmap(
        slice,
        itertools.pairwise(
            run_offsets(offsets[:-1] * n_slices // offsets[-1]).tolist()
        ),
    )


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack(packed: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of :func:`pack` into values and offsets."""
    data, offsets = flatten_bytes(packed)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each range of ``values`` to one binary value, avoiding per-element overhead in Spark."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Serialize like :func:`pack`, but allow ranges to overlap or leave gaps."""
    return pack(values[expand_ranges(starts, ends - starts)], offsets_of(ends - starts))


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the range containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return :func:`parent_indices` for the given positions only."""
    return np.searchsorted(offsets, positions, "right") - 1


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including the first row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    return np.append(run_starts(*columns), len(columns[0]))


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of ``True``, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def is_one_of(data: np.ndarray, members: bytes) -> np.ndarray:
    return translate(data, bytes(byte in members for byte in range(256))).astype(bool)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position, including the end, as a zero-padded little-endian word."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit words."""
    values = values.astype(np.uint64)
    values += GOLDEN_64
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_to_range(hashes: np.ndarray, n: np.ndarray | int) -> np.ndarray:
    """Map 64-bit hashes to ``0..n-1``, preserving order. ``n`` must be below 2**32."""
    return ((hashes >> 32) * np.asarray(n, np.uint64) >> 32).view(np.int64)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the full contents of each span."""
    words = sliding_uint64(data)
    lengths = ends - starts
    hashes = (
        mix64(words[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_words = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_tail_words)
    byte_offsets = 8 * expand_ranges(1, n_tail_words)
    tail_words = (
        words[starts[span_idx] + byte_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - byte_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_words + mix64(byte_offsets)), offsets_of(n_tail_words)[:-1]
    )
    return hashes


def rolling_hash(
    symbols: np.ndarray, window_size: int, base: np.unsignedinteger = GOLDEN_32
) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window, in the dtype of ``base``. The high bits are best mixed."""
    if len(symbols) < window_size:
        return np.zeros(0, base.dtype)
    modulus = 1 << 8 * base.itemsize
    symbol_hashes = symbols.astype(base.dtype) * base
    hashes, length = symbol_hashes, 1
    for bit in f"{window_size:b}"[1:]:
        hashes = (
            hashes[:-length] * base.dtype.type(pow(int(base), length, modulus))
            + hashes[length:]
        )
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * base + symbol_hashes[length:]
            length += 1
    return hashes


def find_in_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the matching ``keys`` and their positions in ``sorted_keys``."""
    positions = np.searchsorted(sorted_keys, keys)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    matched = in_bounds[sorted_keys[positions[in_bounds]] == keys[in_bounds]]
    return matched, positions[matched]
