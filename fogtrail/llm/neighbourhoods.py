"""Find words one edit apart by neighbourhood generation over a reduced alphabet (Boytsov, 2011).

A word has about ``2 * length * alphabet`` neighbours, far too many over all of Unicode. Hashing letters to a small
alphabet cuts that number without losing matches: words one edit apart have reduced forms at most one edit apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fogtrail.llm.alignment import Spans
from fogtrail.llm.arrays import (
    GOLDEN_64,
    flatten_bytes,
    mix64,
    offsets_of,
    parent_indices,
    pack,
    expand_ranges,
    run_offsets,
)

SYMBOLS_PER_BATCH = 1 << 16
LETTERS_PER_BATCH = 1 << 22


def to_code_points(words: pa.Array) -> Spans:
    code_points = np.frombuffer(
        flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return Spans.of(code_points, offsets_of(pc.utf8_length(words).to_numpy()))


def reduce_alphabet(code_points: np.ndarray, n_symbols: int) -> np.ndarray:
    """Hash letters to ``1..n_symbols``. The multiplier distributes the consecutive letters of any script evenly."""
    return (
        (code_points.astype(np.uint64) * GOLDEN_64 >> 32) * np.uint64(n_symbols) >> 32
    ) + np.uint64(1)


def reduced_forms(words: pa.Array, n_symbols: int) -> pa.Array:
    """Encode each word in the reduced alphabet, one byte per letter."""
    letters = to_code_points(words)
    return pack(
        reduce_alphabet(letters.symbols, n_symbols).astype(np.uint8),
        offsets_of(letters.lengths),
    )


def generate_candidate_pairs(
    reduced: Spans,
    group_ids: np.ndarray,
    probe_rows: np.ndarray,
    build_rows: np.ndarray,
    n_symbols: int,
    weights: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join the neighbourhoods of ``probe_rows`` to the ``build_rows`` in the same group.

    Pairs are yielded in batches whose probe-side ``weights`` sum to about ``LETTERS_PER_BATCH``.
    """
    salt = mix64(group_ids)
    keys = _PolynomialHashes(reduced.take(build_rows)).whole + salt[build_rows]
    order = np.argsort(keys)
    keys, build_rows = keys[order], build_rows[order]
    shift = np.uint64(64 - min(26, len(keys).bit_length() + 5))
    prefix_filter = np.zeros(1 << 64 - int(shift), bool)
    prefix_filter[keys >> shift] = True
    for batch in _slice_by_weight(reduced.lengths[probe_rows] + 1, SYMBOLS_PER_BATCH):
        rows = probe_rows[batch]
        for probes, probe_keys in _PolynomialHashes(reduced.take(rows)).neighbours(
            n_symbols, salt[rows]
        ):
            candidates = np.flatnonzero(
                prefix_filter.take((probe_keys >> shift).view(np.int64))
            )
            probes = rows[probes[candidates]]
            probe_keys = probe_keys[candidates]
            starts = np.searchsorted(keys, probe_keys)
            counts = np.searchsorted(keys, probe_keys, "right") - starts
            for chunk in _slice_by_weight(counts * weights[probes], LETTERS_PER_BATCH):
                yield np.repeat(probes[chunk], counts[chunk]), build_rows[
                    expand_ranges(starts[chunk], counts[chunk])
                ]


def find_single_edit_positions(words: Spans, candidates: Spans) -> np.ndarray:
    """Return the first differing position of each pair that is exactly one edit apart, and -1 otherwise."""
    min_lengths = np.minimum(words.lengths, candidates.lengths)
    max_lengths = np.maximum(words.lengths, candidates.lengths)
    positions = _common_prefix_length(
        words.symbols, words.starts, candidates.starts, min_lengths
    )
    suffix_lengths = max_lengths - positions - 1
    eligible = np.flatnonzero((suffix_lengths >= 0) & (max_lengths - min_lengths <= 1))
    suffix_starts = (
        (side.starts + side.lengths - suffix_lengths)[eligible]
        for side in (words, candidates)
    )
    is_single_edit = np.zeros(len(positions), bool)
    is_single_edit[eligible] = (
        _common_prefix_length(words.symbols, *suffix_starts, suffix_lengths[eligible])
        == suffix_lengths[eligible]
    )
    return np.where(is_single_edit, positions, -1)


class _PolynomialHashes:
    """Polynomial hashes of short strings. Any neighbour's hash is derived in constant time, regardless of length.

    Symbol ``i`` of a string has weight ``GOLDEN_64 ** (i + 1)``. Each string gets a trailing 0 sentinel, which leaves
    its hash unchanged and provides a position for insertions at the end.
    """

    def __init__(self, strings: Spans) -> None:
        offsets = offsets_of(strings.lengths + 1)
        self._owner = parent_indices(offsets)
        self._symbol = np.zeros(offsets[-1], np.uint64)
        self._symbol[expand_ranges(offsets[:-1], strings.lengths)] = strings.symbols[
            expand_ranges(strings.starts, strings.lengths)
        ]
        powers = np.cumprod(np.full(strings.lengths.max(initial=0) + 1, GOLDEN_64))
        self._weight = powers[expand_ranges(0, strings.lengths + 1)]
        prefix_sums = np.append(np.uint64(0), np.cumsum(self._symbol * self._weight))
        self.whole = np.diff(prefix_sums[offsets])
        self._onward = prefix_sums[offsets[1:]][self._owner] - prefix_sums[:-1]

    def neighbours(
        self, n_symbols: int, salt: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(string index, salted hash)`` for each string and each of its distinct one-edit neighbours."""
        string_ids = self._owner
        symbols = self._symbol
        weights = self._weight
        hashes = self.whole + salt
        prefix = hashes[string_ids] - self._onward
        suffix = self._onward - symbols * weights
        yield np.arange(len(hashes)), hashes
        # Within a run of equal symbols, all deletions give the same string, as do all insertions of that symbol.
        run_ends = np.flatnonzero((symbols != 0) & (symbols != np.roll(symbols, -1)))
        yield string_ids[run_ends], prefix[run_ends] + suffix[run_ends] * np.uint64(
            pow(int(GOLDEN_64), -1, 1 << 64)
        )
        replace_base = prefix + suffix
        insert_base = prefix + self._onward * GOLDEN_64
        for new_symbol in np.arange(1, n_symbols + 1, dtype=np.uint64):
            for base, is_valid in (
                (replace_base, (symbols != new_symbol) & (symbols != 0)),
                (insert_base, symbols != new_symbol),
            ):
                yield string_ids[is_valid], (base + new_symbol * weights)[is_valid]


def _common_prefix_length(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of positions, up to ``max_lengths``, using a doubling window."""
    prefix_lengths, pending, n_compared = (
        max_lengths.copy(),
        np.flatnonzero(max_lengths > 0),
        0,
    )
    while len(pending):
        window = n_compared + np.arange(max(n_compared, 1))
        a, b = (
            symbols.take(side[pending, None] + window, mode="clip")
            for side in (left, right)
        )
        mismatches = a != b
        has_mismatch = mismatches.any(axis=1)
        resolved = pending[has_mismatch]
        n_compared = window[-1] + 1
        prefix_lengths[resolved] = np.minimum(
            window[mismatches[has_mismatch].argmax(axis=1)], max_lengths[resolved]
        )
        pending = pending[~has_mismatch & (max_lengths[pending] > n_compared)]
    return prefix_lengths


def _slice_by_weight(weights: np.ndarray, batch_weight: int) -> Iterator[slice]:
    bounds = run_offsets(offsets_of(weights)[:-1] // batch_weight)
    return map(slice, bounds[:-1], bounds[1:])
