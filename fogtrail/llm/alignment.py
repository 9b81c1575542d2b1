"""Vectorized banded edit distance for batches of symbol sequence pairs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

UNREACHABLE = 1 << 30
CELLS_PER_BATCH = 1 << 18
ROWS_PER_CHECK = 128


class Spans(NamedTuple):
    """Sequences stored in a flat array. Sequence ``i`` is ``symbols[starts[i]:starts[i] + lengths[i]]``."""

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, offsets: np.ndarray) -> Spans:
        return cls(symbols, offsets[:-1], np.diff(offsets))

    def take(self, indices: np.ndarray) -> Spans:
        return Spans(self.symbols, self.starts[indices], self.lengths[indices])


def banded_edit_distance(
    patterns: Spans,
    texts: Spans,
    first_diagonal: np.ndarray,
    width: int,
    inside: bool,
    max_edits: np.ndarray | None = None,
) -> np.ndarray:
    """Return the edit distance from each pattern to its text or, with ``inside``, to its closest substring.

    Only ``width`` diagonals are computed, where a diagonal is a text position minus a pattern position. The result
    is an upper bound, and is exact if an optimal alignment stays within the band. A pair may be terminated early
    once every cell in its band exceeds its entry in ``max_edits``.
    """
    distances = np.empty(len(first_diagonal), np.int64)
    max_edits = np.full(len(distances), UNREACHABLE) if max_edits is None else max_edits
    longest_first = np.argsort(-patterns.lengths)
    batch_size = max(1, CELLS_PER_BATCH // width)
    for start in range(0, len(distances), batch_size):
        rows = longest_first[start : start + batch_size]
        columns = first_diagonal[rows, None] + np.arange(width)
        distances[rows] = _fill_band(
            patterns.take(rows), texts.take(rows), columns, inside, max_edits[rows]
        )
    return distances


def _fill_band(
    patterns: Spans,
    texts: Spans,
    columns: np.ndarray,
    inside: bool,
    max_edits: np.ndarray,
) -> np.ndarray:
    # Each cell stores the distance minus its band offset, so insertions reduce to a cumulative minimum.
    band_offsets = np.arange(columns.shape[1])
    cells = (
        np.where(columns < 0, UNREACHABLE, 0 if inside else columns) - band_offsets
    ).astype(np.int32)
    symbols = texts.symbols if len(texts.symbols) else np.zeros(1, texts.symbols.dtype)
    text_idx = texts.starts[:, None] + columns
    pattern_idx = patterns.starts[:, None]
    active_counts = np.searchsorted(-patterns.lengths, -np.arange(patterns.lengths[0]))
    for row, n in enumerate(active_counts.tolist()):
        best = cells[:n] + (
            symbols.take(text_idx[:n] + row, mode="clip")
            != patterns.symbols[row:][pattern_idx[:n]]
        )
        np.minimum(best[:, :-1], cells[:n, 1:] + 2, out=best[:, :-1])
        np.minimum.accumulate(best, axis=1, out=cells[:n])
        if (
            row % ROWS_PER_CHECK == 0
            and ((cells[:n] + band_offsets).min(axis=1) > max_edits[:n]).all()
        ):
            cells[:n] = UNREACHABLE
            break
    overhang = columns + (patterns.lengths - texts.lengths)[:, None]
    return np.where(
        overhang <= 0 if inside else overhang == 0, cells + band_offsets, UNREACHABLE
    ).min(axis=1)


def within_edit_distance(
    left: Spans, right: Spans, max_edits: np.ndarray
) -> np.ndarray:
    """Check whether each pair is within ``max_edits``, widening the band until conclusive (Ukkonen, 1985)."""
    length_diff = right.lengths - left.lengths
    is_within = np.zeros(len(length_diff), bool)
    is_pending = np.abs(length_diff) <= max_edits
    width = 16
    while is_pending.any():
        rows = np.flatnonzero(is_pending & (np.abs(length_diff) < width))
        first_diagonal = (length_diff[rows] - width) // 2 + 1
        distances = banded_edit_distance(
            left.take(rows),
            right.take(rows),
            first_diagonal,
            width,
            False,
            max_edits[rows],
        )
        is_within[rows] = distances <= max_edits[rows]
        is_pending[rows] = ~is_within[rows] & (width < max_edits[rows] + 2)
        width = min(4 * width, max_edits[is_pending].max(initial=0) + 2)
    return is_within
