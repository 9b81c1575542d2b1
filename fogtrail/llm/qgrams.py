"""Approximate passage matching using the q-gram lemma (Jokinen and Ukkonen, 1991).

A passage of ``n`` characters that occurs with ``k`` edits shares at least ``n + 1 - q * (k + 1)`` q-grams
with the text, all on ``k + 1`` adjacent diagonals. Bands with fewer shared q-grams are pruned before alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fogtrail.llm.alignment import Spans, banded_edit_distance
from fogtrail.llm.arrays import (
    flatten_bytes,
    offsets_of,
    parent_indices_at,
    expand_ranges,
    rolling_hash,
    run_offsets,
    run_starts,
)

SPACE = 0x20
HITS_AT_ONCE = 1 << 18

# The lowest code points that take one, two, three and four bytes in UTF-8.
UTF8_WIDTHS_FROM = (0, 0x80, 0x800, 0x10000)


@dataclass(frozen=True)
class MatchRule:
    """Match criteria for leak detection. Case, punctuation and the amount of whitespace are always ignored.

    Attributes:
        passage_chars: Longer items are split into overlapping passages of this length; one matching passage suffices.
        stride: Distance between the starts of consecutive passages.
        edit_rate: Edits allowed per character of a passage.
        q: Length of the q-grams. Affects performance only, not the result.
        min_chars: Items shorter than this must match exactly.
    """

    passage_chars: int = 100
    stride: int = 25
    edit_rate: float = 0.07
    q: int = 10
    min_chars: int = 30

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if (
            min(self.q, self.stride, len(lengths)) < 1
            or self.shared_qgrams(lengths).min() < 1
        ):
            raise ValueError(
                f"a match must leave at least one q-gram intact; lower q or edit_rate in {self}"
            )

    def edits(self, lengths: np.ndarray | int) -> np.ndarray:
        return np.floor(np.multiply(lengths, self.edit_rate) + 1e-9).astype(np.int64)

    def shared_qgrams(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self.q * (self.edits(lengths) + 1)


def fold(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase alphanumeric words joined by single spaces. Return code points and offsets."""
    texts = pc.utf8_lower(texts.fill_null(""))
    code_points = np.frombuffer(
        flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = offsets_of(pc.utf8_length(texts).to_numpy())
    char_map = np.full(int(code_points.max(initial=127)) + 1, SPACE, np.uint32)
    charset = [
        *range(128),
        *np.flatnonzero(np.bincount(code_points[code_points > 127])).tolist(),
    ]
    alnum_codes = [code for code in charset if chr(code).isalnum()]
    char_map[alnum_codes] = alnum_codes
    code_points = char_map.take(code_points)
    is_alnum = code_points != SPACE
    follows_alnum = np.concatenate([[False], is_alnum])
    follows_alnum[offsets] = False
    keep_indices = np.flatnonzero(is_alnum | follows_alnum[:-1])
    last_indices = np.unique(np.searchsorted(keep_indices, offsets))[1:] - 1
    keep_indices = np.delete(
        keep_indices, last_indices[~is_alnum[keep_indices[last_indices]]]
    )
    return code_points.take(keep_indices), np.searchsorted(keep_indices, offsets)


class PassageIndex:
    """A q-gram index of all items containing a letter or digit. Items below ``min_chars`` use tables with smaller q."""

    def __init__(self, items: pa.Array, rule: MatchRule) -> None:
        normalized = Spans.of(*fold(items))
        rules, is_pending = [rule], normalized.lengths > 0
        for shift in range(rule.q.bit_length()):
            rules.append(
                replace(rule, edit_rate=0, q=rule.q >> shift, min_chars=rule.q >> shift)
            )
        self._tables = []
        for table_rule in rules:
            if len(
                item_indices := np.flatnonzero(
                    is_pending & (normalized.lengths >= table_rule.min_chars)
                )
            ):
                self._tables.append(_QgramTable(normalized, item_indices, table_rule))
                is_pending[item_indices] = False

    def search(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return ``(text_idx, item_idx, edits, n_bytes)`` for each matching pair, sorted by text and item.

        ``edits`` is the minimum edit distance over the item's passages, and ``n_bytes`` is the UTF-8 size of the
        largest normalized passage at that distance.
        """
        code_points, offsets = fold(texts)
        batches = [
            batch
            for table in self._tables
            for batch in table.matches(code_points, offsets)
        ]
        text_idx, item_idx, edits, n_bytes = matches = np.concatenate(
            [np.zeros((4, 0), np.int64), *batches], axis=1
        )
        matches = matches[:, np.lexsort((-n_bytes, edits, item_idx, text_idx))]
        return tuple(matches[:, run_starts(*matches[:2])])


class _QgramTable:
    """The passages of the selected items, and a hash table with one entry per q-gram position in each item."""

    def __init__(self, items: Spans, item_indices: np.ndarray, rule: MatchRule) -> None:
        code_points, item_starts, lengths = items.take(item_indices)
        excess = np.maximum(lengths - rule.passage_chars, 0)
        n_passages = 1 - (-excess // rule.stride)
        parents = np.repeat(np.arange(len(item_indices)), n_passages)
        starts = item_starts[parents] + np.minimum(
            expand_ranges(0, n_passages) * rule.stride, excess[parents]
        )
        self._rule = rule
        self._item = item_indices[parents]
        self._passages = Spans(code_points, starts, (lengths - excess)[parents])
        self._ends = starts + self._passages.lengths
        self._bin = int(rule.edits(rule.passage_chars)) + 1
        byte_offsets = offsets_of(
            np.searchsorted(UTF8_WIDTHS_FROM, code_points, "right")
        )
        self._n_bytes = byte_offsets[self._ends] - byte_offsets[starts]

        positions = expand_ranges(item_starts, lengths - rule.q + 1)
        hashes = rolling_hash(code_points, rule.q)[positions]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._place = positions[order].astype(np.int32)
        self._shift = 32 - min(24, len(hashes).bit_length() + 5)
        slot_counts = np.bincount(
            self._hashes >> self._shift, minlength=1 << 32 - self._shift
        )
        self._is_used = slot_counts > 0
        self._slots = offsets_of(slot_counts).astype(np.int32)

    def matches(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        for text_pos, item_pos in self._hits(code_points):
            first = np.searchsorted(self._ends, item_pos + self._rule.q)
            counts = np.maximum(
                np.searchsorted(self._passages.starts, item_pos, "right") - first, 0
            )
            passage_idx = expand_ranges(first, counts)
            text_idx = np.repeat(parent_indices_at(offsets, text_pos), counts)
            diagonal = (
                np.repeat(text_pos - item_pos, counts)
                - offsets[text_idx]
                + self._passages.starts[passage_idx]
            )
            text_idx, passage_idx, first_diagonal = self._full_bands(
                text_idx, passage_idx, diagonal
            )
            passages = self._passages.take(passage_idx)
            texts = Spans.of(code_points, offsets).take(text_idx)
            edits = banded_edit_distance(
                passages, texts, first_diagonal, 2 * self._bin, inside=True
            )
            candidates = np.stack(
                [text_idx, self._item[passage_idx], edits, self._n_bytes[passage_idx]]
            )
            yield candidates[:, edits <= self._rule.edits(passages.lengths)]

    def _hits(self, code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text and item positions of matching q-grams, in bounded batches that overlap by a full match length."""
        hashes = rolling_hash(code_points, self._rule.q)
        slots = hashes >> self._shift
        positions = np.flatnonzero(self._is_used.take(slots))
        starts = self._slots[slots[positions]]
        counts = self._slots[slots[positions] + 1] - starts
        batch_offsets = run_offsets(np.cumsum(counts) // HITS_AT_ONCE)
        overlap_ends = (
            positions[batch_offsets[1:] - 1] + self._rule.passage_chars + self._bin
        )
        for batch in map(
            slice, batch_offsets[:-1], np.searchsorted(positions, overlap_ends)
        ):
            text_pos = np.repeat(positions[batch], counts[batch])
            entries = expand_ranges(starts[batch], counts[batch])
            is_equal = self._hashes[entries] == hashes[text_pos]
            yield text_pos[is_equal], self._place[entries[is_equal]]

    def _full_bands(
        self, text_idx: np.ndarray, passage_idx: np.ndarray, diagonal: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the bands that meet the q-gram threshold. Each spans two diagonal bins, overlapping the next by one."""
        bins = (diagonal + self._rule.passage_chars) // self._bin + 1
        n_bins = bins.max(initial=0) + 2
        n_passages = max(len(self._item), 1)
        keys = (text_idx * n_passages + passage_idx) * n_bins + bins
        bands, counts = np.unique(np.concatenate([keys, keys - 1]), return_counts=True)
        thresholds = self._rule.shared_qgrams(self._passages.lengths)
        pairs, bins = np.divmod(
            bands[counts >= thresholds[bands // n_bins % n_passages]], n_bins
        )
        return (
            *np.divmod(pairs, n_passages),
            (bins - 1) * self._bin - self._rule.passage_chars,
        )
