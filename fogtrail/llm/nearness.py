"""Similarity criteria for near-duplicate texts and exact verification of candidate pairs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fogtrail.llm.alignment import Spans, within_edit_distance
from fogtrail.llm.arrays import mix64, offsets_of, parent_indices, expand_ranges, unpack
from fogtrail.llm.order_minhash import hash_occurrences, shingle_word_hashes


@dataclass(frozen=True)
class SimilarityCriteria:
    """Two texts are near duplicates if their edit distance is small and shared shingles cover most of each.

    Both are measured in words, so one changed word costs one even though it changes five shingles.

    Attributes:
        similarity: Minimum fraction of the longer text's word count that must remain after subtracting the edit
            distance, and that shared shingles must cover in each text.
        shingle_words: Words per shingle. Case, punctuation and whitespace are ignored.
        n_sketches: Sketches per text, each a chance for a pair to collide. With the defaults, the false negative
            rate is 1 in 100,000 at a shingle Jaccard similarity of 0.6, and 1 in 40 with a random 10% of words changed.
        n_samples: Shingles per sketch.
        crowd: Bucket size above which pairs are found by rare shingles. Affects cost only; no links are lost.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    n_sketches: int = 48
    n_samples: int = 3
    crowd: int = 12

    @property
    def edit_rate(self) -> float:
        return 1 - self.similarity + 1e-9

    def edits(self, n_words: np.ndarray | int) -> np.ndarray:
        return np.multiply(n_words, self.edit_rate).astype(np.int64)


def are_near_duplicates(
    left: pa.Array, right: pa.Array, criteria: SimilarityCriteria
) -> np.ndarray:
    """Check pairs of packed word sequences by edit distance, first rejecting those with low shared-shingle coverage."""
    sides = unpack(left, np.uint32), unpack(right, np.uint32)
    max_lengths = np.maximum(*(np.diff(offsets) for _, offsets in sides))
    max_edits = criteria.edits(max_lengths)
    labelled_sides = [label_shingles(*side, criteria) for side in sides]
    keys = np.concatenate(
        [labels + mix64(parent_indices(offsets)) for labels, offsets in labelled_sides]
    )
    order = np.argsort(keys)
    is_shared = np.zeros(len(keys), bool)
    matches = np.flatnonzero(np.diff(keys[order]) == 0)
    is_shared[order[matches]] = is_shared[order[matches + 1]] = True
    for (words, offsets), (_, bounds), shared_mask in zip(
        sides, labelled_sides, np.split(is_shared, [len(labelled_sides[0][0])])
    ):
        starts = expand_ranges(offsets[:-1], np.diff(bounds))[shared_mask]
        shingle_ends = np.zeros(len(words), np.int64)
        shingle_ends[starts] = np.minimum(
            starts + criteria.shingle_words,
            offsets[1:][parent_indices(bounds)[shared_mask]],
        )
        n_covered = np.diff(
            offsets_of(np.maximum.accumulate(shingle_ends) > np.arange(len(words)))[
                offsets
            ]
        )
        max_edits[max_lengths - n_covered > max_edits] = -1
    return within_edit_distance(*(Spans.of(*side) for side in sides), max_edits)


def label_shingles(
    words: np.ndarray, offsets: np.ndarray, criteria: SimilarityCriteria
) -> tuple[np.ndarray, np.ndarray]:
    shingles, offsets = shingle_word_hashes(words, offsets, criteria.shingle_words)
    return hash_occurrences(shingles, offsets), offsets
