"""Order MinHash sketches of word shingles (Marçais et al., 2019).

Each shingle is labelled with its occurrence index, so repeats count separately. A sketch samples the labelled
shingles with the smallest hashes and hashes them in text order, which also makes it sensitive to reordering.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fogtrail.llm.arrays import (
    GOLDEN_64,
    mix64,
    offsets_of,
    parent_indices,
    expand_ranges,
    rolling_hash,
    run_offsets,
)
from fogtrail.llm.words import Words

# Sort only about this many of a text's smallest hashes per sampled shingle; larger hashes cannot be sampled.
SORTED_PER_SAMPLE = 8


def hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ``n_words`` consecutive words, and offsets. A shorter text is one shingle."""
    words = Words.of(texts)
    return shingle_word_hashes(words.hashes(), words.offsets, n_words)


def shingle_word_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`hash_shingles`, but for already hashed words. A text's shingle ``i`` starts at its word ``i``."""
    lengths = np.diff(offsets)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], n_words), 0)
    counts = np.maximum(lengths - n_words + 1, lengths > 0)
    starts = offsets[:-1] + n_words * np.arange(len(lengths))
    return mix64(
        rolling_hash(padded, n_words, GOLDEN_64)[expand_ranges(starts, counts)]
    ), offsets_of(counts)


def hash_occurrences(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each symbol together with the number of its earlier occurrences in the same text."""
    salted_symbols = symbols + np.repeat(
        mix64(np.arange(len(offsets) - 1)), np.diff(offsets)
    )
    order = np.argsort(salted_symbols, kind="stable")
    occurrence_index = np.empty(len(symbols), np.uint64)
    occurrence_index[order] = expand_ranges(
        0, np.diff(run_offsets(salted_symbols[order]))
    )
    return mix64(symbols + occurrence_index * GOLDEN_64)


def compute_sketches(
    symbols: np.ndarray, offsets: np.ndarray, n_sketches: int, n_samples: int
) -> np.ndarray:
    """Return one row of ``n_sketches`` hashes per text."""
    labels = hash_occurrences(symbols, offsets)
    text_ids = parent_indices(offsets)
    labels32 = labels.astype(np.uint32)
    lengths = np.diff(offsets)
    candidate_fraction = np.minimum(
        SORTED_PER_SAMPLE * (n_samples + 1) / np.maximum(lengths, 1), 1
    )
    thresholds = np.repeat(
        (candidate_fraction * (2**32 - 1)).astype(np.uint32), lengths
    )
    seeds = mix64(np.arange(n_sketches))
    sketches = np.tile(seeds, (len(lengths), 1))
    for i, multiplier in enumerate(seeds.astype(np.uint32) | 1):
        hashes = labels32 * multiplier
        candidates = np.flatnonzero(hashes <= thresholds)
        candidates = candidates[
            np.argsort(text_ids[candidates] << 32 | hashes[candidates])
        ]
        sampled = np.sort(
            candidates[_positions_within_text(text_ids[candidates]) < n_samples]
        )
        np.add.at(
            sketches[:, i],
            text_ids[sampled],
            mix64(labels[sampled] + mix64(_positions_within_text(text_ids[sampled]))),
        )
    return sketches


def _positions_within_text(sorted_text_ids: np.ndarray) -> np.ndarray:
    return expand_ranges(0, np.diff(run_offsets(sorted_text_ids)))
