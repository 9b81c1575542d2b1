"""A sharded log-frequency Bloom filter (Talbot and Osborne, 2007).

A key whose count reaches level ``j`` of a geometric scale is inserted once for each of the levels ``1..j``.
A lookup probes successive levels until the first miss. Keys are not stored, and since most n-grams are rare,
most need a single insertion. False positives can overestimate a key's level, but it is never underestimated.

The high 32 bits of a key select its shard, and only the low 32 bits are used within the shard. With a million keys
per shard, the resulting collisions are far less frequent than false positives.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

from fogtrail.llm.arrays import mix64, hash_to_range

BITS_PER_INSERTION, BITS_SET = 12, 5

# The minimum count for each level, starting at level 0 and growing by 1.5x, and the estimate returned for each level.
COUNT_LEVELS = np.unique(np.append(np.ceil(1.5 ** np.arange(106)), 0)).astype(np.int64)
TYPICAL_COUNTS = np.sqrt(COUNT_LEVELS[:-1] * (COUNT_LEVELS[1:] - 1.0))


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a shard's bit array, as 64-bit words, from distinct hashed ``keys`` and their counts."""
    levels = np.searchsorted(COUNT_LEVELS, counts, "right") - 1
    words = np.zeros(int(levels.sum()) * BITS_PER_INSERTION // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        hashes, masks = _probe(keys, level)
        np.bitwise_or.at(words, hash_to_range(hashes, len(words)), masks)
    return words


@dataclass(frozen=True)
class CountFilter:
    """Concatenated filter shards. Shard ``i`` is ``words[offsets[i]:offsets[i + 1]]`` and covers the i-th key range."""

    words: np.ndarray
    offsets: np.ndarray

    def counts(self, keys: np.ndarray) -> np.ndarray:
        shard_ids = hash_to_range(keys, len(self.offsets) - 1)
        starts = self.offsets[shard_ids]
        sizes = np.diff(self.offsets)[shard_ids]
        levels, active = np.zeros(len(keys), np.int64), np.flatnonzero(sizes)
        for level in itertools.takewhile(
            lambda _: len(active), range(1, len(TYPICAL_COUNTS))
        ):
            hashes, masks = _probe(keys[active], level)
            active = active[
                self.words[starts[active] + hash_to_range(hashes, sizes[active])]
                & masks
                == masks
            ]
            levels[active] = level
        return TYPICAL_COUNTS[levels]


def _probe(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word-selection hash and bit mask. Using a single word needs only one memory access."""
    hashes = mix64(keys.astype(np.uint32) | np.uint64(level << 32))
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(BITS_SET):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return hashes, masks
