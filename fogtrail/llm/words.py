"""Split batches of texts into words, defined as lowercased runs of letters and digits."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fogtrail.llm.arrays import flatten_bytes, hash_spans, is_one_of, find_true_runs

WORD_BYTES = (string.ascii_lowercase + string.digits).encode() + bytes(
    range(0x80, 0x100)
)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` groups words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, also: bytes = b"") -> Words:
        """Split ``texts`` into words, treating the ASCII characters in ``also`` as extra word characters."""
        data, offsets = flatten_bytes(pc.utf8_lower(texts))
        is_word_byte = is_one_of(data, WORD_BYTES + also)
        is_word_byte[_find_multibyte_punctuation(data)] = False
        starts, ends = find_true_runs(is_word_byte, offsets)
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def _find_multibyte_punctuation(data: np.ndarray) -> np.ndarray:
    """Return the byte positions of U+0080-00BF, U+2000-203F and U+3000-303F (Unicode spaces and punctuation)."""
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero((data[:-1] | 1 == 0xE3) & (data[1:] == 0x80))
    return np.concatenate(
        [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
    )
