"""Tokenize text with a ``tokenizers`` file, caching the token IDs of each distinct word."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fogtrail.llm.arrays import (
    find_in_sorted,
    flatten_bytes,
    hash_spans,
    is_one_of,
    list_array,
    offsets_of,
    pack,
)
from fogtrail.llm.frames import broadcast_with_worker_cache

# Token IDs are passed between operators as arrays of this dtype packed into binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")

ENCODE_BATCH_BYTES = 1 << 22
CACHED_WORDS, ASKED_AT_ONCE = 1_000_000, 64

# Matching words always have a split point between them, so they can be encoded as one string, which is fastest.
PLAIN_WORD_REGEX = r"^ .*[!-~\x{c0}-\x{7ff}]$"

PROBE_TEXT = "It's a  test of the\n\n split , e.g. at 12 345 café \u0301 Σ   in the end.\nNew York...  "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file, so it only needs to exist on the driver."""
    return broadcast_with_worker_cache(
        spark,
        Path(tokenizer_path).read_text("utf-8"),
        lambda tokenizer_json: Encoder(tokenizer_json, end_id),
    )


class Encoder:
    """Encode texts exactly as ``tokenizers`` does without special tokens, appending ``end_id`` to each.

    Special token strings are treated as plain text, so documents cannot inject them. Most tokenizers never
    merge across word boundaries, so texts are split into words and their token IDs are cached. If splitting
    changes the encoding of a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, cached_words: int = CACHED_WORDS
    ) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id, self._cache = end_id, _WordCache(self._ask_words, cached_words)
        self._cuts_words = (
            self._by_word(pa.array([PROBE_TEXT]))[0].tolist()
            == self._encode_apart([PROBE_TEXT])[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of ``texts`` and the per-text offsets."""
        if self._cuts_words:
            token_ids, offsets = self._by_word(texts)
        else:
            encoded = _encode_in_batches(texts.to_pylist(), self._encode_apart)
            token_ids = encoded.values.to_numpy()
            offsets = encoded.offsets.to_numpy()
        return np.insert(token_ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        split_points = _find_split_points(data, offsets)
        words = pack(data, split_points).dictionary_encode()
        token_ids = self._cache.look_up(words.dictionary).take(words.indices)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)],
        )

    def _ask_words(self, words: pa.Array) -> pa.ListArray:
        words = words.cast(pa.string())
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_REGEX).to_numpy(
            zero_copy_only=False
        )
        plain_words = words.filter(is_plain).to_pylist()
        other_words = words.filter(~is_plain).to_pylist()
        token_ids = pa.concat_arrays(
            [
                _encode_in_batches(other_words, self._encode_apart),
                _encode_in_batches(plain_words, self._encode_joined),
            ]
        )
        return token_ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _encode_apart(self, texts: list[str]) -> tuple[list[int], Sequence[int]]:
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, encoding.word_ids

    def _encode_joined(self, words: list[str]) -> tuple[list[int], Sequence[int]]:
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        ends = list(itertools.accumulate(map(len, words)))
        return encoding.ids, np.searchsorted(
            ends, [start for start, _ in encoding.offsets], "right"
        )


class _WordCache:
    """Token ID cache for up to roughly ``max_size`` words. Hash matches are compared by bytes to detect collisions."""

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.ListArray], max_size: int
    ) -> None:
        self._ask, self._limit = encode_words, max_size
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._hashes = np.zeros(0, np.uint64)
        self._entries = np.zeros(0, np.int32)

    def look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > self._limit:
            # Evict the newer half, since frequent words tend to be cached first.
            n_retained = self._limit // 2
            self._words, self._ids, keep_mask = (
                self._words[:n_retained],
                self._ids[:n_retained],
                self._entries < n_retained,
            )
            self._hashes, self._entries = (
                self._hashes[keep_mask],
                self._entries[keep_mask],
            )
        data, offsets = flatten_bytes(words)
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        entries = np.full(len(words), -1)
        hits, positions = find_in_sorted(self._hashes, hashes[order])
        is_match = pc.equal(
            words.take(order[hits]), self._words.take(self._entries[positions])
        )
        entries[order[hits]] = np.where(
            is_match.to_numpy(zero_copy_only=False), self._entries[positions], -1
        )
        misses = order[entries[order] < 0]
        entries[misses] = len(self._words) + np.arange(len(misses))
        self._add(words.take(misses), hashes[misses], entries[misses])
        return self._ids.take(entries)

    def _add(
        self, words: pa.Array, sorted_hashes: np.ndarray, entries: np.ndarray
    ) -> None:
        positions = np.searchsorted(self._hashes, sorted_hashes)
        self._hashes = np.insert(self._hashes, positions, sorted_hashes)
        self._entries = np.insert(self._entries, positions, entries)
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, self._ask(words)])


def _encode_in_batches(texts: list[str], encode: Callable) -> pa.ListArray:
    """Return the token IDs per text. ``encode`` maps a batch of texts to token IDs and each token's text index."""
    token_ids, counts = [], [np.zeros(0, np.int64)]
    for batch in map(list, itertools.batched(texts, ASKED_AT_ONCE)):
        batch_token_ids, text_indices = encode(batch)
        token_ids += batch_token_ids
        counts.append(
            np.bincount(np.asarray(text_indices, np.int64), minlength=len(batch))
        )
    return list_array(
        np.array(token_ids, TOKEN_ID_DTYPE), offsets_of(np.concatenate(counts))
    )


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that no token can span.

    These are text boundaries, spaces after a visible character, periods or commas after a letter, and line starts.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    is_visible = data - 0x21 < 0x5E
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (data[1:] == 0x20) | is_letter[
        :-1
    ] & is_one_of(data[1:], b".,")
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == 0x0A) & is_letter[2:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
