"""Pattern growth with candidate pruning by a Bloom filter of pattern hashes.

A pattern's hash is derived from its two parents' hashes, so a child can be pruned before joining occurrence lists.
All tasks share the same filter, so any pattern that passes, even a false positive, is counted in all sequences.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fogtrail.kernels import keys, tallies
from fogtrail.kernels.lattice import Lattice
from fogtrail.kernels.occurrences import (
    Occurrences,
    ParentOccurrences,
    iter_occurrences_by_length,
    item_counts,
    build_item_lattice,
)
from fogtrail.kernels.scans import compute_partial_sums
from fogtrail.kernels.segments import Batches, parent_indices, slice_by_cost

# Size budget for a slice of sequences, measured in ordered pairs of item rows.
PAIRS_PER_SLICE = 1 << 21

# Limits for the triple lookahead, per slice of sequences: pair occurrence starts and join slices.
AHEAD_STARTS = 1 << 18
AHEAD_SLICES = 8

# Hashes that differ only in this many low bits map to one contiguous range of the filter, built by a single task.
STRETCH_BITS = 56

# Lookup table from 12 hash bits to a 64-bit mask with up to two bits set.
TWO_BIT_MASKS = np.bitwise_or.outer(1 << np.arange(64), 1 << np.arange(64)).ravel()


class Sieve(NamedTuple):
    """Settings for a pass that grows patterns of ``length`` items whose ancestors all pass the ``parents`` filter.

    ``has_all_pairs`` guarantees that the generated pairs include every pair worth extending.
    """

    parents: np.ndarray
    length: int
    allow_repeats: bool
    has_all_pairs: bool = False


def code_hashes(batches: Batches) -> Batches:
    """Return the packed hash of each ``code``, for insertion into a Bloom filter."""
    hashes = (
        batch["code"].to_numpy().view(np.uint64) * tallies.HASH_MULTIPLIER
        for batch in batches
    )
    return keys.pack(hashes, STRETCH_BITS, np.uint64)


def pattern_hashes(batches: Batches) -> Batches:
    """Return the packed hashes of each ``pattern`` and all its ancestors, for insertion into a Bloom filter."""
    return keys.pack(
        (
            hashes
            for batch in batches
            for hashes in _iter_ancestor_hashes(batch["pattern"])
        ),
        STRETCH_BITS,
        np.uint64,
    )


def filter_stretches(batches: Batches, n_words: int) -> Batches:
    """Build the Bloom filter ``words`` for each bucket of packed hashes, starting at word offset ``first``."""
    for bucket, chunks in keys.group_by_bucket(batches, np.uint64):
        hash_bounds = np.array(
            [bucket << STRETCH_BITS, (bucket + 1 << STRETCH_BITS) - 1], np.uint64
        )
        first, last = _bloom_positions(hash_bounds, n_words)[0]
        words = np.zeros(last - first + 1, np.int64)
        for hashes in chunks:
            word_idx, masks = _bloom_positions(hashes, n_words)
            np.bitwise_or.at(words, word_idx - first, masks)
        yield pa.record_batch({"first": [first], "words": [words.tobytes()]})


def child_supports(
    batches: Batches, sieve: Sieve, wanted: np.ndarray | None, code_bits: int
) -> Batches:
    """Yield partial ``(pattern, support)`` sums for the candidates defined by ``sieve``.

    If the Bloom filter ``wanted`` is given, a pattern's code (the top ``code_bits`` of its hash) must also pass it.
    """
    hash_filter = (
        None if wanted is None else partial(_might_contain_code, wanted, code_bits)
    )
    for level in _iter_levels(batches, sieve):
        yield from level.child_sums(level.children(sieve.allow_repeats, hash_filter))


def pair_and_triple_supports(
    batches: Batches, sieve: Sieve, wanted: np.ndarray, code_bits: int
) -> Batches:
    """Yield :func:`child_supports` for pairs, plus partial sums for triples whose three pairs all pass ``wanted``.

    If there are too many triples, the task stops counting them and emits a null pattern with infinite support.
    """
    lookahead_aborted = False
    for level in _iter_levels(batches, sieve._replace(has_all_pairs=True)):
        pairs, buffered = (
            level.children(
                sieve.allow_repeats, partial(_might_contain_code, wanted, code_bits)
            ),
            [],
        )
        while not lookahead_aborted and (chunk := next(pairs, None)):
            buffered.append(chunk)
            lookahead_aborted = (
                sum(len(occurrences.event) for occurrences in buffered) > AHEAD_STARTS
            )
        yield from level.child_sums(itertools.chain(buffered, pairs))
        if not lookahead_aborted and (pair_level := level.grown(buffered)):
            triples = ParentOccurrences(pair_level.found).all_children(
                pair_level.lattice, 3, sieve.allow_repeats
            )
            yield from pair_level.child_sums(itertools.islice(triples, AHEAD_SLICES))
            lookahead_aborted = next(triples, None) is not None
    if lookahead_aborted:
        yield pa.record_batch(
            {"pattern": pa.nulls(1, pa.string()), "support": [np.inf]}
        )


def pair_codes(batches: Batches, sieve: Sieve, code_bits: int) -> Batches:
    """Return the codes of each sequence's candidate pairs as packed keys, without computing probabilities."""

    def iter_codes() -> Iterator[np.ndarray]:
        for level in _iter_levels(batches, sieve):
            hashes = level.hashes[level.found.code]
            for left, right, gap in ParentOccurrences(level.found).item_pairs(
                sieve.allow_repeats
            ):
                yield _hash_children(hashes[left], hashes[right], gap) >> 64 - code_bits

    return keys.pack(iter_codes(), 32, np.uint32)


def hashed_child_supports(batches: Batches, sieve: Sieve, n_buckets: int) -> Batches:
    """Return the partial sums of :func:`child_supports` as packed rows, using full hashes as codes."""
    terms = (
        (level.hashes_of(children.code).view(np.int64), children.probabilities())
        for level in _iter_levels(batches, sieve)
        for children in level.children(sieve.allow_repeats, None)
    )
    return tallies.pack_partial_sums(terms, n_buckets)


class _Level(NamedTuple):
    """Occurrence lists and ``hashes`` of the longest patterns in a lattice built for one slice of sequences."""

    lattice: Lattice
    found: Occurrences
    hashes: np.ndarray

    def hashes_of(self, child_codes: np.ndarray) -> np.ndarray:
        prefix, suffix, is_seq_extension = self.lattice.decode(
            len(self.lattice.codes) + 1, child_codes
        )
        return _hash_children(
            self.hashes[prefix], self.hashes[suffix], is_seq_extension
        )

    def children(
        self, allow_repeats: bool, hash_filter: Callable | None
    ) -> Iterator[Occurrences]:
        def is_candidate(
            prefix: np.ndarray, suffix: np.ndarray, is_seq_extension: np.ndarray
        ) -> np.ndarray:
            return hash_filter(
                _hash_children(
                    self.hashes[prefix], self.hashes[suffix], is_seq_extension
                )
            )

        length = len(self.lattice.codes) + 1
        chunks = ParentOccurrences(self.found).all_children(
            self.lattice, length, allow_repeats, hash_filter and is_candidate
        )
        return (chunk for chunk in chunks if len(chunk.code))

    def child_sums(self, chunks: Iterable[Occurrences]) -> Batches:
        return compute_partial_sums(
            pa.record_batch({}), self.lattice, len(self.lattice.codes) + 1, chunks
        )

    def grown(self, chunks: list[Occurrences]) -> _Level | None:
        if not chunks:
            return None
        occurrences = Occurrences.concatenate(chunks)
        codes = np.unique(occurrences.code)
        return _Level(
            self.lattice._replace(codes=[*self.lattice.codes, codes]),
            occurrences,
            self.hashes_of(codes),
        )


def _iter_levels(batches: Batches, sieve: Sieve) -> Iterator[_Level]:
    for batch in batches:
        events = batch["events"]
        for row_slice in slice_by_cost(item_counts(events) ** 2, PAIRS_PER_SLICE):
            items = build_item_lattice(events[row_slice]).items.sort()
            hashes = _hash_items(items)
            if not len(candidate_idx := np.flatnonzero(_passes(sieve.parents, hashes))):
                continue
            lattice = Lattice(
                items.take(candidate_idx),
                [np.arange(len(candidate_idx))],
                sieve.has_all_pairs,
            )
            level = _Level(
                lattice,
                next(iter_occurrences_by_length(events[row_slice], lattice))[1],
                hashes[candidate_idx],
            )
            while level and len(level.lattice.codes) < sieve.length - 1:
                level = level.grown(
                    list(
                        level.children(
                            sieve.allow_repeats, partial(_passes, sieve.parents)
                        )
                    )
                )
            if level:
                yield level


def _hash_items(items: pa.Array) -> np.ndarray:
    return pd.util.hash_array(items.to_numpy(zero_copy_only=False), categorize=False)


def _hash_children(
    prefix_hashes: np.ndarray, suffix_hashes: np.ndarray, is_seq_extension: np.ndarray
) -> np.ndarray:
    mixed = prefix_hashes * tallies.HASH_MULTIPLIER
    mixed += suffix_hashes
    mixed += is_seq_extension.astype(np.uint64)
    mixed ^= mixed >> 32
    mixed *= tallies.HASH_MULTIPLIER_INVERSE
    mixed ^= mixed >> 29
    return mixed


def _iter_ancestor_hashes(patterns: pa.Array) -> Iterator[np.ndarray]:
    """Yield ancestor hashes by increasing length, from single items up to the full patterns."""
    items = pc.split_pattern(pc.replace_substring(patterns, "|", "|,"), ",")
    ends_element = pc.ends_with(items.flatten(), "|").to_numpy(zero_copy_only=False)
    hashes = _hash_items(pc.utf8_rtrim(items.flatten(), "|"))
    pattern_idx = parent_indices(items)
    while len(hashes):
        yield hashes
        left = np.flatnonzero(pattern_idx[:-1] == pattern_idx[1:])
        hashes = _hash_children(hashes[left], hashes[left + 1], ends_element[left])
        pattern_idx = pattern_idx[left]
        ends_element = ends_element[left]


def _bloom_positions(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and bit mask. All four bits share a word, so a lookup takes one memory read."""
    word_idx = hashes >> 32
    signed_hashes = hashes.view(np.int64)
    word_idx *= n_words
    word_idx >>= 32
    return (
        word_idx.view(np.int64),
        TWO_BIT_MASKS[signed_hashes & 4095] | TWO_BIT_MASKS[signed_hashes >> 12 & 4095],
    )


def _passes(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    word_idx, masks = _bloom_positions(hashes, len(words))
    return (words[word_idx] & masks) == masks


def _might_contain_code(
    words: np.ndarray, code_bits: int, hashes: np.ndarray
) -> np.ndarray:
    return _passes(words, (hashes >> 64 - code_bits) * tallies.HASH_MULTIPLIER)
