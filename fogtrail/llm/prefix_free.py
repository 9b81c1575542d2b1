"""Suffix sorting for repetitive text using prefix-free parsing (Boucher et al., 2019).

The text is split wherever the rolling hash of a short window hits a trigger value, into phrases that overlap by
that window. No phrase contains an internal trigger, so no phrase suffix longer than the trigger is a proper
prefix of another. Two text suffixes can therefore be compared by the remainder of their first phrases, with ties
broken by the phrases that follow. This requires one suffix array for the distinct phrases and one for the
parse, both of which shrink as the text gets more repetitive.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fogtrail.llm.arrays import (
    LOW_BYTE_MASKS,
    sliding_uint64,
    flatten_bytes,
    parent_indices,
    expand_ranges,
    rolling_hash,
    run_offsets,
    pack_spans,
)

TRIGGER_BYTES, TRIGGER_ONE_IN = 4, 20


class PrefixFreeParse(NamedTuple):
    """Phrase ``i`` starts at ``starts[i]`` in the text and is entry ``entries[i]`` of the dictionary."""

    starts: np.ndarray
    entries: np.ndarray
    dictionary: np.ndarray
    offsets: np.ndarray


def parse(data: np.ndarray, trigger_period: int = TRIGGER_ONE_IN) -> PrefixFreeParse:
    triggers = (
        np.flatnonzero(
            rolling_hash(data[1:], TRIGGER_BYTES) > 2**32 - 1 - 2**32 // trigger_period
        )
        + 1
    )
    starts = np.append(0, triggers)
    encoded = pack_spans(
        data, starts, np.append(triggers + TRIGGER_BYTES, len(data))
    ).dictionary_encode()
    return PrefixFreeParse(
        starts, encoded.indices.to_numpy(), *flatten_bytes(encoded.dictionary)
    )


def sort_suffixes(
    data: np.ndarray,
    positions: np.ndarray,
    depth: int,
    trigger_period: int = TRIGGER_ONE_IN,
) -> np.ndarray:
    """Sort ``positions`` by the first ``depth`` bytes of the suffix starting at each one."""
    starts, entries, dictionary, offsets = parse(data, trigger_period)
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(dictionary)
    )
    key_lengths = np.minimum(suffix_lengths, 7)
    keys = (
        sliding_uint64(dictionary)[:-1] & LOW_BYTE_MASKS[key_lengths]
    ).byteswap() | key_lengths.astype(np.uint64)
    dictionary_ranks = _rank_suffixes(keys, suffix_lengths, 7, depth)
    parse_ranks = _rank_suffixes(
        dictionary_ranks[offsets[entries]], np.arange(len(entries), 0, -1), 1, depth
    )
    lengths = np.diff(starts, append=len(data))
    phrase_suffix_ranks = dictionary_ranks[
        expand_ranges(offsets[entries], lengths)[positions]
    ]
    next_parse_ranks = np.repeat(np.append(parse_ranks[1:], 0), lengths)[positions]
    return positions[
        np.argsort(phrase_suffix_ranks * (len(entries) + 1) + next_parse_ranks)
    ]


def find_equal_prefix_runs(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the offsets of runs of sorted suffixes that share their first ``depth`` bytes. Requires ``depth >= 8``."""
    words = sliding_uint64(data)
    is_boundary = np.zeros(len(suffix_array) + 1, bool)
    is_boundary[[0, -1]] = True
    for offset in (*range(0, depth - 8, 8), depth - 8):
        suffix_words = words[offset:][suffix_array]
        is_boundary[1:-1] |= suffix_words[1:] != suffix_words[:-1]
    return np.flatnonzero(is_boundary)


def _rank_suffixes(
    initial_keys: np.ndarray, lengths: np.ndarray, prefix_len: int, depth: int
) -> np.ndarray:
    """Compute 1-based suffix ranks by prefix doubling.

    ``initial_keys`` orders the suffixes by their first ``prefix_len`` symbols; ``lengths`` gives their full lengths.
    """
    ranks = np.ones(len(initial_keys), np.int64)
    tied = np.arange(len(initial_keys))
    keys = initial_keys
    while len(tied):
        order = np.argsort(keys)
        tied, runs = tied[order], run_offsets(keys[order])
        previous_runs = run_offsets(ranks[tied])
        sizes = np.diff(runs)
        ranks[tied] += (
            np.repeat(runs[:-1], sizes) - previous_runs[parent_indices(previous_runs)]
        )
        tied = tied[
            np.repeat(sizes > 1, sizes)
            & (lengths[tied] >= prefix_len)
            & (prefix_len < depth)
        ]
        keys = ranks[tied] * (len(ranks) + 1) + ranks.take(
            tied + prefix_len, mode="clip"
        ) * (lengths[tied] > prefix_len)
        prefix_len *= 2
    return ranks
