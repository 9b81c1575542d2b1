"""Dense document-level features for toxicity classification."""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fogtrail.llm.arrays import (
    find_in_sorted,
    flatten_bytes,
    hash_spans,
    is_one_of,
    mix64,
    parent_indices_at,
    parent_indices,
    pack_spans,
    translate,
)
from fogtrail.llm.words import Words

# Common abusive English words by category. Other words and languages are learned from the labels.
SEED_LEXICONS = {
    "insult": "clown coward creep disgusting dumb fool freak idiot idiots imbecile jerk liar loser losers moron "
    "morons pathetic scum stupid trash ugly useless worthless",
    "profanity": "ass asshole bastard bitch bullshit crap cunt damn dick fuck fucked fucking piss shit slut whore",
    "threat": "choke destroy hate hurt kill murder punch shoot stab strangle",
}

# Second-person forms in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine tu toi te vous ton tú usted ustedes eres"

# Leetspeak characters used to evade filters, and the letters they replace.
DISGUISES, DISGUISED = b"013457@$", b"oieastas"
DEOBFUSCATION_TABLE = bytes.maketrans(DISGUISES, DISGUISED)

# Thresholds on the toxic-to-clean frequency ratio. A learned term (word or stem) belongs to every tier it reaches.
TIERS = (8, 24, 72, 216, 648)

# Stems are fixed-length prefixes of longer words. They let the model generalize to other forms of a word.
STEM_BYTES = (4, 5, 6, 7)

NEAR_WORDS, BURST_WORDS = 3, 100

LEXICON_NAMES = (
    *SEED_LEXICONS,
    *(f"{unit}_{tier}" for unit in ("word", "term") for tier in TIERS),
    "second_person",
)

# The trees break ties between splits by feature order, so stricter tiers come first.
FEATURE_NAMES = (
    *(
        f"{lexicon}_{measure}"
        for lexicon in reversed(LEXICON_NAMES)
        for measure in ("burst", "density")
    ),
    *("abuse_near_second_person", "disguised_abuse", "disguise_rate", "stretch_rate"),
    *(
        "spaced_letter_rate",
        "capital_rate",
        "exclamation_rate",
        "punctuation_rate",
        "n_words",
    ),
)


def split_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the deobfuscated words and the byte positions of leetspeak characters and asterisks."""
    words = Words.of(texts, also=b"@$*")
    normalized = translate(words.data, DEOBFUSCATION_TABLE)
    obfuscated_positions = np.flatnonzero(
        (normalized != words.data) | (normalized == ord("*"))
    )
    return (
        Words(normalized, words.starts, words.ends, words.offsets),
        obfuscated_positions,
    )


def extract_distinct_terms(texts: pa.Array) -> tuple[np.ndarray, dict]:
    """Return text indices and ``is_stem``, ``term`` and ``forms`` columns for each text's distinct words and stems.

    ``forms`` is the number of distinct words in the text that map to the term.
    """
    words, _ = split_words(texts)
    text_indices = parent_indices(words.offsets)
    salt = mix64(text_indices)
    unique_indices = np.unique(words.hashes() + salt, return_index=True)[1]
    chunks = [
        (unique_indices, words.ends[unique_indices], np.ones_like(unique_indices))
    ]
    for stemmed_indices, ends, hashes in _stems(words, unique_indices):
        _, first_indices, form_counts = np.unique(
            hashes + salt[stemmed_indices], return_index=True, return_counts=True
        )
        chunks.append(
            (stemmed_indices[first_indices], ends[first_indices], form_counts)
        )
    word_indices, ends, form_counts = np.concatenate(chunks, axis=1)
    terms = pack_spans(words.data, words.starts[word_indices], ends)
    return text_indices[word_indices], {
        "is_stem": np.arange(len(word_indices)) >= len(unique_indices),
        "term": terms,
        "forms": form_counts,
    }


def _stems(
    words: Words, indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each stem length, yield the indices, stem end offsets and stem hashes of selected words that exceed it."""
    lengths = words.ends - words.starts
    for n_bytes in STEM_BYTES:
        indices = indices[lengths[indices] > n_bytes]
        starts = words.starts[indices]
        yield indices, starts + n_bytes, hash_spans(
            words.data, starts, starts + n_bytes
        )


class Lexicon:
    """The seed lexicons plus learned words and stems, which are mapped to the number of tiers they reach."""

    def __init__(self, words: Mapping[bytes, int], stems: Mapping[bytes, int]) -> None:
        self.words, self.stems = dict(words), dict(stems)
        word_bit, term_bit = (
            1 << LEXICON_NAMES.index(f"{unit}_{TIERS[0]}") for unit in ("word", "term")
        )
        word_flags = {
            word: (2**n_tiers - 1) * (word_bit + term_bit)
            for word, n_tiers in words.items()
        }
        for name, vocabulary in (
            SEED_LEXICONS | {"second_person": SECOND_PERSON}
        ).items():
            for word in vocabulary.encode().split():
                word_flags[word] = word_flags.get(word, 0) | 1 << LEXICON_NAMES.index(
                    name
                )
        self._words = _FlagTable(word_flags)
        self._stems = _FlagTable(
            {stem: (2**n_tiers - 1) * term_bit for stem, n_tiers in stems.items()}
        )

    def flags(self, words: Words) -> np.ndarray:
        """Return a bitmask for each word, with one bit per entry of ``LEXICON_NAMES``."""
        flags = self._words.look_up(words.hashes())
        for stemmed_indices, _, hashes in _stems(words, np.arange(len(flags))):
            flags[stemmed_indices] |= self._stems.look_up(hashes)
        return flags


class _FlagTable:
    SHIFT = 44

    def __init__(self, flags: Mapping[bytes, int]) -> None:
        data, offsets = flatten_bytes(pa.array(list(flags), pa.binary()))
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._flags = np.array(list(flags.values()), np.uint16)[order]

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        is_occupied = np.zeros(1 << 64 - self.SHIFT, bool)
        is_occupied[self._hashes >> self.SHIFT] = True
        candidates = np.flatnonzero(is_occupied[(hashes >> self.SHIFT).view(np.int64)])
        hits, positions = find_in_sorted(self._hashes, hashes[candidates])
        flags = np.zeros(len(hashes), np.uint16)
        flags[candidates[hits]] = self._flags[positions]
        return flags


def build_feature_matrix(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry of ``FEATURE_NAMES``."""
    words, obfuscated_positions = split_words(texts)
    features = _extract_word_features(
        words, obfuscated_positions, lexicon.flags(words)
    ) | _extract_character_features(texts)
    return np.column_stack([features[name] for name in FEATURE_NAMES]).astype(
        np.float64
    )


def _extract_word_features(
    words: Words, obfuscated_positions: np.ndarray, flags: np.ndarray
) -> dict[str, np.ndarray]:
    n_words = np.diff(words.offsets)

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(indices, words.offsets))

    def rate_per_text(indices: np.ndarray) -> np.ndarray:
        return count_per_text(indices) / np.maximum(n_words, 1)

    def count_in_window(
        centers: np.ndarray, targets: np.ndarray, radius: int
    ) -> np.ndarray:
        text_indices = parent_indices_at(words.offsets, centers)
        start = np.maximum(centers - radius, words.offsets[text_indices])
        end = np.minimum(centers + radius + 1, words.offsets[text_indices + 1])
        return np.searchsorted(targets, end) - np.searchsorted(targets, start)

    def max_window_count(indices: np.ndarray) -> np.ndarray:
        """Return each text's peak match count in a window. Unlike a density or total, this ignores text length."""
        max_counts = np.zeros(len(n_words), np.int64)
        np.maximum.at(
            max_counts,
            parent_indices_at(words.offsets, indices),
            count_in_window(indices, indices, BURST_WORDS // 2),
        )
        return max_counts

    flagged = np.flatnonzero(flags)
    matches = {
        name: flagged[flags[flagged] >> bit & 1 > 0]
        for bit, name in enumerate(LEXICON_NAMES)
    }
    abusive = flagged[flags[flagged] != 1 << LEXICON_NAMES.index("second_person")]
    lengths = words.ends - words.starts
    candidates, n_substitutions = np.unique(
        np.searchsorted(words.ends, obfuscated_positions, "right"), return_counts=True
    )
    obfuscated = candidates[2 * n_substitutions <= lengths[candidates] + 1]
    is_single = lengths == 1
    return {
        **{
            f"{name}_burst": max_window_count(indices)
            for name, indices in matches.items()
        },
        **{
            f"{name}_density": rate_per_text(indices)
            for name, indices in matches.items()
        },
        "abuse_near_second_person": count_per_text(
            abusive[count_in_window(abusive, matches["second_person"], NEAR_WORDS) > 0]
        ),
        "disguised_abuse": count_per_text(np.intersect1d(abusive, obfuscated)),
        "disguise_rate": rate_per_text(obfuscated),
        "spaced_letter_rate": rate_per_text(
            _find_triple_starts(
                is_single[2:] & is_single[1:-1] & is_single[:-2], words.offsets
            )
        ),
        "n_words": n_words,
    }


def _extract_character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    n_chars = np.maximum(pc.utf8_length(texts).to_numpy(), 1)
    repeat_starts = _find_triple_starts(
        (data[2:] == data[1:-1]) & (data[2:] == data[:-2]), offsets
    )
    positions = {
        "stretch_rate": repeat_starts[
            is_one_of(data[repeat_starts], string.ascii_letters.encode())
        ],
        "capital_rate": np.flatnonzero(data - ord("A") < 26),
        "exclamation_rate": np.flatnonzero((data == ord("!")) | (data == ord("?"))),
        "punctuation_rate": np.flatnonzero(
            is_one_of(data, string.punctuation.encode())
        ),
    }
    return {
        name: np.diff(np.searchsorted(indices, offsets)) / n_chars
        for name, indices in positions.items()
    }


def _find_triple_starts(is_triple_start: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start positions of the marked triples that do not cross a text boundary."""
    starts = np.flatnonzero(is_triple_start)
    return starts[starts + 2 < offsets[np.searchsorted(offsets, starts, "right")]]
