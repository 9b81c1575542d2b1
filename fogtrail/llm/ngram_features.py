"""Binary n-gram features of texts, hashed into a fixed range.

Features come from three views of a text. *Tokens* are words, runs of symbols and line ends. *Token shapes* reduce a
word to its case and whether it repeats the previous word. *Line shapes* encode each line's length, ending and number
of earlier occurrences. Shapes let a model generalise to unseen words and languages.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from fogtrail.llm.arrays import (
    GOLDEN_64,
    flatten_bytes,
    hash_spans,
    mix64,
    parent_indices,
    expand_ranges,
    run_offsets,
    translate,
    find_true_runs,
)

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS

# Maximum n-gram order for tokens, token shapes and line shapes.
TOKEN_ORDER, SHAPE_ORDER, LINE_ORDER = 2, 4, 3

SPACE, WORD, SYMBOL, LINE_END = range(4)
SMALL, CAPITAL, DIGIT = range(3)


def _byte_table(default: int, **members: tuple[int, str]) -> bytes:
    value_by_byte = {
        ord(char): value for value, chars in members.values() for char in chars
    }
    return bytes(value_by_byte.get(byte, default) for byte in range(256))


BYTE_CLASSES = _byte_table(
    WORD,
    spaces=(SPACE, " \t\v\f\r"),
    symbols=(SYMBOL, string.punctuation),
    ends=(LINE_END, "\n"),
)
CASE_CLASSES = _byte_table(
    SMALL, capitals=(CAPITAL, string.ascii_uppercase), digits=(DIGIT, string.digits)
)
LOWERCASE_TABLE = bytes(range(256)).lower()


def extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct feature indices of each full text, and their offsets. Empty texts have none."""
    data, offsets = flatten_bytes(texts)
    tokens, shapes, token_bounds = _tokenize(data, offsets)
    views = (
        (tokens, token_bounds, TOKEN_ORDER),
        (shapes, token_bounds, SHAPE_ORDER),
        (*_compute_line_shapes(data, offsets), LINE_ORDER),
    )
    keys = []
    for salt, (symbols, bounds, order) in enumerate(views):
        text_ids = parent_indices(bounds)
        symbols = mix64(symbols + np.uint64(salt << 32))
        ngrams = symbols
        for shift in range(order):
            ngrams = (ngrams[:-1] if shift else 0) * GOLDEN_64 + symbols[shift:]
            start_text_ids = text_ids[: len(ngrams)]
            keys.append(
                (
                    start_text_ids << FEATURE_BITS
                    | (ngrams >> 64 - FEATURE_BITS).view(np.int64)
                )[start_text_ids == text_ids[shift:]]
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_offsets(keys)[:-1]]
    return (keys & N_FEATURES - 1).astype(np.int32), np.searchsorted(
        keys, np.arange(len(offsets)) << FEATURE_BITS
    )


def _tokenize(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    byte_classes = translate(data, BYTE_CLASSES)
    is_boundary = np.append(np.diff(byte_classes, prepend=np.uint8(0)) != 0, True)
    is_boundary[offsets] = True
    run_bounds = np.flatnonzero(is_boundary)
    is_token = byte_classes[run_bounds[:-1]] != SPACE
    starts = run_bounds[:-1][is_token]
    ends = run_bounds[1:][is_token]
    tokens = hash_spans(translate(data, LOWERCASE_TABLE), starts, ends)
    bounds = np.searchsorted(starts, offsets)
    words = np.flatnonzero(byte_classes[starts] == WORD)
    cases = translate(data, CASE_CLASSES)
    is_repeat = np.ones(len(words), bool)
    is_repeat[run_offsets(tokens[words], parent_indices(bounds)[words])[:-1]] = False
    last_case = np.where(ends[words] - starts[words] > 1, cases[ends[words] - 1], SMALL)
    shapes = tokens.copy()
    shapes[words] = (cases[starts[words]] * 3 + last_case) * 2 + is_repeat
    return tokens, shapes, bounds


def _compute_line_shapes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = find_true_runs(data != ord("\n"), offsets)
    bounds = np.searchsorted(starts, offsets)
    keys = hash_spans(data, starts, ends) + mix64(parent_indices(bounds))
    order = np.argsort(keys, kind="stable")
    occurrence_index = np.zeros(len(keys), np.int64)
    occurrence_index[order] = expand_ranges(0, np.diff(run_offsets(keys[order])))
    last_byte = data[ends - 1]
    end_symbol = np.where(translate(last_byte, BYTE_CLASSES) == SYMBOL, last_byte, 0)
    length_class = np.frexp(ends - starts)[1] // 3
    repeat_class = np.minimum(np.frexp(occurrence_index)[1], 3)
    return ((length_class * 4 + repeat_class) * 256 + end_symbol).astype(
        np.uint64
    ), bounds
