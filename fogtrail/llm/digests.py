"""Fixed-size locality-sensitive text fingerprints, based on TLSH (Oliver, Cheng and Chen, 2013).

Byte triplets from a sliding window are hashed into 256 buckets, and each bucket is quantized to the quartile of
its count. A digest is 132 hexadecimal digits: two for the log-scaled text length, one for each of two
quartile ratios, then the high bits of all buckets, then their low bits.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fogtrail.llm.arrays import flatten_bytes, mix64, parent_indices, pack
from fogtrail.llm.frames import make_text_udf

N_BUCKETS, WINDOW = 256, 5
HEADER_DIGITS, PLANE_DIGITS = 4, N_BUCKETS // 4
TILE_BYTES = 1 << 15

# Each triplet combines the last byte of the window with two earlier bytes at these lags.
TRIPLETS = tuple(itertools.combinations(range(1, WINDOW), 2))
MULTIPLIERS = (mix64(np.arange(3 * len(TRIPLETS))).astype(np.uint32) | 1).reshape(-1, 3)

LENGTH_STEP = 1.2
LENGTH_PENALTY = 8
MOST_LENGTH_STEPS = 12

# Unrelated digests differ by about 1.6 per bucket. Larger distances add no information, so they are capped here.
MAX_DISTANCE = 2 * N_BUCKETS


def with_fingerprint(documents: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from ``text``. Duplicate rows are preserved."""
    return documents.withColumn("fingerprint", fingerprint("text"))


def fingerprint(text: Column | str) -> Column:
    """Compute the hex digest of an entire text of any length. Null and empty texts give an all-zero digest."""
    return F.lower(F.hex(make_text_udf(digest_texts, "binary")(text)))


def fingerprint_distance(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 (identical) to ``MAX_DISTANCE``, or null if either is null.

    Each bucket contributes the difference between its quartiles, or 6 if they are at opposite extremes. The
    quartile ratios contribute their absolute differences, and the length difference adds a capped penalty.
    """

    def parse_fields(start: int, n_digits: int) -> list[Column]:
        return [
            F.conv(F.substring(digest, start + 1, n_digits), 16, 10).cast("bigint")
            for digest in (left, right)
        ]

    def abs_diff(start: int, n_digits: int) -> Column:
        a, b = parse_fields(start, n_digits)
        return F.abs(a - b)

    distance = (
        LENGTH_PENALTY * F.least(abs_diff(0, 2), F.lit(MOST_LENGTH_STEPS))
        + abs_diff(2, 1)
        + abs_diff(3, 1)
    )
    for start in range(HEADER_DIGITS, HEADER_DIGITS + PLANE_DIGITS, 8):
        (left_high, right_high), (left_low, right_low) = parse_fields(
            start, 8
        ), parse_fields(start + PLANE_DIGITS, 8)
        high_differs = left_high.bitwiseXOR(right_high)
        low_differs = left_low.bitwiseXOR(right_low)
        two_apart = high_differs.bitwiseAND(F.bitwise_not(low_differs))
        three_apart = high_differs.bitwiseAND(low_differs).bitwiseAND(
            F.bitwise_not(left_high.bitwiseXOR(left_low))
        )
        distance += (
            F.bit_count(low_differs)
            + 2 * F.bit_count(two_apart)
            + 5 * F.bit_count(three_apart)
        )
    return F.when(
        left.isNotNull() & right.isNotNull(), F.least(distance, F.lit(MAX_DISTANCE))
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Convert :func:`fingerprint_distance` to a similarity between 0 and 1, where 1 means identical digests."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def digest_texts(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    counts = _count_triplets(data, offsets)
    quartiles = np.sort(counts, axis=1)[:, N_BUCKETS // 4 - 1 : -1 : N_BUCKETS // 4]
    codes = sum(
        (counts > quartile[:, None]).astype(np.uint8) for quartile in quartiles.T
    )
    log_lengths = np.minimum(np.log1p(np.diff(offsets)) // np.log(LENGTH_STEP), 255)
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    header = np.column_stack([log_lengths, 16 * ratios[:, 0] + ratios[:, 1]]).astype(
        np.uint8
    )
    digests = np.hstack(
        [header, np.packbits(codes >> 1, axis=1), np.packbits(codes & 1, axis=1)]
    )
    return pack(digests.ravel(), np.arange(len(texts) + 1) * digests.shape[1])


def _count_triplets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count triplets per text and bucket. One window ends at each byte, and texts are left-padded with zeros."""
    pad_width = WINDOW - 1
    pad_positions = np.repeat(offsets[:-1], pad_width)
    padded = np.insert(data, pad_positions, 0)
    text_ids = np.insert(parent_indices(offsets), pad_positions, -1)
    counts = np.zeros((len(offsets) - 1, N_BUCKETS), np.int64)
    for start in range(pad_width, len(padded), TILE_BYTES):
        tile = padded[start - pad_width : start + TILE_BYTES].astype(np.uint32)
        tile_text_ids = text_ids[start : start + TILE_BYTES]
        first = tile_text_ids.min(where=tile_text_ids >= 0, initial=len(counts))
        last = tile_text_ids.max()
        if first > last:
            continue
        # Windows that end in padding are counted in row 0 of the tile, which is discarded.
        row_offsets = (np.maximum(tile_text_ids - first + 1, 0) * N_BUCKETS).astype(
            np.uint32
        )
        for (lag1, lag2), (a, b, c) in zip(TRIPLETS, MULTIPLIERS):
            hashes = (
                tile[pad_width:] * a
                + tile[pad_width - lag1 : -lag1] * b
                + tile[pad_width - lag2 : -lag2] * c
            )
            tile_counts = np.bincount(
                row_offsets + (hashes >> 24), minlength=(last - first + 2) * N_BUCKETS
            )
            counts[first : last + 1] += tile_counts.reshape(-1, N_BUCKETS)[1:]
    return counts
