"""Mining passes for pattern sets that are too large to broadcast but fit in a Bloom filter."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fogtrail.functions import patterns as P
from fogtrail.kernels import keys, sieve
from fogtrail.kernels.tallies import PACKED_SCHEMA
from fogtrail.operators.scan import (
    BUCKETS_PER_TASK,
    SUPPORT,
    bucket_count,
    map_buckets,
    packed_totals,
    sum_partial_supports,
)
from fogtrail.scaling.distribution import map_batches, compute_aggregates
from fogtrail.scaling.limits import Limits, task_count
from fogtrail.scaling.scratch import materialize_with_aggregates

# Bloom filter bits per pattern: the target if space allows, and the minimum that still rejects most non-members.
TARGET_BITS_PER_KEY = 16
MIN_BITS_PER_KEY = 6

# Pairs are sparse if, for a pair in one sequence, the expected number of other sequences containing it is below this.
SPARSE_REPEATS = 0.1


def fits_bloom_filter(spark: SparkSession, n_patterns: int) -> bool:
    return MIN_BITS_PER_KEY * n_patterns <= 64 * _max_filter_words(spark)


def pairs_are_sparse(items: DataFrame, n_pairs: int) -> bool:
    """Return whether few of ``n_pairs`` pairs would repeat if items were paired at random, weighted by ``support``."""
    collision_prob = compute_aggregates(
        items,
        alike="coalesce(try_divide(sum(support * support), pow(sum(support), 2)), 1)",
    ).alike
    return n_pairs * collision_prob**2 < SPARSE_REPEATS


@dataclass(frozen=True)
class BloomFilterPass:
    """A single mining pass over the unsplit sequences in ``whole``, with ``floor`` as the minimum support.

    Attributes:
        n_pairs: Estimated number of item pairs in the sequences.
        is_sparse: Whether few of these pairs occur more than once.
        has_all_parents: Whether the parents will be all the frequent patterns of their length.
    """

    whole: DataFrame
    floor: float
    allow_repeats: bool
    n_pairs: int
    is_sparse: bool = False
    has_all_parents: bool = False

    def supports(
        self, parents: DataFrame, n_parents: int, length: int, last_length: int
    ) -> tuple[DataFrame, int]:
        """Return the supports of the parents' ``length``-item children, and the maximum pattern length covered.

        The covered length is ``length + 1`` if triples could be counted along with the pairs and ``last_length``
        allows it. Support is exact for every pattern that can be frequent.
        """
        n_with_ancestors = n_parents * length * (length - 1) // 2
        parent_filter = _build_bloom_filter(
            parents, n_with_ancestors, sieve.pattern_hashes
        )
        candidate_generator = sieve.Sieve(
            parent_filter,
            length,
            self.allow_repeats,
            self.has_all_parents and length == 3,
        )
        pair_filter, code_bits = (
            self._hopeful_pairs(candidate_generator)
            if length == 2 and self.floor > 0
            else (None, 64)
        )

        def compute_supports(kernel: Callable) -> DataFrame:
            kernel = partial(
                kernel,
                sieve=candidate_generator,
                wanted=pair_filter,
                code_bits=code_bits,
            )
            partial_supports = map_batches(self.whole, [], ["events"], kernel, SUPPORT)
            return sum_partial_supports(partial_supports).where(
                F.col("support") >= self.floor
            )

        if (
            pair_filter is not None
            and self.is_sparse
            and self.has_all_parents
            and last_length > 2
        ):
            pairs_and_triples = compute_supports(sieve.pair_and_triple_supports)
            pairs_and_triples, (triples_aborted,) = materialize_with_aggregates(
                pairs_and_triples, n="count_if(pattern IS NULL)"
            )
            return (
                (pairs_and_triples.where(P.length() == 2), 2)
                if triples_aborted
                else (pairs_and_triples, 3)
            )
        supports = compute_supports(sieve.child_supports)
        # Bloom filter false positives let a few non-parents through. If those are infrequent, so are their children.
        if not self.has_all_parents:
            for parent in (P.drop_last(), P.drop_first()):
                supports = supports.withColumn("parent", parent).join(
                    parents.toDF("parent"), "parent", "left_semi"
                )
        return supports.select("pattern", "support"), length

    def _hopeful_pairs(
        self, candidate_generator: sieve.Sieve
    ) -> tuple[np.ndarray, int]:
        """Return a Bloom filter of the hash codes of all pairs that may reach ``floor``, and the code width in bits.

        Any two items form a candidate, so pairs are first aggregated by hash code, which can only overestimate support.
        A ``floor`` above 1 requires at least two sequences, so for sparse pairs it is enough to find duplicate codes.
        """
        spark = self.whole.sparkSession
        if self.is_sparse and self.floor > 1:
            n_buckets = max(
                self.n_pairs // keys.SORTED_KEYS,
                BUCKETS_PER_TASK * task_count(spark, 0),
            )
            code_bits = 32 + n_buckets.bit_length()
            hash_pairs = partial(
                sieve.pair_codes, sieve=candidate_generator, code_bits=code_bits
            )
            packed = map_batches(self.whole, [], ["events"], hash_pairs, keys.PACKED)
            codes = map_buckets(packed, self.n_pairs, keys.repeated, "code bigint")
        else:
            code_bits = 64
            sum_by_code = partial(
                sieve.hashed_child_supports,
                sieve=candidate_generator,
                n_buckets=bucket_count(spark, self.n_pairs),
            )
            codes = packed_totals(
                map_batches(self.whole, [], ["events"], sum_by_code, PACKED_SCHEMA),
                self.n_pairs,
                self.floor,
            )
        candidate_codes, (n_candidates,) = materialize_with_aggregates(
            codes.select("code"), n="count(*)"
        )
        return (
            _build_bloom_filter(candidate_codes, n_candidates, sieve.code_hashes),
            code_bits,
        )


def _max_filter_words(spark: SparkSession) -> int:
    return Limits.of(spark).broadcast_bytes // 8


def _build_bloom_filter(df: DataFrame, n_keys: int, hash_fn: Callable) -> np.ndarray:
    """Build a Bloom filter of all rows in ``df`` as an array of 64-bit words, capped at the broadcast limit."""
    words = np.zeros(
        min(TARGET_BITS_PER_KEY * n_keys // 64 + 1, _max_filter_words(df.sparkSession)),
        np.int64,
    )
    packed = map_batches(df, [], df.columns, hash_fn, keys.PACKED)
    build_segments = partial(sieve.filter_stretches, n_words=len(words))
    for offset, segment in map_buckets(
        packed, n_keys, build_segments, "first bigint, words binary"
    ).collect():
        words[offset : offset + len(segment) // 8] |= np.frombuffer(segment, np.int64)
    return words
