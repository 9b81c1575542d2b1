"""The scan method: broadcast the patterns, scan sequences within their partitions, and shuffle only the results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fogtrail.kernels import scans, tallies
from fogtrail.kernels.lattice import PatternCuts, Lattice, build_lattice
from fogtrail.operators.blocks import Blocks
from fogtrail.operators.folds import VECTOR_TYPE, VectorFold
from fogtrail.scaling.distribution import (
    broadcast_if_small,
    fits_broadcast_limit,
    map_batches,
    spread,
    union_all,
)
from fogtrail.scaling.limits import Limits, task_count

SCORE = "pattern string, prob double"
SUPPORT = "pattern string, support double"
CODED_SUPPORT = "code bigint, support double"
STARTS = "starts array<struct<eid: bigint, prob: double, rest_prob: double, suffix_prob: double>>"
START_LIST = f"pattern string, {STARTS}"

# Buckets are hash-partitioned across tasks, so each task needs several to avoid skew.
BUCKETS_PER_TASK = 16


def collect_patterns_if_small(
    patterns: DataFrame, n_bytes: int | None = None
) -> list[str] | None:
    """Collect the distinct ``pattern`` values, or return None if they exceed the broadcast limit."""
    patterns = patterns.select("pattern")
    return (
        sorted(patterns.toArrow()["pattern"].unique().to_pylist())
        if fits_broadcast_limit(patterns, n_bytes)
        else None
    )


def sum_partial_supports(partial_sums: DataFrame) -> DataFrame:
    return partial_sums.groupBy(*partial_sums.columns[:-1]).agg(
        F.expr("sum(support) AS support")
    )


def bucket_count(spark: SparkSession, n_codes: int) -> int:
    """Return the number of buckets for packing the partial sums of about ``n_codes`` codes."""
    return max(
        n_codes // tallies.TERMS_PER_SORT, BUCKETS_PER_TASK * task_count(spark, n_codes)
    )


def packed_totals(
    packed: DataFrame,
    n_codes: int,
    min_support: float,
    postprocess: Callable = iter,
    output_schema: str = CODED_SUPPORT,
) -> DataFrame:
    """Merge packed partial sums and filter by ``min_support``. ``postprocess`` may map them to ``output_schema``."""
    return map_buckets(
        packed,
        n_codes,
        lambda batches: postprocess(tallies.merge_partial_sums(batches, min_support)),
        output_schema,
    )


def map_buckets(
    packed: DataFrame, n_codes: int, kernel: Callable, output_schema: str
) -> DataFrame:
    """Run ``kernel`` over packed rows (about ``n_codes`` codes in total), partitioned and sorted by ``bucket``."""
    partitioned = spread(packed, ["bucket"], n_codes).sortWithinPartitions("bucket")
    return map_batches(partitioned, [], packed.columns, kernel, output_schema)


def compute_item_supports(whole: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the expected ``support`` of every item over whole sequences, per ``by`` group."""
    return sum_partial_supports(
        map_batches(whole, by, ["events"], scans.item_supports, SUPPORT)
    )


@dataclass(frozen=True)
class PatternScan:
    """A set of patterns and their ancestors, verified to be small enough to broadcast.

    Attributes:
        number: Mapping from each lattice member to its index, in index order.
        names: The members' pattern strings in the same order, with nulls for members that are only ancestors.
    """

    lattice: Lattice
    number: dict[str, int]
    names: pa.Array

    @classmethod
    def of(cls, patterns: DataFrame, n_bytes: int | None = None) -> PatternScan | None:
        """Build a scan for normalized patterns, or return None if they are too large and require a join."""
        requested = collect_patterns_if_small(patterns, n_bytes)
        lattice_and_ids = requested is not None and build_lattice(
            requested, Limits.of(patterns.sparkSession).broadcast_bytes
        )
        if not lattice_and_ids:
            return None
        requested = set(requested)
        return cls(
            *lattice_and_ids,
            pa.array(
                [name if name in requested else None for name in lattice_and_ids[1]],
                pa.string(),
            ),
        )

    def has_one_length(self) -> bool:
        n_shorter = self.lattice.offset(len(self.lattice.codes))
        return self.names[:n_shorter].null_count == n_shorter

    def scores(self, blocks: Blocks) -> DataFrame:
        """Return the keys, ``pattern`` and the ``prob`` that the sequence contains it, omitting zeros."""
        parts = []
        if blocks.whole is not None:
            kernel = partial(scans.scores, lattice=self.lattice, names=self.names)
            parts.append(
                map_batches(blocks.whole, blocks.keys, ["events"], kernel, SCORE)
            )
        if blocks.split is not None:
            parts.append(self.spelled(self._merge_split(blocks), blocks.keys, "merged"))
        return union_all(parts)

    def starts(self, blocks: Blocks) -> Blocks:
        """Build the rows of the patterns' occurrence index."""
        block_keys = [*blocks.keys, "block"]
        kernel = partial(scans.starts, lattice=self.lattice, names=self.names)

        def index_whole(whole: DataFrame) -> DataFrame:
            return map_batches(whole, block_keys, ["events"], kernel, START_LIST)

        def index_split(_: DataFrame) -> DataFrame:
            cuts = PatternCuts.of(self.number)
            prepend_fold = VectorFold(
                len(self.names), lambda later, earlier: cuts.concatenate(earlier, later)
            )
            carries = self._block_scores(blocks.only_split()).carries(
                "scores", prepend_fold, backward=True
            )
            with_carry = blocks.join_split(carries)
            return map_batches(
                with_carry,
                block_keys,
                ["events", "carry"],
                partial(kernel, has_carry=True),
                START_LIST,
            )

        return blocks.map_each(index_whole, index_split, "pattern")

    def continued(self, rows: DataFrame, blocks: Blocks) -> DataFrame:
        """Add ``held``, each sequence's score vector after applying its ``blocks`` to the initial vector ``entering``."""
        keys = list(blocks.keys)
        cuts = PatternCuts.of(self.number)
        scores = self._block_scores(blocks.only_whole()).whole.selectExpr(
            *keys, "scores AS merged"
        )
        scores = (
            scores
            if blocks.split is None
            else scores.unionByName(self._merge_split(blocks))
        )
        joined = spread(rows, keys).join(scores, keys, "left")
        joined = joined.selectExpr(
            "*",
            "entering AS earlier",
            f"coalesce(merged, CAST(array() AS {VECTOR_TYPE})) AS later",
        )
        return map_batches(
            joined,
            rows.columns,
            ["earlier", "later"],
            cuts.concatenate_rows,
            f"held {VECTOR_TYPE}",
        )

    def spelled(
        self, rows: DataFrame, keys: Sequence[str], vector_col: str
    ) -> DataFrame:
        """Explode a vector column into ``keys``, ``pattern`` and ``prob``, excluding ancestor-only members."""
        members = pa.table(
            {
                "member": np.arange(len(self.names), dtype=np.int32),
                "pattern": self.names,
            }
        ).drop_null()
        scores = rows.selectExpr(*keys, f"inline({vector_col})").where("prob > 0")
        return scores.join(
            _create_members_df(rows.sparkSession, members), "member"
        ).select(*keys, "pattern", "prob")

    def beginnings(self, spark: SparkSession) -> DataFrame:
        """Return each ``pattern`` with its ``member`` ID and, as ``beginnings``, the IDs of its element-wise prefixes."""
        names = self.names.drop_null().to_pylist()
        prefix_ids = [
            [
                self.number[name.rsplit("|", n)[0]]
                for n in range(name.count("|"), -1, -1)
            ]
            for name in names
        ]
        schema = pa.schema(
            {
                "pattern": pa.string(),
                "member": pa.int32(),
                "beginnings": pa.list_(pa.int32()),
            }
        )
        return _create_members_df(
            spark,
            pa.table(
                [names, [ids[-1] for ids in prefix_ids], prefix_ids], schema=schema
            ),
        )

    def _appending(self) -> VectorFold:
        return VectorFold(len(self.names), PatternCuts.of(self.number).concatenate)

    def _merge_split(self, blocks: Blocks) -> DataFrame:
        matching_blocks = self._block_scores(blocks.only_split()).where(
            "size(scores) > 0"
        )
        return matching_blocks.merge_split("scores", self._appending())

    def _block_scores(self, blocks: Blocks) -> Blocks:
        """Compute each block's ``scores``: the members it contains and their probabilities within that block."""

        def score(part: DataFrame, kernel: Callable = scans.score_vectors) -> DataFrame:
            kernel = partial(kernel, lattice=self.lattice)
            return map_batches(
                part,
                [*blocks.keys, "block"],
                ["events"],
                kernel,
                f"scores {VECTOR_TYPE}",
            )

        def score_split(split: DataFrame) -> DataFrame:
            return score(
                split,
                partial(
                    scans.long_score_vectors,
                    concatenate=PatternCuts.of(self.number).concatenate,
                ),
            )

        return blocks.map_each(score, score_split)


def _create_members_df(spark: SparkSession, members: pa.Table) -> DataFrame:
    return broadcast_if_small(spark.createDataFrame(members), members.nbytes)
