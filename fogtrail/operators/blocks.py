"""Ordered folds over sequences that are too long for one task.

A long sequence is stored as consecutive blocks of bounded size. An operator computes a summary (a partial
aggregate) for each block and defines how to combine adjacent summaries. These are then combined by tree
aggregation with bounded fan-in, so no task or row has to hold an entire long sequence.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fogtrail.operators.folds import Fold
from fogtrail.scaling.distribution import (
    run_concurrently,
    spread,
    compute_aggregates,
    union_all,
)
from fogtrail.scaling.limits import Limits
from fogtrail.scaling.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Blocks:
    """A table of per-sequence data in which a long sequence spans several rows.

    Attributes:
        keys: The non-null columns that identify a sequence.
        whole: Sequences stored in a single row, with ``block`` 0; None if they were excluded.
        split: Sequences stored in several rows ordered by ``block``; None if there are none.
        n_blocks: An upper bound on block numbers, which start at 0 and may have gaps.
        split_rows: The number of item rows underlying ``split``, if known. Determines its partition count.
    """

    keys: tuple[str, ...]
    whole: DataFrame | None
    split: DataFrame | None = None
    n_blocks: int = 1
    split_rows: int | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Blocks:
        """Read a table written by :meth:`save`, using the columns before ``block`` as keys."""
        df = spark.read.parquet(path)
        keys = tuple(df.columns[: df.columns.index("block")])
        whole_df, split_df = (
            df.where(F.col("is_split") == is_split).drop("is_split")
            for is_split in (False, True)
        )
        last_block = compute_aggregates(split_df, last_block="max(block)").last_block
        return (
            cls(keys, whole_df)
            if last_block is None
            else cls(keys, whole_df, split_df, last_block + 1)
        )

    def save(self, path: str) -> None:
        """Write all rows to a new Parquet table with an ``is_split`` flag."""

        def add_split_flag(df: DataFrame, is_split: bool) -> DataFrame:
            value_cols = df.drop(*self.keys, "block").columns
            return df.select(
                *self.keys, "block", F.lit(is_split).alias("is_split"), *value_cols
            )

        self.map_each(
            lambda df: add_split_flag(df, False), lambda df: add_split_flag(df, True)
        ).rows().write.parquet(path)

    def only_whole(self) -> Blocks:
        return Blocks(self.keys, self.whole)

    def only_split(self) -> Blocks:
        return replace(self, whole=None)

    def map(self, transform: Transform, *extra_keys: str) -> Blocks:
        """Apply the same transform to whole and split rows, optionally adding key columns."""
        return self.map_each(transform, transform, *extra_keys)

    def map_each(
        self, transform_whole: Transform, transform_split: Transform, *extra_keys: str
    ) -> Blocks:
        whole_df = None if self.whole is None else transform_whole(self.whole)
        split_df = None if self.split is None else transform_split(self.split)
        return replace(
            self, keys=(*self.keys, *extra_keys), whole=whole_df, split=split_df
        )

    def select(self, *expressions: str) -> Blocks:
        return self.map(lambda df: df.selectExpr(*expressions))

    def where(self, condition: Column | str) -> Blocks:
        return self.map(lambda df: df.where(condition))

    def materialized(self) -> Blocks:
        if self.whole is None or self.split is None:
            return self.map(materialize)
        whole_df, split_df = run_concurrently(
            self.whole.sparkSession,
            lambda: materialize(self.whole),
            lambda: materialize(self.split),
        )
        return replace(self, whole=whole_df, split=split_df)

    def rows(self) -> DataFrame:
        return union_all(df for df in (self.whole, self.split) if df is not None)

    def per_sequence(self, *aggregates: str) -> DataFrame:
        """Aggregate to one row per sequence. Expects the keys followed by one column per SQL aggregate."""

        def aggregate_blocks(split_df: DataFrame) -> DataFrame:
            return (
                split_df.groupBy(*self.keys)
                .agg(*map(F.expr, aggregates))
                .toDF(*split_df.columns)
            )

        return self.map_each(lambda df: df, aggregate_blocks).rows()

    def merge_split(self, summary_sql: str, fold: Fold) -> DataFrame:
        """Fold each split sequence's per-block ``summary_sql`` values into one row of keys and ``merged``."""
        return _AggregationTree(self.keys, fold, False, self.split_rows).merge(
            self._summaries(summary_sql), self.n_blocks
        )

    def carries(
        self, summary_sql: str, fold: Fold, backward: bool = False
    ) -> DataFrame:
        """Return keys, ``block`` and ``carry``, the fold of all earlier blocks (later ones if ``backward``)."""
        return _AggregationTree(self.keys, fold, backward, self.split_rows).carries(
            self._summaries(summary_sql), self.n_blocks
        )

    def with_carry(
        self, summary_sql: str, fold: Fold, backward: bool = False
    ) -> Blocks:
        """Add the ``carry`` from :meth:`carries` to every row. Whole sequences get the fold's initial value."""

        def join_carries(split_df: DataFrame) -> DataFrame:
            checkpointed = replace(self, split=materialize(split_df))
            return checkpointed.join_split(
                checkpointed.carries(summary_sql, fold, backward)
            )

        return self.map_each(
            lambda df: df.withColumn("carry", F.expr(fold.start)), join_carries
        )

    def join_split(self, other: DataFrame) -> DataFrame:
        """Join the split rows one-to-one on the keys and ``block``, keeping them evenly partitioned."""
        return _repartition_and_join(self.split, other, self.keys, self.split_rows)

    def _summaries(self, summary_sql: str) -> DataFrame:
        return self.split.selectExpr(*self.keys, "block", f"{summary_sql} AS summary")


@dataclass(frozen=True)
class _AggregationTree:
    """Tree aggregation over rows of keys, ``block`` and ``summary``. Each node covers a bounded block range."""

    keys: tuple[str, ...]
    fold: Fold
    backward: bool
    n_rows: int | None

    def merge(self, summaries: DataFrame, n_blocks: int) -> DataFrame:
        nodes, n_nodes = self._nodes(summaries, n_blocks)
        if n_nodes > 1:
            return self.merge(self._summarise(nodes), n_nodes)
        seeded = nodes.selectExpr(
            *self.keys,
            f"concat(array({self.fold.start}), children.summary) AS summaries",
        )
        return self.fold.total(seeded).withColumnRenamed("folded", "merged")

    def carries(self, summaries: DataFrame, n_blocks: int) -> DataFrame:
        nodes, n_nodes = self._nodes(summaries, n_blocks)
        if n_nodes > 1:
            nodes = materialize(nodes)
            nodes = _repartition_and_join(
                nodes,
                self.carries(self._summarise(nodes), n_nodes),
                self.keys,
                self.n_rows,
            )
        else:
            nodes = nodes.withColumn("carry", F.expr(self.fold.start))
        shifted_sql = "concat(array(carry), slice(children.summary, 1, size(children) - 1)) AS summaries"
        folded = self.fold.running(
            nodes.selectExpr(*self.keys, "children.block AS block", shifted_sql)
        )
        return folded.selectExpr(
            *self.keys, "inline(arrays_zip(block, folded)) AS (block, carry)"
        )

    def _nodes(self, summaries: DataFrame, n_blocks: int) -> tuple[DataFrame, int]:
        fan_in = self.fold.fan_in(Limits.of(summaries.sparkSession).fan_in)
        comparator_sql = "r.block - l.block" if self.backward else "l.block - r.block"
        children_sql = f"array_sort(collect_list(struct(block, summary)), (l, r) -> int({comparator_sql})) AS children"
        node_keys = [*self.keys, "node"]
        partitioned = spread(
            summaries.selectExpr("*", f"block div {fan_in} AS node"),
            node_keys,
            self.n_rows,
        )
        nodes = partitioned.groupBy(*node_keys).agg(F.expr(children_sql))
        return nodes.withColumnRenamed("node", "block"), -(-n_blocks // fan_in)

    def _summarise(self, nodes: DataFrame) -> DataFrame:
        child_summaries = nodes.selectExpr(
            *self.keys, "block", "children.summary AS summaries"
        )
        return self.fold.total(child_summaries).withColumnRenamed("folded", "summary")


def _repartition_and_join(
    left: DataFrame, right: DataFrame, keys: tuple[str, ...], n_rows: int | None
) -> DataFrame:
    join_keys = [*keys, "block"]
    return spread(left, join_keys, n_rows).join(
        spread(right, join_keys, n_rows), join_keys
    )
