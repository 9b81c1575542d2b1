"""Assemble item rows into sequences, using size statistics to decide which ones to split into blocks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fogtrail.kernels.packing import KEY_TYPES, pack_events
from fogtrail.operators.blocks import Blocks, Transform
from fogtrail.scaling.distribution import (
    POSITION_IN_PARTITION_SQL,
    broadcast_if_small,
    map_batches,
    spread,
    total_bytes_sql,
    compute_aggregates,
)
from fogtrail.scaling.limits import Limits, task_count
from fogtrail.scaling.scratch import materialize, materialize_with_aggregates

# Long sequences with fewer eids per row than this are split into fixed-width eid ranges, which avoids a sort.
DENSE_EIDS_PER_ROW = 16

EVENTS_SCHEMA = "events array<struct<eid: bigint, items: array<string>, prob: double>>"


def merge_events(
    df: DataFrame, keys: Sequence[str] = ("sid",), *extra_aggs: Column
) -> DataFrame:
    """Aggregate to one row per event, with sorted distinct ``items``, the maximum ``prob`` and ``extra_aggs``."""
    items = F.expr("sort_array(collect_set(item)) AS items")
    return df.groupBy(*keys, "eid").agg(items, F.expr("max(prob) AS prob"), *extra_aggs)


@dataclass(frozen=True)
class SequenceStats:
    """Sequence sizes, computed up front so that only sequences known to be small enough are shuffled by key alone.

    Attributes:
        sizes: One row per sequence: keys, ``n_rows``, ``first_eid``, ``last_eid`` and ``is_split``.
        total: Aggregates over ``sizes``, used to choose the execution plan.
        rejected: Rows that failed the ``accept`` predicate. Grouping normalizes -0.0 to 0.0 in these rows.
    """

    keys: tuple[str, ...]
    sizes: DataFrame
    total: Row
    rejected: DataFrame | None = None

    @classmethod
    def of_sizes(cls, sizes: DataFrame) -> SequenceStats:
        keys = tuple(sizes.drop("n_rows", "first_eid", "last_eid", "is_split").columns)
        return cls(
            keys,
            sizes,
            compute_aggregates(sizes, **_build_size_aggregates(sizes, keys)),
        )

    @classmethod
    def take(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        n_items: str,
        has_items: str,
        accept: str | None = None,
    ) -> SequenceStats:
        """Compute statistics in one scan, raising ``ValueError`` on invalid rows.

        ``n_items``, ``has_items`` and ``accept`` are row-level SQL expressions. Rows that fail ``accept`` pass
        through the aggregation as single-row groups, which avoids a second scan to retrieve them.
        """
        group_cols = [*keys]
        if accept is not None:
            is_accepted = F.expr(f"coalesce({accept}, false)")
            group_cols = [
                F.when(is_accepted, F.col(key)).alias(key) for key in keys
            ] + ["rejected"]
            rejected = F.struct(
                F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")
            )
            df = df.withColumn("rejected", F.when(~is_accepted, rejected))
        rules = [
            has_items,
            "double(prob) BETWEEN 0 AND 1",
            *(f"{name} IS NOT NULL" for name in (*keys, "eid")),
        ]
        counts_df = df.groupBy(*group_cols).agg(
            F.expr(f"sum({n_items}) AS n_rows"),
            F.expr("min(bigint(eid)) AS first_eid"),
            F.expr("max(bigint(eid)) AS last_eid"),
            F.expr(
                f"sum({n_items}) > {Limits.of(df.sparkSession).whole_rows} AS is_split"
            ),
            F.expr(f"count(*) - count_if({' AND '.join(rules)}) AS n_invalid"),
        )
        is_sequence = "true" if accept is None else "rejected IS NULL"
        n_invalid_sql = f"sum(IF({is_sequence}, n_invalid, 0))"
        counts_df, total = materialize_with_aggregates(
            counts_df,
            n_invalid=n_invalid_sql,
            **_build_size_aggregates(counts_df, keys, is_sequence),
        )
        if total.n_invalid:
            raise ValueError(
                f"{total.n_invalid} rows break the input rules; keep only the usable ones"
            )
        sizes = counts_df.where(is_sequence).select(
            *keys, "n_rows", "first_eid", "last_eid", "is_split"
        )
        rejected = (
            None
            if accept is None
            else counts_df.where(f"NOT {is_sequence}").select("rejected.row.*")
        )
        return cls(tuple(keys), sizes, total, rejected)

    @property
    def reads_twice(self) -> bool:
        """Whether both :meth:`lay_out` plans scan the input. Long, sparse sequences are materialized eagerly."""
        return self.total.n_split > 0 and self._fixed_cuts()[0] is not None

    def lay_out(self, df: DataFrame, to_events: Transform) -> Blocks:
        """Build the blocks without checkpointing them. Whole and split sequences each scan the input separately."""
        keys = list(self.keys)
        total = self.total
        split_df = None
        n_blocks = 1
        if total.n_split:
            split_df, n_blocks = self._cut(
                to_events(df.join(self._long_ones(), keys, "left_semi"))
            )
            df = df.join(self._long_ones(), keys, "left_anti")
        whole_df = _collect_events(
            to_events(spread(df, keys, total.n_rows - total.split_rows)), keys
        )
        return Blocks(
            self.keys,
            whole_df.selectExpr(*keys, "0L AS block", "events"),
            split_df,
            n_blocks,
            total.split_rows,
        )

    def lay_out_stored(self, df: DataFrame) -> Blocks:
        """Build checkpointed blocks from item rows. Whole and split sequences share one scan and one shuffle.

        Rows of long sequences are shuffled directly by block if the boundaries are known and no block can overload
        a task. Otherwise rows are pre-aggregated per input partition, and only the merged events are reshuffled.
        """
        keys = list(self.keys)
        total = self.total
        limits = Limits.of(df.sparkSession)
        if not total.n_split:
            whole_df = _collect_events_from_rows(spread(df, keys, total.n_rows), keys)
            return Blocks(
                self.keys,
                materialize(whole_df.selectExpr(*keys, "0L AS block", "events")),
                split_rows=0,
            )
        block_sql, n_blocks = self._fixed_cuts()
        is_direct = block_sql is not None and total.most_rows <= limits.task_rows
        bucket_sql = (
            block_sql
            if is_direct
            else f"xxhash64(spark_partition_id(), eid div {limits.block_events})"
        )
        bucketed_df = df.join(self._long_ones(), keys, "left").withColumn(
            "block", F.expr(f"IF(is_split, {bucket_sql}, NULL)")
        )
        group_cols = [*keys, "block"]
        packed_df = materialize(
            _collect_events_from_rows(
                spread(bucketed_df, group_cols, total.n_rows), group_cols
            )
        )
        split_df = packed_df.where("block IS NOT NULL")
        if not is_direct:
            exploded_df = split_df.select(*keys, F.inline("events")).withColumn(
                "item", F.explode("items")
            )
            split_df, n_blocks = self._cut(merge_events(exploded_df, keys))
        # Long sequences are read repeatedly, so materialize them separately to avoid rescanning all the others.
        split_df = (
            split_df
            if total.n_rows <= limits.task_rows and is_direct
            else materialize(split_df)
        )
        whole_df = packed_df.where("block IS NULL").withColumn("block", F.expr("0L"))
        return Blocks(self.keys, whole_df, split_df, n_blocks, total.split_rows)

    def _long_ones(self) -> DataFrame:
        return broadcast_if_small(
            self.sizes.where("is_split").select(*self.keys, "is_split"),
            self.total.split_bytes,
        )

    def _fixed_cuts(self) -> tuple[str | None, int]:
        """Return SQL mapping an eid to its block (None if eids are too sparse) and an upper bound on block IDs."""
        total = self.total
        width = Limits.of(self.sizes.sparkSession).block_events
        span = total.last_eid - total.first_eid
        is_dense = max(span, total.split_eids) <= DENSE_EIDS_PER_ROW * total.split_rows
        return (
            f"(eid - ({total.first_eid}L)) div {width}" if is_dense else None
        ), span // width + 1

    def _cut(self, events_df: DataFrame) -> tuple[DataFrame, int]:
        """Group the events of long sequences into blocks. Return the blocks and an upper bound on block IDs."""
        keys = self.keys
        n_tasks = task_count(events_df.sparkSession, self.total.split_rows)
        block_sql, n_blocks = self._fixed_cuts()
        if block_sql is not None:
            events_df = events_df.withColumn("block", F.expr(block_sql))
        else:
            # Range partitioning avoids skew for any eid distribution. Its bounds are sampled, so materialize it.
            width = Limits.of(events_df.sparkSession).block_events
            blocks_per_task = self.total.split_rows // width + 1
            n_blocks = n_tasks * blocks_per_task
            sorted_df = events_df.repartitionByRange(
                n_tasks, *keys, "eid"
            ).sortWithinPartitions(*keys, "eid")
            block_sql = f"spark_partition_id() * {blocks_per_task}L + {POSITION_IN_PARTITION_SQL} div {width}"
            events_df = materialize(sorted_df.withColumn("block", F.expr(block_sql)))
        return (
            _collect_events(
                events_df.repartition(n_tasks, *keys, "block"), [*keys, "block"]
            ),
            n_blocks,
        )


def _build_size_aggregates(
    sizes: DataFrame, keys: Sequence[str], is_sequence: str = "true"
) -> dict[str, str]:
    return dict(
        n_sequences=f"count_if({is_sequence})",
        n_rows=f"coalesce(sum(IF({is_sequence}, n_rows, 0)), 0)",
        most_rows="max(n_rows)",
        n_split="count_if(is_split)",
        split_rows="coalesce(sum(IF(is_split, n_rows, 0)), 0)",
        split_bytes=total_bytes_sql(sizes.select(*keys, "is_split"), where="is_split"),
        split_eids="sum(IF(is_split, double(last_eid) - first_eid, 0))",
        first_eid="min(IF(is_split, first_eid, NULL))",
        last_eid="max(IF(is_split, last_eid, NULL))",
    )


def _collect_events(events_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return events_df.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(struct(eid, items, prob))) AS events")
    )


def _collect_events_from_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`_collect_events`, for item rows partitioned by ``keys``. Sorts once, not twice per aggregate."""
    dtypes = dict(df.dtypes)
    if dtypes["item"] != "string" or not KEY_TYPES.issuperset(
        dtypes[key] for key in keys
    ):
        return _collect_events(merge_events(df, keys), keys)
    # Sorting by hash first resolves most comparisons early, even if the first key has low cardinality.
    sorted_df = df.sortWithinPartitions(F.xxhash64(*keys), *keys, "eid", "item")
    return map_batches(
        sorted_df,
        keys,
        ["eid", "item", "prob"],
        partial(pack_events, keys=list(keys)),
        EVENTS_SCHEMA,
    )
