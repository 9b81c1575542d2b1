"""The sequence database: item rows grouped into events, and events into ordered sequences."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fogtrail.functions.patterns import is_valid_item_sql
from fogtrail.operators.assembly import SequenceStats, merge_events
from fogtrail.operators.blocks import Blocks
from fogtrail.operators.folds import SqlFold
from fogtrail.scaling.distribution import broadcast_if_small, run_concurrently, spread
from fogtrail.scaling.limits import Limits
from fogtrail.scaling.scratch import materialize


def transform_events_sql(eid: str = "e.eid", prob: str = "e.prob") -> str:
    """Return SQL that rewrites a block's ``events``. ``eid`` and ``prob`` are SQL expressions over each event ``e``."""
    return f"transform(events, e -> struct({eid} AS eid, e.items AS items, {prob} AS prob))"


@dataclass(frozen=True)
class SequenceDatabase:
    """Sequences of uncertain events, stored in rows of bounded size.

    Attributes:
        blocks: Rows of keys, ``block`` and ``events``, an array of ``(eid, items, prob)`` sorted by ascending eid.
        sizes: One row per sequence: keys, ``n_rows``, ``first_eid``, ``last_eid`` and ``is_split``.
        n_sequences: Number of sequences, all of which are non-empty.
        n_split: Number of sequences split across multiple blocks.
        is_stored: Whether ``blocks`` is materialized and can be reused without recomputation.
        build_stored: Optional callable that materializes the blocks more cheaply than checkpointing ``blocks``.
    """

    blocks: Blocks
    sizes: DataFrame
    n_sequences: int
    n_split: int
    is_stored: bool = False
    build_stored: Callable[[], Blocks] | None = None

    @classmethod
    def from_rows(
        cls, rows: DataFrame, keys: Sequence[str] = ("sid",)
    ) -> SequenceDatabase:
        """Build a database from rows of keys, ``eid``, ``item`` and ``prob``, which may be unordered or duplicated.

        Nulls, items that are invalid in a pattern and probabilities outside [0, 1] raise an error. ``rows`` is
        scanned once here to collect statistics, and again by :meth:`stored`.
        """
        rows = _cast_columns(rows, keys, "item")
        stats = SequenceStats.take(rows, keys, "1", is_valid_item_sql("item"))
        database = cls._of(
            stats.lay_out(rows, lambda df: merge_events(df, keys)), stats
        )
        if database.n_split and not stats.reads_twice:
            return database
        return replace(database, build_stored=partial(stats.lay_out_stored, rows))

    @classmethod
    def sift(
        cls, rows: DataFrame, condition: str, keys: Sequence[str] = ("sid",)
    ) -> tuple[SequenceDatabase, DataFrame]:
        """Return a materialized :meth:`from_rows` of the rows matching the SQL ``condition``, and the rejected rows.

        ``rows`` is scanned twice regardless of how the results are used: once to collect statistics and
        rejected rows, and once to build the blocks.
        """
        stats = SequenceStats.take(
            rows, keys, "1", is_valid_item_sql("item"), condition
        )
        blocks = stats.lay_out_stored(
            _cast_columns(rows.where(condition), keys, "item")
        )
        return cls._of(blocks, stats, is_stored=True), stats.rejected

    @classmethod
    def from_events(
        cls, events: DataFrame, keys: Sequence[str] = ("sid",)
    ) -> SequenceDatabase:
        """Build a database from one row per event, as returned by :func:`merge_events`."""
        events = _cast_columns(events, keys, "items")
        stats = SequenceStats.take(events, keys, "size(items)", "size(items) > 0")
        return cls._of(stats.lay_out(events, lambda df: df), stats)

    @classmethod
    def from_sequences(
        cls, sequences: DataFrame, keys: Sequence[str] = ("sid",)
    ) -> SequenceDatabase:
        """Build a database, without a shuffle, from one row per sequence whose ``events`` are already sorted."""
        limits = Limits.of(sequences.sparkSession)
        materialized = materialize(
            sequences.selectExpr(
                *keys, "events", "bigint(size(flatten(events.items))) AS n_rows"
            )
        ).where("n_rows > 0")
        materialized = materialized.withColumn(
            "is_split", F.col("n_rows") > limits.whole_rows
        )
        sizes = materialized.selectExpr(
            *keys,
            "n_rows",
            "events[0].eid AS first_eid",
            "element_at(events, -1).eid AS last_eid",
            "is_split",
        )
        stats = SequenceStats.of_sizes(sizes)
        blocks = Blocks(
            tuple(keys),
            materialized.where("NOT is_split").selectExpr(
                *keys, "0L AS block", "events"
            ),
        )
        if (total := stats.total).n_split:
            block_size = limits.block_events
            slices_sql = f"transform(sequence(1, size(events), {block_size}), i -> slice(events, i, {block_size}))"
            split = materialized.where("is_split").selectExpr(
                *keys, f"posexplode({slices_sql}) AS (block, events)"
            )
            split = split.withColumn("block", F.expr("bigint(block)"))
            split = materialize(spread(split, [*keys, "block"], total.split_rows))
            blocks = replace(
                blocks,
                split=split,
                n_blocks=total.most_rows // block_size + 1,
                split_rows=total.split_rows,
            )
        return cls._of(blocks, stats, is_stored=True)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SequenceDatabase:
        """Load a database written by :meth:`save`."""
        blocks, stats = run_concurrently(
            spark,
            lambda: Blocks.load(spark, f"{path}/blocks"),
            lambda: SequenceStats.of_sizes(spark.read.parquet(f"{path}/sizes")),
        )
        return cls._of(blocks, stats, is_stored=True)

    @classmethod
    def _of(
        cls, blocks: Blocks, stats: SequenceStats, is_stored: bool = False
    ) -> SequenceDatabase:
        return cls(
            blocks, stats.sizes, stats.total.n_sequences, stats.total.n_split, is_stored
        )

    def save(self, path: str) -> None:
        """Write the database as Parquet to a new directory."""
        self.blocks.save(f"{path}/blocks")
        self.sizes.write.parquet(f"{path}/sizes")

    @property
    def spark(self) -> SparkSession:
        return self.sizes.sparkSession

    @property
    def keys(self) -> tuple[str, ...]:
        return self.blocks.keys

    def stored(self) -> SequenceDatabase:
        """Return this database checkpointed, for jobs that read it more than once."""
        if self.is_stored:
            return self
        build_blocks = self.build_stored or self.blocks.materialized
        return replace(self, blocks=build_blocks(), is_stored=True, build_stored=None)

    def where(self, condition: Column | str) -> SequenceDatabase:
        """Filter to the sequences whose key columns satisfy ``condition``."""
        stats = SequenceStats.of_sizes(self.sizes.where(condition))
        blocks = self.blocks.where(condition)
        return self._of(
            blocks if stats.total.n_split else blocks.only_whole(),
            stats,
            self.is_stored,
        )

    def with_key(
        self, name: str, value_sql: str, lookup_table: DataFrame
    ) -> SequenceDatabase:
        """Add a key column to group or filter by, such as a cohort or a label.

        ``value_sql`` is a non-null SQL expression over the columns of ``lookup_table``, which must have at most
        one row per sequence. Those columns are null for sequences with no matching row.
        """

        def add_key(df: DataFrame) -> DataFrame:
            return df.join(lookup_table, list(self.keys), "left").selectExpr(
                *df.columns, f"{value_sql} AS {name}"
            )

        def add_key_to_split(split: DataFrame) -> DataFrame:
            return split.join(
                broadcast_if_small(sizes.where("is_split").select(*self.keys, name)),
                list(self.keys),
            )

        sizes = materialize(add_key(self.sizes))
        return SequenceDatabase(
            self.blocks.map_each(add_key, add_key_to_split, name),
            sizes,
            self.n_sequences,
            self.n_split,
        )

    def events(self) -> DataFrame:
        """Return one row per event: keys, ``eid``, ``items`` and ``prob``."""
        return self.blocks.rows().select(*self.keys, F.inline("events"))

    def numbered_events(self) -> DataFrame:
        """Return :meth:`events` with ``event_no``, the 1-based position of each event in its sequence."""
        blocks = self.blocks.with_carry("bigint(size(events))", SqlFold("0L", "a + b"))
        exploded = blocks.rows().selectExpr(
            *self.keys, "carry", "posexplode(events) AS (position, event)"
        )
        return exploded.selectExpr(
            *self.keys, "carry + position + 1 AS event_no", "event.*"
        )


def _cast_columns(df: DataFrame, keys: Sequence[str], item_col: str) -> DataFrame:
    return df.selectExpr(*keys, "bigint(eid) AS eid", item_col, "double(prob) AS prob")
