"""Directly-follows relations between items, accounting for intervening events that may not have occurred."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fogtrail.functions.probability import DEFAULT_MIN_SUPPORT, meets_threshold
from fogtrail.kernels.successions import block_counts, sequence_counts
from fogtrail.operators.blocks import Blocks
from fogtrail.operators.folds import SqlFold
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.scaling.distribution import map_batches

COUNT_SCHEMA = "from_item string, to_item string, expected_count double"

# Fold state for a range of events: ``quiet`` is the probability that none of them occurs, and ``latest``
# maps each item to its probability of being in the last event that does.
LAST_ITEMS_FOLD = SqlFold(
    start="struct(1D AS quiet, cast(map() AS map<string, double>) AS latest)",
    combine="""struct(
        a.quiet * b.quiet AS quiet,
        map_filter(
            map_zip_with(a.latest, b.latest, (item, old, new) -> coalesce(old, 0D) * b.quiet + coalesce(new, 0D)),
            (item, weight) -> weight > 0) AS latest)""",
)


def direct_successions(
    database: SequenceDatabase, min_count: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Return the directly-follows graph as ``from_item``, ``to_item``, ``expected_count`` and ``rate``.

    One event directly follows another if both occur and no event between them does. ``rate`` is the
    count divided by the expected number of events that contain ``from_item``.
    """
    blocks = database.stored().blocks
    partials = map_batches(blocks.whole, [], ["events"], sequence_counts, COUNT_SCHEMA)
    if blocks.split is not None:
        last_items = "cast(map_entries(carry.latest) AS array<struct<item: string, weight: double>>) AS latest"
        with_carry = blocks.join_split(
            _summarize_block_endings(blocks).carries("ending", LAST_ITEMS_FOLD)
        ).selectExpr("events", last_items)
        partials = partials.union(
            map_batches(with_carry, [], with_carry.columns, block_counts, COUNT_SCHEMA)
        )
    counts = partials.groupBy("from_item", "to_item").agg(
        F.expr("sum(expected_count) AS expected_count")
    )
    item_rows = (
        blocks.rows()
        .select(F.inline("events"))
        .withColumn("from_item", F.explode("items"))
    )
    item_counts = item_rows.groupBy("from_item").agg(F.expr("sum(prob) AS chances"))
    graph = counts.where(meets_threshold("expected_count", min_count)).join(
        item_counts, "from_item"
    )
    return graph.selectExpr(
        "from_item",
        "to_item",
        "expected_count",
        "least(expected_count / chances, 1D) AS rate",
    )


def compute_last_item_probabilities(blocks: Blocks) -> DataFrame:
    """Return keys, ``item`` and ``weight``, the probability that the item is in the sequence's last occurring event."""
    last_items = _compute_block_last_items(blocks.whole, blocks.keys).select(
        *blocks.keys, "item", "weight"
    )
    if blocks.split is None:
        return last_items
    merged = _summarize_block_endings(blocks).merge_split("ending", LAST_ITEMS_FOLD)
    return last_items.union(merged.select(*blocks.keys, F.explode("merged.latest")))


def _compute_block_last_items(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    later_events = (
        Window.partitionBy(*keys, "block")
        .orderBy(F.desc("eid"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = df.selectExpr(
        "*", "aggregate(events, 1D, (quiet, e) -> quiet * (1 - e.prob)) AS quiet"
    )
    events = blocks.select(*keys, "block", "quiet", F.inline("events"))
    events = events.withColumn(
        "weight",
        F.col("prob")
        * F.coalesce(F.product(1 - F.col("prob")).over(later_events), F.lit(1.0)),
    )
    item_rows = events.where("weight > 0").withColumn("item", F.explode("items"))
    return item_rows.groupBy(*keys, "block", "quiet", "item").agg(
        F.expr("sum(weight) AS weight")
    )


def _summarize_block_endings(blocks: Blocks) -> Blocks:
    ending = F.expr(
        "struct(first(quiet) AS quiet, map_from_entries(collect_list((item, weight))) AS latest) AS ending"
    )
    return blocks.only_split().map(
        lambda df: _compute_block_last_items(df, blocks.keys)
        .groupBy(*blocks.keys, "block")
        .agg(ending)
    )
