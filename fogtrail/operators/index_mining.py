"""Level-wise mining that returns the frequent patterns and occurrence index for each pattern length."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.functions.probability import DEFAULT_DECIMALS, effective_threshold
from fogtrail.operators.index import OccurrenceIndex
from fogtrail.operators.long_sequences import SplitCounter
from fogtrail.operators.scan import compute_item_supports
from fogtrail.operators.sequences import SequenceDatabase


class Level(NamedTuple):
    """The frequent ``patterns`` of one length with their ``support``, and their ``index`` over all sequences."""

    patterns: DataFrame
    index: OccurrenceIndex


def mine_index_levels(
    database: SequenceDatabase,
    min_support: float,
    allow_repeats: bool = False,
    decimals: int = DEFAULT_DECIMALS,
) -> Iterator[Level]:
    """Yield checkpointed levels in order, ending with an empty one. Only the first scans the sequences."""
    blocks = database.stored().blocks
    patterns, split_index = _make_split_counter(
        min_support, allow_repeats, decimals
    ).items(compute_item_supports(blocks.whole), blocks)
    index = _merge_indexes(
        OccurrenceIndex.of_items(blocks.only_whole()).only(patterns.select("pattern")),
        split_index,
    )
    while True:
        index = index.materialized()
        yield Level(patterns, index)
        if patterns.isEmpty():
            return
        patterns, index = mine_next_level(index, min_support, allow_repeats, decimals)


def mine_next_level(
    index: OccurrenceIndex,
    min_support: float,
    allow_repeats: bool = False,
    decimals: int = DEFAULT_DECIMALS,
) -> Level:
    """Mine the next level using only the current level's index and an absolute support threshold.

    An index loaded from files is shuffled once, then reused to count supports and build the next index.
    """
    whole_index = replace(index, blocks=index.blocks.only_whole())
    whole_index = whole_index if whole_index.is_grouped else whole_index.materialized()
    split_parent_index = (
        None
        if index.blocks.split is None
        else OccurrenceIndex(index.blocks.only_split())
    )
    counter = _make_split_counter(min_support, allow_repeats, decimals)
    patterns, split_index = counter.children(
        whole_index.extension_supports(allow_repeats), split_parent_index
    )
    return Level(patterns, _merge_indexes(whole_index.advance(patterns), split_index))


def _make_split_counter(
    min_support: float, allow_repeats: bool, decimals: int
) -> SplitCounter:
    threshold = F.lit(effective_threshold(min_support, decimals))
    return SplitCounter(lambda df: df.withColumn("bar", threshold), allow_repeats)


def _merge_indexes(
    whole: OccurrenceIndex, split: OccurrenceIndex | None
) -> OccurrenceIndex:
    return (
        whole
        if split is None
        else replace(whole, blocks=replace(split.blocks, whole=whole.blocks.whole))
    )
