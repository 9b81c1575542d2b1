"""Joins that match patterns to the relevant events of each sequence.

The result is a table of runs. A run's ``steps`` are the events in one block that may be relevant to the
pattern, as ``(eid, prob, hits)``, where ``hits[i]`` indicates whether the event contains element ``i``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.functions import patterns as P
from fogtrail.functions.evaluation import evaluate_once
from fogtrail.kernels import scans
from fogtrail.kernels.lattice import build_lattice
from fogtrail.kernels.segments import Batches
from fogtrail.operators.blocks import Blocks
from fogtrail.operators.scan import collect_patterns_if_small
from fogtrail.scaling.distribution import broadcast_if_small, map_batches, tiled_join
from fogtrail.scaling.limits import Limits

RUN_SCHEMA = "steps array<struct<eid: bigint, prob: double, hits: array<boolean>>>"

STEPS_SQL = """transform(
    filter(events, e -> exists(wanted, item -> array_contains(e.items, item))),
    e -> struct(
        e.eid AS eid,
        e.prob AS prob,
        transform(elements, element -> forall(element, item -> array_contains(e.items, item))) AS hits))"""

# Join tiles of requests and blocks are folded event by event, so they are much smaller than regular tiles.
REQUEST_TILE_ROWS = 16


def match_patterns(
    blocks: Blocks,
    patterns: DataFrame,
    postprocess: Callable[[Batches], Batches] = iter,
    result_schema: str = RUN_SCHEMA,
    has_past: bool = False,
    n_bytes: int | None = None,
) -> Blocks:
    """Return runs for each normalized ``pattern`` in the sequences that might contain it.

    A whole sequence qualifies if it contains all parts of the pattern, and a block of a split sequence if it
    contains any. Small pattern sets are broadcast, and larger ones are joined on their items.

    Args:
        postprocess: A batch function that replaces ``steps`` with the ``result_schema`` (DDL) columns on the executors.
        has_past: Whether the sequences continue earlier events. If so, whole sequences also qualify on any part.
        n_bytes: An upper bound on the size of the patterns, if known. Otherwise the size is measured.
    """
    pattern_names = collect_patterns_if_small(patterns, n_bytes)
    elements = [element for name in pattern_names or () for element in name.split("|")]
    lattice_result = pattern_names is not None and build_lattice(
        elements, Limits.of(patterns.sparkSession).broadcast_bytes
    )

    def match_with_join(df: DataFrame, needs_all: bool) -> DataFrame:
        runs = _match_by_join(df, blocks.keys, patterns, needs_all)
        return (
            runs
            if postprocess is iter
            else map_batches(
                runs, runs.drop("steps").columns, ["steps"], postprocess, result_schema
            )
        )

    def match_with_scan(df: DataFrame, needs_all: bool) -> DataFrame:
        lattice, element_ids = lattice_result
        n_elements = np.array([name.count("|") + 1 for name in pattern_names], int)
        pattern_elements = scans.PatternElements(
            pa.array(pattern_names, pa.string()),
            n_elements,
            np.array([element_ids[e] for e in elements], int),
        )
        find_steps = partial(
            scans.steps, lattice=lattice, elements=pattern_elements, needs_all=needs_all
        )
        passthrough_cols = df.drop("events").columns
        return map_batches(
            df,
            passthrough_cols,
            ["events"],
            lambda batches: postprocess(find_steps(batches)),
            f"pattern string, {result_schema}",
        )

    match_fn = match_with_scan if lattice_result else match_with_join
    return blocks.map_each(
        partial(match_fn, needs_all=not has_past),
        partial(match_fn, needs_all=False),
        "pattern",
    )


def match_requests(blocks: Blocks, requests: DataFrame) -> Blocks:
    """Return runs for distinct requests, each specifying a sequence's keys and one ``pattern``.

    Any additional columns in ``requests`` become keys of the runs.
    """

    def join_requests(df: DataFrame) -> DataFrame:
        joined = tiled_join(
            df, requests, blocks.keys, "block", "pattern", REQUEST_TILE_ROWS
        )
        return _with_steps(joined)

    return blocks.map(join_requests, *requests.drop(*blocks.keys).columns)


def match_itemsets(events: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Join each event to every distinct normalized ``itemset`` contained in its ``items``."""
    itemsets = broadcast_if_small(itemsets.select("itemset").distinct())
    keyed_itemsets = itemsets.selectExpr(
        "itemset", "split(itemset, ',') AS wanted", "wanted[0] AS anchor"
    )
    joined = events.withColumn("anchor", F.explode("items")).join(
        keyed_itemsets, "anchor"
    )
    matches = joined.where(
        "size(wanted) = 1 OR size(array_intersect(items, wanted)) = size(wanted)"
    )
    return matches.drop("anchor", "wanted")


def _with_steps(df: DataFrame) -> DataFrame:
    """Replace each row's ``events`` with the ``steps`` for its ``pattern``."""
    parsed_pattern = F.struct(
        P.elements().alias("elements"), F.array_distinct(P.items()).alias("wanted")
    )
    df = df.select("*", F.inline(F.array(parsed_pattern)))
    return df.selectExpr(
        "* EXCEPT (events, elements, wanted)", f"{evaluate_once(STEPS_SQL)} AS steps"
    )


def _match_by_join(
    blocks: DataFrame, keys: Sequence[str], patterns: DataFrame, needs_all: bool
) -> DataFrame:
    """Match blocks to patterns by item on a narrow projection, then join back to fetch their events."""
    block_keys = [*keys, "block"]
    block_items = blocks.selectExpr(
        *block_keys, "explode(array_distinct(flatten(events.items))) AS item"
    )
    pattern_items = (
        patterns.select("pattern")
        .distinct()
        .withColumn("sought", F.array_distinct(P.items()))
    )
    pattern_items = pattern_items.selectExpr(
        "pattern", "size(sought) AS n_sought", "explode(sought) AS item"
    )
    item_matches = tiled_join(
        block_items, pattern_items, ["item"], ", ".join(block_keys), "pattern"
    )
    item_matches = item_matches.groupBy(*block_keys, "pattern", "n_sought").count()
    pairs = item_matches.where("count = n_sought") if needs_all else item_matches
    return _with_steps(blocks.join(pairs.select(*block_keys, "pattern"), block_keys))
