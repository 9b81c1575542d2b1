"""Prediction of the items in a sequence's next event."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.analysis.successions import (
    direct_successions,
    compute_last_item_probabilities,
)
from fogtrail.functions.evaluation import double
from fogtrail.kernels.votes import VOTE_DECIMALS, select_top_votes
from fogtrail.operators.blocks import Blocks
from fogtrail.operators.folds import SqlFold
from fogtrail.operators.sequences import SequenceDatabase, transform_events_sql
from fogtrail.scaling.distribution import (
    prepare_join_side,
    spread,
    top_per_group,
    with_rank,
)
from fogtrail.scaling.limits import Limits
from fogtrail.scaling.scratch import materialize, materialize_with_aggregates

# Smoothing pseudo-count added to each rate's denominator, so that the successors of a rare item get small votes.
IDLE_CHANCES = 10

# Recency decay: each event discounts earlier ones by this fraction of its probability, so older items weigh less.
RECENCY = 0.6

# Minimum and maximum number of entries per side of a (histories x successors) tile.
TILE_ENTRIES = 50_000, 2_000_000


@dataclass(frozen=True)
class NextItemModel:
    """A next-item predictor based on directly-follows rates, with the most frequent items as a fallback.

    Attributes:
        successors: The transition ``rate`` from each ``from_item`` to each ``item`` that directly follows it.
        common: The items found in the most training sequences, most frequent first. Its length is the number of
            items predicted.
    """

    successors: DataFrame
    common: list[str]

    @classmethod
    def fit(cls, training: SequenceDatabase, n_items: int) -> NextItemModel:
        training = training.stored()
        successors = direct_successions(training, min_count=0).selectExpr(
            "from_item",
            "to_item AS item",
            f"expected_count / (expected_count / rate + {IDLE_CHANCES}) AS rate",
        )
        sequence_items = training.blocks.rows().selectExpr(
            *training.keys, "explode(array_distinct(flatten(events.items))) AS item"
        )
        top_items = (
            sequence_items.distinct()
            .groupBy("item")
            .count()
            .orderBy(F.desc("count"), "item")
            .take(n_items)
        )
        return cls(materialize(successors), [row.item for row in top_items])

    def predict(self, histories: Blocks) -> DataFrame:
        """Return the keys, rank (``place``) and ``item`` of the most likely items in each sequence's next event."""
        keys = list(histories.keys)
        decayed_events_sql = transform_events_sql(prob=f"e.prob * {double(RECENCY)}")
        recent = compute_last_item_probabilities(
            histories.select("* EXCEPT (events)", f"{decayed_events_sql} AS events")
        )
        fallback = (
            histories.rows()
            .select(*keys)
            .distinct()
            .select(
                *keys,
                F.posexplode(F.lit(self.common).cast("array<string>")).alias(
                    "rank", "item"
                ),
            )
        )
        candidates = (
            self._leading_votes(recent, keys)
            .unionByName(fallback, allowMissingColumns=True)
            .groupBy(*keys, "item")
            .agg(
                F.expr(f"round(coalesce(sum(vote), 0), {VOTE_DECIMALS}) AS vote"),
                F.expr("min(rank) AS rank"),
            )
        )
        predictions = top_per_group(
            candidates,
            keys,
            [F.desc("vote"), F.asc_nulls_last("rank"), "item"],
            len(self.common),
        )
        return predictions.select(*keys, "place", "item")

    def _leading_votes(self, recent: DataFrame, keys: list[str]) -> DataFrame:
        """Return the keys, ``item`` and ``vote`` (sum of weight times rate) of each history's top-N candidates.

        A history scores nearly every item, which is far too much to shuffle. Histories and successors are therefore
        cogrouped into tiles. Each vote is fully aggregated within one tile, so a tile emits only its local top N.
        """
        spark = recent.sparkSession
        top_n = len(self.common)
        tile_keys = ["tile_row", "tile_column"]
        items = self.successors.selectExpr(
            "explode(array(from_item, item)) AS item"
        ).distinct()
        rank = F.nullif(
            F.array_position(F.lit(self.common).cast("array<string>"), F.col("item")),
            F.lit(0),
        )
        ranked = with_rank(
            items.withColumn("rank", rank), [F.asc_nulls_last("rank"), "item"], "code"
        )
        codes = prepare_join_side(ranked.drop("rank"))
        history_entries = (
            recent.join(codes, "item")
            .groupBy(*keys)
            .agg(F.expr("collect_list((code, weight)) AS entries"))
        )
        history_entries, (n_entries,) = materialize_with_aggregates(
            history_entries, n="coalesce(sum(size(entries)), 0)"
        )

        n_pairs, (min_size, max_size) = self.successors.count(), TILE_ENTRIES
        per_core_size = math.isqrt(
            n_entries * n_pairs // spark.sparkContext.defaultParallelism
        )
        tile_size = min(
            max(per_core_size, min_size), max_size, Limits.of(spark).task_rows
        )
        n_rows = n_entries // tile_size + 1
        n_columns = n_pairs // tile_size + 1
        pairs = self.successors.join(
            codes.toDF("from_item", "source"), "from_item"
        ).join(codes, "item")
        pairs = pairs.withColumn("tile_column", F.col("code") % n_columns)
        successor_entries = pairs.groupBy("tile_column", "source").agg(
            F.expr("collect_list((code, rate)) AS entries")
        )
        successor_entries = successor_entries.selectExpr(
            "*", f"explode(sequence(0L, {n_rows - 1}L)) AS tile_row"
        )
        history_entries = history_entries.withColumn(
            "tile_row", F.pmod(F.xxhash64(*keys), F.lit(n_rows))
        )
        history_entries = history_entries.selectExpr(
            "*", f"explode(sequence(0L, {n_columns - 1}L)) AS tile_column"
        )

        left, right = (
            spread(df, tile_keys, n_rows * n_columns * tile_size).groupBy(*tile_keys)
            for df in (history_entries, successor_entries)
        )
        key_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in history_entries.select(*keys).dtypes
        )
        top_votes = left.cogroup(right).applyInArrow(
            lambda histories, successors: select_top_votes(
                histories, successors, keys, top_n
            ),
            f"{key_schema}, code bigint, vote double",
        )
        return top_votes.join(codes, "code").select(*keys, "item", "vote")


def without_last_event(sequences: Blocks) -> Blocks:
    """Drop each sequence's last event to get the history used to predict it. Single-event sequences are omitted."""
    flagged = sequences.with_carry("true", SqlFold("false", "b"), backward=True)
    truncated_events_sql = (
        "IF(carry, events, slice(events, 1, size(events) - 1)) AS events"
    )
    return flagged.select("* EXCEPT (events, carry)", truncated_events_sql).where(
        "size(events) > 0"
    )
