"""Reports and estimates for sizing a mining run and choosing its support threshold."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.functions import patterns as P
from fogtrail.functions.evaluation import double
from fogtrail.functions.probability import Threshold, meets_threshold
from fogtrail.operators.mining import DEFAULT_MAX_LENGTH, mine
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.scaling.distribution import run_concurrently, create_local_df
from fogtrail.scaling.scratch import materialize


def profile_sequence_lengths(database: SequenceDatabase) -> DataFrame:
    """Return summary statistics per ``size_class``, a sequence's event count rounded down to a power of two."""
    blocks = database.stored().blocks
    keys = list(database.keys)
    with_lengths = blocks.whole.selectExpr(
        "events", "bigint(size(events)) AS length", "true AS is_first"
    )
    if blocks.split is not None:
        lengths = blocks.split.groupBy(*keys).agg(
            F.expr("sum(size(events)) AS length"), F.expr("min(block) AS first")
        )
        with_lengths = with_lengths.union(
            blocks.split.join(lengths, keys).selectExpr(
                "events", "length", "block = first"
            )
        )
    with_lengths = with_lengths.withColumn(
        "size_class", F.expr("shiftleft(1L, length(bin(length)) - 1)")
    )
    items = with_lengths.selectExpr(
        "size_class", "explode(flatten(events.items)) AS item"
    )
    distinct_item_counts = items.groupBy("size_class").agg(
        F.expr("count(DISTINCT item) AS n_distinct_items")
    )
    totals = with_lengths.groupBy("size_class").agg(
        F.expr("count_if(is_first) AS n_sids"),
        F.expr("sum(size(events)) AS n_events"),
        F.expr("sum(size(flatten(events.items))) AS n_items"),
        F.expr("max(array_max(transform(events, e -> size(e.items)))) AS widest_event"),
        F.expr(
            "sum(aggregate(events, 0D, (total, e) -> total + e.prob)) AS expected_events"
        ),
    )
    return totals.join(distinct_item_counts, "size_class").select(
        "size_class",
        "n_sids",
        "n_events",
        "n_items",
        "n_distinct_items",
        "widest_event",
        "expected_events",
    )


def build_level_report(
    database: SequenceDatabase,
    min_support: Threshold | float,
    max_length: int = DEFAULT_MAX_LENGTH,
) -> DataFrame:
    """Return ``n_candidates``, ``n_frequent`` and ``max_support`` for each ``length`` that has candidates.

    Candidates are counted without being enumerated: F frequent items give 3F(F-1)/2 pairs. For longer patterns,
    each overlap contributes the number of patterns with it as a suffix times the number with it as a prefix.
    """
    database = database.stored()
    patterns = mine(database, min_support, max_length)
    frequent = patterns.groupBy("length").agg(
        F.expr("count(*) AS n_frequent"), F.expr("max(support) AS max_support")
    )
    item_counts = (
        database.events()
        .selectExpr("explode(items) AS item")
        .selectExpr("1 AS length", "count(DISTINCT item) AS n_candidates")
    )
    pair_counts = frequent.where("length = 1").selectExpr(
        "2", "3 * n_frequent * (n_frequent - 1) div 2"
    )
    overlaps = patterns.where("length > 1").select(
        "length",
        F.posexplode(F.array(P.drop_first(), P.drop_last())).alias("side", "overlap"),
    )
    join_sizes = overlaps.groupBy("length", "overlap").agg(
        F.expr("count_if(side = 0) * count_if(side = 1) AS n")
    )
    longer_counts = join_sizes.groupBy(F.expr("length + 1")).agg(F.sum("n"))
    levels = (
        item_counts.union(pair_counts)
        .union(longer_counts)
        .where(f"n_candidates > 0 AND length <= {max_length}")
    )
    return levels.join(frequent, "length", "left").fillna(0, "n_frequent")


def threshold_sweep(
    database: SequenceDatabase,
    thresholds: Mapping[int, Threshold | float],
    max_length: int = DEFAULT_MAX_LENGTH,
) -> DataFrame:
    """Count frequent patterns per threshold ``label`` and ``length``, mining only once at the lowest threshold."""
    levels = {
        label: Threshold.of(threshold).at(database.n_sequences)
        for label, threshold in thresholds.items()
    }
    levels_sql = ", ".join(
        f"struct({label} AS label, {double(level)} AS min_support)"
        for label, level in levels.items()
    )
    patterns = mine(database, min(levels.values()), max_length).selectExpr(
        "length", "support", f"inline(array({levels_sql}))"
    )
    return (
        patterns.where(meets_threshold("support", F.col("min_support")))
        .groupBy("label", "length", "min_support")
        .agg(F.expr("count(*) AS n_patterns"), F.expr("sum(support) AS total_support"))
    )


def mine_sample(
    rows: DataFrame,
    min_support: Threshold | float,
    rate: float,
    min_sequences: int = 0,
    max_length: int = DEFAULT_MAX_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Mine a deterministic sample of usable item rows, drawn by sid, returning ``pattern`` and ``est_support``.

    The rate is raised if needed to sample about ``min_sequences`` sequences. The estimate of a true support
    ``s`` is unbiased, with a standard deviation of at most ``sqrt(s * (1 - rate) / rate)``.
    """
    if not 0 < rate <= 1:
        raise ValueError(f"the sampling rate must lie in (0, 1], got {rate}")
    n_sequences = rows.select("sid").distinct().count()
    rate = min(1.0, max(rate, min_sequences / max(n_sequences, 1)))
    sample = SequenceDatabase.from_rows(
        rows.where(
            f"pmod(xxhash64(sid, {seed}), {1 << 40}) < {double(rate * (1 << 40))}"
        )
    )
    patterns = mine(
        sample, Threshold.of(min_support).at(n_sequences) * rate, max_length
    )
    return patterns.select("pattern", (F.col("support") / rate).alias("est_support"))


def estimate_pair_counts(rows: DataFrame, sample_pairs: int = 10_000) -> DataFrame:
    """Estimate counts of distinct items, same-event pairs and sequential pairs, as ``kind`` and ``n_estimate``.

    Items are counted exactly. Pair counts have a relative standard error of at most about
    ``1 / sqrt(sample_pairs)``, and are exact if there are fewer than ``sample_pairs`` pairs.
    """
    spark = rows.sparkSession
    item_spans, event_items, n_items = run_concurrently(
        spark,
        lambda: materialize(
            rows.groupBy("sid", "item").agg(
                F.expr("min(eid) AS first_eid"), F.expr("max(eid) AS last_eid")
            )
        ),
        lambda: materialize(rows.select("sid", "eid", "item").distinct()),
        rows.select("item").distinct().count,
    )
    n_itemset_pairs, n_sequential_pairs = run_concurrently(
        spark,
        lambda: _estimate_distinct_pairs(
            event_items, ["sid", "eid"], "a.item < b.item", n_items, sample_pairs
        ),
        lambda: _estimate_distinct_pairs(
            item_spans,
            ["sid"],
            "a.item != b.item AND a.first_eid < b.last_eid",
            n_items,
            sample_pairs,
        ),
    )
    return create_local_df(
        spark,
        [
            ("item", n_items),
            ("itemset", n_itemset_pairs),
            ("sequence", n_sequential_pairs),
        ],
        "kind string, n_estimate bigint",
    )


def _estimate_distinct_pairs(
    items: DataFrame,
    group_keys: Sequence[str],
    pair_condition: str,
    n_items: int,
    sample_pairs: int,
) -> int:
    """Estimate the number of distinct pairs by sampling those whose two items hash to the same bucket.

    Each pair is sampled with probability ``1 / n_buckets`` wherever it occurs, by an equi-join that never
    generates the others. The bucket count is reduced only until the sample is large enough, which also bounds
    the join output of any single group.
    """
    n_buckets = max(1, n_items**2 // (64 * sample_pairs))
    while True:
        bucket_sql = f"pmod(xxhash64(item), {n_buckets}) AS bucket"
        left, right = (
            items.selectExpr(*group_keys, bucket_sql, f"struct(*) AS {side}")
            for side in "ab"
        )
        pairs = left.join(right.hint("shuffle_hash"), [*group_keys, "bucket"]).where(
            pair_condition
        )
        n_sampled = pairs.selectExpr("a.item AS a", "b.item AS b").distinct().count()
        if n_buckets == 1 or n_sampled >= sample_pairs:
            return n_sampled * n_buckets
        n_buckets = max(1, math.floor(n_buckets * (n_sampled + 1) / (2 * sample_pairs)))
