"""Detect documents that contain benchmark items, including reformatted or lightly edited copies."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fogtrail.llm.arrays import list_array, struct_array
from fogtrail.llm.frames import (
    count_shares,
    text_digest,
    broadcast_with_worker_cache,
    make_text_udf,
    sanitize_text,
    unique_column_name,
)
from fogtrail.llm.qgrams import MatchRule, PassageIndex
from fogtrail.scaling.distribution import (
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
    union_all,
)
from fogtrail.scaling.scratch import materialize, materialize_with_aggregates

LEAKS = "array<struct<item_id: bigint, edits: bigint, n_bytes: bigint>>"
SHARE_BYTES = 1 << 22

# About three words, or six Chinese characters. Shorter items, such as "yes", appear in any corpus by chance.
EVIDENCE_BYTES = 16


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    share_bytes: int = SHARE_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items that have a matching passage in ``text``.

    Each entry holds the ``item_id``, the minimum number of ``edits`` and that passage's ``n_bytes``. Items of any
    length are reported; use :func:`filter_significant_leaks` to drop trivial matches.

    The corpus is scanned but never materialized. The benchmark is sized and broadcast. Its index takes about 40
    times its size on each worker, so a benchmark larger than ``share_bytes`` is searched one shard at a time. Only
    each shard's matches are stored, and they are joined back once. Sharding does not affect the results.

    Null or empty texts and items never match, and an empty benchmark yields no leaks. Each row is evaluated
    independently of its id. Items with the same ``item_id``, including null, count as one item. Other columns are
    preserved, and an existing ``leaks`` column is replaced.
    """
    return _with_leaks(documents, "leaks", benchmark, rule, share_bytes)


def filter_significant_leaks(
    leaks: Column | str, min_bytes: int = EVIDENCE_BYTES
) -> Column:
    """Keep the ``leaks`` whose passage is at least ``min_bytes`` long, since shorter ones may match by chance."""
    return F.filter(leaks, lambda leak: leak["n_bytes"] >= min_bytes)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    share_bytes: int = SHARE_BYTES,
    min_bytes: int = EVIDENCE_BYTES,
) -> DataFrame:
    """Drop rows where :func:`find_leaks` matches a passage of at least ``min_bytes``. Columns are unchanged."""
    leaks_col = unique_column_name(documents, "leaks")
    annotated_df = _with_leaks(documents, leaks_col, benchmark, rule, share_bytes)
    return annotated_df.where(
        F.size(filter_significant_leaks(leaks_col, min_bytes)) == 0
    ).drop(leaks_col)


def _with_leaks(
    documents: DataFrame,
    name: str,
    benchmark: DataFrame,
    rule: MatchRule,
    share_bytes: int,
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    n_shards = count_shares(items, share_bytes)
    if n_shards == 1:
        return documents.withColumn(
            name, _best_leak_per_item(_make_search_udf(items, rule)("text"))
        )

    def search_shard(shard: int) -> DataFrame:
        """Search one benchmark shard in a separate job, so each worker holds only one index at a time."""
        search_udf = _make_search_udf(
            items.where(F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard), rule
        )
        matched_df = documents.select("text", search_udf("text").alias("leaks")).where(
            "size(leaks) > 0"
        )
        return materialize(
            matched_df.select(text_digest().alias("digest"), "leaks").distinct()
        )

    matches_by_digest = union_all(map(search_shard, range(n_shards))).groupBy("digest")
    leaks_df = matches_by_digest.agg(F.expr("flatten(collect_list(leaks)) AS leaks"))
    leaks_df, stats = materialize_with_aggregates(
        leaks_df, n_entries="coalesce(sum(2L + size(leaks)), 0)"
    )
    temp_cols = digest_col, matches_col = unique_column_name(
        documents, "digest"
    ), unique_column_name(documents, "found")
    leaks_df = broadcast_if_small(
        leaks_df.toDF(*temp_cols), 2 * ROW_OVERHEAD_BYTES * stats.n_entries
    )
    joined_df = documents.join(leaks_df, text_digest() == F.col(digest_col), "left")
    return joined_df.withColumn(
        name, _best_leak_per_item(F.coalesce(matches_col, F.array().cast(LEAKS)))
    ).drop(*temp_cols)


def _best_leak_per_item(leaks: Column) -> Column:
    """Deduplicate and sort leaks by ``item_id``, preferring the fewest edits, then the longest passage."""

    def append_if_new(acc: Column, candidate: Column) -> Column:
        is_duplicate = (F.size(acc) > 0) & F.element_at(acc, -1)["item_id"].eqNullSafe(
            candidate["item_id"]
        )
        return F.when(is_duplicate, acc).otherwise(
            F.array_append(acc, candidate["leak"])
        )

    keyed_leaks = F.transform(
        leaks,
        lambda x: F.struct(x["item_id"], x["edits"], -x["n_bytes"], x.alias("leak")),
    )
    return F.aggregate(F.array_sort(keyed_leaks), F.array().cast(LEAKS), append_if_new)


def _make_search_udf(items: DataFrame, rule: MatchRule) -> Callable:
    def build_index(table: pa.Table) -> tuple[pa.Array, PassageIndex]:
        return table["item_id"].combine_chunks(), PassageIndex(
            table["text"].combine_chunks(), rule
        )

    get_index = broadcast_with_worker_cache(
        items.sparkSession, items.toArrow(), build_index
    )

    def search(texts: pa.Array) -> pa.Array:
        item_ids, index = get_index()
        text_indices, item_indices, edits, n_bytes = index.search(texts)
        leaks = struct_array(
            item_id=item_ids.take(item_indices), edits=edits, n_bytes=n_bytes
        )
        return list_array(
            leaks, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )

    return make_text_udf(search, LEAKS)
