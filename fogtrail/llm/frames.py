"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from fogtrail.llm.arrays import SLICE_BYTES, slice_by_bytes
from fogtrail.scaling.distribution import (
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
    spread,
    compute_aggregates,
)
from fogtrail.scaling.scratch import materialize, materialize_with_aggregates

TEXT_BYTES_SQL = f"sum({ROW_OVERHEAD_BYTES}L + coalesce(octet_length(text), 0))"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 << 20
GROUPS_PER_TASK = 32


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's maximum Arrow batch size, unless the user has already configured it.

    Spark's default suits short rows. With whole documents, the JVM and each worker would hold several copies of
    batches tens of megabytes in size, and retain that memory afterwards.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def text_digest(column: Column | str = "text") -> Column:
    """Return a 128-bit hash of the sanitized text for use as a join key."""
    return F.substring(F.sha2(sanitize_text(column), 256), 1, 32)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable:
    """Create an Arrow UDF that calls ``func`` on whole, sanitized texts, about ``slice_bytes`` at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts, slice_bytes)]
        )

    limit_arrow_batch_size(SparkSession.active())
    udf = F.arrow_udf(apply_to_slices, return_type)
    return lambda column: udf(sanitize_text(column))


def map_texts(
    df: DataFrame, func: Callable, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` to batches holding about ``slice_bytes`` of ``text`` each."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"], slice_bytes)
        )
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply_to_slices, schema)


def broadcast_with_worker_cache(
    spark: SparkSession, value: Any, build: Callable[[Any], Any]
) -> Callable[[], Any]:
    """Broadcast plain data of bounded size and return a getter for ``build(value)``, computed once per worker."""
    broadcast_var = spark.sparkContext.broadcast({"value": value})

    def get_or_build():
        cache = broadcast_var.value
        if "built" not in cache:
            cache.update(built=build(cache["value"]), value=None)
        return cache["built"]

    return get_or_build


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a PyArrow filesystem and a path within it, for use in tasks."""
    return FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", path) if ":/" in path else os.path.abspath(path)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def count_shares(df: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards needed to split the ``text`` column into about ``shard_bytes`` each."""
    return math.ceil(
        (compute_aggregates(df, n_bytes=TEXT_BYTES_SQL).n_bytes or 1) / shard_bytes
    )


def repartition_groups(df: DataFrame, key: str, n_groups: int) -> DataFrame:
    """Repartition by ``key``, exceeding the session's shuffle partitions if there are many groups of a few MB."""
    n_partitions = math.ceil(n_groups / GROUPS_PER_TASK)
    has_enough_partitions = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) >= n_partitions
    )
    return (
        spread(df, [key])
        if has_enough_partitions
        else df.repartition(n_partitions, key)
    )


def apply_to_hash_blocks(
    df: DataFrame, block_bytes: int, func: Callable[[GroupedData, int], DataFrame]
) -> DataFrame:
    """Hash-partition ``doc_id, text`` rows into blocks that are stable across passes and retries, and apply ``func``.

    ``func`` receives the rows grouped by ``block`` and the number of blocks. It must return one row per input row,
    including the row hash ``key``. To avoid skew, a row with enough duplicates to overflow a block is processed
    once, and its result is joined back to every duplicate.
    """
    df = df.withColumn("key", F.xxhash64("doc_id", "text"))
    is_hot_key = F.expr(
        f"count(*) > 1 AND {TEXT_BYTES_SQL} > {block_bytes} AS is_heavy"
    )
    key_sizes_df = df.groupBy("key").agg(
        F.expr(f"{TEXT_BYTES_SQL} AS n_bytes"), is_hot_key
    )
    key_sizes_df, stats = materialize_with_aggregates(
        key_sizes_df, n_bytes="coalesce(sum(n_bytes), 1)", n_heavy="count_if(is_heavy)"
    )
    n_blocks = math.ceil(stats.n_bytes / block_bytes)

    def process_blocks(keyed_df: DataFrame) -> DataFrame:
        blocks_df = repartition_groups(
            keyed_df.withColumn("block", F.pmod("key", n_blocks)), "block", n_blocks
        )
        return func(blocks_df.groupBy("block"), n_blocks)

    if not stats.n_heavy:
        return process_blocks(df).drop("key")
    hot_keys_df = broadcast_if_small(key_sizes_df.where("is_heavy").select("key"))
    hot_rows_df = df.join(hot_keys_df, "key", "left_semi")
    results_df = materialize(
        process_blocks(
            df.join(hot_keys_df, "key", "left_anti").unionByName(hot_rows_df.distinct())
        )
    )
    hot_results_df = hot_rows_df.select("key").join(
        results_df.join(hot_keys_df, "key", "left_semi"), "key"
    )
    return (
        results_df.join(hot_keys_df, "key", "left_anti")
        .unionByName(hot_results_df)
        .drop("key")
    )
