"""Two-level shuffle for jobs with too many tasks for a direct all-to-all exchange.

With ``n`` senders and ``n`` shards, packed buffers shrink to single keys, and a hot key's shard gets a row from
every sender. Intermediate relays limit each task's fan-out to about ``sqrt(n)`` and pre-aggregate counts by key.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.llm.arrays import find_in_sorted, pack, run_offsets, run_starts, unpack
from fogtrail.llm.frames import repartition_groups

# Maximum shard count for a direct exchange. Below this, a second shuffle costs more than it saves.
DIRECT_SHARDS = 1024

# The upper 32 bits of a key are its shard. Aggregation sums ``weight`` and takes the minimum ``place``.
COUNT_DTYPE = np.dtype([("key", "<i8"), ("weight", "<i8"), ("place", "<i8")])
COUNTS_SCHEMA = "target bigint, tallies binary, sender bigint"
REPLIES_SCHEMA = "sender bigint, tallies binary"


def get_shards_per_relay(n_shards: int) -> int:
    """Return the shards per relay, or 0 if no relay is needed. Callers must round the shard count up to its square."""
    return 0 if n_shards <= DIRECT_SHARDS else math.isqrt(n_shards - 1) + 1


def partition_by_target(
    records: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct targets and one packed buffer of records per target, preserving record order."""
    order = np.argsort(targets, kind="stable")
    offsets = run_offsets(targets[order])
    buffers = pack(records[order].ravel(), offsets * math.prod(records.shape[1:]))
    return targets[order[offsets[:-1]]].astype(np.int64), buffers


def route_counts(
    counts: np.ndarray, sender: int, shards_per_target: int = 1
) -> pa.Table:
    """Pack counts into ``COUNTS_SCHEMA`` rows, one per group of ``shards_per_target`` shards."""
    targets, buffers = partition_by_target(
        counts, (counts["key"] >> 32) // shards_per_target
    )
    return pa.table(
        {"target": targets, "tallies": buffers, "sender": np.full(len(targets), sender)}
    )


def aggregate_repeated_keys(counts: DataFrame, shards_per_relay: int) -> DataFrame:
    """Return ``REPLIES_SCHEMA`` rows giving each sender the global totals of its keys with total weight above 1."""
    relayed = counts.withColumn(
        "relay", F.expr(f"target * {shards_per_relay} + sender % {shards_per_relay}")
    )
    relays = repartition_groups(
        relayed, "relay", shards_per_relay * shards_per_relay
    ).groupBy("relay")
    partial_sums = relays.applyInArrow(
        lambda rows: route_counts(
            sum_by_key(unpack_counts(rows)), rows["relay"][0].as_py()
        ),
        COUNTS_SCHEMA,
    )
    totals = partial_sums.groupBy("target").applyInArrow(
        lambda rows: _build_replies(rows, rows), REPLIES_SCHEMA
    )
    return relays.cogroup(totals.groupBy("sender")).applyInArrow(
        _build_replies, REPLIES_SCHEMA
    )


def unpack_counts(rows: pa.Table) -> np.ndarray:
    return unpack(rows["tallies"], COUNT_DTYPE)[0]


def sum_by_key(counts: np.ndarray) -> np.ndarray:
    """Aggregate counts into one record per key, sorted by key."""
    counts = counts[np.argsort(counts["key"])]
    group_starts = run_starts(counts["key"])
    totals = counts[group_starts]
    totals["weight"] = np.add.reduceat(counts["weight"], group_starts)
    totals["place"] = np.minimum.reduceat(counts["place"], group_starts)
    return totals


def _build_replies(asked: pa.Table, known: pa.Table) -> pa.Table:
    (requests, offsets), totals = unpack(asked["tallies"], COUNT_DTYPE), sum_by_key(
        unpack_counts(known)
    )
    totals = totals[totals["weight"] > 1]
    found, indices = find_in_sorted(totals["key"], requests["key"])
    senders = np.repeat(asked["sender"].to_numpy(), np.diff(offsets))
    return pa.table(
        list(partition_by_target(totals[indices], senders[found])),
        ["sender", "tallies"],
    )
