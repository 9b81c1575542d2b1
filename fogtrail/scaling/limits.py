"""Size limits used to choose between equivalent execution plans. They never affect results."""

from __future__ import annotations

import math
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.fogtrail."


@dataclass(frozen=True)
class Limits:
    """Size limits, each of which can be overridden with the session config ``spark.fogtrail.<name>``.

    Attributes:
        whole_rows: Maximum item rows in a sequence stored as a single row. Longer sequences are split.
        block_events: Maximum events per block of a split sequence.
        fan_in: Maximum block summaries merged in a single row.
        tile_rows: Rows per side in each tile of a many-to-many join.
        task_rows: Target number of item rows per task.
        broadcast_bytes: Maximum measured size of a broadcast table, in bytes.
        store_buckets: Hash buckets for a new stored table, per period if applicable. Existing tables keep their count.
        range_rows: Rows per bucket after which an event store starts a new eid range.
    """

    whole_rows: int = 2048
    block_events: int = 512
    fan_in: int = 512
    tile_rows: int = 512
    task_rows: int = 8_000_000
    broadcast_bytes: int = 64 << 20
    store_buckets: int = 8
    range_rows: int = 4_000_000

    def __post_init__(self) -> None:
        sizes = (
            self.whole_rows,
            self.block_events,
            self.tile_rows,
            self.task_rows,
            self.store_buckets,
            self.range_rows,
        )
        if min(sizes) < 1 or self.fan_in < 2:
            raise ValueError(
                f"limits must be positive and fan_in at least 2, got {self}"
            )

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        return cls(
            **{
                f.name: int(spark.conf.get(SETTING_PREFIX + f.name, str(f.default)))
                for f in fields(cls)
            }
        )


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for CPU-bound work: at least one per core, sized for at most ``task_rows`` each."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / Limits.of(spark).task_rows),
    )
