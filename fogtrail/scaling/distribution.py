"""Join and ranking helpers that keep work distributed regardless of data size and skew."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fogtrail.kernels.segments import in_worker
from fogtrail.scaling.limits import Limits, task_count
from fogtrail.scaling.scratch import materialize, materialize_with_aggregates

ROW_OVERHEAD_BYTES = 32

# A row's position in its partition: the low 33 bits of a monotonically increasing id.
POSITION_IN_PARTITION_SQL = f"(monotonically_increasing_id() & {(1 << 33) - 1})"


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, frames)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def compute_aggregates(frame: DataFrame, **aggregates: str) -> Row:
    """Evaluate named SQL aggregates over all rows of ``frame``."""
    return frame.selectExpr(
        *(f"{sql} AS {name}" for name, sql in aggregates.items())
    ).collect()[0]


def checksum(distinct_rows: DataFrame) -> int | None:
    """Compute an order-independent checksum of a set of distinct rows."""
    return compute_aggregates(distinct_rows, checksum="bit_xor(xxhash64(*))").checksum


def total_bytes_sql(frame: DataFrame, where: str = "true") -> str:
    """Build a SQL aggregate that estimates the in-memory size of a flat DataFrame's rows."""
    column_sizes = (
        f"coalesce(octet_length({name}), 0)" if dtype == "string" else "8"
        for name, dtype in frame.dtypes
    )
    return f"coalesce(sum(IF({where}, {ROW_OVERHEAD_BYTES}L + {' + '.join(column_sizes)}, 0)), 0)"


def fits_broadcast_limit(frame: DataFrame, n_bytes: int | None = None) -> bool:
    """Check whether a flat DataFrame fits the broadcast limit, measuring it unless ``n_bytes`` is given."""
    if n_bytes is None:
        n_bytes = compute_aggregates(frame, n_bytes=total_bytes_sql(frame)).n_bytes
    return n_bytes <= Limits.of(frame.sparkSession).broadcast_bytes


def broadcast_if_small(frame: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``frame`` fits the broadcast limit; otherwise leave it to be shuffled."""
    return F.broadcast(frame) if fits_broadcast_limit(frame, n_bytes) else frame


def prepare_join_side(frame: DataFrame) -> DataFrame:
    """Materialize and measure a flat DataFrame in one pass, then apply :func:`broadcast_if_small`."""
    materialized_df, metrics = materialize_with_aggregates(
        frame, n_bytes=total_bytes_sql(frame)
    )
    return broadcast_if_small(materialized_df, metrics.n_bytes)


def distinct_keys(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize the distinct ``keys`` for use as a join filter on other tables."""
    return prepare_join_side(frame.select(*keys).distinct())


def map_batches(
    frame: DataFrame,
    passthrough_cols: Sequence[str],
    input_cols: Sequence[str],
    func: Callable,
    added_schema: str,
) -> DataFrame:
    """Apply ``func`` to Arrow batches of ``passthrough_cols`` and ``input_cols``.

    ``func`` must return ``passthrough_cols`` followed by the columns in the DDL string ``added_schema``.
    """
    dtypes = dict(frame.dtypes)
    schema = ", ".join(
        [*(f"{name} {dtypes[name]}" for name in passthrough_cols), added_schema]
    )
    return frame.select(*passthrough_cols, *input_cols).mapInArrow(
        functools.partial(in_worker, func), schema
    )


def with_min_partitions(scan: DataFrame, min_partitions: int) -> DataFrame:
    """Ensure at least ``min_partitions`` for a scan that is too small for Spark to split but expensive to process."""
    if min_partitions < 1:
        raise ValueError(
            f"the number of partitions must be at least 1, got {min_partitions}"
        )
    has_enough_partitions = (
        min_partitions == 1 or scan.rdd.getNumPartitions() >= min_partitions
    )
    return scan if has_enough_partitions else scan.repartition(min_partitions)


def spread(
    frame: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` before expensive work, with an explicit partition count that AQE will not coalesce.

    The count is derived from ``n_rows`` if given, and from ``spark.sql.shuffle.partitions`` otherwise.
    """
    spark = frame.sparkSession
    min_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) if n_rows is None else 1
    )
    return frame.repartition(max(min_partitions, task_count(spark, n_rows or 0)), *keys)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id: str,
    right_id: str,
    tile_rows: int | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, salting each skewed join key across a grid of tiles.

    AQE detects skew from the size of the join input, so it misses keys with few input rows but a large output.
    ``left_id`` is hashed to a grid row and ``right_id`` to a grid column, so each pair is joined in exactly
    one tile of about ``tile_rows`` rows per side. With no join keys, all rows share a single grid.
    """
    on, tile_rows = list(on), tile_rows or Limits.of(left.sparkSession).tile_rows
    tagged_keys = left.select(*on, F.lit(True).alias("is_left")).union(
        right.select(*on, F.lit(False))
    )
    grid_sizes = tagged_keys.groupBy(*on).agg(
        F.expr(f"greatest(ceil(count_if(is_left) / {tile_rows}), 1) AS grid_rows"),
        F.expr(
            f"greatest(ceil(count_if(NOT is_left) / {tile_rows}), 1) AS grid_columns"
        ),
    )
    if on:
        skewed_keys = grid_sizes.where("grid_rows > 1 OR grid_columns > 1")
        skewed_keys, metrics = materialize_with_aggregates(
            skewed_keys, n_bytes=total_bytes_sql(skewed_keys)
        )
        if not metrics.n_bytes:
            return spread(left, on).join(spread(right, on), on)
        skewed_keys = broadcast_if_small(skewed_keys, metrics.n_bytes)
        left, right = (
            side.join(skewed_keys, on, "left").fillna(1, ["grid_rows", "grid_columns"])
            for side in (left, right)
        )
    else:
        grid_size_cols = {
            name: F.lit(n) for name, n in grid_sizes.first().asDict().items()
        }
        left, right = left.withColumns(grid_size_cols), right.withColumns(
            grid_size_cols
        )
    left = left.selectExpr(
        "* EXCEPT (grid_rows, grid_columns)",
        f"pmod(xxhash64({left_id}), grid_rows) AS tile_row",
        "explode(sequence(0L, grid_columns - 1)) AS tile_column",
    )
    right = right.selectExpr(
        "* EXCEPT (grid_rows, grid_columns)",
        "explode(sequence(0L, grid_rows - 1)) AS tile_row",
        f"pmod(xxhash64({right_id}), grid_columns) AS tile_column",
    )
    salted_keys = [*on, "tile_row", "tile_column"]
    return (
        spread(left, salted_keys)
        .join(spread(right, salted_keys), salted_keys)
        .drop("tile_row", "tile_column")
    )


def with_rank(
    frame: DataFrame, order: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order, using a range sort and per-partition offsets."""
    sorted_df = frame.orderBy(*order)
    indexed_df = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS part",
            f"{POSITION_IN_PARTITION_SQL} AS {rank_col}",
        )
    )
    partition_sizes = dict(sorted(indexed_df.groupBy("part").count().collect()))
    offset_rows = list(
        zip(partition_sizes, itertools.accumulate(partition_sizes.values(), initial=1))
    )
    offsets_df = create_local_df(
        frame.sparkSession, offset_rows, "part int, offset bigint"
    )
    ranked_df = indexed_df.join(
        broadcast_if_small(offsets_df, len(offset_rows) * ROW_OVERHEAD_BYTES), "part"
    )
    return ranked_df.withColumn(rank_col, F.expr(f"{rank_col} + offset")).drop(
        "part", "offset"
    )


def top_per_group(
    frame: DataFrame, group: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their rank in ``place``. Spark limits each group before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return frame.withColumn("place", row_number).where(F.col("place") <= n)
