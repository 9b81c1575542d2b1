"""Tests for query plans, load balancing under skew, and recovery from task failures."""

from collections import Counter
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from fogtrail.operators import scan
from fogtrail.operators.mining import mine
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.plans import items, scoring
from fogtrail.scaling.distribution import (
    broadcast_if_small,
    map_batches,
    tiled_join,
    with_rank,
)
from fogtrail.scaling.scratch import materialize, get_shared_folder
from tests import model, samples
from tests.comparing import assert_rows_equal
from tests.expected import to_pattern_rows


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        scoring.sequence_support,
        scoring.weekly_pattern_support,
        items.pair_candidates,
        items.match_itemsets,
    ],
)
def test_plans_avoid_nested_loop_joins_and_row_wise_udfs(
    spark, odd_dir, split_gateway, capsys, query
):
    plan = get_query_plan(query(spark, odd_dir), capsys)
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "BatchEvalPython", "SinglePartition")
        if node in plan
    ]


def test_scan_prunes_columns_and_pushes_down_filters(spark, odd_dir, capsys):
    plan = get_query_plan(scoring.sequence_support(spark, odd_dir), capsys)
    assert "ReadSchema: struct<sid:bigint,eid:bigint,item:string,prob:double>" in plan
    assert "GreaterThan(prob,0.0)" in plan


@pytest.mark.parametrize("eid", ["id", "id * id * 1000"])
def test_skewed_sequence_is_balanced_across_partitions(spark, limits, eid):
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, -1, id div 9) sid", f"{eid} eid", "'a' item", "0.5 prob"
    )
    with limits(task_rows=2_500, block_events=64):
        blocks_df = SequenceDatabase.from_rows(df).blocks.rows()
        partition_sizes = (
            blocks_df.groupBy(F.spark_partition_id())
            .agg(F.sum(F.size("events")).alias("n"))
            .collect()
        )
    assert sum(row.n for row in partition_sizes) == 60_000
    assert max(row.n for row in partition_sizes) < 5_000


def test_tiled_join_spreads_skewed_key_and_emits_each_pair_once(spark):
    left, right = (
        spark.range(60).selectExpr("IF(id < 50, 0, id) AS key", f"id AS {side}")
        for side in "ab"
    )
    pairs = (
        tiled_join(left, right, ["key"], "a", "b", tile_rows=5)
        .select("a", "b", F.spark_partition_id())
        .collect()
    )
    assert_rows_equal([pair[:2] for pair in pairs], left.join(right, "key").drop("key"))
    assert max(Counter(pair[2] for pair in pairs).values()) < 0.7 * len(pairs)


def test_broadcasts_only_tables_within_size_limit(spark, limits):
    df = spark.range(100).selectExpr("repeat('x', 100) AS text")
    assert broadcast_if_small(df) is not df
    with limits(broadcast_bytes=10_000):
        assert broadcast_if_small(df) is df


def test_ranks_are_consecutive_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert_rows_equal(
            with_rank(spark.range(50), [F.desc("id")], "rank"),
            [(i, 50 - i) for i in range(50)],
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_task_retries_do_not_change_results(spark):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().partitionId() == 0
            and TaskContext.get().attemptNumber() == 0
        ):
            raise ConnectionError("lost on purpose")

    def flaky_map_batches(df, keep_cols, input_cols, func, added_schema):
        return map_batches(
            df,
            keep_cols,
            input_cols,
            lambda batches: fail_first_attempt(func(batches)),
            added_schema,
        )

    sequences = samples.random_sequences(seed=15)
    df = samples.create_items_df(spark, sequences)
    with mock.patch.object(scan, "map_batches", flaky_map_batches):
        actual_df = mine(
            SequenceDatabase.from_rows(df.mapInArrow(fail_first_attempt, df.schema)),
            2,
            max_length=2,
        )
    assert_rows_equal(
        actual_df.drop("length"), to_pattern_rows(model.mine(sequences, 2, 2))
    )


def test_checkpoints_use_configured_directory(spark, tmp_path):
    original_dir = get_shared_folder(spark).rpartition("/")[0]
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        materialize(spark.range(3))
        assert list(tmp_path.glob("*/rdd-*/part-*"))
    finally:
        spark.conf.set("spark.checkpoint.dir", original_dir)


def test_cluster_requires_shared_checkpoint_directory():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_checkpoint_directory_falls_back_to_shared_warehouse():
    mock_spark = mock.Mock(
        **{
            "sparkContext.getCheckpointDir.return_value": None,
            "sparkContext.master": "yarn",
        }
    )
    mock_spark.conf = {"spark.sql.warehouse.dir": "hdfs://store/warehouse"}
    get_shared_folder(mock_spark)
    assert mock_spark.sparkContext.setCheckpointDir.call_args.args[0].startswith(
        "hdfs://store/warehouse/_fogtrail-"
    )
