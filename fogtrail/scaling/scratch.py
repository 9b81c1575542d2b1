"""Checkpoints and scratch paths on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from fogtrail.sources.folders import create_temporary_folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under ``spark.checkpoint.dir``.

    If no checkpoint directory is set, create a temporary one in the session's warehouse that is deleted when
    the application exits. This fallback raises ``ValueError`` on a cluster whose warehouse is a local path.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and urlparse(configured_dir).path.strip("./") in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir") or ""
        if urlparse(warehouse_dir).scheme in ("", "file") and not sc.master.startswith(
            "local"
        ):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(create_temporary_folder(spark, warehouse_dir))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory without creating it."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute ``frame`` once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_aggregates(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, Row]:
    """Checkpoint ``frame`` with :func:`materialize` and evaluate named SQL aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation,
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()),
        )
    )
    return materialized_df, Row(**observation.get)
