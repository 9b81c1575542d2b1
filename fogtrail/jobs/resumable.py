"""Resumable mining that writes a checkpoint after each pattern length."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fogtrail.functions.probability import DEFAULT_MIN_SUPPORT, Threshold
from fogtrail.operators.mining import DEFAULT_MAX_LENGTH, Miner
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.scaling.distribution import checksum
from fogtrail.sources.folders import pin_parameters
from fogtrail.sources.versioned import VersionedTable


def mine_with_checkpoints(
    database: SequenceDatabase,
    checkpoint_dir: str,
    min_support: Threshold | float = DEFAULT_MIN_SUPPORT,
    max_length: int = DEFAULT_MAX_LENGTH,
    *,
    method: str = "scan",
    allow_repeats: bool = False,
    stop_after: int | None = None,
) -> DataFrame:
    """Start or resume a mining run, checkpointing each pattern length in ``checkpoint_dir``.

    A partially written length is ignored and mined again, and a completed run is left unchanged. Resuming
    with different parameters or input sequences is rejected, but ``method`` may change.

    Args:
        stop_after: Pause once this pattern length has been checkpointed.

    Returns:
        The stored ``pattern``, ``length`` and ``support``, with the ``run_no`` that wrote each row.
    """
    database = database.stored()
    miner = Miner(
        database, min_support, max_length, method=method, allow_repeats=allow_repeats
    )
    checkpoints = VersionedTable(
        database.spark,
        checkpoint_dir,
        "pattern string, length int, support double, run_no int",
    )
    pin_parameters(
        database.spark,
        checkpoint_dir,
        threshold=miner.threshold,
        max_length=max_length,
        allow_repeats=allow_repeats,
        events=checksum(database.events()),
    )
    last_length = max(checkpoints.versions, default=0)
    last_level = None
    run_no = 1
    if last_length:
        last_level = checkpoints.written_at(last_length).drop("run_no")
        run_no = checkpoints.note(last_length)["run_no"] + 1
    for length, level in miner.levels(last_length, last_level, until=stop_after):
        checkpoints.replace(
            length, level.selectExpr("*", f"{run_no} AS run_no"), run_no=run_no
        )
    return checkpoints.history()
