"""SparkSession builder with defaults tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Mining writes a checkpoint per pattern length. Let Spark clean up those that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # CPU cost per byte is high even for small inputs, so use smaller partitions than the default.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The same query plans run for every pattern length, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Cap the batch size: rows can be whole documents or long blocks, and several copies of a batch are in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# TCP adds about 40 ms per Python task and mining runs many short tasks, so use Unix domain sockets locally.
# On a cluster, leave this to spark-submit, because a container's directory may exceed the socket path length limit.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and ``spark.checkpoint.dir`` come from spark-submit or ``settings``."""
    settings = settings or {}
    local_settings = (
        LOCAL_SETTINGS if settings.get("spark.master", "").startswith("local") else {}
    )
    return (
        SparkSession.builder.appName("fogtrail")
        .config(map=SETTINGS | local_settings | settings)
        .getOrCreate()
    )
