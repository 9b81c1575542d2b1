"""File stream readers with explicit schemas, and the base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from fogtrail.sources.tables import SCHEMAS
from fogtrail.sources.text import LINE_COLUMNS, LINE_FEED


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files under ``path`` using the schema of the named table."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(path)
    )


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files under ``path`` as ``file_name`` and ``line`` columns."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .text(path, lineSep=LINE_FEED)
        .selectExpr(*LINE_COLUMNS)
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


class StreamJob(ABC):
    """Applies micro-batches to versioned tables under ``path`` with exactly-once semantics.

    Rows that arrive days late must still be included, so no watermark could bound a state store. State is
    kept in tables instead, and each write uses the batch ID as its version. A batch replayed after a
    restart retries only the uncommitted writes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start a background query on ``stream_df``; ``trigger`` is passed to the stream writer."""
        writer = stream_df.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data available since the last checkpoint and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()
