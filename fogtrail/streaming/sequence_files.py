"""Incrementally mine frequent patterns across all sequence files that arrive in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fogtrail.functions.probability import DEFAULT_PROBABILITY, Threshold
from fogtrail.jobs.maintenance import IncrementalPatterns
from fogtrail.operators.mining import DEFAULT_MAX_LENGTH
from fogtrail.operators.records import ENTRY_LIST_TYPE
from fogtrail.sources.folders import pin_parameters
from fogtrail.sources.text import assign_sequence_ids, parse_sequence_lines
from fogtrail.sources.versioned import VersionedTable
from fogtrail.streaming.feeds import StreamJob


class SequenceFilePatterns(StreamJob):
    """Publishes ``pattern`` and ``support`` after each batch. Historical data is rescanned only when needed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_support: Threshold | float,
        max_length: int = DEFAULT_MAX_LENGTH,
        prob: float = DEFAULT_PROBABILITY,
    ) -> None:
        super().__init__(spark, path)
        self.prob = prob
        self.sequences = VersionedTable(
            spark, f"{path}/sequences", f"events {ENTRY_LIST_TYPE}"
        )
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", "file_name string, line string, status string"
        )
        self.patterns = IncrementalPatterns(
            spark, f"{path}/patterns", min_support, max_length
        )
        pin_parameters(spark, self.sequences.path, prob=prob)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_sequence_lines(batch_df, self.prob)
        self.quarantine.replace(batch_id, parsed.malformed)
        self.sequences.replace(batch_id, parsed.accepted)
        new_sequences_df = self.sequences.written_at(batch_id)
        n_new_sequences = new_sequences_df.count()
        self.patterns.update(
            batch_id,
            n_new=n_new_sequences,
            n_changed=n_new_sequences,
            everything=lambda: assign_sequence_ids(self.sequences.history()),
            changed_now=lambda: assign_sequence_ids(new_sequences_df),
        )

    def result(self) -> DataFrame:
        return self.patterns.frequent()
