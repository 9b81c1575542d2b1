"""File-to-file jobs. Each writes only to new directories and routes malformed lines to a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fogtrail.functions.probability import (
    DEFAULT_MIN_SUPPORT,
    DEFAULT_PROBABILITY,
    Threshold,
    validate_probability,
)
from fogtrail.operators.mining import (
    DEFAULT_MAX_LENGTH,
    METHODS,
    validate_options,
    mine,
)
from fogtrail.operators.observations import with_probability
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.scaling.distribution import run_concurrently
from fogtrail.scaling.scratch import materialize
from fogtrail.sources import folders, text
from fogtrail.sources.tables import write_table

DEFAULT_SPLITS = 10
FILE_METHODS = (*METHODS, "store")
SOURCE_FORMATS = ("lines", "triples", "database")


def mine_files(
    spark: SparkSession,
    source: str,
    target: str,
    method: str = "scan",
    min_support: Threshold | float = DEFAULT_MIN_SUPPORT,
    max_length: int = DEFAULT_MAX_LENGTH,
    prob: float = DEFAULT_PROBABILITY,
    splits: int = DEFAULT_SPLITS,
    *,
    source_format: str = "lines",
    allow_repeats: bool = False,
    single_file: bool = True,
    quarantine: str | None = None,
) -> None:
    """Read sequences from files and write their frequent patterns as pattern lines.

    Args:
        source: Input file, directory or glob.
        target: Output directory, which must not already exist.
        method: ``scan`` or ``index`` to mine; ``store`` to save the parsed database at ``target`` instead.
        min_support: An absolute expected count, or a threshold relative to the number of valid lines.
        max_length: Maximum number of items in a pattern.
        prob: Probability assigned to every event.
        splits: Minimum number of input partitions.
        source_format: Sequence ``lines``, ``triples``, or a stored ``database``, which keeps its probabilities.
        single_file: Write one part file instead of one per task.
        quarantine: Output path for malformed lines. Defaults to ``<target>-quarantine``.
    """
    validate_options(method, max_length, FILE_METHODS)
    threshold = Threshold.of(min_support)
    quarantine = _validate_paths(spark, source, target, quarantine)
    if source_format == "lines":
        database = read_line_database(spark, source, quarantine, prob, splits)
    elif source_format == "triples":
        database = read_triple_database(spark, source, quarantine, prob)
    elif source_format == "database":
        database = SequenceDatabase.load(spark, source)
    else:
        raise ValueError(
            f"unknown source format {source_format!r}; choose from {', '.join(SOURCE_FORMATS)}"
        )
    if method == "store":
        database.save(target)
    else:
        patterns = mine(
            database, threshold, max_length, method=method, allow_repeats=allow_repeats
        )
        text.write_pattern_lines(patterns, target, single_file)


def convert_triples(
    spark: SparkSession, source: str, target: str, quarantine: str | None = None
) -> None:
    """Convert ``sid eid item`` lines, in any order, to one sequence line per sid."""
    database = read_triple_database(
        spark, source, _validate_paths(spark, source, target, quarantine)
    )
    text.format_sequences(database).select("line").write.text(target)


def load_triples(
    spark: SparkSession, source: str, target: str, quarantine: str | None = None
) -> DataFrame:
    """Write the valid ``sid eid item`` lines to a typed table without deduplicating, and return the table."""
    return write_table(
        _read_triples(
            spark, source, _validate_paths(spark, source, target, quarantine)
        ),
        target,
    )


def read_line_database(
    spark: SparkSession,
    source: str,
    quarantine: str,
    prob: float = DEFAULT_PROBABILITY,
    splits: int = DEFAULT_SPLITS,
) -> SequenceDatabase:
    """Read sequences from ``eid:item,item;eid:item`` lines, assigning probability ``prob`` to every event."""
    parsed = text.parse_sequence_lines(text.read_lines(spark, source, splits), prob)
    database, _ = run_concurrently(
        spark,
        lambda: text.assign_sequence_ids(parsed.accepted),
        lambda: parsed.malformed.write.parquet(quarantine),
    )
    return database


def read_triple_database(
    spark: SparkSession, source: str, quarantine: str, prob: float = DEFAULT_PROBABILITY
) -> SequenceDatabase:
    """Read sequences from ``sid eid item`` lines, assigning probability ``prob`` to every event."""
    validate_probability(prob)
    return SequenceDatabase.from_rows(
        with_probability(materialize(_read_triples(spark, source, quarantine)), prob)
    )


def audit_sequence_lines(
    lines: DataFrame, quarantine: str, strict: bool = False
) -> DataFrame:
    """Validate rows of ``file_name``, ``line_id`` and ``line``, and count them by file and ``status``.

    Malformed lines are written to ``quarantine``. If ``strict`` is set and there are any, a ValueError is then raised.
    """
    malformed = write_table(text.parse_sequence_lines(lines).malformed, quarantine)
    if strict and not malformed.isEmpty():
        raise ValueError(f"{malformed.count()} lines are malformed; see {quarantine}")
    grouped = text.validate_sequence_lines(lines).groupBy("file_name", "status")
    return grouped.agg(
        F.expr("count(*) AS n_lines"), F.expr("min(line_id) AS first_line_id")
    )


def _read_triples(spark: SparkSession, source: str, quarantine: str) -> DataFrame:
    parsed = text.parse_triples(text.read_lines(spark, source))
    parsed.malformed.write.parquet(quarantine)
    return parsed.accepted


def _validate_paths(
    spark: SparkSession, source: str, target: str, quarantine: str | None
) -> str:
    """Fail fast if the input is missing or an output path already exists. Returns the quarantine path."""
    if not source or not target:
        raise ValueError("both a source and a target path are required")
    if not folders.glob_paths(spark, source):
        raise FileNotFoundError(f"no input at {source}")
    quarantine = quarantine or f"{target.rstrip('/')}-quarantine"
    for path in (target, quarantine):
        if folders.glob_paths(spark, path):
            raise FileExistsError(f"{path} exists already")
    return quarantine
