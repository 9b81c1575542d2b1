"""Table-to-table jobs over item rows. Each writes its output tables and a ``quarantine`` table under ``output_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.functions.probability import DEFAULT_MIN_SUPPORT, Threshold
from fogtrail.operators.index import OccurrenceIndex
from fogtrail.operators.index_mining import mine_index_levels
from fogtrail.operators.mining import DEFAULT_MAX_LENGTH, validate_options, mine
from fogtrail.operators.observations import (
    IS_USABLE_SQL,
    flag_conflicts,
    unusable,
    usable,
)
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.scaling.distribution import union_all
from fogtrail.sources.tables import SCHEMAS, require_schema, write_table


def ingest(observations: DataFrame, output_dir: str) -> SequenceDatabase:
    """Materialize valid rows as sequences and quarantine the rest with their ``status``. Scans the input twice."""
    database, rejected_df = SequenceDatabase.sift(observations, IS_USABLE_SQL)
    unusable(rejected_df).write.parquet(f"{output_dir}/quarantine")
    return database


def mine_table(
    observations: DataFrame,
    output_dir: str,
    min_support: Threshold | float = DEFAULT_MIN_SUPPORT,
    max_length: int = DEFAULT_MAX_LENGTH,
    method: str = "scan",
) -> DataFrame:
    """Write the frequent patterns to ``patterns`` and return that table."""
    validate_options(method, max_length)
    return write_table(
        mine(ingest(observations, output_dir), min_support, max_length, method=method),
        f"{output_dir}/patterns",
    )


def mine_and_index(
    observations: DataFrame,
    output_dir: str,
    min_support: Threshold | float = DEFAULT_MIN_SUPPORT,
    max_length: int = DEFAULT_MAX_LENGTH,
) -> tuple[DataFrame, OccurrenceIndex]:
    """Run index-based mining, writing frequent patterns to ``patterns`` and occurrence lists to ``index/<length>``."""
    validate_options("index", max_length)
    database = ingest(observations, output_dir)
    threshold = Threshold.of(min_support)
    pattern_dfs = []
    levels = mine_index_levels(
        database, threshold.at(database.n_sequences), decimals=threshold.decimals
    )
    for length, level in zip(range(1, max_length + 1), levels):
        level.index.save(f"{output_dir}/index/{length}")
        pattern_dfs.append(
            level.patterns.selectExpr("pattern", f"{length} AS length", "support")
        )
    patterns = write_table(union_all(pattern_dfs), f"{output_dir}/patterns")
    return patterns, OccurrenceIndex.load(database.spark, f"{output_dir}/index/*")


def validate(
    observations: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write the usable rows to ``accepted`` and return counts of all rows by arrival date and ``status``.

    With ``strict``, any status other than ``ok`` or ``impossible`` fails the job after both tables are written.
    """
    require_schema(observations, SCHEMAS["observations"])
    accepted_df = write_table(
        flag_conflicts(usable(observations)), f"{output_dir}/accepted"
    )
    checked_df = accepted_df.unionByName(
        write_table(unusable(observations), f"{output_dir}/quarantine")
    )
    invalid_df = checked_df.where("status NOT IN ('ok', 'impossible')")
    if strict and not invalid_df.isEmpty():
        raise ValueError(
            f"{invalid_df.count()} rows break the input rules; see {output_dir}"
        )
    grouped = checked_df.groupBy(
        F.to_date("received_at").alias("received_on"), "status"
    )
    return grouped.agg(
        F.expr("count(*) AS n_rows"), F.expr("count(DISTINCT sid) AS n_sids")
    )
