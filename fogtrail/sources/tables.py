"""Schemas, schema validation and I/O for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from fogtrail.scaling.distribution import with_min_partitions

LINES_SCHEMA = "line_id bigint, file_name string, line string"

# Timestamps are UTC values stored as timestamp_ntz, so days and weeks do not depend on the session time zone.
SCHEMAS = {
    "observations": (
        "sid bigint, eid bigint, item string, prob double, observed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "triple_lines": LINES_SCHEMA,
    "sequence_lines": LINES_SCHEMA,
    "sequence_records": "record_id bigint, event_list array<struct<eid: bigint, items: array<string>, prob: double>>",
    "event_reviews": (
        "review_id bigint, sid bigint, eid bigint, verdict string, new_prob double, reviewed_at timestamp_ntz"
    ),
    "subjects": "sid bigint, cohort string, failed int",
    "pattern_lookups": "lookup_id bigint, sid bigint, pattern string",
    "watchlist": "pattern_id bigint, pattern string",
    "item_catalog": "item string, category string, severity string",
    "events": "user_id bigint, ts timestamp_ntz, event_type string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "part": "p_partkey bigint, p_type string",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema; ``spread`` ensures a partition for every core."""
    table = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return (
        with_min_partitions(table, spark.sparkContext.defaultParallelism)
        if spread
        else table
    )


def read_validated_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Validate the Parquet files against the declared schema, then read them with :func:`read_table`."""
    require_schema(spark.read.parquet(f"{data_dir}/{name}.parquet"), SCHEMAS[name])
    return read_table(spark, data_dir, name, spread)


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if ``path`` already exists."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def require_schema(frame: DataFrame, schema: str) -> None:
    """Raise unless ``frame`` matches the DDL ``schema``, including nested fields. Extra columns are allowed."""
    mismatches = _find_schema_mismatches(frame.schema, DataType.fromDDL(schema), "")
    if mismatches:
        raise ValueError("unexpected input schema: " + "; ".join(mismatches))


def _find_schema_mismatches(
    actual: DataType | None, expected: DataType, field_path: str
) -> list[str]:
    if actual is None:
        return [f"{field_path} is missing"]
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        actual_types = {field.name: field.dataType for field in actual}
        return [
            mismatch
            for field in expected
            for mismatch in _find_schema_mismatches(
                actual_types.get(field.name),
                field.dataType,
                f"{field_path}.{field.name}".lstrip("."),
            )
        ]
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _find_schema_mismatches(
            actual.elementType, expected.elementType, field_path
        )
    if actual == expected or {actual, expected} == {
        TimestampType(),
        TimestampNTZType(),
    }:
        return []
    return [f"{field_path} is {actual.simpleString()}, not {expected.simpleString()}"]
