"""Small-file utilities for any file system accessible through the session's Hadoop configuration."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, glob: str) -> list[str]:
    """Return a sorted list of the existing paths that match ``glob``."""
    fs, path = _resolve_hadoop_path(spark, glob)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def read_text(spark: SparkSession, name: str) -> str:
    fs, path = _resolve_hadoop_path(spark, name)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, name: str, text: str) -> None:
    """Create a text file atomically by writing to a temporary path and renaming it."""
    fs, path = _resolve_hadoop_path(spark, name)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, path):
        raise OSError(f"could not publish {name}")


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted when the application exits."""
    temp_dir = f"{parent}/_fogtrail-{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return temp_dir


def pin_parameters(spark: SparkSession, folder: str, **parameters: Any) -> None:
    """Record the parameters used to build the state in ``folder``; raise ``ValueError`` if they later differ."""
    params_path = f"{folder}/_PARAMETERS"
    requested_json = json.dumps(parameters, sort_keys=True, default=vars)
    if not glob_paths(spark, params_path):
        publish_text(spark, params_path, requested_json)
    elif json.loads(stored_json := read_text(spark, params_path)) != json.loads(
        requested_json
    ):
        raise ValueError(
            f"{folder} was built with other parameters, {stored_json}, and cannot go on with {requested_json}"
        )


def _resolve_hadoop_path(spark: SparkSession, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
