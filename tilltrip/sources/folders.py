"""Helpers for small JSON documents and folder listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import logging
from typing import Any

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file. The path must exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a JSON document, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON document. Return ``None`` if it is missing or invalid (e.g. a partial write)."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def report(spark: SparkSession, folder: str, **metrics: float) -> None:
    """Log a job's metrics and write them to ``report.json`` in ``folder``."""
    log.info("%s: %s", folder, metrics)
    write_json(spark, f"{folder}/report.json", metrics)


def report_outputs(
    spark: SparkSession, folder: str, *names: str, **external_paths: str
) -> None:
    """Log a job's output paths and write them to ``outputs.json`` in ``folder``."""
    paths = {name: f"{folder}/{name}" for name in names} | external_paths
    log.info("Outputs: %s", ", ".join(paths.values()))
    write_json(spark, f"{folder}/outputs.json", paths)


def create_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    file_system.create(hadoop_path, False).close()
