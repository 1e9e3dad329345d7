"""Read stored tables as streaming sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tilltrip.schemas import TABLE_SCHEMAS
from tilltrip.sources.folders import is_file, read_json, write_json
from tilltrip.sources.tables import compute_files_fingerprint, resolve_table_path

SINGLE_FILE_BATCHES = 3
MAX_FILES_PER_BATCH = 5_000

# Split a backlog into at least this many micro-batches so an interruption does not lose all progress.
_MIN_BATCHES = 3
_REPLAY_MARKER_FILE = "_replayed.json"


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    staging_dir: str,
    replay: int | None = None,
) -> DataFrame:
    """Stream a table's directory in place. Later runs pick up newly added files.

    If ``replay`` is set, copy a snapshot of the table to ``staging_dir`` in that many parts and
    stream those instead. A single-file table has no directory to monitor and is always replayed.
    If a replayed table changes, all its rows are redelivered.
    """
    path = resolve_table_path(spark, data_dir, table_name)
    num_batches = replay or _MIN_BATCHES
    if replay or is_file(spark, path):
        _write_replay_files(
            spark, path, table_name, staging_dir, replay or SINGLE_FILE_BATCHES
        )
        path = staging_dir
    files_per_batch = (
        len(spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path).inputFiles())
        // num_batches
    )
    reader = spark.readStream.option(
        "maxFilesPerTrigger", min(max(files_per_batch, 1), MAX_FILES_PER_BATCH)
    )
    return reader.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def _write_replay_files(
    spark: SparkSession, path: str, table_name: str, staging_dir: str, num_parts: int
) -> None:
    version = {"fingerprint": compute_files_fingerprint(spark, path)}
    if read_json(spark, f"{staging_dir}/{_REPLAY_MARKER_FILE}") != version:
        df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
        rows_per_file = math.ceil(df.count() / num_parts)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            staging_dir, mode="append"
        )
        write_json(spark, f"{staging_dir}/{_REPLAY_MARKER_FILE}", version)
