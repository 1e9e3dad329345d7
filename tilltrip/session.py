"""Spark session setup, scratch storage, checkpointing, and size-limited broadcast and collect."""

from __future__ import annotations

import gc
import logging
import math
import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 500_000
MAX_CONCURRENT_STEPS = 6

# Performance tuning only; job results do not depend on these settings.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Clean up the checkpoints of completed training iterations.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share their initial stages, so keep the generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Training runs hundreds of short Python tasks, and Unix domain sockets reduce their latency.
# Local mode only: temporary paths on a cluster can exceed the socket path length limit.
LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}
# A task retried after executor loss may read its rows in a different order, and so number or
# sample them differently. Checksums let Spark detect this and rerun the downstream stages.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, which supplies its own."""
    is_local_master = _LOCAL_MASTER_PATTERN.fullmatch(master or "")
    defaults = DEFAULT_SETTINGS | (
        LOCAL_SETTINGS if is_local_master else CLUSTER_SETTINGS
    )
    builder = SparkSession.builder.appName("tilltrip").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(_LOCAL_MASTER_PATTERN.fullmatch(spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tilltrip-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Log and return a job's output folder: ``output_dir`` if set, else a new scratch path."""
    folder = output_dir or new_scratch_path(spark, prefix)
    log.info("Writing to %s", folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so it is computed once and survives executor loss.

    A checkpoint retains its plan's size estimate, and a join multiplies its inputs' estimates.
    Over many iterations the estimate would grow to millions of digits, making planning take
    minutes and exhaust the heap. It is therefore reset once it no longer fits in a long.
    """
    spark = df.sparkSession
    get_shared_folder(spark)
    checkpointed_df = df.checkpoint()
    execution = checkpointed_df._jdf.queryExecution()
    if execution.analyzed().stats().sizeInBytes() < 2**63:
        return checkpointed_df
    create_jdf = spark._jsparkSession.internalCreateDataFrame
    return DataFrame(
        create_jdf(execution.toRdd(), checkpointed_df._jdf.schema(), False), spark
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it has at most ``max_rows`` rows."""
    df = materialize(df)
    # A small lookup table may be spread across thousands of nearly empty partitions.
    coalesced_df = df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    return F.broadcast(coalesced_df) if coalesced_df.count() <= max_rows else df


def release_unused(spark: SparkSession) -> None:
    """Trigger cleanup of unreferenced broadcasts, shuffle files and checkpoints.

    Spark only cleans these up after their handles are garbage collected, first in Python and then
    in the JVM. That can otherwise take half an hour, so long jobs call this between steps.
    """
    gc.collect()
    spark._jvm.System.gc()


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows needed to build a plan or file header, raising if there are over ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}")
    return rows


def run_concurrently(
    *steps: Callable[[], Result], max_workers: float = math.inf
) -> list[Result]:
    """Run independent steps concurrently to make use of otherwise idle cores.

    Use ``max_workers`` to lower the concurrency of memory-intensive steps.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(int(min(max_workers, MAX_CONCURRENT_STEPS)) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
