"""Exactly-once sinks. Each processes available data and returns; reruns resume from a checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tilltrip.session import is_local, materialize
from tilltrip.sources.keyed_table import KeyedTable

STATE_PARTITIONS_SETTING = "spark.tilltrip.statePartitions"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# State never expires because scans can arrive arbitrarily late. RocksDB keeps it off-heap and
# uploads only each batch's changes. Explicit session settings override these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_stream(stream: DataFrame, folder: str) -> DataFrame:
    """Append a stream to a Parquet table under ``folder`` and return the table."""
    spark = stream.sparkSession
    path = f"{folder}/table"
    _run_until_complete(
        spark, stream.writeStream.format("parquet").option("path", path), folder
    )
    return spark.read.schema(stream.schema).parquet(path)


def upsert_stream(
    totals: DataFrame, key_columns: Sequence[str], folder: str
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a table and return the table."""
    table = KeyedTable(
        totals.sparkSession, f"{folder}/table", totals.schema, key_columns
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) in table.batches():
            # A replayed batch must still run, or Spark would not commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(batch_df, str(batch_id))

    _run_until_complete(
        table.spark,
        totals.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
    )
    return table.read()


def upsert_visits(
    totals: DataFrame, build_visits: Callable[[DataFrame], DataFrame], folder: str
) -> DataFrame:
    """Upsert one row per visit from a streaming aggregate keyed by ``visit_id`` and ``category``.

    State is stored per (visit, category), so entries stay small even for a very large visit. Each
    batch upserts its changed totals, then ``build_visits`` recomputes the affected visits from all
    their stored totals.
    """
    spark = totals.sparkSession
    totals_table = KeyedTable(
        spark, f"{folder}/cells", totals.schema, ["visit_id", "category"]
    )
    visits_table = KeyedTable(
        spark, f"{folder}/table", build_visits(totals_table.read()).schema, ["visit_id"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        totals_table.merge(batch_df, str(batch_id))
        visits_table.merge(
            build_visits(totals_table.read(visits=batch_df)), str(batch_id)
        )

    _run_until_complete(
        spark,
        totals.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
    )
    return visits_table.read()


def _get_state_partitions(spark: SparkSession) -> str:
    """Return the state partition count for a new query. It cannot change after the first start.

    Use ``STATE_PARTITIONS_SETTING``, falling back to the session's shuffle partitions. If neither
    is set, use the core count in local mode only, since a cluster may be resized after startup.
    """
    configured = spark.conf.get(
        STATE_PARTITIONS_SETTING, spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None)
    )
    if configured is None and is_local(spark):
        return str(spark.sparkContext.defaultParallelism)
    return configured or spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)


def _run_until_complete(
    spark: SparkSession, writer: DataStreamWriter, folder: str
) -> None:
    query_conf = {
        key: spark.conf.get(key, value) for key, value in STATE_SETTINGS.items()
    }
    query_conf[_SHUFFLE_PARTITIONS_SETTING] = _get_state_partitions(spark)
    original_conf = {key: spark.conf.get(key, None) for key in query_conf}
    # A query copies the session config at startup, so the original values can then be restored.
    try:
        for key, value in query_conf.items():
            spark.conf.set(key, value)
        checkpointed_writer = writer.option(
            "checkpointLocation", f"{folder}/checkpoint"
        )
        query = checkpointed_writer.trigger(availableNow=True).start()
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    try:
        query.awaitTermination()
    finally:
        query.stop()
