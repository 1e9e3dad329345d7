"""Merge-on-read upserts on plain Parquet.

A merge writes only its batch's rows to a new version folder, then commits the batch with an empty
marker file. Readers resolve the committed versions to one row per key. Merge cost therefore scales
with batch size rather than table size, an interrupted merge is invisible to readers, and merges
are idempotent by batch name.

A table with ``visit_id`` among its keys is partitioned into buckets by ranges of that ID. A lookup
reads only the buckets of the requested visits, and only buckets that have accumulated many
versions are compacted.

Concurrent writers are not supported. Nothing is deleted here, since readers may still be active:
:meth:`KeyedTable.superseded_folders` lists the folders that a retention job may remove.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tilltrip.operators.inspection import filter_by_visits
from tilltrip.operators.partitioning import partition_by
from tilltrip.sources.folders import create_marker, list_names, read_json, write_json

MAX_LIVE_VERSIONS = 32
MAX_BUCKETS = 4_096

_MERGE_PREFIX = "fold"
_BATCH_PREFIX = "batch-"
_BUCKET_PREFIX = "bucket="
_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet-backed table with one row per unique combination of ``keys``.

    A merged row replaces the existing row with the same key or, if the table is ``additive``, is
    summed with it column by column. A row whose ``required`` column is null is a tombstone: it is
    stored, but excluded from :meth:`read`. ``required`` and ``bucket_visits`` (the size of each
    visit ID range) are fixed by the first merge.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    additive: bool = False
    required: str | None = None
    bucket_visits: int = 1 << 22

    def batches(self) -> list[str]:
        """Return the names of the merged batches in commit order."""
        return [
            entry.removeprefix(_BATCH_PREFIX)
            for entry in self._log()
            if entry != _MERGE_PREFIX
        ]

    def merge(self, changes_df: DataFrame, batch_name: str) -> None:
        """Upsert ``changes_df`` (one row per key), unless ``batch_name`` is already committed."""
        if _BATCH_PREFIX + batch_name not in self._log():
            self._commit(changes_df, _BATCH_PREFIX + batch_name)
            self.compact(MAX_LIVE_VERSIONS)

    def compact(self, max_versions: int = 1) -> None:
        """Compact each bucket with more than ``max_versions`` live versions into one version."""
        live_versions = self._layout()["versions"]
        to_compact = {
            bucket: versions
            for bucket, versions in live_versions.items()
            if len(versions) > max_versions
        }
        if to_compact:
            self._commit(self._resolve(to_compact), _MERGE_PREFIX, replaced=to_compact)

    def read(self, visits: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to ``visits`` if keyed by ``visit_id``."""
        required_column = self._layout()["required"]
        return self.records(visits).dropna(
            subset=[required_column] if required_column else []
        )

    def records(self, visits: DataFrame | None = None) -> DataFrame:
        """Return the same rows as :meth:`read`, plus tombstones."""
        layout = self._layout()
        live_versions = layout["versions"]
        if visits is not None:
            buckets = (
                visits.select(self._bucket(layout).cast("string")).distinct().collect()
            )
            live_versions = {
                bucket: live_versions[bucket]
                for (bucket,) in buckets
                if bucket in live_versions
            }
        return self._resolve(live_versions, visits)

    def read_batches(self, batch_names: Sequence[str]) -> DataFrame:
        """Return the result of merging only the named batches."""
        commit_log, versions = self._log(), {}
        for version in (commit_log.index(_BATCH_PREFIX + name) for name in batch_names):
            for bucket in self._buckets_of(version):
                versions.setdefault(bucket, []).append(version)
        return self._resolve(versions)

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by compaction. Only :meth:`read_batches` still reads them."""
        live_versions = self._layout()["versions"]
        return [
            self._bucket_folder(version, bucket)
            for version in range(len(self._log()))
            for bucket in self._buckets_of(version)
            if version not in live_versions[bucket]
        ]

    def _resolve(
        self, versions: Mapping[str, list[int]], visits: DataFrame | None = None
    ) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        partition_fields = [
            StructField("version", LongType()),
            StructField("bucket", IntegerType()),
        ]
        reader = self.spark.read.schema(StructType([*self.schema, *partition_fields]))
        folders = (
            self._bucket_folder(version, bucket)
            for bucket in versions
            for version in versions[bucket]
        )
        df = reader.option("basePath", f"{self.path}/rows").parquet(*folders)
        if visits is not None:
            df = filter_by_visits(df, visits)
        if max(map(len, versions.values())) > 1:
            if visits is None:
                # Keys are unique within a file, so map-side aggregation would buffer every row.
                df = partition_by(df, df.count(), *self.keys)
            value_columns = [
                name for name in self.schema.names if name not in self.keys
            ]
            agg_exprs = [
                F.sum(c) if self.additive else F.max_by(c, "version")
                for c in value_columns
            ]
            df = df.groupBy(*self.keys).agg(*agg_exprs).toDF(*self.keys, *value_columns)
        return df.select(*self.schema.names)

    def _commit(
        self, rows: DataFrame, log_entry: str, replaced: Collection[str] = ()
    ) -> None:
        version, layout = len(self._log()), self._layout()
        bucketed_df = rows.select(
            *self.schema.names, self._bucket(layout).alias("bucket")
        )
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.keys
        )
        writer = sorted_df.write.option("partitionOverwriteMode", "static").partitionBy(
            "bucket"
        )
        writer.parquet(self._folder(version), mode="overwrite")

        live_versions = {
            bucket: versions
            for bucket, versions in layout["versions"].items()
            if bucket not in replaced
        }
        for bucket in self._buckets_of(version):
            live_versions.setdefault(bucket, []).append(version)
        write_json(
            self.spark,
            f"{self._folder(version)}/{_LAYOUT_FILE}",
            layout | {"versions": live_versions},
        )
        create_marker(self.spark, f"{self.path}/log", f"{version:012d}-{log_entry}")

    def _bucket(self, layout: dict[str, Any]) -> Column:
        if "visit_id" not in self.keys:
            return F.lit(0)
        return F.expr(f"pmod(visit_id DIV {layout['bucket_visits']}, {MAX_BUCKETS})")

    def _layout(self) -> dict[str, Any]:
        """Return the table's settings and the live versions of each bucket."""
        if commit_log := self._log():
            return read_json(
                self.spark, f"{self._folder(len(commit_log) - 1)}/{_LAYOUT_FILE}"
            )
        return {
            "required": self.required,
            "bucket_visits": self.bucket_visits,
            "versions": {},
        }

    def _log(self) -> list[str]:
        """Return the commit log entries in order, starting at version 0."""
        return [
            name.partition("-")[2]
            for name in list_names(self.spark, f"{self.path}/log")
        ]

    def _buckets_of(self, version: int) -> list[str]:
        names = list_names(self.spark, self._folder(version))
        return [
            name.removeprefix(_BUCKET_PREFIX)
            for name in names
            if name.startswith(_BUCKET_PREFIX)
        ]

    def _folder(self, version: int) -> str:
        return f"{self.path}/rows/version={version}"

    def _bucket_folder(self, version: int, bucket: str) -> str:
        return f"{self._folder(version)}/{_BUCKET_PREFIX}{bucket}"
