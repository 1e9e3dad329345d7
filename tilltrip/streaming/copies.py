"""Deduplication of streaming DataFrames."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tilltrip.tasks import rebatch

_PRE_DEDUP_BATCH_ROWS = 100_000


def deduplicate_stream(stream: DataFrame, *key_columns: str) -> DataFrame:
    """Deduplicate a stream on ``key_columns``, no matter how late the duplicates arrive.

    Spark does no map-side combine before streaming deduplication, so a till that keeps resending
    one scan would skew the load onto a single task. Each task therefore deduplicates locally first.
    That step reads every row and column of ``stream``, so select and filter before calling this.
    """
    return stream.mapInArrow(_deduplicate_batches, stream.schema).dropDuplicates(
        list(key_columns)
    )


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in rebatch(batches, _PRE_DEDUP_BATCH_ROWS):
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()
