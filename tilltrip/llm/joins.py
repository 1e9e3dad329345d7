"""Ways to bring results back to the documents without shuffling their texts where that is safe."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrip.session import materialize

MAX_BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 96


def broadcast_if_light(rows: DataFrame, extra_bytes: Column) -> DataFrame:
    """Prepare the lookup side of a join whose rows vary in size by ``extra_bytes``.

    It is broadcast up to :data:`MAX_BROADCAST_BYTES` in all, and shuffled beyond.
    """
    rows = materialize(rows)
    size = rows.agg(F.sum(extra_bytes.cast("long") + _ROW_BYTES)).first()[0] or 0
    return F.broadcast(rows) if size <= MAX_BROADCAST_BYTES else rows
