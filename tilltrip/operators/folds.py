"""Assignment of labelled visits to cross-validation folds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrip.operators.ordering import with_position
from tilltrip.session import broadcast_if_small

FOLD_COUNT = 3


def with_stratified_fold(visits: DataFrame, num_folds: int = FOLD_COUNT) -> DataFrame:
    """Split each class into contiguous folds by ascending ``visit_id``, larger folds first.

    This matches ``ntile`` over a window per class, but avoids sorting a whole class in one task.
    """
    numbered = with_position(visits, "trip_type", "visit_id")
    class_stats = numbered.groupBy("trip_type").agg(
        F.min("position").alias("class_start"), F.count("*").alias("class_size")
    )
    fold = _ntile_index(
        F.col("position") - F.col("class_start"), F.col("class_size"), num_folds
    )
    return numbered.join(broadcast_if_small(class_stats), "trip_type").select(
        *visits.columns, fold.alias("fold")
    )


def with_hashed_fold(visits: DataFrame, num_folds: int = FOLD_COUNT) -> DataFrame:
    """Assign folds by a hash of ``visit_id``: roughly balanced, and stable as the data grows."""
    return visits.withColumn(
        "fold", F.pmod(F.xxhash64("visit_id"), F.lit(num_folds)).cast("int")
    )


def _ntile_index(rank: Column, size: Column, num_tiles: int) -> Column:
    """Return the zero-based tile of a zero-based rank by counting tile boundaries up to it."""
    base_size = F.floor(size / num_tiles)
    remainder = size % num_tiles
    starts = (base_size * n + F.least(remainder, F.lit(n)) for n in range(1, num_tiles))
    return sum(((rank >= start).cast("int") for start in starts), F.lit(0))
