"""Column expressions for arrays and for sparse rows stored as ``indices`` and ``values`` arrays."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal in one JVM call, whereas ``lit`` makes one call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def collect_sorted_set(column: Column | str) -> Column:
    """Collect the distinct non-null values in ascending order."""
    return F.sort_array(F.collect_set(column))


def array_sum(values: Column, element_type: str = "bigint") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(element_type), lambda acc, x: acc + x)


def as_shares(counts: Column, element_type: str = "bigint") -> Column:
    """Normalise a numeric array by dividing each element by the array's sum."""
    totals = F.array_repeat(array_sum(counts, element_type), F.size(counts))
    return F.zip_with(counts, totals, lambda count, total: count / total)


def array_argmax(values: Column) -> Column:
    """Return the zero-based index of the largest element, taking the first on a tie."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def dense_slice(indices: Column, values: Column, positions: range) -> Column:
    """Return the slice of a sparse row at ``positions`` as a zero-filled dense array.

    ``indices`` must be sorted ascending. Iterates over stored entries rather than every position.
    """

    def left_pad_entry(index: Column, entry_pos: Column) -> Column:
        prev_index = F.greatest(
            F.get(indices, entry_pos - 1), F.lit(positions.start - 1)
        )
        segment = F.concat(
            F.array_repeat(F.lit(0), index - prev_index - 1), F.array(values[entry_pos])
        )
        return F.when(index >= positions.start, segment).otherwise(F.array())

    dense = F.flatten(F.transform(indices, left_pad_entry))
    return F.slice(
        F.concat(dense, F.array_repeat(F.lit(0), len(positions))), 1, len(positions)
    )


def to_ml_vector(indices: Column, values: Column, size: int) -> Column:
    """Convert a sparse row to an MLlib vector.

    Spark cannot cast to a vector, but its JSON parser can build one, which avoids a Python UDF.
    """
    sparse = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.cast("array<double>").alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(sparse.alias("vector"))), schema)["vector"]
