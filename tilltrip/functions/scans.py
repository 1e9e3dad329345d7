"""Column expressions for scan lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilltrip.functions.arrays import literal_array
from tilltrip.schemas import MISSING_DEPARTMENT, MISSING_FINELINE, TEST, TRAIN, WEEKDAYS


def bought_units() -> Column:
    """Return the purchased quantity, or 0 for a return or a null quantity."""
    return F.greatest(F.col("quantity"), F.lit(0))


def returned_units() -> Column:
    """Return the absolute quantity of a product return, or 0 for any other line."""
    return F.greatest(-F.col("quantity"), F.lit(0))


def fineline_code() -> Column:
    """Return the fineline, replacing null with a sentinel code."""
    return F.coalesce("fineline", F.lit(MISSING_FINELINE))


def department_key() -> Column:
    """Return the department, replacing null with a placeholder that sorts like any other name."""
    return F.coalesce("department", F.lit(MISSING_DEPARTMENT))


def weekday_index() -> Column:
    """Return the zero-based index in ``WEEKDAYS``: -1 if unrecognised, null if missing."""
    return (
        F.array_position(literal_array(WEEKDAYS, "string"), F.col("weekday")) - 1
    ).cast("int")


def is_from_train() -> Column:
    """Check whether a line in the train/test union came from the train table."""
    return F.col("source") == TRAIN


def split_name() -> Column:
    """Assign labelled visits to the train split and the rest to test, regardless of source table."""
    return F.when(F.col("trip_type").isNotNull(), TRAIN).otherwise(TEST)


def first_non_null(value: Column | str, *order_by: Column | str) -> Column:
    """Aggregate to the first non-null ``value`` ordered by ``order_by``, or null if there is none.

    A single sort column is not wrapped in a struct, so numeric input can still use hash aggregation.
    """
    value, *order_by = (
        F.col(c) if isinstance(c, str) else c for c in (value, *order_by)
    )
    sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    return F.min_by(value, F.when(value.isNotNull(), sort_key))


def first_non_null_in_visit(column: str) -> Column:
    """Aggregate a visit's train lines to the first non-null value by department and line number."""
    return first_non_null(column, department_key(), "line_no").alias(column)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
