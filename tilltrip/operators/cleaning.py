"""Cleaning of scan lines, and audit reports on what the cleaning changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrip.functions.scans import (
    bought_units,
    is_from_train,
    returned_units,
    sum_or_zero,
)
from tilltrip.operators.partitioning import aggregate_by_visit
from tilltrip.schemas import TEST, TRAIN


def deduplicate_with_counts(lines: DataFrame) -> DataFrame:
    """Deduplicate on all columns but ``line_no``, keeping the first line and a ``copies`` count.

    This is an aggregation, so heavily duplicated lines are combined map-side before the shuffle.
    """
    dedup_columns = [name for name in lines.columns if name != "line_no"]
    return (
        lines.groupBy(*dedup_columns)
        .agg(F.min("line_no").alias("line_no"), F.count("*").alias("copies"))
        .select(*lines.columns, "copies")
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate on all columns but ``line_no``, keeping the first line. Nulls compare equal."""
    return deduplicate_with_counts(lines).drop("copies")


def clip_negative_quantities(lines: DataFrame) -> DataFrame:
    """Set negative quantities to 0. Null quantities stay null."""
    quantity = F.col("quantity")
    return lines.withColumn("quantity", F.when(quantity < 0, 0).otherwise(quantity))


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union train and test lines, adding a ``source`` column. Test lines get a null label."""
    return train.select(F.lit(TRAIN).alias("source"), "*").unionByName(
        test.select(F.lit(TEST).alias("source"), "*"), allowMissingColumns=True
    )


def clean_lines(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the deduplicated train lines with all test lines, then clip negative quantities.

    The order matters: returns of 1 and of 2 units are distinct lines, and both are kept.
    """
    return clip_negative_quantities(union_train_test(deduplicate_lines(train), test))


def aggregate_clean_visits(
    lines: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate raw train lines and aggregate by visit, sharing one shuffle.

    ``lines`` are train lines or the union of train and test. ``agg_fn`` receives signed quantities.
    """

    def deduplicate_train(df: DataFrame) -> DataFrame:
        if "source" not in df.columns:
            return deduplicate_lines(df)
        # Add the line number to the deduplication key of test lines so that none is dropped.
        keyed = df.withColumn("test_line", F.when(~is_from_train(), F.col("line_no")))
        return deduplicate_lines(keyed).drop("test_line")

    return aggregate_by_visit(lines, lambda df: agg_fn(deduplicate_train(df)))


def audit_duplicates(lines: DataFrame) -> DataFrame:
    """Return one row with the line counts before and after deduplication."""
    return (
        deduplicate_with_counts(lines)
        .agg(
            sum_or_zero("copies").alias("lines_before"),
            F.count("*").alias("lines_after"),
        )
        .withColumn("dropped", F.col("lines_before") - F.col("lines_after"))
    )


def cleaning_impact(lines: DataFrame, by: str) -> DataFrame:
    """Reconcile raw and cleaned units: ``clean = raw - repeat + returned`` in every row."""
    copies = F.col("copies")
    quantity = F.col("quantity")
    return (
        deduplicate_with_counts(lines)
        .groupBy(by)
        .agg(
            F.sum(copies).alias("raw_lines"),
            sum_or_zero(copies * quantity).alias("raw_units"),
            F.sum(copies - 1).alias("repeat_lines"),
            sum_or_zero((copies - 1) * quantity).alias("repeat_units"),
            F.count_if(quantity < 0).alias("return_lines"),
            F.sum(returned_units()).alias("returned_units"),
            F.sum(bought_units()).alias("clean_units"),
        )
    )
