"""Data quality checks on raw train and test lines, for issues that feature building would mask."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrip.functions.arrays import collect_sorted_set
from tilltrip.functions.scans import fineline_code, is_from_train, sum_or_zero
from tilltrip.operators.cleaning import deduplicate_with_counts
from tilltrip.schemas import WEEKDAYS
from tilltrip.session import materialize

_NULLABLE_COLUMNS = (
    "trip_type",
    "weekday",
    "item_id",
    "quantity",
    "department",
    "fineline",
)


def quality_findings(lines: DataFrame) -> DataFrame:
    """Return the count and share of a table's lines flagged by each check, including zeros."""
    checks = {
        f"null_{c}": F.col(c).isNull() for c in _NULLABLE_COLUMNS if c in lines.columns
    } | {
        "unknown_weekday": ~F.col("weekday").isin(*WEEKDAYS),
        "return": F.col("quantity") < 0,
        "zero_quantity": F.col("quantity") == 0,
    }
    copies = F.col("copies")
    counts = deduplicate_with_counts(lines).agg(
        F.sum(copies).alias("lines"),
        sum_or_zero(copies - 1).alias("repeat"),
        *(
            sum_or_zero(F.when(condition, copies)).alias(name)
            for name, condition in checks.items()
        ),
    )
    return counts.unpivot("lines", None, "finding", "line_count").select(
        "finding", "line_count", (F.col("line_count") / F.col("lines")).alias("share")
    )


def find_visit_conflicts(lines: DataFrame) -> DataFrame:
    """Return visits with multiple labels, multiple weekdays, or lines in both train and test."""
    visits = lines.groupBy("visit_id").agg(
        collect_sorted_set("trip_type").alias("trip_types"),
        collect_sorted_set("weekday").alias("weekdays"),
        F.count_if(is_from_train()).alias("train_lines"),
        F.count_if(~is_from_train()).alias("test_lines"),
    )
    in_both_splits = (F.col("train_lines") > 0) & (F.col("test_lines") > 0)
    return visits.filter(
        (F.size("trip_types") > 1) | (F.size("weekdays") > 1) | in_both_splits
    )


def find_item_conflicts(lines: DataFrame) -> DataFrame:
    """Return items mapped to multiple department and fineline pairs, with the most frequent one."""
    item_categories = lines.select("item_id", "department", "fineline").dropna()
    return (
        item_categories.groupBy(*item_categories.columns)
        .agg(F.count("*").alias("lines"))
        .groupBy("item_id")
        .agg(
            F.count("*").cast("int").alias("category_count"),
            F.sum("lines").alias("line_count"),
            F.min(F.struct(-F.col("lines"), "department", "fineline", "lines")).alias(
                "main"
            ),
        )
        .filter(F.col("category_count") > 1)
        .withColumns(
            {f"main_{f}": F.col("main")[f] for f in ("department", "fineline", "lines")}
        )
        .drop("main")
    )


def fineline_drift(lines: DataFrame) -> DataFrame:
    """Compute each fineline's smoothed share of train and test visits, and the drift between them.

    ``drift`` is the fineline's contribution to the population stability index (PSI).
    """
    visits = lines.groupBy("source", "visit_id").agg(
        F.collect_set(fineline_code()).alias("codes")
    )
    # Append a null code to every visit so that the totals are computed in the same pass.
    counts = materialize(
        visits.select(
            "source", F.explode(F.array_append("codes", None)).alias("fineline")
        )
        .groupBy("fineline")
        .agg(
            F.count_if(is_from_train()).alias("train_visits"),
            F.count_if(~is_from_train()).alias("test_visits"),
        )
    )
    totals = counts.filter(F.col("fineline").isNull())
    train, test = (
        (F.col(count_col) + 1) / (totals.select(count_col).scalar() + 2)
        for count_col in ("train_visits", "test_visits")
    )
    return counts.filter(F.col("fineline").isNotNull()).withColumns(
        {
            "train_share": train,
            "test_share": test,
            "drift": (train - test) * F.log(train / test),
        }
    )
