"""Feature sets and their ordered column vocabularies."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrip.functions.scans import department_key, fineline_code, is_from_train
from tilltrip.schemas import NAME_COLUMN_PREFIX, WEEKDAYS
from tilltrip.session import collect_at_most, materialize

# Cap the vocabulary size, since every feature name is stored in CSV headers and saved models.
MAX_CATEGORIES = 200_000

WEEKDAY_KIND = "weekday"


class FeatureSet(Enum):
    """The category by which a visit's units are aggregated."""

    DEPARTMENT = "department"
    FINELINE = "fineline"

    def category(self) -> Column:
        """Return a line's category. Null finelines get a sentinel; null departments stay null."""
        return F.col("department") if self is FeatureSet.DEPARTMENT else fineline_code()

    def sort_key(self) -> Column:
        """Return the category as a non-null sort key for a visit's lines."""
        return department_key() if self is FeatureSet.DEPARTMENT else fineline_code()

    def column_name(self, category: str | int) -> str:
        """Return a category's column name in feature files."""
        return (
            f"{NAME_COLUMN_PREFIX}{category}"
            if self is FeatureSet.DEPARTMENT
            else str(category)
        )


@dataclass(frozen=True)
class FeatureSpace:
    """The columns of a feature matrix: categories in ascending order, then seven weekday flags."""

    feature_set: FeatureSet
    categories: tuple[str, ...] | tuple[int, ...]

    def __post_init__(self) -> None:
        if len(self.categories) > MAX_CATEGORIES:
            raise ValueError(
                f"A feature space holds at most {MAX_CATEGORIES:,} categories"
            )

    @classmethod
    def of_lines(cls, lines: DataFrame, feature_set: FeatureSet) -> FeatureSpace:
        """Build a feature space from all categories in ``lines``, regardless of quantity."""
        distinct_categories = lines.select(feature_set.category()).dropna().distinct()
        rows = collect_at_most(
            distinct_categories, MAX_CATEGORIES, f"{feature_set.value}s"
        )
        return cls(feature_set, tuple(sorted(category for (category,) in rows)))

    @classmethod
    def of_columns(cls, names: list[str]) -> FeatureSpace:
        """Reconstruct a feature space from its :attr:`column_names`."""
        category_columns = set(names[: -len(WEEKDAYS)])
        if category_columns and all(
            name.removeprefix("-").isdecimal() for name in category_columns
        ):
            space = cls(FeatureSet.FINELINE, tuple(sorted(map(int, category_columns))))
        else:
            departments = (
                name.removeprefix(NAME_COLUMN_PREFIX) for name in category_columns
            )
            space = cls(FeatureSet.DEPARTMENT, tuple(sorted(departments)))
        if space.column_names != names:
            raise ValueError(
                "Feature columns must be ascending categories, then the seven days"
            )
        return space

    @property
    def size(self) -> int:
        """The number of features."""
        return len(self.categories) + len(WEEKDAYS)

    @property
    def category_positions(self) -> range:
        """The feature indices of the per-category unit totals."""
        return range(len(self.categories))

    @property
    def weekday_positions(self) -> range:
        """The feature indices of the weekday flags."""
        return range(len(self.categories), self.size)

    @property
    def column_names(self) -> list[str]:
        """The feature names used in file headers."""
        names = [self.feature_set.column_name(category) for category in self.categories]
        return names + [NAME_COLUMN_PREFIX + day for day in WEEKDAYS]

    def category_index(self, spark: SparkSession) -> DataFrame:
        """Return a ``category`` to ``feature_index`` lookup table with a broadcast join hint."""
        is_string = self.feature_set is FeatureSet.DEPARTMENT
        columns = {
            "category": pa.array(
                self.categories, pa.string() if is_string else pa.int32()
            ),
            "feature_index": pa.array(self.category_positions, pa.int32()),
        }
        return F.broadcast(spark.createDataFrame(pa.table(columns)))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return ``feature_index``, ``kind``, ``feature`` and ``column_name`` for each feature."""
        kinds = [self.feature_set.value] * len(self.categories) + [WEEKDAY_KIND] * len(
            WEEKDAYS
        )
        columns = {
            "feature_index": pa.array(range(self.size), pa.int32()),
            "kind": kinds,
            "feature": [*map(str, self.categories), *WEEKDAYS],
            "column_name": self.column_names,
        }
        return spark.createDataFrame(pa.table(columns))


def vocabulary_report(lines: DataFrame) -> DataFrame:
    """List both feature sets' columns, flagging train and test presence in the unioned lines."""
    presence = materialize(
        lines.withColumn("fineline", fineline_code())
        .groupBy("department", "fineline", "weekday")
        .agg(
            F.max(is_from_train()).alias("in_train"),
            F.max(~is_from_train()).alias("in_test"),
        )
    )
    presence_by_feature = (
        presence.withColumn("fineline", F.col("fineline").cast("string"))
        .unpivot(
            ["in_train", "in_test"],
            ["department", "fineline", "weekday"],
            "kind",
            "feature",
        )
        .groupBy("kind", "feature")
        .agg(F.max("in_train").alias("in_train"), F.max("in_test").alias("in_test"))
    )
    departments, finelines = (
        FeatureSpace.of_lines(presence, feature_set)
        .terms(lines.sparkSession)
        .withColumn("feature_set", F.lit(feature_set.value))
        for feature_set in FeatureSet
    )
    return (
        departments.unionByName(finelines)
        .join(presence_by_feature, ["kind", "feature"], "left")
        .fillna(False)
        .select(
            "feature_set", "feature_index", "kind", "column_name", "in_train", "in_test"
        )
    )
