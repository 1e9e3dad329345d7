"""Encoding of scan lines as one sparse feature row per visit.

Lines are pre-aggregated by visit and category before each visit's row is assembled. However many
lines a visit has, the task that assembles it sees one row per category.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrip.functions.arrays import (
    array_sum,
    as_shares,
    dense_slice,
    literal_array,
    to_ml_vector,
)
from tilltrip.functions.scans import (
    bought_units,
    fineline_code,
    first_non_null_in_visit,
    first_non_null,
    is_from_train,
    split_name,
    weekday_index,
)
from tilltrip.operators.cleaning import aggregate_clean_visits, union_train_test
from tilltrip.operators.ordering import with_position
from tilltrip.operators.vocabulary import FeatureSet, FeatureSpace
from tilltrip.session import broadcast_if_small, materialize


@dataclass(frozen=True)
class VisitFeatures:
    """A sparse feature matrix and the feature space that describes its columns.

    ``rows`` has ``visit_id``, ``trip_type`` (null if unlabelled), the ascending ``indices`` of the
    visit's positive features and their ``units``. The weekday is a one-hot flag with value 1.
    """

    rows: DataFrame
    space: FeatureSpace

    @property
    def labelled(self) -> DataFrame:
        """The rows to train on."""
        return self.rows.filter(F.col("trip_type").isNotNull())

    @property
    def unlabelled(self) -> DataFrame:
        """The rows to predict."""
        return self.rows.filter(F.col("trip_type").isNull())

    def materialized(self) -> VisitFeatures:
        """Return a copy with the rows materialized for reuse."""
        return replace(self, rows=materialize(self.rows))

    def category_units(self) -> Column:
        """Sum a row's units over all categories, excluding the weekday flag."""
        return array_sum(self._without_weekday("units"))

    def without_weekdays(self) -> DataFrame:
        """Return the rows with category entries only, dropping the weekday flag."""
        entries = {name: self._without_weekday(name) for name in ("indices", "units")}
        return self.rows.withColumns(entries)

    def as_dense(self) -> DataFrame:
        """Return each visit with a dense array of units per category, and its weekday flags."""
        dense_units = self._cells(self.space.category_positions)
        return self._with_weekday_flags(
            dense_units.alias(f"{self.space.feature_set.value}_units")
        )

    def as_columns(self) -> DataFrame:
        """Return each visit with one named column per feature. Suitable for small feature sets."""
        units_by_index = F.map_from_arrays("indices", "units")
        columns = (
            F.coalesce(F.try_element_at(units_by_index, F.lit(index)), F.lit(0)).alias(
                name
            )
            for index, name in enumerate(self.space.column_names)
        )
        return self.rows.select("visit_id", "trip_type", *columns)

    def as_sparse(self) -> DataFrame:
        """Return each visit with its purchased categories, their units, and its weekday flags."""
        feature_set = self.space.feature_set
        element_type = "string" if feature_set is FeatureSet.DEPARTMENT else "int"
        categories = literal_array(self.space.categories, element_type)
        bought = F.transform(
            self._without_weekday("indices"), lambda index: categories[index]
        )
        return self._with_weekday_flags(
            bought.alias(f"{feature_set.value}s"),
            self._without_weekday("units").alias("units"),
        )

    def as_shares(self) -> DataFrame:
        """Return each visit that has units, with its category ``indices`` and ``shares``."""
        indices = self._without_weekday("indices")
        units = self._without_weekday("units")
        return self.rows.filter(
            F.get("indices", 0) < len(self.space.categories)
        ).select("visit_id", indices.alias("indices"), as_shares(units).alias("shares"))

    def as_vectors(self) -> DataFrame:
        """Return each visit with a ``features`` vector that any MLlib estimator accepts."""
        vector = to_ml_vector(F.col("indices"), F.col("units"), self.space.size)
        return self.rows.select("visit_id", "trip_type", vector.alias("features"))

    def _cells(self, positions: range) -> Column:
        return dense_slice(F.col("indices"), F.col("units"), positions)

    def _without_weekday(self, column: str) -> Column:
        category_indices = F.filter(
            "indices", lambda index: index < len(self.space.categories)
        )
        return F.slice(column, 1, F.size(category_indices))

    def _with_weekday_flags(self, *columns: Column) -> DataFrame:
        flags = self._cells(self.space.weekday_positions).cast("array<int>")
        # In a single select, the lambda in ``flags`` would resolve ``units`` to the new alias.
        return self.rows.withColumn("weekday_flags", flags).select(
            "visit_id",
            split_name().alias("split"),
            "trip_type",
            *columns,
            "weekday_flags",
        )


def category_totals(
    lines: DataFrame, feature_set: FeatureSet, *extra_aggs: Column
) -> DataFrame:
    """Sum bought ``units`` per visit and ``category``, with the first non-null label and weekday.

    First means train before test, then by line number. Lines without a department add no units but
    keep their row, so the visit is not dropped. ``extra_aggs`` are additional aggregates over the
    same lines. Streaming DataFrames are supported.
    """
    train_weekday = F.when(is_from_train(), F.col("weekday"))
    line_units = F.when(feature_set.category().isNotNull(), bought_units()).otherwise(0)
    return lines.groupBy("visit_id", feature_set.sort_key().alias("category")).agg(
        F.sum(line_units).alias("units"),
        first_non_null("trip_type", "line_no").alias("trip_type"),
        F.coalesce(
            first_non_null(train_weekday, "line_no"),
            first_non_null("weekday", "line_no"),
        ).alias("weekday"),
        *extra_aggs,
    )


def feature_totals(
    lines: DataFrame, feature_set: FeatureSet, *extra_aggs: Column
) -> DataFrame:
    """Compute :func:`category_totals` with the weekday encoded as the index of its flag.

    A numeric weekday allows a hash aggregate, whereas a string would force a sort aggregate.
    """
    return category_totals(
        lines.withColumn("weekday", weekday_index()), feature_set, *extra_aggs
    )


def collect_positive_entries(*keys: str) -> Column:
    """Collect a visit's totals with positive units into a sorted array of (keys, units) structs."""
    is_entry = F.col(keys[0]).isNotNull() & (F.col("units") > 0)
    return F.sort_array(F.collect_list(F.when(is_entry, F.struct(*keys, "units"))))


def assemble_features(
    totals: DataFrame, space: FeatureSpace, *extra_aggs: Column
) -> VisitFeatures:
    """Aggregate :func:`feature_totals` into one row per visit.

    Categories outside ``space`` are ignored, but their visit is kept. ``extra_aggs`` are additional
    aggregates over a visit's totals.
    """
    visits = (
        totals.join(space.category_index(totals.sparkSession), "category", "left")
        .groupBy("visit_id")
        .agg(
            first_non_null("trip_type", "category").alias("trip_type"),
            first_non_null("weekday", "category").alias("weekday"),
            collect_positive_entries("feature_index").alias("entries"),
            *extra_aggs,
        )
    )

    def append_weekday(field: str, flag: Column) -> Column:
        entries = F.col("entries")[field]
        return F.when(
            F.col("weekday") >= 0, F.concat(entries, F.array(flag))
        ).otherwise(entries)

    columns = {
        "indices": append_weekday(
            "feature_index", F.col("weekday") + space.weekday_positions.start
        ),
        "units": append_weekday("units", F.lit(1).cast("bigint")),
    }
    return VisitFeatures(visits.withColumns(columns).drop("weekday", "entries"), space)


def build_features(
    train: DataFrame, test: DataFrame, feature_set: FeatureSet
) -> VisitFeatures:
    """Clean raw train and test lines and encode them together, so both share a feature space."""
    lines = union_train_test(train, test)
    space = FeatureSpace.of_lines(lines, feature_set)

    def encode(deduped: DataFrame) -> DataFrame:
        return assemble_features(feature_totals(deduped, feature_set), space).rows

    return VisitFeatures(aggregate_clean_visits(lines, encode), space)


def pair_totals(lines: DataFrame) -> DataFrame:
    """Sum bought ``units`` by visit, department and fineline, with the first label and its line."""
    labelled_line_no = F.when(F.col("trip_type").isNotNull(), F.col("line_no"))
    return lines.groupBy(
        "visit_id", "department", fineline_code().alias("fineline")
    ).agg(
        F.sum(bought_units()).alias("units"),
        first_non_null("trip_type", "line_no").alias("trip_type"),
        F.min(labelled_line_no).alias("line_no"),
    )


def pair_vocabulary(lines: DataFrame) -> DataFrame:
    """Index the distinct (department, fineline) pairs from 0. The vocabulary stays distributed."""
    pairs = (
        lines.select("department", fineline_code().alias("fineline"))
        .dropna()
        .distinct()
    )
    return with_position(pairs, "department", "fineline").select(
        F.col("position").cast("int").alias("feature_index"), "department", "fineline"
    )


def pair_vectors(lines: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Clean and encode raw unioned lines as a sparse row per visit over :func:`pair_vocabulary`."""
    lookup = broadcast_if_small(vocabulary)

    def encode(deduped: DataFrame) -> DataFrame:
        return (
            pair_totals(deduped)
            .join(lookup, ["department", "fineline"], "left")
            .groupBy("visit_id")
            .agg(
                first_non_null_in_visit("trip_type"),
                collect_positive_entries("feature_index").alias("entries"),
            )
        )

    return aggregate_clean_visits(lines, encode).select(
        "visit_id",
        "trip_type",
        F.lit(vocabulary.count()).alias("feature_count"),
        F.col("entries.feature_index").alias("indices"),
        F.col("entries.units").alias("units"),
    )
