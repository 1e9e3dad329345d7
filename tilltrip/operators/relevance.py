"""Feature selection statistics for product categories."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilltrip.functions.arrays import literal_array
from tilltrip.functions.scans import fineline_code, split_name
from tilltrip.operators.features import VisitFeatures
from tilltrip.operators.visits import collect_purchased_categories, labelled_visits
from tilltrip.session import materialize

# Category levels scored by mutual information, mapped to their grouping columns.
INFORMATION_CATEGORIES = {
    "department": ("department",),
    "fineline": ("fineline",),
    "department_fineline": ("department", "fineline"),
    "item": ("item_id",),
}


def buyer_counts(train: DataFrame, category: Column) -> DataFrame:
    """Count the labelled ``visits`` per trip type that buy each ``category``.

    Also returns the marginal totals ``class_visits``, ``category_visits`` and ``all_visits``.
    """
    # Append a null category to every visit so that class sizes are computed in the same pass.
    counts = materialize(
        labelled_visits(train, collect_purchased_categories(category))
        .select(
            "trip_type", F.explode(F.array_append("bought", None)).alias("category")
        )
        .groupBy("trip_type", "category")
        .agg(F.count("*").alias("visits"))
    )
    class_sizes = counts.filter(F.col("category").isNull()).select(
        "trip_type", F.col("visits").alias("class_visits")
    )
    return (
        counts.filter(F.col("category").isNotNull())
        .join(class_sizes, "trip_type")
        .withColumn(
            "category_visits", F.sum("visits").over(Window.partitionBy("category"))
        )
        .withColumn("all_visits", class_sizes.select(F.sum("class_visits")).scalar())
    )


def department_lift(train: DataFrame) -> DataFrame:
    """Compute each trip type's purchase rate per department and its lift over the overall rate."""
    reach = F.col("visits") / F.col("class_visits")
    return buyer_counts(train, F.col("department")).select(
        "trip_type",
        F.col("category").alias("department"),
        "visits",
        reach.alias("reach"),
        (reach / (F.col("category_visits") / F.col("all_visits"))).alias("lift"),
    )


def fineline_dependence(train: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square for each fineline's contingency table of class by purchase.

    Given the fineline's overall reach ``p``, a class of ``n`` visits with reach ``r`` contributes
    ``n * (r - p)^2 / (p * (1 - p))``. Classes that never buy the fineline have ``r = 0`` and are
    combined into one term, so empty cells are never generated.
    """
    reach = F.col("visits") / F.col("class_visits")
    all_visits = F.col("all_visits")
    base_rate = F.col("category_visits") / all_visits
    sum_squares = F.sum(
        F.col("class_visits") * (reach - base_rate) ** 2
    ) + base_rate**2 * (all_visits - F.sum("class_visits"))
    chi_square = F.coalesce(
        F.try_divide(sum_squares, base_rate * (1 - base_rate)), F.lit(0.0)
    )
    return (
        buyer_counts(train, fineline_code())
        .groupBy("category", "category_visits", "all_visits")
        .agg(chi_square.alias("chi_square"))
        .drop("all_visits")
        .toDF("fineline", "visits", "chi_square")
    )


def label_mutual_information(lines: DataFrame) -> DataFrame:
    """Compute line-level mutual information between trip type and each category level, in nats."""
    counts = materialize(
        lines.filter(F.col("trip_type").isNotNull())
        .groupBy("trip_type", "department", "fineline", "item_id")
        .agg(F.count("*").alias("lines"))
    )
    label_entropy = _conditional_label_entropy(counts, ()).select("entropy").scalar()
    entropy_dfs = (
        _conditional_label_entropy(counts, columns).select(
            F.lit(name).alias("category"), "*"
        )
        for name, columns in INFORMATION_CATEGORIES.items()
    )
    return reduce(DataFrame.unionByName, entropy_dfs).select(
        "category",
        "value_count",
        F.greatest(label_entropy - F.col("entropy"), F.lit(0.0)).alias(
            "mutual_information"
        ),
        label_entropy.alias("label_entropy"),
    )


def _conditional_label_entropy(
    counts: DataFrame, group_cols: tuple[str, ...]
) -> DataFrame:
    """Return one row with the cardinality of ``group_cols`` and the label entropy given them."""
    lines = F.col("lines")
    return (
        counts.groupBy(*group_cols, "trip_type")
        .agg(F.sum(lines).alias("lines"))
        .groupBy(*group_cols)
        .agg(
            F.sum(lines).alias("lines"),
            (F.sum(lines) * F.log(F.sum(lines)) - F.sum(lines * F.log(lines))).alias(
                "surprise"
            ),
        )
        .agg(
            F.count("*").alias("value_count"),
            F.coalesce(F.sum("surprise") / F.sum(lines), F.lit(0.0)).alias("entropy"),
        )
    )


def column_statistics(features: VisitFeatures) -> DataFrame:
    """Summarise each category column of the train and test matrices, including zeros.

    Only the stored sparse entries are aggregated. The moments are then adjusted for implicit zeros.
    """
    space = features.space
    # Append a null index to every visit so that split sizes are computed in the same pass.
    entries = F.arrays_zip(F.array_append("indices", None), "units")
    moments = materialize(
        features.rows.select(
            split_name().alias("split"),
            F.inline(entries).alias("feature_index", "units"),
        )
        .groupBy("split", "feature_index")
        .agg(
            F.count("*").alias("nonzero_visits"),
            F.sum("units").alias("total_units"),
            F.max("units").alias("max_units"),
            F.avg("units").alias("nonzero_mean"),
            F.var_pop("units").alias("nonzero_variance"),
        )
    )
    split_features = moments.filter(F.col("feature_index").isNull()).select(
        "split",
        F.col("nonzero_visits").alias("visits"),
        F.explode(literal_array(space.category_positions, "int")).alias(
            "feature_index"
        ),
    )
    density = F.col("nonzero_visits") / F.col("visits")
    variance = density * (
        F.col("nonzero_variance") + (1 - density) * F.col("nonzero_mean") ** 2
    )
    return (
        split_features.join(space.category_index(moments.sparkSession), "feature_index")
        .join(moments, ["split", "feature_index"], "left")
        .fillna(0)
        .select(
            "split",
            F.col("category").alias(space.feature_set.value),
            "visits",
            "nonzero_visits",
            "total_units",
            "max_units",
            (F.col("total_units") / F.col("visits")).alias("mean_units"),
            variance.alias("variance"),
        )
    )
