"""Purchase profiles by trip type and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrip.operators import itemsets, profiles
from tilltrip.operators.cleaning import union_train_test
from tilltrip.operators.clustering import segment_visits
from tilltrip.operators.features import VisitFeatures, build_features
from tilltrip.operators.relevance import department_lift
from tilltrip.operators.visits import (
    collect_purchased_categories,
    labelled_visits,
    purchases_by_visit,
)
from tilltrip.operators.vocabulary import FeatureSet
from tilltrip.plans.features import load_or_prepare_features
from tilltrip.session import materialize, resolve_output_folder
from tilltrip.sources.tables import read_scans, read_table, write_table


def write_class_profile(features: VisitFeatures, path: str) -> DataFrame:
    """Write the units per trip type and category, sorted for plotting as a bar chart."""
    profile = materialize(profiles.class_profile(features))
    return write_table(profile.orderBy("trip_type", "ordinal"), path)


def trip_type_department_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Sum the purchased units per trip type and department from the prepared feature files."""
    folder = resolve_output_folder(spark, output_dir, "profile")
    features = load_or_prepare_features(
        spark, data_dir, FeatureSet.DEPARTMENT, features_dir
    )
    return write_class_profile(features, f"{folder}/profile")


def trip_type_top_finelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 best-selling (department, fineline) pairs for each trip type."""
    return profiles.top_pairs(read_table(spark, data_dir, "train_scans"))


def trip_type_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise visits and purchase volume by trip type and weekday."""
    return profiles.weekday_profile(read_table(spark, data_dir, "train_scans"))


def trip_type_department_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute department lift for each trip type relative to the average visit."""
    return department_lift(read_table(spark, data_dir, "train_scans"))


def department_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure which departments co-occur in baskets more often than expected by chance."""
    baskets = purchases_by_visit(
        union_train_test(*read_scans(spark, data_dir)), F.col("department")
    )
    column_mapping = {"item_a": "department_a", "item_b": "department_b"}
    return itemsets.pair_affinity(baskets).withColumnsRenamed(column_mapping)


def frequent_fineline_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all frequent fineline itemsets as candidate interaction features."""
    baskets = purchases_by_visit(
        union_train_test(*read_scans(spark, data_dir)), F.col("fineline")
    )
    return itemsets.mine_frequent_itemsets(baskets).withColumnRenamed(
        "items", "finelines"
    )


def trip_type_department_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine minimal association rules that predict a trip type from a set of departments."""
    train = read_table(spark, data_dir, "train_scans")
    baskets = labelled_visits(train, collect_purchased_categories(F.col("department")))
    return itemsets.mine_minimal_rules(baskets).withColumnRenamed(
        "items", "departments"
    )


def cluster_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster all visits by department mix, to find patterns that the trip types do not cover."""
    folder = resolve_output_folder(spark, output_dir, "segments")
    segments = segment_visits(
        build_features(*read_scans(spark, data_dir), FeatureSet.DEPARTMENT)
    )
    write_table(segments.clusters, f"{folder}/clusters")
    return segments.visits
