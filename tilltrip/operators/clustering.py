"""Unsupervised segmentation of visits by category mix."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrip.functions.arrays import (
    array_sum,
    dense_slice,
    literal_array,
    to_ml_vector,
)
from tilltrip.operators.features import VisitFeatures
from tilltrip.operators.ordering import with_position
from tilltrip.session import broadcast_if_small, materialize

CLUSTER_COUNT = 12
MAX_ITERATIONS = 50
# K-means has converged once no centroid moves farther than this.
TOLERANCE = 1e-3


@dataclass(frozen=True)
class Segmentation:
    """``visits`` with their cluster and squared distance to its centroid, and the ``clusters``."""

    visits: DataFrame
    clusters: DataFrame


def segment_visits(
    features: VisitFeatures, num_clusters: int = CLUSTER_COUNT, seed: int = 0
) -> Segmentation:
    """Cluster visits by k-means on each category's share of their units.

    Visits without units are excluded. Clusters are numbered from 0 by their lowest ``visit_id``.
    """
    positions = features.space.category_positions
    points = materialize(
        features.as_shares().withColumn(
            "features", to_ml_vector(F.col("indices"), F.col("shares"), len(positions))
        )
    )
    if points.isEmpty():
        assigned = points.withColumn("prediction", F.lit(0))
    else:
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE
        ).fit(points)
        assigned = materialize(model.transform(points).drop("features"))

    # The fitted centroids lag one iteration behind the assignments, so recompute the means.
    sums = (
        assigned.select("prediction", F.inline(F.arrays_zip("indices", "shares")))
        .groupBy("prediction", "indices")
        .agg(F.sum("shares").alias("shares"))
        .groupBy("prediction")
        .agg(F.sort_array(F.collect_list(F.struct("indices", "shares"))).alias("sums"))
    )
    sizes = assigned.groupBy("prediction").agg(
        F.count("*").alias("visits"), F.min("visit_id").alias("first_visit")
    )
    dense_sums = dense_slice(F.col("sums.indices"), F.col("sums.shares"), positions)
    clusters = with_position(sizes.join(sums, "prediction"), "first_visit").select(
        "prediction",
        F.col("position").cast("int").alias("cluster"),
        "visits",
        F.transform(dense_sums, lambda total: total / F.col("visits")).alias("mean"),
    )

    mean = F.col("mean")
    norms = clusters.withColumn(
        "norm", array_sum(F.transform(mean, lambda m: m * m), "double")
    )
    terms = F.zip_with(
        "indices", "shares", lambda idx, share: share * (share - 2 * mean[idx])
    )
    distance = F.greatest(F.col("norm") + array_sum(terms, "double"), F.lit(0.0))
    names = literal_array(map(str, features.space.categories), "string")
    return Segmentation(
        assigned.join(broadcast_if_small(norms), "prediction").select(
            "visit_id", "cluster", distance.alias("distance")
        ),
        clusters.select(
            "cluster", "visits", F.map_from_arrays(names, mean).alias("mean_shares")
        ),
    )
