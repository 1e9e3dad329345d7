"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
increases the edge count, and long chains shrink geometrically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrip.session import broadcast_if_small, materialize

_POINTER_JUMPS = 2


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``parent``, the smallest node (root) of its component.

    ``edges`` has the columns ``node`` and ``parent``, with ``node > parent`` in every row.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repeatedly repoint each edge to its parent's smallest neighbour (pointer jumping).

    A root may have most of the edges. The neighbours are materialized first, because Spark can
    split such a skewed key only when neither side of the join is already partitioned.
    """
    grandparents = broadcast_if_small(
        _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    )
    for _ in range(_POINTER_JUMPS):
        joined = edges.join(grandparents, "parent", "left")
        edges = joined.select("node", F.coalesce("lowest", "parent").alias("parent"))
    return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        edges.join(_min_parent_per_node(edges), "node")
        .select(child.alias("node"), F.col("lowest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("n") > 1)).isEmpty()
