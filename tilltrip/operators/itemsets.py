"""Market basket analysis: pair affinity, frequent itemsets and association rules for trip types.

Following itemset mining terminology, an *item* here is a department or a fineline. The search is
level-wise, as in Apriori (Agrawal and Srikant, 1994). Baskets are never expanded into all their
subsets: each level keeps only the unpruned itemsets and the items that can extend them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilltrip.functions.arrays import collect_sorted_set
from tilltrip.operators.basket_bitmaps import count_candidates
from tilltrip.session import MAX_BROADCAST_ROWS, materialize

# Minimum support: an itemset must meet both an absolute visit count and a rate of 1 in N visits.
MIN_VISITS = 10
FREQUENT_ONE_IN = 500
RULE_ONE_IN = 200
MIN_CONFIDENCE = 0.5
# Maximum number of candidates a task can count in memory. Above this, counting falls back to joins.
MAX_BITMAP_CANDIDATES = 4_000_000


def pair_affinity(baskets: DataFrame) -> DataFrame:
    """Compute joint and marginal visit counts for each pair of items ``bought`` together.

    ``lift`` is the ratio of observed to expected co-occurrence, and ``item_a`` sorts after
    ``item_b``. Every pair in a basket is enumerated, so this is best suited to low-cardinality
    items such as departments.
    """
    baskets = _init_projected_baskets(baskets)
    item_counts = _count_extensions(baskets)
    pairs = _count_extensions(_grow(baskets)).select(
        F.col("items")[1].alias("item_a"),
        F.col("items")[0].alias("item_b"),
        F.col("visits").alias("visits_both"),
    )
    for side in "ab":
        marginals = item_counts.select(F.col("items")[0], "visits").toDF(
            f"item_{side}", f"visits_{side}"
        )
        pairs = pairs.join(marginals, f"item_{side}")
    lift = (
        F.col("visits_both") / F.col("visits_a") * baskets.count() / F.col("visits_b")
    )
    count_cols = ("visits_both", "visits_a", "visits_b")
    return pairs.select("item_a", "item_b", *count_cols, lift.alias("lift"))


def mine_frequent_itemsets(
    baskets: DataFrame, min_visits: int = MIN_VISITS, one_in: int = FREQUENT_ONE_IN
) -> DataFrame:
    """Return all frequent itemsets of two or more ``items``, with their exact support."""
    baskets = _init_projected_baskets(baskets.select("bought"))
    num_baskets = baskets.count()
    is_frequent = (F.col("visits") >= min_visits) & (
        F.col("visits") * one_in >= num_baskets
    )

    counts = _count_extensions(baskets)
    levels = []
    size = F.size("ends").cast("long")
    while True:
        levels.append(materialize(counts.filter(is_frequent).select("items", "visits")))
        prefix_groups = _group_by_prefix(levels[-1])
        num_suffixes, num_candidates = prefix_groups.agg(
            F.sum(size), F.sum(size * (size - 1) / 2)
        ).first()
        if not num_candidates:
            break
        if (
            num_suffixes <= MAX_BROADCAST_ROWS
            and num_candidates <= MAX_BITMAP_CANDIDATES
        ):
            counts = count_candidates(baskets.select("rest"), prefix_groups)
        else:
            counts = _count_extensions(
                reduce(_extend_projected_baskets, levels, baskets)
            )
    support = F.col("visits") / num_baskets
    itemsets = reduce(DataFrame.unionByName, levels).select(
        "items", F.size("items").alias("set_size"), "visits", support.alias("support")
    )
    return itemsets.filter(F.col("set_size") > 1)


def mine_minimal_rules(
    baskets: DataFrame,
    min_visits: int = MIN_VISITS,
    one_in: int = RULE_ONE_IN,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine minimal association rules from ``items`` to a trip type, using labelled baskets.

    An itemset is extended for a class only while it is frequent in that class but below
    ``min_confidence``. A new rule requires this of all its subsets, so supersets of existing
    rules are pruned.
    """
    baskets = branches = _init_projected_baskets(baskets)
    num_baskets = baskets.count()
    is_frequent = (F.col("visits") >= min_visits) & (
        F.col("visits") * one_in >= num_baskets
    )
    is_confident = F.col("visits") >= min_confidence * F.col("set_visits")

    def filter_frequent(counts: DataFrame) -> DataFrame:
        set_visits = F.sum("visits").over(Window.partitionBy("items"))
        return counts.withColumn("set_visits", set_visits).filter(is_frequent)

    levels = [materialize(filter_frequent(_count_extensions(branches)))]
    while not (frontier := levels[-1].filter(~is_confident)).isEmpty():
        branches = _extend_projected_baskets(branches, frontier)
        minimal_sets = _prune_by_subsets(
            filter_frequent(_count_extensions(branches)), frontier
        )
        levels.append(materialize(minimal_sets))

    priors = baskets.groupBy("trip_type").agg(
        (F.count("*") / num_baskets).alias("class_share")
    )
    confidence = F.col("visits") / F.col("set_visits")
    return (
        reduce(DataFrame.unionByName, levels)
        .filter(is_confident)
        .join(priors, "trip_type")
        .select(
            "items",
            "trip_type",
            "set_visits",
            F.col("visits").alias("rule_visits"),
            confidence.alias("confidence"),
            (confidence / F.col("class_share")).alias("lift"),
        )
    )


def _init_projected_baskets(baskets: DataFrame) -> DataFrame:
    """Materialize each basket as an empty prefix (``stem``) and a sorted suffix (``rest``).

    If the input has no ``trip_type`` column, all baskets get a null trip type.
    """
    label = (
        F.col("trip_type")
        if "trip_type" in baskets.columns
        else F.lit(None).cast("int")
    )
    prefix = F.slice("bought", 1, 0).alias("stem")
    suffix = F.sort_array("bought").alias("rest")
    return materialize(baskets.select(label.alias("trip_type"), prefix, suffix))


def _count_extensions(branches: DataFrame) -> DataFrame:
    """Count ``visits`` per trip type for every one-item extension of each prefix."""
    return (
        branches.select("stem", "trip_type", F.explode("rest").alias("item"))
        .groupBy("stem", "item", "trip_type")
        .agg(F.count("*").alias("visits"))
        .select(
            F.array_append("stem", F.col("item")).alias("items"), "trip_type", "visits"
        )
    )


def _grow(branches: DataFrame) -> DataFrame:
    """Extend the prefix with each suffix item in turn, keeping later items as the new suffix."""
    pos, size = F.col("place"), F.size("rest")
    return (
        branches.select("*", F.posexplode("rest").alias("place", "item"))
        .filter(pos + 1 < size)
        .select(
            "trip_type",
            F.array_append("stem", F.col("item")).alias("stem"),
            F.slice("rest", pos + 2, size).alias("rest"),
        )
    )


def _group_by_prefix(sets: DataFrame) -> DataFrame:
    """Group itemsets by prefix (``stem``) and materialize the groups with multiple members.

    Each group has a unique ID (``family``) and the sorted last items of its members (``ends``).
    """
    prefix = F.slice("items", 1, F.size("items") - 1)
    last_item = F.element_at("items", -1)
    groups = sets.groupBy(prefix.alias("stem")).agg(
        collect_sorted_set(last_item).alias("ends")
    )
    shared_prefixes = groups.filter(F.size("ends") > 1)
    return materialize(
        shared_prefixes.withColumn("family", F.monotonically_increasing_id())
    )


def _extend_projected_baskets(branches: DataFrame, sets: DataFrame) -> DataFrame:
    """Extend the projected baskets, using only items that extend a prefix to one of ``sets``."""
    prefix_groups = _group_by_prefix(sets)
    if sets.count() <= MAX_BROADCAST_ROWS:
        prefix_groups = F.broadcast(prefix_groups)
    # Argument order matters: array_intersect hashes the second array and keeps the first's order.
    extensions = F.array_intersect("ends", "rest").alias("rest")
    return _grow(
        branches.join(prefix_groups, "stem").select("trip_type", "stem", extensions)
    )


def _prune_by_subsets(sets: DataFrame, previous_level: DataFrame) -> DataFrame:
    """Keep k-itemsets whose (k-1)-subsets are all in ``previous_level`` for the same trip type."""
    subset = F.explode(F.transform("items", lambda item: F.array_remove("items", item)))
    valid_subsets = previous_level.select(F.col("items").alias("subset"), "trip_type")
    return (
        sets.withColumn("subset", subset)
        .join(valid_subsets, ["subset", "trip_type"], "left_semi")
        .groupBy(*sets.columns)
        .count()
        .filter(F.col("count") == F.size("items"))
        .drop("count")
    )
