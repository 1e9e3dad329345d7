"""Out-of-fold target encoding of the products in each visit.

Product cardinality is too high for one-hot encoding. Instead, each product is encoded as the trip
type distribution of the other visits that buy it (its peers), and each visit as the mean over its
products. A labelled visit only has peers in other folds, which prevents target leakage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrip.functions.arrays import array_sum, literal_array
from tilltrip.operators.partitioning import salted_join
from tilltrip.session import MAX_BROADCAST_ROWS, collect_at_most, materialize

# Sentinel fold for unlabelled visits, which are encoded using all labelled visits.
_NO_FOLD = -1


@dataclass(frozen=True)
class ItemEncoding:
    """Target encoder holding the sorted ``classes`` and the labelled ``visits`` with their fold.

    ``priors`` holds the class distribution of all labelled visits (used for unlabelled visits),
    followed by the out-of-fold class distribution for each fold.
    """

    classes: tuple[int, ...]
    visits: DataFrame
    priors: list[list[float]]

    @classmethod
    def of(cls, visits: DataFrame) -> ItemEncoding:
        """Build an encoder from labelled visits with ``visit_id``, ``trip_type`` and ``fold``."""
        visits = materialize(visits.select("visit_id", "trip_type", "fold"))
        counts_df = visits.groupBy("trip_type", "fold").count()
        rows = collect_at_most(
            counts_df, MAX_BROADCAST_ROWS, "pairs of trip type and fold"
        )
        classes = tuple(sorted({row.trip_type for row in rows}))
        fold_counts = np.zeros(
            (max((row.fold for row in rows), default=0) + 2, len(classes))
        )
        for trip_type, fold, count in rows:
            fold_counts[fold - _NO_FOLD, classes.index(trip_type)] = count
        oof = fold_counts.sum(axis=0) - fold_counts
        return cls(
            classes, visits, (oof / oof.sum(axis=1, keepdims=True).clip(1)).tolist()
        )

    def encode(self, lines: DataFrame) -> DataFrame:
        """Return one row per visit with ``items``, ``known_items`` and ``class_shares``.

        An item is known if an out-of-fold visit buys it. Its class shares are the class
        distribution of those visits, smoothed with the prior at a weight of one visit. Visits
        without purchases fall back to the prior.
        """
        # Null the item on non-purchase lines instead of filtering them, so no visit is dropped.
        purchased_item = F.when(F.col("quantity") > 0, F.col("item_id")).alias(
            "item_id"
        )
        pairs = materialize(lines.select("visit_id", purchased_item).distinct())
        visits = pairs.groupBy("visit_id").agg(F.count("item_id").alias("uses"))
        visits = materialize(
            visits.join(self.visits, "visit_id", "left").fillna(_NO_FOLD, "fold")
        )

        # Salt both joins to handle skew: a trade visit can buy most products, and an item such as
        # the carrier bag can appear in most visits.
        purchases = materialize(
            salted_join(pairs.dropna(), visits, ["visit_id"], F.col("item_id"))
        )
        shares = materialize(self._item_shares(purchases))
        encoded_items = salted_join(
            purchases, shares, ["item_id", "fold"], F.col("visit_id")
        )

        mean_shares = (F.avg(F.col("shares")[i]) for i in range(len(self.classes)))
        encoded_visits = encoded_items.groupBy("visit_id").agg(
            F.count_if(F.col("peers") > 0).alias("known_items"),
            F.array(*mean_shares).cast("array<double>").alias("class_shares"),
        )
        return visits.join(encoded_visits, "visit_id", "left").select(
            "visit_id",
            "trip_type",
            F.nullif("fold", F.lit(_NO_FOLD)).alias("fold"),
            F.col("uses").alias("items"),
            F.coalesce("known_items", F.lit(0)).alias("known_items"),
            F.coalesce("class_shares", self._prior()).alias("class_shares"),
        )

    def _item_shares(self, purchases: DataFrame) -> DataFrame:
        """Compute smoothed out-of-fold class ``shares`` per ``item_id`` and ``fold``.

        ``uses`` counts the in-fold purchases and ``peers`` the labelled out-of-fold purchases.
        """
        by_class = F.array(
            *(F.count_if(F.col("trip_type") == label) for label in self.classes)
        )
        by_fold = purchases.groupBy("item_id", "fold")
        by_fold = by_fold.agg(
            F.count("*").alias("uses"), by_class.cast("array<long>").alias("own")
        )
        folds = F.collect_list(F.struct("fold", "uses", "own")).alias("folds")

        def add_counts(acc: Column, fold: Column) -> Column:
            return F.zip_with(acc, fold["own"], lambda total, in_fold: total + in_fold)

        totals = F.aggregate(
            "folds", literal_array([0] * len(self.classes), "long"), add_counts
        )
        items = by_fold.groupBy("item_id").agg(folds).withColumn("totals", totals)
        buyers = F.zip_with("totals", "own", lambda total, in_fold: total - in_fold)
        oof_df = items.select("item_id", "totals", F.inline("folds")).withColumn(
            "buyers", buyers
        )
        oof_df = oof_df.withColumn("peers", array_sum(F.col("buyers")))
        shares = F.zip_with(
            "buyers", self._prior(), lambda n, p: (n + p) / (F.col("peers") + 1)
        )
        return oof_df.select("item_id", "fold", "uses", "peers", shares.alias("shares"))

    def _prior(self) -> Column:
        return literal_array(self.priors, "array<double>")[F.col("fold") - _NO_FOLD]
