"""Near-duplicate document detection based on the Jaccard similarity of word shingles.

Identical shingle sets are deduplicated first, so any number of copies needs only one signature.
Chosen-path trees then generate candidate groups, which are verified on their full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrip.llm.chosen_path import ChosenPathForest
from tilltrip.llm.links import with_component
from tilltrip.llm.set_overlap import JaccardVerifier
from tilltrip.llm.shingles import compute_minhash_sketches, with_shingles
from tilltrip.operators.components import find_connected_components
from tilltrip.session import broadcast_if_small, materialize, release_unused


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Finds near-duplicates among rows of ``doc_id`` and ``text``.

    Two rows are linked if the Jaccard similarity of their ``width``-word shingles is at least
    ``threshold``. Rows with a null id, null text or no words are never linked. Rows with the same
    id are treated as one document: a link to any of their texts applies to all of them. ``recall``
    is the minimum probability of finding a link; there are no false positives.

    Empty input returns no rows. Very long texts are compared on all their shingles, which take
    eight bytes each in the verifying task.
    """

    threshold: float = 0.75
    width: int = 5
    recall: float = 0.9999
    leaf_size: int = 128
    block_sets: int = 96
    seed: int = 0

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

        The component id is the smallest ``doc_id`` in the component, and that document is kept.
        """
        sketches = materialize(
            compute_minhash_sketches(documents, self.width, self.seed)
        )
        roots = broadcast_if_small(self._roots(documents, sketches))
        return with_component(
            sketches.select("doc_id", "n_shingles"), "doc_id", roots
        ).select(
            "doc_id",
            "n_shingles",
            F.col("component").alias("component_id"),
            F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
        )

    def drop(self, documents: DataFrame) -> DataFrame:
        """Keep one document per component, with one row for each of its distinct texts."""
        sketches = materialize(
            compute_minhash_sketches(documents, self.width, self.seed)
        )
        duplicate_ids = self._roots(documents, sketches).select("node")

        def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
            ids = broadcast_if_small(ids)
            return documents.join(ids, documents["doc_id"] == ids["node"], how)

        id_counts = sketches.groupBy(F.col("doc_id").alias("node")).count().dropna()
        multi_row_ids = id_counts.filter("count > 1").select("node")
        if multi_row_ids.isEmpty():
            return filter_by_ids(duplicate_ids, "anti")
        multi_row_docs = filter_by_ids(
            multi_row_ids.join(duplicate_ids, "node", "anti"), "semi"
        )
        first_row = F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias("first")
        deduplicated = (
            multi_row_docs.groupBy("doc_id", "text").agg(first_row).select("first.*")
        )
        return filter_by_ids(duplicate_ids.union(multi_row_ids), "anti").union(
            deduplicated
        )

    def _roots(self, documents: DataFrame, sketches: DataFrame) -> DataFrame:
        valid_sketches = sketches.filter(
            (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
        )
        distinct_sketches = materialize(
            valid_sketches.groupBy("digest", "signature").agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
            )
        )
        candidate_sets = self._candidate_sets(
            documents, distinct_sketches.select("doc_id", "signature")
        )
        release_unused(documents.sparkSession)

        canonical_ids = distinct_sketches.filter("copies > 1").select(
            "digest", F.col("doc_id").alias("parent")
        )
        exact_matches = valid_sketches.select("digest", F.col("doc_id").alias("node"))
        exact_matches = exact_matches.join(
            broadcast_if_small(canonical_ids), "digest"
        ).filter("node > parent")
        verifier = JaccardVerifier(Fraction(str(self.threshold)), self.block_sets)
        roots = verifier.roots(candidate_sets, exact_matches.select("node", "parent"))
        release_unused(documents.sparkSession)
        return roots

    def _candidate_sets(self, documents: DataFrame, signatures: DataFrame) -> DataFrame:
        """Materialise the ``shingles`` of each document assigned to a candidate ``group``."""
        forest = ChosenPathForest(
            self.threshold, self.recall, self.leaf_size, self.seed
        )
        groups = find_connected_components(forest.candidate_edges(signatures))
        members = groups.select(
            F.explode(F.array("node", "parent")).alias("doc_id"),
            F.col("parent").alias("group"),
        )
        texts = documents.select(F.col("doc_id").cast("long"), "text")
        candidates = texts.join(broadcast_if_small(members.distinct()), "doc_id")
        shingle_sets = with_shingles(candidates.distinct(), self.width)
        # Drop empty sets, since a row without words may share a candidate's id.
        return materialize(shingle_sets.filter(F.size("shingles") > 0))
