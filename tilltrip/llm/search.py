"""Exact top-k inner-product search with the threshold algorithm of Fagin, Lotem and Naor (2001).

Candidates are split into bounded-size blocks by descending norm. Within a block they are sorted by
each dimension, and the sorted lists are scanned from both ends until no unseen row can beat a
query's k-th score. Each round searches a larger range of blocks (a wave), using the k-th scores of
earlier rounds as lower bounds. A query skips any block whose norms are too small to reach its bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilltrip.functions.arrays import array_sum
from tilltrip.llm.columns import is_finite_vector
from tilltrip.llm.joins import broadcast_if_light
from tilltrip.operators.ordering import with_position
from tilltrip.session import broadcast_if_small, materialize

_RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query", "query_id", "vec_id", "score")]
)
_NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max
_ROWS_PER_STEP = 1024
_ROUND_GROWTH_FACTOR = 8
# Norms are doubles, so scale them up by this factor to ensure rounding never lowers an upper bound.
_ROUND_UP_FACTOR = 1 + 1e-9


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, infinite or NaN."""
    quantized = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite_vector(vector), quantized)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 8_192,
    block_queries: int = 2_048,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; rows where either is null are dropped.
    Ties are broken by the smaller id, and candidates with the query's own id are skipped. Duplicate
    rows are kept. Shorter vectors are zero-padded, and scores are clamped to the range of a long.
    The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(
        _with_ids_and_norms(queries).withColumnRenamed("row", "query")
    )
    with_sort_key = materialize(_with_ids_and_norms(candidates)).withColumn(
        "shortness", -F.col("norm")
    )
    row_block = F.floor(F.col("position") / block_rows)
    rows = with_position(with_sort_key, "shortness", "row").withColumn(
        "row_block", row_block
    )
    query_block = F.pmod(
        F.xxhash64("query"), F.lit(queries.count() // block_queries + 1)
    )
    queries = queries.withColumn("query_block", query_block)

    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    top_k = queries.sparkSession.createDataFrame(_RESULT_SCHEMA.empty_table())
    wave = range(1)
    num_blocks = rows.count() // block_rows + 1
    while wave:
        min_scores = top_k.groupBy("query").agg(
            F.min("score").alias("floor"), F.count("*").alias("n")
        )
        bounded_queries = queries.join(
            min_scores.filter(F.col("n") == k), "query", "left"
        )
        ranked = top_k.union(
            _run_search_round(bounded_queries, rows, wave, k)
        ).withColumn("rank", rank)
        top_k = materialize(ranked.filter(F.col("rank") <= k).drop("rank"))
        wave = range(wave.stop, min(_ROUND_GROWTH_FACTOR * wave.stop, num_blocks))
    return top_k.select("query_id", rank.alias("rank"), "vec_id", "score")


def _with_ids_and_norms(vectors: DataFrame) -> DataFrame:
    """Drop rows with a null id or vector, and add a unique ``row`` id and the L2 ``norm``."""
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squares = F.transform(F.array_compact("vector"), lambda x: x.cast("double") * x)
    norm = F.sqrt(array_sum(squares, "double")) * _ROUND_UP_FACTOR
    return typed.dropna().withColumns(
        {"row": F.monotonically_increasing_id(), "norm": norm}
    )


def _visits(queries: DataFrame, rows: DataFrame, wave: range) -> DataFrame:
    """Pair each query with every ``row_block`` in ``wave`` that could reach its ``floor`` score."""
    max_norms = rows.groupBy("row_block").agg(F.max("norm").alias("longest"))
    row_block = F.explode(F.sequence(F.lit(wave[0]).cast("long"), F.lit(wave[-1])))
    pairs = queries.withColumn("row_block", row_block)
    pairs = pairs.join(broadcast_if_small(max_norms), "row_block")
    return pairs.filter("floor IS NULL OR norm * longest >= floor")


def _run_search_round(
    queries: DataFrame, rows: DataFrame, wave: range, k: int
) -> DataFrame:
    """Search the blocks in ``wave``, replicating each only to the query blocks that need it."""

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(query_table, candidate_table, k)

    tile_keys = ["query_block", "row_block"]
    rows = rows.filter(F.col("row_block").between(wave[0], wave[-1]))
    probes = _visits(queries, rows, wave).select(
        *tile_keys, "query", "vec_id", "vector", "floor"
    )
    routing = probes.groupBy("row_block").agg(
        F.collect_set("query_block").alias("query_blocks")
    )
    routing = broadcast_if_light(routing, 8 * F.size("query_blocks"))
    replicated = rows.join(routing, "row_block").withColumn(
        "query_block", F.explode("query_blocks")
    )
    tiles = probes.groupBy(*tile_keys).cogroup(
        replicated.select(*tile_keys, "vec_id", "vector").groupBy(*tile_keys)
    )
    return tiles.applyInArrow(
        search_tile, "query long, query_id long, vec_id long, score long"
    )


def threshold_search(
    queries: np.ndarray,
    query_ids: np.ndarray,
    rows: np.ndarray,
    row_ids: np.ndarray,
    k: int,
    min_scores: np.ndarray | int = _NO_SCORE,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` scores, their row ids, and the number of rows it scored.

    All queries scan the sorted lists together, doubling the depth at each step, and terminate
    independently. A positive component is bounded by the upper end of its list, a negative one by
    the lower end. Scores below a query's ``min_scores`` entry, its k-th score from other blocks,
    are pruned from both the search and the result.
    """
    min_scores = np.broadcast_to(min_scores, len(queries))
    order = np.argsort(rows, axis=0, kind="stable")
    sorted_values = np.take_along_axis(rows, order, axis=0)
    scores = np.full((len(queries), k), _NO_SCORE)
    ids = np.zeros((len(queries), k), np.int64)
    num_scored = np.zeros(len(queries), np.int64)
    active = np.arange(len(queries))
    seen = np.zeros(len(rows), bool)
    depth = 0

    while len(active) and not seen.all():
        step = slice(depth, 2 * depth + 1)
        in_step = np.zeros(len(rows), bool)
        in_step[order[step]] = in_step[order[::-1][step]] = True
        new_indices = np.flatnonzero(in_step & ~seen)
        seen[new_indices] = True
        num_scored[active] += len(new_indices)
        for start in range(0, len(new_indices), _ROWS_PER_STEP):
            batch = new_indices[start : start + _ROWS_PER_STEP]
            products = _to_int64(queries[active] @ rows[batch].T)
            is_self_match = query_ids[active, None] == row_ids[batch]
            products[is_self_match | (products < min_scores[active, None])] = _NO_SCORE
            top_k = _merge_top_k(scores[active], ids[active], products, row_ids[batch])
            scores[active], ids[active] = top_k

        depth = min(step.stop, len(rows) - 1)
        frontier = np.where(
            queries[active] > 0, sorted_values[-1 - depth], sorted_values[depth]
        )
        # Keep scanning on a tie: an unseen row that equals the k-th score could have a smaller id.
        upper_bounds = _to_int64((queries[active] * frontier).sum(axis=1))
        active = active[
            upper_bounds >= np.maximum(scores[active, -1], min_scores[active])
        ]
    return scores, ids, num_scored


def _merge_top_k(
    scores: np.ndarray, ids: np.ndarray, products: np.ndarray, new_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the inner products of a batch of new rows into each query's top-k scores and ids."""
    num_queries, k = scores.shape
    query_indices, columns = np.nonzero(
        products >= np.maximum(scores[:, -1:], _NO_SCORE + 1)
    )
    scores = np.append(scores, products[query_indices, columns])
    ids = np.append(ids, new_ids[columns])
    query_indices = np.append(np.repeat(np.arange(num_queries), k), query_indices)
    order = np.lexsort((ids, ~scores, query_indices))
    top_k = order[
        np.searchsorted(query_indices[order], np.arange(num_queries))[:, None]
        + np.arange(k)
    ]
    return scores[top_k], ids[top_k]


def _to_int64(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = scores.clip(-_MAX_SCORE, _MAX_SCORE)
    return scores.astype(np.int64)


def _to_exact_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert vectors to matrices of doubles, or of Python ints if a score could lose precision."""
    table_lengths = [
        pc.list_value_length(table["vector"]).to_numpy() for table in tables
    ]
    width = max(1, *(lengths.max() for lengths in table_lengths))
    matrices, score_bound = [], float(width)
    for table, lengths in zip(tables, table_lengths):
        matrix = np.zeros((len(table), width), np.int64)
        matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
            table["vector"]
        ).fill_null(0)
        matrices.append(matrix)
        score_bound *= np.abs(matrix.astype(float)).max()
    return [
        matrix.astype(float if score_bound < 2**53 else object) for matrix in matrices
    ]


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_matrix, row_matrix = _to_exact_matrices(queries, candidates)
    query_ids = queries["vec_id"].to_numpy()
    row_ids = candidates["vec_id"].to_numpy()
    min_scores = queries["floor"].fill_null(_NO_SCORE).to_numpy()
    scores, ids, _ = threshold_search(
        query_matrix, query_ids, row_matrix, row_ids, k, min_scores
    )
    has_score = scores > _NO_SCORE
    query_indices = has_score.nonzero()[0]
    columns = [
        queries["query"].to_numpy()[query_indices],
        query_ids[query_indices],
        ids[has_score],
        scores[has_score],
    ]
    return pa.table(columns, schema=_RESULT_SCHEMA)
