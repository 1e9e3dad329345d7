"""Helpers for inspecting raw lines: previews, visit filters, nested baskets and null masking."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrip.operators.ordering import with_position
from tilltrip.session import MAX_BROADCAST_ROWS, broadcast_if_small, materialize

PREVIEW_LINES = 100
PAGE_LINES = 1_000
_MAX_PUSHDOWN_RANGES = 16


def first_lines(lines: DataFrame, count: int = PREVIEW_LINES) -> DataFrame:
    """Return the first ``count`` lines in file order. The last visit may be truncated."""
    return lines.orderBy("line_no").limit(count)


def filter_by_visits(df: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the rows whose ``visit_id`` occurs in ``visits``, using a semi join.

    A few id ranges covering the visits are pushed down to the scan to skip unrelated row groups.
    """
    visit_id = F.col("visit_id")
    visit_ids = materialize(visits.select(visit_id).distinct())
    count, min_id, max_id = visit_ids.agg(
        F.count("*"), F.min(visit_id), F.max(visit_id)
    ).first()
    if not count:
        return df.filter(F.lit(False))
    bucket = F.floor(visit_id / ((max_id - min_id) // _MAX_PUSHDOWN_RANGES + 1))
    ranges = visit_ids.groupBy(bucket).agg(F.min(visit_id), F.max(visit_id)).collect()
    prefiltered = df.filter(
        reduce(or_, (visit_id.between(low, high) for _, low, high in ranges))
    )
    lookup = F.broadcast(visit_ids) if count <= MAX_BROADCAST_ROWS else visit_ids
    return prefiltered.join(lookup, "visit_id", "left_semi").select(*df.columns)


def nullify_where(lines: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Set each named column to null on the lines where its condition is true."""
    return lines.withColumns(
        {
            name: F.when(cond, None).otherwise(F.col(name))
            for name, cond in conditions.items()
        }
    )


def nest_baskets(lines: DataFrame) -> DataFrame:
    """Return one record per visit with all its lines in file order.

    Each visit must fit in one row. Use :func:`paginate_baskets` for visits of any size.
    """
    return _nest_lines(lines, lines.columns, "visit_id")


def paginate_baskets(lines: DataFrame, page_lines: int = PAGE_LINES) -> DataFrame:
    """Split each visit, in file order, into pages of up to ``page_lines`` lines, numbered from 0.

    Lines are numbered by a range-partitioned sort, so no task has to hold a whole visit.
    """
    numbered = with_position(lines, "visit_id", "line_no")
    multi_page_visits = (
        numbered.groupBy("visit_id")
        .agg(F.min("position").alias("start"), F.count("*").alias("size"))
        .filter(F.col("size") > page_lines)
    )
    page = F.floor((F.col("position") - F.col("start")) / page_lines)
    paged = numbered.join(
        broadcast_if_small(multi_page_visits), "visit_id", "left"
    ).withColumn("page", F.coalesce(page, F.lit(0)))
    return _nest_lines(paged, lines.columns, "visit_id", "page")


def _nest_lines(lines: DataFrame, columns: list[str], *keys: str) -> DataFrame:
    detail_columns = [name for name in columns if name not in ("visit_id", "line_no")]
    return lines.groupBy(*keys).agg(
        F.count("*").alias("line_count"),
        F.sort_array(F.collect_list(F.struct("line_no", *detail_columns))).alias(
            "basket"
        ),
    )
