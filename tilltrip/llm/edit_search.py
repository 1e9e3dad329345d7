"""Edit similarity self-join on lines, using only built-in Spark functions.

The longer line of a pair is split into short chunks. With ``k`` edits, all but ``k`` chunks also
occur in the shorter line, shifted by at most ``k / 2`` positions relative to the midpoint. Each line
therefore gets an index bitmap of its chunks and their zones (position buckets), and a probe bitmap
of every chunk and zone it could match in a longer line. A pair is pruned if more than ``k`` index
bits are missing from the probe. Hash collisions can cause false positives, but no false negatives.

All lines of compatible lengths are compared, so the cost is quadratic in the number of lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrip.llm.columns import optimization_barrier
from tilltrip.session import materialize

# Each entry is (scale range, characters per chunk, longs per bitmap), where a line of scale s has
# up to 2**s characters. Like the other sizes here, these only affect performance.
_BITMAP_LAYOUTS = ((range(0, 9), 3, 32), (range(9, 10), 4, 64), (range(10, 33), 4, 256))
_LENGTH_BANDS_PER_SCALE = 8
_NUM_ZONES = 8
_LONGS_PER_PART = 16
_LINES_PER_BUCKET = 4096
_TASKS_PER_CORE = 4
# Longer lines skip the Levenshtein check here, since comparing them in segments is far cheaper.
_CHECKED_LENGTH = 8192


def max_edit_distance(length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance for a pair whose longer line has ``length`` characters."""
    return F.floor(length * (1 - min_similarity) + 1e-9).cast("int")


def find_cross_component_candidates(
    lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Return candidates (``line``, ``other``) covering all similar pairs in different components.

    ``lines`` must have one row per ``line``, with a non-empty ``text`` and a ``component``.
    """
    num_partitions = (
        _TASKS_PER_CORE * lines.sparkSession.sparkContext.defaultParallelism
    )
    lines = lines.withColumn("length", F.length("text"))
    num_lines, max_length = lines.agg(F.count("*"), F.max("length")).first()
    num_partitions = max(num_partitions, num_lines // _LINES_PER_BUCKET)
    max_match_length = F.least(
        F.ceil(F.try_divide("length", F.lit(min_similarity))), F.lit(max_length)
    )
    banded = lines.select(
        "*",
        max_edit_distance(F.col("length"), min_similarity).alias("edits"),
        max_edit_distance(max_match_length, min_similarity).alias("most_edits"),
        _band(F.col("length")).alias("band"),
        _band(max_match_length).alias("last_band"),
    )
    banded = materialize(
        banded.withColumn("scale", _scale("band")).repartition(num_partitions, "line")
    )
    distinct_scales = {row.scale for row in banded.select("scale").distinct().collect()}
    candidate_dfs = (
        materialize(
            _find_candidate_pairs(banded, scales, chunk_size, num_longs, num_partitions)
        )
        for scales, chunk_size, num_longs in _BITMAP_LAYOUTS
        if distinct_scales.intersection(scales)
    )
    return reduce(
        DataFrame.union,
        candidate_dfs,
        banded.selectExpr("line", "line AS other").limit(0),
    )


def _find_candidate_pairs(
    lines: DataFrame,
    scales: range,
    chunk_size: int,
    num_longs: int,
    num_partitions: int,
) -> DataFrame:
    """Return the candidate pairs whose longer line has a scale in ``scales``."""
    in_scale_range = F.col("scale").between(scales[0], scales[-1])
    longer_lines = lines.filter(in_scale_range)
    probe_scales = F.explode(F.sequence("scale", _scale("last_band")))
    shorter_lines = lines.withColumn("scale", probe_scales).filter(in_scale_range)
    tile_counts = longer_lines.groupBy("band").agg(
        F.ceil(F.count("*") / _LINES_PER_BUCKET).alias("tiles")
    )
    tile_counts = F.broadcast(materialize(tile_counts))

    index = _with_bitmap(
        longer_lines, chunk_size, num_longs, step=chunk_size, shift=F.lit(0)
    ).join(tile_counts, "band")
    index = index.withColumn("tile", F.pmod(F.xxhash64("line"), "tiles"))
    probes = (
        _with_bitmap(
            shorter_lines, chunk_size, num_longs, step=1, shift=F.col("most_edits")
        )
        .withColumn("band", F.explode(F.sequence("band", "last_band")))
        .filter(_scale("band") == F.col("scale"))
        .join(tile_counts, "band")
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    )
    join_keys = ["band", "tile"]
    # Columns compare faster than array elements but bloat the query plan, so flatten them last.
    bitmap_cols = [f"coalesce(get(bits, {i}), 0) AS bits_{i}" for i in range(num_longs)]
    index, probes = (
        df.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .selectExpr("*", *bitmap_cols)
        for df in (index, probes)
    )
    joined = probes.alias("b").join(index.alias("a").hint("merge"), join_keys)

    missing_bits = _balanced_sum_sql(
        [f"bit_count(a.bits_{i} & ~b.bits_{i})" for i in range(num_longs)]
    )
    predicates_by_cost = [
        "b.length <= a.length AND b.length >= a.length - a.edits",
        f"{missing_bits} <= a.edits",
        "a.component != b.component AND (b.length < a.length OR b.line < a.line)",
        f"(a.length > {_CHECKED_LENGTH} OR levenshtein(a.text, b.text, a.edits) >= 0)",
    ]
    return joined.filter(" AND ".join(predicates_by_cost)).selectExpr(
        "a.line", "b.line AS other"
    )


def _with_bitmap(
    lines: DataFrame, chunk_size: int, num_longs: int, step: int, shift: Column
) -> DataFrame:
    """Add a ``bits`` bitmap with a bit set for each chunk and each zone within ``shift`` of it.

    Chunks start every ``step`` characters. Offsets and ``shift`` are measured in half characters,
    since the midpoint of a line may fall between two characters.
    """
    max_start = F.col("length") - chunk_size
    starts = F.when(max_start >= 0, F.sequence(F.lit(0), max_start, F.lit(step)))
    offset = 2 * F.col("start").cast("long") - F.col("length")
    zone_width = 2 * F.pow(2, "scale") / _NUM_ZONES
    zones = F.sequence(
        F.floor((offset - shift) / zone_width), F.floor((offset + shift) / zone_width)
    )
    chunk_chars = (F.col("letters")[F.col("start") + i] for i in range(chunk_size))
    bit_positions = (
        lines.withColumn("letters", optimization_barrier(F.split("text", "")))
        .withColumn("start", F.explode(starts))
        .withColumn("zone", F.explode(zones))
        .select(
            "line",
            "scale",
            F.pmod(F.xxhash64("zone", *chunk_chars), 64 * num_longs).alias("bit"),
        )
    )
    # Build the bitmap in parts, because Spark's codegen only compiles narrow aggregates.
    part = F.expr(f"bit DIV {64 * _LONGS_PER_PART} AS part")
    slotted = bit_positions.select(
        "*", part, F.expr(f"bit DIV 64 % {_LONGS_PER_PART} AS slot")
    )
    mask_sql = "shiftleft(1L, int(bit % 64))"
    slots = (
        F.expr(f"bit_or(IF(slot = {i}, {mask_sql}, 0))") for i in range(_LONGS_PER_PART)
    )
    parts = slotted.groupBy("line", "scale", "part").agg(F.array(*slots).alias("slots"))
    parts_map = F.map_from_entries(F.collect_list(F.struct("part", "slots"))).alias(
        "parts"
    )
    joined = lines.join(
        parts.groupBy("line", "scale").agg(parts_map), ["line", "scale"], "left"
    )
    # Zero-fill missing parts: a part may have no bits set, and a line shorter than a chunk has none.
    zeros = F.array_repeat(F.lit(0).cast("long"), _LONGS_PER_PART)
    filled_parts = (
        F.coalesce(F.col("parts")[i], zeros)
        for i in range(num_longs // _LONGS_PER_PART)
    )
    return joined.select(*lines.columns, F.concat(*filled_parts).alias("bits"))


def _band(length: Column) -> Column:
    return F.ceil(_LENGTH_BANDS_PER_SCALE * F.log2(length))


def _scale(band_col: str) -> Column:
    return F.ceil(F.col(band_col) / _LENGTH_BANDS_PER_SCALE)


def _balanced_sum_sql(terms: list[str]) -> str:
    """Build a SQL sum as a balanced tree, so that many terms do not overflow Spark's stack."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )
