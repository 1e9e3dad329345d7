"""An exact containment join of token sets, with built-in functions only.

The filters are those of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). All sets list their tokens in one global order, the rarest first. Two sets that share enough
tokens then share one near the start of both, and enough tokens follow it in each.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrip.llm.columns import optimization_barrier
from tilltrip.llm.joins import broadcast_if_light

_TOKEN_BYTES = 24


def containment_join(
    blocks: DataFrame, templates: DataFrame, threshold: Fraction, *keys: str
) -> DataFrame:
    """Each block with every template of which it holds the share ``threshold``, and that share.

    Blocks have ``tokens`` and templates ``template_tokens``, both distinct and in the same order.
    The two meet only if they are equal in ``keys``. A template without tokens matches nothing.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    shared = optimization_barrier(F.array_intersect("tokens", "template_tokens"))
    verified = candidates(blocks, templates, threshold, *keys).withColumn(
        "shared", shared
    )
    # A pair is a candidate for every token that its prefixes share, and counts for the first.
    once = verified.filter("size(shared) >= needed AND shared[0] = token")
    containment = (F.size("shared") / F.size("template_tokens")).alias("containment")
    return once.select(*blocks.columns, *templates.drop(*keys).columns, containment)


def candidates(
    blocks: DataFrame, templates: DataFrame, threshold: Fraction, *keys: str
) -> DataFrame:
    """The pairs that pass all three filters at some ``token``, with the ``needed`` overlap."""
    size = F.size("template_tokens").cast("long")
    needed = F.col("needed")
    rounded_up = (
        size * threshold.numerator + threshold.denominator - 1
    ) / threshold.denominator
    templates = templates.filter(size > 0).withColumn("needed", F.floor(rounded_up))
    least_needed = templates.agg(F.min(needed)).first()[0] or 1

    template_prefix = F.slice("template_tokens", 1, (size - needed + 1).cast("int"))
    index = templates.withColumn("token", F.explode(template_prefix))
    block_prefix = F.slice(
        "tokens", 1, F.greatest(F.size("tokens") - least_needed + 1, F.lit(0))
    )
    probes = blocks.select("*", F.posexplode(block_prefix).alias("place", "token"))
    met = probes.join(broadcast_if_light(index, _TOKEN_BYTES * size), [*keys, "token"])

    is_long_enough = F.size("tokens") >= needed
    # In the template, every token of the prefix has enough others after it.
    is_early_enough = F.size("tokens") - F.col("place") >= needed
    return met.filter(is_long_enough & is_early_enough)
