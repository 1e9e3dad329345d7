"""Imputation of missing department and fineline values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrip.session import broadcast_if_small


def impute_categories(lines: DataFrame) -> DataFrame:
    """Impute missing departments and finelines with the product's mode, and add ``status``.

    The mode is the most frequent department and fineline pair among the product's complete lines
    that match the line's non-null values. Ties are broken by department, then fineline, ascending.
    The status is ``complete``, ``filled``, or ``unresolved`` if no pair matches. Complete lines
    bypass the join, so they are never shuffled.
    """
    department = F.col("department")
    fineline = F.col("fineline")
    is_complete = department.isNotNull() & fineline.isNotNull()
    join_key = F.struct("item_id", department, fineline)
    # Index each pair under one join key per null pattern: department, fineline or both missing.
    null_keys = F.array(
        join_key.withField("department", F.lit(None).cast("string")),
        join_key.withField("fineline", F.lit(None).cast("int")),
    )
    null_keys = F.array_append(
        null_keys, null_keys[0].withField("fineline", F.lit(None).cast("int"))
    )

    counts = lines.filter(is_complete & F.col("item_id").isNotNull())
    counts = counts.groupBy("item_id", department, fineline).count()
    modes = (
        counts.withColumn("known", F.explode(null_keys))
        .groupBy("known")
        .agg(F.min(F.struct(-F.col("count"), department, fineline)).alias("usual"))
    )
    incomplete_df = lines.filter(~is_complete).withColumn("known", join_key)
    imputed_df = incomplete_df.join(
        broadcast_if_small(modes), "known", "left"
    ).withColumns(
        {
            "department": F.coalesce("usual.department", department),
            "fineline": F.coalesce("usual.fineline", fineline),
            "status": F.when(F.col("usual").isNull(), "unresolved").otherwise("filled"),
        }
    )
    complete_df = lines.filter(is_complete).withColumn("status", F.lit("complete"))
    return complete_df.unionByName(imputed_df.select(*complete_df.columns))
