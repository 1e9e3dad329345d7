"""Analysis of fineline codes that are ambiguous because multiple departments use them.

All results derive from the department and fineline pairs in :func:`count_fineline_usage`, whose
size is bounded by the product catalogue regardless of the number of lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrip.functions.arrays import collect_sorted_set
from tilltrip.functions.scans import fineline_code
from tilltrip.operators.components import find_connected_components
from tilltrip.operators.ordering import with_ordinal
from tilltrip.session import materialize


def count_fineline_usage(lines: DataFrame) -> DataFrame:
    """Count ``lines`` per non-null department and fineline, including null finelines."""
    return (
        lines.filter(F.col("department").isNotNull())
        .groupBy("department", "fineline")
        .agg(F.count("*").alias("lines"))
    )


def fineline_sets(lines: DataFrame) -> DataFrame:
    """Return the distinct fineline codes of each department, numbered in department name order."""
    sets_df = (
        count_fineline_usage(lines)
        .groupBy("department")
        .agg(
            collect_sorted_set("fineline").alias("finelines"),
            F.count("fineline").cast("int").alias("fineline_count"),
            F.max(F.col("fineline").isNull()).alias("has_missing"),
        )
    )
    return with_ordinal(sets_df, "department").select(
        "department", "ordinal", *sets_df.columns[1:]
    )


def shared_finelines(lines: DataFrame, match_missing: bool = False) -> DataFrame:
    """Return the codes shared by each pair of departments, with ``department_a > department_b``.

    Codes are grouped by their set of departments before pairs are generated. Only departments that
    share a code are paired, which avoids generating rows that would later be filtered out.
    If ``match_missing`` is true, a null fineline is treated as a code of its own.
    """
    code = fineline_code() if match_missing else F.col("fineline")
    code_groups = (
        lines.select("department", code.alias("fineline"))
        .dropna()
        .distinct()
        .groupBy("fineline")
        .agg(collect_sorted_set("department").alias("departments"))
        .filter(F.size("departments") > 1)
        .groupBy("departments")
        .agg(F.collect_list("fineline").alias("codes"))
    )
    preceding_departments = F.slice("departments", 1, F.col("place"))
    return (
        code_groups.select(
            "*", F.posexplode("departments").alias("place", "department_a")
        )
        .select(
            "department_a",
            F.explode(preceding_departments).alias("department_b"),
            "codes",
        )
        .groupBy("department_a", "department_b")
        .agg(F.sort_array(F.flatten(F.collect_list("codes"))).alias("finelines"))
        .withColumn("shared_count", F.size("finelines"))
    )


def summarize_overlap(lines: DataFrame) -> DataFrame:
    """Report whether any departments share a code, both excluding and including null finelines."""
    usage = materialize(count_fineline_usage(lines))
    departments = usage.select(F.count_distinct("department")).scalar()
    without_nulls, with_nulls = (
        shared_finelines(usage, match_missing)
        .agg(F.count("*").alias("overlapping_pairs"))
        .select(
            F.lit(match_missing).alias("match_missing"),
            departments.alias("departments"),
            "*",
        )
        for match_missing in (False, True)
    )
    return without_nulls.unionByName(with_nulls).withColumn(
        "found", F.col("overlapping_pairs") > 0
    )


def find_ambiguous_finelines(lines: DataFrame) -> DataFrame:
    """Return codes used by multiple departments, with the most frequent one and its line share."""
    return (
        count_fineline_usage(lines)
        .filter(F.col("fineline").isNotNull())
        .groupBy("fineline")
        .agg(
            collect_sorted_set("department").alias("departments"),
            F.sum("lines").alias("line_count"),
            F.min(F.struct(-F.col("lines"), "department"))["department"].alias(
                "main_department"
            ),
            (F.max("lines") / F.sum("lines")).alias("main_share"),
        )
        .filter(F.size("departments") > 1)
    )


def group_connected_departments(lines: DataFrame) -> DataFrame:
    """Group departments into connected components, where shared codes are the edges.

    Each group is named after the department that sorts first.
    """
    usage = materialize(count_fineline_usage(lines))
    # Linking each department to the code's minimum department gives the same components as linking
    # all pairs.
    parents = usage.groupBy("fineline").agg(F.min("department").alias("parent"))
    edges = usage.join(parents, "fineline").select(
        F.col("department").alias("node"), "parent"
    )
    components = find_connected_components(
        edges.filter(F.col("node") > F.col("parent"))
    )
    grouped_usage = usage.join(
        components, F.col("department") == F.col("node"), "left"
    ).select(
        "department", "fineline", F.coalesce("parent", "department").alias("group_name")
    )
    group_sizes = grouped_usage.groupBy("group_name").agg(
        F.count_distinct("department").cast("int").alias("group_departments"),
        F.count_distinct("fineline").cast("int").alias("group_finelines"),
    )
    members = grouped_usage.select("department", "group_name").distinct()
    return members.join(group_sizes, "group_name").select(
        "department", *group_sizes.columns
    )
