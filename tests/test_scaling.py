"""Check that operators stay correct and evenly partitioned on large or skewed input."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import get_query_plan, collect_sorted_rows, assert_rows_equal
from tests.matrices import matrix_to_features, generate_baskets
from tilltrip.catalog import JOBS
from tilltrip.models import BoostedTrees, RandomForest, TripClassifier
from tilltrip.operators import itemsets, partitioning, sums
from tilltrip.operators.cleaning import deduplicate_lines
from tilltrip.operators.components import find_connected_components
from tilltrip.operators.features import build_features
from tilltrip.operators.folds import with_stratified_fold
from tilltrip.operators.ordering import top_n_per_group
from tilltrip.operators.sampling import kth_smallest, sample_keys
from tilltrip.operators.visits import summarise_visits
from tilltrip.operators.vocabulary import FeatureSet
from tilltrip.session import broadcast_if_small, materialize, get_shared_folder
from tilltrip.sources.tables import read_scans, read_table
from tilltrip.streaming import jobs as streams


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_query_plan(df), re.MULTILINE))


@pytest.fixture
def scattered(spark):
    """Return a session with AQE coalescing disabled, so small inputs span many partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "23")
    return session


def test_features_use_one_shuffle_and_no_python_udfs(spark, small_dir):
    features_df = build_features(
        *read_scans(spark, small_dir), FeatureSet.FINELINE
    ).rows
    assert count_shuffles(features_df) == 1
    assert not re.search(
        "Python|SortAggregate|SortMergeJoin", get_query_plan(features_df)
    )
    assert count_shuffles(JOBS["visit_summary_features"](spark, small_dir)) == 1


@pytest.mark.parametrize(
    "learner", [BoostedTrees(rounds=1), RandomForest(trees=2, max_depth=1)]
)
def test_scoring_avoids_shuffle_and_calls_model_once(spark, learner):
    features = matrix_to_features(spark, *generate_baskets(30))
    scored_df = TripClassifier.fit(learner, features).predict(features)
    assert count_shuffles(scored_df) == 0
    assert get_query_plan(scored_df).count("class_scores(") == 1


def test_column_pruning_and_predicate_pushdown(spark, small_dir):
    overlap_plan = get_query_plan(JOBS["department_fineline_overlap"](spark, small_dir))
    assert "ReadSchema: struct<department:string,fineline:int>" in overlap_plan
    assert "Join" not in overlap_plan
    assert "In(visit_id" in get_query_plan(JOBS["debug_sample_lines"](spark, small_dir))
    assert "LessThanOrEqual(visit_id" in get_query_plan(
        JOBS["reviewed_visit_lines"](spark, small_dir)
    )


def test_hot_key_handling_matches_plain_aggregation(spark, awkward_dir, monkeypatch):
    def summarise(df):
        return summarise_visits(deduplicate_lines(df))

    lines_df = read_table(spark, awkward_dir, "train_scans")
    expected = collect_sorted_rows(summarise(lines_df))
    split_df = partitioning.aggregate_by_visit(lines_df, summarise, hot_lines=500)
    assert "Not(EqualTo(visit_id,26))" in get_query_plan(split_df)
    assert collect_sorted_rows(split_df) == expected
    monkeypatch.setattr(partitioning, "MAX_HOT_VISITS", 0)
    unsplit_df = partitioning.aggregate_by_visit(lines_df, summarise, hot_lines=500)
    assert "REPARTITION" not in get_query_plan(unsplit_df)
    assert collect_sorted_rows(unsplit_df) == expected


def test_lookup_is_broadcast_only_within_row_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for limit, join_strategy in ((10, "BroadcastHashJoin"), (9, "SortMergeJoin")):
        lookup_df = broadcast_if_small(session.range(10), limit)
        assert join_strategy in get_query_plan(session.range(99).join(lookup_df, "id"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("folds", [3, 5])
def test_stratified_folds_match_ntile_when_class_spans_partitions(scattered, folds):
    class_sizes = {999: 700, 7: 7, 11: 2, 2: 1, 30: 92}
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    rows = zip(random.Random(1).sample(range(-5000, 5000), len(labels)), labels)
    visits_df = scattered.createDataFrame(list(rows), "visit_id bigint, trip_type int")
    expected_fold = (
        F.ntile(folds).over(Window.partitionBy("trip_type").orderBy("visit_id")) - 1
    )
    assert collect_sorted_rows(
        with_stratified_fold(visits_df, folds)
    ) == collect_sorted_rows(visits_df.withColumn("fold", expected_fold))


def test_connected_components_handle_long_chains(spark):
    nodes = random.Random(2).sample(range(300), 300)
    chains = [nodes[:200], sorted(nodes[200:298]), nodes[298:]]
    edges = [(max(pair), min(pair)) for chain in chains for pair in pairwise(chain)]
    assert_rows_equal(
        find_connected_components(spark.createDataFrame(edges, "node int, parent int")),
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (
            "stream_hourly_department_units",
            "scan_id quantity department scanned_at uploaded_at",
        ),
        (
            "stream_visit_fineline_rows",
            "scan_id visit_id weekday quantity fineline scanned_at",
        ),
        (
            "stream_unseen_categories",
            "scan_id quantity department fineline uploaded_at",
        ),
    ],
)
def test_streaming_jobs_read_only_required_columns(
    spark, small_dir, monkeypatch, job, columns
):
    monkeypatch.setattr(streams, "stream_table", lambda *args: read_table(*args[:3]))
    for sink in ("upsert_stream", "upsert_visits"):
        monkeypatch.setattr(streams, sink, lambda df, *_: df)
    (read_schema,) = re.findall(
        "ReadSchema: struct<(.*)>", get_query_plan(JOBS[job](spark, small_dir))
    )
    assert re.findall(r"(\w+):", read_schema) == columns.split()


def test_pair_counting_uses_no_python_udfs(spark, small_dir):
    plan = get_query_plan(JOBS["department_pair_affinity"](spark, small_dir))
    assert not re.search("Python|Arrow", plan)


def test_large_basket_counts_towards_support_without_enumerating_subsets(spark):
    baskets = [list(range(2500))] + [[n, n + 1, 2499 - n] for n in range(0, 600, 2)] * 9
    baskets_df = spark.createDataFrame(
        [(basket,) for basket in baskets], "bought array<int>"
    )
    counts_df = (
        itemsets.mine_frequent_itemsets(baskets_df)
        .groupBy("set_size", "visits")
        .count()
    )
    assert_rows_equal(counts_df, [(2, 10, 900), (3, 10, 300)])


def test_itemsets_and_rules_match_brute_force_with_and_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(itemsets, "MAX_BROADCAST_ROWS", 25)
    rng = random.Random(3)
    baskets = [rng.sample("abcdefg", rng.randrange(8)) for _ in range(400)]
    labels = [
        1 if set("acf") <= set(b) and len(b) < 7 else rng.randrange(1, 5)
        for b in baskets
    ]
    class_support = Counter(
        (subset, label)
        for basket, label in zip(baskets, labels)
        for size in range(1, 8)
        for subset in combinations(sorted(basket), size)
    )
    support = Counter(subset for subset, _ in class_support.elements())
    baskets_df = spark.createDataFrame(
        zip(baskets, labels), "bought array<string>, trip_type int"
    )

    frequent_df = itemsets.mine_frequent_itemsets(
        baskets_df.drop("trip_type").coalesce(2), min_visits=75
    )
    expected = [(list(s), n) for s, n in support.items() if len(s) > 1 and n >= 75]
    assert max(len(subset) for subset, _ in expected) >= 4
    assert_rows_equal(frequent_df.select("items", "visits"), expected)

    rules = {
        key for key, n in class_support.items() if n >= 10 and 2 * n >= support[key[0]]
    }
    minimal_rules = [
        (list(subset), label, support[subset], class_support[subset, label])
        for subset, label in rules
        if not any(
            set(other) < set(subset) and other_label == label
            for other, other_label in rules
        )
    ]
    assert 0 < len(minimal_rules) < len(rules)
    assert_rows_equal(
        itemsets.mine_minimal_rules(baskets_df.coalesce(2)).drop("confidence", "lift"),
        minimal_rules,
    )


def max_partition_size(df):
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


def test_kth_smallest_handles_extremes_duplicates_and_dense_ranges(spark):
    dense_values = [*range(-9_000, 9_000, 3), *range(2**40, 2**40 + 9)]
    values = sorted([-(2**63), 2**63 - 1, *[5] * 50, *dense_values])
    df = spark.createDataFrame([(value,) for value in [None, *values]], "value long")
    for k in (1, 2, 1_234, 3_020, len(values) - 4, len(values)):
        assert kth_smallest(df, F.col("value"), k) == values[k - 1]
    assert kth_smallest(df, F.col("value"), len(values) + 1) is None
    with pytest.raises(ValueError, match="at least 1"):
        kth_smallest(df, F.col("value"), 0)


@pytest.mark.parametrize("size", [1, 33_333, 100_000, 100_001])
def test_sample_keys_selects_lowest_hashes_and_stays_distributed(spark, size):
    df = spark.range(-50_000, 50_000, numPartitions=16)
    sample_df = sample_keys(df, "id", size, seed=7)
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        df.orderBy(F.xxhash64(F.lit(7), "id")).limit(size)
    )
    assert max_partition_size(sample_df) <= size / 10 + 1
    assert sample_keys(df.limit(0), "id", size).isEmpty()


def test_salted_join_spreads_skewed_key_across_partitions(scattered):
    scattered.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = scattered.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 997, 5)) AS key"
    )
    lookup_df = (
        df.filter("key != 7")
        .groupBy("key")
        .agg(F.count("*").alias("uses"), F.max("id"))
    )
    joined_df = partitioning.salted_join(df, lookup_df, ["key"], F.col("id"), "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df.drop("uses"), "key", "left")
    )
    assert max_partition_size(joined_df) < 4_000


def test_top_n_per_group_matches_row_number_window(scattered):
    df = scattered.range(9_000).selectExpr("id", "nullif(least(id % 9, 3), 1) AS kind")
    order_by = [F.col("id") % 50, F.desc("id")]
    window = Window.partitionBy("kind").orderBy(*order_by)
    ranked_df = df.withColumn("rank", F.row_number().over(window))
    assert collect_sorted_rows(
        top_n_per_group(df, "kind", order_by, 4)
    ) == collect_sorted_rows(ranked_df.filter("rank <= 4"))


def test_arrays_are_summed_in_slices_with_tree_aggregation(spark, monkeypatch):
    def sum_remainders(batch):
        return (
            batch["id"].to_numpy()[:, None, None] % [[2], [3], [5]] ** np.arange(3)
        ).sum(axis=0)

    monkeypatch.setattr(sums, "_FAN_IN", 3)
    monkeypatch.setattr(sums, "_SLICE_CELLS", 4)
    df = spark.range(50_000, numPartitions=10)
    assert (
        sums.sum_over_batches(df, sum_remainders, (3, 3))
        == sum_remainders(df.toArrow())
    ).all()
    assert not sums.sum_over_batches(df.limit(0), sum_remainders, (3, 3)).any()


def test_materialize_bounds_size_estimates_across_iterative_joins(spark):
    df = spark.range(5)
    for _ in range(8):
        df = materialize(df.join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
    assert_rows_equal(df, [(n,) for n in range(5)])
