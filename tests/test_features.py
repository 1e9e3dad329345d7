"""Test cleaning and feature building with hand-computed examples and property-based checks."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows, assert_rows_equal
from tests.matrices import features_to_matrix
from tests.tables import SHOP_TRAIN, make_scan_dataframes
from tilltrip.operators import vocabulary
from tilltrip.operators.cleaning import (
    clean_lines,
    audit_duplicates,
    clip_negative_quantities,
)
from tilltrip.operators.features import build_features
from tilltrip.operators.inspection import nullify_where, paginate_baskets
from tilltrip.operators.overlap import summarize_overlap, shared_finelines
from tilltrip.operators.profiles import class_profile
from tilltrip.operators.vocabulary import FeatureSet
from tilltrip.schemas import WEEKDAYS


def one_hot_weekday(day):
    return [int(day == name) for name in WEEKDAYS]


def test_deduplicates_only_train_and_before_clipping_returns(spark):
    train_df, test_df = make_scan_dataframes(spark)
    assert_rows_equal(audit_duplicates(train_df), [(12, 10, 2)])
    cleaned_df = (
        clean_lines(train_df, test_df)
        .filter("visit_id IN (2, 6)")
        .select("visit_id", "quantity")
    )
    assert_rows_equal(cleaned_df, [(2, 0), (2, 0), (6, 1), (6, 1)])


def test_clipping_preserves_null_quantities(spark):
    lines_df = spark.createDataFrame([(-2,), (0,), (3,), (None,)], "quantity bigint")
    assert_rows_equal(clip_negative_quantities(lines_df), [(0,), (0,), (3,), (None,)])


def test_department_matrix(spark):
    features = build_features(*make_scan_dataframes(spark), FeatureSet.DEPARTMENT)
    assert features.space.categories == (
        "DAIRY",
        "HOME, DECOR",
        "PHARMACY",
        "PRODUCE",
        "TOYS",
    )
    assert_rows_equal(
        features.as_dense(),
        [
            (1, "train", 8, [3, 0, 0, 3, 0], one_hot_weekday("Friday")),
            (2, "train", 999, [0, 0, 0, 0, 0], one_hot_weekday("Saturday")),
            (3, "train", 25, [0, 0, 0, 0, 0], one_hot_weekday("Sunday")),
            (4, "train", 25, [0, 0, 2, 4, 0], one_hot_weekday("Monday")),
            (5, "train", 8, [1, 0, 0, 0, 0], one_hot_weekday("Tuesday")),
            (6, "test", None, [2, 0, 0, 0, 0], one_hot_weekday("Wednesday")),
            (7, "test", None, [0, 0, 0, 0, 5], one_hot_weekday("Thursday")),
        ],
    )


def test_named_columns(spark):
    wide_df = build_features(
        *make_scan_dataframes(spark), FeatureSet.DEPARTMENT
    ).as_columns()
    visit = wide_df.filter("visit_id = 4").first()
    nonzero = {name: value for name, value in visit.asDict().items() if value != 0}
    assert len(wide_df.columns) == 2 + 5 + 7
    assert nonzero == {
        "visit_id": 4,
        "trip_type": 25,
        "_PHARMACY": 2,
        "_PRODUCE": 4,
        "_Monday": 1,
    }


def test_fineline_matrix(spark):
    features = build_features(*make_scan_dataframes(spark), FeatureSet.FINELINE)
    assert features.space.column_names[:6] == [
        "-999",
        "10",
        "20",
        "30",
        "100",
        "_Friday",
    ]
    assert_rows_equal(
        features.as_sparse().drop("split", "trip_type"),
        [
            (1, [10, 20], [5, 1], one_hot_weekday("Friday")),
            (2, [], [], one_hot_weekday("Saturday")),
            (3, [-999], [1], one_hot_weekday("Sunday")),
            (4, [-999, 20], [2, 4], one_hot_weekday("Monday")),
            (5, [-999], [1], one_hot_weekday("Tuesday")),
            (6, [10], [2], one_hot_weekday("Wednesday")),
            (7, [30], [5], one_hot_weekday("Thursday")),
        ],
    )
    vectors = [
        row.features.toArray() for row in sorted(features.as_vectors().collect())
    ]
    assert (features_to_matrix(features.rows, features.space.size)[0] == vectors).all()


def test_uses_first_weekday_ordered_by_department_split_and_line_number(spark):
    days = [
        ("PRODUCE", "Monday"),
        ("DAIRY", None),
        ("DAIRY", "Sunday"),
        ("DAIRY", "Friday"),
    ]
    train = [(8, 1, day, 1, 1, department, 1) for department, day in days]
    test = [(1, "Tuesday", 1, 1, "DAIRY", 1)]
    features = build_features(
        *make_scan_dataframes(spark, train, test), FeatureSet.DEPARTMENT
    )
    assert_rows_equal(
        features.as_dense(), [(1, "train", 8, [4, 1], one_hot_weekday("Sunday"))]
    )


def test_class_profile_includes_zero_counts(spark):
    profile_df = class_profile(
        build_features(*make_scan_dataframes(spark), FeatureSet.DEPARTMENT)
    )
    units = [row.units for row in profile_df.orderBy("trip_type", "ordinal").collect()]
    assert units == [4, 0, 0, 3, 0] + [0, 0, 2, 4, 0] + [0, 0, 0, 0, 0]


def test_overlap_excludes_null_finelines_by_default(spark):
    train_df, _ = make_scan_dataframes(spark)
    shared_row = ("PRODUCE", "DAIRY", [10, 20], 2)
    assert_rows_equal(shared_finelines(train_df), [shared_row])
    assert_rows_equal(
        shared_finelines(train_df, True), [shared_row, ("PHARMACY", "DAIRY", [-999], 1)]
    )
    disjoint_summary_df = summarize_overlap(train_df.filter("visit_id IN (2, 4)"))
    assert_rows_equal(disjoint_summary_df, [(False, 3, 0, False), (True, 3, 0, False)])


def test_nullify_where_changes_only_matching_values(spark):
    train_df, _ = make_scan_dataframes(spark, SHOP_TRAIN[:2])
    nullified_df = nullify_where(train_df, {"fineline": F.col("line_no") == 1})
    assert_rows_equal(
        nullified_df, [(0, *SHOP_TRAIN[0]), (1, *SHOP_TRAIN[1][:-1], None)]
    )


def test_pagination_preserves_all_visit_lines_in_order(spark):
    pages_df = paginate_baskets(make_scan_dataframes(spark)[0], page_lines=2).filter(
        "visit_id IN (1, 4, 5)"
    )
    assert_rows_equal(
        pages_df.select("visit_id", "page", "basket.line_no"),
        [(1, 0, [0, 1]), (1, 1, [2, 3]), (4, 0, [8, 9]), (4, 1, [10]), (5, 0, [11])],
    )


def test_too_many_categories_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_CATEGORIES", 4)
    with pytest.raises(ValueError, match="more than 4 departments"):
        build_features(*make_scan_dataframes(spark), FeatureSet.DEPARTMENT)


scan_strategy = st.tuples(
    st.integers(1, 4),
    st.sampled_from([None, "Friday", "Fri"]),
    st.sampled_from([None, 1]),
    st.sampled_from([None, -1, 0, 2]),
    st.sampled_from([None, "*NaN*", "A"]),
    st.sampled_from([None, -999, 5]),
)
labelled_scan_strategy = st.builds(
    lambda label, scan: (label, *scan), st.sampled_from([None, 3, 9]), scan_strategy
)


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(labelled_scan_strategy, min_size=5),
    st.lists(scan_strategy),
    st.sampled_from(FeatureSet),
)
def test_preserves_cleaned_units_per_visit_regardless_of_partitioning(
    spark, train, test, feature_set
):
    expected = Counter()
    for visit_id, _, _, quantity, department, _ in [
        line[1:] for line in set(train)
    ] + test:
        is_counted = department is not None or feature_set is FeatureSet.FINELINE
        expected[visit_id] += max(quantity or 0, 0) * is_counted
    scan_dfs = make_scan_dataframes(spark, train, test)
    features = build_features(*scan_dfs, feature_set)
    assert_rows_equal(
        features.rows.select("visit_id", features.category_units()), expected.items()
    )
    repartitioned = build_features(*(df.repartition(3) for df in scan_dfs), feature_set)
    assert collect_sorted_rows(repartitioned.rows) == collect_sorted_rows(features.rows)
