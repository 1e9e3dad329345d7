"""Check that the model jobs learn a known rule from noisy data and generalise to unseen visits.

The tables are synthetic: each visit buys from the department of its true trip type, plus noise.
"""

import random

import numpy as np
import pytest

from tests.tables import EDGE_CASE_WEEKDAYS, START_TIME, add_line_numbers, write_tables

pytestmark = pytest.mark.parametrize("tables", ["planted_dir"])

CLASS_SIGNATURES = {7: ("Fruit", 10), 11: ("FRUIT ", None), 999: ('A, "B"', 9999)}
SINGLETON_CLASS = 1000
CLASSES = np.array([*CLASS_SIGNATURES, SINGLETON_CLASS])
TRAIN_VISITS = range(300)
TEST_VISITS = range(300, 390)
FEED_VISITS = range(400, 460)
# Edge-case visit ids: a return-only visit, an all-null visit, and the only visit in its class.
RETURNER, BLANK, LONER = 1001, 1002, 1003


def get_true_trip_types(visit_ids):
    return CLASSES[np.asarray(visit_ids) % len(CLASS_SIGNATURES)]


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    rng = random.Random(5)

    def make_basket(visit):
        weekday = rng.choice(EDGE_CASE_WEEKDAYS)
        quantities = [None, -1, 0, 1]
        noise = rng.sample([(None, 1), ("#1", 2), ("FRUIT", 3), ("*NaN*", 4)], 2)
        lines = [(rng.randint(2, 5), *CLASS_SIGNATURES[get_true_trip_types(visit)])]
        return [
            (visit, weekday, 1, *line)
            for line in lines + [(rng.choice(quantities), *n) for n in noise]
        ]

    train = [
        (int(get_true_trip_types(visit)), *line)
        for visit in TRAIN_VISITS
        for line in make_basket(visit)
    ]
    train += train[:50] + [
        (7, 0, "Friday", item, 40, *CLASS_SIGNATURES[7]) for item in range(500)
    ]
    train += [
        (11, RETURNER, "Fri", 1, -3, "#1", 2),
        (SINGLETON_CLASS, LONER, None, 1, 1, "#1", 2),
    ]
    test = [line for visit in (3, *TEST_VISITS) for line in make_basket(visit)] + [
        (BLANK, *[None] * 5)
    ]
    scans = [line for visit in FEED_VISITS for line in make_basket(visit)]
    scans += [(400, None, 1, 90, "UNSEEN", 5), (BLANK, *[None] * 5)]
    feed = [(*scan, None, START_TIME) for scan in add_line_numbers(scans)]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        train_scans=add_line_numbers(train),
        test_scans=add_line_numbers(test),
        till_feed=feed + feed[:40],
        label_reviews=[
            (1, 5, None, START_TIME),
            (2, 300, 7, START_TIME),
            (3, 77_777, 11, START_TIME),
        ],
    )


@pytest.mark.parametrize("job", ["retrain_after_reviews"])
def test_reviews_remove_and_add_labels(result):
    labels = dict(zip(result["visit_id"].to_pylist(), result["trip_type"].to_pylist()))
    assert [labels[visit] for visit in (4, 5, 300, 301)] == [11, None, 7, None]


@pytest.mark.parametrize(
    "job", ["boosted_split_importance", "forest_impurity_importance"]
)
def test_signature_departments_have_highest_feature_importance(result):
    top_features = result.sort_by("ordinal")["feature"].to_pylist()[
        -len(CLASS_SIGNATURES) :
    ]
    assert set(top_features) == {
        department for department, _ in CLASS_SIGNATURES.values()
    }


@pytest.mark.parametrize("job", ["logistic_department_weights"])
def test_signature_department_weight_is_highest_for_its_trip_type(result):
    weights = result.to_pandas().pivot(
        index="trip_type", columns="feature", values="weight"
    )
    assert [weights[name].idxmax() for name, _ in CLASS_SIGNATURES.values()] == list(
        CLASS_SIGNATURES
    )


@pytest.mark.parametrize("job", ["cluster_visits"])
def test_each_cluster_contains_one_trip_type(result):
    visits = result.to_pandas().query(f"visit_id < {RETURNER}")
    pairs = set(zip(visits.cluster, get_true_trip_types(visits.visit_id)))
    assert len(pairs) == visits.cluster.nunique()
