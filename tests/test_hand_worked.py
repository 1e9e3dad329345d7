"""Compare job output on seven synthetic visits with hand-computed expected rows."""

from math import log

import pytest

from tests.tables import SHOP_TEST, SHOP_TRAIN, add_line_numbers, write_tables
from tilltrip.schemas import WEEKDAYS

HOME_DEPARTMENT = "HOME, DECOR"
TRAIN_ROWS = add_line_numbers(SHOP_TRAIN)
# Visit 5 also appears in the test table, with a different weekday and a recategorised product.
TEST_ROWS = add_line_numbers(
    [*SHOP_TEST, (5, "Tue", 101, 0, "TOYS", 30), (7, None, 201, None, None, 10)]
)
COMBINED_ROWS = [("train", *line) for line in TRAIN_ROWS] + [
    ("test", n, None, *rest) for n, *rest in TEST_ROWS
]

# Among the ten distinct train lines, trip types 8, 25 and 999 occur 4, 4 and 2 times.
LINE_ENTROPY = -0.8 * log(0.4) - 0.2 * log(0.2)
ONE_IN_THREE_ENTROPY = log(3) - 2 / 3 * log(2)
MAX_LOG_LOSS = -log(1e-15)

EXPECTED_FINDINGS = {
    "null_weekday": (0, 1),
    "null_item_id": (4, 0),
    "null_quantity": (0, 1),
    "null_department": (2, 1),
    "null_fineline": (4, 0),
    "unknown_weekday": (0, 1),
    "return": (3, 1),
    "zero_quantity": (0, 1),
    "repeat": (2, 1),
}
EXPECTED_WEEKDAY_STATS = {
    (8, "Friday"): (1, 6, 0.5),
    (8, "Tuesday"): (1, 1, 0.5),
    (25, "Sunday"): (1, 1, 0.5),
    (25, "Monday"): (1, 6, 0.5),
    (999, "Saturday"): (1, 0, 1.0),
}


def vocabulary(feature_set, *columns):
    test_days = ("Wednesday", "Thursday")
    days = [(f"_{day}", "test" if day in test_days else "train") for day in WEEKDAYS]
    return [
        (
            feature_set,
            n,
            feature_set if n < 5 else "weekday",
            name,
            split != "test",
            split != "train",
        )
        for n, (name, split) in enumerate([*columns, *sorted(days)])
    ]


def expected_drift_row(fineline, train_visits, test_visits):
    train_share = (train_visits + 1) / 7
    test_share = (test_visits + 1) / 5
    return (
        fineline,
        train_visits,
        test_visits,
        train_share,
        test_share,
        (train_share - test_share) * log(train_share / test_share),
    )


def expected_basket_row(visit_id, *line_numbers):
    fields = (
        "line_no",
        "trip_type",
        "weekday",
        "item_id",
        "quantity",
        "department",
        "fineline",
    )
    lines = [
        dict(zip(fields, TRAIN_ROWS[n][:2] + TRAIN_ROWS[n][3:])) for n in line_numbers
    ]
    return visit_id, len(lines), lines


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        train_scans=TRAIN_ROWS[::-1],
        test_scans=TEST_ROWS,
    )


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory):
    lines = [(3 * n, *SHOP_TRAIN[0]) for n in range(130, 0, -1)]
    return write_tables(tmp_path_factory.mktemp("long"), train_scans=lines)


@pytest.mark.parametrize(("job", "tables"), [("first_lines_preview", "long_dir")])
def test_preview_returns_first_100_rows_by_line_number(result):
    assert sorted(result["line_no"].to_pylist()) == list(range(3, 301, 3))
