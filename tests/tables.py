"""Input tables for the tests. All data is synthetic, including the malformed lines."""

import csv
import io
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tilltrip.schemas import TABLE_SCHEMAS

# The column names in a train file's header.
HEADER = "TripType VisitNumber Weekday Upc ScanCount DepartmentDescription FinelineNumber".split()
# trip_type, visit_id, weekday, item_id, quantity, department, fineline
SHOP_TRAIN = [
    (8, 1, "Friday", 101, 2, "DAIRY", 10),
    (8, 1, "Friday", 101, 2, "DAIRY", 10),
    (8, 1, "Friday", 102, 1, "DAIRY", 20),
    (8, 1, "Friday", 201, 3, "PRODUCE", 10),
    (999, 2, "Saturday", 301, -1, "HOME, DECOR", 100),
    (999, 2, "Saturday", 301, -2, "HOME, DECOR", 100),
    (25, 3, "Sunday", None, 1, None, None),
    (25, 3, "Sunday", None, 1, None, None),
    (25, 4, "Monday", 202, 4, "PRODUCE", 20),
    (25, 4, "Monday", 202, -1, "PRODUCE", 20),
    (25, 4, "Monday", None, 2, "PHARMACY", None),
    (8, 5, "Tuesday", None, 1, "DAIRY", None),
]
SHOP_TEST = [
    (6, "Wednesday", 101, 1, "DAIRY", 10),
    (6, "Wednesday", 101, 1, "DAIRY", 10),
    (7, "Thursday", 401, 5, "TOYS", 30),
    (7, "Thursday", 201, -1, "PRODUCE", 10),
]

EDGE_CASE_DEPARTMENTS = [
    None,
    "*NaN*",
    "#1",
    "",
    "Fruit",
    "FRUIT",
    "FRUIT ",
    'A, "B"',
    "back\\slash `tick`.dot",
    "two\nlines",
    "CRÈME",
    "CRE\N{COMBINING GRAVE ACCENT}ME",
    "\N{FULLWIDTH TILDE}",
    "\N{SHOPPING TROLLEY}",
]
EDGE_CASE_FINELINES = [None, -999, -1000, 0, 7, 11, 100, 2_147_483_647]
EDGE_CASE_WEEKDAYS = [None, "Friday", "Monday", "Sunday", "friday", "unknown", ""]
START_TIME = datetime(2025, 3, 3, 22, 45, tzinfo=timezone.utc)


def add_line_numbers(lines):
    return [(line_no, *line) for line_no, line in enumerate(lines)]


def make_arrow_table(table_name, rows):
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_scan_dataframes(spark, train=SHOP_TRAIN, test=SHOP_TEST):
    return make_dataframe(
        spark, "train_scans", add_line_numbers(train)
    ), make_dataframe(spark, "test_scans", add_line_numbers(test))


def write_tables(folder, **rows):
    """Write all input tables to ``folder`` as Parquet. Tables not in ``rows`` are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_csv_files(folder, train, test):
    for name, rows in (("train", [HEADER, *train]), ("test", [HEADER[1:], *test])):
        with (folder / f"{name}.csv").open("w", newline="") as csv_file:
            csv.writer(csv_file).writerows(rows)
    return str(folder)


def make_edge_case_tables():
    """Build tables with many nulls, duplicates, conflicting values and special characters.

    The data is also skewed, with one very large visit.
    """
    rng = random.Random(7)

    def random_scan(visit_ids):
        visit_id = 26 if rng.random() < 1 / 3 else rng.choice(visit_ids)
        return (
            visit_id,
            rng.choice(EDGE_CASE_WEEKDAYS),
            rng.choice([None, 1, 2, 999_999_999_999]),
            rng.choice([None, -2, -1, 0, 1, 1, 1, 3, 5_000_000_000]),
            rng.choice(EDGE_CASE_DEPARTMENTS),
            rng.choice(EDGE_CASE_FINELINES),
        )

    def add_label(line):
        return (rng.choice([None, 7, 7, 7, 7, 11, 999, -3]), *line)

    def shuffled(rows):
        return rng.sample(rows, len(rows))

    def add_duplicates(rows):
        return shuffled(rows + rng.choices(rows, k=len(rows) // 5))

    def random_timestamp():
        return START_TIME + timedelta(minutes=15 * rng.randrange(200))

    def fuzz_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        line = buffer.getvalue().removesuffix("\r\n")
        pos = rng.randrange(len(line))
        corrupted = [
            line[:pos],
            line[:pos] + rng.choice('", .x-9') + line[pos:],
            line + line,
            None,
        ]
        return rng.choice(
            [line, line, line, line + "\r", "\N{BYTE ORDER MARK}" + line, *corrupted]
        )

    train = add_duplicates(
        [add_label(random_scan(range(-5, 500))) for _ in range(3200)]
    )
    test = add_duplicates([random_scan([*range(480, 560), 2**62]) for _ in range(400)])
    new_scans = [random_scan(range(540, 600)) for _ in range(300)]
    new_scans += [(601, None, None, -1, "fruit", 12), (602, "Monday", 1, 2, "NEW", 7)]
    feed = [
        (n, *s, rng.choice([None, random_timestamp()]), random_timestamp())
        for n, s in enumerate(new_scans)
    ]
    reviews = [
        (
            n,
            rng.randrange(470, 580),
            rng.choice([None, 7, 11, 40]),
            rng.choice([START_TIME, random_timestamp()]),
        )
        for n in range(0, 600, 3)
    ]
    raw_lines = [("train_1.csv", fuzz_csv_line(line)) for line in train[:600]]
    raw_lines += [("other.csv", fuzz_csv_line(line)) for line in test[:200]]
    return {
        "train_scans": shuffled(add_line_numbers(train)),
        "test_scans": shuffled(add_line_numbers(test)),
        "scan_files": shuffled(add_line_numbers(raw_lines)),
        "till_feed": add_duplicates(feed),
        "label_reviews": add_duplicates(reviews),
    }
