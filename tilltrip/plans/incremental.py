"""Jobs that update tables incrementally by merging batches into them.

Rerun a job with the same ``output_dir`` to resume it. Merges are idempotent: replaying an already
merged batch is a no-op.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tilltrip.functions.times import utc_date
from tilltrip.operators.cleaning import aggregate_clean_visits, union_train_test
from tilltrip.operators.feed import department_units
from tilltrip.operators.partitioning import aggregate_by_visit
from tilltrip.operators.reviews import compute_label_updates, build_initial_labels
from tilltrip.session import (
    collect_at_most,
    materialize,
    new_scratch_path,
    resolve_output_folder,
)
from tilltrip.sources.keyed_table import KeyedTable
from tilltrip.sources.tables import read_scans, read_table, write_table

INITIAL_BATCH = "start"
REVIEW_BATCHES = 3
MAX_DAYS = 100_000

_UNIT_TOTAL_COLUMNS = ("line_count", "units")


def open_unit_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of line counts and units per visit and department."""
    schema = StructType.fromDDL(
        "visit_id long, department string, line_count long, units long"
    )
    keys = ["visit_id", "department"]
    return KeyedTable(spark, f"{folder}/visit_units", schema, keys, additive=True)


def open_label_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the label table. Reading it returns only visits with a non-null label."""
    schema = StructType.fromDDL(
        "visit_id long, trip_type int, original_type int, review_id long, reviewed_at timestamp"
    )
    return KeyedTable(
        spark, f"{folder}/labels", schema, ["visit_id"], required="trip_type"
    )


def merge_daily_totals(
    table: KeyedTable, totals: DataFrame, day: date, scan_count: int
) -> None:
    """Merge one day's totals, aggregated from ``scan_count`` scans, into the unit table.

    If the day was previously merged before all its uploads arrived, only the delta is added.
    """
    previous_batches = [
        batch_id for batch_id in table.batches() if batch_id.startswith(f"{day}_")
    ]
    if previous_batches:
        negated_totals = table.read_batches(previous_batches).withColumns(
            {c: -F.col(c) for c in _UNIT_TOTAL_COLUMNS}
        )
        totals = (
            totals.unionByName(negated_totals)
            .groupBy(*table.keys)
            .agg(*(F.sum(column).alias(column) for column in _UNIT_TOTAL_COLUMNS))
            .filter(F.col("line_count") > 0)
        )
    table.merge(totals, f"{day}_{scan_count}_scans")


def upsert_visit_department_units(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Upsert line counts and units per visit and department, one batch per upload day.

    Duplicate scans share an upload time, so each day can be deduplicated independently.
    A daily run can pass ``since`` to skip uploads from earlier UTC days.
    """
    folder = resolve_output_folder(spark, output_dir, "visit-units")
    table = open_unit_table(spark, folder)
    if INITIAL_BATCH not in table.batches():
        lines = union_train_test(*read_scans(spark, data_dir))
        table.merge(
            aggregate_clean_visits(lines, lambda df: department_units(df, "visit_id")),
            INITIAL_BATCH,
        )

    feed = read_table(spark, data_dir, "till_feed")
    uploaded_at = F.col("uploaded_at")
    if since:
        feed = feed.filter(uploaded_at >= datetime.combine(since, time(), UTC))
    scans = feed.select(
        "scan_id", *table.keys, "quantity", utc_date(uploaded_at).alias("day")
    )
    # Aggregate all days in one pass, so each merge reads only its own day's partition.
    daily_totals = aggregate_by_visit(
        scans, lambda df: department_units(df.distinct(), "day", "visit_id")
    )
    daily_totals = write_table(
        daily_totals, new_scratch_path(spark, "daily-units"), "day"
    )
    daily_counts = collect_at_most(
        daily_totals.groupBy("day").sum("line_count"), MAX_DAYS, "upload days"
    )
    for day, scan_count in sorted(daily_counts):
        merge_daily_totals(
            table, daily_totals.filter(F.col("day") == day).drop("day"), day, scan_count
        )
    return table.read()


def merge_reviews(
    table: KeyedTable, reviews: DataFrame, batch_id: str, quarantine_path: str
) -> None:
    """Merge one batch of reviews into a label table, quarantining reviews of unknown visits."""
    if batch_id in table.batches():
        return
    records = materialize(table.records(visits=reviews))
    unmatched = (
        reviews.distinct()
        .join(records, "visit_id", "left_anti")
        .select(*reviews.columns)
    )
    KeyedTable(table.spark, quarantine_path, reviews.schema, ["review_id"]).merge(
        unmatched, batch_id
    )
    table.merge(compute_label_updates(records, reviews), batch_id)


def merge_label_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge manual corrections into the label table, updating, inserting and removing labels.

    Review IDs increase in arrival order. Each batch ID is the upper bound of its review IDs, which
    later runs use as the high-water mark to resume from.
    """
    folder = resolve_output_folder(spark, output_dir, "labels")
    table = open_label_table(spark, folder)
    if INITIAL_BATCH not in table.batches():
        table.merge(
            build_initial_labels(union_train_test(*read_scans(spark, data_dir))),
            INITIAL_BATCH,
        )

    reviews = read_table(spark, data_dir, "label_reviews")
    review_id = F.col("review_id")

    def get_pending_reviews() -> DataFrame:
        last_batch_id = table.batches()[-1]
        return (
            reviews
            if last_batch_id == INITIAL_BATCH
            else reviews.filter(review_id > int(last_batch_id))
        )

    min_id, max_id = (
        get_pending_reviews().agg(F.min(review_id), F.max(review_id)).first()
    )
    if min_id is not None:
        batch_size = (max_id - min_id) // REVIEW_BATCHES + 1
        for end_id in (*range(min_id + batch_size - 1, max_id, batch_size), max_id):
            batch = get_pending_reviews().filter(review_id <= end_id)
            merge_reviews(table, batch, str(end_id), f"{folder}/unknown_visits")
    return table.read().drop("reviewed_at")
