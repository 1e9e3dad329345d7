"""Check that resumed, repeated and incremental runs match a single uninterrupted run."""

import csv
from contextlib import contextmanager
from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.compare import (
    assert_tables_equal,
    read_csv_folder,
    collect_sorted_rows,
    run_duckdb_query,
    assert_rows_equal,
)
from tests.tables import (
    HEADER,
    SHOP_TEST,
    SHOP_TRAIN,
    make_arrow_table,
    make_edge_case_tables,
    write_tables,
)
from tilltrip.catalog import JOBS
from tilltrip.cli import main
from tilltrip.equivalent_sql import equivalent_sql
from tilltrip.models import BoostedTrees
from tilltrip.plans import full_run, incremental
from tilltrip.schemas import TABLE_SCHEMAS
from tilltrip.sources import keyed_table
from tilltrip.sources.keyed_table import KeyedTable
from tilltrip.sources.tables import read_table

SQL_BY_JOB = equivalent_sql()


@contextmanager
def stopped_at(module, function, call):
    """Inject a failure on the nth call to a function and assert that the enclosed job raises it."""
    original = getattr(module, function)
    call_counter = count(1)

    def fail_on_nth_call(*args):
        if next(call_counter) == call:
            raise RuntimeError("stopped on purpose")
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(module, function, fail_on_nth_call)
        yield


@pytest.mark.parametrize(
    ("additive", "expected"),
    [(False, [(1, None), (2, 7), (3, 1)]), (True, [(1, 5), (2, 13), (3, 1)])],
)
def test_keyed_table_merges_each_batch_exactly_once(
    spark, tmp_path, monkeypatch, additive, expected
):
    def make_df(*rows):
        return spark.createDataFrame(rows, "visit_id bigint, units bigint")

    monkeypatch.setattr(keyed_table, "MAX_LIVE_VERSIONS", 2)
    table = KeyedTable(spark, str(tmp_path), make_df().schema, ["visit_id"], additive)
    table.merge(make_df((1, 5), (2, 6)), "a")
    with stopped_at(keyed_table, "create_marker", call=1):
        table.merge(make_df((9, 9)), "lost")
    assert_rows_equal(table.read(), [(1, 5), (2, 6)])
    for batch_id, update in [
        ("b", (2, 7)),
        ("c", (1, None)),
        ("b", (2, 8)),
        ("d", (3, 1)),
    ]:
        table.merge(make_df(update), batch_id)
    assert table.batches() == ["a", "b", "c", "d"]
    assert not any("version=0" in path for path in table.read().inputFiles())
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(table.read(visits=make_df((2, 0), (2, 0), (4, 0))), expected[1:2])


@pytest.mark.parametrize(
    ("name", "commit"),
    [
        ("upsert_visit_department_units", 3),
        ("merge_label_reviews", 5),
        ("stream_hourly_department_units", 2),
        ("stream_visit_fineline_rows", 4),
    ],
)
def test_recovers_from_failure_before_commit(
    spark, awkward_dir, tmp_path, name, commit
):
    with stopped_at(keyed_table, "create_marker", commit):
        JOBS[name](spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        result = JOBS[name](spark, awkward_dir, str(tmp_path))
        assert_tables_equal(
            result.toArrow(), run_duckdb_query(awkward_dir, SQL_BY_JOB[name])
        )


@pytest.mark.parametrize(
    "name", ["stream_trip_type_profile", "stream_unseen_categories"]
)
def test_recovers_from_failure_after_commit(spark, awkward_dir, tmp_path, name):
    with stopped_at(KeyedTable, "compact", call=2):
        JOBS[name](spark, awkward_dir, str(tmp_path))
    assert len(list((tmp_path / "table/log").glob("0*"))) == 2
    result = JOBS[name](spark, awkward_dir, str(tmp_path))
    assert_tables_equal(
        result.toArrow(), run_duckdb_query(awkward_dir, SQL_BY_JOB[name])
    )


def test_compacts_only_buckets_over_version_limit_and_prunes_buckets_on_lookup(
    spark, tmp_path, monkeypatch
):
    def make_df(*visit_ids):
        return spark.createDataFrame(
            [(visit_id, 1) for visit_id in visit_ids], "visit_id long, units long"
        )

    def get_partition_dirs(df):
        return {"/".join(path.split("/")[-3:-1]) for path in df.inputFiles()}

    monkeypatch.setattr(keyed_table, "MAX_LIVE_VERSIONS", 2)
    table = KeyedTable(
        spark, str(tmp_path), make_df().schema, ["visit_id"], True, bucket_visits=10
    )
    for batch_id, visit_ids in enumerate([(1, 11, 21), (21, 22), (22,)]):
        table.merge(make_df(*visit_ids), str(batch_id))
    assert_rows_equal(table.read(), [(1, 1), (11, 1), (21, 2), (22, 2)])
    uncompacted_dirs = {"version=0/bucket=0", "version=0/bucket=1"}
    assert get_partition_dirs(table.read()) == {*uncompacted_dirs, "version=3/bucket=2"}
    assert get_partition_dirs(table.read(visits=make_df(11))) == {"version=0/bucket=1"}
    assert table.superseded_folders() == [
        f"{tmp_path}/rows/version={n}/bucket=2" for n in range(3)
    ]


def test_daily_upsert_does_not_read_scan_tables_or_rewrite_files(
    spark, awkward_dir, tmp_path
):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in output_dir.rglob("part-*")}

    name = "upsert_visit_department_units"
    output_dir = tmp_path / "out"
    tables = make_edge_case_tables()
    last_day_scans = [scan for scan in tables["till_feed"] if scan[-1].day == 6]
    tables["till_feed"] = [scan for scan in tables["till_feed"] if scan[-1].day < 6]
    JOBS[name](spark, write_tables(tmp_path / "earlier", **tables), str(output_dir))
    mtimes_before = get_file_mtimes()

    pq.write_table(
        make_arrow_table("till_feed", last_day_scans), tmp_path / "till_feed.parquet"
    )
    result = JOBS[name](spark, str(tmp_path), str(output_dir))
    assert_tables_equal(
        result.toArrow(), run_duckdb_query(awkward_dir, SQL_BY_JOB[name])
    )
    assert mtimes_before.items() < get_file_mtimes().items()
    new_files = get_file_mtimes().keys() - mtimes_before.keys()
    assert sum(pq.read_metadata(path).num_rows for path in new_files) <= len(
        last_day_scans
    )


@pytest.mark.parametrize(
    "name", ["upsert_visit_department_units", "merge_label_reviews"]
)
def test_incremental_run_merges_new_rows(spark, awkward_dir, tmp_path, name):
    tables = make_edge_case_tables()
    for table_name in ("till_feed", "label_reviews"):
        tables[table_name] = [row for row in tables[table_name] if row[0] < 150]
    JOBS[name](
        spark, write_tables(tmp_path / "earlier", **tables), str(tmp_path / "out")
    )
    result = JOBS[name](spark, awkward_dir, str(tmp_path / "out"))
    assert_tables_equal(
        result.toArrow(), run_duckdb_query(awkward_dir, SQL_BY_JOB[name])
    )


def test_daily_batches_can_be_merged_out_of_order(spark, awkward_dir, tmp_path):
    name = "upsert_visit_department_units"
    JOBS[name](spark, awkward_dir, str(tmp_path), since=date(2025, 3, 5))
    result = JOBS[name](spark, awkward_dir, str(tmp_path))
    assert_tables_equal(
        result.toArrow(), run_duckdb_query(awkward_dir, SQL_BY_JOB[name])
    )
    _, *daily_batches = KeyedTable(
        spark, f"{tmp_path}/visit_units", result.schema, []
    ).batches()
    assert [date.fromisoformat(batch_id[:10]).day for batch_id in daily_batches] == [
        5,
        6,
        3,
        4,
    ]


def test_label_table_excludes_unlabelled_visits_and_unknown_visits_are_quarantined(
    spark, awkward_dir, tmp_path
):
    JOBS["merge_label_reviews"](spark, awkward_dir, str(tmp_path))
    labels_df = (
        incremental.open_label_table(spark, str(tmp_path)).read().drop("reviewed_at")
    )
    assert_tables_equal(
        labels_df.toArrow(),
        run_duckdb_query(awkward_dir, SQL_BY_JOB["merge_label_reviews"]),
    )
    quarantine = KeyedTable(
        spark,
        f"{tmp_path}/unknown_visits",
        TABLE_SCHEMAS["label_reviews"],
        ["review_id"],
    )
    unmatched_sql = """SELECT DISTINCT * FROM label_reviews
        ANTI JOIN train_scans USING (visit_id) ANTI JOIN test_scans USING (visit_id)"""
    assert not quarantine.read().isEmpty()
    assert_tables_equal(
        quarantine.read().toArrow(), run_duckdb_query(awkward_dir, unmatched_sql)
    )


def test_full_pipeline_resumes_from_failed_stage(spark, small_dir, tmp_path):
    def run_pipeline(input_version):
        def read_input():
            return read_table(spark, small_dir, "scan_files")

        fast_candidates = [BoostedTrees(rounds=2)]
        return full_run.FullPipeline(
            spark, read_input, input_version, str(tmp_path), candidates=fast_candidates
        ).run()

    def get_completed_stage_mtimes():
        stage_dirs = (tmp_path / name for name in ("lines", "train_features", "model"))
        return {
            path: path.stat().st_mtime_ns
            for stage_dir in stage_dirs
            for path in stage_dir.rglob("*")
        }

    with stopped_at(full_run, "write_predictions", call=1):
        run_pipeline("first")
    (tmp_path / "submission").mkdir()
    (tmp_path / "submission/part-half.csv").write_text("VisitNumber,TripType_2\n17,0.")
    mtimes_before = get_completed_stage_mtimes()
    for _ in range(2):
        assert_tables_equal(
            run_pipeline("first").toArrow(),
            run_duckdb_query(small_dir, SQL_BY_JOB["run_all_stages"]),
        )
        assert get_completed_stage_mtimes() == mtimes_before
    with stopped_at(full_run, "validate_lines", call=1):
        run_pipeline("another input")


def test_cli_runs_full_pipeline_from_csv_files(spark, tmp_path):
    for name, rows in (
        ("train", [HEADER, *SHOP_TRAIN]),
        ("test", [HEADER[1:], *SHOP_TEST]),
    ):
        with (tmp_path / f"{name}.csv").open("w", newline="") as csv_file:
            csv.writer(csv_file).writerows(rows)
    options = [f"--output-dir={tmp_path}/out", f"--result={tmp_path}/summary"]
    main(["run_on_csv_files", str(tmp_path), "--feature-set=fineline", *options])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/summary")) == [
        ("labels", 5, 1065),
        ("overlap", 1, 2),
        ("profile", 15, 14),
        ("submission", 2, 3),
        ("test_features", 2, 7),
        ("train_features", 5, 14),
    ]
    header, _ = read_csv_folder(tmp_path / "out/submission")
    assert header == ["VisitNumber", "TripType_8", "TripType_25", "TripType_999"]
