"""Test raw scan file ingestion, and reading and writing feature, label and submission files."""

import gzip
import json
import logging

import numpy as np
import pytest

from tests.compare import read_csv_folder, collect_sorted_rows, assert_rows_equal
from tests.matrices import features_to_matrix
from tests.tables import (
    SHOP_TRAIN,
    make_dataframe,
    add_line_numbers,
    make_scan_dataframes,
    write_tables,
)
from tilltrip.operators.features import VisitFeatures, build_features
from tilltrip.operators.vocabulary import FeatureSet, FeatureSpace
from tilltrip.plans.features import prepare_feature_files
from tilltrip.plans.ingest import clean_scan_lines, load_scan_files
from tilltrip.sources.feature_csv import read_feature_files, write_feature_files
from tilltrip.sources.label_csv import read_submission, write_submission
from tilltrip.sources.scan_csv import Delivery, read_text_lines, validate_lines

BOM = "\N{BYTE ORDER MARK}"
WEEKDAY_HEADER = "_Friday,_Monday,_Saturday,_Sunday,_Thursday,_Tuesday,_Wednesday"

# All of these lines are synthetic, including the malformed ones.
SKIPPED_LINES = [
    None,
    "",
    "\r",
    BOM,
    "TripType,VisitNumber",
    BOM + '"VisitNumber","x',
    "TripType",
]
ACCEPTED_LINES = {
    "8,1,Friday,101,-2,DAIRY,10": (8, 1, "Friday", 101, -2, "DAIRY", 10),
    BOM + "999.0,007, fri ,1.0,-0,a\\,NaN\r": (999, 7, " fri ", 1, 0, "a\\", None),
    '"8","1","","NULL",NA,"1/2"", ""A""",': (8, 1, None, None, None, '1/2", "A"', None),
    ",9223372036854775807,null,,,na,": (
        None,
        2**63 - 1,
        "null",
        None,
        None,
        "na",
        None,
    ),
    "-2147483648,1,,,,,": (-(2**31), 1, None, None, None, None, None),
    '8,1,,,,"' + 'x""' * 5000 + '",': (8, 1, None, None, None, 'x"' * 5000, None),
}
REJECTED_LINES = {
    "8,1,Friday,101,2,DAIRY": "shape",
    "8,1,Friday,101,2,HOME, DECOR,10": "shape",
    '8,1,Friday,101,2,"DAIRY,10': "shape",
    '8,1,Friday,101,2,1/2" PIPE,10': "shape",
    '8,1,Friday,101,2,"A"B,x': "shape",
    "TripTypes": "shape",
    "8,1,Friday,101,2,DAIRY,2147483648": "number",
    "8,9223372036854775808,Friday,101,2,DAIRY,10": "number",
    "8,1,Friday,101,2.00,DAIRY,10": "number",
    "8,1,Friday,101,+2,DAIRY,10": "number",
    "8,1,Friday,101, 2,DAIRY,10": "number",
    "8,1,Friday,101,2,DAIRY,10\r\r": "number",
    "8,,Friday,101,\N{ARABIC-INDIC DIGIT TWO},DAIRY,10": "number",
    '8,"NA",Friday,101,2,DAIRY,10': "visit",
}


def test_lines_are_parsed_skipped_or_quarantined(spark, tmp_path):
    lines = [
        ("train_0.csv", line)
        for line in (*SKIPPED_LINES, *ACCEPTED_LINES, *REJECTED_LINES)
    ]
    lines.append(("Train.csv", "6,Monday,1,2,TOYS,3"))
    data_dir = write_tables(tmp_path / "in", scan_files=add_line_numbers(lines))
    load_scan_files(spark, data_dir, str(tmp_path))
    validated = Delivery.load(spark, str(tmp_path / "lines"))
    assert_rows_equal(validated.train.drop("line_no"), ACCEPTED_LINES.values())
    assert_rows_equal(validated.test.drop("line_no"), [(6, "Monday", 1, 2, "TOYS", 3)])
    assert_rows_equal(
        validated.rejects.drop("line_no"),
        [("train_0.csv", *r) for r in REJECTED_LINES.items()],
    )


def test_null_markers_are_configurable(spark):
    raw_df = make_dataframe(spark, "scan_files", [(0, "test.csv", "6,NA,?,2,?,3")])
    assert_rows_equal(
        validate_lines(raw_df, ["?"]).test, [(0, 6, "NA", None, 2, None, 3)]
    )


def test_text_lines_are_numbered_in_file_order_across_input_splits(spark, tmp_path):
    lines_by_file = {
        name: [f"{name} {n}" for n in range(400, 0, -1)] for name in ("a.csv", "b.csv")
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    lines = read_text_lines(session, str(tmp_path)).orderBy("line_no").collect()
    assert len({line.line_no for line in lines}) == 800
    assert [line[1:] for line in lines] == [
        (name, text) for name in lines_by_file for text in lines_by_file[name]
    ]


def test_cleaning_reports_dropped_line_count(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "tilltrip")
    clean_scan_lines(
        spark,
        write_tables(tmp_path, train_scans=add_line_numbers(SHOP_TRAIN)),
        str(tmp_path),
    )
    assert "'dropped_train_lines': 2" in caplog.text
    assert json.loads((tmp_path / "report.json").read_text()) == {
        "dropped_train_lines": 2
    }


@pytest.mark.parametrize("feature_set", FeatureSet)
def test_feature_files_match_dense_matrix(spark, awkward_dir, tmp_path, feature_set):
    write_feature_files(
        build_features(*make_scan_dataframes(spark), feature_set), str(tmp_path)
    )
    features = prepare_feature_files(spark, awkward_dir, feature_set, str(tmp_path))

    for split, split_df in (
        ("train", features.labelled),
        ("test", features.unlabelled),
    ):
        header, records = read_csv_folder(tmp_path / f"{split}_features")
        assert header == ["VisitNumber", *features.space.column_names]
        matrix = np.array(sorted(np.array(records, int).tolist()))[:, 1:]
        assert (matrix == features_to_matrix(split_df, features.space.size)[0]).all()
    header, records = read_csv_folder(tmp_path / "labels")
    assert header == ["VisitNumber", "TripType"]
    labels = [(int(visit_id), int(label)) for visit_id, label in records]
    assert_rows_equal(features.labelled.select("visit_id", "trip_type"), labels)

    reloaded = read_feature_files(spark, str(tmp_path))
    assert reloaded.space == features.space
    assert collect_sorted_rows(reloaded.rows) == collect_sorted_rows(features.rows)


def test_large_matrix_is_compressed_losslessly(spark, tmp_path):
    space = FeatureSpace(FeatureSet.FINELINE, tuple(range(20_000)))
    df = spark.range(7_000, numPartitions=4).selectExpr(
        "id AS visit_id",
        "IF(id > 0, 8, NULL) AS trip_type",
        "array(int(id), 19999) AS indices",
        "array(id + 5, 2L) AS units",
    )
    write_feature_files(VisitFeatures(df, space), str(tmp_path))
    assert sum(part.stat().st_size for part in tmp_path.rglob("part-*")) < 10_000_000

    (part,) = (tmp_path / "test_features").glob("part-*.gz")
    header, line = gzip.decompress(part.read_bytes()).decode().splitlines()
    assert header.split(",") == ["VisitNumber", *space.column_names]
    assert line == "0,5" + ",0" * 19_998 + ",2" + ",0" * 7
    reloaded = read_feature_files(spark, str(tmp_path))
    assert (reloaded.space, collect_sorted_rows(reloaded.rows)) == (
        space,
        collect_sorted_rows(df),
    )


def test_long_multiline_header_round_trip(spark, tmp_path):
    train = [(8, n, "Friday", 1, n + 1, f"line {n}\nbreak", 10) for n in range(600)]
    features = build_features(
        *make_scan_dataframes(spark, train), FeatureSet.DEPARTMENT
    ).materialized()
    write_feature_files(features, str(tmp_path))
    reloaded = read_feature_files(spark, str(tmp_path))
    assert reloaded.space == features.space
    assert collect_sorted_rows(reloaded.rows) == collect_sorted_rows(features.rows)


def test_writes_header_for_empty_split(spark, tmp_path):
    features = build_features(
        *make_scan_dataframes(spark, SHOP_TRAIN[:1], []), FeatureSet.DEPARTMENT
    )
    write_feature_files(features, str(tmp_path))
    header = f"VisitNumber,_DAIRY,{WEEKDAY_HEADER}".split(",")
    assert read_csv_folder(tmp_path / "test_features") == (header, [])


def test_rejects_duplicate_column_names_before_writing(spark, tmp_path):
    scan_dfs = make_scan_dataframes(spark, [(8, 1, "Monday", 1, 1, "Friday", 1)], [])
    with pytest.raises(ValueError, match="identical names.*_Friday"):
        write_feature_files(
            build_features(*scan_dfs, FeatureSet.DEPARTMENT), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def write_and_read_feature_files(
    spark, folder, line, labels="10,999.0", test_codes="3,40,500"
):
    (folder / "train_features").write_text(
        f"VisitNumber,3,40,500,{WEEKDAY_HEADER}\r\n{line}\r\n"
    )
    (folder / "test_features").write_text(
        f"VisitNumber,{test_codes},{WEEKDAY_HEADER}\n"
    )
    (folder / "labels").write_text(f"VisitNumber,TripType\n{labels}\n")
    return collect_sorted_rows(read_feature_files(spark, str(folder)).rows)


def test_reads_files_with_decimals_and_crlf_line_endings(spark, tmp_path):
    rows = write_and_read_feature_files(
        spark, tmp_path, "10,0.0,100.0,20,0,0,0,0,0,0,1"
    )
    assert rows == [(10, 999, [1, 2, 9], [100, 20, 1])]


@pytest.mark.parametrize(
    "cells", ["0,1", "0,1,0,0", "0,x,0", "0,-1,0", "0,0.5,0", "1,,00"]
)
def test_read_fails_on_malformed_feature_lines(spark, tmp_path, cells):
    with pytest.raises(Exception, match="Damaged feature line for visit 10"):
        write_and_read_feature_files(spark, tmp_path, f"10,{cells},0,0,0,0,0,0,1")


def test_read_fails_on_inconsistent_files(spark, tmp_path):
    line = "10,0,1,0,0,0,0,0,0,0,1"
    with pytest.raises(ValueError, match="different columns"):
        write_and_read_feature_files(spark, tmp_path, line, test_codes="3,41,500")
    with pytest.raises(ValueError, match="must be ascending categories"):
        write_and_read_feature_files(spark, tmp_path, line, test_codes="3,40,_DAIRY")
    with pytest.raises(Exception, match="lacks its features or its label"):
        write_and_read_feature_files(spark, tmp_path, line, labels="11,8")


def test_submission_round_trip(spark, tmp_path):
    rows = [(5, [1 / 3, 2 / 3]), (6, [1e-20, 1.0])]
    predictions_df = spark.createDataFrame(
        rows, "visit_id bigint, probabilities array<double>"
    )
    write_submission(predictions_df, (8, 999), str(tmp_path / "submission"))
    reloaded_df, classes = read_submission(spark, str(tmp_path / "submission"))
    assert classes == (8, 999)
    assert_rows_equal(reloaded_df, rows)
