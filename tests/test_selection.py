"""Tests for grid search, its persisted scores, and validation of individual candidates."""

import json

import pytest
from tests.tables import add_line_numbers, write_csv_files, write_tables
from tilltrip.cli import main
from tilltrip.models import LogisticRegression
from tilltrip.operators.vocabulary import FeatureSet

DEPARTMENT, FINELINE = FeatureSet
# Fineline is the only feature that separates the trip types.
SCAN_ROWS = [(7 + n % 2, n, "Friday", 1, 2, "DAIRY", n % 2) for n in range(60)]
# This visit's first label is 9 when ordered by department and 7 when ordered by fineline.
CONFLICTING_LABEL_ROWS = [
    (9, 60, "Friday", 1, 1, "BAKERY", 5),
    (7, 60, "Friday", 1, 1, "DAIRY", 0),
]
FAST_FIT_PARAMS = {"max_passes": 8}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("grid"),
        train_scans=add_line_numbers(SCAN_ROWS + CONFLICTING_LABEL_ROWS),
    )


def test_full_pipeline_writes_grid_scores_and_clears_stale_ones(spark, tmp_path):
    input_dir = write_csv_files(tmp_path, SCAN_ROWS, [])
    output_dir = tmp_path / "out"
    args = [
        "run_on_csv_files",
        input_dir,
        f"--output-dir={output_dir}",
        "--feature-set=fineline",
    ]
    args.append('--settings={"rounds": 1, "depth": 1}')
    main([*args, '--grid=[{"learning_rate": [0.1, 0.9]}]'])
    scores_path = json.loads((output_dir / "outputs.json").read_text())["grid_scores"]
    low_lr, high_lr = spark.read.parquet(scores_path).orderBy("candidate").collect()
    assert (json.loads(high_lr.settings)["learning_rate"], high_lr.is_best) == (
        0.9,
        True,
    )
    assert len(low_lr.fold_losses) == 3 and max(high_lr.fold_losses) < min(
        low_lr.fold_losses
    )
    main(args)
    assert spark.read.parquet(scores_path).isEmpty()
