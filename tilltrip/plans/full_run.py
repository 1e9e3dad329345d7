"""A resumable pipeline from raw CSV lines to features, model, submission and reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrip.functions.scans import sum_or_zero
from tilltrip.models import BoostedTrees, Learner, TripClassifier
from tilltrip.models.learners import Settings, make_learner
from tilltrip.models.selection import SCORE_COLUMNS, Candidate, Grid, make_candidates
from tilltrip.operators.features import VisitFeatures, build_features
from tilltrip.operators.overlap import shared_finelines
from tilltrip.operators.vocabulary import FeatureSet
from tilltrip.plans.profiles import write_class_profile
from tilltrip.plans.selection import GRID_SCORES, select_and_save
from tilltrip.plans.training import (
    IMPORTANCES_DIR,
    MODEL_DIR,
    SUBMISSION_DIR,
    fit_and_save,
    write_importances,
    write_predictions,
)
from tilltrip.session import resolve_output_folder
from tilltrip.sources.feature_csv import (
    LABELS_DIR,
    TEST_FEATURES_DIR,
    TRAIN_FEATURES_DIR,
    read_feature_files,
    write_feature_files,
)
from tilltrip.sources.folders import exists, read_json, report_outputs, write_json
from tilltrip.sources.scan_csv import (
    Delivery,
    list_csv_files,
    read_text_lines,
    validate_lines,
)
from tilltrip.sources.tables import (
    LINES_TABLE,
    compute_files_fingerprint,
    read_table,
    write_table,
    get_table_path,
)

log = logging.getLogger(__name__)

PROFILE_DIR = "profile"
OVERLAP_DIR = "overlap"
PROGRESS_FILE = "progress.json"


@dataclass
class FullPipeline:
    """An end-to-end pipeline whose stages exchange data only through files in ``folder``.

    A stage is recorded in ``progress.json`` after its output is complete, so a restart skips
    finished stages and overwrites any partial output. The file also records the input version and
    settings; if either has changed, all stages rerun. The first of the ``candidates`` is
    fitted or, with ``tune``, the one with the lowest cross-validated log loss.
    """

    spark: SparkSession
    read_input: Callable[[], DataFrame]
    input_version: str
    folder: str
    feature_set: FeatureSet = FeatureSet.DEPARTMENT
    candidates: Sequence[Learner] = (BoostedTrees(),)
    tune: bool = False

    def run(self) -> DataFrame:
        """Run the unfinished stages and return a summary of the outputs."""
        settings = [
            self.input_version,
            self.feature_set.value,
            repr(self.candidates),
            self.tune,
        ]
        progress = read_json(self.spark, self._path(PROGRESS_FILE)) or {}
        if progress.get("settings") != settings:
            progress = {"settings": settings, "finished": []}
            write_json(self.spark, self._path(PROGRESS_FILE), progress)
        report_stages = (self.explain, self.profile, self.compare)
        for stage in (self.load, self.prepare, self.train, self.submit, *report_stages):
            if stage.__name__ not in progress["finished"]:
                stage()
                progress["finished"].append(stage.__name__)
                write_json(self.spark, self._path(PROGRESS_FILE), progress)
                log.info("Finished stage %s", stage.__name__)
        feature_dirs = (TRAIN_FEATURES_DIR, TEST_FEATURES_DIR, LABELS_DIR)
        model_dirs = (MODEL_DIR, SUBMISSION_DIR, IMPORTANCES_DIR)
        report_dirs = (
            (PROFILE_DIR, OVERLAP_DIR, GRID_SCORES)
            if self.tune
            else (PROFILE_DIR, OVERLAP_DIR)
        )
        report_outputs(
            self.spark,
            self.folder,
            LINES_TABLE,
            *feature_dirs,
            *model_dirs,
            *report_dirs,
        )
        return self.summary()

    def load(self) -> None:
        """Validate the CSV lines and write valid and rejected lines separately."""
        validate_lines(self.read_input()).store(self._path(LINES_TABLE))

    def prepare(self) -> None:
        """Write train features, test features and labels."""
        features = build_features(
            self._delivery.train, self._delivery.test, self.feature_set
        )
        write_feature_files(features.materialized(), self.folder)

    def train(self) -> None:
        """Fit and save the model, with the scores of all candidates if it was tuned."""
        if self.tune:
            feature_set = self._features.space.feature_set
            candidates = [
                Candidate(learner, feature_set) for learner in self.candidates
            ]
            select_and_save(candidates, [self._features], self.folder)
            return
        if exists(self.spark, self._path(GRID_SCORES)):
            # Clear stale scores from an earlier run so they are not attributed to this model.
            write_table(
                self.spark.createDataFrame([], SCORE_COLUMNS), self._path(GRID_SCORES)
            )
        fit_and_save(self.candidates[0], self._features, self.folder)

    def submit(self) -> None:
        """Write the predictions for the unlabelled visits."""
        unlabelled = VisitFeatures(self._features.unlabelled, self._features.space)
        write_predictions(
            self._classifier, self._classifier.predict(unlabelled), self.folder
        )

    def explain(self) -> None:
        """Write the feature importances."""
        write_importances(self.spark, self._classifier, self.folder)

    def profile(self) -> None:
        """Write the units per trip type and category."""
        write_class_profile(self._features, self._path(PROFILE_DIR))

    def compare(self) -> None:
        """Write the fineline codes that departments share."""
        write_table(shared_finelines(self._delivery.train), self._path(OVERLAP_DIR))

    def summary(self) -> DataFrame:
        """Return a row count and a control total for each output, read back from its files."""

        def summarise_output(
            output_name: str, df: DataFrame, total: Column
        ) -> DataFrame:
            stats = df.agg(
                F.count("*").alias("row_count"), total.cast("bigint").alias("total")
            )
            return stats.select(F.lit(output_name).alias("output"), "*")

        features, reader = self._features, self.spark.read
        units = sum_or_zero(features.category_units())
        submission = reader.csv(self._path(SUBMISSION_DIR), header=True)
        summaries = [
            summarise_output(TRAIN_FEATURES_DIR, features.labelled, units),
            summarise_output(TEST_FEATURES_DIR, features.unlabelled, units),
            summarise_output(LABELS_DIR, features.labelled, sum_or_zero("trip_type")),
            summarise_output(
                SUBMISSION_DIR, submission, F.lit(len(submission.columns) - 1)
            ),
            summarise_output(
                PROFILE_DIR,
                reader.parquet(self._path(PROFILE_DIR)),
                sum_or_zero("units"),
            ),
            summarise_output(
                OVERLAP_DIR,
                reader.parquet(self._path(OVERLAP_DIR)),
                sum_or_zero("shared_count"),
            ),
        ]
        return reduce(DataFrame.unionByName, summaries)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    @cached_property
    def _delivery(self) -> Delivery:
        return Delivery.load(self.spark, self._path(LINES_TABLE))

    @cached_property
    def _features(self) -> VisitFeatures:
        return read_feature_files(self.spark, self.folder).materialized()

    @cached_property
    def _classifier(self) -> TripClassifier:
        return TripClassifier.load(self.spark, self._path(MODEL_DIR))


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_set: FeatureSet = FeatureSet.DEPARTMENT,
    learner: str = "boosted",
    settings: Settings | None = None,
    grid: Grid = (),
) -> DataFrame:
    """Run all stages on the table of raw CSV lines, skipping finished stages on restart.

    ``learner`` is boosted, forest, logistic or svm. ``settings`` override its defaults, and each
    entry of ``grid`` is a candidate with further overrides. All candidates' scores are saved.
    """
    candidates = _build_candidate_learners(learner, settings, grid, feature_set)
    version = compute_files_fingerprint(spark, get_table_path(data_dir, "scan_files"))
    folder = resolve_output_folder(spark, output_dir, "run")
    read_input = partial(read_table, spark, data_dir, "scan_files")
    return FullPipeline(
        spark, read_input, version, folder, feature_set, candidates, bool(grid)
    ).run()


def run_on_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_set: FeatureSet = FeatureSet.DEPARTMENT,
    learner: str = "boosted",
    settings: Settings | None = None,
    grid: Grid = (),
) -> DataFrame:
    """Run all stages on a directory of train*.csv and test*.csv files."""
    candidates = _build_candidate_learners(learner, settings, grid, feature_set)
    files = list_csv_files(spark, data_dir)
    version = compute_files_fingerprint(spark, files)
    folder = resolve_output_folder(spark, output_dir, "run")
    read_input = partial(read_text_lines, spark, files)
    return FullPipeline(
        spark, read_input, version, folder, feature_set, candidates, bool(grid)
    ).run()


def _build_candidate_learners(
    learner: str, settings: Settings | None, grid: Grid, feature_set: FeatureSet
) -> list[Learner]:
    if not grid:
        return [make_learner(learner, settings)]
    candidates = make_candidates(grid, learner, settings, feature_set)
    if any(candidate.feature_set is not feature_set for candidate in candidates):
        raise ValueError(
            "A run prepares one feature set; select_model_from_grid compares both"
        )
    return [candidate.learner for candidate in candidates]
