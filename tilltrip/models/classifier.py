"""Trip classifier bundling a fitted model with its hyperparameters, feature space and classes."""

from __future__ import annotations

from dataclasses import dataclass
from typing import get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrip.functions.arrays import literal_array, array_argmax
from tilltrip.models.learners import Learner, Model, describe_learner, make_learner
from tilltrip.models.training import TrainingSet
from tilltrip.operators.features import VisitFeatures
from tilltrip.operators.vocabulary import FeatureSet, FeatureSpace
from tilltrip.session import collect_at_most
from tilltrip.sources.folders import read_json, write_json

# Each class becomes a column in the submission, so the class count is capped.
MAX_CLASSES = 1_000

_MODEL_TYPES = {model_cls.__name__: model_cls for model_cls in get_args(Model)}
_METADATA_FILE = "classifier.json"


def count_visits_by_class(labelled_df: DataFrame) -> dict[int, int]:
    """Return the number of visits per trip type, sorted by trip type."""
    class_counts = collect_at_most(
        labelled_df.groupBy("trip_type").count(), MAX_CLASSES, "trip types"
    )
    if not class_counts:
        raise ValueError("There are no labelled visits to train on")
    return dict(sorted(class_counts))


def class_index(classes: tuple[int, ...]) -> Column:
    """Return the zero-based index of each row's ``trip_type`` in ``classes``."""
    return (
        F.array_position(literal_array(classes, "int"), F.col("trip_type")) - 1
    ).cast("int")


def argmax_class(classes: tuple[int, ...], scores: Column) -> Column:
    """Return the highest-scoring trip type, breaking ties by the lowest trip type."""
    return literal_array(classes, "int")[array_argmax(scores)]


@dataclass(frozen=True)
class TripClassifier:
    """Predicts trip types. ``classes`` is sorted numerically, and scores follow the same order."""

    model: Model
    space: FeatureSpace
    classes: tuple[int, ...]
    learner: Learner

    @classmethod
    def fit(cls, learner: Learner, features: VisitFeatures) -> TripClassifier:
        """Fit on all labelled visits. Pass materialized features: they are read more than once."""
        class_counts = count_visits_by_class(features.labelled)
        train_df = features.labelled.withColumn(
            "label", class_index(tuple(class_counts))
        )
        training = TrainingSet(
            train_df, sum(class_counts.values()), features.space.size, len(class_counts)
        )
        return cls(learner.fit(training), features.space, tuple(class_counts), learner)

    def predict(self, features: VisitFeatures) -> DataFrame:
        """Add ``predicted_type`` and ``probabilities`` (``margins`` for margin-only models)."""
        if features.space != self.space:
            raise ValueError(
                "The features have other columns than the model was fitted on"
            )
        score_col = "probabilities" if self.model.gives_probabilities else "margins"
        return (
            self.model.score(features.rows)
            .withColumn("predicted_type", argmax_class(self.classes, F.col("scores")))
            .withColumn(score_col, F.col("scores"))
            .drop("indices", "units", "scores")
        )

    def predict_probabilities(self, features: VisitFeatures) -> DataFrame:
        """Add ``probabilities``, or raise ``ValueError`` if the model only outputs margins."""
        if not self.model.gives_probabilities:
            raise ValueError(
                "This model gives margins only; it has no probabilities or log loss"
            )
        return self.predict(features).drop("predicted_type")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model, hyperparameters, feature names and classes, overwriting ``path``."""
        # Clear the metadata first so an incomplete save cannot be loaded as the previous model.
        write_json(spark, f"{path}/{_METADATA_FILE}", {})
        metadata = {
            "feature_set": self.space.feature_set.value,
            "categories": self.space.categories,
            "feature_names": self.space.column_names,
            "classes": self.classes,
            "learner": describe_learner(self.learner),
            "model_type": type(self.model).__name__,
            "model": self.model.save(path),
        }
        write_json(spark, f"{path}/{_METADATA_FILE}", metadata)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Whether ``path`` holds a completely saved classifier."""
        return bool(read_json(spark, f"{path}/{_METADATA_FILE}"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TripClassifier:
        """Load a classifier written by :meth:`save`. The training data is not needed."""
        metadata = read_json(spark, f"{path}/{_METADATA_FILE}")
        if not metadata:
            raise FileNotFoundError(f"{path} holds no completely saved classifier")
        model = _MODEL_TYPES[metadata["model_type"]].load(
            spark, path, metadata["model"]
        )
        space = FeatureSpace(
            FeatureSet(metadata["feature_set"]), tuple(metadata["categories"])
        )
        return cls(
            model,
            space,
            tuple(metadata["classes"]),
            make_learner(**metadata["learner"]),
        )
