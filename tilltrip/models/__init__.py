"""Trip-type classifiers, trained and applied as Spark jobs over sparse visit features."""

from tilltrip.models.boosting import BoostedTrees
from tilltrip.models.classifier import TripClassifier
from tilltrip.models.forest import RandomForest
from tilltrip.models.learners import Learner
from tilltrip.models.linear import LinearSvm, LogisticRegression

__all__ = [
    "BoostedTrees",
    "Learner",
    "LinearSvm",
    "LogisticRegression",
    "RandomForest",
    "TripClassifier",
]
