"""Learner registry, with helpers to build learners from plain settings and serialise them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from typing import Any, Protocol

from tilltrip.models.boosting import BoostedModel, BoostedTrees
from tilltrip.models.calibration import CalibratedModel
from tilltrip.models.forest import RandomForest
from tilltrip.models.forest_model import ForestModel, StoredForest
from tilltrip.models.linear import LinearModel, LinearSvm, LogisticRegression
from tilltrip.models.training import TrainingSet

Model = BoostedModel | CalibratedModel | ForestModel | LinearModel | StoredForest
Settings = Mapping[str, float]

LEARNERS = {
    "boosted": BoostedTrees,
    "forest": RandomForest,
    "logistic": LogisticRegression,
    "svm": LinearSvm,
}


class Learner(Protocol):
    """An estimator that holds the hyperparameters for one model type."""

    def fit(self, training: TrainingSet) -> Model:
        """Fit a model whose scores are indexed by the training set's class labels."""


def make_learner(name: str, settings: Settings | None = None) -> Learner:
    """Build the named learner with ``settings`` overrides, rejecting unknown names or settings."""
    if name not in LEARNERS:
        raise ValueError(f"Unknown learner {name!r}; choose from {', '.join(LEARNERS)}")
    defaults = asdict(LEARNERS[name]())
    for setting, value in (settings or {}).items():
        if setting not in defaults:
            raise ValueError(
                f"Unknown setting {setting!r}; {name} takes {', '.join(defaults)}"
            )
        if not isinstance(value, int | type(defaults[setting])):
            raise ValueError(
                f"{setting} must be a number like {defaults[setting]}, not {value!r}"
            )
    return LEARNERS[name](**(settings or {}))


def require_probabilities(learner: Learner) -> None:
    """Raise ``ValueError`` if the learner does not output the probabilities that log loss needs."""
    if isinstance(learner, LinearSvm):
        raise ValueError(
            "An svm gives margins only; it has no probabilities or log loss"
        )


def describe_learner(learner: Learner) -> dict[str, Any]:
    """Return the :func:`make_learner` arguments that recreate ``learner``."""
    name = next(
        name
        for name, learner_cls in LEARNERS.items()
        if isinstance(learner, learner_cls)
    )
    return {"name": name, "settings": asdict(learner)}
