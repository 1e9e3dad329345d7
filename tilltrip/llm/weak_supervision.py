"""Weak supervision: fit models from labeler vote-pattern counts, without ground truth.

Spark aggregates the candidates to one count per vote pattern, so the inputs here stay small.
"""

from __future__ import annotations

import numpy as np

# Prior accuracy of a labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 20
_RELIABILITY_RANGE = (0.5, 0.99)
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, using expectation-maximisation.

    ``votes`` has one row per pattern: 1 for positive, -1 for negative and 0 for abstain. As in
    Dawid and Skene (1979), labeler errors are assumed independent. Single-vote patterns carry no
    information about accuracy. A labeler no better than chance is ignored rather than inverted.
    """
    has_overlap = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_overlap]
    counts = counts[has_overlap]
    estimate = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        posterior = sigmoid(votes @ log_odds(estimate))
        correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        accuracy = (correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = estimate
        estimate = accuracy.clip(*_RELIABILITY_RANGE)
        if np.abs(estimate - previous).max() < _TOLERANCE:
            break
    return estimate


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft ``targets`` by Newton's method, regularised to ``prior``."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        log_loss = counts @ (np.logaddexp(0, margins) - targets * margins)
        return log_loss + ((weights - prior) ** 2).sum() / 2

    weights = prior
    for _ in range(_MAX_ITERATIONS):
        predicted = sigmoid(features @ weights)
        gradient = (counts * (predicted - targets)) @ features + weights - prior
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to log-odds."""
    return np.log(probabilities / (1 - probabilities))
