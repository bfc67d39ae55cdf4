"""Logistic regression with calibrated probabilities, for a bounded sample that fits in memory."""

from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 50
_CALIBRATION_L2_PENALTY = 2.0
_ROWS_PER_BATCH = 1024


class Classifier(NamedTuple):
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margins(features))

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
    ) -> "Classifier":
        """Fit 0/1 labels (both classes required). Features less correlated with the labels are regularized more."""
        inputs = _add_bias_column(features)
        scaled = inputs[:, :-1]
        means = scaled.mean(axis=0)
        scaled -= means
        stds = np.sqrt(np.einsum("ij,ij->j", scaled, scaled) / len(labels)) + 1e-9
        abs_correlations = np.abs((labels - labels.mean()) @ inputs)[:-1] / (
            stds * len(labels) * labels.std()
        )
        scaled *= abs_correlations / stds
        *weights, bias = _fit_newton(
            inputs, labels, np.zeros(inputs.shape[1]), l2_penalty
        )
        weights = np.array(weights) * abs_correlations / stds
        return cls(weights, bias - means @ weights)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Classifier":
        """Return a copy calibrated with Platt scaling on held-out rows. Fewer rows give a smaller adjustment."""
        positives = labels.sum()
        negatives = len(labels) - labels.sum()
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        slope, intercept = _fit_newton(
            _add_bias_column(self.margins(features)),
            targets,
            np.array([1.0, 0.0]),
            _CALIBRATION_L2_PENALTY,
        )
        return Classifier(slope * self.weights, slope * self.bias + intercept)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _add_bias_column(features: np.ndarray) -> np.ndarray:
    """Return a float64 copy of ``features`` with a trailing column of ones for the bias term."""
    return np.column_stack([features, np.ones(len(features))])


def _fit_newton(
    inputs: np.ndarray, targets: np.ndarray, prior: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit weights with Newton's method, minimizing log loss plus an L2 penalty centered on ``prior``."""

    def compute_loss(weights: np.ndarray) -> float:
        margins = inputs @ weights
        return (
            np.logaddexp(0, margins).sum()
            - margins @ targets
            + l2_penalty / 2 * np.square(weights - prior).sum()
        )

    weights = prior
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (predicted - targets) + l2_penalty * (weights - prior)
        hessian = l2_penalty * np.eye(len(prior))
        for batch in (
            slice(start, start + _ROWS_PER_BATCH)
            for start in range(0, len(inputs), _ROWS_PER_BATCH)
        ):
            weighted = (
                inputs[batch]
                * np.sqrt(predicted[batch] * (1 - predicted[batch]))[:, None]
            )
            hessian += weighted.T @ weighted
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-6:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights
