"""Logistic regression on a small matrix, used to train and calibrate the classifiers."""

from dataclasses import dataclass

import numpy as np

MAX_NEWTON_STEPS = 50
INTERCEPT_PENALTY = 0.01


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Logistic:
    """A fitted logistic regression model."""

    slopes: np.ndarray
    intercept: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1 for each row."""
        return features @ self.slopes + self.intercept


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    penalty: float,
    offsets: np.ndarray | float = 0.0,
) -> Logistic:
    """Minimise weighted log loss plus a ridge ``penalty``; ``offsets`` shift the log-odds."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], penalty), INTERCEPT_PENALTY)

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients + offsets
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge @ coefficients**2 / 2
        )

    coefficients = np.zeros(len(ridge))
    for _ in range(MAX_NEWTON_STEPS):
        probs = sigmoid(design @ coefficients + offsets)
        gradient = (weights * (probs - targets)) @ design + ridge * coefficients
        weighted_design = design * np.sqrt(weights * probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(ridge), gradient
        )
        if gradient @ step < 1e-6:
            break
        current_loss = loss(coefficients)
        while loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
    return Logistic(coefficients[:-1], float(coefficients[-1]))
