"""Loss functions for gradient-boosted trees.

Tree outputs sum to a raw margin, which the loss converts to a prediction. Each loss also defines
the per-row sufficient statistics for fitting a leaf. The first axis of a ``sums`` array holds the
row count followed by the sums of those statistics.
"""

import math

import numpy as np


class SquaredLoss:
    """Squared error with an identity link. A leaf's value is the mean residual of its rows."""

    def initial_margin(self, mean_label: float) -> float:
        """Return the constant margin that minimizes the loss."""
        return mean_label

    def forecast(self, margin: np.ndarray) -> np.ndarray:
        """Convert margins to predictions."""
        return margin

    def values(self, label: np.ndarray, margin: np.ndarray) -> np.ndarray:
        """Return the squared error per row."""
        return (label - margin) ** 2

    def statistics(self, label: np.ndarray, margin: np.ndarray) -> list[np.ndarray]:
        """Return the residual per row."""
        return [label - margin]

    def step(self, sums: np.ndarray) -> np.ndarray:
        """Return the optimal margin update for the aggregated statistics."""
        return sums[1] / np.maximum(sums[0], 1)

    def reduction(self, sums: np.ndarray) -> np.ndarray:
        """Return the loss reduction from applying ``step``."""
        return sums[1] * self.step(sums)


class PoissonLoss:
    """Poisson deviance with a log link, so predictions are positive.

    A leaf's value is the exact optimum, the log ratio of actual to predicted volume (Friedman
    2001). A Newton step would badly overshoot for best sellers, whose ratio starts in the hundreds.
    """

    # Lower bound on the ratio, since the optimum for a zero-demand leaf is negative infinity.
    MIN_RATIO = 0.05

    def initial_margin(self, mean_label: float) -> float:
        """Return the constant margin that minimizes the loss."""
        return math.log(mean_label)

    def forecast(self, margin: np.ndarray) -> np.ndarray:
        """Convert margins to predictions."""
        return np.exp(margin)

    def values(self, label: np.ndarray, margin: np.ndarray) -> np.ndarray:
        """Return the deviance per row."""
        log_label = np.log(np.where(label > 0, label, 1.0))
        return 2 * (label * (log_label - margin) - label + np.exp(margin))

    def statistics(self, label: np.ndarray, margin: np.ndarray) -> list[np.ndarray]:
        """Return the label and prediction per row."""
        return [label, np.exp(margin)]

    def step(self, sums: np.ndarray) -> np.ndarray:
        """Return the optimal margin update for the aggregated statistics."""
        return np.log(self._ratio(sums))

    def reduction(self, sums: np.ndarray) -> np.ndarray:
        """Return the loss reduction from applying ``step``."""
        ratio = self._ratio(sums)
        return 2 * (sums[1] * np.log(ratio) - sums[2] * (ratio - 1))

    def _ratio(self, sums: np.ndarray) -> np.ndarray:
        ratio = np.divide(
            sums[1], sums[2], out=np.ones_like(sums[1]), where=sums[2] > 0
        )
        return np.maximum(ratio, self.MIN_RATIO)


Loss = SquaredLoss | PoissonLoss
LOSSES: dict[str, Loss] = {"squared": SquaredLoss(), "poisson": PoissonLoss()}
