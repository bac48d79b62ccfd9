"""Linear models: persistence, least squares and quantile regression."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallycast.models.arrays import as_matrix
from tallycast.models.blocks import Blocks
from tallycast.models.moments import Moments, linear_combination

logger = logging.getLogger(__name__)

# Quantile regression stopping criteria: maximum iterations and minimum relative loss improvement.
_MAX_PASSES = 300
_MIN_PROGRESS = 1e-4
# Added to absolute residuals, in label standard deviations, so zero residuals get finite weights.
_RESIDUAL_FLOOR = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a coefficient per feature. Scoring is a native Spark expression."""

    kind: ClassVar[str] = "linear"

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    settings: dict = field(default_factory=dict)

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        """Add predictions as the ``output`` column. Features are matched by name."""
        prediction = linear_combination(
            self.intercept, self.coefficients, self.features
        )
        return df.withColumn(output, prediction)

    def write(self, spark: SparkSession, folder: str) -> dict:
        """Return the parameters for the model card; they are small, so no table is written."""
        coefficients = dict(zip(self.features, self.coefficients))
        return {"intercept": self.intercept, "coefficients": coefficients}

    @classmethod
    def read(cls, spark: SparkSession, folder: str, card: dict) -> "LinearModel":
        """Load the model from its model card."""
        coefficients = tuple(card["coefficients"][name] for name in card["features"])
        return cls(
            tuple(card["features"]), card["intercept"], coefficients, card["settings"]
        )


def build_persistence_model(feature: str) -> LinearModel:
    """Build a naive model that returns one feature unchanged, such as last month's value."""
    return LinearModel((feature,), 0.0, (1.0,))


def fit_least_squares(
    train: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit OLS with an intercept in a single pass. The fit is exact even for collinear features."""
    intercept, coefficients, _ = _compute_training_moments(
        train, features, label
    ).regress(label, features)
    return LinearModel(tuple(features), intercept, tuple(coefficients.tolist()))


def fit_quantiles(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    levels: Sequence[float],
    penalty: float = 0.0,
) -> list[LinearModel]:
    """Fit one linear model per quantile level by minimizing the pinball loss.

    Uses the iteratively reweighted least squares of Hunter and Lange (2000), initialized from the
    OLS fit. Each pass aggregates the weighted normal equations for all levels over all rows. Each
    model's settings record the number of passes and whether the fit ``converged``.

    Tail quantiles are determined by a few extreme rows. To limit overfitting, the ridge
    ``penalty`` shrinks the standardized slopes toward the OLS slopes; its effect diminishes as
    the row count grows.
    """
    moments = _compute_training_moments(train, features, label)
    mean = moments.mean
    scale = np.where(moments.deviation > 0, moments.deviation, 1.0)

    def standardize(table: pa.Table) -> np.ndarray:
        columns = (as_matrix(table, moments.columns) - mean[:, None]) / scale[:, None]
        return np.vstack([np.ones(table.num_rows), columns])

    ols_slopes = moments.regress(label, features)[1] * scale[:-1] / scale[-1]
    ols_weights = np.array([0.0, *ols_slopes])
    ridge = np.diag([0.0, *[penalty] * len(features)])
    weights = np.tile(ols_weights, (len(levels), 1))
    prev_loss = np.inf
    with Blocks(train.select(*moments.columns), moments.n_rows, standardize) as blocks:
        for n_passes in range(1, _MAX_PASSES + 1):
            loss, grams, targets = blocks.total(
                _build_normal_equations, weights, levels
            )
            loss += (weights - ols_weights) ** 2 @ ridge.diagonal() / 4
            converged = prev_loss - loss <= _MIN_PROGRESS * loss
            if converged.all():
                break
            systems = zip(grams + ridge, targets + ridge @ ols_weights)
            weights, prev_loss = (
                np.array([np.linalg.lstsq(*system)[0] for system in systems]),
                loss,
            )
        else:
            logger.warning(
                "The quantile regression has not converged in %d passes", n_passes
            )

    models = []
    for level, has_converged, (offset, *slopes) in zip(
        levels, converged, weights * scale[-1]
    ):
        coefficients = slopes / scale[:-1]
        intercept = float(mean[-1] + offset - coefficients @ mean[:-1])
        settings = {
            "quantile": level,
            "passes": n_passes,
            "converged": bool(has_converged),
        }
        models.append(
            LinearModel(
                tuple(features), intercept, tuple(coefficients.tolist()), settings
            )
        )
    return models


def _compute_training_moments(
    train: DataFrame, features: Sequence[str], label: str
) -> Moments:
    moments = Moments.of(train, [*features, label])
    if not moments.n_rows:
        raise ValueError("There are no training rows.")
    return moments


def _build_normal_equations(
    block: np.ndarray, weights: np.ndarray, levels: Sequence[float]
) -> list[np.ndarray]:
    design, label = block[:-1], block[-1]
    losses, grams, targets = [], [], []
    for level, residual in zip(levels, label - weights @ design):
        weighted_design = design / (np.abs(residual) + _RESIDUAL_FLOOR)
        losses.append((residual * (level - (residual < 0))).sum())
        grams.append(weighted_design @ design.T)
        targets.append(weighted_design @ label + (2 * level - 1) * design.sum(axis=1))
    return [np.array(losses), np.array(grams), np.array(targets)]
