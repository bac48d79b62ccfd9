"""Column means and covariances, and the analyses derived from them.

Spark aggregates the rows into one small matrix in a single pass. Least squares, variance inflation
factors and PCA are then linear algebra on that matrix, whose size depends only on the column count.
MLlib would scan the rows several times for each of these, and its least-squares solver is only
approximate when features are collinear.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.stats import FLOAT_TOLERANCE
from tallycast.models.arrays import as_matrix

# Per-partition moments are merged in this many groups before being collected to the driver.
_MERGE_GROUPS = 64
_PARTIAL_SCHEMA = "n_rows bigint, mean array<double>, comoment array<double>"
# At or above this R-squared, a feature is treated as perfectly collinear and has no finite VIF.
_COLLINEAR_R2_THRESHOLD = 1 - 1e-10


@dataclass(frozen=True)
class Moments:
    """Row count, column means and co-moment matrix (sums of centered cross products)."""

    columns: tuple[str, ...]
    n_rows: int
    mean: np.ndarray
    comoment: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments of ``columns``, which must not contain nulls."""
        empty = cls(
            tuple(columns), 0, np.zeros(len(columns)), np.zeros((len(columns),) * 2)
        )

        def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield reduce(cls._with_rows, batches, empty)._as_row()

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield reduce(cls._with_partials, batches, empty)._as_row()

        partials_df = df.select(*columns).mapInArrow(summarize, _PARTIAL_SCHEMA)
        repartitioned_df = partials_df.repartition(
            F.pmod(F.hash("mean"), _MERGE_GROUPS)
        )
        return empty._with_partials(
            repartitioned_df.mapInArrow(merge, _PARTIAL_SCHEMA).toArrow()
        )

    @property
    def deviation(self) -> np.ndarray:
        """Sample standard deviations; exactly 0 for constant columns or fewer than two rows."""
        return np.sqrt(np.diag(self.comoment) / max(self.n_rows - 1, 1))

    @property
    def scales(self) -> dict[str, dict[str, float]]:
        """Each column's ``mean`` and ``std`` as a JSON-serializable dict."""
        column_stats = zip(self.columns, self.mean.tolist(), self.deviation.tolist())
        return {name: {"mean": mean, "std": std} for name, mean, std in column_stats}

    @property
    def varying(self) -> list[str]:
        """The names of the non-constant columns."""
        return [name for name, std in zip(self.columns, self.deviation) if std > 0]

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, with 0 for entries involving a constant column."""
        norms = np.sqrt(np.diag(self.comoment))
        norms = np.where(norms > 0, norms, 1.0)
        return self.comoment / np.outer(norms, norms)

    def select(self, columns: Sequence[str]) -> "Moments":
        """Return the moments for a subset of the columns, in the given order."""
        idx = np.array([self.columns.index(name) for name in columns], np.intp)
        return Moments(
            tuple(columns), self.n_rows, self.mean[idx], self.comoment[np.ix_(idx, idx)]
        )

    def regress(
        self, label: str, features: Sequence[str]
    ) -> tuple[float, np.ndarray, float]:
        """Fit ordinary least squares and return the intercept, coefficients and R-squared.

        For collinear features, returns the minimum-norm solution on the standardized scale.
        """
        subset = self.select([*features, label])
        correlation = subset.correlation
        std = subset.deviation
        weights = np.linalg.lstsq(correlation[:-1, :-1], correlation[:-1, -1])[0]
        coefficients = weights * std[-1] / np.where(std[:-1] > 0, std[:-1], np.inf)
        intercept = subset.mean[-1] - coefficients @ subset.mean[:-1]
        return float(intercept), coefficients, float(weights @ correlation[:-1, -1])

    def _merged(self, n_rows: int, mean: np.ndarray, comoment: np.ndarray) -> "Moments":
        # Pairwise update of Chan, Golub and LeVeque, which is numerically stable for large means.
        total = self.n_rows + n_rows
        delta = mean - self.mean
        weight = n_rows / max(total, 1)
        correction = np.outer(delta, delta) * self.n_rows * weight
        return Moments(
            self.columns,
            total,
            self.mean + delta * weight,
            self.comoment + comoment + correction,
        )

    def _with_rows(self, batch: pa.RecordBatch) -> "Moments":
        if not batch.num_rows:
            return self
        matrix = as_matrix(batch, self.columns)
        # Shift by the first row so that constant columns have no rounding error.
        mean = matrix[:, 0] + (matrix - matrix[:, :1]).mean(axis=1)
        centered = matrix - mean[:, None]
        return self._merged(batch.num_rows, mean, centered @ centered.T)

    def _with_partials(self, partials: pa.RecordBatch | pa.Table) -> "Moments":
        result = self
        for row in partials.to_pylist():
            comoment = np.reshape(row["comoment"], self.comoment.shape)
            result = result._merged(row["n_rows"], np.array(row["mean"]), comoment)
        return result

    def _as_row(self) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "n_rows": [self.n_rows],
                "mean": [self.mean],
                "comoment": [self.comoment.ravel()],
            }
        )


def compute_vif(moments: Moments) -> dict[str, tuple[float | None, float | None]]:
    """Return each column's R-squared against the others and its variance inflation factor."""
    result = dict.fromkeys(moments.columns, (None, None))
    for name in moments.varying:
        predictors = [other for other in moments.varying if other != name]
        r2 = min(max(moments.regress(name, predictors)[2], 0.0), 1.0)
        result[name] = r2, 1 / (1 - r2) if r2 < _COLLINEAR_R2_THRESHOLD else None
    return result


@dataclass(frozen=True)
class PrincipalComponents:
    """The eigenvalues of a correlation matrix, largest first, with a row of loadings for each."""

    moments: Moments
    eigenvalues: np.ndarray
    loadings: np.ndarray

    @classmethod
    def of(cls, moments: Moments) -> "PrincipalComponents":
        """Run PCA on the non-constant columns, sorted by name."""
        subset = moments.select(sorted(moments.varying))
        eigvals, eigvecs = np.linalg.eigh(subset.correlation)
        loadings = eigvecs.T[::-1].copy()
        for vector in loadings:
            vector *= np.sign(vector[np.abs(vector).argmax()])
        return cls(
            subset, np.where(eigvals > FLOAT_TOLERANCE, eigvals, 0.0)[::-1], loadings
        )

    @property
    def shares(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / (self.eigenvalues.sum() or 1.0)

    def scores(
        self, df: DataFrame, keys: Sequence[str], min_variance: float = 0.99
    ) -> DataFrame:
        """Project each row onto the leading components as ``pc_1``, ``pc_2``, etc.

        Keeps the fewest components whose total explained variance ratio reaches ``min_variance``.
        """
        n_components = np.searchsorted(self.shares.cumsum(), min_variance) + 1
        weights = self.loadings[:n_components] / self.moments.deviation
        score_cols = [
            linear_combination(
                -row @ self.moments.mean, row, self.moments.columns
            ).alias(f"pc_{k}")
            for k, row in enumerate(weights, 1)
        ]
        return df.select(*keys, *score_cols)


def linear_combination(
    intercept: float, coefficients: Sequence[float], columns: Sequence[str]
) -> Column:
    """Return the intercept plus the weighted sum of the columns as a native Spark expression."""
    terms = [F.col(name) * float(weight) for name, weight in zip(columns, coefficients)]
    return sum(terms, F.lit(float(intercept)))
