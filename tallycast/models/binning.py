"""Feature binning, which determines the candidate split thresholds for trees."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallycast.models.arrays import as_matrix, coalesce_batches
from tallycast.models.trees import LEAF, Tree

# Cell edges as fractions of a feature's range: log-spaced 0.3% apart, so finest near the minimum.
_GRID = 2.0 ** np.linspace(-32, 0, 8193)
# A cell with more rows than this many average bins is subdivided, for a limited number of passes.
_DENSE_CELL_BINS = 4
_REFINEMENT_CELLS = 1024
_MAX_COUNT_PASSES = 5
_THRESHOLDS_SCHEMA = "feature bigint, thresholds array<double>, zoom_from array<double>, zoom_to array<double>"


@dataclass(frozen=True)
class Binning:
    """Ascending thresholds per feature. Threshold ``b`` is bin ``b``'s inclusive upper bound."""

    features: tuple[str, ...]
    thresholds: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], max_bins: int) -> "Binning":
        """Compute thresholds that discretize each feature into at most ``max_bins`` bins.

        Spark builds a histogram on a grid over each feature's range, and refines the grid where
        outliers leave many values in one cell. The grid bounds the histogram's size and, unlike a
        quantile sketch, does not depend on row order. The counts stay on the executors, which
        return each feature's thresholds and the ranges to refine.
        """
        if not 2 <= max_bins <= 256:
            raise ValueError(f"There can be 2 to 256 bins, not {max_bins}.")
        ranges = df.agg(
            *[F.array(F.min(name), F.max(name)) for name in features]
        ).first()
        edges = [low + (high - low) * _GRID for low, high in ranges]
        for _ in range(_MAX_COUNT_PASSES):
            threshold_rows = _compute_feature_thresholds(
                _count_cells(df, features, edges), max_bins
            )
            refined_edges = [
                np.linspace(row.zoom_from, row.zoom_to, _REFINEMENT_CELLS).ravel()
                for row in threshold_rows
            ]
            if not any(map(len, refined_edges)):
                break
            edges = [np.union1d(*pair) for pair in zip(edges, refined_edges)]
        return cls(
            tuple(features),
            tuple(np.array(row.thresholds, float) for row in threshold_rows),
        )

    @property
    def n_bins(self) -> int:
        """The maximum number of bins across all features."""
        return max(len(thresholds) for thresholds in self.thresholds) + 1

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        """Map a matrix with one row per feature to bin indices."""
        bins = [
            np.searchsorted(thresholds, values)
            for thresholds, values in zip(self.thresholds, matrix)
        ]
        return np.array(bins, np.uint8)

    def restore(self, tree: Tree) -> Tree:
        """Convert a tree's split thresholds from bin indices to feature values."""
        values = [
            0.0 if feature == LEAF else float(self.thresholds[feature][last_left_bin])
            for feature, last_left_bin in zip(tree.feature, tree.threshold)
        ]
        return replace(tree, threshold=values)


def _count_cells(
    df: DataFrame, features: Sequence[str], edges: Sequence[np.ndarray]
) -> DataFrame:
    """Compute the minimum, maximum and row count of each non-empty grid cell, per feature."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches):
            for feature_idx, values in enumerate(np.sort(as_matrix(table, features))):
                ends = np.append(
                    np.searchsorted(values, edges[feature_idx], "right"), len(values)
                )
                counts = np.diff(ends, prepend=0)
                cell_idx = np.flatnonzero(counts)
                low = values[(ends - counts)[cell_idx]]
                high = values[ends[cell_idx] - 1]
                columns = [
                    np.full(len(cell_idx), feature_idx),
                    cell_idx,
                    low,
                    high,
                    counts[cell_idx],
                ]
                yield pa.record_batch(columns, ["feature", "cell", "low", "high", "n"])

    return (
        df.select(*features)
        .mapInArrow(
            count_partition,
            "feature bigint, cell bigint, low double, high double, n bigint",
        )
        .groupBy("feature", "cell")
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("n").alias("n"),
        )
    )


def _compute_feature_thresholds(cells: DataFrame, max_bins: int) -> list[Row]:
    """Return each feature's thresholds and dense-cell value ranges, ordered by feature."""

    def compute_thresholds(table: pa.Table) -> pa.Table:
        low, high, counts = as_matrix(table.sort_by("cell"), ["low", "high", "n"])
        is_dense = _is_dense_cell(low, high, counts, max_bins)
        return pa.table(
            {
                "feature": table["feature"][:1],
                "thresholds": [_compute_bin_thresholds(low, high, counts, max_bins)],
                "zoom_from": [low[is_dense]],
                "zoom_to": [high[is_dense]],
            }
        )

    thresholds = cells.groupBy("feature").applyInArrow(
        compute_thresholds, _THRESHOLDS_SCHEMA
    )
    return sorted(thresholds.collect(), key=lambda row: row.feature)


def _is_dense_cell(
    low: np.ndarray, high: np.ndarray, counts: np.ndarray, n_bins: int
) -> np.ndarray:
    exceeds_limit = counts * n_bins > _DENSE_CELL_BINS * counts.sum()
    return exceeds_limit & ~np.isclose(low, high, rtol=1e-13, atol=0)


def _compute_bin_thresholds(
    low: np.ndarray, high: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    midpoints = (high[:-1] + low[1:]) / 2
    if len(counts) <= max_bins:
        return midpoints
    # Equal-frequency binning would put all best sellers in one bin. Weighting cells by the
    # square root of their count gives the sparse tails their own bins.
    cumulative_weight = np.cumsum(np.sqrt(counts))
    targets = cumulative_weight[-1] * np.arange(1, max_bins) / max_bins
    return midpoints[np.unique(np.searchsorted(cumulative_weight[:-2], targets))]
