"""Executor-side gradient boosting: histograms and loss computed per block of binned rows."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import TypedDict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.models.arrays import as_binary, as_matrix, from_binary
from tallycast.models.binning import Binning
from tallycast.models.blocks import Blocks
from tallycast.models.losses import Loss
from tallycast.models.trees import Tree

# One list of trees per model. Trees are sent as dicts to avoid serializing the Tree class.
RecentTrees = Sequence[list[dict]]


class BinnedRows(TypedDict, total=False):
    """A block of rows, with one ``bins`` vector per feature and one ``margins`` vector per model.

    The first ``n_train`` rows are training rows; the rest are validation rows. With row
    subsampling, each row has a ``row_hash``. Otherwise rows are deduplicated and ``copies`` holds
    their occurrence counts.
    """

    bins: np.ndarray
    label: np.ndarray
    margins: np.ndarray
    row_hash: np.ndarray
    copies: np.ndarray
    n_train: int


def build_binned_blocks(
    df: DataFrame,
    n_rows: int,
    binning: Binning,
    label: str,
    initial_margins: Sequence[float],
    row_hash: Column | None,
    is_validation: Column,
) -> Blocks[BinnedRows]:
    """Bin and cache the rows at one byte per feature, with one initial margin per model.

    If ``row_hash`` is None, rows with identical bins and labels are deduplicated and counted.
    Such duplicates are common for slow-moving products.
    """

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = binning.apply(as_matrix(batch, binning.features))
            yield batch.drop_columns(binning.features).append_column(
                "_bins", as_binary(bins)
            )

    def to_block(table: pa.Table) -> BinnedRows:
        table = table.sort_by("_validates")
        labels, validation_flags = as_matrix(table, ["_label", "_validates"])
        labels_float32 = labels.astype(np.float32)
        block = {
            "bins": from_binary(table["_bins"], len(binning.features)),
            "label": (
                labels_float32 if np.array_equal(labels_float32, labels) else labels
            ),
            "margins": np.outer(initial_margins, np.ones(len(labels))),
            "n_train": len(labels) - int(validation_flags.sum()),
        }
        if "_hash" in table.column_names:
            return block | {"row_hash": table["_hash"].to_numpy().view(np.uint64)}
        counts = table["count"].to_numpy()
        return block | {"copies": counts.astype(np.min_scalar_type(counts.max()))}

    extra_cols = [F.col(label).alias("_label"), is_validation.alias("_validates")]
    if row_hash is not None:
        extra_cols.append(row_hash.alias("_hash"))
    schema = df.select(*extra_cols, F.lit(None).cast("binary").alias("_bins")).schema
    binned_df = df.select(*binning.features, *extra_cols).mapInArrow(
        bin_batches, schema
    )
    if row_hash is None:
        binned_df = binned_df.groupBy(binned_df.columns).count()
    return Blocks(binned_df, n_rows, to_block)


def compute_quantization_step(magnitude: float) -> float:
    """Return a power of two whose multiples sum exactly up to at least 32 times ``magnitude``."""
    return 2.0 ** (math.frexp(magnitude)[1] - 48)


class LeafQuery(TypedDict):
    """A histogram request for leaves of a model's current tree; ``draw`` seeds the row sample."""

    model: int
    shape: dict
    leaves: Sequence[int]
    features: Sequence[int]
    draw: int


@dataclass(frozen=True)
class HistogramPass:
    """Histogram builder with the settings shared by all passes. Only model 0 is validated."""

    loss: Loss
    quantum: float
    n_bins: int
    row_share: float = 1.0
    has_validation: bool = False

    def __call__(
        self,
        block: BinnedRows,
        queries: Sequence[LeafQuery],
        recent_trees: RecentTrees,
        wants_loss: bool,
    ) -> list[np.ndarray]:
        """Return each query's histograms, followed by the total loss if ``wants_loss`` is set.

        Histograms are indexed by leaf, statistic, feature and bin. ``recent_trees`` holds each
        model's completed trees that are not yet included in the block's margins.
        """
        results = [
            self._histograms(block, query, recent_trees[query["model"]])
            for query in queries
        ]
        if wants_loss:
            rows = slice(block["n_train"] if self.has_validation else 0, None)
            margin = _add_tree_predictions(
                block["margins"][0, rows], block["bins"][:, rows], recent_trees[0]
            )
            losses = self.loss.values(block["label"][rows].astype(float), margin)
            results.append(
                (losses * block["copies"][rows] if "copies" in block else losses).sum()
            )
        return results

    def level(
        self, block: BinnedRows, queries: Sequence[LeafQuery], recent_trees: RecentTrees
    ) -> list[np.ndarray]:
        """Return the histograms for one tree level, plus the current loss at the root level."""
        return self(
            block, queries, recent_trees, wants_loss=queries[0]["leaves"] == [0]
        )

    def _histograms(
        self, block: BinnedRows, query: LeafQuery, recent_trees: list[dict]
    ) -> np.ndarray:
        train = slice(None if query["model"] else block["n_train"])
        leaves = query["leaves"]
        features = query["features"]
        leaf_idx = Tree(**query["shape"]).route(block["bins"][:, train], leaves)
        row_mask = leaf_idx >= 0
        if self.row_share < 1:
            row_mask &= self.sample(block["row_hash"][train], query["draw"])
        row_idx = None if row_mask.all() else np.flatnonzero(row_mask)

        def select_rows(values: np.ndarray) -> np.ndarray:
            return (
                values[..., train] if row_idx is None else values.take(row_idx, axis=-1)
            )

        bins = select_rows(block["bins"])
        row_weights = select_rows(block["copies"]) if "copies" in block else None
        margin = _add_tree_predictions(
            select_rows(block["margins"][query["model"]]), bins, recent_trees
        )
        # Quantize to multiples of a power of two so that sums are exact. This keeps histograms
        # and split tie-breaking deterministic regardless of row order and partitioning.
        raw_statistics = self.loss.statistics(
            select_rows(block["label"]).astype(float), margin
        )
        scale = self.quantum if row_weights is None else self.quantum * row_weights
        statistics = [
            np.rint(values / self.quantum) * scale for values in raw_statistics
        ]
        columns = [bins[feature] for feature in features]
        return self._sum_cells(
            columns, select_rows(leaf_idx), len(leaves), row_weights, statistics
        )

    def _sum_cells(
        self,
        columns: Sequence[np.ndarray],
        leaf_idx: np.ndarray,
        n_leaves: int,
        row_weights: np.ndarray | None,
        statistics: Sequence[np.ndarray],
    ) -> np.ndarray:
        counts = (
            np.ones(len(leaf_idx)) if row_weights is None else row_weights.astype(float)
        )
        weights_by_stat = dict(
            enumerate([None if row_weights is None else counts, *statistics])
        )
        sums = np.empty((n_leaves, len(weights_by_stat), len(columns), self.n_bins))
        # If the first statistic has enough unused low bits, as integer quantities do, pack the
        # row counts into those bits to avoid a separate bincount.
        count_unit = 2.0 ** (math.frexp(np.abs(statistics[0]).sum())[1] - 52)
        stat_unit = count_unit * 2.0 ** int(counts.sum()).bit_length()
        scaled_stat = statistics[0] / stat_unit
        if is_packed := np.array_equal(scaled_stat, np.rint(scaled_stat)):
            weights_by_stat[1] = statistics[0] + counts * count_unit
            del weights_by_stat[0]
        offsets = leaf_idx.astype(np.intp) * self.n_bins
        cell_idx = np.empty(len(leaf_idx), np.intp)
        for feature_idx, bins in enumerate(columns):
            np.add(offsets, bins, out=cell_idx)
            for stat_idx, weights in weights_by_stat.items():
                histogram = np.bincount(cell_idx, weights, n_leaves * self.n_bins)
                sums[:, stat_idx, feature_idx] = histogram.reshape(n_leaves, -1)
        if is_packed:
            stat_sums = np.floor(sums[:, 1] / stat_unit) * stat_unit
            sums[:, 0], sums[:, 1] = (sums[:, 1] - stat_sums) / count_unit, stat_sums
        return sums

    def sample(self, row_hash: np.ndarray, seed: int) -> np.ndarray:
        """Return a row sampling mask using multiply-shift hashing.

        The mask depends only on each row's keys and the seed, not on partitioning.
        """
        multiplier = np.random.default_rng(seed).integers(
            2**64, dtype=np.uint64
        ) | np.uint64(1)
        return row_hash * multiplier <= np.uint64(int(self.row_share * 2**64) - 1)


def with_trees(block: BinnedRows, trees: RecentTrees) -> BinnedRows:
    """Return a copy of the block with each model's tree predictions added to its margins."""
    pairs = zip(block["margins"], trees, strict=True)
    return {
        **block,
        "margins": np.array(
            [_add_tree_predictions(m, block["bins"], t) for m, t in pairs]
        ),
    }


def _add_tree_predictions(
    margin: np.ndarray, bins: np.ndarray, trees: list[dict]
) -> np.ndarray:
    return sum((Tree(**fields).predict(bins) for fields in trees), margin)
