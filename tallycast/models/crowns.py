"""Random forest split selection, shared by distributed and single-task training.

A tree is a record array sorted by ``node``. The root is node 1, and the children of node ``n``
are ``2n`` and ``2n + 1``, so independently built subtrees can be merged by sorting on node ID.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallycast.models.growth import TreeLimits
from tallycast.models.trees import LEAF

# The "number" field holds the prediction for a leaf or the split threshold for an internal node.
NODE = np.dtype(
    [("node", "<i4"), ("feature", "<i2"), ("gain", "<f4"), ("number", "<f8")]
)
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(count) for count in range(12)])
_ROW_BITS = 24
# Below this many rows per node, sorting is faster than scanning a mostly empty dense histogram.
_MIN_ROWS_FOR_DENSE = 64


@dataclass(frozen=True)
class SplitRule:
    """Deterministic sampling and split selection.

    Randomness comes from hashing the seed, tree ID and row or node. All sums are exact integers.
    """

    limits: TreeLimits
    n_features: int
    seed: int

    @property
    def n_tried(self) -> int:
        """The number of candidate features per split."""
        return round(math.sqrt(self.n_features))

    def bootstrap(self, tree_id: int, row_hashes: np.ndarray) -> np.ndarray:
        """Return how many times each row appears in the tree's Poisson bootstrap sample."""
        uniforms = self._lots(tree_id, row_hashes) / 2**64
        return sum((uniforms > cum_prob).view(np.uint8) for cum_prob in _POISSON_CDF)

    def tried(self, tree_id: int, node_ids: np.ndarray) -> np.ndarray:
        """Sample the candidate features for each node."""
        pair_ids = node_ids[:, None] * self.n_features + np.arange(self.n_features)
        return self._lots(tree_id, pair_ids).argsort(axis=1)[:, : self.n_tried]

    def histograms(
        self,
        candidate_features: np.ndarray,
        bins: np.ndarray,
        rows: np.ndarray,
        node_idx: np.ndarray,
        row_stats: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return non-empty (node, candidate, bin) cells with their row count, weight and label sum.

        ``rows`` indexes into ``bins``. For each selected row, ``row_stats`` holds its statistics
        and ``node_idx`` holds the index of its node in ``candidate_features``.
        """
        feature_bins = [
            bins.take(offsets.take(node_idx) + rows)
            for offsets in candidate_features.T * bins.shape[1]
        ]
        if len(rows) >= _MIN_ROWS_FOR_DENSE * len(candidate_features):
            cells, sums = _aggregate_dense(
                feature_bins, node_idx, row_stats, len(candidate_features)
            )
        else:
            cells, sums = _aggregate_sparse(feature_bins, node_idx, row_stats)
        packed_counts, label_sum = np.array(sums, np.int64)
        return cells, np.array(
            [packed_counts & (2**_ROW_BITS - 1), packed_counts >> _ROW_BITS, label_sum]
        )

    def split(
        self, tree_id: int, node_ids: np.ndarray, cells: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the best splits at one depth and return node records and left/right row counts."""
        feature_starts = np.flatnonzero(np.diff(cells >> 8, prepend=-1))
        cum_sums = sums.cumsum(axis=1)
        node_starts = feature_starts[:: self.n_tried]
        prior_sums = cum_sums[:, feature_starts] - sums[:, feature_starts]
        left = (
            cum_sums
            - prior_sums.repeat(np.diff(feature_starts, append=len(cells)), axis=1)
        ).astype(float)
        n_cells = np.diff(node_starts, append=len(cells))
        n_rows, weight, label_sum = left[:, node_starts + n_cells - 1]
        n_parent, w_parent, mean = np.repeat(
            [n_rows, weight, label_sum / weight], n_cells, axis=1
        )
        gain = (
            (left[2] - left[1] * mean) ** 2
            * w_parent
            / np.maximum(left[1] * (w_parent - left[1]), 1)
        )
        gain *= np.minimum(left[0], n_parent - left[0]) >= self.limits.min_leaf_rows
        ties = np.flatnonzero(
            gain == np.maximum.reduceat(gain, node_starts).repeat(n_cells)
        )
        best = ties[np.searchsorted(ties, node_starts)]
        is_split = (gain[best] > 0) & self.limits.allow_split(
            int(node_ids[0]).bit_length() - 1, n_rows
        )
        feature = self.tried(tree_id, node_ids)[
            np.arange(len(node_ids)), (cells[best] >> 8) % self.n_tried
        ]
        node_values = np.where(is_split, cells[best] & 255, label_sum / weight)
        fields = [
            node_ids,
            np.where(is_split, feature, LEAF),
            gain[best] * is_split,
            node_values,
        ]
        return np.rec.fromarrays(fields, NODE), np.array(
            [left[0, best], n_rows - left[0, best]]
        )

    def crown(
        self, tree_id: int, root_id: int, bins: np.ndarray, row_stats: np.ndarray
    ) -> np.ndarray:
        """Build the subtree rooted at ``root_id`` from the rows routed to that node."""
        levels = []
        node_ids = np.array([root_id])
        rows = np.arange(bins.shape[1])
        node_idx = np.zeros_like(rows)
        while len(node_ids) and self.limits.allow_split(
            int(node_ids[0]).bit_length() - 1, len(rows)
        ):
            histograms = self.histograms(
                self.tried(tree_id, node_ids), bins, rows, node_idx, row_stats
            )
            level, _ = self.split(tree_id, node_ids, *histograms)
            levels.append(level)
            is_split = level["feature"] != LEAF
            if not is_split.all():
                active = np.flatnonzero(is_split.take(node_idx))
                rows, node_idx, row_stats = (
                    rows.take(active),
                    node_idx.take(active),
                    row_stats.take(active, axis=1),
                )
            offsets = level["feature"].astype(np.intp) * bins.shape[1]
            goes_right = bins.take(offsets.take(node_idx) + rows) > level[
                "number"
            ].take(node_idx)
            node_idx = (2 * is_split.cumsum() - 2).take(node_idx) + goes_right
            node_ids = (2 * node_ids[is_split, None] + [0, 1]).ravel()
        packed_counts, label_sum = (np.bincount(node_idx, stat) for stat in row_stats)
        fields = [
            node_ids,
            np.full(len(node_ids), LEAF),
            0 * node_ids,
            label_sum / (packed_counts // 2**_ROW_BITS),
        ]
        return np.concatenate([*levels, np.rec.fromarrays(fields, NODE)])

    def _lots(self, tree_id: int, values: np.ndarray) -> np.ndarray:
        offset, *multipliers = np.random.SeedSequence(
            [self.seed, tree_id]
        ).generate_state(3, np.uint64)
        mixed = (values.astype(np.uint64) + offset) * (multipliers[0] | 1)
        return (mixed ^ mixed >> 32) * (multipliers[1] | 1)


def compute_row_statistics(weight: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Return each row's weight, packed with a count of 1 in the low bits, and its weighted label."""
    return np.array([weight * 2.0**_ROW_BITS + 1, weight * label])


def get_rows_by_node(
    top_tree: np.ndarray, node_ids: Sequence[int], bins: np.ndarray, rows: np.ndarray
) -> list[np.ndarray]:
    """Return the ``rows`` routed to each of ``node_ids``, whose ancestors must be in ``top_tree``."""
    ancestors = {
        node_id >> shift
        for node_id in node_ids
        for shift in range(1, node_id.bit_length())
    }
    rows_by_node = {1: rows}
    for node_id, feature, _, last_left_bin in top_tree.tolist():
        if node_id in ancestors:
            rows = rows_by_node.pop(node_id)
            goes_right = bins[feature].take(rows) > int(last_left_bin)
            rows_by_node[2 * node_id], rows_by_node[2 * node_id + 1] = rows.compress(
                ~goes_right
            ), rows.compress(goes_right)
    return [rows_by_node[node_id] for node_id in node_ids]


def traverse_tree(tree: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return each row's final node ID: a leaf, or the first node missing from ``tree``."""
    node_features = np.full(2 * tree["node"].max(initial=0) + 2, LEAF)
    thresholds = np.zeros(len(node_features))
    node_features[tree["node"]], thresholds[tree["node"]] = (
        tree["feature"],
        tree["number"],
    )
    rows = np.arange(matrix.shape[1])
    node_ids = np.ones(matrix.shape[1], np.intp)
    while (is_split := (feature := node_features[node_ids]) != LEAF).any():
        node_ids = np.where(
            is_split,
            2 * node_ids + (matrix[feature, rows] > thresholds[node_ids]),
            node_ids,
        )
    return node_ids


def _aggregate_dense(
    feature_bins: Sequence[np.ndarray],
    node_idx: np.ndarray,
    row_stats: np.ndarray,
    n_nodes: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    sums = np.empty((len(row_stats), n_nodes, len(feature_bins), 256))
    offsets = node_idx << 8
    for feature_idx, bins in enumerate(feature_bins):
        cells = offsets + bins
        for total, stat in zip(sums, row_stats):
            total[:, feature_idx] = np.bincount(cells, stat, n_nodes << 8).reshape(
                n_nodes, 256
            )
    nonempty_cells = np.flatnonzero(sums[0] > 0)
    return nonempty_cells, [total.take(nonempty_cells) for total in sums]


def _aggregate_sparse(
    feature_bins: Sequence[np.ndarray], node_idx: np.ndarray, row_stats: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    cells = (
        node_idx * len(feature_bins) + np.arange(len(feature_bins))[:, None]
    ) << 8 | np.array(feature_bins)
    # Pack the row index into the low bits of the sort key; this is much faster than an argsort.
    keys = np.sort(cells << _ROW_BITS | np.arange(len(node_idx)), axis=None)
    cells = keys >> _ROW_BITS
    rows = keys & (2**_ROW_BITS - 1)
    is_first = np.diff(cells, prepend=-1) > 0
    rank = is_first.cumsum() - 1
    return cells.compress(is_first), [
        np.bincount(rank, stat.take(rows)) for stat in row_stats
    ]
