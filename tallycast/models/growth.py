"""Tree split selection from histograms that Spark has aggregated over all rows."""

import heapq
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np

from tallycast.models.losses import Loss
from tallycast.models.trees import LEAF, Tree

# Gains this small relative to the node's own loss reduction are treated as rounding error.
_RELATIVE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TreeLimits:
    """Tree size limits. None means unlimited."""

    max_depth: int | None = None
    max_leaves: int | None = None
    min_leaf_rows: int = 1
    min_split_rows: int = 2

    def __post_init__(self) -> None:
        if not (self.max_depth or self.max_leaves):
            raise ValueError("A tree needs a limit on its depth or on its leaves.")

    def allow_split(self, depth: int, n_rows: float | np.ndarray) -> bool | np.ndarray:
        """Return whether nodes with the given depth and row count can be split."""
        has_enough_rows = n_rows >= max(self.min_split_rows, 2 * self.min_leaf_rows)
        return has_enough_rows & (depth < (self.max_depth or math.inf))


@dataclass
class _Node:
    depth: int
    sums: np.ndarray | None = None
    is_unexplored: bool = True
    histogram: np.ndarray | None = None
    gain: float = 0.0
    feature: int = LEAF
    last_left_bin: int = 0
    children: tuple["_Node", ...] = ()

    @classmethod
    def of(cls, fields: dict) -> "_Node":
        return cls(**fields | {"children": tuple(map(cls.of, fields["children"]))})

    def fields(self) -> dict:
        needs_histogram = any(child.is_unexplored for child in self.children)
        return vars(self) | {
            "histogram": self.histogram if needs_histogram else None,
            "children": [child.fields() for child in self.children],
        }


class GrowingTree:
    """A tree built incrementally, one level per pass over the data.

    ``shape`` is the current tree, with bin indices as thresholds, and ``open_leaves`` lists the
    leaves that need histograms next. Only the smaller sibling is aggregated; the other is derived
    by histogram subtraction from the parent. With a leaf limit, splits are selected best-first.
    """

    def __init__(self, features: np.ndarray, loss: Loss, limits: TreeLimits):
        self.features = features
        self._loss = loss
        self._limits = limits
        self._nodes = [_Node(depth=0)]
        self._parents: list[_Node] = []
        self.shape = Tree.constant(0.0)
        self.open_leaves = [0]

    @property
    def state(self) -> dict:
        """The current training state, as plain data that can be serialized between tasks."""
        return self._nodes[0].fields()

    def resume(self, state: dict) -> None:
        """Resume from the ``state`` of a tree with the same features, loss and limits."""
        self._nodes = [_Node.of(state)]
        self._select_splits()

    def explore(self, histograms: np.ndarray) -> None:
        """Find the next splits from histograms indexed by (open leaf, statistic, feature, bin)."""
        if len(self._nodes) == 1:
            self._nodes[0].sums = histograms[0, :, 0].sum(axis=-1)
            self._split(self._nodes[0], histograms[0])
        for parent, leaf_idx, histogram in zip(
            self._parents, self.open_leaves, histograms
        ):
            for child in parent.children:
                if child.is_unexplored:
                    has_histogram = child is self._nodes[leaf_idx]
                    self._split(
                        child,
                        histogram if has_histogram else parent.histogram - histogram,
                    )
            parent.histogram = None
        self._select_splits()

    def finish(self, learning_rate: float) -> tuple[Tree, np.ndarray]:
        """Compute leaf values and return the final tree with the loss reduction at each node."""
        is_leaf = np.equal(self.shape.feature, LEAF)
        steps = self._loss.step(np.array([node.sums for node in self._nodes]).T)
        values = np.where(is_leaf, learning_rate * steps, 0.0)
        gains = np.where(is_leaf, 0.0, [node.gain for node in self._nodes])
        return replace(self.shape, value=values.tolist()), gains

    def _split(self, node: _Node, histogram: np.ndarray) -> None:
        left = histogram.cumsum(axis=-1)
        right = node.sums[:, None, None] - left
        parent_reduction = self._loss.reduction(node.sums[:, None])[0]
        gains = (
            self._loss.reduction(left) + self._loss.reduction(right) - parent_reduction
        )
        gains *= np.minimum(left[0], right[0]) >= self._limits.min_leaf_rows
        feature_idx, last_left_bin = np.unravel_index(gains.argmax(), gains.shape)
        node.is_unexplored = False
        if gains[feature_idx, last_left_bin] > _RELATIVE_TOLERANCE * abs(
            parent_reduction
        ):
            node.gain, node.histogram = (
                float(gains[feature_idx, last_left_bin]),
                histogram,
            )
            node.feature, node.last_left_bin = int(self.features[feature_idx]), int(
                last_left_bin
            )
            node.children = tuple(
                _Node(
                    node.depth + 1,
                    sums,
                    bool(self._limits.allow_split(node.depth + 1, sums[0])),
                )
                for sums in (
                    side[:, feature_idx, last_left_bin].copy() for side in (left, right)
                )
            )

    def _select_splits(self) -> None:
        nodes, left_by_parent = self._nodes[:1], {}
        max_nodes = 2 * (self._limits.max_leaves or math.inf) - 1
        candidates = [(-nodes[0].gain, 0)]
        self._parents, self.open_leaves = [], []
        while candidates and len(nodes) < max_nodes:
            _, node_idx = heapq.heappop(candidates)
            children = nodes[node_idx].children
            for child in children:
                left_by_parent.setdefault(node_idx, len(nodes))
                heapq.heappush(candidates, (-child.gain, len(nodes)))
                nodes.append(child)
            # Once the leaf limit is reached, the last two leaves cannot split and need no histograms.
            if len(nodes) < max_nodes and any(
                child.is_unexplored for child in children
            ):
                self._parents.append(nodes[node_idx])
                smaller_child_offset = int(children[1].sums[0] < children[0].sums[0])
                self.open_leaves.append(left_by_parent[node_idx] + smaller_child_offset)
        left = [left_by_parent.get(node_idx, 0) for node_idx in range(len(nodes))]
        self._nodes = nodes
        self.shape = Tree(
            feature=[
                node.feature if child else LEAF for node, child in zip(nodes, left)
            ],
            threshold=[node.last_left_bin for node in nodes],
            left=left,
            right=[child + 1 for child in left],
        )


def compute_feature_importances(
    features: Sequence[str], splits: Iterable[tuple]
) -> dict[str, float]:
    """Return normalized gain per feature, given each tree's per-node feature indices and gains."""
    totals = np.zeros(len(features))
    for feature_indices, gains in splits:
        totals += np.bincount(np.maximum(feature_indices, 0), gains, len(features))
    return dict(zip(features, (totals / (totals.sum() or 1.0)).tolist()))
