"""Scoring and serialization of fitted gradient-boosted trees."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.models.arrays import as_matrix, apply_feature_udf
from tallycast.models.losses import LOSSES
from tallycast.session import create_local_dataframe
from tallycast.sources.tables import replace_table

TREE_SCHEMA = (
    "tree_id bigint, nodes array<struct<"
    "feature:string, threshold:double, left_node:int, right_node:int, leaf_value:double>>"
)
LEAF = -1
# Models are serialized to every task, so reject any with more nodes than this.
MAX_MODEL_NODES = 2_000_000


@dataclass(frozen=True)
class Tree:
    """A regression tree as parallel lists with one entry per node; node 0 is the root.

    ``feature`` is an index into the model's features, or ``LEAF``. Rows go left if their feature
    value is at most the threshold.
    """

    feature: Sequence[int]
    threshold: Sequence[float]
    left: Sequence[int]
    right: Sequence[int]
    value: Sequence[float] = ()

    @classmethod
    def constant(cls, value: float) -> "Tree":
        """Create a single-leaf tree that always predicts ``value``."""
        return cls([LEAF], [0.0], [0], [0], [value])

    @property
    def leaves(self) -> list[int]:
        """The indices of the leaf nodes."""
        return [node for node, feature in enumerate(self.feature) if feature == LEAF]

    def route(self, matrix: np.ndarray, leaves: Sequence[int]) -> np.ndarray:
        """Return the position of each row's leaf in ``leaves``, or -1 if it is not listed.

        ``matrix`` has shape (n_features, n_rows). Vectorized arithmetic on whole columns is
        several times faster in NumPy than traversing the tree per row.
        """
        dtype = np.min_scalar_type(-len(leaves) - 1).type
        positions = {leaf: dtype(position) for position, leaf in enumerate(leaves)}
        return np.broadcast_to(
            self._reached(0, matrix, positions, dtype(-1)), matrix.shape[1:]
        )

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        leaves = self.leaves
        values = np.array([self.value[leaf] for leaf in leaves], float)
        return values.take(self.route(matrix, leaves))

    def _reached(
        self, node: int, matrix: np.ndarray, positions: dict, default: np.integer
    ):
        if self.feature[node] == LEAF:
            return positions.get(node, default)
        left = self._reached(self.left[node], matrix, positions, default)
        right = self._reached(self.right[node], matrix, positions, default)
        if left is right:
            return left
        left_mask = matrix[self.feature[node]] <= self.threshold[node]
        return right + (left - right) * left_mask.view(np.int8)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to a margin, which ``loss`` converts to a prediction.

    In a fitted model, the first tree is a constant holding the initial margin.
    """

    kind: ClassVar[str] = "boosting"

    features: tuple[str, ...]
    loss: str
    trees: tuple[Tree, ...]
    settings: dict = field(default_factory=dict)

    @property
    def n_trees(self) -> int:
        """The number of trees, excluding the initial constant."""
        return len(self.trees) - 1

    @property
    def max_leaves(self) -> int:
        """The leaf count of the largest tree."""
        return max(len(tree.leaves) for tree in self.trees)

    def forecast(self, matrix: np.ndarray) -> np.ndarray:
        """Return predictions for a matrix of shape (n_features, n_rows)."""
        return LOSSES[self.loss].forecast(
            sum(tree.predict(matrix) for tree in self.trees)
        )

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        """Add predictions as the ``output`` column. Features are matched by name."""
        return df.withColumn(output, apply_feature_udf(self.forecast, self.features))

    def predict_lists(self, feature_arrays: Column) -> Column:
        """Score rows holding one equal-length array per feature. Null rows yield null."""

        @F.arrow_udf("array<double>")
        def score(rows: pa.Array) -> pa.Array:
            arrays = [
                pc.list_element(rows, index) for index in range(len(self.features))
            ]
            matrix = np.array(
                [array.flatten().to_numpy(zero_copy_only=False) for array in arrays]
            )
            end_offsets = np.cumsum(
                pc.list_value_length(arrays[0]).fill_null(0).to_numpy()
            )
            offsets = pa.array(np.concatenate([[0], end_offsets]), pa.int32())
            return pa.ListArray.from_arrays(
                offsets, self.forecast(matrix), mask=rows.is_null()
            )

        return score(feature_arrays)

    def learning_curve(self, df: DataFrame, label: str) -> DataFrame:
        """Compute the mean ``loss`` on ``df`` after each boosting iteration (``n_trees``)."""
        loss = LOSSES[self.loss]

        def sum_partition_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(self.trees))
            n_rows = np.zeros(len(self.trees), np.int64)
            for batch in batches:
                matrix, (actual,) = as_matrix(batch, self.features), as_matrix(
                    batch, [label]
                )
                margin = np.zeros(batch.num_rows)
                for index, tree in enumerate(self.trees):
                    margin += tree.predict(matrix)
                    totals[index] += loss.values(actual, margin).sum()
                n_rows += batch.num_rows
            n_trees = np.arange(len(self.trees), dtype=np.int32)
            yield pa.record_batch(
                {"n_trees": n_trees, "total": totals, "n_rows": n_rows}
            )

        return (
            df.select(*self.features, label)
            .mapInArrow(
                sum_partition_losses, "n_trees int, total double, n_rows bigint"
            )
            .groupBy("n_trees")
            .agg(F.try_divide(F.sum("total"), F.sum("n_rows")).alias("loss"))
        )

    def write(self, spark: SparkSession, folder: str) -> dict:
        """Save the trees as a table under ``folder`` and return extra fields for the model card."""
        rows = [(tree_id, self._nodes(tree)) for tree_id, tree in enumerate(self.trees)]
        replace_table(
            create_local_dataframe(spark, rows, TREE_SCHEMA).coalesce(1),
            f"{folder}/trees",
        )
        return {"loss": self.loss}

    @classmethod
    def read(cls, spark: SparkSession, folder: str, card: dict) -> "BoostedTrees":
        """Load a model saved by ``write``."""
        trees = read_trees(spark, f"{folder}/trees", card["features"])
        return cls(tuple(card["features"]), card["loss"], trees, card["settings"])

    def _nodes(self, tree: Tree) -> list[tuple]:
        return [
            (
                (None, None, None, None, value)
                if feature == LEAF
                else (self.features[feature], threshold, left, right, None)
            )
            for feature, threshold, left, right, value in zip(
                tree.feature,
                tree.threshold,
                tree.left,
                tree.right,
                tree.value,
                strict=True,
            )
        ]


def read_trees(
    spark: SparkSession, path: str, features: Sequence[str]
) -> tuple[Tree, ...]:
    """Load trees from a ``TREE_SCHEMA`` table, checking that they split only on ``features``."""
    trees_df = spark.read.schema(TREE_SCHEMA).parquet(path)
    n_nodes = trees_df.agg(F.sum(F.size("nodes"))).first()[0]
    if not n_nodes:
        raise FileNotFoundError(f"The model at {path} has no trees; train one first.")
    if n_nodes > MAX_MODEL_NODES:
        raise ValueError(
            f"The model at {path} has {n_nodes} nodes, over {MAX_MODEL_NODES}."
        )
    nodes_by_tree = trees_df.toArrow().sort_by("tree_id")["nodes"].to_pylist()
    feature_indices = {
        None: LEAF,
        **{name: index for index, name in enumerate(features)},
    }
    unknown = {node["feature"] for nodes in nodes_by_tree for node in nodes} - set(
        feature_indices
    )
    if unknown:
        raise ValueError(
            f"The model at {path} uses the unknown features {sorted(unknown)}."
        )
    return tuple(
        Tree(
            feature=[feature_indices[node["feature"]] for node in nodes],
            threshold=[node["threshold"] for node in nodes],
            left=[node["left_node"] for node in nodes],
            right=[node["right_node"] for node in nodes],
            value=[node["leaf_value"] for node in nodes],
        )
        for nodes in nodes_by_tree
    )
