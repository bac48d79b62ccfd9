"""A random forest of deep trees, trained on all rows of a DataFrame.

Rows are bootstrapped per tree and features are sampled per node. MLlib shuffles a histogram for
every node, which takes minutes for the millions of small nodes in such a forest. Following PLANET
(Panda et al. 2009), Spark aggregates histograms only for the top tree (``trunk``): the root and the
nodes with too many rows for one task. Each remaining node's rows are shuffled to a task that builds
its subtree (``crown``). Both phases use the same split rule, so the cutoff does not affect the model.

This shuffle needs a copy of the rows for each tree. Subtrees are therefore built in batches of a
few trees, and each batch's shuffle files are released before the next batch writes its own.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.models.arrays import apply_feature_udf
from tallycast.models.binning import Binning
from tallycast.models.blocks import Blocks
from tallycast.models.crowns import (
    NODE,
    SplitRule,
    traverse_tree,
    compute_row_statistics,
    get_rows_by_node,
)
from tallycast.models.growth import TreeLimits, compute_feature_importances
from tallycast.models.histograms import (
    BinnedRows,
    build_binned_blocks,
    compute_quantization_step,
)
from tallycast.models.trees import LEAF
from tallycast.session import create_local_dataframe
from tallycast.sources.tables import replace_table
from tallycast.storage.workspace import materialize, make_scratch_path

MAX_ROWS_PER_CROWN = 200_000
CROWN_ROWS_PER_TASK = 1_000_000
# Each task holds one histogram per top-tree node in a pass, at 6 KB per candidate feature.
NODES_PER_PASS = 1_500
# Total row budget across the trees in a batch; the minimum batch size takes precedence.
ROWS_PER_WAVE = 8_000_000
MIN_TREES_PER_WAVE = 4
# The forest is broadcast for scoring at 18 bytes per node. Settings allowing more are rejected.
MAX_FOREST_NODES = 25_000_000
_TREE_SCHEMA = "tree_id bigint, nodes binary"

# (tree ID, node ID)
_NodeKey = tuple[int, int]


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each split considers about sqrt(n_features) features."""

    n_trees: int = 300
    max_depth: int = 15
    min_leaf_rows: int = 2
    min_split_rows: int = 5
    max_bins: int = 255
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_trees * 2 ** (self.max_depth + 1) > MAX_FOREST_NODES:
            raise ValueError(
                f"These trees could have more than {MAX_FOREST_NODES} nodes in all."
            )

    @property
    def limits(self) -> TreeLimits:
        """The size limits applied to each tree."""
        return TreeLimits(self.max_depth, None, self.min_leaf_rows, self.min_split_rows)


@dataclass(frozen=True)
class Forest:
    """A random forest model that averages tree predictions. ``table`` has one row per tree."""

    kind: ClassVar[str] = "forest"

    features: tuple[str, ...]
    table: DataFrame
    settings: dict

    @cached_property
    def trees(self) -> tuple[np.ndarray, ...]:
        """The node array of each tree, ordered by tree ID."""
        serialized_trees = self.table.toArrow().sort_by("tree_id")["nodes"].to_pylist()
        return tuple(np.frombuffer(nodes, NODE) for nodes in serialized_trees)

    @property
    def importances(self) -> dict[str, float]:
        """Each feature's fraction of the total squared error reduction across all splits."""
        feature_indices = np.arange(len(self.features))

        def sum_gains_by_feature(tree: np.ndarray) -> bytes:
            totals = np.bincount(
                np.maximum(tree["feature"], 0), tree["gain"], len(feature_indices)
            )
            return totals.astype(float).tobytes()

        tree_gains = map(np.frombuffer, self._collect(sum_gains_by_feature))
        return compute_feature_importances(
            self.features, [(feature_indices, totals) for totals in tree_gains]
        )

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        """Add predictions as the ``output`` column. Features are matched by name."""
        broadcast_trees = df.sparkSession.sparkContext.broadcast(self._scoring_trees)

        def predict_batch(matrix: np.ndarray) -> np.ndarray:
            predictions = np.array(
                [predict_tree(tree, matrix) for tree in broadcast_trees.value]
            )
            # Clip so rounding error cannot push the mean outside the range of the predictions.
            return predictions.mean(axis=0).clip(
                predictions.min(axis=0), predictions.max(axis=0)
            )

        return df.withColumn(output, apply_feature_udf(predict_batch, self.features))

    def write(self, spark: SparkSession, folder: str) -> dict:
        """Save the trees as a table under ``folder`` and return the metadata ``read`` needs."""
        replace_table(self.table, f"{folder}/trees")
        return {"node_fields": NODE.names}

    @classmethod
    def read(cls, spark: SparkSession, folder: str, card: dict) -> "Forest":
        """Load a saved forest, materializing a copy that stays valid if ``folder`` is overwritten."""
        if card.get("node_fields") != list(NODE.names):
            raise ValueError(
                f"The forest at {folder} has an older layout; train it again."
            )
        trees_df = spark.read.schema(_TREE_SCHEMA).parquet(f"{folder}/trees")
        settings = ForestSettings(**card["settings"])
        return cls(
            tuple(card["features"]), materialize(trees_df, "forest"), asdict(settings)
        )

    @cached_property
    def _scoring_trees(self) -> tuple[np.ndarray, ...]:
        return tuple(map(_deserialize_tree, self._collect(_serialize_tree)))

    def _collect(self, transform: Callable[[np.ndarray], bytes]) -> list[bytes]:
        """Apply ``transform`` to each tree on the executors and collect results in tree ID order."""

        @F.arrow_udf("binary")
        def transform_trees(trees: pa.Array) -> pa.Array:
            results = [
                transform(np.frombuffer(nodes, NODE)) for nodes in trees.to_pylist()
            ]
            return pa.array(results, pa.binary())

        results_df = self.table.select(
            "tree_id", transform_trees("nodes").alias("part")
        )
        return results_df.toArrow().sort_by("tree_id")["part"].to_pylist()


def predict_tree(tree: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return a single tree's prediction for each row."""
    return tree["number"][np.searchsorted(tree["node"], traverse_tree(tree, matrix))]


def fit_forest(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    key_cols: Sequence[str],
    settings: ForestSettings,
) -> Forest:
    """Fit a random forest. The model is independent of row order and partitioning.

    ``train`` is scanned several times, so materialize it if it is expensive to compute.
    """
    n_rows, label_abs_sum = train.agg(F.count("*"), F.sum(F.abs(label))).first()
    if not n_rows:
        raise ValueError("There are no training rows.")
    spark = train.sparkSession
    binning = Binning.fit(train, features, settings.max_bins)
    rule = SplitRule(settings.limits, len(features), settings.seed)
    quantum = compute_quantization_step(label_abs_sum)
    row_hash = F.xxhash64(*key_cols)
    path = make_scratch_path(spark, "crowns")
    batch_size = max(MIN_TREES_PER_WAVE, ROWS_PER_WAVE // n_rows)
    with build_binned_blocks(
        train, n_rows, binning, label, [], row_hash, F.lit(False)
    ) as blocks:
        trainer = _ForestTrainer(spark, blocks, rule, quantum, settings.n_trees)
        trainer.grow_trunks().write.parquet(path)
        for start in range(0, settings.n_trees, batch_size):
            trainer.append_crowns(range(start, start + batch_size), path)
    parts_by_tree = spark.read.schema(_TREE_SCHEMA).parquet(path).groupBy("tree_id")
    trees_df = parts_by_tree.applyInArrow(
        lambda tree: _assemble_tree(tree, binning, quantum), _TREE_SCHEMA
    )
    return Forest(tuple(features), materialize(trees_df, "forest"), asdict(settings))


class _ForestTrainer:
    """Runs the Spark jobs that train a forest.

    Thresholds remain bin indices and labels remain quantized until ``_assemble_tree``.
    """

    def __init__(
        self,
        spark: SparkSession,
        blocks: Blocks[BinnedRows],
        rule: SplitRule,
        quantum: float,
        n_trees: int,
    ):
        self._spark = spark
        self._blocks = blocks
        self._rule = rule
        self._quantum = quantum
        self._cores = spark.sparkContext.defaultParallelism
        self._trunks = {tree_id: np.zeros(0, NODE) for tree_id in range(n_trees)}
        self._crown_sizes: dict[_NodeKey, float] = {}

    def grow_trunks(self) -> DataFrame:
        """Split the large nodes of all trees breadth-first and return one row per top tree."""
        queue = [(tree_id, 1) for tree_id in self._trunks]
        while queue:
            node_batch = self._work(queue[:NODES_PER_PASS])
            queue = queue[NODES_PER_PASS:]
            with self._blocks.grouped(node_batch.count, self._cores) as histograms:
                splits = sorted(histograms.map(node_batch.split).collect())
            for tree_id, node_id, record, child_counts in splits:
                self._trunks[tree_id] = np.append(
                    self._trunks[tree_id], np.frombuffer(record, NODE)
                )
                for child_id, n_rows in enumerate(child_counts, 2 * node_id):
                    if n_rows > MAX_ROWS_PER_CROWN:
                        queue.append((tree_id, child_id))
                    else:
                        self._crown_sizes[tree_id, child_id] = n_rows
        top_trees = [
            (tree_id, top_tree.tobytes()) for tree_id, top_tree in self._trunks.items()
        ]
        return create_local_dataframe(self._spark, top_trees, _TREE_SCHEMA)

    def append_crowns(self, trees: range, path: str) -> None:
        """Build the remaining subtrees of ``trees`` and append one row per subtree to ``path``."""
        sizes = {
            node_key: n_rows
            for node_key, n_rows in self._crown_sizes.items()
            if node_key[0] in trees
        }
        if not sizes:
            return
        # Subtrees are assigned to tasks round-robin, so sorting by size balances the load.
        node_batch = self._work(sorted(sizes, key=sizes.get))
        n_tasks = self._cores * math.ceil(
            sum(sizes.values()) / CROWN_ROWS_PER_TASK / self._cores
        )
        with self._blocks.grouped(node_batch.deal, n_tasks) as samples:
            subtrees_df = self._spark.createDataFrame(
                samples.map(node_batch.grow), _TREE_SCHEMA
            )
            subtrees_df.write.mode("append").parquet(path)

    def _work(self, node_keys: Sequence[_NodeKey]) -> "_NodeWork":
        top_trees = {tree_id: self._trunks[tree_id] for tree_id, _ in node_keys}
        return _NodeWork(self._rule, self._quantum, top_trees, node_keys)


class _NodeWork:
    """Map and reduce functions for a batch of nodes. Shuffle keys index into ``node_keys``."""

    def __init__(
        self,
        rule: SplitRule,
        quantum: float,
        top_trees: Mapping[int, np.ndarray],
        node_keys: Sequence[_NodeKey],
    ):
        self._rule = rule
        self._quantum = quantum
        self._trunks = top_trees
        self._sites = node_keys
        self._n_cells = rule.n_tried << 8
        self._keys: dict[int, dict[int, int]] = defaultdict(dict)
        for key, (tree_id, node_id) in enumerate(node_keys):
            self._keys[tree_id][node_id] = key

    def count(self, blocks: Iterable[BinnedRows]) -> Iterator[tuple[int, tuple]]:
        """Yield each node's partial histogram over a task's blocks, as non-empty cells and sums."""
        candidate_features, totals = {}, {}
        for tree_id, keys in self._keys.items():
            candidate_features[tree_id] = self._rule.tried(
                tree_id, np.array(list(keys))
            )
            totals[tree_id] = np.zeros((3, len(keys) * self._n_cells), np.int64)
        for block in blocks:
            label = self._in_quanta(block["label"])
            for tree_id, weight, rows_by_node in self._samples(block):
                rows = np.concatenate(rows_by_node)
                node_idx = np.arange(len(rows_by_node)).repeat(
                    [len(node_rows) for node_rows in rows_by_node]
                )
                sample = (
                    block["bins"],
                    rows,
                    node_idx,
                    compute_row_statistics(weight[rows], label[rows]),
                )
                cells, sums = self._rule.histograms(
                    candidate_features[tree_id], *sample
                )
                totals[tree_id][:, cells] += sums
        for tree_id, keys in self._keys.items():
            for key, sums in zip(
                keys.values(), np.hsplit(totals.pop(tree_id), len(keys))
            ):
                if len(cells := np.flatnonzero(sums[0])):
                    yield key, (cells.astype(np.int32), sums.take(cells, axis=1))

    def split(
        self, group: tuple[int, list[tuple]]
    ) -> tuple[int, int, bytes, list[float]]:
        """Merge a node's partial histograms and find its best split.

        Return the tree ID, node ID, serialized node record and child row counts.
        """
        key, partial_histograms = group
        (tree_id, node_id), total = self._sites[key], np.zeros(
            (3, self._n_cells), np.int64
        )
        for cells, sums in partial_histograms:
            total[:, cells] += sums
        cells = np.flatnonzero(total[0])
        record, child_counts = self._rule.split(
            tree_id, np.array([node_id]), cells, total[:, cells]
        )
        return (
            tree_id,
            node_id,
            record.tobytes(),
            child_counts[:, record["feature"] != LEAF].ravel().tolist(),
        )

    def deal(self, blocks: Iterable[BinnedRows]) -> Iterator[tuple[int, tuple]]:
        """Yield the bins, weights and labels of the rows routed to each node, block by block."""
        for block in blocks:
            for tree_id, weight, rows_by_node in self._samples(block):
                columns = block["bins"], weight, block["label"]
                for key, rows in zip(self._keys[tree_id].values(), rows_by_node):
                    if len(rows):
                        yield key, tuple(
                            column.take(rows, axis=-1) for column in columns
                        )

    def grow(self, group: tuple[int, list[tuple]]) -> tuple[int, bytes]:
        """Build a subtree from all of a node's rows and return the tree ID and serialized nodes."""
        key, chunks = group
        (tree_id, root_id), (bins, weight, label) = self._sites[key], map(
            np.hstack, zip(*chunks)
        )
        row_stats = compute_row_statistics(weight, self._in_quanta(label))
        return (
            tree_id,
            self._rule.crown(
                tree_id, root_id, np.ascontiguousarray(bins), row_stats
            ).tobytes(),
        )

    def _in_quanta(self, label: np.ndarray) -> np.ndarray:
        return np.rint(label.astype(float) / self._quantum)

    def _samples(
        self, block: BinnedRows
    ) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
        """Yield each tree's ID, bootstrap weights and sampled row indices grouped by node."""
        for tree_id, keys in self._keys.items():
            weight = self._rule.bootstrap(tree_id, block["row_hash"])
            sampled_rows = np.flatnonzero(weight > 0)
            yield tree_id, weight, get_rows_by_node(
                self._trunks[tree_id], list(keys), block["bins"], sampled_rows
            )


def _serialize_tree(tree: np.ndarray) -> bytes:
    """Compress the fields needed for scoring. Node IDs can be recovered from the leaf positions."""
    return zlib.compress(tree["number"].tobytes() + tree["feature"].tobytes(), 1)


def _deserialize_tree(packed: bytes) -> np.ndarray:
    """Reconstruct a tree from the output of ``_serialize_tree``, with all gains set to 0."""
    buffer = zlib.decompress(packed)
    tree = np.zeros(
        len(buffer) // (NODE["number"].itemsize + NODE["feature"].itemsize), NODE
    )
    tree["number"] = np.frombuffer(buffer, NODE["number"], len(tree))
    tree["feature"] = np.frombuffer(
        buffer, NODE["feature"], offset=tree["number"].nbytes
    )
    remaining, node_ids = tree, np.array([1])
    while len(remaining):
        level, remaining = np.split(remaining, [len(node_ids)])
        level["node"] = node_ids
        node_ids = (2 * node_ids[level["feature"] != LEAF, None] + [0, 1]).ravel()
    return tree


def _assemble_tree(parts: pa.Table, binning: Binning, quantum: float) -> pa.Table:
    """Merge a top tree with its subtrees and restore the original feature and label units."""
    tree = np.frombuffer(b"".join(parts["nodes"].to_pylist()), NODE)
    tree = tree.take(np.argsort(tree["node"]))
    tree["gain"] = tree["gain"].astype(float) * quantum**2
    tree["number"][tree["feature"] == LEAF] *= quantum
    for feature, thresholds in enumerate(binning.thresholds):
        uses_feature = tree["feature"] == feature
        tree["number"][uses_feature] = thresholds[
            tree["number"][uses_feature].astype(int)
        ]
    return pa.table({"tree_id": parts["tree_id"][:1], "nodes": [tree.tobytes()]})
