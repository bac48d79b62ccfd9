"""Generate near-duplicate candidates with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree assigns a text a label of eight one-byte MinHash digits. A tree is stored as a sorted list
of labels, equivalent to a prefix trie: texts under the same node are adjacent, and two texts with
Jaccard similarity ``s`` share a ``d``-digit prefix with probability ``s ** d``. Only adjacent texts
are linked, so the edge count is linear in the size of a node rather than quadratic.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    run_starts_and_sizes,
    mix64,
)
from tallycast.llm.exchange import map_reduce, materialize_and_free

DEPTH = 8
LEAF_BYTES = 26


@dataclass(frozen=True)
class Forest:
    """An LSH forest that finds pairs at or above ``threshold`` with probability >= ``recall``."""

    threshold: float = 0.8
    recall: float = 0.9999
    n_trees: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        if self.recall_at([1] * self.n_trees) < self.recall:
            raise ValueError(
                f"{self.n_trees} trees cannot reach a recall of {self.recall}."
            )

    def recall_at(self, depths: Iterable[int]) -> float:
        """Return the probability that a pair at the threshold matches in any tree at ``depths``."""
        return 1 - math.prod(1 - self.threshold**depth for depth in depths)

    @property
    def shortest(self) -> int:
        """The minimum prefix length: one below the largest uniform depth that meets the recall."""
        depths = range(1, DEPTH + 1)
        valid_depths = (
            d for d in depths if self.recall_at([d] * self.n_trees) >= self.recall
        )
        return max(max(valid_depths) - 1, 1)

    def labels(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute the MinHash digits for all trees, one row per text.

        Text ``i`` has ``counts[i]`` shingle hashes.
        """
        values = shingles.astype(np.uint32) | 1
        starts = sizes_to_offsets(counts[counts > 0])[:-1]
        multipliers = (
            mix64(np.arange(1, self.n_trees * DEPTH + 1)).astype(np.uint32) | 1
        )
        permuted = np.empty_like(values)
        minhashes = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
        digits = np.zeros((len(counts), len(multipliers)), np.uint8)
        digits[counts > 0] = mix64(np.array(minhashes)).astype(np.uint8).T
        return digits

    def shorten(
        self, edge_counts: Mapping[tuple[int, int], int], n_texts: int
    ) -> list[int]:
        """Shorten the match prefixes, one digit of one tree at a time, until the recall is met.

        ``edge_counts`` maps each (tree, depth) to the number of matches it adds. A tree whose
        leading digits come from common boilerplate adds many and is shortened last. Counts are
        bucketed coarsely so that no single pair can bias the selection against itself.
        """
        depths = [DEPTH] * self.n_trees
        min_depth = self.shortest

        def cost(tree: int) -> tuple[int, int]:
            scaled_count = edge_counts.get((tree, depths[tree] - 1), 0) // (
                100 + n_texts // 1000
            )
            return scaled_count.bit_length(), -depths[tree]

        while self.recall_at(depths) < self.recall:
            depths[
                min(
                    (t for t, depth in enumerate(depths) if depth > min_depth), key=cost
                )
            ] -= 1
        return depths


def candidate_edges(texts: DataFrame, forest: Forest) -> DataFrame:
    """Return ``doc_id`` edges (``left``, ``right``) connecting texts with matching ``labels``."""
    n_texts = texts.count()
    min_depth = forest.shortest
    edges = map_reduce(
        texts.select("doc_id", "labels").sortWithinPartitions("doc_id"),
        lambda batches: _emit_leaves(batches, forest.n_trees, min_depth),
        lambda leaves: _link_leaves(leaves, min_depth),
        "tree bigint, depth bigint, left bigint, right bigint",
        n_texts * forest.n_trees * LEAF_BYTES,
        combine=_combine_duplicate_leaves,
    )
    edges = materialize_and_free(edges, "branches")
    edge_counts = edges.groupBy("tree", "depth").count().collect()
    depths = forest.shorten(
        {(tree, depth): n for tree, depth, n in edge_counts}, n_texts
    )
    required_depth = F.get(F.lit(depths), F.col("tree").cast("int"))
    return edges.filter(F.col("depth") >= required_depth).select("left", "right")


def _emit_leaves(
    batches: Iterable[pa.RecordBatch], n_trees: int, min_depth: int
) -> Iterator[pa.Table]:
    """Emit one leaf per text and tree, keyed by the tree and its ``min_depth``-digit prefix."""
    for batch in batches:
        labels = np.frombuffer(b"".join(batch["labels"].to_pylist()), ">u8").astype(
            np.uint64
        )
        trees = np.tile(np.arange(n_trees, dtype=np.int16), len(batch))
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), n_trees)
        keys = mix64(mix64(trees) + (labels >> 8 * (DEPTH - min_depth)))
        yield pa.table(
            dict(key=keys, tree=trees, label=labels, doc_id=doc_ids, twin=doc_ids)
        )


def _sort_in_trie_order(leaves: pa.Table) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the columns and the indices of rows not marked as duplicates, by tree and label."""
    columns = {name: leaves[name].to_numpy().copy() for name in leaves.column_names}
    rows = np.flatnonzero(columns["twin"] == columns["doc_id"])
    sort_keys = [columns[name][rows] for name in ("doc_id", "label", "tree")]
    return columns, rows[np.lexsort(sort_keys)]


def _combine_duplicate_leaves(leaves: pa.Table) -> pa.Table:
    """Send one representative leaf per (tree, label) to the trie.

    Duplicates reference it in ``twin`` and are rekeyed by ``doc_id`` to avoid shuffle skew.
    """
    columns, rows = _sort_in_trie_order(leaves)
    is_run_start = run_start_mask(columns["tree"][rows], columns["label"][rows])
    starts, sizes = run_starts_and_sizes(is_run_start)
    columns["twin"][rows] = np.repeat(columns["doc_id"][rows[starts]], sizes)
    columns["key"][rows[~is_run_start]] = mix64(columns["doc_id"][rows[~is_run_start]])
    return pa.table(columns)


def _link_leaves(leaves: pa.Table, min_depth: int) -> pa.Table:
    """Link each leaf to its representative or predecessor, recording their common prefix length."""
    columns, rows = _sort_in_trie_order(leaves)
    tree, label, doc_id, left_id = (
        columns[name] for name in ("tree", "label", "doc_id", "twin")
    )
    depth = np.where(left_id == doc_id, 0, DEPTH)
    prev, curr = rows[:-1], rows[1:]
    label_xor = label[prev] ^ label[curr]
    prefix_len = sum(
        (label_xor >> 8 * n_dropped == 0).astype(int) for n_dropped in range(DEPTH)
    )
    depth[curr], left_id[curr] = prefix_len * (tree[prev] == tree[curr]), doc_id[prev]
    edges = {
        "tree": tree.astype(np.int64),
        "depth": depth,
        "left": left_id,
        "right": doc_id,
    }
    return pa.table(edges).filter(depth >= min_depth)
