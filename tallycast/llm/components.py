"""Distributed connected components for graphs whose edges may not fit in a single task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.storage.workspace import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``doc_id`` to its ``root``, the smallest id in its connected component.

    Only nodes with an edge (``left``, ``right``) to a different node are returned.

    Each iteration contracts every partition's edges to stars, then points each node at its
    grandparent (pointer jumping). Edges are partitioned by their larger endpoint to avoid skew from
    large stars. Converges once every node points directly at a single root, which takes about
    log(diameter) iterations.
    """
    endpoints = F.greatest("left", "right").alias("doc_id"), F.least(
        "left", "right"
    ).alias("root")
    links = edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
    links = materialize(links, "edges")
    while True:
        n_partitions = links.count() // edges_per_task + 1
        grouped = links.withColumn(
            "share", F.pmod(F.xxhash64("doc_id"), n_partitions)
        ).groupBy("share")
        links = materialize(
            grouped.applyInArrow(_contract_to_stars, "doc_id bigint, root bigint"),
            "stars",
        )
        if n_partitions == 1:
            break
        parents = links.groupBy(F.col("doc_id").alias("root")).agg(
            F.min("root").alias("above"), F.max("root").alias("highest")
        )
        multi_parent = parents.filter(F.col("above") != F.col("highest")).select("root")
        if multi_parent.union(
            links.select("root").intersect(parents.select("root"))
        ).isEmpty():
            break
        compressed = links.join(parents, "root", "left")
        compressed = compressed.select(
            "doc_id", F.coalesce("above", "root").alias("root")
        )
        links = materialize(compressed.distinct(), "edges")
    return links.union(links.select(F.col("root").alias("doc_id"), "root")).distinct()


def local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node connected to each of nodes 0 to ``n_nodes - 1``, in memory."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _contract_to_stars(links: pa.Table) -> pa.Table:
    endpoints = np.append(links["doc_id"].to_numpy(), links["root"].to_numpy())
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[local_roots(len(nodes), *node_indices.reshape(2, -1))]
    return pa.table({"doc_id": nodes, "root": roots}).filter(nodes != roots)
