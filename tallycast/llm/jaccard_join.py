"""Self-join a corpus on the Jaccard similarity of word shingles.

Exact duplicates are removed first. An LSH forest clusters the remaining texts into candidate
groups, and exact similarities are computed within each group, in tiles of bounded size. Pairs are
only materialized inside a tile, which emits per-text link counts and enough edges to preserve
connectivity.

Per-group aggregates are materialized before they are joined back. Both sides of the join are then
shuffled, which lets adaptive query execution split a skewed group across many tasks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.arrays import (
    run_start_mask,
    parent_indices,
    batch_slices,
    concat_ranges,
    run_starts_and_sizes,
)
from tallycast.llm.components import connected_components, local_roots
from tallycast.llm.crowds import split_oversized_groups
from tallycast.llm.documents import TEXT_KEY, join_on_text_key, select_keyed_texts
from tallycast.llm.exchange import materialize_and_free
from tallycast.llm.lsh_forest import Forest, candidate_edges
from tallycast.llm.shingles import Shingling, distinct_per_text
from tallycast.llm.texts import Texts, chunk_batches
from tallycast.partitioning import repartition_by_keys

# Approximate size limits for a block. Each tile compares two blocks.
BLOCK_TEXTS = 750
BLOCK_SHINGLES = 400_000
MAX_CELLS = 2_000_000
# Floating-point tolerance, so a similarity exactly at the threshold (e.g. 4/5) still matches.
SLACK = 1e-12


def similarity_join(
    docs: DataFrame, forest: Forest = Forest(), shingling: Shingling = Shingling()
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``forest.threshold``.

    Returns one row per ``doc_id``:

    - ``class_id``: the smallest id in its connected component, which may be its own;
    - ``n_links``: the number of other documents it is linked to, including exact duplicates;
    - ``n_copies``: the number of documents with identical text, including itself.

    There are no false positives, and a true link is missed with probability at most
    ``1 - forest.recall``. Null texts and texts without words have no links. Rows with a null id are
    dropped. Rows that share an id count as one document, whose text is chosen deterministically by
    content. Empty input produces an empty result.
    """
    return _assign_duplicate_classes(docs, forest, shingling).drop("text_crc")


def drop_near_duplicates(
    docs: DataFrame, forest: Forest = Forest(), shingling: Shingling = Shingling()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``similarity_join`` class.

    Columns are unchanged. Rows with a null id belong to no class and are kept.
    """
    classes = _assign_duplicate_classes(docs, forest, shingling)
    # Longer than any existing column name, so it cannot collide.
    flag_col = "leads_" + max(docs.columns, key=len)
    canonical = classes.filter(F.col("doc_id") == F.col("class_id"))
    canonical = canonical.select(*TEXT_KEY, F.lit(True).alias(flag_col))
    deduped = (
        join_on_text_key(docs, materialize_and_free(canonical, "leaders"))
        .filter(F.col(flag_col))
        .drop(flag_col)
    )
    id_counts = docs.groupBy("doc_id").count().filter(F.col("doc_id").isNotNull())
    if not id_counts.filter(F.col("count") > 1).isEmpty():
        deduped = deduped.dropDuplicates(["doc_id"])
    return deduped.union(docs.filter(F.col("doc_id").isNull()))


def _assign_duplicate_classes(
    docs: DataFrame, forest: Forest, shingling: Shingling
) -> DataFrame:
    texts = select_keyed_texts(docs).filter(F.col("doc_id").isNotNull())
    signatures = materialize_and_free(
        _compute_signatures(texts, forest, shingling), "signatures"
    )
    earliest = F.min(F.struct(*TEXT_KEY, "n_shingles", "labels")).alias("earliest")
    distinct_texts = (
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(earliest, F.count("*").alias("n_copies"))
        .select("digest", "n_copies", "earliest.*")
    )
    distinct_texts = materialize_and_free(distinct_texts, "distinct-texts")

    groups = connected_components(candidate_edges(distinct_texts, forest))
    candidates = (
        distinct_texts.drop("digest", "labels")
        .join(groups, "doc_id")
        .hint("shuffle_hash")
    )
    candidates = texts.join(candidates, list(TEXT_KEY)).dropDuplicates(list(TEXT_KEY))
    candidates = materialize_and_free(candidates, "candidates")
    candidates = split_oversized_groups(
        candidates, BLOCK_TEXTS, forest.threshold, shingling
    )
    links = _verify_candidates(candidates, forest.threshold, shingling).union(
        _core_links(candidates)
    )
    links = materialize_and_free(links, "links")

    classes = connected_components(links.select(F.col("doc_id").alias("left"), "right"))
    text_stats = (
        distinct_texts.join(classes, "doc_id", "left")
        .join(
            links.groupBy("doc_id").agg(F.sum("n_links").alias("n")), "doc_id", "left"
        )
        .select("digest", "n_copies", "n", F.coalesce("root", "doc_id").alias("root"))
    )
    n_copies = F.coalesce("n_copies", F.lit(1))
    return signatures.join(text_stats, "digest", "left").select(
        *TEXT_KEY,
        F.coalesce("root", "doc_id").alias("class_id"),
        (F.coalesce("n", F.lit(0)) + n_copies - 1).alias("n_links"),
        n_copies.alias("n_copies"),
    )


def _compute_signatures(
    texts: DataFrame, forest: Forest, shingling: Shingling
) -> DataFrame:
    """Return one row per id with its text digest, shingle count and LSH forest labels."""

    def add_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingles, counts = shingling.hashes(Texts.of(chunk["text"]))
            labels = pa.array(map(np.ndarray.tobytes, forest.labels(shingles, counts)))
            with_counts = chunk.drop_columns("text").append_column(
                "n_shingles", pa.array(counts)
            )
            yield with_counts.append_column("labels", labels)

    schema = "doc_id bigint, text_crc bigint, digest binary, n_shingles bigint, labels binary"
    signatures = texts.withColumn("digest", F.unhex(F.sha2("text", 256))).mapInArrow(
        add_signatures, schema
    )
    min_signature = F.min(F.struct(*signatures.columns[1:])).alias("chosen")
    return signatures.groupBy("doc_id").agg(min_signature).select("doc_id", "chosen.*")


def _core_links(candidates: DataFrame) -> DataFrame:
    """Count the links within each group's core without comparing texts."""
    core = candidates.filter(F.col("in_core"))
    totals = core.groupBy("root").agg(
        F.min("doc_id").alias("right"), F.sum("n_copies").alias("n")
    )
    joined = core.join(materialize_and_free(totals, "cores"), "root")
    return joined.select(
        "doc_id", "right", (F.col("n") - F.col("n_copies")).alias("n_links")
    )


def _verify_candidates(
    candidates: DataFrame, threshold: float, shingling: Shingling
) -> DataFrame:
    """Hash-partition each group into blocks and compare all block pairs except core-core pairs."""
    in_core = F.col("in_core")
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")

    def count_blocks(condition: Column) -> Column:
        n_texts = F.count_if(condition)
        n_shingles = F.sum(F.when(condition, F.col("n_shingles")))
        blocks_needed = F.greatest(n_texts / BLOCK_TEXTS, n_shingles / BLOCK_SHINGLES)
        return F.least(F.ceil(blocks_needed), n_texts)

    block_counts = count_blocks(~in_core).alias("n_outer"), count_blocks(in_core).alias(
        "n_inner"
    )
    id_hash = F.xxhash64("doc_id")
    block = F.when(in_core, n_outer + F.pmod(id_hash, n_inner)).otherwise(
        F.pmod(id_hash, n_outer)
    )
    n_paired_blocks = F.when(in_core, n_outer).otherwise(n_outer + n_inner)
    tile_rows = (
        candidates.join(
            materialize_and_free(
                candidates.groupBy("root").agg(*block_counts), "blocks"
            ),
            "root",
        )
        .filter(n_outer > 0)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select("root", "low", "high", "block", "doc_id", "n_copies", "text")
    )

    def compare_blocks(tile: pa.Table) -> pa.Table:
        similarity = _similarities(*shingling.codes(Texts.of(tile["text"])))
        doc_ids = tile["doc_id"].to_numpy()
        sides = (
            doc_ids if tile["low"][0] == tile["high"][0] else tile["block"].to_numpy()
        )
        adjacency = (similarity >= threshold - SLACK) & (sides[:, None] != sides)
        links = {
            "doc_id": doc_ids,
            "right": doc_ids[local_roots(len(tile), *np.nonzero(np.triu(adjacency)))],
            "n_links": adjacency @ tile["n_copies"].to_numpy(),
        }
        return pa.table(links).filter(adjacency.any(axis=1))

    tiles = repartition_by_keys(tile_rows, "root", "low", "high").groupBy(
        "root", "low", "high"
    )
    return tiles.applyInArrow(
        compare_blocks, "doc_id bigint, right bigint, n_links bigint"
    )


def _similarities(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity for each pair of different texts in a tile."""
    n = len(counts)
    codes, text_idx = distinct_per_text(codes, counts)
    run_starts, doc_freq = run_starts_and_sizes(run_start_mask(codes))
    intersections = np.zeros((n, n))

    # For shingles with a low document frequency, enumerating the pairs is cheapest.
    is_rare = (doc_freq > 1) & (doc_freq <= n // 32)
    starts = run_starts[is_rare]
    sizes = doc_freq[is_rare]
    for batch in batch_slices(sizes**2, MAX_CELLS):
        batch_starts = starts[batch]
        batch_sizes = sizes[batch]
        n_pairs = np.repeat(batch_sizes, batch_sizes)
        left = np.repeat(text_idx[concat_ranges(batch_starts, batch_sizes)], n_pairs)
        right = text_idx[concat_ranges(np.repeat(batch_starts, batch_sizes), n_pairs)]
        intersections += np.bincount(left * n + right, minlength=n * n).reshape(n, n)

    is_common = doc_freq > max(n // 32, 1)
    starts = run_starts[is_common]
    sizes = doc_freq[is_common]
    for batch in batch_slices(np.full(len(sizes), n), MAX_CELLS):
        incidence = np.zeros((len(sizes[batch]), n), np.float32)
        incidence[
            parent_indices(sizes[batch]),
            text_idx[concat_ranges(starts[batch], sizes[batch])],
        ] = 1
        intersections += incidence.T @ incidence

    sizes = np.bincount(text_idx, minlength=n)
    return intersections / (sizes[:, None] + sizes - intersections)
