"""Two exact optimisations for candidate groups that are too large for pairwise comparison.

An oversized group usually consists of either dissimilar texts connected by shared boilerplate, or
many near-duplicates of one template. Shingle frequencies are used to split the first kind and to
confirm most matches in the second, both at a cost linear in the text size.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycast.llm.components import connected_components
from tallycast.llm.exchange import materialize_and_free
from tallycast.llm.shingles import Shingling, distinct_per_text
from tallycast.llm.texts import Texts, chunk_batches

# Keeps both bounds conservative under floating-point rounding.
MARGIN = 1e-6
_SHINGLE_KEY = ["root", "n_texts", "shingle"]


def split_oversized_groups(
    members: DataFrame, max_texts: int, threshold: float, shingling: Shingling
) -> DataFrame:
    """Split ``root`` groups larger than ``max_texts``, then flag the cores of any still oversized.

    Near-duplicates always stay in the same group. Within a group, all texts flagged ``in_core`` are
    near-duplicates of each other.
    """
    members = members.withColumn("in_core", F.lit(False))
    for column, recompute in (
        ("root", _regroup_by_prefix_filter),
        ("in_core", _mark_cores),
    ):
        group_sizes = members.groupBy("root").agg(F.count("*").alias("n_texts"))
        oversized = materialize_and_free(
            group_sizes.filter(F.col("n_texts") > max_texts), "crowds"
        )
        if oversized.isEmpty():
            break
        affected = members.join(oversized, "root")
        unaffected = members.join(oversized, "root", "left_anti")
        shingles = materialize_and_free(
            _explode_shingles(affected, shingling), "shingles"
        )
        counts = materialize_and_free(
            shingles.groupBy(_SHINGLE_KEY).count(), "shingle-counts"
        )
        updates = materialize_and_free(
            recompute(shingles, counts, threshold), "revised"
        )
        affected = members.drop(column).join(updates, "doc_id")
        members = materialize_and_free(unaffected.unionByName(affected), "candidates")
    return members


def _explode_shingles(members: DataFrame, shingling: Shingling) -> DataFrame:
    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            hashes, row_indices = distinct_per_text(
                *shingling.hashes(Texts.of(chunk["text"]))
            )
            ids = {
                name: chunk[name].take(row_indices)
                for name in ("root", "n_texts", "doc_id")
            }
            sizes = np.bincount(row_indices)[row_indices]
            yield pa.record_batch(
                {**ids, "shingle": hashes.view(np.int64), "size": sizes}
            )

    schema = "root bigint, n_texts bigint, doc_id bigint, shingle bigint, size bigint"
    return members.select("root", "n_texts", "doc_id", "text").mapInArrow(
        explode, schema
    )


def _regroup_by_prefix_filter(
    shingles: DataFrame, counts: DataFrame, threshold: float
) -> DataFrame:
    """Group texts that share a rare shingle, using the prefix filter of Chaudhuri et al. (2006).

    With shingles sorted by ascending frequency, two near-duplicates always share one of their first
    ``(1 - threshold) * size + 1`` shingles. Texts that share only boilerplate do not.
    """
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("count", "shingle"))
    prefixes = (
        shingles.join(counts, _SHINGLE_KEY)
        .withColumn("place", rank)
        .filter(F.col("place") <= F.col("size") * (1 - threshold) + 1 + MARGIN)
        .filter(F.col("count") > 1)
        .select(*_SHINGLE_KEY, F.col("doc_id").alias("left"))
    )
    prefixes = materialize_and_free(prefixes, "rare-shingles")
    min_ids = prefixes.groupBy(_SHINGLE_KEY).agg(F.min("left").alias("right"))
    return connected_components(
        prefixes.join(materialize_and_free(min_ids, "firsts"), _SHINGLE_KEY)
    )


def _mark_cores(shingles: DataFrame, counts: DataFrame, threshold: float) -> DataFrame:
    """Flag texts similar enough to their group's template to guarantee that they match each other.

    The template is the ``t`` shingles present in more than half of the group. Two texts containing
    ``a`` and ``b`` of them share at least ``a + b - t``. This bound splits into ``a - t / 2`` and
    ``b - t / 2``, so each text can be checked independently.
    """
    template = counts.filter(2 * F.col("count") > F.col("n_texts"))
    template_sizes = template.groupBy("root").agg(F.count("*").alias("n_template"))
    overlap_term = F.col("n_shared") - F.coalesce("n_template", F.lit(0)) / 2
    in_core = (1 + threshold) * overlap_term >= threshold * F.col("size") + MARGIN
    return (
        shingles.join(template, _SHINGLE_KEY, "left")
        .groupBy("root", "doc_id", "size")
        .agg(F.count("count").alias("n_shared"))
        .join(materialize_and_free(template_sizes, "template-sizes"), "root", "left")
        .select("doc_id", in_core.alias("in_core"))
    )
