"""Build a bounded sample of labelled documents for training the classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.storage.workspace import materialize


def is_held_out(doc_id: Column, n_folds: int = 5) -> Column:
    """Flag one in ``n_folds`` documents as test data, consistently across runs and engines."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % n_folds == 0, F.lit(False))


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, keeping only 0 and 1 and resolving conflicts to 1."""
    typed = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
    )
    valid = typed.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    return materialize(
        valid.groupBy("doc_id").agg(F.max("label").alias("label")), "labels"
    )


def sample_balanced_examples(
    labels: DataFrame, max_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Sample up to ``max_rows // 2`` rows per class.

    Returns the sample, with a broadcast hint, and the class sizes before sampling.
    """
    sizes = dict(labels.groupBy("label").count().collect())
    negative, positive = (
        labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows // 2)
        for label in (0, 1)
    )
    return F.broadcast(negative.union(positive)), np.array(
        [sizes.get(0, 0), sizes.get(1, 0)]
    )


def class_prior_weights(labels: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return sample weights with mean 1 that restore the class priors of the full labelled set."""
    priors = class_sizes / max(class_sizes.sum(), 1)
    return (priors * len(labels) / np.maximum(np.bincount(labels, minlength=2), 1))[
        labels
    ]
