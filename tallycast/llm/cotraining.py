"""A semi-supervised document quality classifier based on co-training.

Following Blum and Mitchell (1998), one classifier uses only a document's text and another only its
metadata. In each round (exchange), both score every unlabelled document, and confident predictions
from one become pseudo-labels for the other. Each view is calibrated on held-out labelled rows, so a
weak view is rarely confident and contributes little to the combined score.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycast.llm.labels import (
    sample_balanced_examples,
    clean_labels,
    class_prior_weights,
)
from tallycast.llm.logistic import Logistic, fit_logistic, sigmoid
from tallycast.llm.quality_views import extract_view_features, view_matrices
from tallycast.storage.workspace import materialize

CONTENT, METADATA = VIEWS = (0, 1)
PENALTIES = (0.02, 5.0)
CALIBRATION_STRIDE = 4
N_SAMPLING_BUCKETS = 256


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters.

    Training uses at most ``max_labelled + 2 * n_exchanges * per_exchange`` rows.
    """

    metadata: Sequence[str] = ("source", "lang", "n_chars")
    max_labelled: int = 10_000
    n_exchanges: int = 3
    per_exchange: int = 500
    confidence: float = 0.9
    pseudo_label_weight: float = 0.2


@dataclass(frozen=True)
class QualityModel:
    """The calibrated classifier for each view and the number of pseudo-labels it received."""

    metadata: Sequence[str]
    views: tuple[Logistic, ...]
    prior_logit: float
    n_taught: tuple[int, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, using the same output schema as ``classify_quality``."""
        return _score(extract_view_features(docs, self.metadata), self)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> tuple[QualityModel, DataFrame]:
    """Train on ``labels`` (``doc_id``, ``quality`` of 0 or 1) and score every row of ``docs``.

    Returns the model and a DataFrame with ``doc_id``, the calibrated ``content_score`` and
    ``metadata_score``, the combined ``score``, and ``kept`` (true when ``score`` is at least 0.5).

    Null text is treated as empty and null metadata as a distinct value. Rows with null or duplicate
    ids are scored normally, but each id is used for training at most once. Null labels are ignored
    and conflicting labels resolve to 1. With no labels every score is 0.5; with no documents the
    result is empty.
    """
    features = materialize(
        extract_view_features(docs, settings.metadata), "quality-views"
    )
    model = _cotrain(features, clean_labels(labels, "quality"), settings)
    return model, _score(features, model)


def _cotrain(
    features: DataFrame, labels_df: DataFrame, settings: CoTrainingSettings
) -> QualityModel:
    sampled_labels, class_sizes = sample_balanced_examples(
        labels_df, settings.max_labelled
    )
    examples = _deduplicate_by_id(features.join(sampled_labels, "doc_id")).toArrow()
    examples = examples.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    labels = examples["label"].to_numpy()
    matrices = view_matrices(examples)
    weights = class_prior_weights(labels, class_sizes)
    prior = (weights @ labels + 0.5) / (weights.sum() + 1)
    holdout = np.arange(len(labels)) % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
    train_sets = [
        [(matrix[~holdout], labels[~holdout], weights[~holdout])] for matrix in matrices
    ]

    def fit_view(view: int) -> Logistic:
        raw = fit_logistic(
            *map(np.concatenate, zip(*train_sets[view])), PENALTIES[view]
        )
        # Fit Platt scaling as a correction to the raw logits, so a small holdout has little effect.
        logits = raw.logits(matrices[view][holdout])
        platt = fit_logistic(
            logits[:, None], labels[holdout], weights[holdout], 1.0, offsets=logits
        )
        scale = max(1 + platt.slopes[0], 0)
        return Logistic(raw.slopes * scale, raw.intercept * scale + platt.intercept)

    views = tuple(map(fit_view, VIEWS))
    used_ids = np.zeros(0, np.int64)
    unlabelled = features.filter(F.col("doc_id").isNotNull()).join(
        labels_df, "doc_id", "left_anti"
    )
    pool = materialize(_deduplicate_by_id(unlabelled), "unlabelled")
    quotas = [
        round(settings.per_exchange * fraction) for fraction in (1 - prior, prior)
    ]
    for _ in range(settings.n_exchanges):
        sampled = _sample_pseudo_labels(
            pool, views, used_ids, quotas, settings.confidence
        )
        if not len(sampled):
            break
        for teacher, student in ((CONTENT, METADATA), (METADATA, CONTENT)):
            rows = sampled.filter(sampled["teacher"].to_numpy() == teacher)
            # Cap the weight so one round never outweighs the true labels, however few there are.
            weight = settings.pseudo_label_weight * min(
                1, len(labels) / max(len(rows), 1)
            )
            pseudo_labels = rows["label"].to_numpy()
            train_sets[student].append(
                (
                    view_matrices(rows)[student],
                    pseudo_labels,
                    0 * pseudo_labels + weight,
                )
            )
        views = tuple(map(fit_view, VIEWS))
        used_ids = np.append(used_ids, sampled["doc_id"].to_numpy())
    n_pseudo_labels = tuple(
        sum(len(targets) for _, targets, _ in batches[1:]) for batches in train_sets
    )
    return QualityModel(
        settings.metadata, views, float(np.log(prior / (1 - prior))), n_pseudo_labels
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    min_row = F.min(F.struct(*df.drop("doc_id").columns)).alias("chosen")
    return df.groupBy("doc_id").agg(min_row).select("doc_id", "chosen.*")


def _sample_pseudo_labels(
    pool: DataFrame,
    views: Sequence[Logistic],
    used_ids: np.ndarray,
    quotas: list[int],
    threshold: float,
) -> pa.Table:
    """Sample confident predictions by id hash, up to a quota per view and class.

    Taking only the most confident predictions would fill the quota with duplicates of one text.
    """

    def select_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(
                ~np.isin(batch["doc_id"].to_numpy(), used_ids)
            ).sort_by("lot")
            for teacher, matrix in enumerate(view_matrices(batch)):
                positive_prob = sigmoid(views[teacher].logits(matrix))
                for label, confidence in enumerate((1 - positive_prob, positive_prob)):
                    rows = batch.take(
                        np.flatnonzero(confidence >= threshold)[: quotas[label]]
                    )
                    rows = rows.append_column("teacher", pa.repeat(teacher, len(rows)))
                    yield rows.append_column("label", pa.repeat(label, len(rows)))

    hashed_pool = pool.withColumn("lot", F.xxhash64("doc_id"))
    schema = f"{hashed_pool.schema.toDDL()}, teacher bigint, label bigint"
    candidates = hashed_pool.mapInArrow(select_candidates, schema)
    quota = F.when(F.col("label") == 0, quotas[0]).otherwise(quotas[1])
    # Two-stage top-k: filter within hash buckets first to keep the final window partitions small.
    for bucket_cols in ([F.pmod("lot", N_SAMPLING_BUCKETS)], []):
        rank = F.row_number().over(
            Window.partitionBy("teacher", "label", *bucket_cols).orderBy("lot")
        )
        candidates = candidates.withColumn("place", rank).filter(
            F.col("place") <= quota
        )
    return candidates.toArrow().sort_by("lot")


def _score(features: DataFrame, model: QualityModel) -> DataFrame:
    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content_logits, metadata_logits = map(
                Logistic.logits, model.views, view_matrices(batch)
            )
            # Logits of independent views add up. Both include the prior, so subtract it once.
            scores = {
                "score": sigmoid(content_logits + metadata_logits - model.prior_logit),
                "content_score": sigmoid(content_logits),
                "metadata_score": sigmoid(metadata_logits),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **scores})

    schema = "doc_id bigint, score double, content_score double, metadata_score double"
    return features.mapInArrow(score_batches, schema).withColumn(
        "kept", F.col("score") >= 0.5
    )
