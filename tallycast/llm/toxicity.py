"""Toxic word tagging with a conditional random field (CRF), and document-level scoring.

The CRF is trained on token labels, which annotators can supply as spans. If only document labels
are available, ``marker_words`` derives token labels from them. Word marginals are aggregated per
document, and a logistic regression fitted to the document labels converts them into a score.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    parent_indices,
    concat_ranges,
    run_starts_and_sizes,
    mix64,
)
from tallycast.llm.crf import Weights, fit_crf, forward_backward
from tallycast.llm.documents import text_or_empty
from tallycast.llm.labels import (
    sample_balanced_examples,
    clean_labels,
    class_prior_weights,
)
from tallycast.llm.logistic import Logistic, fit_logistic, sigmoid
from tallycast.llm.marker_words import derive_tags
from tallycast.llm.texts import (
    ALPHANUMERIC_SPLITTER,
    Texts,
    Words,
    chunk_batches,
    hash_slices,
    build_span_lists,
)
from tallycast.storage.workspace import materialize

# A word's features are the word itself and its prefixes (stems) of these byte lengths.
STEM_BYTES = (4, 5, 6, 7, 8)
N_SLOTS = 2**22
CRF_PENALTY = 0.2
# The CRF is trained on windows of this many words. Every window containing a word that is tagged
# anywhere is kept. The far more numerous others are downsampled to one in NEGATIVE_WINDOW_STRIDE.
CRF_WINDOW_WORDS = 6
NEGATIVE_WINDOW_STRIDE = 12
SCORES_SCHEMA = (
    "doc_id bigint, score double, n_words bigint, expected_toxic_words double, "
    "spans array<struct<start: int, end: int, probability: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """CRF weights for the hashed feature ``slots``, and a document-level logistic regression."""

    slots: np.ndarray
    weights: Weights
    curve: Logistic


_NON_TOXIC_MODEL = ToxicityModel(
    np.zeros(0, int), Weights(np.zeros(0), -20, 0), Logistic(np.zeros(3), -5)
)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    spans: DataFrame | None = None,
    max_labelled: int = 6000,
    max_bytes: int = 12 * 2**20,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic`` as 0 or 1) and the matching documents.

    The optional ``spans`` (``doc_id``, ``start``, ``end``, in characters) annotate toxic words.
    Training uses a hash-based sample of whole documents, capped at ``max_labelled`` documents and
    ``max_bytes``, with half of each limit per class. Null labels are ignored, conflicting labels
    resolve to 1, and ids are deduplicated. Without toxic examples, the model predicts non-toxic
    for every document.
    """
    sampled_labels, class_sizes = sample_balanced_examples(
        clean_labels(labels, "toxic"), max_labelled
    )
    sample = _collect_sample(
        _valid_texts(docs).join(sampled_labels, "doc_id"),
        sampled_labels,
        spans,
        max_bytes,
    )
    return _fit_sample(sample, class_sizes)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row independently, using its full text.

    Returns ``doc_id``, ``score`` (the probability that the document is toxic), ``n_words``,
    ``expected_toxic_words`` and ``spans``. A span is a run of words with marginals of at least
    0.5, given as character offsets with its maximum marginal. Null and empty texts get the
    baseline score and no spans. Ids are passed through, so null and duplicate ids are allowed.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight_table = _build_weight_table(model.slots, model.weights)
        for chunk in chunk_batches(batches):
            texts = Texts.of(chunk["text"])
            words, marginals = _predict_word_marginals(
                texts, weight_table, model.weights
            )
            expected_toxic = np.bincount(
                parent_indices(words.counts), marginals, len(chunk)
            ).astype(float)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": sigmoid(
                        model.curve.logits(_document_features(words, marginals))
                    ),
                    "n_words": words.counts,
                    "expected_toxic_words": expected_toxic,
                    "spans": _extract_toxic_spans(texts, words, marginals),
                }
            )

    return _valid_texts(docs).mapInArrow(score, SCORES_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` scoring below ``threshold``, unchanged and without a shuffle."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight_table = _build_weight_table(model.slots, model.weights)
        for column in columns:
            chunks = (
                Texts.of(batch["text"])
                for batch in chunk_batches([pa.record_batch({"text": column})])
            )
            features = np.vstack(
                [
                    _document_features(
                        *_predict_word_marginals(chunk, weight_table, model.weights)
                    )
                    for chunk in chunks
                ]
            )
            yield pa.array(sigmoid(model.curve.logits(features)))

    return docs.filter(score(F.make_valid_utf8(text_or_empty())) < threshold)


def _valid_texts(docs: DataFrame) -> DataFrame:
    text = F.make_valid_utf8(text_or_empty())
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"))


def _collect_sample(
    examples: DataFrame,
    sampled_labels: DataFrame,
    spans: DataFrame | None,
    max_bytes: int,
) -> pa.Table:
    """Collect the sampled texts that fit each class's byte budget, fetching their sizes first."""
    examples = examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    if spans is not None:
        span = F.struct("start", "end")
        annotations = (
            spans.select("doc_id", "start", "end")
            .dropna()
            .join(sampled_labels, "doc_id", "left_semi")
        )
        annotations = annotations.groupBy("doc_id").agg(
            F.collect_set(span).alias("marked")
        )
        examples = examples.join(annotations, "doc_id", "left")
    examples = materialize(
        examples.withColumn("size", F.octet_length("text")), "toxicity-sample"
    )
    remaining_bytes = [max_bytes // 2] * 2
    selected_ids = []
    sizes = examples.select(F.xxhash64("doc_id"), "doc_id", "label", "size")
    for _, doc_id, label, size in sorted(sizes.collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_ids.append(doc_id)
    ids = examples.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    return examples.join(F.broadcast(ids), "doc_id").toArrow().sort_by("doc_id")


def _fit_sample(sample: pa.Table, class_sizes: np.ndarray) -> ToxicityModel:
    """Fit the model, reading in chunks so only one value per word is held for the whole sample."""
    is_toxic = sample["label"].to_numpy() == 1
    batches = list(chunk_batches(sample.to_batches()))
    if not is_toxic.any():
        return _NON_TOXIC_MODEL
    chunks = [Texts.of(batch["text"]) for batch in batches]
    n_words, word_ids, hashes = _encode_words(chunks)
    if "marked" in sample.column_names:
        annotations = (batch["marked"] for batch in batches)
        tags = np.concatenate(list(map(_annotated_word_mask, chunks, annotations)))
    else:
        tags = derive_tags(chunks, is_toxic, n_words, word_ids, hashes)
    if not tags.any():
        return _NON_TOXIC_MODEL

    slots, weights = _fit_word_crf(n_words, word_ids, hashes, tags)
    weight_table = _build_weight_table(slots, weights)
    features = np.vstack(
        [
            _document_features(*_predict_word_marginals(chunk, weight_table, weights))
            for chunk in chunks
        ]
    )
    row_weights = class_prior_weights(is_toxic.astype(int), class_sizes)
    return ToxicityModel(
        slots, weights, fit_logistic(features, is_toxic, row_weights, 0.1)
    )


def _encode_words(chunks: list[Texts]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text word counts, per-word vocabulary ids and the vocabulary's feature hashes."""
    counts, encoded_chunks = [], []
    for words in (chunk.words(ALPHANUMERIC_SPLITTER) for chunk in chunks):
        counts.append(words.counts)
        encoded_chunks.append(pa.DictionaryArray.from_arrays(*words.encode()))
    encoded = pa.concat_arrays(encoded_chunks)
    return (
        np.concatenate(counts),
        encoded.indices.to_numpy(),
        _feature_hashes(encoded.dictionary),
    )


def _fit_word_crf(
    n_words: np.ndarray, word_ids: np.ndarray, hashes: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, Weights]:
    has_previous = concat_ranges(0, n_words) % CRF_WINDOW_WORDS > 0
    window_ids = np.cumsum(~has_previous, dtype=np.int32)
    window_mask = mix64(np.arange(window_ids[-1] + 1)) % NEGATIVE_WINDOW_STRIDE == 0
    window_mask[window_ids[np.isin(word_ids, word_ids[tags])]] = True
    word_mask = window_mask[window_ids]
    unique_word_ids, train_word_ids = np.unique(
        word_ids[word_mask], return_inverse=True
    )
    slots, features = np.unique(hashes[unique_word_ids] % N_SLOTS, return_inverse=True)
    return slots, fit_crf(
        features, train_word_ids, tags[word_mask], has_previous[word_mask], CRF_PENALTY
    )


def _feature_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Return a row of feature hashes per distinct word. Stems are capped at the word's length."""
    words = Texts.of(pc.utf8_lower(vocabulary.cast(pa.large_string())))
    starts = words.offsets[:-1]
    ends = words.offsets[1:]
    feature_ends = [ends, *(np.minimum(starts + size, ends) for size in STEM_BYTES)]
    hashes = [
        hash_slices(words.data, starts, end) + i for i, end in enumerate(feature_ends)
    ]
    return np.column_stack(hashes).view(np.int64)


def _byte_to_char_offsets(texts: Texts, positions: np.ndarray) -> np.ndarray:
    """Convert byte offsets in the batch to character offsets."""
    return positions - np.searchsorted(
        np.flatnonzero(texts.data & 0xC0 == 0x80), positions
    )


def _annotated_word_mask(texts: Texts, marked: pa.Array) -> np.ndarray:
    """Return a mask of the words that overlap an annotated span in their text."""
    words = texts.words(ALPHANUMERIC_SPLITTER)
    bounds = _byte_to_char_offsets(texts, texts.offsets)
    text_idx = parent_indices(marked.value_lengths().fill_null(0).to_numpy())
    spans = marked.flatten()
    starts, ends = (
        np.clip(
            bounds[text_idx] + spans.field(name).to_numpy(),
            bounds[text_idx],
            bounds[text_idx + 1],
        )
        for name in ("start", "end")
    )
    start_word = np.searchsorted(
        _byte_to_char_offsets(texts, words.ends), starts, side="right"
    )
    end_word = np.searchsorted(_byte_to_char_offsets(texts, words.starts), ends)
    tags = np.zeros(len(words.starts), bool)
    tags[concat_ranges(start_word, np.maximum(end_word - start_word, 0))] = True
    return tags


def _build_weight_table(slots: np.ndarray, weights: Weights) -> np.ndarray:
    table = np.zeros(N_SLOTS, np.float32)
    table[slots] = weights.features
    return table


def _predict_word_marginals(
    texts: Texts, weight_table: np.ndarray, weights: Weights
) -> tuple[Words, np.ndarray]:
    """Return the words of the texts and each word's marginal probability of being toxic."""
    words = texts.words(ALPHANUMERIC_SPLITTER)
    word_ids, vocabulary = words.encode()
    emissions = weight_table[_feature_hashes(vocabulary) & (N_SLOTS - 1)].sum(
        axis=1, dtype=float
    )
    has_previous = concat_ranges(0, words.counts) > 0
    posterior = forward_backward(
        emissions[word_ids] + weights.bias, weights.transition, has_previous
    )
    return words, posterior.single


def _document_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Compute features per text: the maximum marginal, and toxic word soft count and density.

    The marginals are squared so that many small probabilities in a long text do not add up to a
    high score.
    """
    text_idx = parent_indices(words.counts)
    max_marginal = np.zeros(len(words.counts))
    np.maximum.at(max_marginal, text_idx, marginals)
    soft_count = np.bincount(text_idx, marginals**2, len(max_marginal))
    per_hundred_words = 100 * soft_count / np.maximum(words.counts, 1)
    return np.column_stack(
        [max_marginal, np.tanh(soft_count / 4) * 2, np.log1p(per_hundred_words)]
    )


def _extract_toxic_spans(texts: Texts, words: Words, marginals: np.ndarray) -> pa.Array:
    toxic_idx = np.flatnonzero(marginals >= 0.5)
    text_idx = (
        np.searchsorted(sizes_to_offsets(words.counts), toxic_idx, side="right") - 1
    )
    run_starts, run_sizes = run_starts_and_sizes(
        run_start_mask(text_idx, toxic_idx - np.arange(len(toxic_idx)))
    )
    first_word = toxic_idx[run_starts]
    last_word = toxic_idx[run_starts] + run_sizes - 1
    byte_offsets = (
        texts.offsets[text_idx[run_starts]],
        words.starts[first_word],
        words.ends[last_word],
    )
    text_starts, starts, ends = _byte_to_char_offsets(texts, np.stack(byte_offsets))
    n_spans = np.bincount(text_idx[run_starts], minlength=len(words.counts))
    max_marginal = np.maximum.reduceat(marginals[toxic_idx], run_starts)
    return build_span_lists(
        n_spans, starts - text_starts, ends - text_starts, probability=max_marginal
    )
