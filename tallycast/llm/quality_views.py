"""Two independent feature views of a document for co-training: text content and metadata."""

import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallycast.llm.arrays import (
    run_start_mask,
    parent_indices,
    rolling_hash,
    run_starts_and_sizes,
)
from tallycast.llm.texts import WHITESPACE_SPLITTER, Texts, chunk_batches

WORD_BUCKETS = 96
METADATA_SLOTS = 128
LONGEST_WORD = 16
# Character classes for the byte histogram. All other bytes share one extra class.
_LETTERS = string.ascii_lowercase, string.ascii_uppercase
_CLASSES = (*_LETTERS, string.digits, *" \n", *string.punctuation)
_CLASS_OF_BYTE = bytes(
    next(
        (i for i, members in enumerate(_CLASSES) if chr(value) in members),
        len(_CLASSES),
    )
    for value in range(256)
)
N_CONTENT_FEATURES = len(_CLASSES) + 1 + LONGEST_WORD + WORD_BUCKETS + 4


def extract_view_features(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Return ``doc_id`` with packed ``content`` features and hashed ``metadata`` slots."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            features = _content_features(Texts.of(chunk["text"])).astype("<f2")
            packed = pa.array(map(np.ndarray.tobytes, features))
            yield chunk.drop_columns("text").append_column("content", packed)

    slots = F.array(*(_metadata_slot(docs, name) for name in metadata_cols)).cast(
        "array<int>"
    )
    inputs = docs.select(F.col("doc_id").cast("long"), slots.alias("metadata"), "text")
    return inputs.mapInArrow(
        featurize, "doc_id bigint, metadata array<int>, content binary"
    )


def view_matrices(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Convert ``extract_view_features`` output to content and metadata feature matrices."""
    content = Texts.of(rows["content"]).data.view("<f2").reshape(-1, N_CONTENT_FEATURES)
    slots = pa.chunked_array(pa.table(rows)["metadata"]).combine_chunks()
    metadata = np.zeros((len(rows), METADATA_SLOTS))
    metadata[
        parent_indices(slots.value_lengths().to_numpy()), slots.flatten().to_numpy()
    ] = 1
    return content.astype(np.float64), metadata


def _metadata_slot(docs: DataFrame, col_name: str) -> Column:
    """Hash a column to a feature slot. Numbers are log2-bucketed; null is its own category."""
    value = F.col(col_name)
    if isinstance(docs.schema[col_name].dataType, NumericType):
        value = F.rint(F.log2(F.abs(value.cast("double")) + 1))
    return F.pmod(F.xxhash64(F.lit(col_name), value), METADATA_SLOTS)


def _content_features(texts: Texts) -> np.ndarray:
    """Return sqrt-scaled frequencies of byte classes, word lengths, hashed words and repeats."""
    n_docs = len(texts.sizes)
    words = texts.words(WHITESPACE_SPLITTER)
    hashes = words.hashes()
    doc_indices = parent_indices(words.counts)
    n_words = np.maximum(words.counts, 1)

    def compute_frequencies(
        sizes: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        flat_indices = np.repeat(np.arange(n_docs) * n_bins, sizes) + bins
        counts = np.bincount(flat_indices, minlength=n_docs * n_bins).reshape(
            n_docs, n_bins
        )
        return counts / np.maximum(sizes, 1)[:, None]

    classes = np.frombuffer(texts.data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    lengths = np.minimum(words.ends - words.starts, LONGEST_WORD) - 1
    columns = [
        compute_frequencies(texts.sizes, classes, len(_CLASSES) + 1),
        compute_frequencies(words.counts, lengths, LONGEST_WORD),
        compute_frequencies(
            words.counts, (hashes % WORD_BUCKETS).astype(np.int64), WORD_BUCKETS
        ),
    ]
    for width in (1, 3):
        starts = words.window_starts(width)
        ngrams = (rolling_hash(hashes, width)[starts] >> 24).astype(np.int64)
        ngrams = np.sort(doc_indices[starts] << 40 | ngrams)
        run_starts, sizes = run_starts_and_sizes(run_start_mask(ngrams))
        max_repeats = np.zeros(n_docs, np.int64)
        np.maximum.at(max_repeats, ngrams[run_starts] >> 40, sizes - 1)
        columns += [
            np.bincount(ngrams[run_starts] >> 40, sizes - 1, n_docs) / n_words,
            max_repeats / n_words,
        ]
    return np.sqrt(np.column_stack(columns))
