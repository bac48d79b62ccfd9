"""A positional inverted index of a corpus, with phrase and proximity search.

The index is a document-partitioned Parquet table: each row is a *segment* holding the posting lists
for a few megabytes of text. Posting lists stay bounded as the corpus grows, even for the most
common word, and postings are never shuffled during indexing or search. Instead, queries are
broadcast to the segments in blocks sized by byte count.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm.arrays import (
    merge_spans,
    sizes_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
)
from tallycast.llm.documents import select_keyed_texts
from tallycast.llm.texts import ALPHANUMERIC_SPLITTER, ROW_BYTES, Texts, chunk_batches
from tallycast.storage.workspace import materialize

SEGMENT_BYTES = 4 * 2**20
QUERY_BLOCK_BYTES = 4 * 2**20
CANDIDATE_BATCH_SIZE = 500_000
# A position is a word offset into the segment's concatenated documents. ``postings`` stores the
# positions grouped by term, delta-encoded and split into four byte planes.
SEGMENT_SCHEMA = (
    "documents array<struct<doc_id: bigint, text_crc: bigint, n_words: bigint>>, "
    "terms array<binary>, counts array<int>, postings binary"
)
# Rows are large, so the writer must check its buffer size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_POSITION_SENTINEL = 2**31


def build_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every word of every row into the new directory ``path`` and return the stored index."""

    def build_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_segment, chunk_batches(batches, segment_bytes))

    select_keyed_texts(docs).mapInArrow(build_segments, SEGMENT_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more stored indexes as a single index over the union of their corpora."""
    return spark.read.schema(SEGMENT_SCHEMA).parquet(*paths)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``text_crc`` and ``n_words`` of every indexed row."""
    return index.select(F.inline("documents"))


def search(
    index: DataFrame,
    queries: DataFrame,
    window_words: int | None = None,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Search the indexed documents for phrases from ``queries`` (``item_id``, ``text``).

    A phrase is any ``window_words`` consecutive words of a query, or the whole query if it is
    shorter or no window is given. A span matches if it contains the phrase's words in order, with
    at most ``slop`` intervening words in total, and contains no shorter matching span.

    Returns ``doc_id``, ``text_crc``, ``item_id`` (as a string), ``exact`` (no intervening words)
    and the matched word range from ``start`` to ``end`` (exclusive). Overlapping matches with the
    same ``item_id`` and ``exact`` value are merged.
    """
    if slop < 0 or window_words is not None and window_words < 1:
        raise ValueError(
            "A window needs at least one word, and the slop cannot be negative."
        )
    queries = queries.select(F.col("item_id").cast("string"), "text").distinct()
    query_bytes = F.octet_length(F.concat_ws("", *queries.columns)) + ROW_BYTES
    n_blocks = (queries.agg(F.sum(query_bytes)).first()[0] or 0) // block_bytes + 1
    schema = "doc_id bigint, text_crc bigint, item_id string, exact boolean, start int, end int"

    def search_block(block_id: int) -> DataFrame:
        block = queries.filter(
            F.pmod(F.xxhash64(*queries.columns), n_blocks) == block_id
        ).toArrow()
        phrases = index.sparkSession.sparkContext.broadcast(
            _PhraseBlock.of(block, window_words)
        )

        def scan_segments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from _match_segment(
                        batch[row : row + 1], _PhraseBlock(*phrases.value), slop
                    )

        matches = materialize(index.mapInArrow(scan_segments, schema), "matches")
        phrases.destroy()
        return matches

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def _build_segment(chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = Texts.of(chunk["text"]).words(ALPHANUMERIC_SPLITTER)
    term_ids, terms = words.encode()
    counts = np.bincount(term_ids).astype(np.int32)
    postings = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
    positions = postings.astype("<u4")
    starts = sizes_to_offsets(counts)[:-1]
    deltas = np.diff(positions, prepend=np.uint32(0))
    deltas[starts] = positions[starts]
    documents = chunk.drop_columns("text").append_column(
        "n_words", pa.array(words.counts)
    )
    arrays = {
        "documents": documents.to_struct_array(),
        "terms": terms.cast(pa.binary()),
        "counts": pa.array(counts),
    }
    columns = {
        name: pa.ListArray.from_arrays([0, len(v)], v) for name, v in arrays.items()
    }
    byte_planes = deltas.view(np.uint8).reshape(-1, 4).T
    return pa.record_batch(
        {**columns, "postings": [np.ascontiguousarray(byte_planes).tobytes()]}
    )


@dataclass(frozen=True)
class _PhraseBlock:
    """A block of queries, with one matrix of (query index, term ids...) rows per phrase length."""

    item_ids: pa.Array
    terms: pa.Array
    matrices: list[np.ndarray]

    @staticmethod
    def of(queries: pa.Table, window_words: int | None) -> tuple:
        """Return the fields as a tuple so executors can unpickle them without this module."""
        words = Texts.of(queries["text"]).words(ALPHANUMERIC_SPLITTER)
        term_ids, terms = words.encode()
        lengths = np.minimum(words.counts, window_words or _POSITION_SENTINEL)
        matrices = []
        for length in np.unique(lengths[lengths > 0]):
            n_phrases = np.where(lengths == length, words.counts - length + 1, 0)
            starts = concat_ranges(sizes_to_offsets(words.counts)[:-1], n_phrases)
            phrases = term_ids[starts[:, None] + np.arange(length)]
            rows = np.column_stack(
                [parent_indices(n_phrases).astype(np.int32), phrases]
            )
            matrices.append(np.unique(rows, axis=0))
        return queries["item_id"].combine_chunks(), terms.cast(pa.binary()), matrices


class _Postings:
    """A segment's decoded posting lists for the terms in a query block."""

    def __init__(self, segment: pa.RecordBatch, terms: pa.Array) -> None:
        segment_counts = np.append(segment["counts"].flatten().to_numpy(), 0)
        term_idx = (
            pc.index_in(terms, segment["terms"].flatten()).fill_null(-1).to_numpy()
        )
        self.counts = segment_counts[term_idx]
        self.offsets = sizes_to_offsets(self.counts)
        byte_planes = Texts.of(segment["postings"]).data.reshape(4, -1)
        posting_idx = concat_ranges(
            sizes_to_offsets(segment_counts)[term_idx], self.counts
        )
        deltas = (
            np.column_stack([plane[posting_idx] for plane in byte_planes])
            .view("<u4")
            .ravel()
        )
        prefix_sums = sizes_to_offsets(deltas)
        self.positions = prefix_sums[1:] - np.repeat(
            prefix_sums[self.offsets[:-1]], self.counts
        )
        keys = parent_indices(self.counts) << 32 | self.positions
        self._keys = np.concatenate(
            [[-_POSITION_SENTINEL], keys, [np.iinfo(np.int64).max]]
        )

    def first_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Find each term's first position at or after the given one, or ``_POSITION_SENTINEL``."""
        base = terms.astype(np.int64) << 32
        next_keys = self._keys[
            np.searchsorted(self._keys, base + np.maximum(positions, 0))
        ]
        return np.minimum(next_keys - base, _POSITION_SENTINEL)

    def last_before(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Find each term's last position before the given one, or -1."""
        base = terms.astype(np.int64) << 32
        prev_keys = self._keys[
            np.searchsorted(self._keys, base + np.maximum(positions, 0)) - 1
        ]
        return np.maximum(prev_keys - base, -1)


def _match_segment(
    segment: pa.RecordBatch, phrases: _PhraseBlock, slop: int
) -> Iterator[pa.RecordBatch]:
    postings = _Postings(segment, phrases.terms)
    documents = pa.RecordBatch.from_struct_array(segment["documents"].flatten())
    doc_offsets = sizes_to_offsets(documents["n_words"].to_numpy())

    def merge_overlaps(matches: np.ndarray) -> np.ndarray:
        indices, ends = merge_spans(list(matches[:3]), matches[3], matches[4])
        return np.vstack([matches[:4, indices], ends])

    match_batches = []
    for matrix in phrases.matrices:
        for phrase_idx, start, end in _find_occurrences(postings, matrix[:, 1:], slop):
            doc_idx = np.searchsorted(doc_offsets, start, side="right") - 1
            is_exact = end - start == matrix.shape[1] - 1
            matches = np.stack([doc_idx, matrix[phrase_idx, 0], is_exact, start, end])
            match_batches.append(
                merge_overlaps(matches[:, end <= doc_offsets[doc_idx + 1]])
            )
    if match_batches:
        doc_idx, query_idx, is_exact, start, end = merge_overlaps(
            np.hstack(match_batches)
        )
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"].take(doc_idx),
                "text_crc": documents["text_crc"].take(doc_idx),
                "item_id": phrases.item_ids.take(query_idx),
                "exact": is_exact.astype(bool),
                "start": (start - doc_offsets[doc_idx]).astype(np.int32),
                "end": (end - doc_offsets[doc_idx]).astype(np.int32),
            }
        )


def _find_occurrences(
    postings: _Postings, phrases: np.ndarray, slop: int
) -> Iterator[tuple]:
    """Intersect each phrase's posting lists, aligned by term offset, rarest term first."""
    candidate_idx = np.flatnonzero((postings.counts > 0)[phrases].all(axis=1))
    phrases = phrases[candidate_idx]
    term_order = np.argsort(postings.counts[phrases], axis=1)
    rarest_terms = phrases[np.arange(len(phrases)), term_order[:, 0]]
    for batch in batch_slices(postings.counts[rarest_terms], CANDIDATE_BATCH_SIZE):
        sizes = postings.counts[rarest_terms[batch]]
        phrase_idx = parent_indices(sizes) + batch.start
        anchors = postings.positions[
            concat_ranges(postings.offsets[rarest_terms[batch]], sizes)
        ]
        start = anchors - term_order[phrase_idx, 0]
        for offsets in term_order.T[1:]:
            expected = start + offsets[phrase_idx]
            nearest = postings.first_from(
                phrases[phrase_idx, offsets[phrase_idx]], expected - slop
            )
            phrase_idx = phrase_idx[nearest <= expected + slop]
            start = start[nearest <= expected + slop]
        end = start + phrases.shape[1]
        if slop:
            start, end = _find_minimal_spans(
                postings, phrases[phrase_idx], term_order[phrase_idx, 0], start
            )
            within_slop = (start >= 0) & (end - start <= phrases.shape[1] + slop)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
            end = end[within_slop]
        yield candidate_idx[phrase_idx], start, end


def _find_minimal_spans(
    postings: _Postings,
    phrases: np.ndarray,
    anchor_offsets: np.ndarray,
    starts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find a minimal matching span for each anchor.

    Scans forward to the earliest end, backward to the latest start, then forward to tighten the end.
    """
    position = starts + anchor_offsets + 1
    for offset, terms in enumerate(phrases.T):
        next_position = postings.first_from(terms, position) + 1
        position = np.where(offset > anchor_offsets, next_position, position)
    for terms in phrases.T[::-1]:
        position = postings.last_before(terms, position)
    start = position
    for terms in phrases.T:
        position = postings.first_from(terms, position) + 1
    return start, position
