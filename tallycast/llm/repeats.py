"""Find and remove text windows that already occur in a document with a smaller ID.

A ``DedupMethod`` splits each text into overlapping pieces, so that every window belongs to a piece
whose key depends only on that window's content. Spark shuffles the pieces by key, and the method
then sorts their windows. Hashes are only used for partitioning; duplicates are confirmed by
comparing text.

Two kinds of key skew are handled without dropping any windows. Identical pieces are combined
map-side, so a task only shuffles the text of the earliest. Hot keys with too many distinct pieces
are detected up front, and their windows are shuffled individually, each keyed by its own hash.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm import exchange as packed
from tallycast.llm.arrays import (
    merge_spans,
    sizes_to_offsets,
    run_start_mask,
    parent_indices,
    batch_slices,
    concat_ranges,
    run_starts_and_sizes,
    mix64,
)
from tallycast.llm.documents import TEXT_KEY, join_on_text_key, select_keyed_texts, let
from tallycast.llm.texts import (
    Texts,
    chunk_batches,
    hash_slices,
    copy_slices,
    build_span_lists,
)

SPANS = "array<struct<start: int, end: int>>"
# Per-key load is estimated by sampling one in this many pieces across all documents.
PROBE_STRIDE = 256
MAX_CROWDED_KEYS = 1_000_000
RECORD_BYTES = 32
SORT_BYTES = 2**20
# Periodic text would form one unbounded piece. The cap yields identical pieces, sorted only once.
MAX_PIECE_WINDOWS = 1024


class Pieces(NamedTuple):
    """Byte ranges of a batch of texts in ascending order, each with a 64-bit key."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray

    def select(self, rows: np.ndarray) -> "Pieces":
        """Filter the pieces by the boolean mask ``rows``."""
        return Pieces(*(column.compress(rows) for column in self))


class DedupMethod(Protocol):
    """Strategy for defining windows, partitioning them and identifying duplicates."""

    def cut(self, texts: Texts) -> Pieces:
        """Split texts into keyed pieces of at most ``MAX_PIECE_WINDOWS`` consecutive windows."""

    def windows(self, texts: Texts) -> Pieces:
        """Return one piece per window, keyed by a hash of its full content."""

    def classes(self, texts: Texts) -> np.ndarray:
        """Return an equivalence class ID for each of ``windows``, less than the window count."""


def with_duplicate_spans(
    docs: DataFrame, method: DedupMethod, n_passes: int
) -> DataFrame:
    """Add ``removed_spans``: byte ranges of windows that also occur under a smaller ``doc_id``.

    The key space is split across ``n_passes`` scans of the texts, and only one scan's pieces are
    on disk at a time. The number of passes does not affect the result.
    """
    if n_passes < 1:
        raise ValueError("At least one pass is needed.")
    texts = select_keyed_texts(docs).filter(F.col("doc_id").isNotNull())
    n_bytes, hot_keys = _estimate_size_and_hot_keys(texts, method)
    # The map-side combine depends on row order, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions(*TEXT_KEY)

    def run_pass(pass_index: int) -> DataFrame:
        pass_hits = packed.map_reduce(
            sorted_texts,
            lambda batches: _emit_piece_records(
                batches, method, hot_keys, pass_index, n_passes
            ),
            lambda records: _find_shard_duplicates(records, method),
            "doc_id bigint, text_crc bigint, start bigint, end bigint",
            n_bytes / n_passes,
            combine=_combine_duplicate_pieces,
        )
        return packed.materialize_and_free(pass_hits, "repeats")

    hits = reduce(DataFrame.union, map(run_pass, range(n_passes)))
    schema = f"doc_id bigint, text_crc bigint, removed_spans {SPANS}"
    spans = packed.map_reduce(
        hits, _key_by_document, _collect_spans, schema, hits.count() * RECORD_BYTES
    )
    with_spans = join_on_text_key(
        docs, packed.materialize_and_free(spans, "repeated-spans")
    )
    return with_spans.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array().cast(SPANS))
    )


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Return the UTF-8 bytes of ``text`` outside the sorted byte ranges ``spans``; null stays null.

    With ``whole_characters``, characters only partially covered by a span are kept.
    """

    def remove_from_bytes(data: Column) -> Column:
        def align_to_char(position: Column, step: int) -> Column:
            if not whole_characters:
                return position
            aligned = position + 3 * step
            for offset in (position + 2 * step, position + step, position):
                is_continuation = F.substring(data, offset + 1, 1).between(
                    F.lit(b"\x80"), F.lit(b"\xbf")
                )
                aligned = F.when(is_continuation, aligned).otherwise(offset)
            return aligned

        starts = F.array_prepend(
            F.transform(spans, lambda span: align_to_char(span["end"], -1)), 0
        )
        ends = F.transform(spans, lambda span: align_to_char(span["start"], 1))
        kept_slices = F.zip_with(
            starts,
            F.array_append(ends, F.length(data)),
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(kept_slices, "")

    return (
        F.when(F.size(spans) > 0, let(text.cast("binary"), remove_from_bytes))
        .otherwise(text)
        .cast("binary")
    )


def _estimate_size_and_hot_keys(
    texts: DataFrame, method: DedupMethod
) -> tuple[int, np.ndarray]:
    """Estimate the total piece size in bytes and find the hot keys that would overflow a shard."""

    def sample_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            batch = Texts.of(chunk["text"])
            pieces = method.cut(batch)
            sample_hashes = mix64(pieces.starts + chunk["text_crc"][0].as_py())
            starts, ends, keys = pieces.select(sample_hashes % PROBE_STRIDE == 0)
            content_hashes = hash_slices(batch.data, starts, ends).view(np.int64)
            load = (ends - starts + RECORD_BYTES) * PROBE_STRIDE
            yield pa.record_batch(
                {"key": keys.view(np.int64), "content": content_hashes, "load": load}
            )

    bytes_by_key = dict(
        texts.mapInArrow(sample_pieces, "key bigint, content bigint, load bigint")
        .distinct()
        .rollup("key")
        .agg(F.sum("load").alias("total"))
        .filter(F.col("key").isNull() | (F.col("total") > packed.SHARD_BYTES))
        .orderBy(F.desc("total"), "key")
        .take(MAX_CROWDED_KEYS + 1)
    )
    return bytes_by_key.pop(None, 0), np.array(list(bytes_by_key), np.int64).view(
        np.uint64
    )


def _emit_piece_records(
    batches: Iterable[pa.RecordBatch],
    method: DedupMethod,
    hot_keys: np.ndarray,
    pass_index: int,
    n_passes: int,
) -> Iterator[pa.Table]:
    """Yield the shuffle records for one pass, with each piece's text, location and key tag."""
    hot_keys = np.sort(hot_keys)

    def build_records(batch: Texts, pieces: Pieces, sources: pa.Table) -> pa.Table:
        starts, ends, keys = pieces.select(
            (pieces.keys >> 48).astype(np.uint16) % n_passes == pass_index
        )
        text_indices = batch.owner_of(starts)
        shift = sources["start"].to_numpy() - batch.offsets[:-1]
        columns = {
            "key": keys,
            "tag": (keys >> 32).astype(np.uint32),
            "doc_id": sources["doc_id"].to_numpy()[text_indices],
            "text_crc": sources["text_crc"].to_numpy().astype(np.uint32)[text_indices],
            "start": (starts + shift[text_indices]).astype(np.int32),
            "size": (ends - starts).astype(np.int32),
            "text": copy_slices(batch.data, starts, ends),
        }
        return pa.table(columns)

    for chunk in chunk_batches(batches):
        docs = pa.table(chunk).filter(
            run_start_mask(*(chunk[name].to_numpy() for name in TEXT_KEY))
        )
        batch, ids = Texts.of(docs["text"]), docs.select(TEXT_KEY)
        pieces = method.cut(batch)
        if len(hot_keys):
            nearest_hot_keys = hot_keys.take(
                np.searchsorted(hot_keys, pieces.keys), mode="clip"
            )
            starts, ends, _ = pieces.select(nearest_hot_keys == pieces.keys)
            pieces = pieces.select(nearest_hot_keys != pieces.keys)
            text_indices, hot_texts = batch.owner_of(starts), Texts.of(
                copy_slices(batch.data, starts, ends)
            )
            locations = ids.take(text_indices).append_column(
                "start", [starts - batch.offsets[text_indices]]
            )
            yield build_records(hot_texts, method.windows(hot_texts), locations)
        yield build_records(
            batch, pieces, ids.append_column("start", [np.zeros(len(ids), np.int64)])
        )


def _combine_duplicate_pieces(records: pa.Table) -> pa.Table:
    """Null out the text of known duplicates and salt their keys to spread them across shards."""
    is_duplicate = _is_duplicate_piece(records)
    keys = records["key"].to_numpy().copy()
    keys[is_duplicate] += mix64(records["doc_id"].to_numpy()[is_duplicate])
    text = pc.if_else(is_duplicate, None, records["text"])
    other_columns = records.drop_columns(["key", "text"])
    return other_columns.append_column("key", [keys]).append_column("text", text)


def _find_shard_duplicates(records: pa.Table, method: DedupMethod) -> pa.Table:
    """Find the duplicate byte ranges in one shard, sorting its pieces a few keys at a time."""
    is_duplicate = records["text"].is_null().to_numpy() | _is_duplicate_piece(records)
    duplicates = records.drop_columns("text").filter(is_duplicate)
    hits = [_to_document_ranges(duplicates, 0, duplicates["size"].to_numpy())]
    candidates = records.take(_rows_with_shared_tag(records, ~is_duplicate))
    run_starts, sizes = run_starts_and_sizes(
        run_start_mask(candidates["tag"].to_numpy())
    )
    for runs in batch_slices(
        np.add.reduceat(candidates["size"].to_numpy(), run_starts), SORT_BYTES
    ):
        hits.append(
            _compare_candidates(
                candidates.slice(run_starts[runs.start], sizes[runs].sum()), method
            )
        )
    return _merge(pa.concat_tables(hits))


def _compare_candidates(candidates: pa.Table, method: DedupMethod) -> pa.Table:
    """Find duplicate ranges. Identical candidates come from one document and share a result."""
    encoded = candidates["text"].combine_chunks().dictionary_encode()
    content_ids = encoded.indices.to_numpy()
    doc_ids = np.zeros(len(encoded.dictionary), np.int64)
    doc_ids[content_ids] = candidates["doc_id"].to_numpy()
    piece_indices, starts, ends = _find_duplicate_ranges(
        Texts.of(encoded.dictionary), doc_ids, method
    )
    n_ranges = np.bincount(piece_indices, minlength=len(doc_ids))
    range_indices = concat_ranges(
        sizes_to_offsets(n_ranges)[content_ids], n_ranges[content_ids]
    )
    locations = candidates.drop_columns("text").take(
        parent_indices(n_ranges[content_ids])
    )
    return _to_document_ranges(locations, starts[range_indices], ends[range_indices])


def _to_document_ranges(
    pieces: pa.Table, starts: np.ndarray | int, ends: np.ndarray
) -> pa.Table:
    """Convert piece-relative byte ranges to document-relative ranges."""
    hits = {
        name: pieces[name].to_numpy().astype(np.int64) for name in (*TEXT_KEY, "start")
    }
    return pa.table(
        hits | {"start": hits["start"] + starts, "end": hits["start"] + ends}
    )


def _find_duplicate_ranges(
    pieces: Texts, doc_ids: np.ndarray, method: DedupMethod
) -> tuple[np.ndarray, ...]:
    """Return the piece index and relative start and end of ranges seen in an earlier document."""
    windows = method.windows(pieces)
    piece_indices = pieces.owner_of(windows.starts)
    is_duplicate = _has_earlier_document(method.classes(pieces), doc_ids[piece_indices])
    piece_indices = piece_indices[is_duplicate]
    windows = windows.select(is_duplicate)
    rows, ends = merge_spans([piece_indices], windows.starts, windows.ends)
    piece_offsets = pieces.offsets[piece_indices[rows]]
    return (
        piece_indices[rows],
        windows.starts[rows] - piece_offsets,
        ends - piece_offsets,
    )


def _is_duplicate_piece(records: pa.Table) -> np.ndarray:
    """Return a mask of the pieces that exactly match a piece from an earlier document."""
    rows = _rows_with_shared_tag(records, records["text"].is_valid().to_numpy())
    content_ids = (
        records["text"]
        .take(rows)
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_duplicate = np.zeros(len(records), bool)
    is_duplicate[rows] = _has_earlier_document(
        content_ids, records["doc_id"].to_numpy()[rows]
    )
    return is_duplicate


def _rows_with_shared_tag(records: pa.Table, mask: np.ndarray) -> np.ndarray:
    """Return the indices of rows in ``mask`` that share a tag. Other rows cannot have a match."""
    rows = np.flatnonzero(mask)
    tagged = np.sort(records["tag"].to_numpy()[rows].astype(np.int64) << 31 | rows)
    is_run_start = run_start_mask(tagged >> 31)
    return tagged[~(is_run_start & np.roll(is_run_start, -1))] & (2**31 - 1)


def _has_earlier_document(class_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(class_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, class_ids, doc_ids)
    return doc_ids > min_doc_ids[class_ids]


def _merge(hits: pa.Table) -> pa.Table:
    *key_columns, starts, ends = (
        hits[name].to_numpy() for name in (*TEXT_KEY, "start", "end")
    )
    rows, ends = merge_spans(key_columns, starts, ends)
    return hits.drop_columns("end").take(rows).append_column("end", [ends])


def _key_by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        keys = mix64(
            mix64(batch["doc_id"].to_numpy()).view(np.int64) ^ batch["text_crc"]
        )
        yield pa.table(batch).append_column("key", [keys])


def _collect_spans(hits: pa.Table) -> pa.Table:
    merged = _merge(hits)
    run_starts, sizes = run_starts_and_sizes(
        run_start_mask(*(merged[name].to_numpy() for name in TEXT_KEY))
    )
    spans = build_span_lists(
        sizes, merged["start"].to_numpy(), merged["end"].to_numpy()
    )
    return (
        merged.select(TEXT_KEY).take(run_starts).append_column("removed_spans", spans)
    )
