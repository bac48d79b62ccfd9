"""Vectorized text batches and word splitting over one UTF-8 buffer, with no per-string objects."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallycast.llm.arrays import (
    GOLDEN,
    MIXER,
    sizes_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    mix64,
)

# Intermediate arrays take tens of times as much memory as the input text.
CHUNK_BYTES = 2**20
ROW_BYTES = 64
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSplitter:
    """Rule for splitting words on ASCII ``separators``, the body of a regex character class."""

    separators: str
    fold_case: bool = False

    @property
    def pattern(self) -> str:
        """The regular expression that matches one word."""
        return f"[^{self.separators}]+"

    def byte_table(self) -> bytes:
        """Return a lookup table that maps word bytes to 1 and separators to 0."""
        word_regex = re.compile(self.pattern.encode())
        return bytes(bool(word_regex.match(bytes([value]))) for value in range(256))


WHITESPACE_SPLITTER = WordSplitter(r"\x20\x09-\x0D")
ALPHANUMERIC_SPLITTER = WordSplitter(r"\x00-\x2F\x3A-\x60\x7B-\x7F", fold_case=True)


@dataclass(frozen=True)
class Words:
    """The byte ranges of all words in a batch. Text ``i`` contains ``counts[i]`` words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_slices(self.data, self.starts, self.ends)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the batch's vocabulary."""
        encoded = copy_slices(self.data, self.starts, self.ends).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words within a single text."""
        return concat_ranges(
            sizes_to_offsets(self.counts)[:-1], np.maximum(self.counts - width + 1, 0)
        )


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty texts."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary())
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each byte position. ``positions`` must be ascending."""
        return parent_indices(np.diff(np.searchsorted(positions, self.offsets)))

    def words(self, splitter: WordSplitter) -> Words:
        """Split all texts into words. Case folding applies only to ASCII letters."""
        raw = self.data.tobytes().lower() if splitter.fold_case else self.data.tobytes()
        is_word_byte = np.frombuffer(raw.translate(splitter.byte_table()), bool)
        is_boundary = np.ones(len(raw) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
        ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
        counts = np.diff(np.searchsorted(starts, self.offsets))
        return Words(np.frombuffer(raw, np.uint8), starts, ends, counts)


def chunk_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``max_bytes`` of text."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in batch_slices(sizes + ROW_BYTES, max_bytes):
            yield batch[row_slice]


def copy_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy byte ranges, which may overlap, into a binary array."""
    # The requested ranges are at the odd indices. The values between them are never read.
    offsets = np.zeros(2 * len(starts) + 2, np.int64)
    offsets[1:-1:2], offsets[2:-1:2], offsets[-1] = starts, ends, len(data)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    interleaved = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return interleaved.take(np.arange(1, 2 * len(starts), 2))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_blocks(
        positions: np.ndarray, n_remaining: np.ndarray, salt: np.ndarray
    ) -> np.ndarray:
        return mix64(
            (uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)])
            + salt
        )

    sizes = ends - starts
    hashes = hash_blocks(starts, sizes, sizes.view(np.uint64) * MIXER)
    long_slices = np.flatnonzero(sizes > 8)
    n_tail_blocks = (sizes[long_slices] - 1) >> 3
    slice_idx = np.repeat(long_slices, n_tail_blocks)
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_hashes = hash_blocks(
        starts[slice_idx] + offsets,
        sizes[slice_idx] - offsets,
        offsets.view(np.uint64) * GOLDEN,
    )
    np.add.at(hashes, slice_idx, tail_hashes)
    return hashes


def build_span_lists(
    sizes: np.ndarray, starts: np.ndarray, ends: np.ndarray, **extra_fields
) -> pa.Array:
    """Build an ``array<struct<start, end, ...>>`` column with ``sizes[i]`` spans in row ``i``."""
    fields = {
        "start": starts.astype(np.int32),
        "end": ends.astype(np.int32),
        **extra_fields,
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), spans)
