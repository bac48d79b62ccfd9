"""Byte-level substring deduplication using a suffix array built by prefix-free parsing.

Based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A rolling hash
identifies *trigger* strings. A *phrase* runs from the start of one trigger to the end of the next.
The distinct phrases are the *dictionary*, and the text as a sequence of phrases is the *parse*. No
phrase suffix is a prefix of another, so corpus suffixes are ordered by their first phrase suffix,
with ties broken by the parse suffixes that follow.

Suffixes that match up to the end of their first phrase reach the same trigger. The suffix array
can therefore be partitioned by trigger and each partition built independently. Spark shuffles each
phrase to the shard of its closing trigger, with enough trailing context to confirm a match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.arrays import (
    merge_spans,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    rolling_hash,
    mix64,
    sliding_min,
    window_codes,
)
from tallycast.llm.documents import text_or_empty
from tallycast.llm.repeats import (
    MAX_PIECE_WINDOWS,
    Pieces,
    with_duplicate_spans,
    remove_spans,
)
from tallycast.llm.texts import Texts, hash_slices, copy_slices

# Fibonacci hashing multiplier; it propagates an n-gram's last byte to the high bits of the hash.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# More than one trigger per this many bytes indicates periodic text.
_DENSE_TRIGGER_THRESHOLD = 8


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 50, n_passes: int = 3
) -> DataFrame:
    """Remove every window of ``min_length`` bytes that also occurs under a smaller ``doc_id``.

    Matches never cross document boundaries and are found in the original input, so the earliest
    occurrence is always kept. Every input row is returned with these columns added:

    - ``removed_spans``: the maximal removed ranges of the text's UTF-8 bytes;
    - ``kept_bytes``: the exact remaining bytes, which may start or end mid-character;
    - ``kept_text``: the remaining text as valid UTF-8, keeping partially covered characters.

    Null, empty and short texts are returned unchanged (``kept_bytes`` is empty for null). Rows with
    the same ID are not deduplicated against each other, and rows with a null ID are excluded from
    matching. Empty input returns an empty DataFrame. Disk usage for the phrases is about four times
    the text size, divided by ``n_passes``.
    """
    with_spans = with_duplicate_spans(docs, PrefixFreeParsing(min_length), n_passes)
    spans = F.col("removed_spans")
    return with_spans.withColumns(
        {
            "kept_bytes": remove_spans(text_or_empty(), spans),
            "kept_text": remove_spans(F.col("text"), spans, whole_characters=True).cast(
                "string"
            ),
        }
    )


@dataclass(frozen=True)
class PrefixFreeParsing:
    """Sorts suffixes of at least ``depth`` bytes by their first ``depth`` bytes."""

    depth: int

    def __post_init__(self) -> None:
        if self.depth < 8:
            raise ValueError("Matches must be at least 8 bytes long.")

    @property
    def gram(self) -> int:
        """The rolling hash window size in bytes."""
        return max(2, self.depth // 8)

    @property
    def trigger(self) -> int:
        """The maximum trigger length such that one ends within ``depth`` bytes of any offset."""
        return (self.depth + self.gram) // 2

    def cut(self, texts: Texts) -> Pieces:
        """Return each phrase with the context its suffixes need, keyed by its closing trigger."""
        hashes = self._gram_hashes(texts)
        starts, ends, n_suffixes = self._phrases(texts, hashes)
        starts, ends, n_suffixes = (
            values[n_suffixes > 0] for values in (starts, ends, n_suffixes)
        )
        keys = np.zeros(len(starts), np.uint64)
        for lookback in (*range(self.gram, self.trigger, self.gram), self.trigger):
            keys = mix64(keys + hashes[ends - lookback])
        pieces = Pieces(starts, starts + n_suffixes + self.depth - 1, keys)
        return (
            _merge_periodic_pieces(pieces, texts)
            if _DENSE_TRIGGER_THRESHOLD * len(starts) > len(texts.data)
            else pieces
        )

    def windows(self, texts: Texts) -> Pieces:
        """Return the first ``depth`` bytes of every suffix as keyed ranges."""
        starts = self._suffix_starts(texts)
        ends = starts + self.depth
        return Pieces(starts, ends, hash_slices(texts.data, starts, ends))

    def classes(self, texts: Texts) -> np.ndarray:
        """Assign a class ID to each suffix array interval with a common ``depth``-byte prefix."""
        order = self.suffix_array(texts)
        starts = self._suffix_starts(texts)[order]
        prefixes = copy_slices(texts.data, starts, starts + self.depth)
        is_new_class = pc.not_equal(prefixes[1:], prefixes[:-1]).to_numpy(
            zero_copy_only=False
        )
        class_ids = np.zeros(len(order), np.int64)
        class_ids[order[1:]] = np.cumsum(is_new_class)
        return class_ids

    def suffix_array(self, texts: Texts) -> np.ndarray:
        """Return the suffix indices, numbered as in ``windows``, in lexicographic byte order."""
        starts, ends, n_suffixes = self._phrases(texts, self._gram_hashes(texts))
        phrases = copy_slices(texts.data, starts, ends).dictionary_encode()
        parse = phrases.indices.to_numpy()
        dictionary = Texts.of(phrases.dictionary)

        # Sort the dictionary suffixes once, regardless of how often each phrase occurs.
        max_suffixes = np.zeros(len(phrases.dictionary), np.int64)
        np.maximum.at(max_suffixes, parse, n_suffixes)
        suffix_starts = concat_ranges(dictionary.offsets[:-1], max_suffixes)
        suffixes = copy_slices(
            dictionary.data,
            suffix_starts,
            np.repeat(dictionary.offsets[1:], max_suffixes),
        )
        suffix_ranks = pc.rank(suffixes, tiebreaker="dense").to_numpy()

        # Sort the parse suffixes as sequences of phrase ranks, avoiding text comparisons.
        max_phrases = self.depth - self.trigger
        phrase_ranks = pc.rank(phrases.dictionary).to_numpy()[parse]
        parse_codes = window_codes(np.pad(phrase_ranks, (0, max_phrases)), max_phrases)

        primary_ranks = suffix_ranks[
            concat_ranges(sizes_to_offsets(max_suffixes)[parse], n_suffixes)
        ]
        return np.lexsort([parse_codes[parent_indices(n_suffixes) + 1], primary_ranks])

    def _suffix_starts(self, texts: Texts) -> np.ndarray:
        return concat_ranges(
            texts.offsets[:-1], np.maximum(texts.sizes - self.depth + 1, 0)
        )

    def _gram_hashes(self, texts: Texts) -> np.ndarray:
        return rolling_hash(texts.data * _HASH_MULTIPLIER, self.gram)

    def _phrases(self, texts: Texts, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each phrase's start, end and the number of suffixes that start in it.

        A string is a trigger if its first or last n-gram has the minimum hash. Like the usual
        "hash divisible by p" rule, this depends only on the string, but it also bounds the distance
        to the next trigger, so no match is missed inside a single long phrase.
        """
        last_gram_offset = self.trigger - self.gram
        min_hashes = sliding_min(hashes, last_gram_offset + 1)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[: len(min_hashes)] = (
            np.minimum(hashes[:-last_gram_offset], hashes[last_gram_offset:])
            == min_hashes
        )
        tail_sizes = np.minimum(texts.sizes, self.trigger - 1)
        is_boundary[concat_ranges(texts.offsets[1:] - tail_sizes, tail_sizes)] = False
        is_boundary[texts.offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        next_starts = boundaries[1:]
        text_ends = texts.offsets[1:][texts.owner_of(starts)]
        n_suffixes = np.maximum(
            np.minimum(next_starts, text_ends - self.depth + 1) - starts, 0
        )
        return starts, np.minimum(next_starts + self.trigger, text_ends), n_suffixes


def _merge_periodic_pieces(pieces: Pieces, texts: Texts) -> Pieces:
    """Merge overlapping same-key pieces in periodic text, where triggers recur every few bytes."""
    group_keys = [
        texts.owner_of(pieces.starts),
        pieces.starts // MAX_PIECE_WINDOWS,
        pieces.keys,
    ]
    rows, ends = merge_spans(group_keys, pieces.starts, pieces.ends)
    order = np.argsort(rows)
    return Pieces(pieces.starts[rows[order]], ends[order], pieces.keys[rows[order]])
