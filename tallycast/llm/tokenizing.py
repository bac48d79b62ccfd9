"""Batch tokenization with a cache, so that each distinct word is tokenized only once."""

import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tallycast.llm.arrays import sizes_to_offsets, batch_slices
from tallycast.llm.texts import Texts, copy_slices

MAX_CACHE_BYTES = 48 * 2**20
ENCODE_BYTES = 2**15
_BLANKS, _MARKS = " \n", ".,;:!?"
# Bit 0 flags whitespace and bit 1 punctuation. A text is split before such a byte only if the
# preceding byte has the same bit set in _ENDS_PART.
_STARTS_PART = bytes(
    (chr(value) in _BLANKS) | (chr(value) in _MARKS) << 1 for value in range(256)
)
_ENDS_PART = bytes(
    (0x20 < value < 0x7F) | bytes([value]).isalnum() << 1 for value in range(256)
)
# Latin, Greek or Cyrillic letters with an optional leading space, which a byte-level
# pre-tokenizer never splits.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-џ]+\z"
# The byte-level alphabet maps printable bytes to themselves and the rest, in order, to code
# points starting at U+0100.
_UNPRINTABLE = [
    value for value in range(256) if value == 0x20 or not chr(value).isprintable()
]
_MODEL_ALPHABET = [
    0x100 + _UNPRINTABLE.index(v) if v in _UNPRINTABLE else v for v in range(256)
]


class CachingTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, but faster.

    A byte-level tokenizer never merges across the start of whitespace, or from a letter into
    punctuation. Texts are split at those boundaries and each segment's token ids are cached.
    Plain words skip pre-tokenization and go directly to the subword model. Other tokenizer types
    receive whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _has_byte_level_splitting(self._tokenizer)
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        bounds = self._part_bounds(texts)
        segments = copy_slices(texts.data, bounds[:-1], bounds[1:]).dictionary_encode()
        ids = self._ids_of(segments.dictionary).take(segments.indices)
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(bounds, texts.offsets)]
        return ids.values.to_numpy(), np.diff(token_offsets)

    def _part_bounds(self, texts: Texts) -> np.ndarray:
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._may_cut:
            raw = texts.data.tobytes()
            start_flags = np.frombuffer(raw.translate(_STARTS_PART), np.uint8)
            end_flags = np.frombuffer(raw.translate(_ENDS_PART), np.uint8).copy()
            # Two-byte characters at or above U+00C0 are never whitespace.
            end_flags[1:] |= (texts.data[:-1] >= 0xC3) & (texts.data[:-1] <= 0xDF)
            is_boundary[1:-1] = start_flags[1:] & end_flags[:-1]
            # A single newline is not part of the word that follows it.
            is_boundary[1:-1] |= (
                is_boundary[:-2] & (texts.data[:-1] == ord("\n")) & (end_flags[1:] > 1)
            )
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        if self._parts.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        # It is cheaper to build the hash table on the segments and probe it with the larger cache.
        matches = pc.index_in(self._parts, segments)
        cache_idx = np.full(len(segments), -1)
        cache_idx[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        misses = np.flatnonzero(cache_idx < 0)
        is_plain = pc.match_substring_regex(
            segments.take(misses).cast(pa.large_string()), _PLAIN_WORD
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & self._may_cut
        for rows, tokenize in (
            (misses[is_plain], self._merge),
            (misses[~is_plain], self._tokenize),
        ):
            cache_idx[rows], uncached = len(self._parts) + np.arange(
                len(rows)
            ), segments.take(rows)
            slices = batch_slices(pc.binary_length(uncached).to_numpy(), ENCODE_BYTES)
            ids = (_as_lists(tokenize(uncached[row_slice])) for row_slice in slices)
            self._ids = pa.concat_arrays([self._ids, *ids])
            self._parts = pa.concat_arrays([self._parts, uncached])
        return self._ids.take(cache_idx)

    def _merge(self, words: pa.Array) -> list[list[int]]:
        texts = Texts.of(words)
        tokenize = self._tokenizer.model.tokenize
        model_input = texts.data.tobytes().decode("latin-1").translate(_MODEL_ALPHABET)
        bounds = pairwise(texts.offsets.tolist())
        return [
            [token.id for token in tokenize(model_input[start:end])]
            for start, end in bounds
        ]

    def _tokenize(self, segments: pa.Array) -> list[list[int]]:
        strings = (
            segments.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _forget(self) -> None:
        self._parts = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))


def _as_lists(id_lists: list[list[int]]) -> pa.Array:
    ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
    return pa.LargeListArray.from_arrays(
        sizes_to_offsets(np.fromiter(map(len, id_lists), int)), ids
    )


def _has_byte_level_splitting(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip
            or token.lstrip
            or token.single_word
            or token.content.isalpha()
            or set(token.content) & set(_BLANKS + _MARKS)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
