"""Word shingles (overlapping n-grams) for near-duplicate detection."""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

from tallycast.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    parent_indices,
    concat_ranges,
    rolling_hash,
    mix64,
    window_codes,
)
from tallycast.llm.texts import WHITESPACE_SPLITTER, Texts, WordSplitter


@dataclass(frozen=True)
class Shingling:
    """Shingles of ``width`` words. A shorter text yields one shingle, or none if it has no words."""

    width: int = 5
    rule: WordSplitter = replace(WHITESPACE_SPLITTER, fold_case=True)

    def hashes(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes, stable across batches, and the shingle count per text."""
        words = texts.words(self.rule)
        hashes, counts = self._windows(words.hashes(), words.counts, rolling_hash)
        return mix64(hashes), counts

    def codes(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return collision-free, batch-local shingle codes and the shingle count per text."""
        words = texts.words(self.rule)
        return self._windows(words.encode()[0] + 1, words.counts, window_codes)

    def _windows(
        self, words: np.ndarray, n_words: np.ndarray, encode_windows: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.maximum(n_words, self.width)
        offsets = sizes_to_offsets(sizes)
        padded = np.zeros(offsets[-1], words.dtype)
        padded[concat_ranges(offsets[:-1], n_words)] = words
        counts = np.where(n_words > 0, sizes - self.width + 1, 0)
        return (
            encode_windows(padded, self.width)[concat_ranges(offsets[:-1], counts)],
            counts,
        )


def distinct_per_text(
    shingles: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle, text index) pairs, sorted by shingle."""
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_indices = parent_indices(counts)[order]
    is_run_start = run_start_mask(shingles, text_indices)
    return shingles[is_run_start], text_indices[is_run_start]
