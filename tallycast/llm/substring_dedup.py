"""Word-level passage deduplication using super-k-mer partitioning.

The approach is adapted from genomic k-mer counting (Deorowicz et al., "KMC 2", 2015), with words
instead of bases. A window's *minimiser* is its short word n-gram with the lowest hash. Identical
windows share a minimiser, as do most adjacent ones. Adjacent windows that share one are shuffled to
its bucket as a single string, a *super-k-mer*, so the text is shuffled about three times instead of
once per word in a window. Each bucket then expands its strings back into windows and sorts them.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.arrays import (
    run_start_mask,
    concat_ranges,
    rolling_hash,
    run_starts_and_sizes,
    mix64,
    sliding_min,
    window_codes,
)
from tallycast.llm.repeats import (
    MAX_PIECE_WINDOWS,
    Pieces,
    with_duplicate_spans,
    remove_spans,
)
from tallycast.llm.texts import WHITESPACE_SPLITTER, Texts


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, minimiser_words: int = 6, n_passes: int = 1
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly; the whitespace itself is ignored.
    Windows are matched against the original input, so the earliest occurrence is always kept.
    Every input row is returned with ``removed_spans``, the removed UTF-8 byte ranges, and
    ``kept_text``, the otherwise unmodified remaining text.

    Null, empty and short texts are returned unchanged. Rows with the same ID are not deduplicated
    against each other, and rows with a null ID are excluded from matching. Empty input returns an
    empty DataFrame. ``minimiser_words`` and ``n_passes`` only affect performance.
    """
    with_spans = with_duplicate_spans(
        docs, SuperKmers(window_words, minimiser_words), n_passes
    )
    kept_bytes = remove_spans(F.col("text"), F.col("removed_spans"))
    return with_spans.withColumn("kept_text", kept_bytes.cast("string"))


@dataclass(frozen=True)
class SuperKmers:
    """Windows of ``width`` words, grouped by their minimiser of ``minimiser_width`` words."""

    width: int
    minimiser_width: int

    def __post_init__(self) -> None:
        if not 0 < self.minimiser_width < self.width:
            raise ValueError(
                "A minimiser needs at least one word, and fewer than a window."
            )

    def cut(self, texts: Texts) -> Pieces:
        """Split texts into super-k-mers, keyed by their minimiser."""
        words = texts.words(WHITESPACE_SPLITTER)
        hashes = mix64(rolling_hash(words.hashes(), self.minimiser_width))
        windows = words.window_starts(self.width)
        minimisers = sliding_min(hashes, self.width - self.minimiser_width + 1)[windows]
        is_run_start = run_start_mask(minimisers, windows - np.arange(len(windows)))
        piece_starts, sizes = run_starts_and_sizes(
            concat_ranges(0, run_starts_and_sizes(is_run_start)[1]) % MAX_PIECE_WINDOWS
            == 0
        )
        last_words = windows[piece_starts] + sizes + self.width - 2
        # Minimisers are biased towards small values, so rehash them to balance the buckets.
        keys = mix64(minimisers[piece_starts])
        return Pieces(words.starts[windows[piece_starts]], words.ends[last_words], keys)

    def windows(self, texts: Texts) -> Pieces:
        """Return each window's range, from the start of its first word to the end of its last."""
        words = texts.words(WHITESPACE_SPLITTER)
        windows = words.window_starts(self.width)
        keys = mix64(rolling_hash(words.hashes(), self.width)[windows])
        return Pieces(words.starts[windows], words.ends[windows + self.width - 1], keys)

    def classes(self, texts: Texts) -> np.ndarray:
        """Sort the windows by their words and assign identical windows the same class ID."""
        words = texts.words(WHITESPACE_SPLITTER)
        codes = window_codes(words.encode()[0], self.width)[
            words.window_starts(self.width)
        ]
        return np.unique(codes, return_inverse=True)[1]
