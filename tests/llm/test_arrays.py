"""Tests for the array helpers against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.llm.arrays import merge_spans, rolling_hash, sliding_min, window_codes
from tallycast.llm.texts import WHITESPACE_SPLITTER, ALPHANUMERIC_SPLITTER, Texts

fast_settings = settings(deadline=None, max_examples=80)


@fast_settings
@given(st.lists(st.sampled_from([0, 1, 2**30]), max_size=40), st.integers(1, 12))
def test_sliding_window_functions_match_list_slicing(values, width):
    windows = [
        values[start : start + width] for start in range(len(values) - width + 1)
    ]
    array = np.array(values, np.uint64)
    assert sliding_min(array, width).tolist() == list(map(min, windows))
    codes = window_codes(array, width)
    hashes = rolling_hash(array, width)
    assert len(codes) == len(hashes) == len(windows)
    for i, left in enumerate(windows):
        for j, right in enumerate(windows):
            assert (codes[i] < codes[j]) == (left < right)
            assert (hashes[i] == hashes[j]) == (left == right)


@fast_settings
@given(st.lists(st.none() | st.text("aB é\n\x00-語", max_size=30), max_size=6))
def test_word_splitting_matches_splitter_regex(texts):
    for splitter in (WHITESPACE_SPLITTER, ALPHANUMERIC_SPLITTER):
        normalized = [
            (text or "").replace("B", "b" if splitter.fold_case else "B")
            for text in texts
        ]
        expected = [re.findall(splitter.pattern, text) for text in normalized]
        words = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).words(splitter)
        word_ids, vocabulary = words.encode()
        assert words.counts.tolist() == list(map(len, expected))
        assert [word.decode() for word in vocabulary.take(word_ids).to_pylist()] == sum(
            expected, []
        )
        assert (
            len(set(zip(word_ids, words.hashes())))
            == len(set(words.hashes()))
            == len(vocabulary)
        )


def test_merges_overlapping_and_adjacent_spans_per_key():
    key, starts, ends = np.array(
        [(2, 0, 9), (1, 4, 6), (1, 0, 4), (1, 7, 8), (2, 3, 5)]
    ).T
    indices, merged_ends = merge_spans([key], starts, ends)
    assert list(zip(key[indices], starts[indices], merged_ends)) == [
        (1, 0, 6),
        (1, 7, 8),
        (2, 0, 9),
    ]
