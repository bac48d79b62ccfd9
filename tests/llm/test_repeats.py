"""Test byte-level and word-level deduplication against a brute-force index of all windows."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.llm import exchange, repeats
from tallycast.llm.documents import select_keyed_texts
from tallycast.llm.substring_dedup import SuperKmers, remove_repeated_passages
from tallycast.llm.suffix_dedup import PrefixFreeParsing, remove_repeated_bytes
from tallycast.llm.texts import WHITESPACE_SPLITTER, Texts, copy_slices
from tests.llm.corpora import (
    DOCS_SCHEMA,
    to_multiset,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def split(text):
    return tuple(re.findall(WHITESPACE_SPLITTER.pattern, text or ""))


def encode(text):
    return (text or "").encode()


def brute_force_deduplicate(rows, tokenize, window_size):
    """Yield each doc ID and its tokens, dropping windows that also occur under a lower ID."""
    sequences = [(doc_id, tokenize(text)) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, tokens in sorted(row for row in sequences if row[0] is not None):
        for start in range(len(tokens) - window_size + 1):
            min_doc_ids.setdefault(tokens[start : start + window_size], doc_id)
    for doc_id, tokens in sequences:
        duplicate_mask = np.zeros(len(tokens), bool)
        for start in range(len(tokens) - window_size + 1 if doc_id is not None else 0):
            if min_doc_ids[tokens[start : start + window_size]] < doc_id:
                duplicate_mask[start : start + window_size] = True
        yield doc_id, type(tokens)(
            token
            for token, is_duplicate in zip(tokens, duplicate_mask)
            if not is_duplicate
        )


def kept_bytes(result):
    return to_multiset((row.doc_id, bytes(row.kept_bytes)) for row in result)


def collect_retained_words(result):
    return to_multiset((row.doc_id, split(row.kept_text)) for row in result)


small_alphabet_texts = st.lists(st.text("ab ", max_size=90), min_size=1, max_size=5)


@settings(deadline=None, max_examples=150)
@given(small_alphabet_texts, st.sampled_from([8, 9, 17, 50]))
def test_prefix_free_parsing_builds_sorted_suffix_array(texts, depth):
    prefixes = [
        text[start : start + depth]
        for text in texts
        for start in range(len(text) - depth + 1)
    ]
    suffix_array = PrefixFreeParsing(depth).suffix_array(Texts.of(pa.array(texts)))
    assert sorted(suffix_array) == list(range(len(prefixes)))
    assert [prefixes[index] for index in suffix_array] == sorted(prefixes)


@settings(deadline=None, max_examples=100)
@given(small_alphabet_texts)
def test_every_window_is_covered_by_chunk_with_same_key(texts):
    batch = Texts.of(pa.array(texts))
    for method in (PrefixFreeParsing(10), PrefixFreeParsing(50), SuperKmers(4, 2)):
        chunks = method.cut(batch)
        windows = method.windows(batch)
        assert all(chunks.ends <= batch.offsets[batch.owner_of(chunks.starts) + 1])
        window_chunks = method.cut(
            Texts.of(copy_slices(batch.data, windows.starts, windows.ends))
        )
        for start, end, key in zip(
            windows.starts, windows.ends, window_chunks.keys, strict=True
        ):
            assert any(
                (chunks.starts <= start) & (chunks.ends >= end) & (chunks.keys == key)
            )


@pytest.mark.parametrize("unit", ["a", "ab ", "word "])
def test_long_periodic_text_yields_few_distinct_chunks(unit):
    batch = Texts.of(pa.array([unit * 100_000]))
    for method in (PrefixFreeParsing(50), SuperKmers(50, 6)):
        chunks = copy_slices(batch.data, *method.cut(batch)[:2])
        assert chunks.nbytes < 4 * len(batch.data) and chunks.unique().nbytes < 20_000


def test_repeated_bytes_match_brute_force_on_edge_cases(frame):
    rows = make_edge_case_documents()
    docs_df = with_conflicting_columns(frame(rows, DOCS_SCHEMA)).repartition(3)
    result = remove_repeated_bytes(docs_df).collect()
    assert kept_bytes(result) == to_multiset(brute_force_deduplicate(rows, encode, 50))
    for row in result:
        spans = row.removed_spans
        assert all(
            prev_span.end < next_span.start
            for prev_span, next_span in zip(spans, spans[1:])
        )
        n_removed = len(encode(row.text)) - len(row.kept_bytes)
        assert sum(end - start for start, end in spans) == n_removed
        assert row["a.b"] == "extra" and (row.kept_text == row.text or spans)
    by_id = {row.doc_id: row for row in result}
    # The two emoji differ only in their last byte, so the retained bytes are not valid UTF-8.
    assert (bytes(by_id[23].kept_bytes), by_id[23].kept_text) == (b"x\x81", "x😁")
    assert by_id[8].kept_text.startswith("è") and by_id[17].kept_text == "bb"


def test_repeated_passages_match_brute_force_on_edge_cases(frame):
    rows = make_edge_case_documents()
    docs_df = with_conflicting_columns(frame(rows, DOCS_SCHEMA))
    result = remove_repeated_passages(docs_df, n_passes=2).collect()
    assert collect_retained_words(result) == to_multiset(
        brute_force_deduplicate(rows, split, 50)
    )
    assert all(row.kept_text == row.text for row in result if not row.removed_spans)


def test_hot_keys_and_multi_hop_shuffle_preserve_all_windows(frame, monkeypatch):
    monkeypatch.setattr(exchange, "SHARD_BYTES", 2000)
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 12)
    monkeypatch.setattr(repeats, "PROBE_STRIDE", 2)
    shared_text = generate_text(1, 9)
    rows = [
        (n, f"{generate_text(n % 70, 7)} {shared_text} {generate_text(n % 90, 7)}")
        for n in range(150)
    ]
    docs_df = frame(rows, DOCS_SCHEMA).coalesce(2)
    for method in (PrefixFreeParsing(50), SuperKmers(12, 2)):
        assert len(
            repeats._estimate_size_and_hot_keys(select_keyed_texts(docs_df), method)[1]
        )
    byte_result = remove_repeated_bytes(docs_df, n_passes=1).collect()
    assert kept_bytes(byte_result) == to_multiset(
        brute_force_deduplicate(rows, encode, 50)
    )
    word_result = remove_repeated_passages(docs_df, 12, 2).collect()
    assert collect_retained_words(word_result) == to_multiset(
        brute_force_deduplicate(rows, split, 12)
    )


def test_identical_chunks_are_combined_before_shuffle():
    docs = {
        "doc_id": range(500),
        "text_crc": [0] * 500,
        "text": [generate_text(1, 60)] * 500,
    }
    (records,) = repeats._emit_piece_records(
        [pa.record_batch(docs)], SuperKmers(50, 6), np.zeros(0), 0, 1
    )
    combined = repeats._combine_duplicate_pieces(records)
    assert set(combined.drop_null()["doc_id"].to_pylist()) == {0}
    assert max(Counter(combined["key"].to_pylist()).values()) == 1


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(frame, remove):
    assert remove(frame([], DOCS_SCHEMA), n_passes=1).collect() == []
