"""Tests that sequence packing round-trips the tokenizer's token IDs exactly."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallycast.llm.packing import decompose, pack_documents, write_buckets
from tallycast.llm.queries import default_tokenizer
from tallycast.llm.texts import Texts
from tallycast.llm.tokenizing import CachingTokenizer
from tests.llm.corpora import (
    DOCS_SCHEMA,
    to_multiset,
    make_edge_case_documents,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"a7éíß×Ωж語😀 \n\t\r.,!'\xa0\x85 \x1f",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer_pair(request):
    tokenizer_json = (
        Path(default_tokenizer()).with_name(request.param).read_text(encoding="utf-8")
    )
    return Tokenizer.from_str(tokenizer_json), CachingTokenizer(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
    )
)
def test_caching_tokenizer_matches_reference_tokenizer(tokenizer_pair, texts):
    reference_tokenizer, caching_tokenizer = tokenizer_pair
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, counts = caching_tokenizer.encode(Texts.of(pa.array(texts)))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_decomposes_lengths_into_powers_of_two():
    doc_indices, lengths = decompose(np.array([1300, 1, 2048, 3]), 1024)
    assert lengths.tolist() == [1024, 256, 16, 4, 1, 1024, 1024, 2, 1]
    assert doc_indices.tolist() == [0, 0, 0, 0, 1, 2, 2, 3, 3]


def test_packing_preserves_all_token_ids_on_edge_cases(spark, frame, tmp_path):
    rows = make_edge_case_documents()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        start = 0
        while start < len(ids):
            length = min(1024, 1 << (len(ids) - start).bit_length() - 1)
            chunk = np.array(ids[start : start + length], "<u4").tobytes()
            expected.append((doc_id, start, length, len(ids), chunk))
            start += length
    docs = with_conflicting_columns(frame(rows, DOCS_SCHEMA))
    write_buckets(
        pack_documents(docs.coalesce(1), default_tokenizer()), str(tmp_path / "out")
    )
    repacked_df = pack_documents(docs.repartition(3), default_tokenizer())
    chunks = (
        spark.read.parquet(str(tmp_path / "out")).select(repacked_df.columns).collect()
    )
    assert to_multiset(chunk[:5] for chunk in chunks) == to_multiset(expected)
    assert to_multiset(chunks) == to_multiset(repacked_df)
    sorted_by_id = sorted({chunk.sequence_id: chunk.length for chunk in chunks}.items())
    assert [length for _, length in sorted_by_id] == sorted(
        chunk.length for chunk in chunks
    )
    assert {"length=1", "length=1024"} <= set(os.listdir(tmp_path / "out"))


def test_sequence_numbering_distributes_skewed_doc_ids_evenly(spark):
    docs = spark.range(4000, numPartitions=4).selectExpr(
        "nullif(id % 2, 0) doc_id", "'' text"
    )
    by_id_prefix = pack_documents(docs, default_tokenizer()).groupBy(
        F.shiftright("sequence_id", 31)
    )
    assert [
        n for _, n in by_id_prefix.agg(F.count_distinct("sequence_id")).collect()
    ] == [500] * 8


def test_handles_empty_input_and_rejects_invalid_max_length(frame):
    assert pack_documents(frame([], DOCS_SCHEMA), default_tokenizer()).collect() == []
    with pytest.raises(ValueError):
        pack_documents(frame([], DOCS_SCHEMA), default_tokenizer(), max_length=1000)
