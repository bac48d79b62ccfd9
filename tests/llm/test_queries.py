"""Test the built-in corpus queries end to end against SQL, plain Python and held-out labels."""

import html
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallycast.llm import duckdb_sql, queries
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import to_multiset
from tests.llm.test_quality_rules import brute_force_quality_metrics


def collect_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_classes",
        "repeated_bytes",
        "repeated_passages",
        "benchmark_overlap",
    ],
)
def test_query_matches_sql(spark, tiny_dir, name):
    expected = run_sql(getattr(duckdb_sql, name.upper()), tiny_dir)
    assert_same_rows(getattr(queries, name)(spark, tiny_dir), expected)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_accuracy_on_held_out_documents(spark, small_dir, query, label):
    scores = query(spark, small_dir).collect()
    assert to_multiset(row[:1] for row in scores) == to_multiset(
        collect_sql_rows("SELECT doc_id FROM documents", small_dir)
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    true_labels = dict(
        collect_sql_rows(f"SELECT doc_id, {label} FROM labels", small_dir)
    )
    held_out_rows = [
        row for row in scores if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        > 0.95
    )


def test_quality_rules_keep_high_quality_documents_meeting_min_length(spark, small_dir):
    texts = dict(collect_sql_rows("SELECT doc_id, text FROM documents", small_dir))
    quality_labels = dict(
        collect_sql_rows("SELECT doc_id, quality FROM labels", small_dir)
    )
    results = queries.evaluate_quality_rules(spark, small_dir).collect()
    for row in results:
        assert row[1:6] == brute_force_quality_metrics(texts.pop(row.doc_id))
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    assert not texts and not any(row.kept and row.base_failed for row in results)
    labeled_rows = [
        row for row in results if row.doc_id in quality_labels and not row.base_failed
    ]
    assert (
        np.mean([row.kept == quality_labels[row.doc_id] for row in labeled_rows]) > 0.98
    )


def test_packed_sequence_checksums_match_document_token_ids(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in collect_sql_rows(
            "SELECT doc_id, text FROM documents", tiny_dir
        )
    }
    chunks = queries.packed_sequences(spark, tiny_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids.values()))
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )


def test_page_texts_extracts_article_text(spark, small_dir):
    expected = []
    for page_id, url, page_html in collect_sql_rows(
        "SELECT page_id, url, html FROM pages", small_dir
    ):
        article = re.search("<article>.*</article>", page_html, re.DOTALL)[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(queries.page_texts(spark, small_dir)) == to_multiset(expected)


def expected_chat_digests(turns: list[tuple]) -> dict[int, tuple]:
    """Return the expected round-trip digests for ordered (conv_id, role, text) rows."""
    digests = {}
    for conv_id in {turn[0] for turn in turns}:
        messages = [
            (role, text or "")
            for turn_conv_id, role, text in turns
            if turn_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        digests[conv_id] = len(messages), transcript, len(loss_text), loss_digest
    return digests


def test_multi_segment_conversations_round_trip(spark, tiny_dir):
    turns_df = queries.read_corpus_table(spark, tiny_dir, "conversations")
    report = queries.chat_round_trip(
        turns_df.withColumn("turn", 100 * turns_df["turn"])
    ).collect()
    source_turns = collect_sql_rows(
        "SELECT conv_id, role, text FROM conversations ORDER BY turn", tiny_dir
    )
    assert {row.conv_id: row[1:5] for row in report} == expected_chat_digests(
        source_turns
    )
