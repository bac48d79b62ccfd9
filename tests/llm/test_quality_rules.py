"""Tests for quality rule counts against a pure Python reference, and for threshold boundaries."""

import random
import re
from collections import Counter

import pytest

from tallycast.llm.quality_rules import COUNTS, Rule, apply_rules
from tallycast.llm.texts import WHITESPACE_SPLITTER
from tests.llm.corpora import (
    DOCS_SCHEMA,
    to_multiset,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_quality_metrics(text):
    words = re.findall(WHITESPACE_SPLITTER.pattern, text)
    lines = [
        line
        for line in text.split("\n")
        if re.search(WHITESPACE_SPLITTER.pattern, line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_edge_cases(frame):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "a\n",
        "#<",
        "\r\n",
        " \n",
        "😀\x0b",
        "\xa0",
    ]
    rows = make_edge_case_documents() + [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(60)
    ]
    result_df = apply_rules(with_conflicting_columns(frame(rows, DOCS_SCHEMA)))
    expected = (
        (doc_id, *brute_force_quality_metrics(text or "")) for doc_id, text in rows
    )
    assert to_multiset(result_df.select("doc_id", *COUNTS)) == to_multiset(expected)


def test_low_quality_documents_fail_only_the_expected_rule(frame):
    words = [f"word{n}" if n % 4 else "the" for n in range(100)]
    lines = [" ".join(words[start : start + 10]) for start in range(0, 100, 10)]
    cases = {
        " ".join(words[:50]): [],
        " ".join(words[:49]): ["n_words"],
        " ".join(words) + "#" * 10: [],
        " ".join(words) + "#" * 11: ["symbol_ratio"],
        " ".join(words).upper(): ["capital_ratio"],
        " ".join(words).replace("the", "thee"): ["stop_word_ratio"],
        " ".join(words) + "x" * 2000: ["mean_word_length"],
        " ".join(words[:75] + words[:25]): [],
        " ".join(words[:74] + words[:26]): ["repeat_word_ratio"],
        "- " + "\n- ".join(lines): ["bullet_line_ratio"],
        "...\n".join(lines): ["ellipsis_line_ratio"],
    }
    results = apply_rules(frame(list(enumerate(cases)), DOCS_SCHEMA)).collect()
    assert {row.text: row.failed_rules for row in results} == cases
    assert all(row.kept == (not row.failed_rules) for row in results)


def test_rules_run_as_projection_without_python_udfs_or_shuffle(spark, frame, tmp_path):
    frame(
        [(1, generate_text(1, 5)), (2, generate_text(2, 9))], DOCS_SCHEMA
    ).write.parquet(str(tmp_path / "docs"))
    result_df = apply_rules(
        spark.read.parquet(str(tmp_path / "docs")), [Rule("n_words", high=5)]
    )
    assert to_multiset(result_df.select("doc_id", "kept")) == to_multiset(
        [(1, True), (2, False)]
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Exchange|Generate", plan)
    assert apply_rules(frame([], DOCS_SCHEMA), rules=[]).collect() == []
    with pytest.raises(ValueError):
        Rule("n_wrds", low=1)
