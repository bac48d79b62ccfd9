"""Tests for phrase and proximity search against a brute-force scan of every document."""

import random
import re

from tallycast.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    build_temporary_index,
)
from tallycast.llm.positional_index import build_index, read_index, search
from tallycast.llm.texts import ALPHANUMERIC_SPLITTER
from tests.llm.corpora import (
    DOCS_SCHEMA,
    to_multiset,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def split(text):
    return tuple(
        re.findall(
            ALPHANUMERIC_SPLITTER.pattern, (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(rows, items, ngram_size):
    ngrams = {}
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngrams.setdefault(words[start : start + ngram_size], set()).add(item_id)
    for doc_id, text in rows:
        words = split(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngrams)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngrams:
                    matched_positions |= set(range(start, start + size))
                    matched_ids |= ngrams[words[start : start + size]] - {None}
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(map(str, matched_ids))
        ), bool(matched_positions)


def collect_contamination_report(index, items, **options):
    rows = measure_contamination(index, items, **options).collect()
    return to_multiset(
        (*row[:3], tuple(row.item_ids), row.contaminated) for row in rows
    )


def test_contamination_matches_brute_force_on_edge_cases(frame):
    rows = make_edge_case_documents()
    rows += [
        (30, "Say: ONE-two,three!"),
        (31, "ends with alpha"),
        (32, "beta begins"),
        (33, "É"),
    ]
    passage = generate_text(2, 70).split()
    items = [
        (10, " ".join(passage[:14])),
        (9, " ".join(passage[8:30])),
        (9, "one two three"),
    ]
    items += [
        (2, "alpha beta"),
        (3, None),
        (4, "?!"),
        (None, "one"),
        (5, "ab " * 30),
        (6, "é"),
    ]
    items += [(7, " ".join(passage[40:49]) + " other"), (10, " ".join(passage[:14]))]
    docs = with_conflicting_columns(frame(rows, DOCS_SCHEMA))
    expected = list(brute_force_contamination(rows, items, 10))
    assert collect_contamination_report(
        build_temporary_index(docs.coalesce(1)), frame(items, ITEMS_SCHEMA)
    ) == to_multiset(expected)
    clean_df = drop_contaminated(
        docs, with_conflicting_columns(frame(items, ITEMS_SCHEMA))
    )
    assert clean_df.columns == docs.columns
    uncontaminated_rows = [row for row, report in zip(rows, expected) if not report[-1]]
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        uncontaminated_rows
    )


def test_proximity_search_finds_minimal_spans_across_blocks(spark, frame, tmp_path):
    rng, slop = random.Random(3), 2
    rows = [
        (n, " ".join(rng.choices("abcde", (9, 5, 3, 2, 1), k=n % 30)))
        for n in range(60)
    ]
    items = [(n, " ".join(rng.choices("abcde", k=2 + n % 4))) for n in range(16)]

    def contains_subsequence(words, phrase):
        remaining = iter(words)
        return all(term in remaining for term in phrase)

    expected = {
        (doc_id, str(item_id), end - start == len(phrase), pos)
        for doc_id, words in ((doc_id, split(text)) for doc_id, text in rows)
        for item_id, phrase in ((item_id, split(text)) for item_id, text in items)
        for start in range(len(words))
        for end in range(start + 1, min(start + len(phrase) + slop, len(words)) + 1)
        if contains_subsequence(words[start:end], phrase)
        and not contains_subsequence(words[start + 1 : end], phrase)
        and not contains_subsequence(words[start : end - 1], phrase)
        for pos in range(start, end)
    }
    build_index(frame(rows, DOCS_SCHEMA), str(tmp_path / "index"), segment_bytes=500)
    index = read_index(spark, str(tmp_path / "index"))
    matches = search(
        index, frame(items, ITEMS_SCHEMA), slop=slop, block_bytes=700
    ).collect()
    actual = {
        (r.doc_id, r.item_id, r.exact, pos)
        for r in matches
        for pos in range(r.start, r.end)
    }
    assert actual == expected and {exact for _, _, exact, _ in actual} == {True, False}


def test_handles_empty_tables_and_segments_without_words(frame):
    assert not collect_contamination_report(
        build_temporary_index(frame([], DOCS_SCHEMA)), frame([(1, "a")], ITEMS_SCHEMA)
    )
    index = build_temporary_index(
        frame([(1, None), (2, "a")], DOCS_SCHEMA).repartition(2)
    )
    assert collect_contamination_report(index, frame([], ITEMS_SCHEMA)) == to_multiset(
        [(1, 0, 0, (), False), (2, 1, 0, (), False)]
    )
    index = build_temporary_index(frame([(1, None)], DOCS_SCHEMA))
    assert collect_contamination_report(
        index, frame([(1, "a")], ITEMS_SCHEMA)
    ) == to_multiset([(1, 0, 0, (), False)])
