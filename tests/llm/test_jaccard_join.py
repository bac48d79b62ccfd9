"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction

import pytest

from tallycast.llm import jaccard_join
from tallycast.llm.components import connected_components
from tallycast.llm.jaccard_join import drop_near_duplicates, similarity_join
from tallycast.llm.lsh_forest import Forest
from tallycast.llm.texts import WHITESPACE_SPLITTER
from tests.llm.corpora import (
    DOCS_SCHEMA,
    to_multiset,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def find_connected_components(adjacency):
    roots = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += adjacency[node]
    return roots


def brute_force_clusters(rows):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(WHITESPACE_SPLITTER.pattern, (text or "").lower())
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + 5]) for start in starts}
    shingles.pop(None, None)

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and Fraction(overlap, len(a) + len(b) - overlap) >= Fraction(
            4, 5
        )

    adjacency = {
        a: [b for b in shingles if a != b and is_similar(shingles[a], shingles[b])]
        for a in shingles
    }
    roots = find_connected_components(adjacency)
    return to_multiset(
        (doc_id, roots[doc_id], len(adjacency[doc_id])) for doc_id in shingles
    )


def classes(docs):
    return to_multiset(similarity_join(docs).select("doc_id", "class_id", "n_links"))


def test_clusters_and_link_counts_match_brute_force_on_edge_cases(frame):
    rows = [row for row in make_edge_case_documents() if row[0] != 10]
    edited_text = generate_text(30, 200)
    for doc_id in range(100, 110):
        rows.append(
            (doc_id, edited_text := replace_random_words(edited_text, doc_id, 3))
        )
    # Sharing 80 of 100 shingles is exactly at the similarity threshold; 79 is just below it.
    words = generate_text(31, 104).split()
    rows += [(200 + n, " ".join(words[:size])) for n, size in enumerate((104, 84, 83))]
    rows += [(210, "Short And Loud"), (211, "short  and\nloud"), (212, "short and")]
    assert classes(
        with_conflicting_columns(frame(rows, DOCS_SCHEMA))
    ) == brute_force_clusters(rows)


def test_groups_spanning_multiple_blocks_preserve_all_links(frame, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 40)
    base = generate_text(1, 120)
    boilerplate = generate_text(2, 100)
    rows = [(n, replace_random_words(base, n % 130, 1 + n % 2)) for n in range(160)]
    rows += [
        (1000 + n, f"{boilerplate} {generate_text(n // 2, 25)} {n}") for n in range(90)
    ]
    assert classes(frame(rows, DOCS_SCHEMA)) == brute_force_clusters(rows)


def test_links_near_identical_documents_without_pairwise_comparison(frame, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 40)
    monkeypatch.setattr(jaccard_join, "_similarities", None)
    rows = [
        (n, replace_random_words(generate_text(1, 300), n % 900, 2))
        for n in range(1000)
    ]
    assert classes(frame(rows, DOCS_SCHEMA)) == to_multiset(
        (n, 0, 999) for n in range(1000)
    )


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(frame):
    text = generate_text(1, 100)
    rows = [
        (4, text),
        (2, replace_random_words(text, 1, 1)),
        (2, replace_random_words(text, 1, 1)),
        (None, text),
    ]
    rows += [(5, None), (6, ""), (7, "either"), (7, "or")]
    docs = with_conflicting_columns(frame(rows, DOCS_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(2,), (None,), (5,), (6,), (7,)]
    )


def test_empty_input_produces_no_clusters(frame):
    assert not classes(frame([], DOCS_SCHEMA))


def test_high_collision_trees_keep_long_prefixes_and_meet_target_recall():
    forest = Forest()
    depths = forest.shorten(
        {(3, 7): 50_000, (9, 6): 80_000, (1, 7): 1}, n_texts=100_000
    )
    assert (depths[3], depths[9]) == (8, 7) and depths[1] <= 6
    assert forest.recall_at(depths) >= forest.recall
    assert sum(Forest(recall=0.999).shorten({}, 10)) > sum(forest.shorten({}, 10))
    with pytest.raises(ValueError):
        Forest(threshold=0.1, n_trees=2)


def test_finds_connected_components_across_tasks(frame):
    nodes = random.Random(1).sample(range(1000), 100)
    edges = [*zip(nodes[:24], nodes[1:25]), *((nodes[30], node) for node in nodes[31:])]
    adjacency = {node: [] for edge in edges for node in edge}
    for left, right in edges:
        adjacency[left].append(right)
        adjacency[right].append(left)
    components_df = connected_components(
        frame(edges, "left bigint, right bigint"), edges_per_task=30
    )
    assert to_multiset(components_df) == to_multiset(
        find_connected_components(adjacency).items()
    )
