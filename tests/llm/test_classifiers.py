"""Tests for the toxicity tagger and co-trained quality classifier. The toxic words are made up."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallycast.llm.cotraining import CoTrainingSettings, classify_quality
from tallycast.llm.crf import fit_crf, forward_backward
from tallycast.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    DOCS_SCHEMA,
    to_multiset,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
DOCS_WITH_METADATA_SCHEMA = f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint"
TOXIC_WORDS = ["grumpfish", "grumpfoot", "Snarlhead"]


def test_crf_marginals_match_brute_force():
    emissions = np.random.default_rng(1).normal(0, 2, 9)
    transition = 1.3
    is_continuation = np.array([0, 1, 1, 1, 0, 0, 1, 1, 1], bool)
    tags = np.array(list(product((0, 1), repeat=9)))
    pairs = tags * np.roll(tags, 1, axis=1) * is_continuation
    weights = np.exp(tags @ emissions + transition * pairs.sum(axis=1))
    marginals = forward_backward(emissions, transition, is_continuation)
    assert marginals.single == pytest.approx(weights @ tags / weights.sum())
    assert marginals.pair == pytest.approx(weights @ pairs / weights.sum())
    assert marginals.log_partition.sum() == pytest.approx(np.log(weights.sum()))
    extreme_emissions = np.tile([900.0, 900.0, -900.0], 50_000)
    extreme_marginals = forward_backward(
        extreme_emissions, 40.0, np.arange(150_000) > 0
    )
    assert np.isfinite(extreme_marginals.single).all()


def test_crf_transition_tags_context_dependent_toxic_word():
    word_ids = np.random.default_rng(1).integers(0, 6, 6000)
    word_ids[1:][word_ids[:-1] == 0] = 1
    tags = (word_ids == 0) | (word_ids == 1) & (np.roll(word_ids, 1) == 0)
    weights = fit_crf(np.arange(6)[:, None], word_ids, tags, np.arange(6000) > 0, 0.1)
    emissions = weights.features[[2, 1, 3, 0, 1, 4]] + weights.bias
    marginals = forward_backward(emissions, weights.transition, np.arange(6) > 0).single
    assert (marginals > 0.5).tolist() == [False, False, False, True, True, False]


@pytest.fixture(scope="module")
def insulting(frame):
    """Return 200 documents, every fifth starting with a toxic word, and labels for 150 of them."""
    rng = random.Random(1)
    prefixes = [f"{rng.choice(TOXIC_WORDS)} " * (n % 5 == 0) for n in range(200)]
    rows = [
        (1000 + n, prefix + generate_text(100 + n, 40))
        for n, prefix in enumerate(prefixes)
    ]
    labels = [(1000 + n, None, int(n % 5 == 0)) for n in range(150)]
    return rows, frame(
        [*labels, (None, 1, 1), (1000, 0, 0), (1001, 1, None), (9999, 0, 1)],
        LABELS_SCHEMA,
    )


def test_learns_toxic_words_from_document_labels_and_handles_edge_cases(
    frame, insulting
):
    rows, labels = insulting
    long_text = f"{generate_text(1, 50_000)} grumpfish"
    rows = [
        *rows,
        *make_edge_case_documents(),
        (30, "é語 SNARLHEAD, grumpfoot! lo grumpfeet"),
        (31, long_text),
    ]
    docs = with_conflicting_columns(frame(rows, DOCS_SCHEMA))
    model = fit_toxicity(docs, with_conflicting_columns(labels))
    scored = score_toxicity(docs, model).collect()
    toxic_ids = {30, 31, *range(1000, 1200, 5)}
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.spans} == toxic_ids
    assert {row.doc_id for row in scored if row.score >= 0.5} - {31} == toxic_ids - {31}
    spans = {row.doc_id: [span[:2] for span in row.spans] for row in scored}
    assert spans[30][0] == (3, 23) and spans[31] == [
        (len(long_text) - 9, len(long_text))
    ]
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        (row.doc_id,) for row in scored if row.score < 0.5
    )


def test_span_annotations_determine_learned_words(frame, insulting):
    rows, labels = insulting
    annotations = [
        (doc_id, 0, 9) for doc_id, text in rows if text.startswith("Snarlhead")
    ]
    spans = frame([*annotations, (1000, None, 3)], "doc_id bigint, start int, end int")
    model = fit_toxicity(frame(rows, DOCS_SCHEMA), labels, spans)
    (row,) = score_toxicity(
        frame([(1, "grumpfish ka snarlhead")], DOCS_SCHEMA), model
    ).collect()
    assert [span[:2] for span in row.spans] == [(13, 22)]


def test_learns_rare_toxic_word_from_positives_without_common_toxic_words(frame):
    prefixes = ["grumpfish"] * 96 + ["wobblenose wobblenose"] * 4 + [""] * 300
    rows = [
        (n, f"{prefix} {generate_text(n, 40)}") for n, prefix in enumerate(prefixes)
    ]
    labels = [(n, None, int(bool(prefix))) for n, prefix in enumerate(prefixes)]
    model = fit_toxicity(frame(rows, DOCS_SCHEMA), frame(labels, LABELS_SCHEMA))
    holdout_rows = [
        (n, generate_text(n, 40) + " wobblenose wobblenose" * (n == 500))
        for n in range(500, 600)
    ]
    flagged_df = score_toxicity(frame(holdout_rows, DOCS_SCHEMA), model).filter(
        "score >= 0.5"
    )
    assert [row.doc_id for row in flagged_df.collect()] == [500]


def test_toxicity_model_fit_on_empty_input_flags_nothing(frame):
    model = fit_toxicity(frame([], DOCS_SCHEMA), frame([], LABELS_SCHEMA))
    assert score_toxicity(frame([], DOCS_SCHEMA), model).collect() == []
    assert (
        drop_toxic(frame([(1, "grumpfish"), (2, None)], DOCS_SCHEMA), model).count()
        == 2
    )


def test_cotraining_improves_both_views_with_pseudo_labels(frame):
    def make_document(doc_id, source, transform):
        return doc_id, transform(generate_text(doc_id, 60)), "xx", source, 100

    def add_noise(text):
        return text.replace(" ", "### ")

    def replace_with_numbers(text):
        return " ".join(
            str(1000 + 7 * pos + len(word)) for pos, word in enumerate(text.split())
        )

    groups = [
        ("press", str),
        ("spam", add_noise),
        ("spam", replace_with_numbers),
        ("farm", add_noise),
        ("press", str),
    ]
    rows = [
        make_document(100 * group + n, *groups[group])
        for group in range(5)
        for n in range(100)
    ]
    labels = frame(
        [(doc_id, int(doc_id < 100), None) for doc_id in range(200)], LABELS_SCHEMA
    )

    def fit_and_average_scores(n_exchanges):
        settings = CoTrainingSettings(n_exchanges=n_exchanges)
        model, scores = classify_quality(
            frame(rows, DOCS_WITH_METADATA_SCHEMA), labels, settings
        )
        grouped = scores.groupBy(F.floor(F.col("doc_id") / 100))
        means = grouped.avg("content_score", "metadata_score")
        return model, {group: view_scores for group, *view_scores in means.collect()}

    (_, baseline), (model, cotrained) = fit_and_average_scores(
        0
    ), fit_and_average_scores(2)
    assert min(model.n_taught) > 0
    assert (
        cotrained[2][0] < 0.1 < baseline[2][0]
        and cotrained[3][1] < 0.25 < baseline[3][1]
    )
    assert min(cotrained[4]) > 0.8


def test_quality_classifier_handles_edge_cases_and_missing_labels(frame):
    rows = [
        (doc_id, text, None, doc_id and "web", doc_id)
        for doc_id, text in make_edge_case_documents()
    ]
    docs = with_conflicting_columns(frame(rows, DOCS_WITH_METADATA_SCHEMA))
    label_rows = [
        (3, 1, 0),
        (3, 0, 0),
        (16, 0, 0),
        (None, 1, 0),
        (5, None, 0),
        (11, 0, 0),
    ]
    labels = frame(label_rows, LABELS_SCHEMA)
    model, scores = classify_quality(docs, labels, CoTrainingSettings(n_exchanges=1))
    scores = scores.collect()
    assert to_multiset(row[:1] for row in scores) == to_multiset(
        row[:1] for row in rows
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert model.score(frame([], DOCS_WITH_METADATA_SCHEMA)).collect() == []
    untrained_model, empty_scores = classify_quality(
        frame([], DOCS_WITH_METADATA_SCHEMA), frame([], LABELS_SCHEMA)
    )
    assert empty_scores.collect() == []
    assert {row.score for row in untrained_model.score(docs).collect()} == {0.5}
