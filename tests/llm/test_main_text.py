"""Tests for main text extraction on synthetic pages with known article text."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.llm.html_tokens import tokenize
from tallycast.llm.main_text import (
    ContentWeights,
    max_sum_region,
    extract_main_text,
    fit_content_weights,
    extract_page_text,
)
from tests.llm.corpora import to_multiset, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, html string"
HEAD = (
    '<!DOCTYPE html><head><title>Site</title><script>var p="</p><p>no";</script></head>'
)
MENU = "<ul>" + "".join(f'<li><a href="/{n}">entry {n}</a>' for n in range(8)) + "</ul>"
TITLE = generate_text(1, 5)
FIRST = generate_text(2, 60)
LAST = generate_text(3, 30)
CHATTER = generate_text(4, 150)
ADVERT = '<div class="inline-ad"><a href="#">buy this now</a></div>'
REPLIES = (
    f"<div><div><a href='#'>reader</a></div><p>{generate_text(7, 20)}</p></div>" * 4
)
BODY = f"<h1>{TITLE}</h1><p>{FIRST}{ADVERT}<p>{LAST}</p>"
ARTICLE = f"{TITLE} {FIRST} {LAST}"
LAYOUTS = {
    "semantic": f"{HEAD}<header>Site</header><nav>{MENU}</nav><article>{BODY}</article><footer>c",
    "comments": f"<main><article>{BODY}</article><section id=comments><article><p>{CHATTER}",
    "own header": f"<article><header><h1>{TITLE}</h1></header>{FIRST}<br>{LAST}<footer>Tags",
    "named divs": f"<div id=topNav>{MENU}</div><div>{BODY}</div><div class='sidebar'><p>{CHATTER}",
    "plain divs": f"<div>Welcome</div><div>{MENU}</div><div>{BODY}</div><div>{MENU}Imprint</div>",
    "div paragraphs": f"<div><h1>{TITLE}</h1><div>{FIRST}</div><div>{LAST}</div></div>{REPLIES}",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{MENU}</table>",
    "wrapped": f"<body class=sidebar><form><div class=ad-frame><main>{BODY}</main><aside>{CHATTER}",
    "teasers": f"<article>Also read</article><article>{BODY}<article>{CHATTER}</article></article>",
    "lone teaser": f"<div class='post comments-open'>{BODY}</div>{MENU}<article>Next</article>",
    "long replies": f"<div>{BODY}</div><div><div><b>reader</b><p>{CHATTER}</div></div>",
    "wordy cell": f"<table><tr><td><div><p>{generate_text(8, 70)}</div><td><div>{BODY}</div></table>",
    "story header": f"{MENU}<div><header><h1>{TITLE}</h1></header><p>{FIRST}<p>{LAST}</div>",
    "site header": f"<div><header><h1>Site</h1></header><div>{BODY}</div></div>",
    "sections": f"<section><h1>{TITLE}</h1><p>{FIRST}</section><section><p>{LAST}</section>",
    "hidden": f"<div class=has-sidebar>{BODY}<p hidden>no<p style='display: none'>no</div>",
}


@pytest.fixture(scope="module")
def weights(frame):
    pages = [(n, LAYOUTS[name]) for name in ("semantic", "comments") for n in range(20)]
    return fit_content_weights(frame([*pages, (0, None), (1, "plain")], PAGES_SCHEMA))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_seen_and_unseen_layouts(weights, layout):
    assert extract_page_text(LAYOUTS[layout], weights)[0] == ARTICLE


@pytest.mark.parametrize(
    "ending, words",
    [
        ("<ul><li>one<li>two</ul>", " one two"),
        ("<table><tr><td>1<td>2<tr><td>3<td>4</table>", " 1 2 3 4"),
        ("<blockquote><p>said</blockquote>", " said"),
        (MENU, ""),
    ],
)
def test_includes_trailing_content_but_excludes_menu(weights, ending, words):
    assert (
        extract_page_text(f"{MENU}<div>{BODY}{ending}</div>", weights)[0]
        == ARTICLE + words
    )


def test_keeps_article_body_when_lead_is_grouped_with_headline(weights):
    html = f"<div><div><h1>{TITLE}</h1><p>{LAST}</div><div><p>{FIRST}</div></div>{MENU}"
    assert extract_page_text(html, weights)[0] == f"{TITLE} {LAST} {FIRST}"


def test_word_scores_are_positive_and_tag_scores_are_negative(weights):
    tokens = [token for html in LAYOUTS.values() for token in tokenize(html)]
    assert all(weights.score(token) > 0 for token in tokens if token.n_words)
    assert all(
        weights.score(token) < 0 for token in tokens if token.kind.startswith("<")
    )


def test_training_on_labelled_regions_changes_extracted_text(frame):
    notice = f"<div><p>{generate_text(5, 12)}</p></div>"
    html = notice + MENU
    labelled_df = frame(
        [(html, len(notice), len(html))] * 30, "html string, first int, beyond int"
    )
    assert extract_page_text(html, ContentWeights())[0] == generate_text(5, 12)
    fitted_weights = fit_content_weights(labelled_df, region=("first", "beyond"))
    assert extract_page_text(html, fitted_weights)[0] == " ".join(
        f"entry {n}" for n in range(8)
    )


def test_extraction_handles_edge_case_pages(frame, weights):
    long_text = generate_text(6, 100_000)
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        ("no  markup,\n1 < 2", "no markup, 1 < 2"),
        ("<article>un<b>broken</b> &amp;lt; &#233;&eacute;", "unbroken &lt; éé"),
        ("<article>shown<!-- <p>hidden --> <a title='>'>link", "shown link"),
        ("<div class=ad>a much longer advert</div><article>one</article>", "one"),
        (f"<p>&#{'9' * 5000};</p><script>never closed", "�"),
        ("<div>" * 20_000 + f"<p>{long_text}<a href='", long_text),
    ]
    rows = [(None if n % 2 else 1, html) for n, (html, _) in enumerate(cases)] * 2
    extracted_df = extract_main_text(
        with_conflicting_columns(frame(rows, PAGES_SCHEMA)), weights
    )
    assert to_multiset(extracted_df.select("html", "text")) == to_multiset(cases * 2)
    empty_df = frame([], PAGES_SCHEMA)
    assert extract_main_text(empty_df, fit_content_weights(empty_df)).collect() == []


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_sum_region_matches_brute_force(scores):
    sums = [
        sum(scores[a:b])
        for a in range(len(scores) + 1)
        for b in range(a, len(scores) + 1)
    ]
    assert sum(scores[slice(*max_sum_region(scores))]) == max(sums)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" a&", "<p>", "</p>", "<a>", "<li>", "</html>", "<h1>"]
        )
    )
)
def test_extraction_handles_malformed_html(fragments):
    text, start, end = extract_page_text("".join(fragments), ContentWeights())
    assert text == " ".join(text.split()) and start <= end
