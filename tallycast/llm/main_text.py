"""Extract the main text of a web page as its maximum-scoring token subsequence.

Based on Pasternack and Roth, "Extracting article text from the web with maximum subsequence
segmentation" (2009): words get positive scores, tags get negative scores, and a linear scan finds
the contiguous region with the highest sum. The probability ``p`` that each kind of token is content
is estimated from labelled pages. A word scores ``p``; a tag's penalty is proportional to ``1 - p``.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.documents import text_or_empty
from tallycast.llm.html_tokens import TEXT_BLOCKS, Token, tokenize
from tallycast.llm.texts import chunk_batches

# Penalty for a tag that is never content, relative to the score of a word that is always content.
TAG_COST = 3.25
PRIOR_STRENGTH = 5.0
# Minimum weight of the prior for pages without semantic content elements, since their structure
# differs from that of the self-labelled training pages.
UNDECLARED_PRIOR_SHARE = 0.5
_COUNTS_SCHEMA = "zone string, layout string, is_furniture boolean, kind string, is_content boolean, n bigint"

Feature = tuple[str, bool, str]


@dataclass(frozen=True)
class ContentWeights:
    """Content and total token counts, keyed by zone, boilerplate flag and token kind."""

    counts: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)
    self_labelled: bool = False

    def score(self, token: Token) -> float:
        """Return the token's contribution to a region's score."""
        n_content, n_total = self.counts.get(
            (token.zone, token.is_furniture, token.kind), (0, 0)
        )
        prior = _prior(token)
        p_content = (n_content + PRIOR_STRENGTH * prior) / (n_total + PRIOR_STRENGTH)
        if self.self_labelled and token.zone == token.layout:
            p_content += UNDECLARED_PRIOR_SHARE * (prior - p_content)
        return (
            TAG_COST * (p_content - 1)
            if token.kind[0] == "<"
            else token.n_words * p_content
        )


def fit_content_weights(
    pages: DataFrame, region: tuple[str, str] | None = None
) -> ContentWeights:
    """Count the tokens inside and outside the content of all labelled ``pages`` (``html``).

    ``region`` names the two columns holding the content's start and end character offsets in the
    HTML; rows with a null offset are treated as unlabelled. If omitted, labels are derived from the
    pages that have an ``article`` or ``main`` element. Each page is also counted as if it lacked
    those elements, which provides the weights for pages without them.
    """

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for chunk in chunk_batches(batches, column="html"):
            for html, *bounds in zip(*chunk.to_pydict().values()):
                tokens = tokenize(html)
                start, end = bounds or _semantic_content_region(tokens)
                for token in tokens if bounds or start < end else ():
                    is_content = start <= token.position < end
                    key = (
                        token.zone,
                        token.layout,
                        token.is_furniture,
                        token.kind,
                        is_content,
                    )
                    counts[key] += 1 if token.kind[0] == "<" else token.n_words
        if counts:
            names = "zone", "layout", "is_furniture", "kind", "is_content", "n"
            yield pa.record_batch(
                [*map(list, zip(*counts)), list(counts.values())], names=names
            )

    bounds = (
        F.col(name).cast("long").alias(f"bound{n}")
        for n, name in enumerate(region or ())
    )
    labelled = pages.select(F.make_valid_utf8("html").alias("html"), *bounds).dropna()
    # Safe to collect: kinds come from a fixed list of element names, so a few hundred rows at most.
    totals = (
        labelled.mapInArrow(count_tokens, _COUNTS_SCHEMA)
        .withColumn("zone", F.explode(F.array_distinct(F.array("zone", "layout"))))
        .groupBy("zone", "is_furniture", "kind")
        .agg(F.sum(F.col("n") * F.col("is_content").cast("int")), F.sum("n"))
    )
    return ContentWeights(
        {tuple(row[:3]): tuple(row[3:]) for row in totals.collect()}, not region
    )


def extract_main_text(pages: DataFrame, weights: ContentWeights) -> DataFrame:
    """Add each page's main ``text``, and its ``content_start`` and ``content_end`` in the ``html``.

    Ads, forms and other boilerplate inside the region are removed. Whitespace is collapsed to
    single spaces, which also separate blocks. Null, empty and boilerplate-only pages produce an
    empty text and region. Rows are processed independently, regardless of their other columns, so
    duplicates are preserved and empty input produces an empty result.
    """
    fields = {
        "text": pa.string(),
        "content_start": pa.int64(),
        "content_end": pa.int64(),
    }

    @F.arrow_udf("text string, content_start bigint, content_end bigint")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py(), weights) for html in column),
            pa.struct(fields),
        )

    extracted = pages.withColumn(
        "text", extract(F.make_valid_utf8(text_or_empty("html")))
    )
    return extracted.withColumns({name: extracted["text"][name] for name in fields})


def extract_page_text(html: str, weights: ContentWeights) -> tuple[str, int, int]:
    """Return a page's main text and the start and end offsets of its region in the HTML."""
    tokens = tokenize(html)
    # Boilerplate words are never returned, so they must not influence region selection either.
    scores = [weights.score(token) if _is_shown(token) else 0 for token in tokens]
    start_idx, end_idx = max_sum_region(scores)
    if start_idx == end_idx:
        return "", 0, 0
    text = "".join(
        token.text for token in tokens[start_idx:end_idx] if _is_shown(token)
    )
    end_offset = tokens[end_idx].position if end_idx < len(tokens) else len(html)
    return " ".join(text.split()), tokens[start_idx].position, end_offset


def max_sum_region(scores: Sequence[float]) -> tuple[int, int]:
    """Return the bounds of the maximum-sum slice, using Kadane's algorithm.

    Ties resolve to the first slice. The slice is empty if no score is positive.
    """
    best_sum = 0.0
    best_region = (0, 0)
    running_sum = 0.0
    start = 0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, i
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            best_region = (start, i + 1)
    return best_region


def _is_shown(token: Token) -> bool:
    """Exclude boilerplate words, but keep boilerplate whitespace to separate adjacent words."""
    return not (token.is_furniture and token.n_words)


def _semantic_content_region(tokens: list[Token]) -> tuple[int, int]:
    positions = [token.position for token in tokens if token.zone == "inside"]
    return (positions[0], positions[-1] + 1) if positions else (0, 0)


def _prior(token: Token) -> float:
    """Return the prior probability that this kind of token is content."""
    if token.zone != token.layout:
        return 0.999 if token.zone == "inside" else 0.01
    if token.layout in ("core", "apart"):
        return 0.95 if token.layout == "core" else 0.05
    if token.is_furniture or token.kind in ("a", "<a"):
        return 0.1
    is_prose = token.kind == "<inline" or token.kind.lstrip("<") in TEXT_BLOCKS
    return (0.9 if is_prose else 0.6) * (1 if token.layout == "near" else 0.5)
