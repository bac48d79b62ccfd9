"""Small test corpora. All text is synthetic, mostly generated from random syllables."""

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ka lo mi ne ru sa ti vo ze ba é ñu 語".split()
# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "text_crc key tag start end shard block root count label labels score spans removed_spans "
    "kept_text kept n_words ids length lane content metadata digest others document finding a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded random text in which repeated word sequences are very unlikely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return edge-case ``(doc_id, text)`` rows.

    Covers duplicates, shared passages, nulls, duplicate IDs, single-character runs and a long text.
    """
    base = generate_text(1, 150)
    passage = generate_text(2, 70)
    return [
        (5, base),
        (3, base),
        (3, base),
        (-(2**63), replace_random_words(base, 1, 1)),
        (2**63 - 1, replace_random_words(base, 2, 2)),
        (7, f"{generate_text(3, 20)}\n{passage} é{generate_text(4, 30)}"),
        (8, f"{passage} è{generate_text(5, 60)} {passage}"),
        (9, passage.replace(" ", " \t\r\n")),
        (10, generate_text(6, 80)),
        (10, f"{generate_text(7, 9)} {passage}"),
        (11, None),
        (12, ""),
        (13, " \n "),
        (14, "one"),
        (15, "one"),
        (None, base),
        (None, None),
        (16, "a" * 3000),
        (17, "b" + "a" * 70 + "b"),
        (18, "ab " * 400),
        (19, "x " + "ab " * 60),
        (20, f"{generate_text(8, 60)} " * 2),
        (21, f"{generate_text(9, 200_000)} {passage}"),
        (22, "\x00" * 60 + " 😀" * 60),
        (23, "\x00" * 55 + "x" + " 😀" * 55 + " 😁"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add extra columns whose names could collide with an operator's own columns."""
    return docs.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMNS
            if name not in docs.columns
        }
    )


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
