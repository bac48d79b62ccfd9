"""Rule-based quality filtering, with thresholds compiled into a projection of Spark expressions.

Each row is evaluated independently, so no shuffle or UDF is needed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.documents import let, text_or_empty, split_words
from tallycast.llm.texts import WHITESPACE_SPLITTER

SYMBOLS = "[#*$%&|<>]"
# The most common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from have not or",
    "der die und den von zu das mit sich für des auf ist im nicht dem ein eine als auch",
    "de la le et les en un du une que est pour qui dans au par sur pas il ne",
    "el y los se del las por con una no para su es al lo como",
)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MORE_COUNTS = (
    "n_lines",
    "n_stop_words",
    "n_capitals",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
SIGNALS = (*COUNTS, *MORE_COUNTS, *RATIOS)
_POSITION_BITS = 31


@dataclass(frozen=True)
class Rule:
    """A document passes if its ``signal`` is between ``low`` and ``high``, inclusive."""

    signal: str
    low: float = float("-inf")
    high: float = float("inf")

    def __post_init__(self) -> None:
        if self.signal not in SIGNALS:
            raise ValueError(
                f"Unknown signal {self.signal}; choose from {', '.join(SIGNALS)}."
            )


BASE_RULES = (Rule("n_words", low=50), Rule("repeat_word_ratio", high=0.5))
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("mean_word_length", low=2.5, high=12),
    Rule("symbol_ratio", high=0.1),
    Rule("stop_word_ratio", low=0.05),
    Rule("capital_ratio", high=0.4),
    Rule("dup_line_ratio", high=0.5),
    Rule("bullet_line_ratio", high=0.9),
    Rule("ellipsis_line_ratio", high=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = tuple(" ".join(STOP_WORDS).split()),
) -> DataFrame:
    """Add the ``SIGNALS`` columns, ``failed_rules`` (by signal name) and a ``kept`` flag.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any trigram
    that occurs more than once.

    Null text is treated as empty, so all its counts are 0. A ratio with a zero denominator is 0.
    Rows are evaluated independently of their ID, so duplicate rows are preserved. Empty input
    returns an empty DataFrame.
    """

    def evaluate_rules(counts: Column) -> Column:
        signals = {name: counts[name] for name in (*COUNTS, *MORE_COUNTS)}
        for name, (numerator, denominator) in RATIOS.items():
            signals[name] = counts[numerator] / F.greatest(
                counts[denominator], F.lit(1)
            )
        violations = (
            F.when(
                ~signals[rule.signal].between(float(rule.low), float(rule.high)),
                rule.signal,
            )
            for rule in rules
        )
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        columns = {**signals, "failed_rules": failed, "kept": F.size(failed) == 0}
        return F.struct(*(column.alias(name) for name, column in columns.items()))

    # Stage the result struct in "kept", which is overwritten last, to avoid a temporary column.
    evaluated = docs.withColumn(
        "kept", let(_compute_text_counts(text_or_empty(), stop_words), evaluate_rules)
    )
    names = evaluated.select("kept.*").columns
    return evaluated.withColumns({name: evaluated["kept"][name] for name in names})


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    def count_if(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(items, predicate))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_stop_words": count_if(
                words, lambda word: F.lower(word).isin(*stop_words)
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_bullet_lines": count_if(
                lines, lambda line: F.ltrim(line).substr(1, 1).isin(*"-*•")
            ),
            "n_ellipsis_lines": count_if(
                lines, lambda line: line.endswith("...") | line.endswith("…")
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WHITESPACE_SPLITTER.pattern)
    )
    return let(
        split_words(text),
        lambda words: let(lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to get O(n log n) instead of O(n^2).

    Integers sort much faster than strings, so each trigram is first encoded as a hash with its
    position in the low bits. Only trigrams that share a hash are then compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(3)]

    def encode_trigram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(start)), _POSITION_BITS).bitwiseOR(
            start
        )

    def decode_trigram(code: Column) -> Column:
        start = code.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    codes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), encode_trigram)
    candidates = _keep_duplicates(
        codes, lambda code: F.shiftright(code, _POSITION_BITS)
    )
    repeated = _keep_duplicates(
        F.transform(candidates, decode_trigram), lambda entry: entry["words"]
    )
    positions = F.flatten(
        F.transform(repeated["start"], lambda start: F.sequence(start, start + 2))
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(positions))).otherwise(0)


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate ``key``, which must be their primary sort key."""

    def has_equal_neighbour(
        sorted_items: Column, item: Column, index: Column
    ) -> Column:
        return key(item).isin(
            key(F.get(sorted_items, index - 1)), key(F.get(sorted_items, index + 1))
        )

    return let(
        F.sort_array(items),
        lambda arr: F.filter(arr, partial(has_equal_neighbour, arr)),
    )
