"""Shared column expressions and joins for document DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.texts import WHITESPACE_SPLITTER

# Composite join key for per-text results. The checksum prevents positions from being joined to a
# different text with the same id.
TEXT_KEY = ("doc_id", "text_crc")


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace, without normalising them."""
    return F.regexp_extract_all(text, F.lit(WHITESPACE_SPLITTER.pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if used inside an array lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_crc`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.crc32(text_or_empty()).alias("text_crc"),
        text_or_empty().alias("text"),
    )


def join_on_text_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``results``, which must have at most one row per ``TEXT_KEY``."""
    result_cols = [name for name in results.columns if name not in TEXT_KEY]
    same_id = F.col("document.doc_id").cast("long").eqNullSafe(F.col("finding.doc_id"))
    same_text = F.crc32(text_or_empty("document.text")) == F.col("finding.text_crc")
    # Use a shuffle hash join to avoid sorting the much larger document side.
    return (
        docs.drop(*result_cols)
        .alias("document")
        .join(
            results.hint("shuffle_hash").alias("finding"), same_id & same_text, "left"
        )
        .select("document.*", *(f"finding.{name}" for name in result_cols))
    )
