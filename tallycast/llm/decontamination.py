"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.documents import TEXT_KEY, text_or_empty
from tallycast.llm.positional_index import build_index, indexed_documents, search
from tallycast.storage.workspace import make_scratch_path


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each indexed document's overlap with ``benchmark`` (``item_id``, ``text``).

    A word counts as a hit if it falls within a match of ``window_words`` consecutive words from an
    item, or of the whole item if it is shorter. ``slop`` is the number of inserted words allowed
    per match. Returns ``doc_id``, ``n_words``, ``n_hit``, the matched ``item_ids`` (as sorted
    strings), ``contaminated`` and the ``matches`` with their word positions.

    Null and empty texts have no words, in both documents and items. Items with a null id produce
    hits but are omitted from ``item_ids``, and duplicate item ids are listed once. Documents with
    null or duplicate ids are each evaluated on their own text. An empty benchmark produces no hits;
    an empty index produces no rows.
    """
    match = F.struct("start", "end", "item_id", "exact")
    hits = search(index, benchmark, window_words, slop).groupBy(*TEXT_KEY)
    hits = hits.agg(F.sort_array(F.collect_set(match)).alias("matches"))
    documents = indexed_documents(index)
    join_condition = [documents[name].eqNullSafe(hits[name]) for name in TEXT_KEY]
    matches = F.coalesce("matches", F.array())
    return documents.join(hits, join_condition, "left").select(
        documents["doc_id"],
        "n_words",
        _count_covered_positions(matches).alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact(matches["item_id"]))).alias(
            "item_ids"
        ),
        (F.size(matches) > 0).alias("contaminated"),
        matches.alias("matches"),
    )


def build_temporary_index(docs: DataFrame) -> DataFrame:
    """Build an index in scratch storage, for a corpus that is checked only once."""
    return build_index(docs, make_scratch_path(docs.sparkSession, "index"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``measure_contamination`` finds no hits."""
    hits = search(build_temporary_index(docs), benchmark, window_words, slop)
    hits = hits.select(*TEXT_KEY).distinct().hint("shuffle_hash")
    same_id = docs["doc_id"].cast("long").eqNullSafe(hits["doc_id"])
    return docs.join(
        hits, same_id & (F.crc32(text_or_empty()) == hits["text_crc"]), "left_anti"
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. ``spans`` must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        newly_covered = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            max_end.alias("reach"), (acc["total"] + newly_covered).alias("total")
        )

    initial = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(spans, initial, merge_span)["total"]
