"""Report queries that run each operator on a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text). Text and token IDs are reported as digests, so two runs can be
compared without storing their full output.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm.chat import (
    format_chats,
    parse_turns,
    turn_segment_index,
    text_parts,
    extract_loss_text,
)
from tallycast.llm.cotraining import classify_quality
from tallycast.llm.decontamination import measure_contamination, build_temporary_index
from tallycast.llm.documents import text_or_empty, split_words
from tallycast.llm.jaccard_join import similarity_join
from tallycast.llm.labels import is_held_out
from tallycast.llm.main_text import extract_main_text, fit_content_weights
from tallycast.llm.packing import pack_documents
from tallycast.llm.quality_rules import BASE_RULES, COUNTS, apply_rules
from tallycast.llm.substring_dedup import remove_repeated_passages
from tallycast.llm.suffix_dedup import remove_repeated_bytes
from tallycast.llm.toxicity import fit_toxicity, score_toxicity
from tallycast.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, excluding the 20% held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(F.col("doc_id"))
    )


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality with the co-trained classifier."""
    docs = read_corpus_table(spark, data_dir, "documents")
    _, scores = classify_quality(docs, training_labels(spark, data_dir))
    return _with_prediction(scores)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count (5-word shingles, Jaccard threshold 0.8)."""
    return similarity_join(read_corpus_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document as 50-byte duplicates of an earlier document."""
    deduped = remove_repeated_bytes(read_corpus_table(spark, data_dir, "documents"))
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram from a benchmark item."""
    index = build_temporary_index(read_corpus_table(spark, data_dir, "documents"))
    return measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed per document as 50-word duplicates of an earlier document."""
    deduped = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    n_before = F.when(
        _array_size("removed_spans") > 0, _array_size(split_words(F.col("text")))
    )
    tokenized = deduped.select(
        "doc_id",
        n_before.alias("n_before"),
        split_words(text_or_empty("kept_text")).alias("kept"),
    )
    n_words = F.coalesce("n_before", _array_size("kept"))
    return tokenized.select(
        "doc_id",
        n_words.alias("n_words"),
        (n_words - _array_size("kept")).alias("n_removed"),
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts and the default rules it fails."""
    evaluated = apply_rules(read_corpus_table(spark, data_dir, "documents"))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.signal for rule in BASE_RULES])
    )
    result_cols = base_failed.alias("base_failed"), "kept", "failed_rules"
    return evaluated.select("doc_id", *COUNTS, *result_cols)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's placement in packed sequences of at most 1,024 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_placement(pack_documents(docs, default_tokenizer())).drop("ids")


def with_placement(chunks: DataFrame) -> DataFrame:
    """Add ``offset`` to packed chunks. It is always 0 because each chunk fills its sequence."""
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "ids",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_content_weights(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and flagged spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, training_labels(spark, data_dir))
    return _with_prediction(score_toxicity(docs, model))


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations, parse the output back and compute digests of the result.

    Single-segment conversations are hashed in the partition that formatted them. SHA-256 digests
    cannot be merged, so this report, unlike the formatter, collects the segments of longer ones.
    """
    join_keys = ["conv_id", "segment"]
    first_segments = (
        conversations.select("conv_id", turn_segment_index())
        .distinct()
        .groupBy("conv_id")
        .agg(F.min("segment").alias("segment"), (F.count("*") == 1).alias("is_whole"))
    )
    chats = format_chats(conversations.withColumn("parts", text_parts(F.col("text"))))
    formatted = F.col("formatted")
    turn_texts = F.transform(
        parse_turns(formatted),
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = chats.join(first_segments, join_keys, "left").select(
        *join_keys,
        F.coalesce("is_whole", F.lit(False)).alias("is_whole"),
        turn_texts.alias("turns"),
        extract_loss_text(formatted, F.col("loss_spans")).alias("loss"),
        F.length(formatted).alias("size"),
    )
    segment_struct = F.struct(F.col("segment").isNull(), "segment", "turns", "loss")
    aggregated = parsed.groupBy("conv_id").agg(
        F.max(
            F.when(F.col("is_whole"), _chat_digests(F.col("turns"), F.col("loss")))
        ).alias("digests"),
        F.sort_array(F.collect_list(F.when(~F.col("is_whole"), segment_struct))).alias(
            "parts"
        ),
        F.sum("size").alias("formatted_chars"),
    )
    multi_segment_digests = _chat_digests(
        F.flatten("parts.turns"), F.concat_ws("", "parts.loss")
    )
    with_digests = aggregated.withColumn(
        "digests", F.coalesce("digests", multi_segment_digests)
    )
    return with_digests.select("conv_id", "digests.*", "formatted_chars")


def _chat_digests(turns: Column, loss: Column) -> Column:
    return F.struct(
        _array_size(turns).alias("n_turns"),
        F.sha2(F.concat_ws("", turns), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
    )


def _array_size(items: Column | str) -> Column:
    return F.size(items).cast("long")


def _with_prediction(scores: DataFrame) -> DataFrame:
    return scores.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        *scores.drop("doc_id", "score").columns,
    )
