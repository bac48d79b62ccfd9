"""Pipeline that converts raw documents into packed training sequences.

The stages filter toxic documents, drop near-duplicates, remove substrings already present in an
earlier document, and drop benchmark-contaminated documents. The remaining text is tokenized and
packed. Each stage's output is checkpointed as Parquet in shared storage and read by the next
stage, so losing an executor only requires recomputing the current stage.

    spark-submit corpus_pipeline.py <input table directory> <new output directory>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm.decontamination import drop_contaminated
from tallycast.llm.jaccard_join import drop_near_duplicates
from tallycast.llm.packing import pack_documents, write_buckets
from tallycast.llm.queries import (
    default_tokenizer,
    read_corpus_table,
    training_labels,
    with_placement,
)
from tallycast.llm.suffix_dedup import remove_repeated_bytes
from tallycast.llm.toxicity import drop_toxic, fit_toxicity
from tallycast.session import build_session
from tallycast.storage.workspace import make_scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop the documents it flags.

    Null and empty texts are never toxic. If there are no toxic examples, all documents are kept.
    """
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    return drop_toxic(docs, fit_toxicity(training_docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the smallest id in each cluster.

    Only one row is kept per id. Rows with a null id or no words are not clustered.
    """
    return drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of 50 bytes or more found in an earlier document and update ``n_chars``.

    Documents whose entire text is removed are dropped. Documents with no removed spans, including
    null or empty texts and rows with a null id, pass through unchanged.
    """
    metadata = F.struct(docs.drop("text")["*"]).alias("others")
    deduplicated = remove_repeated_bytes(docs.select("doc_id", "text", metadata))
    is_unchanged = F.size("removed_spans") == 0
    n_chars = F.when(is_unchanged, F.col("others.n_chars")).otherwise(
        F.length("kept_text")
    )
    updated_columns = {"text": F.col("kept_text"), "n_chars": n_chars}
    first_span = F.get("removed_spans", 0)
    should_keep = is_unchanged | (
        first_span["end"] - first_span["start"] < F.octet_length("text")
    )
    return deduplicated.filter(should_keep).select(
        *(
            updated_columns.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, regardless of their id."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into sequences of power-of-two lengths; null text counts as empty."""
    return with_placement(pack_documents(docs, default_tokenizer()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("suffix_dedup", remove_repeats),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = make_scratch_path(spark, name)
        # Clean up a stage's intermediate tables as soon as its output is written.
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline and write the sequences to one subdirectory per length."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    write_buckets(run(build_session(), args.data_dir), args.output)


if __name__ == "__main__":
    main()
