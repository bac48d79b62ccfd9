"""Build unpadded, single-document training sequences using power-of-two decomposition.

Following Pouransari et al., "Dataset Decomposition" (2024), each document is split according to the
binary representation of its length: 1,300 tokens become sequences of 1,024, 256, 16 and 4.
Sequences of the same length form a bucket from which batches are sampled.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.llm.arrays import sizes_to_offsets, parent_indices
from tallycast.llm.documents import text_or_empty
from tallycast.llm.texts import Texts, chunk_batches, copy_slices
from tallycast.llm.tokenizing import CachingTokenizer

TOKENIZE_BYTES = 4 * 2**20
# A bucket can hold most of the corpus, so row numbering is split over this many window partitions.
N_PARTITION_KEYS = 2**20
# Duplicate rows hash to the same partition key, so the most frequent ids are salted to avoid skew.
MAX_UNSALTED_ROWS = 1000
MAX_SALTED_IDS = 1000
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, max_length: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into sequences of power-of-two lengths.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. Returns one row per sequence:
    ``doc_id``, its ``start`` offset within the document's ``doc_tokens`` tokens, its ``length``,
    the ``ids`` as little-endian unsigned 32-bit integers, their checksum ``ids_crc32``, and a
    unique ``sequence_id``. Sorting by that id orders the buckets from shortest to longest, each in
    a pseudorandom order that is independent of the input partitioning.

    A null or empty text produces one sequence containing only ``eos_id``. Every row is packed, even
    if its id is null or duplicated; the order depends on the partitioning only for ids with more
    than ``MAX_UNSALTED_ROWS`` rows. Empty input produces no sequences.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The longest sequence must be a power of two.")
    sc = docs.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for chunk in chunk_batches(batches, TOKENIZE_BYTES):
            tokenizer = tokenizer or CachingTokenizer(tokenizer_json.value)
            ids, counts = tokenizer.encode(Texts.of(chunk["text"]))
            ids = np.insert(ids, np.cumsum(counts), eos_id).astype("<u4")
            counts = counts + 1
            doc_idx, lengths = decompose(counts, max_length)
            offsets = sizes_to_offsets(lengths)
            packed = copy_slices(ids.view(np.uint8), 4 * offsets[:-1], 4 * offsets[1:])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "start": offsets[:-1] - sizes_to_offsets(counts)[doc_idx],
                    "length": lengths,
                    "doc_tokens": counts[doc_idx],
                    "ids": packed.cast(pa.binary()),
                }
            )

    text = F.make_valid_utf8(text_or_empty()).alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), text)
    # Key on the checksum so the token ids are only shuffled if the caller selects them.
    sequences = texts.mapInArrow(tokenize_and_split, _PIECES_SCHEMA).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    key_cols = "doc_id", "start", "doc_tokens", "ids_crc32"
    keyed = sequences.withColumn(
        "lane", F.pmod(F.xxhash64(*key_cols, _salt(texts)), N_PARTITION_KEYS)
    )
    window = Window.partitionBy("length", "lane").orderBy(*key_cols)
    bucket = F.bit_count(F.col("length") - 1).cast("long")
    sequence_id = F.shiftleft(
        bucket * N_PARTITION_KEYS + F.col("lane"), 31
    ) + F.row_number().over(window)
    return keyed.withColumn("sequence_id", sequence_id).drop("lane")


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the output of ``pack_documents`` to a new Parquet directory, partitioned by length."""
    sequences.write.partitionBy("length").parquet(path)


def decompose(n_tokens: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's document index and length, longest first within each document."""
    lengths = max_length >> np.arange(max_length.bit_length())
    n_sequences = n_tokens[:, None] // lengths
    n_sequences[:, 1:] &= 1
    sequence_lengths = np.repeat(np.tile(lengths, len(n_tokens)), n_sequences.ravel())
    return parent_indices(n_sequences.sum(axis=1)), sequence_lengths


def _salt(texts: DataFrame) -> Column:
    """Salt the rows of skewed ids with their partition id, which is stable across task retries."""
    skewed = texts.groupBy("doc_id").count().filter(F.col("count") > MAX_UNSALTED_ROWS)
    ids = {
        row.doc_id
        for row in skewed.orderBy(F.desc("count"), "doc_id").take(MAX_SALTED_IDS)
    }
    is_salted = F.col("doc_id").isin(ids - {None}) | F.col("doc_id").isNull() & F.lit(
        None in ids
    )
    return F.when(is_salted, F.spark_partition_id())
