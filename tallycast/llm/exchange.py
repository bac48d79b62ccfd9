"""Shuffle large numbers of small records by packing them into compressed Arrow blocks.

Deduplication emits roughly one record per dozen bytes of text. As individual Spark rows, their
overhead would exceed their payload, and each would be serialised and sorted separately. Instead,
each Spark row holds a block of records destined for the same shard.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.arrays import run_start_mask, run_starts_and_sizes
from tallycast.storage.workspace import materialize

SHARD_BYTES = 16 * 2**20
BUFFER_BYTES = 16 * 2**20
# Maximum number of blocks per buffer. Higher shard counts use multiple shuffle stages, so blocks
# do not shrink as the corpus grows.
MAX_FAN_OUT = 1024
SHARDS_PER_LANE = 8
_BLOCKS = "shard bigint, block binary"
_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

TableTransform = Callable[[pa.Table], pa.Table]
RecordSource = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.Table]]


def map_reduce(
    df: DataFrame,
    mapper: RecordSource,
    reducer: TableTransform,
    schema: str,
    estimated_bytes: float,
    combine: TableTransform = lambda records: records,
) -> DataFrame:
    """Apply ``mapper`` to ``df``, shard its output by key, and apply ``reducer`` to each shard.

    Records with the same ``key``, a 64-bit hash, go to the same shard; the column is dropped before
    ``reducer`` runs. ``estimated_bytes`` is the approximate total size of the records and determines
    the shard count. ``combine`` runs on each buffer before it is shuffled and may drop or re-key
    records with a hot key.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        int(estimated_bytes // SHARD_BYTES) + 1, min(parallelism, MAX_FAN_OUT)
    )
    span = 1
    while span * MAX_FAN_OUT < n_shards:
        span *= MAX_FAN_OUT
    blocks = df.mapInArrow(_make_block_packer(mapper, combine, n_shards, span), _BLOCKS)
    while span > 1:
        # Salt and sort order depend only on the source partition, so retries route identically.
        salt = F.spark_partition_id() % (span // SHARDS_PER_LANE + 1)
        span //= MAX_FAN_OUT
        blocks = (
            blocks.withColumns(
                {"lane": salt, "serial": F.monotonically_increasing_id()}
            )
            .repartition("shard", "lane")
            .sortWithinPartitions("shard", "serial")
            .mapInArrow(
                _make_block_packer(_deserialise_blocks, combine, n_shards, span),
                _BLOCKS,
            )
        )

    def reduce_shard(shard: pa.Table) -> pa.Table:
        return reducer(
            pa.concat_tables(_deserialise_blocks(shard.to_batches())).combine_chunks()
        )

    return blocks.groupBy("shard").applyInArrow(reduce_shard, schema)


def materialize_and_free(df: DataFrame, label: str) -> DataFrame:
    """Call ``materialize`` with eager cleanup of shuffle files enabled."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_FREE_SHUFFLE_FILES)
    conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_FREE_SHUFFLE_FILES, previous_value)


def _make_block_packer(
    source: RecordSource, combine: TableTransform, n_shards: int, span: int
) -> Callable:
    """Return a ``mapInArrow`` function that buffers and packs the records from ``source``.

    Each buffer is split into one block per ``span`` shards.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in map(combine, _buffer_tables(source(batches))):
            shards = (records["key"].to_numpy() % n_shards // span).astype(np.int64)
            order = np.argsort(
                shards.astype(np.min_scalar_type(n_shards)), kind="stable"
            )
            records = (records if span > 1 else records.drop_columns("key")).take(order)
            starts, sizes = run_starts_and_sizes(run_start_mask(shards[order]))
            blocks = [_serialise(records.slice(*run)) for run in zip(starts, sizes)]
            yield pa.record_batch({"shard": shards[order[starts]], "block": blocks})

    return pack


def _buffer_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        n_bytes += table.nbytes
        if n_bytes >= BUFFER_BYTES:
            merged = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            n_bytes = 0
            yield merged
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def _serialise(records: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write_table(records)
    return sink.getvalue().to_pybytes()


def _deserialise_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for block in batch["block"].to_pylist():
            yield pa.ipc.open_stream(block, options=options).read_all()
