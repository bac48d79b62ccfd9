"""Helpers to stream from an inbox directory, start queries on it and backfill it from a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallycast.sources.tables import SCHEMAS
from tallycast.storage import filesystem
from tallycast.storage.workspace import make_work_path

# A backlog is processed in micro-batches of about this size, each committed separately.
MAX_BATCH_BYTES = 256 * 2**30


def create_inbox_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader with recursive file lookup and a micro-batch size limit."""
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES
    )


def read_inbox(spark: SparkSession, inbox: str, table_name: str) -> DataFrame:
    """Stream the Parquet files arriving under ``inbox`` using the schema of ``table_name``."""
    return create_inbox_reader(spark).schema(SCHEMAS[table_name]).parquet(inbox)


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes ``process_batch`` each batch and a load id stable on retries."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(batch, f"batch-{batch_id}")
    )
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{output_dir}/checkpoint"
    )


def backfill(
    df: DataFrame,
    start_query: Callable[[SparkSession, str, str], StreamingQuery],
    output_dir: str,
    n_batches: int = 3,
) -> None:
    """Backfill a streaming job from an existing table through ``<output_dir>/inbox``.

    Rows are split round-robin into ``n_batches`` batches. The job is started once per batch and
    stops when it has caught up, as it would under a scheduler.
    """
    spark = df.sparkSession
    inbox = f"{output_dir}/inbox"
    staging_dir = make_work_path(spark, "backfill")
    batch_key = F.pmod(F.monotonically_increasing_id(), n_batches)
    df.withColumn("delivery", batch_key).write.partitionBy("delivery").parquet(
        staging_dir
    )
    for index, partition_dir in enumerate(filesystem.list_names(spark, staging_dir)):
        batch_name = f"{staging_dir.rpartition('/')[2]}-{index}"
        filesystem.publish(
            spark, f"{staging_dir}/{partition_dir}", f"{inbox}/{batch_name}"
        )
        start_query(spark, inbox, output_dir).awaitTermination()
