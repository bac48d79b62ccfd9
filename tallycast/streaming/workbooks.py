"""Streaming ingestion of uploaded sales workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallycast.operators.transactions import TRANSACTION_SCHEMA
from tallycast.partitioning import ensure_min_parallelism
from tallycast.sources.workbooks import (
    REJECTION_SCHEMA,
    decode_workbooks,
    rejected_workbooks,
    scan_workbook_files,
    extract_transactions,
)
from tallycast.storage.committed_table import CommittedTable
from tallycast.storage.workspace import cached
from tallycast.streaming.inbox import create_inbox_reader, read_inbox, start


def transactions_table(spark: SparkSession, output_dir: str) -> CommittedTable:
    """Return the table of transactions from all ingested workbooks."""
    schema = f"workbook_id bigint, row_no int, {TRANSACTION_SCHEMA}"
    return CommittedTable(spark, f"{output_dir}/transactions", schema, F.year("month"))


def rejections_table(spark: SparkSession, output_dir: str) -> CommittedTable:
    """Return the table of rejected workbooks and their rejection reasons."""
    return CommittedTable(spark, f"{output_dir}/rejected_workbooks", REJECTION_SCHEMA)


def follow_workbook_files(
    spark: SparkSession, inbox: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that ingests ``.xlsx`` files arriving under ``inbox``."""
    return _start_ingestion(
        scan_workbook_files(create_inbox_reader(spark), inbox), output_dir, interval
    )


def follow_workbook_rows(
    spark: SparkSession, inbox: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that ingests Parquet rows of the workbooks table from ``inbox``."""
    return _start_ingestion(read_inbox(spark, inbox, "workbooks"), output_dir, interval)


def _start_ingestion(
    workbooks: DataFrame, output_dir: str, interval: str | None
) -> StreamingQuery:
    transactions = transactions_table(workbooks.sparkSession, output_dir)
    rejections = rejections_table(workbooks.sparkSession, output_dir)

    def append_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(decode_workbooks(ensure_min_parallelism(batch_df))) as decoded_df:
            rejections.append(rejected_workbooks(decoded_df), load_id)
            transactions.append(extract_transactions(decoded_df), load_id)

    return start(workbooks, append_batch, output_dir, interval)
