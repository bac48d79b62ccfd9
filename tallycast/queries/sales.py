"""Queries that ingest sales lines from workbooks, text sheets and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.operators.transactions import TRANSACTION_SCHEMA
from tallycast.queries import inputs
from tallycast.sources import sheets
from tallycast.sources.csv_files import read_csv, write_csv, write_reports
from tallycast.sources.tables import read_table
from tallycast.sources.workbooks import (
    decode_workbooks,
    rejected_workbooks,
    build_workbook_audit,
    extract_transactions,
)
from tallycast.storage.workspace import materialize, make_work_path
from tallycast.streaming.inbox import backfill
from tallycast.streaming.workbooks import follow_workbook_rows, transactions_table


def read_sales_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract transactions from valid workbooks and report rejected workbooks with reasons."""
    decoded = materialize(
        decode_workbooks(inputs.workbooks(spark, data_dir)), "workbooks"
    )
    write_reports(
        {"rejected": rejected_workbooks(decoded)}, make_work_path(spark, "workbooks")
    )
    return extract_transactions(decoded)


def audit_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's selected sheet, validation status and missing columns."""
    return build_workbook_audit(decode_workbooks(inputs.workbooks(spark, data_dir)))


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbooks as a stream and aggregate transactions by workbook and month."""
    work_dir = make_work_path(spark, "workbook-intake")
    backfill(read_table(spark, data_dir, "workbooks"), follow_workbook_rows, work_dir)
    transactions = transactions_table(spark, work_dir).read()
    return transactions.groupBy("workbook_id", "month").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("product_id").alias("n_products"),
        F.sum("ordered_qty").alias("ordered_qty"),
        F.sum("ship_qty").alias("ship_qty"),
    )


def resolve_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text sheet's normalized headers and positions of the five required columns."""
    return sheets.resolve_sheet_layouts(read_table(spark, data_dir, "sheet_rows"))


def conform_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract transactions from valid text sheets and report rejected sheets with their headers."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    write_reports(
        {"rejected": sheets.find_rejected_sheets(sheet_rows)},
        make_work_path(spark, "sheets"),
    )
    return sheets.extract_sheet_transactions(sheet_rows)


def sheet_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows, quantities and IDs lost to lenient parsing in each text sheet."""
    return sheets.audit_sheet_losses(read_table(spark, data_dir, "sheet_rows"))


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned order lines as compressed CSV and read them back as transactions."""
    path = make_work_path(spark, "sales-transactions")
    write_csv(inputs.transactions(spark, data_dir), path, gzip=True)
    return read_csv(spark, path, TRANSACTION_SCHEMA)
