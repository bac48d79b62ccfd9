"""Parse sales sheets delivered as rows of string cells, with a column layout per sheet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.cleaning import is_blank
from tallycast.operators.transactions import clean_lines, parse_text_lines
from tallycast.partitioning import repartition_by_keys
from tallycast.sources.headers import (
    REQUIRED_COLUMNS,
    column_position,
    normalized_headers,
)

# Rows are joined to their sheet's layout in blocks of this size to avoid skew from large sheets.
ROWS_PER_BLOCK = 10_000


def resolve_sheet_layouts(sheet_rows: DataFrame) -> DataFrame:
    """Return each sheet's normalized headers, required column positions and missing columns."""
    return _build_layouts(sheet_rows).drop("header_row", "blocks")


def find_rejected_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return the sheets missing a required column, along with their available columns."""
    return (
        resolve_sheet_layouts(sheet_rows)
        .filter(F.size("missing_columns") > 0)
        .select(
            "sheet_id", "missing_columns", F.col("headers").alias("available_columns")
        )
    )


def extract_sheet_transactions(sheet_rows: DataFrame) -> DataFrame:
    """Extract transactions with a valid date from accepted sheets, keyed by sheet and row."""
    lines = _parse_rows(sheet_rows).filter(F.col("accepted") & F.col("is_data"))
    return clean_lines(lines, keep=["sheet_id", "row_no"])


def audit_sheet_losses(sheet_rows: DataFrame) -> DataFrame:
    """Count the dropped rows, zeroed quantities and blank ids lenient parsing hides, per sheet."""
    is_accepted_data = F.col("accepted") & F.col("is_data")
    is_retained = is_accepted_data & F.col("shipped").isNotNull()
    return (
        _parse_rows(sheet_rows)
        .groupBy("sheet_id", "accepted")
        .agg(
            F.count_if("is_data").alias("data_rows"),
            F.count_if(is_retained).alias("kept_rows"),
            F.count_if(is_accepted_data & F.col("shipped").isNull()).alias(
                "dropped_rows"
            ),
            F.count_if(is_retained & F.col("ordered_qty").isNull()).alias(
                "zeroed_ordered"
            ),
            F.count_if(is_retained & F.col("ship_qty").isNull()).alias(
                "zeroed_shipped"
            ),
            F.count_if(is_retained & is_blank(F.col("product_id"))).alias(
                "blank_products"
            ),
            F.count_if(is_retained & is_blank(F.col("customer"))).alias(
                "blank_customers"
            ),
        )
    )


def _block_id() -> Column:
    return F.floor(F.col("row_no") / ROWS_PER_BLOCK)


def _build_layouts(sheet_rows: DataFrame) -> DataFrame:
    headers = F.col("headers")
    positions = {
        f"{name}_pos": column_position(headers, name) for name in REQUIRED_COLUMNS
    }
    missing = [F.when(F.col(f"{name}_pos").isNull(), name) for name in REQUIRED_COLUMNS]
    return (
        sheet_rows.groupBy("sheet_id")
        .agg(
            F.min("row_no").alias("header_row"),
            F.collect_set(_block_id()).alias("blocks"),
            normalized_headers(F.min_by("cells", "row_no")).alias("headers"),
        )
        .withColumns(positions)
        .withColumn("missing_columns", F.array_compact(F.array(*missing)))
    )


def _parse_rows(sheet_rows: DataFrame) -> DataFrame:
    """Parse each row's five required cells into typed columns; unparseable values become null."""
    layouts = _build_layouts(sheet_rows).withColumn("block", F.explode("blocks"))
    rows = repartition_by_keys(
        sheet_rows.withColumn("block", _block_id()), "sheet_id", "block"
    )
    rows = rows.join(layouts.hint("shuffle_hash"), ["sheet_id", "block"])
    return parse_text_lines(
        rows.select(
            "sheet_id",
            "row_no",
            (F.size("missing_columns") == 0).alias("accepted"),
            (F.col("row_no") != F.col("header_row")).alias("is_data"),
            *[
                F.try_element_at("cells", f"{name}_pos").alias(name)
                for name in REQUIRED_COLUMNS
            ],
        )
    )
