"""Normalize sales lines from any source to the common transaction schema."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.cleaning import (
    clean_id,
    parse_decimal,
    parse_moment,
    strip,
    zero_if_missing,
)
from tallycast.functions.months import month_start

TRANSACTION_SCHEMA = (
    "product_id string, customer string, shipped_dt timestamp_ntz, "
    "ordered_qty double, ship_qty double, month date"
)


def parse_text_lines(lines: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse ``shipped``, ``ordered_qty`` and ``ship_qty`` strings; invalid values become null."""
    parse_date = partial(parse_moment, formats=date_formats)
    parsers = {
        "shipped": parse_date,
        "ordered_qty": parse_decimal,
        "ship_qty": parse_decimal,
    }
    trimmed = lines.withColumns({name: strip(F.col(name)) for name in parsers})
    return trimmed.withColumns(
        {name: parse(F.col(name)) for name, parse in parsers.items()}
    )


def clean_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert typed sales lines to transactions, with the ``keep`` columns first.

    Undated lines are dropped because they cannot be assigned to a month. All others are retained,
    including duplicates. Missing quantities become 0 and blank IDs become "nan". Demand is the
    ordered quantity, assigned to the shipping month because exports often lack an order date.
    """
    return lines.filter(F.col("shipped").isNotNull()).select(
        *keep,
        clean_id(F.col("product_id")).alias("product_id"),
        clean_id(F.col("customer")).alias("customer"),
        F.col("shipped").alias("shipped_dt"),
        zero_if_missing(F.col("ordered_qty")).alias("ordered_qty"),
        zero_if_missing(F.col("ship_qty")).alias("ship_qty"),
        month_start(F.col("shipped")).alias("month"),
    )
