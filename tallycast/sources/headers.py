"""Map branch-specific headers to the five required sales columns.

Headers stored as table rows are matched with Spark expressions. Headers from file metadata are
matched in Python when the file is opened. Both implementations follow the same rules.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallycast.functions.cleaning import WHITESPACE, strip

# Accepted aliases for each required column, in priority order.
COLUMN_ALIASES = {
    "product_id": ("product_id", "item", "item_no", "item_number", "product", "sku"),
    "customer": (
        "customer",
        "customer_name",
        "customer_num",
        "name",
        "sold_to",
        "bill_to",
    ),
    "shipped": ("shipped", "ship_date", "shipped_date", "date_shipped"),
    "ordered_qty": ("ordered_qty", "qty_ordered", "ordered", "order_qty", "qty_ord"),
    "ship_qty": (
        "ship_qty",
        "qty_shipped",
        "shipped_qty",
        "shipped_quantity",
        "qty_ship",
    ),
}
REQUIRED_COLUMNS = tuple(COLUMN_ALIASES)

_WHITE_SPACE_RUN = f"[{WHITESPACE}]+"


def normalize_header(header: str | None) -> str:
    """Lowercase a header and join its words with underscores, preserving punctuation."""
    trimmed = (header or "").lower().strip(WHITESPACE)
    return re.sub(_WHITE_SPACE_RUN, "_", trimmed).replace("__", "_")


def locate_columns(headers: Sequence[str]) -> dict[str, int]:
    """Return the 0-based position of each required column found in the normalized headers."""
    matches = {
        column: [headers.index(alias) for alias in aliases if alias in headers]
        for column, aliases in COLUMN_ALIASES.items()
    }
    return {column: positions[0] for column, positions in matches.items() if positions}


def normalized_headers(cells: Column) -> Column:
    """Apply the ``normalize_header`` rules to each element of an array column."""

    def normalize(cell: Column) -> Column:
        trimmed = strip(F.lower(F.coalesce(cell, F.lit(""))))
        return F.replace(
            F.regexp_replace(trimmed, _WHITE_SPACE_RUN, "_"), F.lit("__"), F.lit("_")
        )

    return F.transform(cells, normalize)


def column_position(headers: Column, column: str) -> Column:
    """Return a required column's 1-based position in the normalized headers, or null if missing."""
    positions = [
        F.nullifzero(F.array_position(headers, alias))
        for alias in COLUMN_ALIASES[column]
    ]
    return F.coalesce(*positions).cast("int")
