"""Expressions for unpivoting columns into rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator column emitting a row per mapping of output names to columns or literals.

    Unlike ``DataFrame.unpivot``, it supports multiple value columns and preserves the input
    partitioning, so a downstream per-series aggregation needs no additional shuffle.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return F.inline(F.array(*structs))
