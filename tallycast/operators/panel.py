"""Aggregate transactions into monthly totals and build a dense monthly panel."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.months import month_range
from tallycast.functions.stats import FLOAT_TOLERANCE, pearson
from tallycast.partitioning import repartition_by_keys

logger = logging.getLogger(__name__)

PRODUCT_KEYS = ("product_id",)
MEASURES = ("ordered_qty", "ship_qty", "n_lines", "n_customers")
TOTALS_SCHEMA = (
    "product_id string, month date, ordered_qty double, ship_qty double, "
    "n_lines bigint, n_customers bigint"
)
# Longer spans log a warning, since they may indicate a mistyped year.
MAX_SPAN_MONTHS = 240
# The sketch is exact up to 2**13 distinct customers and has about 1% error above that.
_SKETCH_LOG_SIZE = 13


@dataclass(frozen=True)
class MonthSpan:
    """An inclusive range of calendar months from ``first`` to ``last``."""

    first: date
    last: date

    @property
    def n_months(self) -> int:
        """The number of months in the span, including both endpoints."""
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )


def get_month_span(df: DataFrame, max_months: int | None = None) -> MonthSpan:
    """Return the range of the ``month`` column, or an arbitrary single month if ``df`` is empty.

    A single mistyped year inflates every series in a panel. Set ``max_months`` to raise an error
    before the panel is built.
    """
    first, last = df.agg(F.min("month"), F.max("month")).first()
    span = (
        MonthSpan(first, last)
        if first
        else MonthSpan(date(2000, 1, 1), date(2000, 1, 1))
    )
    if max_months is not None and span.n_months > max_months:
        raise ValueError(
            f"The months {first} to {last} are more than the allowed {max_months}."
        )
    level = logging.WARNING if span.n_months > MAX_SPAN_MONTHS else logging.INFO
    logger.log(
        level, "The panel spans the %d months from %s to %s", span.n_months, first, last
    )
    return span


def aggregate_monthly_totals(
    transactions: DataFrame, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Compute quantities, line counts and exact customer counts per series and month with sales.

    Spark computes the distinct count by first adding the customer to the grouping keys, which
    also mitigates skew from best-selling products.
    """
    return transactions.groupBy(*keys, "month").agg(
        F.sum("ordered_qty").alias("ordered_qty"),
        F.sum("ship_qty").alias("ship_qty"),
        F.count("*").alias("n_lines"),
        F.count_distinct("customer").alias("n_customers"),
    )


def estimate_distinct_customers(
    transactions: DataFrame, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Count lines and estimate distinct customers per series and month in one small shuffle.

    Uses a theta sketch because its estimate depends only on the set of customers.
    ``hll_sketch_agg`` also depends on row order, and ``approx_count_distinct`` at the same
    precision needs kilobytes for even the smallest group.
    """
    sketch = F.theta_sketch_agg("customer", _SKETCH_LOG_SIZE)
    return transactions.groupBy(*keys, "month").agg(
        F.count("*").alias("n_lines"),
        F.theta_sketch_estimate(sketch).alias("approx_customers"),
    )


def densify_panel(
    totals: DataFrame, keys: Sequence[str] = PRODUCT_KEYS, span: MonthSpan | None = None
) -> DataFrame:
    """Return one row per series and month in ``span``, zero-filling months without sales.

    ``span`` must cover ``totals`` and defaults to its month range. Each observed row is exploded
    to fill the gap up to the next one. This avoids joining to a full grid and keeps the result
    partitioned by series for downstream feature windows.
    """
    span = span or get_month_span(totals)
    series_window = Window.partitionBy(*keys).orderBy("month")
    is_first = F.lag("month").over(series_window).isNull()
    fill_start = F.when(is_first, F.lit(span.first)).otherwise(F.col("month"))
    fill_end = F.coalesce(
        F.add_months(F.lead("month").over(series_window), -1), F.lit(span.last)
    )
    is_observed = F.col("month") == F.col("_filled")
    measures = [
        F.when(is_observed, F.col(name)).otherwise(F.lit(0).cast(dtype)).alias(name)
        for name, dtype in totals.dtypes
        if name not in (*keys, "month")
    ]
    return (
        repartition_by_keys(totals, *keys)
        .withColumns({"_first": fill_start, "_last": fill_end})
        .withColumn("_filled", F.explode(month_range(F.col("_first"), F.col("_last"))))
        .select(*keys, F.col("_filled").alias("month"), *measures)
    )


def summarize_fulfilment(transactions: DataFrame) -> DataFrame:
    """Return one row with the mismatch rates and correlation of ordered and shipped quantities."""
    ordered = F.col("ordered_qty")
    shipped = F.col("ship_qty")
    return (
        transactions.groupBy("product_id", "month")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(ordered != shipped).alias("n_differing"),
            F.sum(ordered).alias("ordered_qty"),
            F.sum(shipped).alias("ship_qty"),
        )
        .agg(
            (F.sum("n_differing") / F.sum("n_lines")).alias("tx_share_ordered_ne_ship"),
            F.avg((F.abs(ordered - shipped) > FLOAT_TOLERANCE).cast("double")).alias(
                "item_month_share_ordered_ne_ship"
            ),
            pearson(ordered, shipped).alias("item_month_corr_ordered_ship"),
        )
    )
