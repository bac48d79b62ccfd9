"""Aggregate demand by product category and market, with the same measures as product demand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.reshape import explode_rows
from tallycast.operators.indicators import INDICATORS, Indicator
from tallycast.operators.lags import shortest_available_lags
from tallycast.operators.lookups import lookup_join
from tallycast.operators.panel import (
    densify_panel,
    get_month_span,
    aggregate_monthly_totals,
)

UNKNOWN = "unknown"


def with_category(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``category`` from the catalog, using "unknown" for unlisted or uncategorized products."""
    categories = catalog.select("product_id", "category")
    return lookup_join(df, categories, "product_id").fillna({"category": UNKNOWN})


def aggregate_category_totals(transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute monthly totals per ``category``."""
    return aggregate_monthly_totals(with_category(transactions, catalog), ["category"])


def aggregate_market_totals(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute monthly totals per ``market_id``, which is null for customers without a market.

    Pre-aggregating by customer and month prevents large customers from skewing the join and lets
    a row count serve as the distinct customer count. ``accounts`` grows with sales, so a sort-merge
    join is forced. Otherwise Spark would estimate the table from its compressed size and collect
    all of it for a broadcast.
    """
    sums = [F.sum(name).alias(name) for name in ("ordered_qty", "ship_qty")]
    return (
        transactions.groupBy("customer", "month")
        .agg(*sums, F.count("*").alias("n_lines"))
        .join(accounts.hint("merge"), "customer", "left")
        .groupBy("market_id", "month")
        .agg(
            *sums, F.sum("n_lines").alias("n_lines"), F.count("*").alias("n_customers")
        )
    )


def with_segment(totals: DataFrame, column: str) -> DataFrame:
    """Replace the grouping ``column`` with a non-null string column named ``segment``."""
    segment = F.coalesce(F.col(column).cast("string"), F.lit(UNKNOWN))
    return totals.withColumn(column, segment).withColumnRenamed(column, "segment")


def join_market_demand_with_indicators(
    transactions: DataFrame,
    accounts: DataFrame,
    merged: DataFrame,
    indicators: Sequence[Indicator] = INDICATORS,
) -> DataFrame:
    """Join each market's dense demand panel to the latest indicators available in each month."""
    totals = aggregate_market_totals(transactions, accounts).dropna(subset="market_id")
    demand = totals.select("market_id", "month", "ordered_qty", "n_customers")
    panel = densify_panel(demand, ["market_id"], get_month_span(transactions))
    lags = shortest_available_lags(indicators)
    lag_names = [lag.name for lag in lags]
    lagged_values = explode_rows(
        {
            "month": F.add_months("date", lag.months),
            "name": lag.name,
            "value": F.col(lag.column),
        }
        for lag in lags
    )
    lag_features = (
        merged.select("market_id", lagged_values)
        .groupBy("market_id", "month")
        .agg(
            *[
                F.max(F.when(F.col("name") == name, F.col("value"))).alias(name)
                for name in lag_names
            ]
        )
    )
    return panel.join(lag_features, ["market_id", "month"], "left")
