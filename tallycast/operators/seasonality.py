"""Classical additive decomposition of each market's retail sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.stats import snap_to_zero
from tallycast.operators.indicators import TARGET
from tallycast.operators.lags import ROW_KEYS, lookback_window, with_month_index


def decompose_sales(merged: DataFrame) -> DataFrame:
    """Decompose sales into ``trend``, ``seasonal`` and ``remainder``, and add ``adjusted_sales``.

    The trend is a centred 12-month moving average, null unless all 13 months in the window are
    present. Each calendar month's seasonal effect is its mean detrended value. The twelve effects
    are centred on 0, and all are null for a market that is missing one. All windows share the same
    partitioning by market.
    """
    sales = F.col(TARGET)
    outer_window = lookback_window(6, -6)
    inner_window = lookback_window(5, -5)
    # Counting the inner months twice gives the two endpoint months half weight.
    trend = (F.sum(sales).over(outer_window) + F.sum(sales).over(inner_window)) / 24
    market_window = Window.partitionBy("market_id")
    month = F.month("date")
    effects = [
        F.avg(F.when(month == m, sales - F.col("trend"))).over(market_window)
        for m in range(1, 13)
    ]
    mean_effect = (
        F.aggregate("effects", F.lit(0.0), lambda acc, effect: acc + effect) / 12
    )
    seasonal = F.element_at("effects", month) - mean_effect
    components = {
        "trend": F.col("trend"),
        "seasonal": seasonal,
        "adjusted_sales": sales - seasonal,
        "remainder": sales - seasonal - F.col("trend"),
    }
    return (
        with_month_index(merged)
        .withColumn("trend", F.when(F.count(sales).over(outer_window) == 13, trend))
        .withColumn("effects", F.array(*effects))
        .select(
            *ROW_KEYS,
            TARGET,
            *[snap_to_zero(components[name]).alias(name) for name in components]
        )
    )
