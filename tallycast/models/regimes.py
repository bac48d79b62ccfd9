"""Regime-switching retail forecast: expected growth depends on the market's economic regime."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycast.operators.indicators import TARGET
from tallycast.operators.lags import LAST_SALES, ROW_KEYS, add_lags
from tallycast.operators.splits import TimeSplit
from tallycast.operators.stress import add_regime, add_stress_features
from tallycast.storage.workspace import materialize

# Clip monthly growth to this magnitude so that one misreported month cannot dominate the trend.
MAX_GROWTH = 0.1
# Weight of the pooled all-market mean, as an equivalent number of a market's own months.
POOLED_MONTHS = 24


def forecast_by_regime(merged_df: DataFrame, split: TimeSplit) -> DataFrame:
    """Forecast each test month by applying its regime's expected growth to last month's sales.

    Regimes are derived only from published data. Growth is estimated per market and regime on the
    training months. Each market has few recessions, so estimates are shrunk toward the pooled mean.
    """
    last_sales = F.col(LAST_SALES.name)
    growth = F.try_divide(TARGET, last_sales) - 1
    clipped_growth = F.least(F.greatest(growth, F.lit(-MAX_GROWTH)), F.lit(MAX_GROWTH))
    train_growth = F.when(split.is_train & growth.isNotNull(), clipped_growth).alias(
        "growth"
    )
    df = add_lags(add_regime(add_stress_features(merged_df)), [LAST_SALES])
    df = materialize(
        df.select(*ROW_KEYS, "regime", TARGET, last_sales, train_growth), "regimes"
    )

    # Safe to broadcast: one row for each of the three regimes.
    pooled_df = F.broadcast(
        df.groupBy("regime").agg(F.avg("growth").alias("pooled")).fillna(0.0)
    )
    window = Window.partitionBy("market_id", "regime")
    total = F.coalesce(
        F.sum("growth").over(window), F.lit(0.0)
    ) + POOLED_MONTHS * F.col("pooled")
    return (
        df.join(pooled_df, "regime")
        .withColumn(
            "expected_growth", total / (F.count("growth").over(window) + POOLED_MONTHS)
        )
        .filter(split.is_test & last_sales.isNotNull())
        .withColumn("predicted_sales", last_sales * (1 + F.col("expected_growth")))
        .select(*ROW_KEYS, "regime", "expected_growth", TARGET, "predicted_sales")
    )
