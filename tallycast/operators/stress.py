"""Economic stress features per market, based on the data available at forecast time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.stats import FLOAT_TOLERANCE, growth_rate, snap_to_zero
from tallycast.operators.indicators import TARGET
from tallycast.operators.lags import MONTH_INDEX, lookback_window, with_month_index

# A measure signals stress above its threshold. The first follows the Sahm recession rule.
STRESS_THRESHOLDS = {
    "unemployment_rise": 0.5,
    "gdp_decline": 0.01,
    "sales_drawdown": 0.05,
    "credit_gap": 0.05,
}
# Minimum number of signals required to flag a market as stressed.
MIN_SIGNALS = 2


def add_stress_features(merged: DataFrame) -> DataFrame:
    """Add four stress measures, a ``stress_signals`` count and a ``stressed`` flag.

    - ``unemployment_rise``: points by which the 3-month mean exceeds its prior 12-month low.
    - ``gdp_decline``: fractional decline in GDP over the last two published quarters.
    - ``sales_drawdown``: fractional decline of last month's sales from their 12-month high.
    - ``credit_gap``: year-over-year credit growth minus consumption growth.

    A measure is null and does not count as a signal if the months it requires are missing.
    """

    def lagged_growth(column: str, end_lag: int, start_lag: int) -> Column:
        return growth_rate(
            *(
                F.max(column).over(lookback_window(lag, lag))
                for lag in (end_lag, start_lag)
            )
        )

    recent_unemployment = F.avg("unemployment_rate").over(lookback_window(3, 1))
    prior_year = lookback_window(12, 1)
    measures = {
        "unemployment_rise": F.col("_unemployment")
        - F.min("_unemployment").over(prior_year),
        "gdp_decline": -lagged_growth("gdp", 3, 9),
        "sales_drawdown": -growth_rate(
            F.max(TARGET).over(lookback_window(1, 1)), F.max(TARGET).over(prior_year)
        ),
        "credit_gap": lagged_growth("consumer_credit", 2, 14)
        - lagged_growth("personal_consumption", 2, 14),
    }
    signals = [
        F.col(name) > threshold + FLOAT_TOLERANCE
        for name, threshold in STRESS_THRESHOLDS.items()
    ]
    return (
        with_month_index(merged)
        .withColumn("_unemployment", recent_unemployment)
        .withColumns(measures)
        .withColumns({name: snap_to_zero(F.col(name)) for name in measures})
        .withColumn(
            "stress_signals", sum(F.when(signal, 1).otherwise(0) for signal in signals)
        )
        .withColumn("stressed", F.col("stress_signals") >= MIN_SIGNALS)
        .drop(MONTH_INDEX, "_unemployment")
    )


def add_regime(stress_df: DataFrame) -> DataFrame:
    """Add ``regime``: "recession" while stressed, "recovery" for a year after, else "expansion"."""
    regime = (
        F.when(F.col("stressed"), "recession")
        .when(F.max("stressed").over(lookback_window(12, 1)), "recovery")
        .otherwise("expansion")
    )
    return with_month_index(stress_df).withColumn("regime", regime).drop(MONTH_INDEX)
