"""Derived retail features beyond simple lags. All use only data available at forecast time."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.months import seasonal_encoding
from tallycast.functions.reshape import explode_rows
from tallycast.functions.stats import growth_rate, snap_to_zero
from tallycast.operators.indicators import INDICATORS, TARGET, Indicator
from tallycast.operators.lags import (
    LAGS,
    MONTH_INDEX,
    ROW_KEYS,
    Lag,
    add_lags,
    lookback_window,
    shortest_available_lags,
    with_month_index,
)

EMA_SPANS = (3, 6, 12)

_GROWTH_FEATURES = {
    "retail_sales_pct_change_1m": TARGET,
    "consumer_credit_growth_rate": "consumer_credit",
}


def add_exponential_averages(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    column: str,
    spans: Sequence[int] = EMA_SPANS,
    prefix: str = "ema",
) -> DataFrame:
    """Add ``<prefix>_<span>``, the exponential moving average (EMA) excluding the current row.

    The EMA is seeded with the first value and uses a smoothing factor of 2 / (span + 1). Window
    functions cannot be recursive, so each series is collected into an array and folded.
    ``order_by`` must be a date that is unique within a series, so that the date range bounds the
    array size.
    """
    other_cols = [name for name in df.columns if name not in (*keys, order_by)]
    values = F.col("_row")[column]

    def compute_ema(span: int) -> Column:
        alpha = 2 / (span + 1)

        def append_ema(acc: Column, value: Column) -> Column:
            next_ema = alpha * value + (1 - alpha) * F.element_at(acc, -1)
            return F.concat(acc, F.array(F.coalesce(next_ema, value)))

        prior_values = F.slice(values, 1, F.size("_row") - 1)
        return F.aggregate(
            prior_values, F.array(F.lit(None).cast("double")), append_ema
        )

    ema_cols = [f"{prefix}_{span}" for span in spans]
    return (
        df.groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct(order_by, *other_cols))).alias("_row")
        )
        .withColumns({name: compute_ema(span) for name, span in zip(ema_cols, spans)})
        .select(*keys, F.inline(F.arrays_zip("_row", *ema_cols)))
        .select(*keys, "_row.*", *ema_cols)
        .select(*df.columns, *ema_cols)
    )


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add month, quarter, year and a cyclical (sine/cosine) encoding of the month."""
    month_sin, month_cos = seasonal_encoding(F.col("date"))
    return df.withColumns(
        {
            "month": F.month("date"),
            "quarter": F.quarter("date"),
            "year": F.year("date"),
            "month_sin": month_sin,
            "month_cos": month_cos,
        }
    )


def add_rolling_statistics(merged_df: DataFrame, column: str = TARGET) -> DataFrame:
    """Add the mean and standard deviation of the previous three months, and a 6-month EMA.

    The mean and standard deviation are null unless all three months have a value.
    """
    trailing_window = lookback_window(3, 1)
    is_complete = F.count(column).over(trailing_window) == 3
    ema_df = add_exponential_averages(
        merged_df, ["market_id"], "date", column, [6], f"{column}_ema"
    )
    return with_month_index(ema_df).select(
        *merged_df.columns,
        F.when(is_complete, F.avg(column).over(trailing_window)).alias(
            f"{column}_ma_3"
        ),
        F.when(
            is_complete, snap_to_zero(F.stddev_pop(column).over(trailing_window))
        ).alias(f"{column}_std_3"),
        f"{column}_ema_6",
    )


def add_growth_features(merged_df: DataFrame) -> DataFrame:
    """Add the latest available month-over-month growth of retail sales and consumer credit."""
    lag1_window = lookback_window(1, 1)
    lag2_window = lookback_window(2, 2)
    growth_exprs = {
        name: growth_rate(
            F.max(column).over(lag1_window), F.max(column).over(lag2_window)
        )
        for name, column in _GROWTH_FEATURES.items()
    }
    return with_month_index(merged_df).withColumns(growth_exprs).drop(MONTH_INDEX)


def engineer_features(
    merged_df: DataFrame,
    lags: Sequence[Lag] = LAGS,
    target: str = TARGET,
    calendar: bool = True,
    rolling: bool = True,
) -> DataFrame:
    """Add lags, calendar features, rolling statistics and growth rates, keeping incomplete rows."""
    # Compute rolling statistics first, while the rows they collect into arrays are still narrow.
    derived_df = add_growth_features(
        add_rolling_statistics(merged_df, target) if rolling else merged_df
    )
    features_df = add_lags(derived_df, lags)
    if calendar:
        features_df = add_calendar_features(features_df)
    derived_cols = derived_df.columns[len(merged_df.columns) :]
    return features_df.select(
        *[name for name in features_df.columns if name not in derived_cols],
        *derived_cols,
    )


def compute_growth_rates(
    merged_df: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Return the latest published value and its growth rates for each row and indicator.

    Growth is measured period over period and year over year.
    """
    lag_groups = [
        [
            Lag(indicator.name, indicator.reporting_lag + offset)
            for offset in (0, indicator.period_months, 12)
        ]
        for indicator in indicators
    ]
    rates = explode_rows(
        {
            "indicator": latest.column,
            "known_value": F.col(latest.name),
            "growth_period": growth_rate(F.col(latest.name), F.col(prior_period.name)),
            "growth_year": growth_rate(F.col(latest.name), F.col(prior_year.name)),
        }
        for latest, prior_period, prior_year in lag_groups
    )
    return add_lags(merged_df, [lag for group in lag_groups for lag in group]).select(
        *ROW_KEYS, rates
    )


def compute_interactions(
    merged_df: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Compute the pairwise products of the indicators' latest published values for each row."""
    shortest_lags = sorted(shortest_available_lags(indicators))
    interactions = explode_rows(
        {
            "indicator_a": lag_a.column,
            "indicator_b": lag_b.column,
            "interaction": F.col(lag_a.name) * F.col(lag_b.name),
        }
        for lag_a, lag_b in combinations(shortest_lags, 2)
    )
    return add_lags(merged_df, shortest_lags).select(*ROW_KEYS, interactions)
