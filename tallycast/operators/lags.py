"""Lag features of the merged indicators, offset by calendar months rather than by rows.

The merge drops months in which any indicator is missing. Across such a gap, a row-based lag would
return an older value than its column name implies. Here, a lag that lands in a gap is null.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallycast.functions.cleaning import all_present
from tallycast.functions.months import month_index
from tallycast.functions.reshape import explode_rows
from tallycast.operators.indicators import (
    INDICATORS,
    TARGET,
    Indicator,
    merged_indicators,
)

ROW_KEYS = ("market_id", "date")
MONTH_INDEX = "_month_index"


class Lag(NamedTuple):
    """A lag feature: the value of ``column`` from ``months`` calendar months earlier."""

    column: str
    months: int

    @property
    def name(self) -> str:
        """The feature's column name."""
        return f"{self.column}_lag_{self.months}"


def resolve_lags(
    periods: Mapping[str, Sequence[int]] | None = None,
    indicators: Sequence[Indicator] = INDICATORS,
) -> tuple[Lag, ...]:
    """Build lags from ``periods``, keyed by indicator name, or from the indicators' defaults.

    A lag shorter than the indicator's reporting lag raises ``ValueError``, because that value
    would not yet be published at forecast time.
    """
    reporting_lags = {
        indicator.name: indicator.reporting_lag for indicator in indicators
    }
    if periods is None:
        periods = {indicator.name: indicator.lags for indicator in indicators}
    lags = tuple(
        Lag(name, months) for name in periods for months in sorted(set(periods[name]))
    )
    for lag in lags:
        if lag.column not in reporting_lags:
            raise ValueError(
                f"{lag.column} is not one of the indicators {list(reporting_lags)}."
            )
        if lag.months < reporting_lags[lag.column]:
            raise ValueError(
                f"{lag.name} is not published at forecast time; "
                f"the reporting lag of {lag.column} is {reporting_lags[lag.column]} months."
            )
    return lags


def shortest_available_lags(indicators: Sequence[Indicator] = INDICATORS) -> list[Lag]:
    """Return each indicator's shortest lag that is available at forecast time."""
    return [Lag(indicator.name, indicator.reporting_lag) for indicator in indicators]


LAGS = resolve_lags()
LAG_FEATURES = tuple(lag.name for lag in LAGS)
LAST_SALES = Lag(TARGET, 1)


def with_month_index(df: DataFrame) -> DataFrame:
    """Add the month index column that ``lookback_window`` orders by."""
    return df.withColumn(MONTH_INDEX, month_index(F.col("date")))


def lookback_window(max_lag: int, min_lag: int) -> WindowSpec:
    """Return a per-market window from ``max_lag`` through ``min_lag`` calendar months earlier."""
    return (
        Window.partitionBy("market_id")
        .orderBy(MONTH_INDEX)
        .rangeBetween(-max_lag, -min_lag)
    )


def add_lags(merged_df: DataFrame, lags: Sequence[Lag] = LAGS) -> DataFrame:
    """Add a column per lag, null where the market has no row for the lagged month."""
    windows = {
        months: lookback_window(months, months)
        for months in {lag.months for lag in lags}
    }
    lag_exprs = {lag.name: F.max(lag.column).over(windows[lag.months]) for lag in lags}
    return with_month_index(merged_df).withColumns(lag_exprs).drop(MONTH_INDEX)


def has_all_lags(lags: Sequence[Lag] = LAGS) -> Column:
    """True for rows that have all lag features and can therefore be used for training."""
    return all_present(lag.name for lag in lags)


def build_training_rows(history_df: DataFrame, lags: Sequence[Lag] = LAGS) -> DataFrame:
    """Build complete training rows (keys, target and lag features) from raw observations."""
    lagged_df = add_lags(merged_indicators(history_df), lags)
    return lagged_df.filter(has_all_lags(lags)).select(
        *ROW_KEYS, TARGET, *[lag.name for lag in lags]
    )


def audit_lags(df: DataFrame, expected_lags: Mapping[str, Lag]) -> DataFrame:
    """Count the rows where a feature differs from its expected lag, per market and feature.

    The expected value is looked up by date, independently of ``add_lags``. This catches both
    look-ahead leakage and row-based shifts across calendar gaps.
    """
    source_cols = sorted({lag.column for lag in expected_lags.values()})
    offsets = sorted({lag.months for lag in expected_lags.values()})
    entries = F.collect_list(F.struct("date", F.struct(*source_cols)))
    lagged_row_exprs = {
        f"_row_{months}": F.try_element_at("_by_date", F.add_months("date", -months))
        for months in offsets
    }
    comparisons = explode_rows(
        {
            "feature": name,
            "agrees": F.col(name).eqNullSafe(F.col(f"_row_{lag.months}")[lag.column]),
        }
        for name, lag in expected_lags.items()
    )
    is_mismatch = ~F.col("agrees")
    return (
        with_month_index(df)
        .withColumn(
            "_by_date",
            F.map_from_entries(entries.over(lookback_window(offsets[-1], 0))),
        )
        .withColumns(lagged_row_exprs)
        .select(*ROW_KEYS, comparisons)
        .groupBy("market_id", "feature")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_mismatch).alias("n_mismatches"),
            F.min(F.when(is_mismatch, F.col("date"))).alias("first_mismatch"),
            F.bool_and("agrees").alias("passed"),
        )
    )
