"""Economic indicators and their alignment to one row per market and month.

Observations are rows of ``market_id``, ``indicator``, ``observation_date`` and ``value``. Every
window function here runs after aggregating by date or month, so a market's window partition is
bounded by its date range, regardless of duplicates in the input.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.cleaning import all_present, nan_to_null
from tallycast.functions.months import month_range, month_start
from tallycast.partitioning import repartition_by_keys


@dataclass(frozen=True)
class Indicator:
    """An economic series and its forecasting configuration.

    ``reporting_lag`` is the age in months of the latest value available at forecast time,
    ``lags`` are the default lag features, and each value covers ``period_months`` months.
    """

    name: str
    reporting_lag: int
    lags: tuple[int, ...]
    period_months: int = 1


TARGET = "retail_sales"
GDP = Indicator("gdp", 3, (3, 6, 9, 12), period_months=3)
INDICATORS = (
    Indicator(TARGET, 1, tuple(range(1, 13))),
    Indicator("consumer_credit", 1, tuple(range(1, 7))),
    Indicator("personal_consumption", 2, tuple(range(2, 7))),
    Indicator("unemployment_rate", 1, tuple(range(1, 7))),
    GDP,
)
SERIES_KEYS = ("market_id", "indicator")
OBSERVATION_COLUMNS = (*SERIES_KEYS, "observation_date", "value")


def require_observation_columns(history: DataFrame) -> None:
    """Raise ``ValueError`` if any required observation column is missing."""
    missing_cols = [name for name in OBSERVATION_COLUMNS if name not in history.columns]
    if missing_cols:
        raise ValueError(
            f"The indicator history lacks {missing_cols}; it has {history.columns}."
        )


def deduplicate_observations(history_df: DataFrame) -> DataFrame:
    """Convert NaN values to null and drop duplicate observations."""
    value = nan_to_null(F.col("value")).alias("value")
    return history_df.select(*SERIES_KEYS, "observation_date", value).distinct()


def has_value() -> Column:
    """True where ``value`` is neither null nor NaN."""
    return F.col("value").isNotNull() & ~F.isnan("value")


def matches_indicators(indicators: Sequence[Indicator]) -> Column:
    """True for rows that belong to one of the given indicators."""
    return F.col("indicator").isin([indicator.name for indicator in indicators])


def resample_to_months(history_df: DataFrame, indicator: Indicator = GDP) -> DataFrame:
    """Resample an indicator to monthly rows, forward-filling to the end of its last period."""
    latest_df = (
        history_df.filter(matches_indicators([indicator]) & has_value())
        .groupBy("market_id", month_start(F.col("observation_date")).alias("first"))
        .agg(
            F.max_by("value", "observation_date").alias(indicator.name),
            F.max("observation_date").alias("source_date"),
        )
    )
    next_start = F.lead("first").over(Window.partitionBy("market_id").orderBy("first"))
    end_exclusive = F.coalesce(
        next_start, F.add_months("first", indicator.period_months)
    )
    return (
        latest_df.withColumn("last", F.add_months(end_exclusive, -1))
        .withColumn("date", F.explode(month_range(F.col("first"), F.col("last"))))
        .withColumn("carried", F.col("date") > F.col("first"))
        .select("market_id", "date", indicator.name, "source_date", "carried")
    )


def align_indicators(
    history_df: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Pivot to one row per market and observed month, with a nullable column per indicator.

    Each month takes its latest value by date. Indicators with multi-month periods are
    forward-filled as in ``resample_to_months``, and ``<name>_through`` is the last month covered.
    """

    def get_latest_value(indicator: Indicator) -> Column:
        is_valid = matches_indicators([indicator]) & has_value()
        return F.max_by("value", F.when(is_valid, F.col("observation_date"))).alias(
            indicator.name
        )

    market_window = Window.partitionBy("market_id").orderBy("date")
    expanding_window = market_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = market_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    forward_fill_exprs = {}
    for item in indicators:
        if item.period_months > 1:
            last_observed_month = F.max(
                F.when(F.col(item.name).isNotNull(), F.col("date"))
            ).over(full_window)
            coverage_end = F.add_months(last_observed_month, item.period_months - 1)
            filled_value = F.last(item.name, ignorenulls=True).over(expanding_window)
            forward_fill_exprs[item.name] = F.when(
                F.col("date") <= coverage_end, filled_value
            )
            forward_fill_exprs[f"{item.name}_through"] = coverage_end
    monthly_groups = history_df.groupBy(
        "market_id", month_start(F.col("observation_date")).alias("date")
    )
    monthly_df = monthly_groups.agg(
        *[get_latest_value(indicator) for indicator in indicators]
    )
    return repartition_by_keys(monthly_df, "market_id").withColumns(forward_fill_exprs)


def merged_indicators(
    history_df: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Return one row per market and month where all indicators have a value, without imputation."""
    aligned_df = align_indicators(
        history_df.filter(matches_indicators(indicators) & has_value()), indicators
    )
    indicator_names = [indicator.name for indicator in indicators]
    return aligned_df.select("market_id", "date", *indicator_names).filter(
        all_present(indicator_names)
    )


def ensure_merged(
    df: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Apply ``merged_indicators`` to long-format observations or a wide-format table."""
    indicator_names = [indicator.name for indicator in indicators]
    if not {"market_id", "date", *indicator_names} <= set(df.columns):
        require_observation_columns(df)
        return merged_indicators(df, indicators)
    value_exprs = [F.col(name).cast("double") for name in indicator_names]
    key_exprs = F.col("market_id").cast("bigint"), F.col("date").cast("date").alias(
        "observation_date"
    )
    wide_df = df.select(*key_exprs, *value_exprs)
    long_df = wide_df.unpivot(
        ["market_id", "observation_date"], indicator_names, "indicator", "value"
    )
    return merged_indicators(
        long_df, [replace(item, period_months=1) for item in indicators]
    )
