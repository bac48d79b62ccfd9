"""Profiling and data quality checks for indicator series, run before training or forecasting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.cleaning import all_present
from tallycast.functions.months import month_index, calendar_months_between
from tallycast.functions.reshape import explode_rows
from tallycast.functions.stats import exceeds_threshold, snap_to_zero, z_score
from tallycast.operators.indicators import (
    INDICATORS,
    SERIES_KEYS,
    Indicator,
    align_indicators,
    deduplicate_observations,
    has_value,
    matches_indicators,
)

# Required and recommended number of merged months for forecasting a market.
MIN_MONTHS = 12
RECOMMENDED_MONTHS = 24
OUTLIER_Z_THRESHOLD = 3.0


def summarize_series(history_df: DataFrame) -> DataFrame:
    """Compute each series' date range, count, min, max, mean and sample standard deviation."""
    return (
        deduplicate_observations(history_df)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min("observation_date").alias("first_date"),
            F.max("observation_date").alias("last_date"),
            F.count("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            snap_to_zero(F.avg("value")).alias("mean_value"),
            snap_to_zero(F.stddev_samp("value")).alias("std_value"),
        )
    )


def missing_values(
    history_df: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """List the dates with missing values and count the periods with no rows, per series.

    Series not listed in ``indicators`` are assumed to be monthly.
    """
    period_lengths = [
        F.when(matches_indicators([indicator]), indicator.period_months)
        for indicator in indicators
    ]
    period = F.floor(
        month_index(F.col("observation_date")) / F.coalesce(*period_lengths, F.lit(1))
    )
    is_missing = F.col("value").isNull()
    missing_date = F.when(is_missing, F.col("observation_date"))
    n_periods = F.max("period") - F.min("period") + 1
    return (
        deduplicate_observations(history_df)
        .withColumn("period", period)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_missing).alias("n_missing"),
            (F.count_if(is_missing) / F.count("*")).alias("missing_rate"),
            F.sort_array(F.collect_list(missing_date)).alias("missing_dates"),
            (n_periods - F.size(F.collect_set("period"))).alias("absent_periods"),
        )
    )


def find_outliers(
    history_df: DataFrame, z_threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Return observations over ``z_threshold`` sample standard deviations from the series mean."""
    series_window = Window.partitionBy(*SERIES_KEYS)
    stat_exprs = {
        "series_mean": F.avg("value").over(series_window),
        "series_std": F.stddev_samp("value").over(series_window),
    }
    return (
        deduplicate_observations(history_df.filter(has_value()))
        .withColumns(stat_exprs)
        .withColumn(
            "z_score",
            z_score(F.col("value"), F.col("series_mean"), F.col("series_std")),
        )
        .filter(exceeds_threshold(F.col("z_score"), z_threshold))
    )


def check_freshness(
    history_df: DataFrame,
    forecast_month: date,
    indicators: Sequence[Indicator] = INDICATORS,
) -> DataFrame:
    """Per market and indicator, whether the latest value is older than its reporting lag allows."""
    is_available = has_value() & (
        F.col("observation_date") < forecast_month.replace(day=1)
    )
    last_dates = [
        F.max(
            F.when(
                matches_indicators([indicator]) & is_available,
                F.col("observation_date"),
            )
        ).alias(indicator.name)
        for indicator in indicators
    ]
    freshness_rows = explode_rows(
        {
            "indicator": indicator.name,
            "last_date": F.col(indicator.name),
            "months_behind": calendar_months_between(
                F.col(indicator.name), F.lit(forecast_month)
            ),
            "allowed_lag": indicator.reporting_lag,
        }
        for indicator in indicators
    )
    is_stale = F.col("months_behind") > F.col("allowed_lag")
    return (
        history_df.groupBy("market_id")
        .agg(*last_dates)
        .select("market_id", freshness_rows)
        .withColumn("stale", F.coalesce(is_stale, F.lit(True)))
    )


def audit_merge_losses(
    history_df: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Report each series' coverage, the months dropped by the merge, and whether enough remain."""

    def compute_coverage(indicator: Indicator) -> Column:
        month = F.when(F.col(indicator.name).isNotNull(), F.col("date"))
        first_month = F.min(month)
        last_month = F.max(month)
        n_months = F.count(month)
        if indicator.period_months > 1:
            last_month = F.max(f"{indicator.name}_through")
            n_months = F.coalesce(
                calendar_months_between(first_month, last_month) + 1, F.lit(0)
            ).cast("bigint")
        fields = (
            n_months.alias("n_months"),
            first_month.alias("first_month"),
            last_month.alias("last_month"),
        )
        return F.struct(F.lit(indicator.name).alias("indicator"), *fields)

    is_complete = all_present(indicator.name for indicator in indicators)
    merged_months = F.col("merged_months")
    verdict = (
        F.when(merged_months == 0, "no_overlap")
        .when(merged_months < MIN_MONTHS, "insufficient")
        .when(merged_months < RECOMMENDED_MONTHS, "short")
        .otherwise("ok")
    )
    return (
        align_indicators(history_df, indicators)
        .groupBy("market_id")
        .agg(
            F.array(*[compute_coverage(indicator) for indicator in indicators]).alias(
                "series"
            ),
            F.count_if(is_complete).alias("merged_months"),
        )
        .select("market_id", F.inline("series"), merged_months)
        .withColumns(
            {"lost_months": F.col("n_months") - merged_months, "verdict": verdict}
        )
    )


def find_quality_issues(
    history_df: DataFrame,
    forecast_month: date,
    indicators: Sequence[Indicator] = INDICATORS,
) -> DataFrame:
    """Return one row per missing value, outlier, stale series and absent series."""

    def format_issues(
        df: DataFrame, issue: str | Column, date_col: str, detail: Column
    ) -> DataFrame:
        issue_exprs = F.lit(issue).alias("issue"), F.col(date_col).alias(
            "observation_date"
        )
        return df.select(*SERIES_KEYS, *issue_exprs, detail.alias("detail"))

    observations_df = history_df.filter(matches_indicators(indicators))
    is_absent = F.col("last_date").isNull()
    stale_detail = F.format_string(
        "%d months behind, %d allowed", "months_behind", "allowed_lag"
    )
    missing_df = format_issues(
        deduplicate_observations(observations_df.filter(~has_value())),
        "missing_value",
        "observation_date",
        F.lit("the row has no value"),
    )
    outliers_df = format_issues(
        find_outliers(observations_df),
        "outlier",
        "observation_date",
        F.format_string("%s is %.1f deviations from the mean", "value", "z_score"),
    )
    stale_df = format_issues(
        check_freshness(history_df, forecast_month, indicators).filter("stale"),
        F.when(is_absent, "no_known_value").otherwise("stale_series"),
        "last_date",
        F.when(is_absent, "no value before the forecast month").otherwise(stale_detail),
    )
    return missing_df.unionByName(outliers_df).unionByName(stale_df)


def compute_market_status(
    history_df: DataFrame,
    issues_df: DataFrame,
    indicators: Sequence[Indicator] = INDICATORS,
) -> DataFrame:
    """Return each market's issue counts, merged month count and status (ok, warning or blocked).

    ``issues_df`` is the output of ``find_quality_issues``.
    """
    issue = F.col("issue")
    counts_df = issues_df.groupBy("market_id").agg(
        F.count_if(issue == "missing_value").alias("missing_values"),
        F.count_if(issue == "outlier").alias("outliers"),
        F.count_if(issue.isin("stale_series", "no_known_value")).alias("stale_series"),
    )
    count_cols = ["absent_series", "missing_values", "outliers", "stale_series"]
    status = (
        F.when(F.col("merged_months") < MIN_MONTHS, "blocked")
        .when(
            (F.col("merged_months") < RECOMMENDED_MONTHS)
            | (F.greatest(*count_cols) > 0),
            "warning",
        )
        .otherwise("ok")
    )
    return (
        audit_merge_losses(history_df, indicators)
        .groupBy("market_id", "merged_months")
        .agg(F.count_if(F.col("n_months") == 0).alias("absent_series"))
        .join(counts_df, "market_id", "left")
        .fillna(0, count_cols)
        .select("market_id", *count_cols, "merged_months", status.alias("status"))
    )
