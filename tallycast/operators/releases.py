"""Point-in-time lookups and revision tracking for indicator releases.

An observation's latest release takes precedence, with ties broken by the highest ``release_id``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.months import (
    month_range,
    month_start,
    calendar_months_between,
    shift_month,
)
from tallycast.operators.indicators import (
    INDICATORS,
    SERIES_KEYS,
    Indicator,
    deduplicate_observations,
    has_value,
    matches_indicators,
)
from tallycast.operators.lags import LAGS, Lag

OBSERVATION_KEYS = (*SERIES_KEYS, "observation_date")
STORED_HISTORY_SCHEMA = (
    "market_id bigint, indicator string, observation_date date, value double, "
    "release_id bigint, published_at timestamp_ntz, change string"
)
REVISION_SCHEMA = (
    "market_id bigint, indicator string, observation_date date, n_releases bigint, "
    "first_value double, value double, revision double, published_at timestamp_ntz"
)


def get_releases_as_of_forecasts(
    releases: DataFrame, first_month: date, last_month: date, day: int = 15
) -> DataFrame:
    """Return the latest published observation per series as of each monthly forecast.

    Forecasts are made at the start of ``day`` in each month. The result matches an as-of join but
    needs no join: each release is assigned to the first forecast it is available for, and the
    latest observation is forward-filled to later forecasts.
    """
    available_from = _first_forecast_month(day)
    window = Window.partitionBy(*SERIES_KEYS).orderBy("first")
    next_start = F.coalesce(
        F.lead("first").over(window), F.lit(shift_month(last_month, 1))
    )
    record = F.struct("observation_date", "published_at", "release_id", "value")
    return (
        releases.filter(has_value())
        .withColumn(
            "first", F.greatest(available_from, F.lit(shift_month(first_month, 0)))
        )
        .filter(F.col("first") <= last_month)
        .groupBy(*SERIES_KEYS, "first")
        .agg(F.max(record).alias("new"))
        .withColumns(
            {"best": F.max("new").over(window), "last": F.add_months(next_start, -1)}
        )
        .withColumn("month", F.explode(month_range(F.col("first"), F.col("last"))))
        .select(
            *SERIES_KEYS,
            F.date_add("month", day - 1).alias("forecast_date"),
            "best.observation_date",
            "best.value",
            "best.published_at",
            calendar_months_between(
                F.col("best.observation_date"), F.col("month")
            ).alias("age_months"),
        )
    )


def add_point_in_time_lags(
    df: DataFrame, history: DataFrame, releases: DataFrame, day: int = 15
) -> DataFrame:
    """Add lag features as of the start of ``day`` in each row's month.

    Uses the finalized observations in ``history`` and the releases published by that time. A lag
    whose value is not yet published falls back to the latest earlier one; ``carried_lags`` counts
    these fallbacks. Only the latest record per observation month and first forecast month is
    collected, so each market's array sizes are bounded by the date range.
    """
    published = releases.withColumn("first", _first_forecast_month(day))
    # History rows have a null published_at and nulls sort first, so any release takes precedence.
    record = F.struct(
        "observation_date", "published_at", "release_id", "value", "first"
    )
    records_by_market = (
        history.unionByName(published, allowMissingColumns=True)
        .filter(matches_indicators(INDICATORS) & has_value())
        .groupBy(*SERIES_KEYS, month_start(F.col("observation_date")), "first")
        .agg(F.max(record).alias("best"))
        .groupBy("market_id")
        .agg(*map(_collect_indicator_values, INDICATORS))
        .select(
            "market_id", F.struct(*[item.name for item in INDICATORS]).alias("_figures")
        )
    )

    def months_stale(record: Column, lag: Lag) -> Column:
        return (
            calendar_months_between(record["observation_date"], F.col("date"))
            - lag.months
        )

    def get_latest_record(lag: Lag) -> Column:
        def is_available(record: Column) -> Column:
            return (months_stale(record, lag) >= 0) & (
                F.coalesce(record["first"], "date") <= F.col("date")
            )

        return F.array_max(F.filter(F.col("_figures")[lag.column], is_available))

    periods = {item.name: item.period_months for item in INDICATORS}
    fallback_flags = [
        F.when(months_stale(F.col(lag.name), lag) >= periods[lag.column], 1)
        for lag in LAGS
    ]
    return (
        df.join(records_by_market, "market_id", "left")
        .withColumns({lag.name: get_latest_record(lag) for lag in LAGS})
        .select(
            *df.columns,
            *[F.col(lag.name)["value"].alias(lag.name) for lag in LAGS],
            F.size(F.array_compact(F.array(*fallback_flags))).alias("carried_lags"),
        )
    )


def review_reporting_lags(
    as_of_df: DataFrame,
    indicators: Sequence[Indicator] = INDICATORS,
    required_share: float = 0.95,
) -> DataFrame:
    """Per indicator, the assumed reporting lag beside what ``known_at_forecast_times`` found.

    ``share_in_time`` is the share of forecasts whose newest figure was no older than assumed.
    ``observed_lag`` is the least age that covers ``required_share`` of them; if it is below the
    assumed lag, shorter lag features would be safe, and if above, some are often unavailable.
    """
    assumed_lag = F.coalesce(
        *[F.when(matches_indicators([item]), item.reporting_lag) for item in indicators]
    )
    window = Window.partitionBy("indicator")
    cumulative_share = F.sum("count").over(window.orderBy("age_months")) / F.sum(
        "count"
    ).over(window)
    on_time_share = F.when(
        F.col("age_months") <= F.col("assumed_lag"), F.col("covered")
    ).otherwise(0.0)
    sufficient_lag = F.when(F.col("covered") >= required_share, F.col("age_months"))
    return (
        as_of_df.filter(matches_indicators(indicators))
        .groupBy("indicator", "age_months")
        .count()
        .withColumns({"assumed_lag": assumed_lag, "covered": cumulative_share})
        .groupBy("indicator", "assumed_lag")
        .agg(
            F.sum("count").alias("n_forecasts"),
            F.max(on_time_share).alias("share_in_time"),
            F.min(sufficient_lag).alias("observed_lag"),
        )
    )


def revisions(releases: DataFrame) -> DataFrame:
    """Return each observation's first and latest published values and their difference."""
    first = F.min(_release())
    latest = F.max(_release())
    return (
        releases.filter(has_value())
        .dropDuplicates(["release_id"])
        .groupBy(*OBSERVATION_KEYS)
        .agg(
            F.count("*").alias("n_releases"),
            first["value"].alias("first_value"),
            latest["value"].alias("value"),
            (latest["value"] - first["value"]).alias("revision"),
            latest["published_at"].alias("published_at"),
        )
    )


def to_stored_history(history: DataFrame) -> DataFrame:
    """Deduplicate observations and convert them to the ``apply_releases`` schema as unrevised."""
    return deduplicate_observations(history).withColumns(
        {
            "release_id": F.lit(None).cast("bigint"),
            "published_at": F.lit(None).cast("timestamp_ntz"),
            "change": F.lit("kept"),
        }
    )


def apply_releases(stored: DataFrame, releases: DataFrame) -> DataFrame:
    """Upsert releases into the stored history. Loads are idempotent and order-independent."""
    candidates = stored.unionByName(
        releases.filter(has_value()), allowMissingColumns=True
    )
    # History rows have a null published_at and nulls sort first, so any release takes precedence.
    latest = F.max(_release())
    change_type = (
        F.when(latest["release_id"].isNull(), "kept")
        .when(F.bool_or(F.col("change") != "inserted"), "updated")
        .otherwise("inserted")
    )
    fields = [
        latest[name].alias(name) for name in ("value", "release_id", "published_at")
    ]
    return candidates.groupBy(*OBSERVATION_KEYS).agg(
        *fields, change_type.alias("change")
    )


def _collect_indicator_values(indicator: Indicator) -> Column:
    return F.collect_list(F.when(matches_indicators([indicator]), F.col("best"))).alias(
        indicator.name
    )


def _first_forecast_month(day: int) -> Column:
    """Return the first forecast month in which a release is available by the start of ``day``."""
    if not 1 <= day <= 28:
        raise ValueError(
            f"The forecast day must be one that every month has, not {day}."
        )
    published_month = month_start(F.col("published_at"))
    is_on_time = F.col("published_at") <= F.date_add(published_month, day - 1).cast(
        "timestamp_ntz"
    )
    return F.when(is_on_time, published_month).otherwise(
        F.add_months(published_month, 1)
    )


def _release() -> Column:
    return F.struct("published_at", "release_id", "value")
