"""Weather, holiday and marketing calendar features for the demand panel.

Use ``add_weather`` and ``add_holidays`` for a single-region business, and ``add_market_calendars``
when customers span multiple markets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.cleaning import clean_id, is_blank, nan_to_null
from tallycast.functions.months import month_range, month_start
from tallycast.operators.lookups import lookup_join
from tallycast.operators.panel import MonthSpan
from tallycast.storage.workspace import materialize

_WEATHER_FEATURES = {
    "temperature_lag1": "temperature",
    "precipitation_lag1": "precipitation",
}


def add_weather(panel_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Add the previous month's mean ``temperature`` and ``precipitation`` from daily readings.

    The current month's weather is unknown at forecast time. Months without readings yield null.
    """
    next_month = F.add_months(month_start(F.col("day")), 1).alias("month")
    monthly_df = weather_df.groupBy(next_month).agg(
        F.avg(nan_to_null(F.col("temperature"))).alias("temperature_lag1"),
        F.avg(nan_to_null(F.col("precipitation"))).alias("precipitation_lag1"),
    )
    return _join_by_month(panel_df, monthly_df)


def add_holidays(panel_df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Add monthly counts of distinct holidays and of those that fall on weekdays."""
    days_df = holidays_df.select("day").distinct()
    monthly_df = days_df.groupBy(month_start(F.col("day")).alias("month")).agg(
        F.count("*").alias("holidays"),
        F.count_if(F.weekday("day") < 5).alias("weekday_holidays"),
    )
    return _join_by_month(panel_df, monthly_df).fillna(
        0, ["holidays", "weekday_holidays"]
    )


def add_market_calendars(
    panel_df: DataFrame,
    transactions_df: DataFrame,
    accounts_df: DataFrame,
    weather_df: DataFrame,
    holidays_df: DataFrame,
) -> DataFrame:
    """Add last month's mean daily weather and this month's holidays for each product's markets.

    The current month's weather and sales are unknown at forecast time, so markets are weighted by
    the product's transaction line count in the previous month. Weather features are null if there
    are no such lines or no readings. ``common_holidays`` counts the holidays shared by all markets,
    and ``regional_holidays`` is the weighted mean count of additional market-specific holidays.
    """
    days_df = holidays_df.select("market_id", "holiday_date").distinct()
    days_df = days_df.withColumn("month", month_start(F.col("holiday_date")))
    # Safe to broadcast: at most one row per calendar date.
    common_df = days_df.filter(F.col("market_id").isNull()).drop("market_id")
    regional_df = (
        days_df.join(F.broadcast(common_df), "holiday_date", "left_anti")
        .groupBy(_market_month(F.col("month")))
        .agg(F.count("*").alias("regional_holidays"))
    )
    readings_df = (
        weather_df.dropDuplicates(["market_id", "day"])
        .groupBy(_market_month(F.add_months(month_start(F.col("day")), 1)))
        .agg(
            *[
                F.avg(nan_to_null(F.col(src))).alias(name)
                for name, src in _WEATHER_FEATURES.items()
            ]
        )
    )
    market_df = materialize(
        readings_df.join(regional_df, "market_month", "full"), "market-calendars"
    )

    next_month = F.add_months("month", 1).alias("month")
    line_counts_df = transactions_df.groupBy(
        "product_id", "customer", next_month
    ).count()
    # Materialize because each join to a large lookup table rescans this to detect skewed keys.
    line_counts_df = materialize(line_counts_df, "buyers")
    sales_df = lookup_join(
        line_counts_df, accounts_df.select("customer", "market_id"), "customer"
    )
    sales_df = sales_df.select(
        "product_id", "month", "count", _market_month(F.col("month"))
    )
    product_df = (
        lookup_join(sales_df, market_df, "market_month")
        .fillna(0, ["regional_holidays"])
        .groupBy("product_id", "month")
        .agg(*map(_line_weighted_mean, [*_WEATHER_FEATURES, "regional_holidays"]))
    )
    common_counts_df = common_df.groupBy("month").agg(
        F.count("*").alias("common_holidays")
    )
    return (
        panel_df.join(product_df, ["product_id", "month"], "left")
        .join(F.broadcast(common_counts_df), "month", "left")
        .fillna(0, ["regional_holidays", "common_holidays"])
        .select(
            *panel_df.columns,
            *_WEATHER_FEATURES,
            "common_holidays",
            "regional_holidays"
        )
    )


def add_campaigns(
    panel_df: DataFrame, campaigns_df: DataFrame, span: MonthSpan
) -> DataFrame:
    """Add the number of campaign days per product and month, counting overlapping days once.

    ``campaigns_df`` has ``product_id``, ``first_day`` and ``last_day`` (null if open-ended). Each
    campaign is exploded into one row per month within ``span``, which turns a range join into an
    equi-join. A month's days are encoded as a bitmask, so overlaps are merged with a bitwise OR
    aggregate. Campaigns that have no product ID or end before they start are ignored.
    """
    first_day = F.col("first_day")
    month = F.col("month")
    last_day = F.coalesce("last_day", F.last_day(F.lit(span.last)))
    first_month = F.greatest(month_start(first_day), F.lit(span.first))
    last_month = F.least(month_start(last_day), F.lit(span.last))
    start_bit = F.dayofmonth(F.greatest(first_day, month)) - 1
    end_bit = F.dayofmonth(F.least(last_day, F.last_day(month)))
    day_bitmask = (F.pow(2.0, end_bit) - F.pow(2.0, start_bit)).cast("bigint")
    monthly_df = (
        campaigns_df.filter(~is_blank(F.col("product_id")))
        .filter((first_day <= last_day) & (first_month <= last_month))
        .withColumn("month", F.explode(month_range(first_month, last_month)))
        .groupBy(clean_id(F.col("product_id")).alias("product_id"), "month")
        .agg(F.bit_count(F.bit_or(day_bitmask)).alias("campaign_days"))
    )
    return panel_df.join(monthly_df, ["product_id", "month"], "left").fillna(
        0, ["campaign_days"]
    )


def _join_by_month(df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    # Broadcast: one row per month is always small, and a shuffle by month would limit parallelism.
    feature_cols = [name for name in monthly_df.columns if name != "month"]
    return df.join(F.broadcast(monthly_df), "month", "left").select(
        *df.columns, *feature_cols
    )


def _market_month(month: Column) -> Column:
    return F.struct("market_id", month.alias("month")).alias("market_month")


def _line_weighted_mean(name: str) -> Column:
    weight = F.when(F.col(name).isNotNull(), F.col("count"))
    return (F.sum(weight * F.col(name)) / F.sum(weight)).alias(name)
