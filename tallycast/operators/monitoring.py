"""Monitoring of deployed retail forecasts: model ranking, bias, drift and interval quality.

The forecast log has one forecast per market, model and month, but may contain duplicate rows.
It is deduplicated first, so each (market, model) window partition has at most one row per month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.cleaning import nan_to_null
from tallycast.functions.metrics import mape, retail_metrics, rmse
from tallycast.functions.months import month_index
from tallycast.functions.stats import snap_to_zero
from tallycast.operators.lookups import lookup_join
from tallycast.operators.ordering import exact_quantiles
from tallycast.operators.splits import TimeSplit
from tallycast.storage.workspace import materialize

FORECAST_KEYS = ("market_id", "model", "month")
MONITOR_SCHEMA = (
    "model string, month date, n_markets bigint, mean_error double, rmse double, mape double, "
    "n_intervals bigint, n_outside bigint"
)
# Two-sided critical value of the normal distribution at the 5% significance level.
BIAS_T_LIMIT = 1.96
# Accuracy has degraded once RMSE exceeds this multiple of its previous value.
DEGRADED_RMSE_RATIO = 1.2
# Maximum share of actuals allowed to fall outside a 95% prediction interval.
MAX_MISS_RATE = 0.1

_VALUE_COLUMNS = ("actual_sales", "predicted_sales", "lower_bound", "upper_bound")


def clean_forecast_log(log: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows missing any of ``required_cols``, convert NaN to null and deduplicate forecasts."""
    value_exprs = {name: nan_to_null(F.col(name)) for name in _VALUE_COLUMNS}
    return (
        log.dropna(subset=list(required_cols))
        .withColumns(value_exprs)
        .dropDuplicates(list(FORECAST_KEYS))
    )


def rank_models(log: DataFrame) -> DataFrame:
    """Rank each market's models by RMSE over the months that all of them forecast."""
    forecasts_df = _get_forecasts_with_actuals(log)
    model_counts_df = forecasts_df.groupBy("market_id").agg(
        F.count_distinct("model").alias("n_models")
    )
    shared_months_df = (
        forecasts_df.groupBy("market_id", "month")
        .agg(F.count("*").alias("n_models"))
        .join(model_counts_df, ["market_id", "n_models"], "left_semi")
    )
    # Round so that floating-point summation order cannot break ties between models.
    rank_window = Window.partitionBy("market_id").orderBy(F.round("rmse", 9), "model")
    return (
        forecasts_df.join(shared_months_df, ["market_id", "month"], "left_semi")
        .groupBy("market_id", "model")
        .agg(F.count("*").alias("n_months"), *retail_metrics(_actual(), _predicted()))
        .withColumn("position", F.row_number().over(rank_window))
    )


def compute_residual_statistics(
    residuals_df: DataFrame, *group_cols: str, t_limit: float = BIAS_T_LIMIT
) -> DataFrame:
    """Compute the mean and standard deviation of ``residual`` per group, and t-test for bias."""
    mean = F.col("mean_residual")
    std = F.col("std_residual")
    is_biased = (F.abs("t_stat") > t_limit) | ((std == 0) & (mean != 0))
    return (
        residuals_df.groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_rows"),
            snap_to_zero(F.avg("residual")).alias("mean_residual"),
            snap_to_zero(F.stddev_samp("residual")).alias("std_residual"),
        )
        .withColumn("t_stat", F.try_divide(mean * F.sqrt("n_rows"), std))
        .withColumn("biased", F.coalesce(is_biased, F.lit(False)))
    )


def detect_residual_bias(log: DataFrame, t_limit: float = BIAS_T_LIMIT) -> DataFrame:
    """Test each market's models for systematic over- or under-forecasting."""
    residuals_df = _get_forecasts_with_actuals(log).withColumn(
        "residual", _actual() - _predicted()
    )
    return compute_residual_statistics(
        residuals_df, "market_id", "model", t_limit=t_limit
    )


def detect_accuracy_drift(
    log: DataFrame, months: int = 3, ratio: float = DEGRADED_RMSE_RATIO
) -> DataFrame:
    """Compute rolling RMSE and MAPE, and flag retraining after two consecutive sharp RMSE rises."""
    model_window = Window.partitionBy("market_id", "model").orderBy("month_index")
    rolling_window = model_window.rangeBetween(1 - months, 0)
    lag1_window = model_window.rangeBetween(-1, -1)
    error = _predicted() - _actual()
    rolling_exprs = {
        "n_rows": F.count("*").over(rolling_window),
        "rolling_rmse": F.sqrt(F.avg(error * error).over(rolling_window)),
        "rolling_mape": mape(_actual(), _predicted()).over(rolling_window),
    }
    is_degraded = F.col("rolling_rmse") > ratio * F.max("rolling_rmse").over(
        lag1_window
    )
    needs_retraining = F.col("rise") & F.max("rise").over(lag1_window)
    return (
        _get_forecasts_with_actuals(log)
        .withColumn("month_index", month_index(F.col("month")))
        .withColumns(rolling_exprs)
        .withColumn("rise", F.coalesce(is_degraded, F.lit(False)))
        .withColumn("retrain", F.coalesce(needs_retraining, F.lit(False)))
        .select(*FORECAST_KEYS, *rolling_exprs, "rise", "retrain")
    )


def compute_interval_coverage(
    log: DataFrame, max_miss_rate: float = MAX_MISS_RATE
) -> DataFrame:
    """Compute how often actuals fall outside the prediction interval, per market and model."""
    return (
        clean_forecast_log(log, "actual_sales", "lower_bound", "upper_bound")
        .groupBy("market_id", "model")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(_is_outside_interval()).alias("n_outside"),
            (F.count_if(_is_outside_interval()) / F.count("*")).alias("miss_rate"),
            F.avg(F.col("upper_bound") - F.col("lower_bound")).alias("mean_width"),
        )
        .withColumn("degraded", F.col("miss_rate") > max_miss_rate)
    )


def compute_residual_intervals(
    log: DataFrame, split: TimeSplit, level: float = 0.95
) -> DataFrame:
    """Compute test-period prediction intervals from each model's training-period errors.

    Errors are expressed as actual-to-forecast ratios, so markets of all sizes can be pooled.
    """
    train_df, test_df = split.parts(
        clean_forecast_log(log, "predicted_sales").filter(_predicted() > 0)
    )
    ratios_df = train_df.withColumn("ratio", F.try_divide(_actual(), _predicted()))
    quantile_levels = {"low": (1 - level) / 2, "high": (1 + level) / 2}
    factors_df = exact_quantiles(
        ratios_df.dropna(subset="ratio"),
        "model",
        "ratio",
        quantile_levels,
        ["market_id", "month"],
    )
    return lookup_join(
        test_df, materialize(factors_df, "interval-factors"), "model"
    ).select(
        *FORECAST_KEYS,
        "predicted_sales",
        (_predicted() * F.col("low")).alias("lower_bound"),
        (_predicted() * F.col("high")).alias("upper_bound"),
    )


def compute_ensemble_forecasts(log: DataFrame) -> DataFrame:
    """Average the forecasts per market and month, and report ensemble and mean member errors."""
    members_df = clean_forecast_log(log, "predicted_sales")
    ensemble_df = members_df.groupBy("market_id", "month").agg(
        F.count("*").alias("n_models"),
        F.avg("predicted_sales").alias("ensemble_sales"),
        F.avg("actual_sales").alias("actual_sales"),
    )
    ensemble_error = F.abs(F.col("ensemble_sales") - _actual())
    return (
        members_df.drop("actual_sales")
        .join(ensemble_df, ["market_id", "month"])
        .groupBy(*ensemble_df.columns)
        .agg(
            snap_to_zero(F.max(ensemble_error)).alias("ensemble_error"),
            snap_to_zero(F.avg(F.abs(_predicted() - _actual()))).alias("member_error"),
        )
    )


def monthly_model_accuracy(log: DataFrame) -> DataFrame:
    """Compute accuracy metrics and prediction interval misses per model and month."""
    has_interval = F.col("lower_bound").isNotNull() & F.col("upper_bound").isNotNull()
    return (
        _get_forecasts_with_actuals(log)
        .groupBy("model", "month")
        .agg(
            F.count("*").alias("n_markets"),
            snap_to_zero(F.avg(_predicted() - _actual())).alias("mean_error"),
            rmse(_actual(), _predicted()).alias("rmse"),
            mape(_actual(), _predicted()).alias("mape"),
            F.count_if(has_interval).alias("n_intervals"),
            F.count_if(has_interval & _is_outside_interval()).alias("n_outside"),
        )
    )


def _get_forecasts_with_actuals(log: DataFrame) -> DataFrame:
    return clean_forecast_log(log, "actual_sales", "predicted_sales")


def _actual() -> Column:
    return F.col("actual_sales")


def _predicted() -> Column:
    return F.col("predicted_sales")


def _is_outside_interval() -> Column:
    return (_actual() < F.col("lower_bound")) | (_actual() > F.col("upper_bound"))
