"""Per-market regressions of retail sales on lag-1 sales, fitted with Spark aggregates only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.metrics import meets_target, retail_metrics, rmse
from tallycast.functions.reshape import explode_rows
from tallycast.functions.stats import least_squares_line, snap_to_zero
from tallycast.operators.indicator_quality import RECOMMENDED_MONTHS, MIN_MONTHS
from tallycast.operators.indicators import TARGET
from tallycast.operators.lags import LAST_SALES, add_lags
from tallycast.operators.splits import N_FOLDS, TimeSplit


def evaluate_persistence_baseline(merged_df: DataFrame, split: TimeSplit) -> DataFrame:
    """Compute per-market test metrics for the naive baseline of repeating last month's sales."""
    return (
        _with_last_sales(merged_df)
        .filter(split.is_test & F.col(LAST_SALES.name).isNotNull())
        .groupBy("market_id")
        .agg(
            F.count("*").alias("n_months"),
            *retail_metrics(F.col(TARGET), F.col(LAST_SALES.name)),
        )
        .withColumn("meets_target", meets_target(F.col("r2"), F.col("mape")))
    )


def fit_market_regressions(merged_df: DataFrame) -> DataFrame:
    """Return each market's fitted coefficients, training pair count and latest observation."""
    intercept, slope = least_squares_line(F.col(LAST_SALES.name), F.col(TARGET))
    return (
        _with_last_sales(merged_df)
        .groupBy("market_id")
        .agg(
            F.count(LAST_SALES.name).alias("n_pairs"),
            intercept.alias("intercept"),
            slope.alias("slope"),
            F.max("date").alias("last_month"),
            F.max_by(TARGET, "date").alias("last_sales"),
        )
    )


def forecast_market_regressions(
    models_df: DataFrame, horizon: int, min_pairs: int = MIN_MONTHS
) -> DataFrame:
    """Recursively forecast ``horizon`` months for markets with at least ``min_pairs`` pairs."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one month, not {horizon}.")
    forecast = F.aggregate(
        F.sequence(F.lit(1), "step"),
        F.col("last_sales"),
        lambda sales, _: F.col("intercept") + F.col("slope") * sales,
    )
    return (
        models_df.filter(F.col("n_pairs") >= min_pairs)
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("date", F.add_months("last_month", F.col("step")))
        .select("market_id", "step", "date", forecast.alias("predicted_sales"))
    )


def cross_validate_market_regressions(
    merged_df: DataFrame, n_folds: int = N_FOLDS, min_pairs: int = RECOMMENDED_MONTHS
) -> DataFrame:
    """Compute validation RMSE per market and fold, for expanding and rolling training windows."""
    market_window = Window.partitionBy("market_id")
    position = F.col("position")
    n_pairs = F.col("n_pairs")
    fold = F.col("fold")
    fold_size = F.floor(n_pairs / (n_folds + 1))
    train_offset = F.when(
        F.col("scheme") == "rolling", (fold - 1) * fold_size
    ).otherwise(0)
    train_end = n_pairs - (n_folds + 1 - fold) * fold_size
    fold_specs = explode_rows(
        {"scheme": scheme, "fold": fold_number}
        for scheme in ("expanding", "rolling")
        for fold_number in range(1, n_folds + 1)
    )
    pairs_df = (
        _with_last_sales(merged_df)
        .dropna()
        .withColumn("position", F.row_number().over(market_window.orderBy("date")))
        .withColumn("n_pairs", F.count("*").over(market_window))
        .filter(n_pairs >= min_pairs)
        .select("*", fold_specs)
        .filter(position.between(train_offset + 1, train_end + fold_size))
    )
    is_train = position <= train_end
    last_sales = F.col(LAST_SALES.name)
    intercept, slope = least_squares_line(F.when(is_train, last_sales), F.col(TARGET))
    keys = ["market_id", "scheme", "fold"]
    # Collect each fold's validation rows alongside its coefficients. The list stays small: a
    # sixth of one market's months by default.
    models_df = pairs_df.groupBy(keys).agg(
        F.count_if(is_train).alias("train_rows"),
        intercept.alias("intercept"),
        slope.alias("slope"),
        F.collect_list(F.when(~is_train, F.struct("date", TARGET, last_sales))).alias(
            "validation"
        ),
    )
    forecast = F.col("intercept") + F.col("slope") * last_sales
    return (
        models_df.select(
            *keys, "train_rows", "intercept", "slope", F.inline("validation")
        )
        .groupBy(*keys, "train_rows")
        .agg(
            F.min("date").alias("valid_start"),
            F.max("date").alias("valid_end"),
            snap_to_zero(rmse(F.col(TARGET), forecast)).alias("rmse"),
        )
    )


def _with_last_sales(merged_df: DataFrame) -> DataFrame:
    return add_lags(merged_df.select("market_id", "date", TARGET), [LAST_SALES])
