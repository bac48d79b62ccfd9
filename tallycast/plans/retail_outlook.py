"""Multi-step retail sales forecasts from a saved model, with prediction intervals."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.months import calendar_months_between
from tallycast.models.retail import PREDICTED, sales_outlook
from tallycast.models.store import load_model
from tallycast.operators.indicators import TARGET, ensure_merged
from tallycast.operators.lags import LAG_FEATURES, LAGS, ROW_KEYS
from tallycast.operators.ordering import exact_quantiles
from tallycast.sources.csv_files import write_reports
from tallycast.storage.workspace import materialize

logger = logging.getLogger(__name__)

BACKTEST_MONTHS = 12
REQUIRED_HISTORY_MONTHS = max(lag.months for lag in LAGS)


def forecast_retail_sales(
    history: DataFrame,
    model_path: str,
    horizon: int = 1,
    level: float | None = 0.95,
    report_dir: str | None = None,
) -> DataFrame:
    """Forecast each market's next ``horizon`` months, with intervals unless ``level`` is None.

    ``history`` is either observations or the merged table with one column per indicator. Markets
    without enough history for the lags are skipped and logged. If ``report_dir`` is set, they are
    listed with the reason in its ``skipped_markets`` report.

    Errors grow with every step of a recursive forecast, so the prediction intervals come from
    backtesting each market's last year and pooling the relative errors by step. The intervals are
    too narrow if the model was trained on that year.
    """
    merged = ensure_merged(history)
    model = load_model(history.sparkSession, model_path, LAG_FEATURES)
    merged = materialize(merged, "merged")
    skipped = skipped_markets(history, merged)
    if report_dir:
        write_reports({"skipped_markets": skipped}, report_dir)
    elif n_skipped := skipped.count():
        logger.warning(
            "%d markets get no forecast, such as %s", n_skipped, skipped.first()
        )
    if level is None:
        return sales_outlook(model, merged, horizon)

    forecasts = sales_outlook(
        model, merged, horizon, n_origins=horizon + BACKTEST_MONTHS
    )
    last_months = merged.groupBy("market_id").agg(F.max("date").alias("last_month"))
    with_last_month = materialize(forecasts.join(last_months, "market_id"), "outlooks")
    months_ahead = calendar_months_between(F.col("last_month"), F.col("date"))
    quantiles = _compute_error_ratio_quantiles(
        with_last_month.filter(months_ahead > -BACKTEST_MONTHS), merged, level
    )
    endpoints = F.col(PREDICTED) * F.col("low"), F.col(PREDICTED) * F.col("high")
    bounds = F.least(*endpoints).alias("lower_bound"), F.greatest(*endpoints).alias(
        "upper_bound"
    )
    outlook = with_last_month.filter(months_ahead == F.col("step"))
    return outlook.join(F.broadcast(quantiles), "step", "left").select(
        *forecasts.columns, *bounds
    )


def skipped_markets(history: DataFrame, merged: DataFrame) -> DataFrame:
    """Return markets whose recent merged history is too short or has a gap, with the ``reason``."""
    dates_desc = F.sort_array(F.collect_list("date"), asc=False)
    span = (
        calendar_months_between(
            F.get(dates_desc, REQUIRED_HISTORY_MONTHS - 1), F.get(dates_desc, 0)
        )
        + 1
    )
    aggregations = F.count("*").alias("merged_months"), span.alias("reach")
    coverage = merged.groupBy("market_id").agg(*aggregations)
    reason = (
        F.when(F.col("merged_months") == 0, "no month has all indicators")
        .when(
            F.col("merged_months") < REQUIRED_HISTORY_MONTHS,
            f"fewer than {REQUIRED_HISTORY_MONTHS} merged months",
        )
        .when(
            F.col("reach") > REQUIRED_HISTORY_MONTHS,
            f"a gap in the latest {REQUIRED_HISTORY_MONTHS} months",
        )
    )
    markets = (
        history.select("market_id")
        .distinct()
        .join(coverage, "market_id", "left")
        .fillna(0)
    )
    return markets.select("market_id", "merged_months", reason.alias("reason")).dropna()


def _compute_error_ratio_quantiles(
    forecasts: DataFrame, actuals: DataFrame, level: float
) -> DataFrame:
    """Return the ``low`` and ``high`` quantiles of the actual-to-forecast ratio for each step."""
    ratios = (
        forecasts.filter(F.col(PREDICTED) > 0)
        .join(actuals, list(ROW_KEYS))
        .withColumn("ratio", F.try_divide(TARGET, PREDICTED))
    )
    probabilities = {"low": (1 - level) / 2, "high": (1 + level) / 2}
    return exact_quantiles(ratios, "step", "ratio", probabilities, ROW_KEYS)
