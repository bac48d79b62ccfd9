"""Queries that monitor deployed retail models using the forecast log."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators import monitoring
from tallycast.operators.splits import RETAIL_SPLIT
from tallycast.plans.monitor_models import run_model_monitoring, status_table
from tallycast.sources.tables import read_table
from tallycast.storage.workspace import make_work_path
from tallycast.streaming.aggregates import accuracy_table, follow_forecast_log
from tallycast.streaming.inbox import backfill

MONITORING_CUTOFFS = tuple(date(2019, month, 1) for month in (10, 11, 12))


def rank_logged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each market's models by RMSE over their common forecast months."""
    return monitoring.rank_models(_read_forecast_log(spark, data_dir))


def residual_bias_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect systematic over- or under-forecasting per model and market."""
    return monitoring.detect_residual_bias(_read_forecast_log(spark, data_dir))


def accuracy_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rolling accuracy and flag retraining if RMSE is up over 20% two months in a row."""
    return monitoring.detect_accuracy_drift(_read_forecast_log(spark, data_dir))


def interval_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag models whose 95% prediction intervals cover less than 90% of actuals."""
    return monitoring.compute_interval_coverage(_read_forecast_log(spark, data_dir))


def residual_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% prediction intervals for 2019 onward from each model's earlier residuals."""
    split = replace(RETAIL_SPLIT, column="month")
    return monitoring.compute_residual_intervals(
        _read_forecast_log(spark, data_dir), split
    )


def ensemble_logged_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average forecasts per market and month, and compare the ensemble with individual models."""
    return monitoring.compute_ensemble_forecasts(_read_forecast_log(spark, data_dir))


def monthly_model_monitoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run model monitoring for each month of Q4 2019 and return the status table."""
    work_dir = make_work_path(spark, "model-monitoring")
    for cutoff in MONITORING_CUTOFFS:
        run_model_monitoring(_read_forecast_log(spark, data_dir), cutoff, work_dir)
    return status_table(spark, work_dir).read()


def stream_accuracy_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the forecast log and return each model's monthly accuracy."""
    work_dir = make_work_path(spark, "accuracy-monitor")
    backfill(_read_forecast_log(spark, data_dir), follow_forecast_log, work_dir)
    return accuracy_table(spark, work_dir).read()


def _read_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_log")
