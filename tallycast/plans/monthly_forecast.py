"""Scheduled job that forecasts next month's sales per market with the saved retail model."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.months import month_label, shift_month
from tallycast.models.retail import PREDICTED, next_month_rows
from tallycast.models.store import load_model
from tallycast.operators.indicators import (
    deduplicate_observations,
    merged_indicators,
    require_observation_columns,
)
from tallycast.operators.lags import LAG_FEATURES, LAST_SALES, ROW_KEYS, has_all_lags
from tallycast.plans.quality_gate import run_quality_gate
from tallycast.sources.csv_files import write_reports
from tallycast.storage.committed_table import CommittedTable
from tallycast.storage.filesystem import write_json
from tallycast.storage.workspace import materialize, scratch_scope

logger = logging.getLogger(__name__)

_RESULT_SCHEMA = "market_id bigint, date date, run_cutoff date, last_sales double, predicted_sales double"


def forecast_table(spark: SparkSession, results_dir: str) -> CommittedTable:
    """Return the persistent forecast table, with one row per market and month."""
    return CommittedTable(
        spark, f"{results_dir}/forecasts", _RESULT_SCHEMA, F.year("date")
    )


@scratch_scope()
def run_monthly_forecast(
    history: DataFrame, cutoff: date, model_path: str, results_dir: str
) -> dict:
    """Forecast from the merged indicators through ``cutoff`` and upsert into ``forecast_table``.

    Markets with recent gaps or too little history for the lags are skipped. Skipped markets, data
    quality results and the returned summary are written to ``runs/<cutoff month>``. A rerun adds
    no duplicate rows and never overwrites a forecast from a later cutoff.
    """
    spark = history.sparkSession
    run_dir = f"{results_dir}/runs/{month_label(cutoff)}"
    require_observation_columns(history)
    model = load_model(spark, model_path, LAG_FEATURES)
    forecast_month = shift_month(cutoff, 1)
    # Materialize the deduplicated history because the quality gate and forecast scan it repeatedly.
    history = materialize(deduplicate_observations(history), "history")
    history_to_cutoff = history.filter(F.col("observation_date") < forecast_month)
    markets = run_quality_gate(history_to_cutoff, forecast_month, run_dir)

    features = next_month_rows(
        merged_indicators(history).filter(F.col("date") <= cutoff)
    )
    forecasts = model.predict(features.filter(has_all_lags()), PREDICTED).select(
        *ROW_KEYS,
        F.lit(cutoff).alias("run_cutoff"),
        F.col(LAST_SALES.name).alias("last_sales"),
        PREDICTED,
    )
    forecasts = materialize(forecasts, "forecasts")
    skipped = markets.join(forecasts, "market_id", "left_anti").select(
        "market_id", "merged_months"
    )
    counts = write_reports({"skipped_markets": skipped}, run_dir)
    forecast_table(spark, results_dir).merge(forecasts, _merge_by_latest_cutoff)

    summary = {
        "cutoff": cutoff,
        "model": model_path,
        "forecast_markets": forecasts.count(),
        **counts,
        "quality": dict(markets.groupBy("status").count().collect()),
    }
    write_json(spark, f"{run_dir}/summary.json", summary)
    logger.info("Finished the monthly forecast: %s", summary)
    return summary


def _merge_by_latest_cutoff(stored: DataFrame, new: DataFrame) -> DataFrame:
    combined = new.withColumn("is_new", F.lit(True)).unionByName(
        stored, allowMissingColumns=True
    )
    latest = F.max(F.struct("run_cutoff", "is_new", "last_sales", PREDICTED)).alias(
        "latest"
    )
    return combined.groupBy(*ROW_KEYS).agg(latest).select(*ROW_KEYS, "latest.*")
