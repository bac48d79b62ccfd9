"""Scheduled job that monitors deployed retail models for drift, bias and interval coverage."""

import logging
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.operators import monitoring
from tallycast.sources.csv_files import write_csv, write_reports
from tallycast.storage.committed_table import CommittedTable
from tallycast.storage.filesystem import write_json
from tallycast.storage.workspace import materialize, scratch_scope

logger = logging.getLogger(__name__)

_DEPLOYMENT_KEYS = ["market_id", "model"]
_CHECKS = ["drifting", "biased", "degraded"]
_STATUS_SCHEMA = (
    "run_cutoff date, market_id bigint, model string, rolling_rmse double, rolling_mape double, "
    "drifting boolean, mean_residual double, biased boolean, miss_rate double, degraded boolean, "
    "status string"
)


@dataclass(frozen=True)
class AlertThresholds:
    """Alert thresholds for the monthly RMSE increase, absolute bias t-statistic and miss rate."""

    rmse_ratio: float = monitoring.DEGRADED_RMSE_RATIO
    bias_t: float = monitoring.BIAS_T_LIMIT
    miss_rate: float = monitoring.MAX_MISS_RATE


def status_table(spark: SparkSession, output_dir: str) -> CommittedTable:
    """Return the persistent status table, with one row per run, market and model."""
    return CommittedTable(
        spark, f"{output_dir}/status", _STATUS_SCHEMA, F.col("run_cutoff")
    )


@scratch_scope()
def run_model_monitoring(
    log: DataFrame,
    cutoff: date,
    output_dir: str,
    limits: AlertThresholds = AlertThresholds(),
) -> dict:
    """Check forecasts through the ``cutoff`` month and write the results to ``status_table``.

    Also writes ``alerts``, the models to ``retrain``, per-model ``status_counts`` and the returned
    summary to ``runs/<cutoff>``. A rerun overwrites only the rows for its own cutoff.
    """
    if cutoff.day != 1:
        raise ValueError(f"The cut-off must be the first day of a month, not {cutoff}.")
    spark = log.sparkSession
    run_dir = f"{output_dir}/runs/{cutoff}"
    results = _run_model_checks(log.filter(F.col("month") <= cutoff), cutoff, limits)
    results = materialize(results.withColumn("run_cutoff", F.lit(cutoff)), "findings")
    failed_checks = F.array_compact(
        F.array(*[F.when(F.col(name), name) for name in _CHECKS])
    )
    reports = {
        "alerts": results.select(
            *_DEPLOYMENT_KEYS, F.explode(failed_checks).alias("check")
        ),
        "retrain": results.filter(F.col("status") == "retrain").select(
            *_DEPLOYMENT_KEYS, *_CHECKS[:2]
        ),
    }
    summary = {
        "cutoff": cutoff,
        "limits": asdict(limits),
        **write_reports(reports, run_dir),
    }
    status_counts = results.groupBy("model", "status").agg(
        F.count("*").alias("n_markets")
    )
    write_csv(status_counts, f"{run_dir}/status_counts", ["model", "status"])
    status_table(spark, output_dir).merge(results, lambda _, new: new)
    write_json(spark, f"{run_dir}/summary.json", summary)
    logger.info("Checked the deployed models: %s", summary)
    return summary


def _run_model_checks(
    log: DataFrame, cutoff: date, limits: AlertThresholds
) -> DataFrame:
    forecasts = materialize(monitoring.clean_forecast_log(log), "seen-forecasts")
    drift = monitoring.detect_accuracy_drift(forecasts, ratio=limits.rmse_ratio).filter(
        F.col("month") == cutoff
    )
    bias = monitoring.detect_residual_bias(forecasts, limits.bias_t)
    coverage = monitoring.compute_interval_coverage(forecasts, limits.miss_rate)
    checks = (
        drift.select(
            *_DEPLOYMENT_KEYS,
            "rolling_rmse",
            "rolling_mape",
            drift.retrain.alias("drifting"),
        ),
        bias.select(*_DEPLOYMENT_KEYS, "mean_residual", "biased"),
        coverage.select(*_DEPLOYMENT_KEYS, "miss_rate", "degraded"),
    )
    results = forecasts.select(_DEPLOYMENT_KEYS).distinct()
    for check in checks:
        results = results.join(check, _DEPLOYMENT_KEYS, "left")
    status = (
        F.when(F.col("drifting") | F.col("biased"), "retrain")
        .when(F.col("degraded"), "degraded")
        .when(F.col("rolling_rmse").isNull(), "unchecked")
        .otherwise("ok")
    )
    return results.fillna(False, _CHECKS).withColumn("status", status)
