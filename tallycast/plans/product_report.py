"""Report per-product accuracy for the latest months of a predictions file."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallycast.functions.months import month_label
from tallycast.operators.accuracy import (
    PREDICTION_SCHEMA,
    REPORT_MONTHS,
    actuals_beside_forecasts,
    latest_months,
    rank_products,
)
from tallycast.sources.csv_files import read_csv, write_csv
from tallycast.storage.filesystem import write_json
from tallycast.storage.workspace import materialize

logger = logging.getLogger(__name__)

SUMMARY_SCHEMA = (
    "position bigint, product_id string, months_included bigint, n_rows bigint, "
    "actual_total double, pred_total double, mae double, rmse double, smape double, "
    "wape double, bias_ratio double"
)


def write_product_report(
    spark: SparkSession,
    predictions_csv: str,
    output_dir: str,
    n_months: int = REPORT_MONTHS,
    multiline: bool | None = None,
) -> DataFrame:
    """Write the ranked product summary and the wide table of actuals and forecasts.

    Both output paths include ``n_months`` and are overwritten. Returns the summary. Set
    ``multiline`` to specify whether IDs contain line breaks and skip auto-detection.
    """
    predictions = read_csv(spark, predictions_csv, PREDICTION_SCHEMA, multiline)
    predictions = materialize(predictions, "predictions")
    months = latest_months(predictions, n_months)
    summary = rank_products(predictions, months)
    write_csv(summary, _summary_path(output_dir, n_months), ["position"])
    write_csv(
        actuals_beside_forecasts(predictions, months),
        f"{output_dir}/results_by_product_month_last{n_months}m",
        ["product_id"],
    )
    labels = [month_label(month) for month in months]
    write_json(
        spark, f"{output_dir}/months_last{n_months}m.json", {"months_included": labels}
    )
    logger.info("Reported on the months %s in %s", labels, output_dir)
    return summary


def read_product_report(
    spark: SparkSession, output_dir: str, n_months: int = REPORT_MONTHS
) -> DataFrame:
    """Read the product summary written by ``write_product_report``."""
    return read_csv(spark, _summary_path(output_dir, n_months), SUMMARY_SCHEMA)


def _summary_path(output_dir: str, n_months: int) -> str:
    return f"{output_dir}/metrics_by_product_last{n_months}m"
