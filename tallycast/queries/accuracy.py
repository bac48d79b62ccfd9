"""Accuracy queries for product demand forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.months import month_label
from tallycast.operators import accuracy
from tallycast.operators.demand_features import add_rolling_features
from tallycast.operators.segments import with_category
from tallycast.operators.splits import DEMAND_SPLIT
from tallycast.plans.product_report import write_product_report
from tallycast.queries import inputs
from tallycast.session import create_local_dataframe
from tallycast.sources.csv_files import write_csv
from tallycast.sources.tables import read_table
from tallycast.storage.filesystem import write_json
from tallycast.storage.workspace import materialize, make_work_path


def accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly accuracy across all products and write it as CSV, sorted by month."""
    report = materialize(
        accuracy.accuracy_by(_read_predictions(spark, data_dir), "month"), "accuracy"
    )
    write_csv(report, make_work_path(spark, "metrics-by-month"), ["month"])
    return report


def accuracy_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy pooled over all predictions and write it as a single JSON object."""
    report = accuracy.overall_accuracy(_read_predictions(spark, data_dir))
    metrics = report.first().asDict()
    write_json(
        spark, f"{make_work_path(spark, 'accuracy')}/metrics_overall.json", metrics
    )
    return create_local_dataframe(spark, [metrics], report.schema.toDDL())


def accuracy_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy per catalog category and month."""
    catalog = read_table(spark, data_dir, "product_catalog")
    predictions = with_category(_read_predictions(spark, data_dir), catalog)
    return accuracy.accuracy_by(predictions, "category", "month")


def product_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the predictions as the CSV input that the product report expects, then run it."""
    output_dir = make_work_path(spark, "product-report")
    write_csv(_read_predictions(spark, data_dir), f"{output_dir}/predictions")
    return write_product_report(spark, f"{output_dir}/predictions", output_dir)


def actual_vs_forecast_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each product's actuals and forecasts for the last six months to wide format.

    The CSV columns are named by month. The returned DataFrame numbers them instead and lists
    the months in a column, so that its schema does not depend on the data.
    """
    predictions = _read_predictions(spark, data_dir)
    months = accuracy.latest_months(predictions)
    wide = materialize(accuracy.actuals_beside_forecasts(predictions, months), "wide")
    write_csv(wide, make_work_path(spark, "results-by-product-month"), ["product_id"])
    labels = [month_label(month) for month in months]
    numbered_columns = [
        F.col(f"{measure}_{label}").alias(f"{measure}_{number}")
        for measure in ("y_true", "y_pred")
        for number, label in enumerate(labels, 1)
    ]
    return wide.select("product_id", F.lit(labels).alias("months"), *numbered_columns)


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median error and 95% error band for each month."""
    return accuracy.residual_bands(_read_predictions(spark, data_dir))


def demand_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last-month and moving-average demand baselines on the test months."""
    features = add_rolling_features(inputs.panel(spark, data_dir))
    return accuracy.backtest_baselines(features.filter(DEMAND_SPLIT.is_test))


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_predictions")
