"""Source and intermediate tables shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators.demand_features import FEATURES, LABEL, add_model_features
from tallycast.operators.indicators import merged_indicators
from tallycast.operators.lags import build_training_rows
from tallycast.operators.panel import (
    densify_panel,
    get_month_span,
    aggregate_monthly_totals,
)
from tallycast.operators.transactions import clean_lines
from tallycast.partitioning import ensure_min_parallelism
from tallycast.sources.tables import read_table, table_path


def workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded workbooks."""
    return ensure_min_parallelism(read_table(spark, data_dir, "workbooks"))


def indicator_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded indicator files."""
    return ensure_min_parallelism(read_table(spark, data_dir, "indicator_files"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prediction requests."""
    return ensure_min_parallelism(read_table(spark, data_dir, "predict_requests"))


def model_path(data_dir: str) -> str:
    """Return the path to the saved demand model."""
    return table_path(data_dir, "model_trees")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the order lines."""
    return clean_lines(read_table(spark, data_dir, "order_lines"))


def totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions by product and month."""
    return aggregate_monthly_totals(transactions(spark, data_dir))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense panel with one row per product and month."""
    order_lines = transactions(spark, data_dir)
    return densify_panel(
        aggregate_monthly_totals(order_lines), span=get_month_span(order_lines)
    )


def load_demand_features(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load the demand model's label and features, plus ``extra_columns`` from the panel."""
    features = add_model_features(panel(spark, data_dir))
    return features.select("product_id", "month", LABEL, *FEATURES, *extra_columns)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical indicator observations."""
    return read_table(spark, data_dir, "indicator_history")


def merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per market and month where all five indicators are available."""
    return merged_indicators(history(spark, data_dir))


def load_complete_lag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the merged monthly rows with no missing lag features."""
    return build_training_rows(history(spark, data_dir))
