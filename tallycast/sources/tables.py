"""Schemas and I/O helpers for the Parquet tables used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.storage.filesystem import check_replaceable

SCHEMAS = {
    "order_lines": (
        "product_id string, customer string, shipped timestamp_ntz, ordered_qty double, "
        "ship_qty double, note string, loaded_at timestamp_ntz"
    ),
    "workbooks": "workbook_id bigint, file_name string, preferred_sheet string, content binary",
    "sheet_rows": "sheet_id bigint, row_no int, cells array<string>",
    "product_catalog": "product_id string, category string, description string",
    "customer_accounts": "customer string, market_id bigint",
    "indicator_history": "market_id bigint, indicator string, observation_date date, value double",
    "indicator_releases": (
        "release_id bigint, market_id bigint, indicator string, observation_date date, "
        "value double, published_at timestamp_ntz"
    ),
    "indicator_files": "file_path string, market_id bigint, indicator string, content string",
    "product_predictions": "month date, product_id string, y_true double, y_pred double",
    "forecast_log": (
        "market_id bigint, model string, month date, actual_sales double, "
        "predicted_sales double, lower_bound double, upper_bound double"
    ),
    "predict_requests": "request_id string, received_at timestamp_ntz, payload string",
    "market_weather": "market_id bigint, day date, temperature double, precipitation double",
    "holiday_calendar": "holiday_date date, market_id bigint, name string",
    "product_campaigns": "campaign_id bigint, product_id string, first_day date, last_day date",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files using the schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a job's previous Parquet output with ``df`` and read it back."""
    check_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
