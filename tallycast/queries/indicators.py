"""Queries that load, validate, merge and upsert economic indicators."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators import indicator_quality
from tallycast.operators.indicators import resample_to_months
from tallycast.operators.releases import (
    get_releases_as_of_forecasts,
    review_reporting_lags,
)
from tallycast.operators.seasonality import decompose_sales
from tallycast.operators.splits import split_by_timestamp
from tallycast.plans.prepare_indicators import prepare_indicators
from tallycast.plans.quality_gate import run_quality_gate
from tallycast.plans.stored_history import StoredHistory
from tallycast.queries import inputs
from tallycast.sources import indicator_files
from tallycast.sources.csv_files import write_reports
from tallycast.sources.tables import read_table
from tallycast.storage.workspace import make_work_path
from tallycast.streaming.aggregates import follow_releases, revisions_table
from tallycast.streaming.inbox import backfill

FORECAST_MONTH = date(2020, 1, 1)
PAST_FORECASTS = date(2019, 2, 1), date(2020, 3, 1)
RELEASE_LOAD_STARTS = date(2019, 7, 1), date(2020, 1, 1)


def load_indicator_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load observations from valid files and report rejected files with reasons."""
    files = inputs.indicator_files(spark, data_dir)
    rejected = indicator_files.rejected_files(files)
    write_reports({"rejected": rejected}, make_work_path(spark, "indicator-files"))
    return indicator_files.load_observations(files)


def audit_indicator_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each market's files as absent, malformed or valid, with date range and null count."""
    return indicator_files.audit_files(inputs.indicator_files(spark, data_dir))


def validate_indicator_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file lines with unparseable, repeated or out-of-order dates."""
    return indicator_files.find_date_errors(inputs.indicator_files(spark, data_dir))


def prepare_indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and merge the indicator files, then write and return the monthly table."""
    work_dir = make_work_path(spark, "indicator-table")
    return prepare_indicators(inputs.indicator_files(spark, data_dir), work_dir)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, rate and dates of missing values, plus calendar gaps, per series."""
    return indicator_quality.missing_values(inputs.history(spark, data_dir))


def resample_quarterly_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each market's GDP to monthly frequency using forward fill."""
    return resample_to_months(inputs.history(spark, data_dir))


def merge_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per market and month where all five indicators are available."""
    return inputs.merged(spark, data_dir)


def decompose_retail_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend, yearly seasonality, residual and seasonally adjusted sales per market."""
    return decompose_sales(inputs.merged(spark, data_dir))


def merge_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the months the merge drops from each series and check whether enough remain."""
    return indicator_quality.audit_merge_losses(inputs.history(spark, data_dir))


def indicator_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date range, min, max, mean and standard deviation per series."""
    return indicator_quality.summarize_series(inputs.history(spark, data_dir))


def indicator_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values more than three standard deviations from their series mean."""
    return indicator_quality.find_outliers(inputs.history(spark, data_dir))


def indicator_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which series are later than their reporting lag allows for a January 2020 forecast."""
    return indicator_quality.check_freshness(
        inputs.history(spark, data_dir), FORECAST_MONTH
    )


def indicator_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's data quality results and whether it can be forecast for January 2020."""
    work_dir = make_work_path(spark, "quality-gate")
    return run_quality_gate(inputs.history(spark, data_dir), FORECAST_MONTH, work_dir)


def upsert_indicator_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert releases in six-month batches and return the updated history."""
    history_table = StoredHistory(spark, make_work_path(spark, "indicator-history"))
    history_table.initialize(inputs.history(spark, data_dir))
    for batch in split_by_timestamp(
        _read_releases(spark, data_dir), "published_at", RELEASE_LOAD_STARTS
    ):
        history_table.apply(batch)
    return history_table.read()


def indicators_known_at_forecast_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' point-in-time value and its age as of each past forecast."""
    return get_releases_as_of_forecasts(
        _read_releases(spark, data_dir), *PAST_FORECASTS
    )


def reporting_lag_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each indicator was published as early as its lag features assume."""
    return review_reporting_lags(indicators_known_at_forecast_time(spark, data_dir))


def stream_indicator_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the releases and return each observation's current value and revision."""
    work_dir = make_work_path(spark, "release-stream")
    backfill(_read_releases(spark, data_dir), follow_releases, work_dir)
    return revisions_table(spark, work_dir).read()


def _read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "indicator_releases")
