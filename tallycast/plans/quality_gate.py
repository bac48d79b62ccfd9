"""Data quality gate that runs before each retail forecast."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.operators.indicator_quality import (
    RECOMMENDED_MONTHS,
    MIN_MONTHS,
    compute_market_status,
    find_quality_issues,
)
from tallycast.operators.indicators import require_observation_columns
from tallycast.sources.csv_files import write_reports
from tallycast.storage.workspace import materialize

_SHORT_HISTORY_MESSAGE = (
    f"%d merged months; {MIN_MONTHS} are needed and {RECOMMENDED_MONTHS} advised"
)


def run_quality_gate(
    history: DataFrame, forecast_month: date, output_dir: str
) -> DataFrame:
    """Write the ``issues`` log and ``alerts`` for blocked markets; return each market's status."""
    require_observation_columns(history)
    issues = materialize(find_quality_issues(history, forecast_month), "quality-issues")
    market_status = materialize(compute_market_status(history, issues), "market-status")
    short_history = market_status.filter(
        F.col("merged_months") < RECOMMENDED_MONTHS
    ).select(
        "market_id",
        "status",
        F.lit("short_history").alias("issue"),
        F.format_string(_SHORT_HISTORY_MESSAGE, "merged_months").alias("detail"),
    )
    reports = {
        "issues": issues.unionByName(
            short_history.drop("status"), allowMissingColumns=True
        ),
        "alerts": short_history.filter(F.col("status") == "blocked"),
    }
    write_reports(reports, output_dir)
    return market_status
