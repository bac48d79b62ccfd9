"""Build the merged monthly table and data quality reports from downloaded indicator files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.operators.indicator_quality import audit_merge_losses
from tallycast.operators.indicators import (
    INDICATORS,
    SERIES_KEYS,
    Indicator,
    merged_indicators,
)
from tallycast.sources.csv_files import read_csv, write_csv, write_reports
from tallycast.sources.indicator_files import (
    audit_files,
    find_date_errors,
    get_latest_observations,
    load_observations,
    rejected_files,
)
from tallycast.sources.tables import replace_table
from tallycast.storage.filesystem import write_json
from tallycast.storage.workspace import materialize

logger = logging.getLogger(__name__)

# Issues in these reports exclude a market from the merged table. The other reports are warnings.
_BLOCKING_REPORTS = ("absent_files", "rejected_files", "no_overlap")


def prepare_indicators(
    files: DataFrame,
    output_dir: str,
    indicators: Sequence[Indicator] = INDICATORS,
    strict: bool = False,
) -> DataFrame:
    """Overwrite ``merged_indicators`` and ``reports``, and return the merged table.

    Also writes the loaded ``observations``, which the retail jobs use as their history. A market
    with a missing file, a malformed file or no overlapping months is skipped without affecting the
    others. With ``strict``, such a market raises ``ValueError`` after the reports are written.
    """
    spark = files.sparkSession
    raw_observations = materialize(load_observations(files), "indicator-lines")
    observations = replace_table(
        get_latest_observations(raw_observations), f"{output_dir}/observations"
    )
    date_errors = materialize(find_date_errors(files), "date-problems")
    merge_losses = materialize(
        audit_merge_losses(observations, indicators), "merge-losses"
    )
    is_unparseable = F.col("problem") == "unparseable"
    has_no_overlap = F.col("merged_months") == 0
    missing_files = audit_files(files, indicators).filter(F.col("status") == "absent")
    reports = {
        "absent_files": missing_files.select(*SERIES_KEYS),
        "rejected_files": rejected_files(files),
        "unparseable_dates": date_errors.filter(is_unparseable),
        "unordered_dates": date_errors.filter(~is_unparseable),
        "missing_values": raw_observations.filter(F.col("value").isNull()).drop(
            "value"
        ),
        "lost_months": merge_losses.filter(
            ~has_no_overlap & (F.col("lost_months") > 0)
        ),
        "no_overlap": merge_losses.filter(has_no_overlap),
    }
    counts = write_reports(reports, f"{output_dir}/reports")
    if strict and any(counts[name] for name in _BLOCKING_REPORTS):
        blocking_counts = {name: counts[name] for name in _BLOCKING_REPORTS}
        raise ValueError(
            f"Some markets cannot be merged: {blocking_counts}; see {output_dir}/reports."
        )

    merged = merged_indicators(observations, indicators)
    path = f"{output_dir}/merged_indicators"
    counts["merged_rows"] = write_csv(merged, path)
    write_json(spark, f"{output_dir}/summary.json", counts)
    logger.info("Wrote %d merged rows to %s", counts["merged_rows"], path)
    return read_csv(spark, path, merged.schema)
