"""Resumable demand pipeline: data preparation, training and the product report."""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.operators.accuracy import REPORT_MONTHS
from tallycast.operators.demand_features import WINDOWS
from tallycast.operators.splits import DEMAND_SPLIT, TimeSplit
from tallycast.plans.prepare_demand import DemandTables, prepare_demand
from tallycast.plans.product_report import read_product_report, write_product_report
from tallycast.plans.train_demand import PREDICTIONS_FOLDER, train_demand
from tallycast.sources.workbooks import assign_preferred_sheets
from tallycast.storage import filesystem
from tallycast.storage.workspace import scratch_scope

logger = logging.getLogger(__name__)

STAGES = ("prepared", "trained", "report")


@scratch_scope()
def run_demand_forecast(
    workbooks: DataFrame,
    output_dir: str,
    preferred_sheets: Mapping[str, str] | None = None,
    split: TimeSplit = DEMAND_SPLIT,
    windows: Sequence[int] = WINDOWS,
    n_months: int = REPORT_MONTHS,
    strict: bool = False,
    max_months: int | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Write ``prepared``, ``trained`` and ``report`` under ``output_dir`` and return the report.

    Each stage reads the previous stage's output. A rerun resumes from the first stage that is
    incomplete or whose workbooks or settings have changed.
    """
    spark = workbooks.sparkSession
    workbooks = assign_preferred_sheets(workbooks, preferred_sheets or {})
    prepared_dir, trained_dir, report_dir = (
        f"{output_dir}/{stage}" for stage in STAGES
    )
    tables = DemandTables.below(prepared_dir, split)
    settings = split, list(windows), strict, max_months, list(date_formats)

    prepare_run_id = _run_stage(
        spark,
        prepared_dir,
        f"{_fingerprint(workbooks)}, settings {settings}",
        lambda: prepare_demand(workbooks, prepared_dir, None, *settings),
    )
    train_run_id = _run_stage(
        spark,
        trained_dir,
        f"preparation {prepare_run_id}",
        lambda: train_demand(
            spark, tables.train_panel, tables.test_panel, trained_dir, windows
        ),
    )
    _run_stage(
        spark,
        report_dir,
        f"training {train_run_id}, {n_months} months",
        lambda: write_product_report(
            spark, f"{trained_dir}/{PREDICTIONS_FOLDER}", report_dir, n_months
        ),
    )
    return read_product_report(spark, report_dir, n_months)


def _run_stage(
    spark: SparkSession, stage_dir: str, inputs: str, stage_fn: Callable[[], object]
) -> str:
    """Run the stage unless it already completed with the same inputs, and return its run ID."""
    marker_path = f"{stage_dir}/stage.json"
    marker = (
        filesystem.read_json(spark, marker_path)
        if filesystem.exists(spark, marker_path)
        else {}
    )
    if marker.get("finished") and marker["inputs"] == inputs:
        logger.info("Keeping the finished stage in %s", stage_dir)
        return marker["run_id"]
    marker = {"run_id": uuid.uuid4().hex, "inputs": inputs, "finished": False}
    filesystem.write_json(spark, marker_path, marker)
    stage_fn()
    filesystem.write_json(spark, marker_path, marker | {"finished": True})
    return marker["run_id"]


def _fingerprint(workbooks: DataFrame) -> str:
    digest = F.bit_xor(F.xxhash64("workbook_id", "preferred_sheet", "content"))
    n_workbooks, checksum = workbooks.agg(F.count("*"), digest).first()
    return f"{n_workbooks} workbooks with checksum {checksum}"
