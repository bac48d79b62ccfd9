"""Convert sales workbooks into the seven CSV tables needed for training."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.months import month_label
from tallycast.operators.demand_features import (
    WINDOWS,
    add_rolling_features,
    rolling_feature_names,
)
from tallycast.operators.panel import (
    densify_panel,
    summarize_fulfilment,
    get_month_span,
    aggregate_monthly_totals,
)
from tallycast.operators.splits import DEMAND_SPLIT, TimeSplit
from tallycast.operators.transactions import clean_lines
from tallycast.session import map_concurrently
from tallycast.sources.csv_files import write_csv
from tallycast.sources.workbooks import (
    decode_workbooks,
    assign_preferred_sheets,
    rejected_workbooks,
    extract_sales_lines,
)
from tallycast.storage.filesystem import write_json
from tallycast.storage.workspace import materialize, scratch_scope

logger = logging.getLogger(__name__)

PANEL_ORDER = ("product_id", "month")


@dataclass(frozen=True)
class DemandTables:
    """Paths to the prepared tables. Each is a directory of CSV part files."""

    transactions: str
    totals: str
    train_totals: str
    test_totals: str
    panel: str
    train_panel: str
    test_panel: str

    @classmethod
    def below(cls, output_dir: str, split: TimeSplit) -> "DemandTables":
        """Build the table paths under ``output_dir``. Train and test paths include their cutoffs."""
        train_path = (
            f"{output_dir}/train_item_month_cutoff_{month_label(split.train_end)}"
        )
        test_path = (
            f"{output_dir}/test_item_month_start_{month_label(split.test_start)}"
        )
        totals_path = f"{output_dir}/item_month_agg"
        panel_paths = [
            f"{path}_with_roll" for path in (totals_path, train_path, test_path)
        ]
        return cls(
            f"{output_dir}/sales_transactions",
            totals_path,
            train_path,
            test_path,
            *panel_paths,
        )


def panel_schema(windows: Sequence[int] = WINDOWS, counts: str = "bigint") -> str:
    """Return the feature panel schema, using ``counts`` as the type of line and customer counts."""
    features = ", ".join(f"{name} double" for name in rolling_feature_names(windows))
    return (
        "product_id string, month date, ordered_qty double, ship_qty double, "
        f"n_lines {counts}, n_customers {counts}, {features}"
    )


@scratch_scope()
def prepare_demand(
    workbooks: DataFrame,
    output_dir: str,
    preferred_sheets: Mapping[str, str] | None = None,
    split: TimeSplit = DEMAND_SPLIT,
    windows: Sequence[int] = WINDOWS,
    strict: bool = False,
    max_months: int | None = None,
    date_formats: Sequence[str] = (),
) -> DemandTables:
    """Read the workbooks and write the demand tables, overwriting any previous output.

    Invalid workbooks are listed in the ``rejected_workbooks`` report and fail the run if ``strict``
    is set. ``date_formats`` provides additional patterns for parsing date strings.
    """
    decoded = decode_workbooks(
        assign_preferred_sheets(workbooks, preferred_sheets or {}), date_formats
    )
    decoded = materialize(decoded, "workbooks")
    rejected = rejected_workbooks(decoded)
    report_path = f"{output_dir}/rejected_workbooks"
    write_csv(rejected, report_path)
    if n_rejected := rejected.count():
        example = rejected.first()
        message = (
            f"{n_rejected} workbooks were rejected and are listed in {report_path}, "
            f"among them {example.file_name}: {example.reason}"
        )
        if strict:
            raise ValueError(message)
        logger.warning(message)
    return write_demand_tables(
        extract_sales_lines(decoded), output_dir, split, windows, max_months
    )


@scratch_scope()
def write_demand_tables(
    lines: DataFrame,
    output_dir: str,
    split: TimeSplit = DEMAND_SPLIT,
    windows: Sequence[int] = WINDOWS,
    max_months: int | None = None,
) -> DemandTables:
    """Write the demand tables for typed sales lines from any source, and a ``summary.json``.

    The lines are scanned several times, so materialize them if they come from text. Those without
    a date are counted and dropped. Dates that span more than ``max_months`` stop the run.
    """
    spark = lines.sparkSession
    paths = DemandTables.below(output_dir, split)
    n_lines, n_dated = lines.agg(F.count("*"), F.count("shipped")).first()
    if n_dated < n_lines:
        logger.warning(
            "Dropping %d of %d lines for want of a date", n_lines - n_dated, n_lines
        )
    transactions = clean_lines(lines)
    totals = materialize(aggregate_monthly_totals(transactions), "totals")
    panel = densify_panel(totals, span=get_month_span(totals, max_months))
    panel = materialize(add_rolling_features(panel, windows), "panel")

    write_csv(transactions, paths.transactions, gzip=True)
    write_ordered_tables(
        {
            paths.totals: totals,
            paths.panel: panel,
            **split_tables(totals, panel, paths, split),
        }
    )
    summary = {
        "transaction_rows": n_dated,
        "undated_rows": n_lines - n_dated,
        "total_rows": totals.count(),
        "panel_rows": panel.count(),
        **summarize_fulfilment(transactions).first().asDict(),
    }
    logger.info("Prepared demand tables in %s: %s", output_dir, summary)
    write_json(spark, f"{output_dir}/summary.json", summary)
    return paths


def split_tables(
    totals: DataFrame, panel: DataFrame, paths: DemandTables, split: TimeSplit
) -> dict[str, DataFrame]:
    """Return the train and test splits of ``totals`` and ``panel``, keyed by output path."""
    output_paths = (
        paths.train_totals,
        paths.test_totals,
        paths.train_panel,
        paths.test_panel,
    )
    return dict(zip(output_paths, [*split.parts(totals), *split.parts(panel)]))


def write_ordered_tables(tables: Mapping[str, DataFrame]) -> None:
    """Write each table to its path as CSV, ordered by product and month."""
    map_concurrently(lambda path: write_csv(tables[path], path, PANEL_ORDER), tables)
