"""Streaming aggregates of sales lines, indicator releases and logged forecasts.

Sales lines can arrive months late and indicators are revised years later, so late data is always
accepted and no watermark could expire streaming state. These jobs therefore use no state store.
Each micro-batch is aggregated as a static DataFrame, which combines duplicates before the shuffle.
Processed rows are tracked in a ledger table, and each batch reads only the affected partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallycast.functions.months import month_start
from tallycast.operators.monitoring import (
    FORECAST_KEYS,
    MONITOR_SCHEMA,
    monthly_model_accuracy,
)
from tallycast.operators.panel import TOTALS_SCHEMA
from tallycast.operators.releases import OBSERVATION_KEYS, REVISION_SCHEMA, revisions
from tallycast.plans.running_totals import RunningTotals
from tallycast.sources.tables import SCHEMAS
from tallycast.storage.committed_table import CommittedTable
from tallycast.storage.workspace import cached
from tallycast.streaming.inbox import read_inbox, start


def totals_table(spark: SparkSession, output_dir: str) -> CommittedTable:
    """Return the product-month totals table maintained by ``follow_order_lines``."""
    return CommittedTable(spark, f"{output_dir}/totals", TOTALS_SCHEMA, F.col("month"))


def follow_order_lines(
    spark: SparkSession, inbox: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Update product-month totals, including exact customer counts, as sales lines arrive."""
    lines = read_inbox(spark, inbox, "order_lines")
    return start(lines, RunningTotals(spark, output_dir).apply, output_dir, interval)


def revisions_table(spark: SparkSession, output_dir: str) -> CommittedTable:
    """Return the table of current indicator values maintained by ``follow_releases``."""
    path = f"{output_dir}/current_values"
    return CommittedTable(spark, path, REVISION_SCHEMA, F.year("observation_date"))


def follow_releases(
    spark: SparkSession, inbox: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Update each observation's current value and total revision as releases arrive."""
    ledger = _ledger(spark, output_dir, "indicator_releases", "observation_date")
    current_values = revisions_table(spark, output_dir)
    process_batch = _make_batch_handler(
        ledger, ["release_id"], revisions, current_values, OBSERVATION_KEYS
    )
    return start(
        read_inbox(spark, inbox, "indicator_releases"),
        process_batch,
        output_dir,
        interval,
    )


def accuracy_table(spark: SparkSession, output_dir: str) -> CommittedTable:
    """Return the monitoring table maintained by ``follow_forecast_log``."""
    return CommittedTable(
        spark, f"{output_dir}/accuracy", MONITOR_SCHEMA, F.year("month")
    )


def follow_forecast_log(
    spark: SparkSession, inbox: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Update each model's monthly accuracy and prediction interval misses as forecasts arrive."""
    ledger = _ledger(spark, output_dir, "forecast_log", "month")
    accuracy = accuracy_table(spark, output_dir)
    process_batch = _make_batch_handler(
        ledger, FORECAST_KEYS, monthly_model_accuracy, accuracy, ["model", "month"]
    )
    return start(
        read_inbox(spark, inbox, "forecast_log"), process_batch, output_dir, interval
    )


def _ledger(
    spark: SparkSession, output_dir: str, table_name: str, date_col: str
) -> CommittedTable:
    return CommittedTable(
        spark, f"{output_dir}/ledger", SCHEMAS[table_name], month_start(F.col(date_col))
    )


def _make_batch_handler(
    ledger: CommittedTable,
    dedup_keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    summary_table: CommittedTable,
    group_keys: Sequence[str],
) -> Callable[[DataFrame, str], None]:
    """Build a handler that appends new rows to the ledger and re-aggregates the affected groups.

    Aggregates are recomputed in full rather than incremented, so replaying a batch is idempotent.
    """

    def process_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch.dropDuplicates(list(dedup_keys))) as deduped:
            partitions = ledger.periods_of(deduped)
            ledger.append(
                deduped.join(ledger.read(partitions), list(dedup_keys), "left_anti"),
                load_id,
            )
            affected_groups = deduped.select(*group_keys).distinct()
            updates = aggregate_fn(ledger.read(partitions)).join(
                affected_groups, list(group_keys), "left_semi"
            )
            summary_table.upsert(updates, group_keys)

    return process_batch
