"""Persisted product-month totals, updated incrementally with each load of order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.operators.panel import MEASURES, TOTALS_SCHEMA
from tallycast.operators.transactions import clean_lines
from tallycast.storage.committed_table import CommittedTable
from tallycast.storage.workspace import cached

_CUSTOMER_MONTH_KEYS = ["product_id", "month", "customer"]
_SCHEMA = f"{TOTALS_SCHEMA}, last_loaded_at timestamp_ntz"


class RunningTotals:
    """Exact totals over all loaded order lines, maintained without rereading earlier lines.

    Sums are additive across loads, but distinct customer counts are not. An append-only ledger
    therefore stores each load's aggregates per product, month and customer, with ``n_customers``
    set to 1 on the first occurrence of that key. The totals are the sums over the ledger.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        month = F.col("month")
        self._totals = CommittedTable(spark, f"{base_dir}/totals", _SCHEMA, month)
        ledger_schema = f"{_SCHEMA}, customer string, load_id string"
        self._ledger = CommittedTable(spark, f"{base_dir}/ledger", ledger_schema, month)

    def read(self) -> DataFrame:
        """Return the totals of all fully committed loads."""
        return self._totals.read()

    def apply(self, lines: DataFrame, load_id: str) -> None:
        """Merge a load of raw order lines, rewriting only the affected month partitions.

        Idempotent: reapplying a completed or interrupted load never double-counts a line.
        """
        if not self._ledger.has_load(load_id):
            with cached(_aggregate_by_customer(lines)) as incoming:
                entries = self._mark_newcomers(incoming).withColumn(
                    "load_id", F.lit(load_id)
                )
                self._ledger.append(entries, load_id)
        entries = self._ledger.read().filter(F.col("load_id") == load_id)
        self._totals.merge(
            _aggregate_totals(entries),
            lambda existing, updates: _aggregate_totals(existing.unionByName(updates)),
            load_id,
        )

    def _mark_newcomers(self, incoming: DataFrame) -> DataFrame:
        existing = self._ledger.read(self._ledger.periods_of(incoming))
        seen_keys = existing.filter(F.col("n_customers") == 1).select(
            *_CUSTOMER_MONTH_KEYS, "n_customers"
        )
        is_new = F.col("n_customers").isNull().cast("bigint")
        return incoming.join(seen_keys, _CUSTOMER_MONTH_KEYS, "left").withColumn(
            "n_customers", is_new
        )


def _aggregate_by_customer(lines: DataFrame) -> DataFrame:
    return (
        clean_lines(lines, keep=["loaded_at"])
        .groupBy(_CUSTOMER_MONTH_KEYS)
        .agg(
            F.sum("ordered_qty").alias("ordered_qty"),
            F.sum("ship_qty").alias("ship_qty"),
            F.count("*").alias("n_lines"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def _aggregate_totals(df: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in MEASURES]
    last_loaded_at = F.max("last_loaded_at").alias("last_loaded_at")
    return df.groupBy("product_id", "month").agg(*sums, last_loaded_at)
