"""Monthly demand queries: totals, the panel, features and incremental updates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.months import month_label
from tallycast.operators.calendars import add_campaigns, add_market_calendars
from tallycast.operators.demand_features import (
    add_rolling_features,
    find_demand_outliers,
)
from tallycast.operators.panel import (
    densify_panel,
    estimate_distinct_customers,
    summarize_fulfilment,
    get_month_span,
    aggregate_monthly_totals,
)
from tallycast.operators.segments import join_market_demand_with_indicators
from tallycast.operators.splits import (
    DEMAND_SPLIT,
    describe_splits,
    distinct_months,
    split_by_timestamp,
)
from tallycast.plans.prepare_demand import (
    DemandTables,
    panel_schema,
    prepare_demand,
    split_tables,
    write_ordered_tables,
)
from tallycast.plans.running_totals import RunningTotals
from tallycast.plans.scoring import refresh_feature_lookup
from tallycast.queries import inputs
from tallycast.sources.csv_files import read_csv
from tallycast.sources.tables import read_table
from tallycast.storage.workspace import materialize, make_work_path
from tallycast.streaming.aggregates import follow_order_lines, totals_table
from tallycast.streaming.inbox import backfill

FIRST_INCREMENTAL_LOAD = date(2019, 7, 1)


def prepare_demand_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the workbooks for training, and return the written train and test panels."""
    tables = prepare_demand(
        inputs.workbooks(spark, data_dir), make_work_path(spark, "demand-tables")
    )
    train = read_csv(spark, tables.train_panel, panel_schema()).withColumn(
        "split", F.lit("train")
    )
    test = read_csv(spark, tables.test_panel, panel_schema()).withColumn(
        "split", F.lit("test")
    )
    return train.unionByName(test)


def product_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantities, line counts and exact customer counts per product-month with sales."""
    return inputs.totals(spark, data_dir)


def approx_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per product-month, as a cheaper alternative to exact counts."""
    return estimate_distinct_customers(inputs.transactions(spark, data_dir))


def complete_product_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense product-month panel, zero-filled for months without sales."""
    return inputs.panel(spark, data_dir)


def demand_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with last month's demand, rolling means and rolling standard deviations."""
    return add_rolling_features(inputs.panel(spark, data_dir))


def demand_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand model's label and 18 features for every product and month."""
    return inputs.load_demand_features(spark, data_dir)


def external_driver_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich product-month demand with market weather, market holidays and product campaigns."""
    lines = inputs.transactions(spark, data_dir)
    span = get_month_span(lines)
    demand = aggregate_monthly_totals(lines).select(
        "product_id", "month", "ordered_qty"
    )
    table_names = "customer_accounts", "market_weather", "holiday_calendar"
    lookup_tables = [read_table(spark, data_dir, name) for name in table_names]
    panel = add_market_calendars(
        densify_panel(demand, span=span), lines, *lookup_tables
    )
    return add_campaigns(panel, read_table(spark, data_dir, "product_campaigns"), span)


def refresh_next_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each product's next-month features, sorted for lookups by product."""
    return refresh_feature_lookup(
        inputs.totals(spark, data_dir), make_work_path(spark, "lookup")
    )


def split_demand_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test splits of the totals and panel, and return each split's size."""
    totals = materialize(inputs.totals(spark, data_dir), "totals")
    panel = materialize(densify_panel(totals), "panel")
    paths = DemandTables.below(make_work_path(spark, "demand-splits"), DEMAND_SPLIT)
    write_ordered_tables(split_tables(totals, panel, paths, DEMAND_SPLIT))
    datasets = {
        "lines": totals.withColumn("n_rows", F.col("n_lines")),
        "totals": totals.withColumn("n_rows", F.lit(1)),
        "panel": panel.withColumn("n_rows", F.lit(1)),
    }
    return describe_splits(datasets, DEMAND_SPLIT)


def fulfilment_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often and how closely shipped quantities match ordered quantities."""
    return summarize_fulfilment(inputs.transactions(spark, data_dir))


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product-months that are outliers relative to the product's preceding twelve months."""
    return find_demand_outliers(inputs.panel(spark, data_dir))


def market_demand_with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each market's monthly demand with the indicators published as of that month."""
    accounts = read_table(spark, data_dir, "customer_accounts")
    transactions = inputs.transactions(spark, data_dir)
    merged = inputs.merged(spark, data_dir)
    return join_market_demand_with_indicators(transactions, accounts, merged)


def upsert_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize totals from the lines loaded by mid-2019, then upsert each later quarter."""
    lines = read_table(spark, data_dir, "order_lines")
    quarter = F.trunc(F.col("loaded_at").cast("date"), "quarter").alias("month")
    quarters = distinct_months(lines.select(quarter))
    quarter_starts = [start for start in quarters if start >= FIRST_INCREMENTAL_LOAD]
    running_totals = RunningTotals(spark, make_work_path(spark, "running-totals"))
    load_ids = ["initial", *[month_label(start) for start in quarter_starts]]
    for load_id, load in zip(
        load_ids, split_by_timestamp(lines, "loaded_at", quarter_starts)
    ):
        running_totals.apply(load, load_id)
    return running_totals.read()


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product-month totals by backfilling the order lines through the streaming job."""
    output_dir = make_work_path(spark, "streamed-totals")
    backfill(read_table(spark, data_dir, "order_lines"), follow_order_lines, output_dir)
    return totals_table(spark, output_dir).read()
