"""Tests for operators on large or skewed groups, and for physical plan structure."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallycast.operators.lookups import lookup_join
from tallycast.operators.ordering import exact_quantiles, with_global_row_number
from tallycast.queries.catalog import QUERIES
from tallycast.sources.sheets import extract_sheet_transactions
from tests.outputs import collect_sorted_tuples


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def _max_partition_fraction(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_global_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    df = spark.range(5_000).withColumn("score", F.pmod(F.hash("id"), 3)).repartition(5)
    numbered_rows = collect_sorted_tuples(
        with_global_row_number(df, [F.desc("score"), "id"])
    )
    assert [row[0] for row in numbered_rows] == list(range(1, 5_001))
    assert numbered_rows == sorted(numbered_rows, key=lambda row: (-row[2], row[1]))


def test_exact_quantiles_match_numpy(frame, as_if_large):
    rng = np.random.default_rng(0)
    groups = {
        "big": rng.normal(size=3_001),
        "tied": rng.integers(3, size=900),
        "one": [4],
    }
    rows = [
        (name, key, float(x)) for name in groups for key, x in enumerate(groups[name])
    ]
    levels = {"low": 0.025, "mid": 0.5, "top": 1.0}
    df = frame(rows, "name string, key int, x double")
    quantiles_df = exact_quantiles(df, "name", "x", levels, ["key"])
    assert {name: quantiles for name, *quantiles in quantiles_df.collect()} == {
        name: pytest.approx(np.quantile(values, list(levels.values())).tolist())
        for name, values in groups.items()
    }


def test_large_lookup_join_skips_broadcast_and_salts_hot_keys(spark, as_if_large, plan):
    join_key = F.when(F.col("id") < 20_000, 7).when(
        F.col("id") < 30_000, F.col("id") % 900
    )
    fact_df = spark.range(40_000).withColumn("key", join_key)
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("found")
    )
    salted_df = lookup_join(fact_df, lookup_df, "key", max_broadcast_bytes=0)
    assert "Broadcast" not in plan(salted_df)
    assert "Broadcast" in plan(lookup_join(fact_df, lookup_df, "key"))
    assert _max_partition_fraction(salted_df) < 0.2
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        fact_df.join(lookup_df, "key", "left")
    )


@pytest.mark.parametrize("market_type", ["bigint", "int"])
def test_large_lookup_join_supports_composite_key(spark, as_if_large, market_type):
    def build_join_key(market_col):
        return F.struct(
            market_col.alias("market"), F.expr("date'2019-01-01' AS month")
        ).alias("key")

    market_col = F.when(F.col("id") < 20_000, 7).when(
        F.col("id") < 30_000, F.col("id") % 900
    )
    fact_df = spark.range(40_000).select("id", build_join_key(market_col))
    lookup_df = spark.range(500).select(
        build_join_key(F.col("id").cast(market_type)), F.col("id").alias("found")
    )
    salted_df = lookup_join(fact_df, lookup_df, "key", max_broadcast_bytes=0)
    assert _max_partition_fraction(salted_df) < 0.2
    expected_df = fact_df.join(lookup_df, "key", "left")
    assert salted_df.orderBy("id").collect() == expected_df.orderBy("id").collect()


def test_large_sheet_is_distributed_across_partitions(spark, as_if_large):
    header = F.lit(["item", "name", "shipped", "ordered", "ship_qty"])
    cells = F.when(F.col("id") == 0, header).otherwise(
        F.lit(["A", "c", "2019-01-01", "1", "1"])
    )
    sheet_df = spark.range(0, 5_000_000, 500).select(
        F.lit(1).alias("sheet_id"), F.col("id").alias("row_no"), cells.alias("cells")
    )
    assert (
        _max_partition_fraction(extract_sheet_transactions(sheet_df.repartition(2)))
        < 0.3
    )


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("product_month_totals", 2),
        ("approx_customer_counts", 1),
        ("demand_model_features", 3),
        ("demand_anomalies", 2),
        ("merge_indicators", 2),
        ("availability_lag_features", 2),
        ("engineer_indicator_features", 2),
        ("economic_stress_features", 2),
        ("indicator_correlation_matrix", 2),
        ("rank_lag_correlations", 2),
        ("indicators_known_at_forecast_time", 2),
        ("indicator_freshness", 1),
        ("accuracy_drift_alerts", 2),
    ],
)
def test_plans_avoid_joins_python_udfs_and_single_partition_shuffles(
    spark, tiny_dir, plan, name, n_shuffles
):
    physical_plan = plan(QUERIES[name](spark, tiny_dir))
    assert not re.search("Join|Cartesian|Python|InArrow|SinglePartition", physical_plan)
    assert physical_plan.count("Exchange ") == n_shuffles


def test_scans_prune_columns_and_push_down_filters(spark, tiny_dir, plan):
    physical_plan = plan(QUERIES["demand_anomalies"](spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(shipped)]" in physical_plan
    assert (
        "ReadSchema: struct<product_id:string,shipped:timestamp_ntz,ordered_qty:double>"
        in physical_plan
    )
    assert "PushedFilters: [In(indicator" in plan(
        QUERIES["merge_indicators"](spark, tiny_dir)
    )
