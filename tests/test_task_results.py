"""Tests that the total size of task results sent to the driver does not grow with input size."""

import numpy as np
from pyspark.sql import functions as F

from tallycast.models import blocks
from tallycast.models.boosting import BoostingSettings, fit_boosted_trees
from tallycast.models.forest import ForestSettings, fit_forest, predict_tree
from tallycast.models.growth import compute_feature_importances
from tallycast.operators.segments import aggregate_market_totals
from tests.usage import task_result_totals


def test_zero_sales_months_do_not_increase_tasks_per_tree(spark):
    def count_tasks(n_rows: int, n_trees: int) -> int:
        sales_qty = F.when(F.col("id") < 2_000, F.col("id")).otherwise(0.0)
        df = spark.range(0, n_rows, 1, 2).withColumns(
            {"lag": sales_qty, "y": sales_qty % 700}
        )
        settings = BoostingSettings(
            "poisson", n_trees, 0.08, max_depth=3, holdout_share=0.1
        )

        def fit():
            assert (
                fit_boosted_trees(df, ["lag"], "y", ["id"], settings).model.n_trees
                == n_trees
            )

        return task_result_totals(spark, fit)[0]

    tasks_small, tasks_large = (
        count_tasks(n_rows, 3) - count_tasks(n_rows, 1) for n_rows in (4_000, 800_000)
    )
    assert 0 < tasks_large <= tasks_small


def test_state_carries_over_between_passes_without_extra_tasks(spark, monkeypatch):
    def sum_block(block, multipliers):
        return [np.array(block.sum() * multipliers[0])]

    def update_state(state, sums, multipliers):
        return [*(state or []), int(sums[0])], multipliers[1:]

    def run_three_passes():
        multipliers = [1, 2, 3]
        while multipliers:
            multipliers, state = row_blocks.conclude(
                sum_block, update_state, multipliers
            )
        assert state == [45, 90, 135]

    monkeypatch.setattr(blocks, "MAX_ROWS_FOR_ONE_STAGE", 0)
    with blocks.Blocks(
        spark.range(10), 10, lambda table: table["id"].to_numpy()
    ) as row_blocks:
        row_blocks.total(sum_block, [1])
        assert task_result_totals(spark, run_three_passes)[0] == 3 * (2 + 1)


def test_predictions_and_importances_do_not_collect_the_full_forest(spark):
    columns = {
        "a": F.col("id") % 89,
        "b": F.col("id") % 211,
        "y": F.rand(1) + F.col("id") % 89,
    }
    df = spark.range(0, 30_000, 1, 1).withColumns(columns)
    model = fit_forest(
        df, ["a", "b"], "y", ["id"], ForestSettings(n_trees=20, max_depth=12)
    )
    actual = {}

    def collect_model_outputs():
        actual["rows"] = model.predict(df.where("id < 200"), "forecast").toPandas()
        actual["importances"] = model.importances

    _, n_bytes = task_result_totals(spark, collect_model_outputs)
    assert n_bytes < 0.6 * sum(tree.nbytes for tree in model.trees)
    tree_predictions = [
        predict_tree(tree, actual["rows"][["a", "b"]].to_numpy().T)
        for tree in model.trees
    ]
    assert np.array_equal(actual["rows"].forecast, np.mean(tree_predictions, axis=0))
    splits = [(tree["feature"], tree["gain"]) for tree in model.trees]
    assert actual["importances"] == compute_feature_importances(["a", "b"], splits)


def test_market_totals_do_not_collect_the_accounts(spark, tmp_path):
    customers_df = spark.range(0, 50_000, 1, 2).withColumn(
        "customer", F.expr("md5(string(id))")
    )
    customers_df.selectExpr("customer", "id % 2 AS market_id").write.parquet(
        f"{tmp_path}/accounts"
    )
    sale_exprs = "date'2019-01-01' AS month", "2d AS ordered_qty", "1d AS ship_qty"
    order_lines_df = customers_df.selectExpr("customer", *sale_exprs)

    def check_market_totals():
        totals_df = aggregate_market_totals(
            order_lines_df, spark.read.parquet(f"{tmp_path}/accounts")
        )
        actual = {
            row.market_id: (row.ordered_qty, row.n_customers)
            for row in totals_df.collect()
        }
        assert actual == {0: (50_000, 25_000), 1: (50_000, 25_000)}

    assert task_result_totals(spark, check_market_totals)[1] < 300_000
