"""Tests for the retail jobs, using small synthetic histories and input files."""

from datetime import date, datetime

import numpy as np
import pytest

from tallycast.cli import main
from tallycast.functions.months import shift_month
from tallycast.models.linear import build_persistence_model
from tallycast.models.store import load_model, save_model
from tallycast.operators.indicators import INDICATORS
from tallycast.operators.lags import LAG_FEATURES
from tallycast.plans import retraining, training_set
from tallycast.plans.monthly_forecast import forecast_table, run_monthly_forecast
from tallycast.plans.realtime_backtest import run_point_in_time_backtest
from tallycast.plans.select_retail_model import select_retail_model
from tallycast.sources.csv_files import write_csv
from tallycast.sources.tables import SCHEMAS
from tallycast.storage import filesystem
from tests.faults import stopped_at
from tests.outputs import read_csv_rows, read_json_record, collect_sorted_tuples

INDICATOR_NAMES = [indicator.name for indicator in INDICATORS]
OCTOBER, NOVEMBER, DECEMBER = (date(2019, month, 1) for month in (10, 11, 12))


@pytest.fixture(scope="module")
def history(frame):
    """Return an indicator history in which sales increase by 1 per month up to 1000.

    Market 2 ends in September 2019, and market 3 has only eight months of data.
    """
    rng = np.random.default_rng(0)
    rows = [
        (
            market_id,
            name,
            shift_month(DECEMBER, -offset),
            rng.uniform(1, 2) if index else 1000.0 - offset,
        )
        for market_id, month_offsets in {
            1: range(100),
            2: range(3, 100),
            3: range(8),
        }.items()
        for index, name in enumerate(INDICATOR_NAMES)
        for offset in month_offsets
    ]
    return frame(rows, SCHEMAS["indicator_history"]).cache()


def test_prepare_indicators_merges_files_and_reports_quality_issues(spark, tmp_path):
    valid_csv = "observation_date,x\n2019-01-01,1\n2019-02-01,2\n"
    files = {
        (market_id, name): valid_csv
        for market_id in range(1, 5)
        for name in INDICATOR_NAMES
    }
    files[1, "retail_sales"] = (
        "observation_date,x\n2019-02-01,NA\n2019-01-01,3\n2019-01-01,0.1\n"
    )
    files[2, "gdp"] = valid_csv + "2019-13-01,1\n"
    files[3, "retail_sales"] = valid_csv.replace("2019", "2015")
    del files[4, "gdp"]
    for (market_id, name), text in files.items():
        (tmp_path / f"files/m{market_id}").mkdir(parents=True, exist_ok=True)
        (tmp_path / f"files/m{market_id}/{name}.csv").write_text(text)

    def read_report(name, *columns):
        rows = read_csv_rows(tmp_path / "reports" / name)
        return sorted(tuple(row[column] for column in columns) for row in rows)

    command = f"prepare-indicators --files {tmp_path}/files --output {tmp_path}".split()
    assert (
        main([*command, "--strict"]) == 1
        and not (tmp_path / "merged_indicators").exists()
    )
    assert main(command) == 0
    (merged_row,) = read_csv_rows(tmp_path / "merged_indicators")
    assert list(merged_row.values()) == [
        "1",
        "2019-01-01",
        "0.1",
        "1.0",
        "1.0",
        "1.0",
        "1.0",
    ]
    assert read_report("absent_files", "market_id", "indicator") == [("4", "gdp")]
    assert read_report("rejected_files", "market_id", "status") == [("2", "bad_date")]
    assert read_report("unparseable_dates", "line_no", "date_text") == [
        ("4", "2019-13-01")
    ]
    unordered_dates = read_report("unordered_dates", "line_no", "problem")
    assert unordered_dates == [("3", "out_of_order"), ("4", "repeated")]
    assert read_report("missing_values", "market_id", "line_no") == [("1", "2")]
    assert read_report("lost_months", "market_id") == [("1",)] * 4
    assert ("3", "2015-01-01") in read_report("no_overlap", "market_id", "first_month")


def test_training_set_keeps_highly_correlated_lags(history, tmp_path):
    lag_periods = {"retail_sales": [2, 1], "gdp": [3]}
    dataset = training_set.build_training_set(
        history, str(tmp_path), lag_periods, threshold=0.5
    )
    assert (
        dataset.rows.columns[3:]
        == dataset.features
        == ["retail_sales_lag_1", "retail_sales_lag_2"]
    )
    recommendations = [
        row["recommendation"] for row in read_csv_rows(tmp_path / "correlations")
    ]
    assert recommendations == ["keep", "keep", "drop"]
    assert read_json_record(tmp_path / "summary.json")["dropped_incomplete_rows"] == 9


def test_training_set_rejects_lag_with_data_leakage(history, tmp_path, monkeypatch):
    def add_leaky_lag(merged_df, _):
        return merged_df.withColumn("gdp_lag_3", merged_df.gdp)

    monkeypatch.setattr(training_set, "add_lags", add_leaky_lag)
    with pytest.raises(ValueError, match="gdp_lag_3"):
        training_set.build_training_set(history, str(tmp_path), {"gdp": [3]})


def test_model_selection_saves_best_model_with_metrics(spark, history, tmp_path):
    candidates = {"persistence": "naive", "regression": "linear"}
    result_df = select_retail_model(history, str(tmp_path), candidates, n_folds=2)
    assert collect_sorted_tuples(result_df, "model", "cv_rmse", "selected", "r2") == [
        ("persistence", 1, False, None),
        ("regression", pytest.approx(0, abs=1e-6), True, pytest.approx(1)),
    ]
    assert len(read_csv_rows(tmp_path / "fold_rmse")) == 4
    assert len(read_csv_rows(tmp_path / "predictions_test")) == 21
    summary = read_json_record(tmp_path / "summary.json")
    assert (
        summary["meets_target"]
        and summary["mean_residual"] == summary["std_residual"] == 0
    )
    assert read_json_record(tmp_path / "model/model.json")["metrics"] == summary
    assert load_model(spark, f"{tmp_path}/model", LAG_FEATURES).features == LAG_FEATURES


def test_monthly_forecast_upserts_and_supports_reruns(spark, history, tmp_path):
    model_path = f"{tmp_path}/model"
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="no saved model"):
        run_monthly_forecast(history, OCTOBER, model_path, output_dir)
    save_model(spark, build_persistence_model("retail_sales_lag_2"), model_path)
    with pytest.raises(ValueError, match="lacks.*value"):
        run_monthly_forecast(history.drop("value"), OCTOBER, model_path, output_dir)

    with stopped_at(filesystem, "publish", "summary.json"):
        run_monthly_forecast(history, OCTOBER, model_path, output_dir)
    run_monthly_forecast(history, NOVEMBER, model_path, output_dir)
    run_monthly_forecast(history, OCTOBER, model_path, output_dir)
    assert collect_sorted_tuples(forecast_table(spark, output_dir).read()) == [
        (1, NOVEMBER, OCTOBER, 998, 997),
        (1, DECEMBER, NOVEMBER, 999, 998),
        (2, OCTOBER, NOVEMBER, 997, 996),
    ]
    run_dir = tmp_path / "runs/2019-10"
    assert read_csv_rows(run_dir / "skipped_markets") == [
        {"market_id": "3", "merged_months": "6"}
    ]
    assert [row["market_id"] for row in read_csv_rows(run_dir / "alerts")] == ["3"]
    issues = [
        (row["market_id"], row["issue"]) for row in read_csv_rows(run_dir / "issues")
    ]
    assert sorted(issues) == [("2", "stale_series")] * 3 + [("3", "short_history")]
    assert read_json_record(run_dir / "summary.json")["quality"] == {
        "ok": 1,
        "warning": 1,
        "blocked": 1,
    }


def test_outlook_accepts_merged_table_and_reports_skipped_markets(
    spark, frame, tmp_path
):
    month_offsets = {1: range(12), 2: [*range(5), *range(6, 30)], 3: range(11)}
    rows = [
        (m, shift_month(DECEMBER, -offset), *[7.0] * 5)
        for m in month_offsets
        for offset in month_offsets[m]
    ]
    schema = "market_id bigint, date date, " + ", ".join(
        f"{name} double" for name in INDICATOR_NAMES
    )
    write_csv(
        frame([*rows, (4, DECEMBER, 7, 7, 7, 7, None)], schema), f"{tmp_path}/merged"
    )
    save_model(spark, build_persistence_model(LAG_FEATURES[0]), f"{tmp_path}/model")
    options = f"--history {tmp_path}/merged --merged --model {tmp_path}/model --output {tmp_path}"
    assert main(f"retail-outlook {options}".split()) == 0
    (forecast,) = read_csv_rows(tmp_path / "retail_outlook")
    assert (forecast["market_id"], forecast["predicted_sales"]) == ("1", "7.0")
    assert {
        row["market_id"]: row["reason"]
        for row in read_csv_rows(tmp_path / "skipped_markets")
    } == {
        "2": "a gap in the latest 12 months",
        "3": "fewer than 12 merged months",
        "4": "no month has all indicators",
    }


def test_backtest_uses_only_releases_published_by_forecast_time(
    spark, frame, history, tmp_path
):
    september = shift_month(OCTOBER, -1)
    cutoff = datetime(2019, 10, 15)
    releases = [
        (1, 1, "retail_sales", september, 5.0, cutoff),
        (2, 1, "retail_sales", september, 6.0, cutoff),
        (3, 1, "retail_sales", september, 7.0, cutoff.replace(microsecond=1)),
        (4, 1, "retail_sales", OCTOBER, float("nan"), cutoff),
        (5, 1, "retail_sales", NOVEMBER, 8.0, datetime(2019, 11, 2)),
    ]
    releases = frame(releases, SCHEMAS["indicator_releases"])
    save_model(spark, build_persistence_model(LAG_FEATURES[0]), f"{tmp_path}/model")
    backtest_df = run_point_in_time_backtest(
        history, releases, f"{tmp_path}/model", str(tmp_path), OCTOBER
    )
    # Only sales have releases, so the other indicators are forward-filled from September on.
    assert collect_sorted_tuples(backtest_df) == [
        (1, OCTOBER, 998, 997, 6, 2),
        (1, NOVEMBER, 999, 998, 7, 6),
        (1, DECEMBER, 1000, 999, 8, 9),
    ]
    first_month_metrics = read_csv_rows(tmp_path / "metrics_by_month")[0]
    assert (
        first_month_metrics["hindsight_mae"],
        first_month_metrics["realtime_mae"],
    ) == ("1.0", "992.0")


def test_outlook_intervals_widen_with_horizon_for_random_walk(spark, frame, tmp_path):
    sales = 100 * np.exp(
        np.random.default_rng(1).normal(0, 0.02, (30, 28)).cumsum(axis=1)
    )
    rows = [
        (market_id, name, shift_month(OCTOBER, offset), value)
        for (market_id, offset), value in np.ndenumerate(sales)
        for name in INDICATOR_NAMES
    ]
    frame(rows, SCHEMAS["indicator_history"]).write.parquet(f"{tmp_path}/history")
    save_model(
        spark, build_persistence_model("retail_sales_lag_1"), f"{tmp_path}/model"
    )
    options = (
        f"--history {tmp_path}/history --model {tmp_path}/model --output {tmp_path}"
    )
    assert main(f"retail-outlook {options} --horizon 3".split()) == 0

    outlook = read_csv_rows(tmp_path / "retail_outlook")
    widths = {}
    assert len(outlook) == 90
    for row in outlook:
        step = int(row["step"])
        latest_sales = sales[int(row["market_id"]), -1]
        ratio_bounds = np.quantile(
            sales[:, -12:] / sales[:, -12 - step : -step], [0.025, 0.975]
        )
        actual = [
            float(row[name])
            for name in ("predicted_sales", "lower_bound", "upper_bound")
        ]
        assert actual == pytest.approx([latest_sales, *latest_sales * ratio_bounds])
        widths[step] = ratio_bounds[1] - ratio_bounds[0]
    assert widths[1] < widths[2] < widths[3]


def test_retraining_keeps_three_promoted_versions(
    spark, history, tmp_path, monkeypatch
):
    def retrain(quarter, *rmse_values):
        monkeypatch.setattr(retraining, "sales_rmse", lambda *_: [9.0, *rmse_values])
        run = retraining.retrain_quarter(
            history, shift_month(OCTOBER, 3 * quarter - 15), registry_dir
        )
        return run.version, run.promoted, run.deployed_version

    registry_dir = str(tmp_path)
    assert retrain(1, 5.0) == (1, True, 1)
    assert retrain(2, 7.0, 5.5) == (2, False, 1)
    with stopped_at(filesystem, "publish", "registry.json"):
        retrain(3, 4.0, 5.0)
    assert load_model(
        spark, retraining.deployed_model_path(spark, registry_dir), LAG_FEATURES
    )
    assert retrain(3, 4.0, 5.0) == retrain(3, 99.0, 1.0) == (3, True, 3)
    assert retrain(4, 6.0, 4.9) == (4, True, 4)
    assert retrain(5, 1.0, 2.0) == (5, True, 5)
    with pytest.raises(ValueError, match="no complete rows"):
        retrain(6, 1.0, 2.0)

    assert read_json_record(tmp_path / "versions/5/model.json")["trained_on"]
    assert [retraining.roll_back(spark, registry_dir) for _ in range(2)] == [4, 3]
    assert retraining.deployed_model_path(spark, registry_dir).endswith("versions/3")
    with pytest.raises(ValueError, match="no earlier version"):
        retraining.roll_back(spark, registry_dir)
