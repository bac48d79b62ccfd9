"""Test the demand jobs through the CLI, using synthetic workbooks and panels."""

import json
import shutil
from datetime import date, datetime

import pytest

from tallycast.cli import main
from tallycast.functions.months import shift_month
from tallycast.operators.demand_features import feature_names
from tallycast.plans import product_report
from tallycast.plans.demand_run import STAGES
from tallycast.plans.prepare_demand import panel_schema
from tallycast.plans.train_demand import train_demand
from tallycast.sources.csv_files import write_csv
from tallycast.sources.tables import SCHEMAS
from tests.faults import stopped_at
from tests.outputs import read_csv_rows, read_json_record, collect_sorted_tuples
from tests.xlsx_builder import build_workbook

CLI_ARGS = "--train-end 2019-12-01 --test-start 2020-01-01 --windows 2 4 --sheets sales.xlsx=Final"


def run(command: str) -> int:
    return main(command.split())


@pytest.fixture(scope="module")
def uploads(tmp_path_factory):
    upload_dir = tmp_path_factory.mktemp("uploads")
    lines = [
        [product, "c", str(shift_month(date(2019, 1, 1), month)), qty + month % 3, qty]
        for product, qty in {"007": 10, 7: 20, None: 30, 'a,"b"\nc': 40}.items()
        for month in range(16)
    ]
    return_line = ["returned", "c", "2019-03-01", -5, -5]
    header = ["Item", "Name", "Shipped", "Ordered", "Ship Qty"]
    sheets = {"Cover": [["Sales"]], "Final": [header, *lines, return_line]}
    (upload_dir / "sales.xlsx").write_bytes(build_workbook(sheets))
    (upload_dir / "unusable.xlsx").write_bytes(build_workbook({"Sales": [header[1:]]}))
    return upload_dir


@pytest.fixture(scope="module")
def finished(spark, uploads, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("run")
    assert (
        run(
            f"run-demand --workbooks {uploads} --output {run_dir} {CLI_ARGS} --months 3"
        )
        == 0
    )
    return run_dir


def test_prepare_writes_sorted_tables_and_diagnostics(finished):
    prepared_dir = finished / "prepared"
    expected_counts = {
        "item_month_agg": 65,
        "train_item_month_cutoff_2019-12": 49,
        "test_item_month_start_2020-01": 16,
        "item_month_agg_with_roll": 80,
        "train_item_month_cutoff_2019-12_with_roll": 60,
        "test_item_month_start_2020-01_with_roll": 20,
    }
    for name, n_rows in expected_counts.items():
        keys = [
            (row["product_id"], row["month"])
            for row in read_csv_rows(prepared_dir / name)
        ]
        assert len(keys) == n_rows and keys == sorted(keys)
    assert list((prepared_dir / "sales_transactions").glob("part-*.csv.gz"))
    summary = read_json_record(prepared_dir / "summary.json")
    assert (
        summary["transaction_rows"] == 65
        and summary["tx_share_ordered_ne_ship"] == 40 / 65
    )
    (rejected,) = read_csv_rows(prepared_dir / "rejected_workbooks")
    assert json.loads(rejected["missing_columns"]) == ["product_id"]
    assert json.loads(rejected["available_columns"]) == [
        "name",
        "shipped",
        "ordered",
        "ship_qty",
    ]


def test_negative_label_switches_training_to_squared_error(finished):
    metrics = read_json_record(finished / "trained/metrics_overall.json")
    expected = {"model": "squared", "negative_labels": 1, "n_trees": 100}
    expected |= {
        "train_rows": 60,
        "test_rows": 20,
        "train_months": 12,
        "test_months": 4,
    }
    assert expected.items() <= metrics.items()
    for row in read_csv_rows(finished / "trained/predictions_test"):
        # The only January in the training set is the first month, when no product has history.
        is_predictable = row["month"] != "2020-01-01"
        error = abs(float(row["y_pred"]) - float(row["y_true"]))
        assert float(row["y_pred"]) >= 0 and (error < 3 or not is_predictable)
    months = [
        row["month"] for row in read_csv_rows(finished / "trained/metrics_by_month")
    ]
    assert months == [f"2020-0{month}-01" for month in range(1, 5)]


def test_report_preserves_string_ids_and_names_columns_by_month(finished):
    ranked_ids = [
        row["product_id"]
        for row in read_csv_rows(finished / "report/metrics_by_product_last3m")
    ]
    assert ranked_ids == ['a,"b"\nc', "nan", "7", "007", "returned"]
    months = ["2020-02", "2020-03", "2020-04"]
    header = ["product_id"] + [
        f"{prefix}_{month}" for prefix in ("y_true", "y_pred") for month in months
    ]
    assert (
        list(read_csv_rows(finished / "report/results_by_product_month_last3m")[0])
        == header
    )
    assert read_json_record(finished / "report/months_last3m.json") == {
        "months_included": months
    }


def test_run_resumes_from_first_unfinished_stage(finished, uploads, tmp_path):
    def read_markers(output_dir):
        return [read_json_record(output_dir / stage / "stage.json") for stage in STAGES]

    run_dir = shutil.copytree(finished, tmp_path / "run")
    command = f"run-demand --workbooks {uploads} --output {run_dir} {CLI_ARGS} --months"
    with stopped_at(product_report, "write_csv", "results_by_product"):
        run(f"{command} 2")
    assert [marker["finished"] for marker in read_markers(run_dir)] == [
        True,
        True,
        False,
    ]
    assert run(f"{command} 3") == 0
    unchanged = [
        old == new for old, new in zip(read_markers(finished), read_markers(run_dir))
    ]
    assert unchanged == [True, True, False]
    metrics_path = "report/metrics_by_product_last3m"
    assert read_csv_rows(run_dir / metrics_path) == read_csv_rows(
        finished / metrics_path
    )


def test_trained_model_scores_requests(spark, frame, finished, tmp_path):
    payload = json.dumps(
        [dict.fromkeys(feature_names([2, 4]), value) for value in (10, 40)]
    )
    requests_df = frame(
        [("a", datetime(2020, 1, 1), payload)], SCHEMAS["predict_requests"]
    )
    requests_df.write.parquet(f"{tmp_path}/requests")
    options = f"--requests {tmp_path}/requests --output {tmp_path}"
    assert run(f"score-requests {options} --model {tmp_path}/absent") == 1
    assert run(f"score-requests {options} --model {finished}/trained/model") == 0
    responses_df = spark.read.parquet(f"{tmp_path}/responses")
    ((status, (low, high)),) = collect_sorted_tuples(
        responses_df, "status", "prediction"
    )
    assert status == "success" and low < high


def test_strict_mode_fails_on_invalid_workbook(spark, uploads, tmp_path, capsys):
    assert (
        run(
            f"prepare-demand --workbooks {uploads} --output {tmp_path} {CLI_ARGS} --strict"
        )
        == 1
    )
    assert "unusable.xlsx" in capsys.readouterr().err
    assert not (tmp_path / "sales_transactions").exists()


def test_report_fails_with_too_few_prediction_months(finished, tmp_path, capsys):
    predictions_path = finished / "trained/predictions_test"
    assert (
        run(f"product-report --predictions {predictions_path} --output {tmp_path}") == 1
    )
    assert "needs 6 months of predictions; found 4" in capsys.readouterr().err


@pytest.mark.parametrize(("test_month", "fault"), [(4, "overlap"), (6, "leave a gap")])
def test_training_rejects_non_adjacent_splits(
    spark, frame, tmp_path, test_month, fault
):
    for split_name, month in {"train": 4, "test": test_month}.items():
        panel_df = frame([("A", date(2019, month, 1), *[1] * 11)], panel_schema())
        write_csv(panel_df, f"{tmp_path}/{split_name}")
    with pytest.raises(ValueError, match=fault):
        train_demand(spark, f"{tmp_path}/train", f"{tmp_path}/test", str(tmp_path))
