"""Test CLI commands not covered by the job tests, chaining their outputs where possible."""

from datetime import date

from tallycast.cli import main
from tallycast.plans.monitor_models import status_table
from tallycast.plans.monthly_forecast import forecast_table
from tallycast.plans.running_totals import RunningTotals
from tallycast.storage import filesystem
from tallycast.streaming.aggregates import accuracy_table
from tests.faults import stopped_at
from tests.outputs import read_csv_rows, read_json_record


def run(command: str) -> int:
    return main(command.split())


def test_load_releases_retrain_and_monthly_forecast_pipeline(
    spark, tiny_dir, tmp_path, capsys
):
    history_dir = f"{tmp_path}/history"
    model_dir = f"{tmp_path}/models"
    input_args = f"--history {tiny_dir}/indicator_history.parquet"
    input_args += f" --releases {tiny_dir}/indicator_releases.parquet"
    assert run(f"load-releases {input_args} --output {history_dir}") == 0

    retrain_command = f"retrain --history {history_dir} --model-dir {model_dir} --recipe forest --quarter"
    assert run(f"{retrain_command} 2020-02-01") == 1
    assert run(f"{retrain_command} 2020-01-01") == 0
    model_path = capsys.readouterr().out.strip()
    assert (
        read_json_record(tmp_path / "models/versions/1/model.json")["kind"] == "forest"
    )
    assert run(f"roll-back --model-dir {model_dir}") == 1

    options = f"--history {history_dir} --model {model_path} --output {tmp_path}"
    assert run(f"monthly-forecast {options} --cutoff 2020-02-01") == 0
    forecasts = forecast_table(spark, str(tmp_path)).read().collect()
    assert max(row.date for row in forecasts) == date(2020, 3, 1)


def test_training_set_validates_and_applies_lags_option(
    spark, tiny_dir, tmp_path, capsys
):
    command = f"training-set --history {tiny_dir}/indicator_history.parquet --output {tmp_path}"
    assert run(f"{command} --lags gdp=1") == 1
    assert "reporting lag" in capsys.readouterr().err
    assert run(f"{command} --lags retail_sales=1,2 gdp=3") == 0
    assert len(read_csv_rows(tmp_path / "correlations")) == 3


def test_prepare_exports_builds_panel_from_csv(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Item,Name,Shipped,Ordered,Ship Qty\nA,c,2019-04-30,2,1\n"
    )
    assert (
        run(f"prepare-exports --exports {tmp_path}/a.csv --output {tmp_path} --windows")
        == 0
    )
    (row,) = read_csv_rows(tmp_path / "train_item_month_cutoff_2019-04_with_roll")
    assert list(row.values()) == ["A", "2019-04-01", "2.0", "1.0", "1", "1", "0.0"]


def test_prepare_exports_counts_undated_rows_and_enforces_max_months(
    spark, tmp_path, capsys
):
    lines = "".join(f"A,c,{day},1,1\n" for day in ("2019-04-30", "05.01.2017", "soon"))
    (tmp_path / "a.csv").write_text(f"Item,Name,Shipped,Ordered,Ship Qty\n{lines}")
    command = f"prepare-exports --exports {tmp_path}/a.csv --output {tmp_path} --max-months 24"
    assert (
        run(command) == 0
        and read_json_record(tmp_path / "summary.json")["undated_rows"] == 2
    )
    assert run(f"{command} --date-formats dd.MM.yyyy") == 1
    assert (
        "2017-01-01 to 2019-04-01 are more than the allowed 24"
        in capsys.readouterr().err
    )


def test_load_indicator_uses_given_indicator_name(spark, tmp_path):
    (tmp_path / "X1.csv").write_text("observation_date,X1\n2019-01-01,4\n")
    command = f"load-indicator --file {tmp_path}/X1.csv --indicator gdp --output {tmp_path}/out"
    assert run(command) == 0
    assert tuple(spark.read.parquet(f"{tmp_path}/out").first()) == (
        0,
        "gdp",
        date(2019, 1, 1),
        4,
    )


def test_monitor_rerun_overwrites_previous_results(spark, odd_dir, tmp_path):
    log_path = f"{odd_dir}/forecast_log.parquet"
    command = f"monitor --log {log_path} --cutoff 2019-03-01 --output {tmp_path}"
    with stopped_at(filesystem, "publish", "summary.json"):
        run(f"{command} --max-miss-rate 0")
    assert run(f"{command} --max-miss-rate 1") == 0
    status_rows = status_table(spark, str(tmp_path)).read().collect()
    assert len(status_rows) == 15 and not any(row.degraded for row in status_rows)
    run_dir = tmp_path / "runs/2019-03-01"
    reports = {name: read_csv_rows(run_dir / name) for name in ("alerts", "retrain")}
    assert {"market_id": "9", "model": "new", "check": "biased"} in reports["alerts"]
    assert len(reports["retrain"]) == sum(
        row.status == "retrain" for row in status_rows
    )


def test_load_lines_and_follow_populate_output_tables(spark, tiny_dir, tmp_path):
    lines_path = f"{tiny_dir}/order_lines.parquet"
    assert (
        run(f"load-lines --lines {lines_path} --load-id all --output {tmp_path}") == 0
    )
    assert not RunningTotals(spark, str(tmp_path)).read().isEmpty()
    spark.read.parquet(f"{tiny_dir}/forecast_log.parquet").write.parquet(
        f"{tmp_path}/inbox"
    )
    assert (
        run(
            f"follow --source forecast-log --inbox {tmp_path}/inbox --output {tmp_path}"
        )
        == 0
    )
    assert not accuracy_table(spark, str(tmp_path)).read().isEmpty()


def test_outputs_query_results_and_reports_missing_input_path(
    spark, tiny_dir, tmp_path, capsys
):
    assert run(f"query --name accuracy_overall --data-dir {tiny_dir}") == 0
    assert "bias_ratio" in capsys.readouterr().out
    assert (
        run(
            f"query --name accuracy_overall --data-dir {tiny_dir} --output {tmp_path}/out"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1
    missing_path = f"{tmp_path}/absent"
    assert (
        run(
            f"quality-gate --history {missing_path} --month 2020-01-01 --output {tmp_path}"
        )
        == 1
    )
    assert missing_path in capsys.readouterr().err
