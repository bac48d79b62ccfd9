"""Command-line interface. Each subcommand reads its inputs and runs one job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallycast.models.retail import RECIPES
from tallycast.operators.accuracy import REPORT_MONTHS
from tallycast.operators.correlations import STRONG_CORRELATION
from tallycast.operators.demand_features import WINDOWS
from tallycast.operators.splits import DEMAND_SPLIT, TimeSplit
from tallycast.plans import retraining
from tallycast.plans.demand_run import run_demand_forecast
from tallycast.plans.monitor_models import AlertThresholds, run_model_monitoring
from tallycast.plans.monthly_forecast import run_monthly_forecast
from tallycast.plans.prepare_demand import prepare_demand, write_demand_tables
from tallycast.plans.prepare_indicators import prepare_indicators
from tallycast.plans.product_report import write_product_report
from tallycast.plans.quality_gate import run_quality_gate
from tallycast.plans.realtime_backtest import run_point_in_time_backtest
from tallycast.plans.retail_outlook import forecast_retail_sales
from tallycast.plans.running_totals import RunningTotals
from tallycast.plans.scoring import score_and_write_responses
from tallycast.plans.select_retail_model import CANDIDATES, select_retail_model
from tallycast.plans.stored_history import StoredHistory
from tallycast.plans.train_demand import train_demand
from tallycast.plans.training_set import build_training_set
from tallycast.queries.catalog import QUERIES
from tallycast.session import build_session
from tallycast.sources.csv_files import read_text_csv, write_csv
from tallycast.sources.exports import read_export_lines
from tallycast.sources.indicator_files import (
    get_latest_observations,
    load_observations,
    rejected_files,
    scan_indicator_file,
    scan_indicator_folder,
)
from tallycast.sources.tables import read_parquet, replace_table
from tallycast.sources.workbooks import scan_workbook_files
from tallycast.storage.workspace import materialize, scratch_scope
from tallycast.streaming import aggregates
from tallycast.streaming.requests import follow_requests
from tallycast.streaming.workbooks import follow_workbook_files

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


_STREAMS = {
    "workbooks": follow_workbook_files,
    "order-lines": aggregates.follow_order_lines,
    "releases": aggregates.follow_releases,
    "forecast-log": aggregates.follow_forecast_log,
}
_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_KEY_VALUE_OPTION = {"type": _parse_key_value, "nargs": "+", "default": []}
# Options without a default are required, unless a command marks them optional with a "?" suffix.
_OPTIONS = {
    "output": {"help": "folder for the results"},
    "workbooks": {"nargs": "+", "help": ".xlsx files, or folders of them"},
    "exports": {"nargs": "+", "help": "CSV exports of sales lines"},
    "sheets": {
        **_KEY_VALUE_OPTION,
        "metavar": "FILE=SHEET",
        "help": "sheets to read instead of the first",
    },
    "train-end": {
        **_DATE_OPTION,
        "default": DEMAND_SPLIT.train_end,
        "help": "last training month",
    },
    "test-start": {
        **_DATE_OPTION,
        "default": DEMAND_SPLIT.test_start,
        "help": "first test month",
    },
    "windows": {
        "type": int,
        "nargs": "*",
        "default": WINDOWS,
        "help": "rolling window months",
    },
    "strict": {
        "action": "store_true",
        "default": False,
        "help": "stop at unusable input files",
    },
    "max-months": {
        "type": int,
        "default": None,
        "help": "stop if the dates span more months",
    },
    "date-formats": {
        "nargs": "+",
        "default": [],
        "help": "further patterns, as in dd-MMM-yyyy",
    },
    "multiline": {
        "action": argparse.BooleanOptionalAction,
        "default": None,
        "help": "whether quoted CSV values hold line breaks; by default the files are checked",
    },
    "train-csv": {"help": "the prepared train panel"},
    "test-csv": {"help": "the prepared test panel"},
    "predictions": {"help": "CSV of month, product_id, y_true and y_pred"},
    "months": {
        "type": int,
        "default": REPORT_MONTHS,
        "help": "how many last months to report",
    },
    "requests": {"help": "Parquet table of prediction requests"},
    "model": {"help": "a saved model"},
    "lines": {"help": "Parquet table of order lines"},
    "load-id": {"help": "a name that identifies this load"},
    "files": {"help": "folder of <market>/<indicator>.csv files"},
    "markets": {
        **_KEY_VALUE_OPTION,
        "metavar": "FOLDER=ID",
        "help": "ids of folders that end in none",
    },
    "file": {"help": "one indicator file of any name"},
    "indicator": {"help": "the indicator that the file holds"},
    "market": {"type": int, "default": 0, "help": "the market that the file is about"},
    "history": {
        "help": "indicator observations: Parquet, or the output of load-releases"
    },
    "merged": {
        "action": "store_true",
        "default": False,
        "help": "the history is the merged CSV",
    },
    "releases": {"help": "Parquet table of indicator releases"},
    "lags": {
        **_KEY_VALUE_OPTION,
        "metavar": "INDICATOR=1,2,3",
        "help": "lag months instead of the defaults",
    },
    "threshold": {
        "type": float,
        "default": STRONG_CORRELATION,
        "help": "correlation a lag must exceed",
    },
    "candidates": {"nargs": "+", "choices": list(RECIPES), "default": list(CANDIDATES)},
    "recipe": {"choices": list(RECIPES), "default": "linear"},
    "month": {**_DATE_OPTION, "help": "the month to forecast"},
    "cutoff": {**_DATE_OPTION, "help": "the last month that the run may see"},
    "horizon": {"type": int, "default": 1, "help": "months to forecast"},
    "log": {"help": "Parquet table of logged forecasts"},
    "max-rmse-ratio": {"type": float, "default": AlertThresholds.rmse_ratio},
    "max-bias-t": {"type": float, "default": AlertThresholds.bias_t},
    "max-miss-rate": {"type": float, "default": AlertThresholds.miss_rate},
    "quarter": {**_DATE_OPTION, "help": "first day of the quarter to validate on"},
    "model-dir": {"help": "folder of the versioned retail models"},
    "source": {"choices": list(_STREAMS), "help": "what arrives in the inbox"},
    "inbox": {"help": "folder in which files arrive"},
    "interval": {
        "default": None,
        "help": 'keep running and look this often, as in "1 minute"',
    },
    "name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data-dir": {"help": "folder of Parquet tables"},
}
_PREPARATION_OPTIONS = "train-end test-start windows max-months date-formats"
_COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def _register_command(name: str, options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options.split()
        return handler

    return register


@_register_command(
    "prepare-demand", f"workbooks output sheets strict {_PREPARATION_OPTIONS}"
)
def _prepare_demand(spark: SparkSession, args: Arguments) -> None:
    """Turn sales workbooks into transactions, totals and the feature panel."""
    workbooks = scan_workbook_files(spark.read, args.workbooks)
    settings = (
        _split(args),
        args.windows,
        args.strict,
        args.max_months,
        args.date_formats,
    )
    prepare_demand(workbooks, args.output, dict(args.sheets), *settings)


@_register_command(
    "prepare-exports", f"exports output multiline {_PREPARATION_OPTIONS}"
)
def _prepare_exports(spark: SparkSession, args: Arguments) -> None:
    """Prepare the same tables from CSV exports."""
    lines = read_export_lines(spark, args.exports, args.date_formats, args.multiline)
    lines = materialize(lines, "export-lines")
    write_demand_tables(lines, args.output, _split(args), args.windows, args.max_months)


@_register_command("train-demand", "train-csv test-csv output windows multiline")
def _train_demand(spark: SparkSession, args: Arguments) -> None:
    """Train the demand model and evaluate it on the test months."""
    train_demand(
        spark, args.train_csv, args.test_csv, args.output, args.windows, args.multiline
    )


@_register_command("product-report", "predictions output months multiline")
def _report_product_accuracy(spark: SparkSession, args: Arguments) -> None:
    """Report each product's accuracy over the last months."""
    write_product_report(
        spark, args.predictions, args.output, args.months, args.multiline
    )


@_register_command(
    "run-demand", f"workbooks output sheets months strict {_PREPARATION_OPTIONS}"
)
def _run_demand(spark: SparkSession, args: Arguments) -> None:
    """Prepare, train and report in one run that resumes after a stop."""
    workbooks = scan_workbook_files(spark.read, args.workbooks)
    settings = _split(args), args.windows, args.months, args.strict, args.max_months
    run_demand_forecast(
        workbooks, args.output, dict(args.sheets), *settings, args.date_formats
    )


@_register_command("score-requests", "requests model output")
def _score_requests(spark: SparkSession, args: Arguments) -> None:
    """Answer a table of prediction requests with a saved demand model."""
    score_and_write_responses(
        read_parquet(spark, args.requests, "predict_requests"), args.model, args.output
    )


@_register_command("load-lines", "lines load-id output")
def _load_order_lines(spark: SparkSession, args: Arguments) -> None:
    """Add a load of order lines to the stored product-month totals."""
    lines = read_parquet(spark, args.lines, "order_lines")
    RunningTotals(spark, args.output).apply(lines, args.load_id)


@_register_command("prepare-indicators", "files output markets strict")
def _prepare_indicators(spark: SparkSession, args: Arguments) -> None:
    """Validate indicator files and merge them into one monthly table."""
    market_ids = {folder: int(market_id) for folder, market_id in args.markets}
    files = scan_indicator_folder(spark, args.files, market_ids)
    prepare_indicators(files, args.output, strict=args.strict)


@_register_command("load-indicator", "file indicator market output")
def _load_indicator(spark: SparkSession, args: Arguments) -> None:
    """Turn one downloaded file into the observations of a stated market and indicator."""
    file = scan_indicator_file(spark, args.file, args.indicator, args.market)
    if rejection := rejected_files(file).first():
        raise ValueError(f"{args.file}: {rejection.reason}")
    replace_table(get_latest_observations(load_observations(file)), args.output)


@_register_command("load-releases", "history releases output")
def _load_releases(spark: SparkSession, args: Arguments) -> None:
    """Merge published figures into the stored history, storing that first if need be."""
    history_store = StoredHistory(spark, args.output)
    history_store.initialize(_read_indicator_history(spark, args))
    history_store.apply(read_parquet(spark, args.releases, "indicator_releases"))


@_register_command("training-set", "history output lags threshold")
def _build_training_set(spark: SparkSession, args: Arguments) -> None:
    """Build the retail training table from the strongly correlated lags."""
    lags = {
        name: [int(months) for months in text.split(",")] for name, text in args.lags
    }
    build_training_set(
        _read_indicator_history(spark, args), args.output, lags or None, args.threshold
    )


@_register_command("select-model", "history output candidates")
def _select_model(spark: SparkSession, args: Arguments) -> None:
    """Choose a retail model by cross-validation and save it."""
    candidates = {name: RECIPES[name] for name in args.candidates}
    select_retail_model(
        _read_indicator_history(spark, args), args.output, candidates
    ).show()


@_register_command("quality-gate", "history month output")
def _run_quality_gate(spark: SparkSession, args: Arguments) -> None:
    """Check every market's indicators before a forecast."""
    market_statuses = run_quality_gate(
        _read_indicator_history(spark, args), args.month, args.output
    )
    market_statuses.groupBy("status").count().show()


@_register_command("monthly-forecast", "history cutoff model output")
def _run_monthly_forecast(spark: SparkSession, args: Arguments) -> None:
    """Forecast each market's next month and upsert it into the results table."""
    run_monthly_forecast(
        _read_indicator_history(spark, args), args.cutoff, args.model, args.output
    )


@_register_command("retail-outlook", "history merged model output horizon")
def _run_retail_outlook(spark: SparkSession, args: Arguments) -> None:
    """Forecast each market several months ahead, with prediction intervals."""
    history = (
        read_text_csv(spark, args.history)
        if args.merged
        else _read_indicator_history(spark, args)
    )
    outlook = forecast_retail_sales(
        history, args.model, args.horizon, report_dir=args.output
    )
    write_csv(outlook, f"{args.output}/retail_outlook")


@_register_command("backtest", "history releases model month output")
def _backtest(spark: SparkSession, args: Arguments) -> None:
    """Replay the forecasts from a month on with only the figures that were published by then."""
    releases = read_parquet(spark, args.releases, "indicator_releases")
    run_point_in_time_backtest(
        _read_indicator_history(spark, args),
        releases,
        args.model,
        args.output,
        args.month,
    )


@_register_command(
    "monitor", "log cutoff output max-rmse-ratio max-bias-t max-miss-rate"
)
def _monitor(spark: SparkSession, args: Arguments) -> None:
    """Check the deployed retail models, and list those that need retraining."""
    thresholds = AlertThresholds(
        args.max_rmse_ratio, args.max_bias_t, args.max_miss_rate
    )
    forecast_log = read_parquet(spark, args.log, "forecast_log")
    run_model_monitoring(forecast_log, args.cutoff, args.output, thresholds)


@_register_command("retrain", "history quarter model-dir recipe")
def _retrain(spark: SparkSession, args: Arguments) -> None:
    """Retrain the retail model, promote it if it is better, and print the deployed model's path."""
    recipe = RECIPES[args.recipe]
    retraining.retrain_quarter(
        _read_indicator_history(spark, args), args.quarter, args.model_dir, recipe
    )
    print(retraining.deployed_model_path(spark, args.model_dir))


@_register_command("roll-back", "model-dir")
def _roll_back(spark: SparkSession, args: Arguments) -> None:
    """Deploy the previous retail model again, and print its path."""
    retraining.roll_back(spark, args.model_dir)
    print(retraining.deployed_model_path(spark, args.model_dir))


@_register_command("follow", "source inbox output interval")
def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current from the files that arrive in an inbox."""
    _STREAMS[args.source](
        spark, args.inbox, args.output, args.interval
    ).awaitTermination()


@_register_command("follow-requests", "inbox output model interval")
def _stream_requests(spark: SparkSession, args: Arguments) -> None:
    """Answer prediction requests as they arrive in an inbox."""
    follow_requests(
        spark, args.inbox, args.output, args.model, args.interval
    ).awaitTermination()


@_register_command("query", "name data-dir output?")
def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query, and save its result as Parquet or else show its first rows."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        replace_table(result, args.output)
    else:
        result.show()


def _split(args: Arguments) -> TimeSplit:
    return TimeSplit(args.train_end, args.test_start)


def _read_indicator_history(spark: SparkSession, args: Arguments) -> DataFrame:
    history_store = StoredHistory(spark, args.history)
    if history_store.is_initialized():
        return history_store.read()
    return read_parquet(spark, args.history, "indicator_history")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered subcommands and their options."""
    parser = argparse.ArgumentParser(
        "tallycast", description="Monthly forecasting on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--log-level", default="INFO", type=str.upper)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            flag = option.removesuffix("?")
            required = flag == option and "default" not in _OPTIONS[flag]
            subparser.add_argument(f"--{flag}", required=required, **_OPTIONS[flag])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallycast").setLevel(args.log_level)
    try:
        with scratch_scope():
            args.run(build_session(args.master), args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"tallycast: {error}", file=sys.stderr)
        return 1
    return 0
