"""Tests for streaming job recovery across failures and restarts, using synthetic input files."""

import json
from datetime import date, datetime

import pytest

from tallycast.operators.demand_features import FEATURES
from tallycast.queries import inputs
from tallycast.sources.tables import SCHEMAS
from tallycast.storage import filesystem
from tallycast.storage.workspace import ensure_checkpoint_dir
from tallycast.streaming import workbooks
from tallycast.streaming.aggregates import (
    accuracy_table,
    follow_forecast_log,
    follow_order_lines,
    follow_releases,
    revisions_table,
    totals_table,
)
from tallycast.streaming.requests import follow_requests, read_responses
from tests.faults import stopped_at
from tests.outputs import collect_sorted_tuples
from tests.xlsx_builder import build_workbook

JANUARY = date(2019, 1, 1)
NOON = datetime(2019, 1, 5, 12)
HOT_KEY_ROWS = {
    "order_lines": (follow_order_lines, ("A", "c", NOON, 1, 1, None, NOON)),
    "indicator_releases": (follow_releases, (1, 1, "gdp", JANUARY, 5, NOON)),
    "forecast_log": (follow_forecast_log, (1, "m", JANUARY, 1, 1, 0, 2)),
    "predict_requests": (follow_requests, ("r", NOON, "[]")),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_totals_resume_after_a_failed_batch(spark, frame, inbox, output):
    def append_orders(customers):
        rows = [
            ("A", c, datetime(2019, 1, 5), 1, 1, None, datetime(2019, 9, 1))
            for c in customers
        ]
        frame(rows, SCHEMAS["order_lines"]).write.mode("append").parquet(str(inbox))

    def run_stream():
        follow_order_lines(spark, str(inbox), output).awaitTermination()
        return collect_sorted_tuples(totals_table(spark, output).read())

    append_orders("xy")
    assert run_stream() == [("A", date(2019, 1, 1), 2, 2, 2, 2)]
    append_orders("yyz")
    with stopped_at(filesystem, "publish"):
        run_stream()
    assert totals_table(spark, output).read().first().n_lines == 2
    assert run_stream() == run_stream() == [("A", date(2019, 1, 1), 5, 5, 5, 3)]


@pytest.mark.parametrize("part", ["/ledger/", "/current_values/"])
def test_revisions_resume_after_a_failed_batch(spark, frame, inbox, output, part):
    def ingest_releases(*release_ids):
        rows = [
            (n, 1, "gdp", JANUARY, 10 * n, datetime(2019, 4, n)) for n in release_ids
        ]
        frame(rows, SCHEMAS["indicator_releases"]).write.mode("append").parquet(
            str(inbox)
        )
        follow_releases(spark, str(inbox), output).awaitTermination()
        return collect_sorted_tuples(
            revisions_table(spark, output).read(), "n_releases", "value", "revision"
        )

    assert ingest_releases(2) == [(1, 20, 0)]
    with stopped_at(filesystem, "publish", part):
        ingest_releases(3, 2, 1)
    assert ingest_releases(3) == [(3, 30, 20)]


def test_accuracy_resumes_after_a_failed_batch(spark, frame, inbox, output):
    def ingest_forecasts(*markets):
        rows = [
            (market, "m", JANUARY, 100, 100 + market, 99 + market, 200)
            for market in markets
        ]
        frame(rows, SCHEMAS["forecast_log"]).write.mode("append").parquet(str(inbox))
        follow_forecast_log(spark, str(inbox), output).awaitTermination()
        return collect_sorted_tuples(
            accuracy_table(spark, output).read(), "n_markets", "mean_error", "n_outside"
        )

    assert ingest_forecasts(1) == [(1, 1, 0)]
    with stopped_at(filesystem, "publish", "/accuracy/"):
        ingest_forecasts(1, 2, 6)
    assert ingest_forecasts(2) == [(3, 3, 2)]


@pytest.mark.parametrize("table", HOT_KEY_ROWS)
def test_duplicates_are_combined_before_any_shuffle(
    spark, frame, inbox, output, odd_dir, table
):
    start_stream, row = HOT_KEY_ROWS[table]
    duplicates_df = frame([row] * 4, SCHEMAS[table]).selectExpr(
        "*", "explode(sequence(1, 25000))"
    )
    duplicates_df.drop("col").write.mode("append").parquet(str(inbox))
    model_args = [inputs.model_path(odd_dir)] * (table == "predict_requests")
    checkpoints_before = filesystem.list_names(
        spark, f"{ensure_checkpoint_dir(spark)}/tallycast"
    )
    query = start_stream(spark, str(inbox), output, *model_args)
    query.awaitTermination()

    jvm_sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stage_ids = [stage_id for job in jobs for stage_id in job.stageIds]
    stages = map(jvm_sc.statusStore().lastStageAttempt, stage_ids)
    assert 0 < max(stage.shuffleWriteRecords() for stage in stages) < 20
    assert not query.lastProgress["stateOperators"]
    assert (
        filesystem.list_names(spark, f"{ensure_checkpoint_dir(spark)}/tallycast")
        == checkpoints_before
    )


def test_uploaded_files_are_ingested_exactly_once(spark, inbox, output):
    header = ["Item", "Name", "Shipped", "Ordered", "Ship Qty"]
    line = ["A", "c", "1/5/2019", 1, 1]
    content = build_workbook({"Sales": [header, line]})
    (inbox / "first.xlsx").write_bytes(content)
    (inbox / "cut off.xlsx").write_bytes(content[:100])
    with stopped_at(filesystem, "publish", "/transactions/"):
        workbooks.follow_workbook_files(spark, str(inbox), output).awaitTermination()

    (inbox / "sent again.xlsx").write_bytes(content)
    workbooks.follow_workbook_files(spark, str(inbox), output).awaitTermination()
    assert workbooks.transactions_table(spark, output).read().count() == 2
    (rejected,) = workbooks.rejections_table(spark, output).read().collect()
    assert (
        rejected.file_name.endswith("cut off.xlsx") and rejected.status == "unreadable"
    )


def test_running_stream_responds_to_each_request_once(
    spark, frame, inbox, output, odd_dir
):
    def append_requests(payloads):
        rows = [
            (request_id, datetime(2020, 1, 1), payload)
            for request_id, payload in payloads.items()
        ]
        requests_df = frame(rows, SCHEMAS["predict_requests"]).coalesce(1)
        requests_df.write.mode("append").parquet(str(inbox))

    valid_payload = json.dumps([dict.fromkeys(FEATURES, 1)])
    with pytest.raises(FileNotFoundError, match="no saved model"):
        follow_requests(spark, str(inbox), output, f"{output}/absent")
    assert read_responses(spark, output).isEmpty()

    query = follow_requests(
        spark, str(inbox), output, inputs.model_path(odd_dir), "0 seconds"
    )
    append_requests({"a": valid_payload, "b": "{"})
    query.processAllAvailable()
    query.stop()
    append_requests({"a": valid_payload, "b": "{", "c": None})
    follow_requests(
        spark, str(inbox), output, inputs.model_path(odd_dir)
    ).awaitTermination()
    actual = collect_sorted_tuples(
        read_responses(spark, output), "request_id", "status"
    )
    assert actual == [("a", "success"), ("b", "error"), ("c", "error")]
