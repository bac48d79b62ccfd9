"""Tests for the shared workspace and for table consistency after interrupted loads."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallycast.plans.running_totals import RunningTotals
from tallycast.plans.stored_history import StoredHistory
from tallycast.session import map_concurrently
from tallycast.sources.tables import SCHEMAS
from tallycast.storage import filesystem
from tallycast.storage.committed_table import CommittedTable
from tallycast.storage.workspace import (
    materialize,
    scratch_scope,
    ensure_checkpoint_dir,
)
from tests.faults import stopped_at
from tests.outputs import collect_sorted_tuples

JANUARY = date(2019, 1, 1)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        ensure_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_scope_removes_only_its_own_files_on_failure(spark):
    def create_scratch_file(_=None):
        return materialize(spark.range(1), "numbers").inputFiles()[0]

    unscoped_file = create_scratch_file()
    with pytest.raises(ZeroDivisionError), scratch_scope():
        scoped_files = [
            create_scratch_file(),
            *map_concurrently(create_scratch_file, [1]),
        ]
        assert all(filesystem.exists(spark, file) for file in scoped_files)
        raise ZeroDivisionError
    assert [
        filesystem.exists(spark, file) for file in (unscoped_file, *scoped_files)
    ] == [True, False, False]


def test_cluster_requires_explicit_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_write_json_overwrites_unless_replace_is_false(spark, tmp_path):
    path = f"{tmp_path}/a folder/record.json"
    filesystem.write_json(spark, path, {"n": 1})
    filesystem.write_json(spark, path, {"day": JANUARY})
    with pytest.raises(Exception, match="already exists"):
        filesystem.write_json(spark, path, {"n": 3}, replace=False)
    assert filesystem.read_json(spark, path) == {"day": "2019-01-01"}


def test_upsert_is_atomic_and_rewrites_only_affected_partitions(spark, frame, tmp_path):
    schema = "year int, key string, value int"
    table = CommittedTable(spark, str(tmp_path), schema, F.col("year"))
    assert table.read().isEmpty()
    initial_rows = [(2018, "a", 1), (2019, "a", 2), (2019, "b", 3)]
    for _ in range(2):
        table.append(frame(initial_rows, schema), "first")
    snapshot_df = table.read()
    updates_df = frame([(2019, "b", 4), (2020, "c", 5)], schema)

    with stopped_at(filesystem, "publish"):
        table.upsert(updates_df, ["year", "key"])
    assert collect_sorted_tuples(table.read()) == initial_rows

    table.upsert(updates_df, ["year", "key"])
    assert collect_sorted_tuples(table.read()) == [
        *initial_rows[:2],
        (2019, "b", 4),
        (2020, "c", 5),
    ]
    assert collect_sorted_tuples(snapshot_df) == initial_rows
    assert sorted(folder[-4:] for folder in table.superseded_folders()) == [
        "2019",
        "2019",
        "2020",
    ]


@pytest.mark.parametrize("part", ["/ledger/", "/totals/"])
def test_interrupted_or_replayed_batch_is_counted_exactly_once(
    spark, frame, tmp_path, part
):
    def make_batch(customers, month):
        shipped = datetime(2019, 1, 5)
        loaded_at = datetime(2019, month, 1)
        rows = [
            ("A", customer, shipped, 1, 2, None, loaded_at) for customer in customers
        ]
        return frame(rows, SCHEMAS["order_lines"])

    totals = RunningTotals(spark, str(tmp_path))
    totals.apply(make_batch("xy", 2), "first")
    with stopped_at(filesystem, "publish", part):
        totals.apply(make_batch("yzz", 8), "late")
    assert collect_sorted_tuples(totals.read()) == [
        ("A", JANUARY, 2, 4, 2, 2, datetime(2019, 2, 1))
    ]
    for _ in range(2):
        totals.apply(make_batch("yzz", 8), "late")
        assert collect_sorted_tuples(totals.read()) == [
            ("A", JANUARY, 5, 10, 5, 3, datetime(2019, 8, 1))
        ]


def test_older_release_does_not_overwrite_newer_release(spark, frame, tmp_path):
    def make_releases(value, month):
        rows = [
            (value + m, m, "gdp", JANUARY, value, datetime(2019, month, 1))
            for m in (1, 2)
        ]
        return frame(rows, SCHEMAS["indicator_releases"])

    stored_history = StoredHistory(spark, str(tmp_path))
    with pytest.raises(ValueError, match="Store the history"):
        stored_history.apply(make_releases(10, 6))
    initial_rows = [(1, "gdp", JANUARY, 1), (3, "gdp", JANUARY, float("nan"))]
    stored_history.initialize(frame(initial_rows, SCHEMAS["indicator_history"]))
    for releases_df in (
        make_releases(10, 6),
        make_releases(20, 5),
        make_releases(10, 6),
    ):
        stored_history.apply(releases_df)
        actual = collect_sorted_tuples(
            stored_history.read(), "market_id", "value", "change"
        )
        assert actual == [(1, 10, "updated"), (2, 10, "inserted"), (3, None, "kept")]
