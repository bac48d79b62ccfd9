"""Tests for CSV I/O, exports, headers, indicator files and requests, using synthetic input."""

import json
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallycast.sources import indicator_files
from tallycast.sources.csv_files import read_csv, write_csv
from tallycast.sources.exports import read_sales_exports
from tallycast.sources.headers import normalize_header, normalized_headers
from tallycast.sources.requests import parse_payloads
from tallycast.sources.sheets import find_rejected_sheets
from tallycast.sources.tables import SCHEMAS
from tests.odd_tables import EDGE_CASE_IDS
from tests.outputs import read_csv_rows, collect_sorted_tuples


@pytest.mark.parametrize("gzip", [False, True])
def test_csv_round_trips_and_overwrites_previous_output(spark, frame, tmp_path, gzip):
    schema = "id string, moment timestamp_ntz, value double"
    timestamp = datetime(2018, 11, 4, 0, 30, 0, 1)
    ids = [*EDGE_CASE_IDS, '"', '""', "\0", "x" * 9000]
    df = frame([(text, timestamp, 0.1 + 0.2) for text in ids], schema)
    write_csv(df.union(df), str(tmp_path))
    assert write_csv(df, str(tmp_path), gzip=gzip) == df.count()
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path), schema)
    ) == collect_sorted_tuples(df)


def test_large_csv_is_split_into_partitions_unless_multiline(spark, tmp_path):
    path = tmp_path / "large.csv"
    path.write_text("id,n\n" + '"a ""b"", c",1\n' * 700_000)
    df = read_csv(spark, str(path), "id string, n int")
    assert df.rdd.getNumPartitions() > 1
    assert collect_sorted_tuples(df.groupBy("id").sum("n")) == [('a "b", c', 700_000)]
    assert (
        read_csv(spark, str(path), "id string", multiline=True).rdd.getNumPartitions()
        == 1
    )


def test_single_line_ids_round_trip_with_multiline_disabled(spark, frame, tmp_path):
    ids = [
        text
        for text in [*EDGE_CASE_IDS, '"', "id"]
        if not set(text or "") & set("\r\n")
    ]
    df = frame([(text, 1) for text in ids], "id string, n int")
    write_csv(df, str(tmp_path))
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path), df.schema, multiline=False)
    ) == collect_sorted_tuples(df)


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_ordered_csv_is_sorted_across_part_files(spark, tmp_path):
    assert (
        write_csv(spark.range(500).repartition(7), str(tmp_path), [F.desc("id")]) == 500
    )
    assert [int(row["id"]) for row in read_csv_rows(tmp_path)] == list(
        range(499, -1, -1)
    )


def test_empty_dataframe_round_trips_through_csv(spark, tmp_path):
    empty_df = spark.range(9).groupBy("id").count().filter("count > 1")
    assert write_csv(empty_df, str(tmp_path), ["id"]) == 0
    assert read_csv(spark, str(tmp_path), "id bigint").isEmpty()


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "foreign.csv"
    path.write_bytes(b"extra,n,id\r\nx,2,007\r\n")
    assert collect_sorted_tuples(read_csv(spark, str(path), "id string, n int")) == [
        ("007", 2)
    ]
    with pytest.raises(ValueError, match="lacks the columns.*month"):
        read_csv(spark, str(path), "id string, month date")
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_csv(spark, str(tmp_path / "absent.csv"), "id string")


def test_exports_with_different_headers_are_unioned(spark, tmp_path):
    files = {
        "a.csv": "SKU,Item,Name,Shipped,Ordered,Ship Qty,No.\nx, A ,c1,1/5/2019,4,5d,1\n",
        "b.csv": "qty_ship,qty_ord,ship_date,bill_to,product\n2,3,2019-02-01,,007\n1,1,soon,c,B\n",
        "c.csv": "Item No.,Name,Shipped,Ordered,Ship Qty\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    first_path, second_path, invalid_path = (str(tmp_path / name) for name in files)
    assert collect_sorted_tuples(
        read_sales_exports(spark, [first_path, second_path])
    ) == [
        ("007", "nan", datetime(2019, 2, 1), 3.0, 2.0, date(2019, 2, 1)),
        ("A", "c1", datetime(2019, 1, 5), 4.0, 0.0, date(2019, 1, 1)),
    ]
    with pytest.raises(ValueError, match=r"c\.csv lacks.*product_id.*item_no\."):
        read_sales_exports(spark, [invalid_path])


def test_exports_with_same_header_share_scan_and_accept_extra_date_formats(
    spark, tmp_path
):
    dates = [
        "2018-11-04 00:30",
        "2019/01/05",
        "05-Jan-2019",
        "2019-01-05 10:00:00.25",
        "1/6/2019",
    ]
    for index, date_text in enumerate(dates):
        content = f"Item,Name,Shipped,Ordered,Ship Qty\nA,c,{date_text},1,1"
        (tmp_path / f"{index}.csv").write_text(content)
    paths = [str(path) for path in tmp_path.iterdir()]
    default_formats_df = read_sales_exports(spark, paths)
    assert (
        default_formats_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("FileScan")
        == 1
    )
    assert default_formats_df.count() == 1
    extra_formats = ["yyyy-MM-dd HH:mm[:ss.SSS]", "yyyy/MM/dd", "dd-MMM-yyyy"]
    assert [
        row[0]
        for row in collect_sorted_tuples(
            read_sales_exports(spark, paths, extra_formats), "shipped_dt"
        )
    ] == [
        datetime(2018, 11, 4, 0, 30),
        *[datetime(2019, 1, 5)] * 2,
        datetime(2019, 1, 5, 10, 0, 0, 250_000),
        datetime(2019, 1, 6),
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.none() | st.text("aZ\u00c4_. \t\n \u3000", max_size=8), min_size=40))
def test_header_normalization_matches_between_python_and_spark(frame, headers):
    df = frame([(headers,)], "cells array<string>")
    actual = df.select(normalized_headers(F.col("cells"))).first()[0]
    assert actual == [normalize_header(header) for header in headers]


def test_double_underscores_are_replaced_in_one_pass():
    assert normalize_header(" A___b \n c. ") == "a__b_c."


def test_rejected_sheets_report_missing_and_available_columns(frame):
    rows = [
        (1, 5, ["Item", "Name", "Shipped", "Qty"]),
        (1, 9, ["A", "c", "2019-01-01", "1"]),
    ]
    assert collect_sorted_tuples(
        find_rejected_sheets(frame(rows, SCHEMAS["sheet_rows"]))
    ) == [(1, ["ordered_qty", "ship_qty"], ["item", "name", "shipped", "qty"])]


def test_indicator_folder_loads_valid_files_and_reports_rejection_reasons(
    spark, tmp_path
):
    files = {
        "m7/gdp.csv": "\ufeffobservation_date,GDP\r\n2019-01-01,1.5\r\n\r\n2019-04-01,.\r\n",
        "m7/retail_sales.csv": "observation_date,x\n2019-01-01,1\n2019-02-30,2\n",
        "m8/gdp.csv": "observation_date,x\n\n\n2019-01-01,1,2\n",
        "m8/retail_sales.csv": "DATE,x\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    files_df = indicator_files.scan_indicator_folder(spark, str(tmp_path))
    assert collect_sorted_tuples(indicator_files.load_observations(files_df)) == [
        (7, "gdp", 2, date(2019, 1, 1), 1.5),
        (7, "gdp", 4, date(2019, 4, 1), None),
    ]
    assert collect_sorted_tuples(
        indicator_files.rejected_files(files_df), "market_id", "reason"
    ) == [
        (7, "line 3 has no real yyyy-MM-dd date"),
        (8, "line 1 is not a header of observation_date and one more column"),
        (8, "line 4 does not have two fields"),
    ]


def test_indicator_folders_must_map_to_distinct_market_ids(spark, tmp_path):
    for folder, value in {"north": 100, "south east": 900}.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "gdp.csv").write_text(
            f"observation_date,x\n2019-01-01,{value}\n"
        )
    with pytest.raises(
        ValueError, match="north and .*south east would both be market 0"
    ):
        indicator_files.scan_indicator_folder(spark, str(tmp_path))
    market_id_by_folder = {"north": 1, "south east": 2}
    files_df = indicator_files.scan_indicator_folder(
        spark, str(tmp_path), market_id_by_folder
    )
    single_file_df = indicator_files.scan_indicator_file(
        spark, f"{tmp_path}/north/gdp.csv", "permits", 5
    )
    observations_df = indicator_files.load_observations(files_df.union(single_file_df))
    assert collect_sorted_tuples(
        observations_df, "market_id", "indicator", "value"
    ) == [
        (1, "gdp", 100),
        (2, "gdp", 900),
        (5, "permits", 100),
    ]


def _parse(frame, payloads):
    requests_df = frame(list(enumerate(payloads)), "request_id int, payload string")
    return parse_payloads(requests_df, ["a", "b"]).orderBy("request_id").collect()


def test_record_and_columnar_payloads_parse_to_same_values(frame):
    records = [{"b": 2, "note": {"x": []}, "a": 1}, {"a": -0.5, "b": 2.5e16}]
    columns = {"note": "ignored", "a": [1, -0.5], "b": [2, 2.5e16]}
    parsed_rows = _parse(
        frame, [json.dumps(records), f"\n {json.dumps(columns, indent=2)}\n"]
    )
    for row in parsed_rows:
        assert row["values"] == [[1, -0.5], [2, 2.5e16]] and row.problem is None


def test_payload_parsing_tolerates_duplicate_json_keys(frame):
    payloads = [
        '[{"a": 1, "meta": {"k": 1, "k": 2, "a": "x", "a": []}, "b": 2.5}]',
        ' {"x\\":": 1, "x\\":" : "\\\\", "a": [1], "b": [2.5]}',
        '[{"a": "early", "a": 1, "b": 25e-1}]',
    ]
    assert [row["values"] for row in _parse(frame, payloads)] == [[[1], [2.5]]] * 3


def test_invalid_payloads_report_validation_errors(frame):
    valid_record = '{"a": 1, "b": 2}'
    expected_errors = {
        None: "not well-formed",
        f"[{valid_record}": "not well-formed",
        f"[{valid_record}] trailing": "not well-formed",
        f"[{valid_record}], 7]": "not well-formed",
        "[{'a': 1, 'b': 2}]": "not well-formed",
        '[{"a": NaN, "b": 2}]': "not well-formed",
        '[{"k": 1, "k": 2, "a": 1, "b": 2}] trailing': "not well-formed",
        '[{"k": 1, "k": 2, "a": "1", "b": 2}]': "not a finite number: a",
        '[{"k": 1, "k": 2, "a": 1, "b": 2}, 3]': "",
        "42": "neither",
        json.dumps(f"[{valid_record}]"): "neither",
        "[]": "no records",
        '{"a": [], "b": []}': "no records",
        valid_record: "as a list",
        '{"a": [1], "b": [1, 2]}': "differ in length",
        f'[{valid_record}, {{"a": 1, "B": 2}}]': "absent features: b",
        f"[{valid_record}, 3]": "absent features: a, b",
        '[{"a": "1", "b": 2}]': "not a finite number: a",
        '[{"a": null, "b": true}]': "not a finite number: a, b",
        '{"a": [1e999], "b": [[2]]}': "not a finite number: a, b",
    }
    for row, (payload, error) in zip(
        _parse(frame, expected_errors), expected_errors.items(), strict=True
    ):
        assert row["values"] is None and error in row.problem, payload
