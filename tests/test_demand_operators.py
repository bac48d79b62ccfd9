"""Test demand totals, panels, features, splits and accuracy on handwritten and generated data."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallycast.functions.months import shift_month
from tallycast.operators import calendars
from tallycast.operators.demand_features import (
    FEATURES,
    add_model_features,
    add_rolling_features,
    feature_names,
    build_next_month_features,
)
from tallycast.operators.panel import (
    TOTALS_SCHEMA,
    MonthSpan,
    densify_panel,
    estimate_distinct_customers,
    summarize_fulfilment,
    get_month_span,
    aggregate_monthly_totals,
)
from tallycast.operators.splits import TimeSplit, describe_splits, build_expanding_folds
from tallycast.operators.transactions import clean_lines
from tests.outputs import collect_sorted_tuples

LINE_SCHEMA = "product_id string, customer string, shipped timestamp_ntz, ordered_qty double, ship_qty double"
JANUARY, FEBRUARY, MARCH, APRIL = (date(2019, month, 1) for month in range(1, 5))


@pytest.fixture
def transactions(frame):
    rows = [
        (" A ", "c1", datetime(2019, 1, 5), 4, 4),
        ("A", "c2", datetime(2019, 1, 20), 6, 5),
        ("A", "c1", datetime(2019, 3, 2), 20, 20),
        ("A", "c1", None, 99, 99),
        ("A", "c1", datetime(2019, 4, 10), 3, 3),
        ("A", "c1", datetime(2019, 4, 10), 3, 3),
        ("B", "c3", datetime(2019, 3, 15), None, 2),
        ("B", None, datetime(2019, 4, 30), 8, 8),
    ]
    return clean_lines(frame(rows, LINE_SCHEMA))


def test_rolling_window_includes_first_month_zero_lag(transactions):
    panel_df = add_rolling_features(
        densify_panel(aggregate_monthly_totals(transactions)), [3]
    )
    rows = [
        row[2:] for row in collect_sorted_tuples(panel_df.where("product_id = 'A'"))
    ]
    assert rows == [
        (10, 9, 2, 2, 0, 0, 0),
        (0, 0, 0, 0, 10, 5, 5),
        pytest.approx((20, 20, 1, 1, 0, 3.333333, 4.714045)),
        pytest.approx((6, 6, 2, 1, 20, 10, 8.164966)),
    ]


def test_summarize_fulfilment(transactions):
    assert summarize_fulfilment(transactions).first() == pytest.approx(
        (2 / 7, 2 / 5, 0.991242)
    )


def test_empty_input_returns_empty_tables_and_null_diagnostics(transactions):
    empty_df = transactions.where("product_id = 'none'")
    assert add_model_features(
        densify_panel(aggregate_monthly_totals(empty_df))
    ).isEmpty()
    assert build_next_month_features(aggregate_monthly_totals(empty_df)).isEmpty()
    assert collect_sorted_tuples(summarize_fulfilment(empty_df)) == [(None, None, None)]


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.dictionaries(
        st.tuples(st.sampled_from("AB"), st.integers(0, 15)), st.integers(-5, 50)
    ),
    st.integers(1, 15),
)
def test_features_do_not_leak_future_data(frame, sales, cutoff_offset):
    sales = {("A", 0): 1, ("B", cutoff_offset - 1): 1, ("B", 15): 1, **sales}
    rows = [
        (product, shift_month(JANUARY, offset), qty, qty / 2, 3, 2)
        for (product, offset), qty in sales.items()
    ]
    totals_df = frame(rows, TOTALS_SCHEMA)
    month = shift_month(JANUARY, cutoff_offset)
    panel_pdf = (
        add_model_features(densify_panel(totals_df)).orderBy("product_id").toPandas()
    )
    assert len(panel_pdf) == 2 * 16 and panel_pdf.ordered_qty.sum() == sum(
        sales.values()
    )
    point_in_time_df = build_next_month_features(
        totals_df.where(F.col("month") < month)
    ).orderBy("product_id")
    expected = panel_pdf[panel_pdf.month == month][list(FEATURES)].to_numpy()
    assert point_in_time_df.toPandas()[list(FEATURES)].to_numpy() == pytest.approx(
        expected
    )


def test_windows_determine_feature_names_and_are_validated(transactions):
    panel_df = densify_panel(aggregate_monthly_totals(transactions))
    added_columns = set(add_model_features(panel_df, [2]).columns) - set(
        panel_df.columns
    )
    assert added_columns == set(feature_names([2]))
    with pytest.raises(ValueError, match="Windows"):
        add_rolling_features(panel_df, [0])


def test_month_span_enforces_max_months(transactions):
    assert get_month_span(transactions, max_months=4) == MonthSpan(JANUARY, APRIL)
    with pytest.raises(ValueError, match="more than the allowed 3"):
        get_month_span(transactions, max_months=3)


def test_distinct_customer_estimates_are_accurate_and_ignore_duplicates_and_order(
    spark,
):
    cardinalities = [1, 50, 3_000, 40_000]
    lines_df = spark.range(max(cardinalities)).select(
        F.explode(F.lit(cardinalities)).alias("product_id"),
        F.lit(JANUARY).alias("month"),
        F.col("id").cast("string").alias("customer"),
    )
    lines_df = lines_df.where(F.col("customer").cast("int") < F.col("product_id"))
    baseline = collect_sorted_tuples(
        estimate_distinct_customers(lines_df), "product_id", "approx_customers"
    )
    assert [estimate for _, estimate in baseline] == pytest.approx(
        cardinalities, rel=0.05
    )
    with_duplicates_df = estimate_distinct_customers(
        lines_df.union(lines_df).repartition(3)
    )
    assert (
        collect_sorted_tuples(with_duplicates_df, "product_id", "approx_customers")
        == baseline
    )


def test_describe_splits_reports_zeros_for_empty_split(transactions):
    totals_df = aggregate_monthly_totals(transactions).withColumn(
        "n_rows", F.col("n_lines")
    )
    assert collect_sorted_tuples(
        describe_splits({"lines": totals_df}, TimeSplit())
    ) == [
        ("lines", "all", 7, 2, 3, JANUARY, APRIL, 44),
        ("lines", "test", 0, 0, 0, None, None, 0),
        ("lines", "train", 7, 2, 3, JANUARY, APRIL, 44),
    ]


def test_expanding_folds_end_at_last_month(frame):
    months_df = frame(
        [(shift_month(JANUARY, offset),) for offset in range(14)], "month date"
    )
    folds = build_expanding_folds(months_df, "month")
    assert [(fold.valid_start.month, fold.valid_end.month) for fold in folds] == [
        (5, 6),
        (7, 8),
        (9, 10),
        (11, 12),
        (1, 2),
    ]
    with pytest.raises(ValueError, match="need 6 months"):
        build_expanding_folds(months_df.limit(5), "month")


def test_calendar_joins_do_not_add_rows_or_leak_future_data(frame):
    keys = [("A", JANUARY), ("A", FEBRUARY), ("B", JANUARY)]
    panel_df = frame(keys, "product_id string, month date")
    readings = [
        (date(2019, 1, 1), 2, 1),
        (date(2019, 1, 2), 4, float("nan")),
        (FEBRUARY, 9, 9),
    ]
    holidays = [(JANUARY,), (JANUARY,), (date(2019, 1, 6),), (None,)]
    campaigns = [
        ("A", date(1900, 1, 1), date(2019, 2, 3)),
        ("A", date(2019, 2, 2), date(2019, 2, 5)),
        ("B", date(2019, 1, 9), date(2019, 1, 8)),
        ("B", None, MARCH),
    ]
    weather_df = frame(readings, "day date, temperature double, precipitation double")
    panel_df = calendars.add_weather(panel_df, weather_df)
    panel_df = calendars.add_holidays(panel_df, frame(holidays, "day date"))
    campaigns = frame(campaigns, "product_id string, first_day date, last_day date")
    assert collect_sorted_tuples(
        calendars.add_campaigns(panel_df, campaigns, MonthSpan(JANUARY, FEBRUARY))
    ) == [
        ("A", JANUARY, None, None, 2, 1, 31),
        ("A", FEBRUARY, 3, 1, 0, 0, 5),
        ("B", JANUARY, None, None, 2, 1, 0),
    ]
