"""Boundary-condition tests on synthetic rows with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from tallycast.functions.months import shift_month
from tallycast.models.market_lines import cross_validate_market_regressions
from tallycast.operators import monitoring
from tallycast.operators.demand_features import find_demand_outliers
from tallycast.operators.indicator_features import add_exponential_averages
from tallycast.operators.releases import (
    get_releases_as_of_forecasts,
    review_reporting_lags,
)
from tallycast.operators.seasonality import decompose_sales
from tallycast.sources.tables import SCHEMAS
from tests.outputs import collect_sorted_tuples

LOG = SCHEMAS["forecast_log"]
SALES = "market_id bigint, date date, retail_sales double"


def month(month_number: int) -> date:
    return shift_month(date(2019, 1, 1), month_number - 1)


def test_drift_ignores_exact_20_percent_increase_and_resets_after_gap(frame):
    errors = {1: 5, 2: 6, 3: 8, 4: 10, 6: 50, 7: 100}
    log_df = frame(
        [(1, "m", month(n), 100, 100 + e, None, None) for n, e in errors.items()], LOG
    )
    drift_rows = collect_sorted_tuples(
        monitoring.detect_accuracy_drift(log_df, months=1),
        "rolling_rmse",
        "rise",
        "retrain",
    )
    assert [rmse for rmse, increased, _ in drift_rows if increased] == [8, 10, 100]
    assert [rmse for rmse, _, retrain in drift_rows if retrain] == [10]
    rolling_rows = collect_sorted_tuples(
        monitoring.detect_accuracy_drift(log_df), "month", "n_rows", "rolling_rmse"
    )
    assert rolling_rows[4] == (month(6), 2, pytest.approx(1300**0.5))


def test_interval_coverage_allows_10_percent_misses_with_inclusive_bounds(frame):
    actuals = {"tenth": [0, 1, 2, *[1.5] * 7], "ninth": [3, *[1] * 8]}
    rows = [
        (1, m, month(n), a, None, 1, 2)
        for m in actuals
        for n, a in enumerate(actuals[m])
    ]
    coverage_df = monitoring.compute_interval_coverage(frame(rows + rows[:1], LOG))
    expected = [("ninth", 1, True), ("tenth", 1, False)]
    assert (
        collect_sorted_tuples(coverage_df, "model", "n_outside", "degraded") == expected
    )


def test_rank_models_uses_common_months_and_breaks_ties_by_name(frame):
    errors = {"b": [3, -4, 900], "a": [4, 3], "c": [0, 6]}
    rows = [
        (1, model, month(month_number), 10, 10 + error, None, None)
        for model in errors
        for month_number, error in enumerate(errors[model])
    ]
    ranking = collect_sorted_tuples(
        monitoring.rank_models(frame(rows, LOG)), "position", "model", "n_months", "mae"
    )
    assert ranking == [(1, "a", 2, 3.5), (2, "b", 2, 3.5), (3, "c", 2, 3)]


def test_release_cutoff_includes_midnight_on_the_15th(frame):
    cutoff = datetime(2019, 3, 15)
    rows = [
        (1, 1, "retail_sales", month(1), 10, cutoff),
        (2, 1, "retail_sales", month(2), 20, cutoff.replace(microsecond=1)),
        (3, 1, "retail_sales", month(1), 11, datetime(2019, 4, 1)),
        (4, 1, "retail_sales", month(4), 40, datetime(2019, 5, 14)),
    ]
    as_of_df = get_releases_as_of_forecasts(
        frame(rows, SCHEMAS["indicator_releases"]), month(2), month(6)
    )
    assert collect_sorted_tuples(as_of_df, "value", "age_months") == [
        (10, 2),
        (20, 2),
        (40, 1),
        (40, 2),
    ]
    assert collect_sorted_tuples(review_reporting_lags(as_of_df)) == [
        ("retail_sales", 1, 4, 0.25, 2)
    ]
    assert (
        review_reporting_lags(as_of_df, required_share=0.25).first().observed_lag == 1
    )


def test_exponential_average_lags_one_observation_and_skips_gaps(frame):
    sales_df = frame(
        [(1, month(n), value) for n, value in {1: 8, 2: 4, 9: 10, 10: 99}.items()],
        SALES,
    )
    result_df = add_exponential_averages(
        sales_df, ["market_id"], "date", "retail_sales", [3, 7]
    )
    assert [row[3:] for row in collect_sorted_tuples(result_df)] == [
        (None, None),
        (8, 8),
        (6, 7),
        (8, 7.75),
    ]


def test_demand_at_exactly_three_standard_deviations_is_not_an_outlier(frame):
    series = {
        "edge": [*[4, 6] * 6, 8],
        "drop": [*[4, 6] * 6, 1],
        "flat": [*[5] * 12, 99],
    }
    series["young"] = [6, *[4, 6] * 5, 99]
    rows = [
        (product_id, month(n), qty)
        for product_id in series
        for n, qty in enumerate(series[product_id])
    ]
    outliers_df = find_demand_outliers(
        frame(rows, "product_id string, month date, ordered_qty double")
    )
    ((product_id, outlier_month, *stats),) = outliers_df.collect()
    assert (product_id, outlier_month, stats) == (
        "drop",
        month(12),
        pytest.approx([1, 5, 1, -4]),
    )


def test_spike_in_last_month_affects_only_last_fold(frame):
    rows = [(1, month(n), 10 + n + 8 * (n == 24)) for n in range(25)]
    folds_df = cross_validate_market_regressions(
        frame(rows + [(2, *row[1:]) for row in rows[:24]], SALES)
    )
    assert collect_sorted_tuples(
        folds_df, "market_id", "scheme", "fold", "train_rows", "valid_start", "rmse"
    ) == [
        (
            1,
            scheme,
            k,
            4 * k if scheme == "expanding" else 4,
            month(4 * k + 1),
            4 * (k == 5),
        )
        for scheme in ("expanding", "rolling")
        for k in range(1, 6)
    ]


def test_decomposition_recovers_linear_trend_and_fixed_seasonality(frame):
    seasonality = [6, -6, 0, 0, 3, -3, 0, 0, 0, 1, 1, -2]
    rows = [(1, month(n + 1), 100 + 2 * n + seasonality[n % 12]) for n in range(24)]
    decomposed_df = decompose_sales(
        frame(rows + [(2, *row[1:]) for row in rows[:23]], SALES)
    )
    full_series, short_series = (
        decomposed_df.filter(f"market_id = {m}").orderBy("date").collect()
        for m in (1, 2)
    )
    assert [row.trend for row in full_series] == [
        *[None] * 6,
        *range(112, 136, 2),
        *[None] * 6,
    ]
    assert [row.seasonal for row in full_series] == seasonality * 2
    assert {row.remainder for row in full_series} == {0, None}
    assert {row.seasonal for row in short_series} == {None}
