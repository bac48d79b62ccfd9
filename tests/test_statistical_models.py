"""Tests for least squares, collinearity, quantile regression, ARIMA, regimes and lag features."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tallycast.functions.months import shift_month
from tallycast.models import linear
from tallycast.models.arima import arima_forecasts, fit_and_forecast
from tallycast.models.linear import fit_least_squares, fit_quantiles
from tallycast.models.moments import Moments, PrincipalComponents, compute_vif
from tallycast.models.regimes import forecast_by_regime
from tallycast.models.store import save_and_verify
from tallycast.operators.indicators import INDICATORS, Indicator, merged_indicators
from tallycast.operators.lags import Lag, add_lags, audit_lags, resolve_lags
from tallycast.operators.splits import RETAIL_SPLIT
from tallycast.sources.tables import SCHEMAS
from tests.outputs import collect_sorted_tuples

MERGED_SCHEMA = "market_id bigint, date date, " + ", ".join(
    f"{i.name} double" for i in INDICATORS
)
START_DATE = date(2010, 1, 1)


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(0)
    a, b, c = rng.normal(size=(3, 4_000))
    columns = {"a": a + 1e6, "b": a + b, "c": c, "twice_c": 2 * c, "constant": 0.1}
    return pd.DataFrame({**columns, "y": 3 + 2 * a - c + rng.normal(size=4_000)})


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame(table).repartition(5).cache()


def test_moments_are_numerically_stable_for_large_means_and_constants(rows, table):
    moments = Moments.of(rows, list(table))
    assert moments.n_rows == len(table) and "constant" not in moments.varying
    assert moments.comoment / (len(table) - 1) == pytest.approx(
        table.cov().to_numpy(), abs=1e-9
    )


def test_least_squares_is_optimal_despite_collinear_features(rows, table, tmp_path):
    model = fit_least_squares(rows, ["a", "b", "c", "twice_c", "constant"], "y")
    result_pdf = model.predict(rows, "forecast").toPandas()
    design_matrix = np.column_stack(
        [np.ones(len(table)), result_pdf.a - 1e6, result_pdf.b, result_pdf.c]
    )
    expected = design_matrix @ np.linalg.lstsq(design_matrix, result_pdf.y)[0]
    assert result_pdf.forecast.to_numpy() == pytest.approx(expected, abs=1e-7)
    save_and_verify(model, str(tmp_path), rows)
    with pytest.raises(ValueError, match="no training rows"):
        fit_least_squares(rows.where("y > 1e9"), ["a"], "y")


def test_vif_is_undefined_for_constant_and_perfectly_collinear_features(rows):
    vif_stats = compute_vif(Moments.of(rows, ["a", "b", "c", "twice_c", "constant"]))
    assert vif_stats["a"] == pytest.approx((0.5, 2), rel=0.05)
    assert vif_stats["c"] == (pytest.approx(1), None) and vif_stats["constant"] == (
        None,
        None,
    )


def test_pca_scores_are_uncorrelated_with_variances_equal_to_eigenvalues(rows):
    components = PrincipalComponents.of(
        Moments.of(rows, ["twice_c", "a", "b", "c", "constant"])
    )
    scores_pdf = components.scores(rows, []).toPandas()
    assert (
        list(scores_pdf) == ["pc_1", "pc_2", "pc_3"] and components.eigenvalues[3] == 0
    )
    assert scores_pdf.cov().to_numpy() == pytest.approx(
        np.diag(components.eigenvalues[:3]), abs=1e-8
    )


def test_pca_returns_no_components_for_zero_variance(rows):
    components = PrincipalComponents.of(Moments.of(rows.limit(1), ["a", "b"]))
    assert len(components.eigenvalues) == len(components.shares) == 0


def test_quantile_regression_fits_heteroscedastic_data(spark, monkeypatch, caplog):
    rng = np.random.default_rng(1)
    x = rng.uniform(1, 10, 6_000)
    train_df = spark.createDataFrame(
        pd.DataFrame({"x": x, "y": x * rng.uniform(0, 2, 6_000)})
    )
    models = fit_quantiles(train_df, ["x"], "y", [0.05, 0.5, 0.95])
    assert [model.coefficients[0] for model in models] == pytest.approx(
        [0.1, 1, 1.9], abs=0.05
    )
    assert [model.intercept for model in models] == pytest.approx([0, 0, 0], abs=0.15)
    assert all(model.settings["converged"] for model in models)
    monkeypatch.setattr(linear, "_MAX_PASSES", 2)
    assert not fit_quantiles(train_df, ["x"], "y", [0.95])[0].settings["converged"]
    assert "not converged in 2 passes" in caplog.text


@pytest.mark.parametrize(
    ("ar", "ma", "order"), [(0.7, 0, (1, 1, 0)), (0, -0.7, (0, 1, 1))]
)
def test_arima_recovers_simulated_process_with_missing_values(ar, ma, order):
    shocks = np.random.default_rng(2).normal(size=1_200)
    diffs = [0.0]
    for previous_shock, shock in zip(shocks, shocks[1:]):
        diffs.append(0.3 + ar * diffs[-1] + shock + ma * previous_shock)
    series = np.cumsum(diffs)
    series[[100, 101, 500]] = np.nan
    selected_order, forecasts = fit_and_forecast(series, 1_000)
    assert selected_order == order
    assert (series - forecasts)[1_000:] == pytest.approx(shocks[1_000:], abs=0.4)


def test_arima_avoids_lookahead_and_skips_markets_with_short_history(frame):
    sales = np.random.default_rng(3).normal(size=120).cumsum() + 100
    series = {1: sales, 2: [*sales[:113], *[0.0] * 7], 3: [5.0] * 120}
    records = [
        (market_id, shift_month(START_DATE, offset), x)
        for market_id in series
        for offset, x in enumerate(series[market_id])
    ]
    records += [(4, shift_month(START_DATE, offset), 1.0) for offset in range(85, 120)]
    merged_df = frame(records, "market_id bigint, date date, retail_sales double")
    forecasts_pdf = arima_forecasts(merged_df, RETAIL_SPLIT.test_start).toPandas()
    forecasts_pdf = forecasts_pdf.pivot(
        index="date", columns="market_id", values="arima_sales"
    )
    assert list(forecasts_pdf) == [1, 2, 3] and len(forecasts_pdf) == 12
    assert (
        list(forecasts_pdf[1][:6]) == list(forecasts_pdf[2][:6])
        and forecasts_pdf[1].iloc[6] != forecasts_pdf[2].iloc[6]
    )
    assert forecasts_pdf[3].to_numpy() == pytest.approx(5)


def test_regime_model_detects_simulated_recession_and_beats_persistence(frame):
    records, sales, unemployment = [], 100.0, 5.0
    for offset in range(120):
        in_recession = offset % 36 < 12
        sales *= 0.97 if in_recession else 1.02
        unemployment += 0.4 if in_recession else -0.2
        records += [
            (
                market_id,
                shift_month(START_DATE, offset),
                sales,
                1,
                1,
                unemployment,
                sales,
            )
            for market_id in (1, 2)
        ]
    forecasts_pdf = forecast_by_regime(
        frame(records, MERGED_SCHEMA), RETAIL_SPLIT
    ).toPandas()
    recession_pdf = forecasts_pdf[forecasts_pdf.date >= date(2019, 6, 1)]
    assert len(forecasts_pdf) == 24 and set(recession_pdf.regime) == {"recession"}
    assert (recession_pdf.expected_growth < 0).all()
    persistence_error = recession_pdf.retail_sales / 0.97 - recession_pdf.retail_sales
    assert (
        (recession_pdf.predicted_sales - recession_pdf.retail_sales).abs()
        < persistence_error
    ).all()


@pytest.mark.parametrize(
    "periods",
    [
        {"personal_consumption": [1]},
        {"gdp": [2, 3]},
        {"retail_sales": [0]},
        {"rain": [1]},
    ],
)
def test_lags_unavailable_at_forecast_time_are_rejected(periods):
    with pytest.raises(ValueError, match=next(iter(periods))):
        resolve_lags(periods)


def test_custom_indicator_requires_only_a_definition(frame):
    indicators = [
        Indicator("retail_sales", 1, (1,)),
        Indicator("census", 2, (2,), period_months=4),
    ]
    records = [
        (1, "retail_sales", shift_month(START_DATE, offset), offset)
        for offset in range(6)
    ]
    history_df = frame(
        [*records, (1, "census", START_DATE, 9)], SCHEMAS["indicator_history"]
    )
    lagged_df = add_lags(
        merged_indicators(history_df, indicators), resolve_lags(None, indicators)
    )
    assert [row[2:] for row in collect_sorted_tuples(lagged_df)] == [
        (0, 9, None, None),
        (1, 9, 0, None),
        (2, 9, 1, 9),
        (3, 9, 2, 9),
    ]


def test_lag_audit_detects_row_based_lag_across_missing_month(frame):
    months = [shift_month(START_DATE, offset) for offset in (0, 1, 3)]
    records = [
        (1, *row) for row in zip(months, [1, 2, 4], [None, 1, None], [None, 1, 2])
    ]
    df = frame(
        records, "market_id bigint, date date, x double, by_month double, by_row double"
    )
    assert collect_sorted_tuples(
        audit_lags(df, {"by_month": Lag("x", 1), "by_row": Lag("x", 1)})
    ) == [
        (1, "by_month", 3, 0, None, True),
        (1, "by_row", 3, 1, months[2], False),
    ]
