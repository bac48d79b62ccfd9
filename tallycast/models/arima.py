"""A classical ARIMA baseline, fitted separately to each market's retail sales.

Spark groups the merged monthly data by market, and each task fits its markets sequentially. Group
size is bounded by the number of months, so the work scales with the number of markets and is
evenly distributed.
"""

from datetime import date
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.months import month_index
from tallycast.operators.indicator_quality import RECOMMENDED_MONTHS
from tallycast.operators.indicators import TARGET
from tallycast.partitioning import repartition_by_keys

_MAX_P = 2
# Candidate (p, d, q) orders evaluated for each market.
ORDERS = tuple(product(range(_MAX_P + 1), (1, 0), (0, 1)))
# Order of the long autoregression whose residuals approximate the unobserved innovations.
_LONG_AR_ORDER = 6
_SCHEMA = "market_id bigint, date date, p int, d int, q int, arima_sales double"


def arima_forecasts(
    merged: DataFrame, test_start: date, min_months: int = RECOMMENDED_MONTHS
) -> DataFrame:
    """Return one-month-ahead forecasts from ``test_start`` on, for markets with enough history.

    Order selection (by BIC) and parameter estimation use only the months before ``test_start``.
    Missing months are imputed with the model's own forecast.
    """

    def forecast_market(table: pa.Table) -> pa.Table:
        is_test = pc.greater_equal(table["date"], test_start).to_numpy()
        offsets = table["month"].to_numpy() - pc.min(table["month"]).as_py()
        series = np.full(offsets.max() + 1, np.nan)
        series[offsets] = table[TARGET].to_numpy()
        order, forecasts = ORDERS[0], series
        is_test = is_test & ((~is_test).sum() >= min_months)
        if is_test.any():
            order, forecasts = fit_and_forecast(series, offsets[~is_test].max() + 1)
        result = table.select(["market_id", "date"])
        for name, value in zip("pdq", order):
            result = result.append_column(
                name, pa.array(np.full(len(table), value, np.int32))
            )
        return result.append_column("arima_sales", pa.array(forecasts[offsets])).filter(
            is_test
        )

    sales = merged.select(
        "market_id", "date", month_index(F.col("date")).alias("month"), TARGET
    )
    markets = repartition_by_keys(sales, "market_id").groupBy("market_id")
    return markets.applyInArrow(forecast_market, _SCHEMA)


def fit_and_forecast(
    series: np.ndarray, n_train: int
) -> tuple[tuple[int, int, int], np.ndarray]:
    """Return the best order on the first ``n_train`` months and its forecasts for all months."""
    parameters = np.array(
        [_estimate_parameters(series[:n_train], *order) for order in ORDERS]
    )
    forecasts = _one_step_forecasts(series, parameters)
    errors = (series - forecasts)[:, :n_train][:, ~np.isnan(series[:n_train])][
        :, _MAX_P + 1 :
    ]
    n_errors = errors.shape[1]
    variance = np.maximum((errors**2).mean(axis=1), np.finfo(float).eps)
    bic = n_errors * np.log(variance) + np.log(n_errors) * np.array(
        [p + q for p, _, q in ORDERS]
    )
    return ORDERS[bic.argmin()], forecasts[bic.argmin()]


def _estimate_parameters(series: np.ndarray, p: int, d: int, q: int) -> np.ndarray:
    """Estimate the intercept, MA and lagged-level coefficients (Hannan and Rissanen 1982)."""
    differenced = np.diff(series, d)
    regressors = _lagged(differenced, p)
    if q:
        regressors += _lagged(
            _fit_least_squares(differenced, _lagged(differenced, _LONG_AR_ORDER))[1], q
        )
    coefs = _fit_least_squares(differenced, regressors)[0]
    ar_polynomial = [1.0, *-coefs[1 : p + 1]]
    if np.abs(np.roots(ar_polynomial)).max(initial=0) >= 1:
        # A non-stationary fit would diverge over missing months. Fall back to a random walk,
        # which is never selected because this order has a higher BIC penalty.
        return _estimate_parameters(series, 0, 1, 0)
    level_coefs = np.pad(-np.convolve(ar_polynomial, [1.0, -d])[1:], (0, _MAX_P - p))
    # An MA coefficient above 1 in magnitude would let the errors grow without bound.
    return np.array(
        [coefs[0], np.clip(coefs[-1], -0.98, 0.98) if q else 0.0, *level_coefs]
    )


def _one_step_forecasts(series: np.ndarray, parameters: np.ndarray) -> np.ndarray:
    """Compute one-step-ahead forecasts for all candidate models at once, one row per model."""
    state = np.full(parameters.shape, series[0])
    state[:, :2] = 1.0, 0.0
    forecasts = np.empty((len(parameters), len(series)))
    for month, value in enumerate(series):
        forecast = forecasts[:, month] = (parameters * state).sum(axis=1)
        state[:, 3:] = state[:, 2:-1]
        state[:, 2] = forecast if np.isnan(value) else value
        state[:, 1] = state[:, 2] - forecast
    return forecasts


def _lagged(values: np.ndarray, order: int) -> list[np.ndarray]:
    padded = np.concatenate([np.full(order, np.nan), values])
    return [padded[order - lag : -lag] for lag in range(1, order + 1)]


def _fit_least_squares(
    target: np.ndarray, regressors: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit OLS on the complete rows. Return the coefficients (intercept first) and all residuals."""
    design = np.column_stack([np.ones(len(target)), *regressors])
    is_complete = ~np.isnan(design.sum(axis=1) + target)
    coefs = np.linalg.lstsq(design[is_complete], target[is_complete])[0]
    return coefs, target - design @ coefs
