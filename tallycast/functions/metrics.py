"""Forecast accuracy metrics as aggregate expressions over actual and forecast columns.

Each is built from sums and counts, so Spark applies map-side partial aggregation and a large group
shuffles no more data than a small one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bound for the denominators of relative metrics. A forecast for a product with zero demand
# therefore gets a very large WAPE instead of null.
EPSILON = 1e-9
# A retail forecast meets the accuracy target above this R-squared and below this MAPE.
TARGET_R2 = 0.90
TARGET_MAPE = 5.0


def mae(actual: Column, forecast: Column) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(forecast - actual))


def mse(actual: Column, forecast: Column) -> Column:
    """Mean squared error."""
    error = forecast - actual
    return F.avg(error * error)


def rmse(actual: Column, forecast: Column) -> Column:
    """Root mean squared error."""
    return F.sqrt(mse(actual, forecast))


def smape(actual: Column, forecast: Column) -> Column:
    """Symmetric mean absolute percentage error, as a fraction from 0 to 2."""
    denominator = F.greatest((F.abs(actual) + F.abs(forecast)) / 2, F.lit(EPSILON))
    return F.avg(F.abs(forecast - actual) / denominator)


def wape(actual: Column, forecast: Column) -> Column:
    """Weighted absolute percentage error: total absolute error as a fraction of actual volume."""
    return F.sum(F.abs(forecast - actual)) / _total_abs_volume(actual)


def bias_ratio(actual: Column, forecast: Column) -> Column:
    """Signed error relative to the actual volume; positive means over-forecasting."""
    return F.sum(forecast - actual) / _total_abs_volume(actual)


def mape(actual: Column, forecast: Column) -> Column:
    """Mean absolute percentage error over the non-zero actuals, in percent."""
    return F.avg(100 * F.abs(F.try_divide(forecast - actual, actual)))


def r2(actual: Column, forecast: Column) -> Column:
    """R-squared; null for fewer than two rows. Constant actuals give 1 if matched, else 0."""
    return (
        F.when(F.count(actual) < 2, None)
        .when(
            F.min(actual) == F.max(actual),
            F.bool_and(forecast == actual).cast("double"),
        )
        .otherwise(1 - F.try_divide(mse(actual, forecast), F.var_pop(actual)))
    )


def demand_metrics(actual: Column, forecast: Column) -> list[Column]:
    """Return the totals and error metrics included in every demand report."""
    return [
        F.sum(actual).alias("actual_total"),
        F.sum(forecast).alias("pred_total"),
        mae(actual, forecast).alias("mae"),
        rmse(actual, forecast).alias("rmse"),
        smape(actual, forecast).alias("smape"),
        wape(actual, forecast).alias("wape"),
        bias_ratio(actual, forecast).alias("bias_ratio"),
    ]


def retail_metrics(actual: Column, forecast: Column) -> list[Column]:
    """Return the error metrics included in every retail sales report."""
    return [
        mae(actual, forecast).alias("mae"),
        rmse(actual, forecast).alias("rmse"),
        mape(actual, forecast).alias("mape"),
        r2(actual, forecast).alias("r2"),
    ]


def meets_target(r_squared: Column, percentage_error: Column) -> Column:
    """Check whether a retail forecast meets both targets; false if either metric is null."""
    return F.coalesce(
        (r_squared > TARGET_R2) & (percentage_error < TARGET_MAPE), F.lit(False)
    )


def _total_abs_volume(actual: Column) -> Column:
    return F.greatest(F.sum(F.abs(actual)), F.lit(EPSILON))
