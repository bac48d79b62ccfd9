"""Statistical expressions that return null when undefined, instead of NaN or a division error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences within this tolerance are treated as floating-point error.
FLOAT_TOLERANCE = 1e-9


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``FLOAT_TOLERANCE`` of zero with exactly 0."""
    return F.when(F.abs(value) <= FLOAT_TOLERANCE, 0.0).otherwise(value)


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Compute the z-score; null if the standard deviation is zero."""
    return F.try_divide(value - mean, stddev)


def exceeds_threshold(score: Column, threshold: float) -> Column:
    """Check whether the absolute score exceeds ``threshold`` by more than ``FLOAT_TOLERANCE``."""
    return F.abs(score) > threshold + FLOAT_TOLERANCE


def growth_rate(current: Column, base: Column) -> Column:
    """Compute the relative change as a fraction; null if the base is null or zero."""
    return snap_to_zero(F.try_divide(current, base) - 1)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate the Pearson correlation; null for fewer than two rows or a constant column."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def least_squares_line(x: Column, y: Column) -> tuple[Column, Column]:
    """Return aggregates for the OLS intercept and slope of ``y`` on ``x`` over non-null pairs.

    If ``x`` is constant, the slope is 0 and the intercept is the mean of ``y``.
    """
    slope = F.coalesce(F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x)), F.lit(0.0))
    return F.regr_avgy(y, x) - slope * F.regr_avgx(y, x), slope
