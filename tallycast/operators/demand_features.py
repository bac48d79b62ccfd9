"""Demand model features, computed only from the months preceding each row."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.months import (
    calendar_months_between,
    seasonal_encoding,
    shift_month,
)
from tallycast.functions.stats import (
    FLOAT_TOLERANCE,
    exceeds_threshold,
    snap_to_zero,
    z_score,
)
from tallycast.operators.panel import (
    MEASURES,
    PRODUCT_KEYS,
    MonthSpan,
    densify_panel,
    get_month_span,
)
from tallycast.partitioning import repartition_by_keys

WINDOWS = (3, 6, 12)
LABEL = "ordered_qty"


@dataclass(frozen=True)
class _Measure:
    """A panel column, its feature name prefix, and the rolling statistics to compute for it."""

    column: str
    prefix: str
    statistics: tuple[str, ...]

    @property
    def lag(self) -> str:
        return f"{self.prefix}_lag1"

    def rolling(self, statistic: str, window: int) -> str:
        return f"{self.prefix}_roll_{statistic}_{window}"


_DEMAND = _Measure("ordered_qty", "ordered", ("mean", "std"))
_MEASURES = (
    _DEMAND,
    _Measure("ship_qty", "ship", ("mean",)),
    _Measure("n_customers", "customers", ("mean",)),
    _Measure("n_lines", "lines", ()),
)
_SEASONAL_FEATURES = ("sin_moy", "cos_moy")
_WINDOW_STATISTICS = {"mean": F.avg, "std": F.stddev_pop}
_ARRAY_STATISTICS = {"mean": np.mean, "std": np.std}


def feature_names(windows: Sequence[int] = WINDOWS) -> list[str]:
    """Return the model's feature names in their fixed order (18 with the default windows)."""
    names = []
    for measure in _MEASURES:
        names.append(measure.lag)
        names += [
            measure.rolling(stat, size)
            for stat in measure.statistics
            for size in windows
        ]
    return [*names, *_SEASONAL_FEATURES]


def rolling_feature_names(windows: Sequence[int] = WINDOWS) -> list[str]:
    """Return the names of the columns added by ``add_rolling_features``."""
    rolling_names = [
        _DEMAND.rolling(stat, size) for size in windows for stat in _DEMAND.statistics
    ]
    return [_DEMAND.lag, *rolling_names]


FEATURES = tuple(feature_names())


def add_rolling_features(
    panel_df: DataFrame,
    windows: Sequence[int] = WINDOWS,
    keys: Sequence[str] = PRODUCT_KEYS,
) -> DataFrame:
    """Add lag-1 demand and its rolling means and population standard deviations to a dense panel.

    The lag defaults to 0 in the first month, and the partial windows at the start include that 0.
    """
    return _add_history_features(panel_df, [_DEMAND], windows, keys)


def add_model_features(
    panel_df: DataFrame,
    windows: Sequence[int] = WINDOWS,
    keys: Sequence[str] = PRODUCT_KEYS,
) -> DataFrame:
    """Add any missing model features to a dense panel."""
    missing_measures = [
        measure for measure in _MEASURES if measure.lag not in panel_df.columns
    ]
    seasonal_exprs = dict(zip(_SEASONAL_FEATURES, seasonal_encoding(F.col("month"))))
    return _add_history_features(panel_df, missing_measures, windows, keys).withColumns(
        seasonal_exprs
    )


def find_demand_outliers(
    panel_df: DataFrame,
    months: int = 12,
    z_threshold: float = 3.0,
    keys: Sequence[str] = PRODUCT_KEYS,
) -> DataFrame:
    """Return rows whose absolute z-score exceeds ``z_threshold``.

    Each row is scored against the preceding ``months`` months of its series.
    """
    series_window = Window.partitionBy(*keys).orderBy("month")
    trailing_window = series_window.rowsBetween(-months, -1)
    score = z_score(F.col(LABEL), F.col("expected"), F.col("spread"))
    return (
        panel_df.withColumns(
            {
                "n_earlier": F.row_number().over(series_window) - 1,
                "expected": F.avg(LABEL).over(trailing_window),
                "spread": F.stddev_pop(LABEL).over(trailing_window),
            }
        )
        .filter((F.col("n_earlier") >= months) & exceeds_threshold(score, z_threshold))
        .select(*keys, "month", LABEL, "expected", "spread", score.alias("z_score"))
    )


def build_next_month_features(
    totals_df: DataFrame,
    windows: Sequence[int] = WINDOWS,
    keys: Sequence[str] = PRODUCT_KEYS,
) -> DataFrame:
    """Build each series' features for the month after the last month in ``totals_df``."""
    span = get_month_span(totals_df)
    next_month = shift_month(span.last, 1)
    panel_df = densify_panel(totals_df, keys, MonthSpan(span.first, next_month))
    lookback_df = panel_df.filter(
        F.col("month") >= shift_month(next_month, -max(windows, default=1))
    )
    features_df = add_model_features(lookback_df, windows, keys).filter(
        F.col("month") == next_month
    )
    return features_df.select(*keys, "month", *feature_names(windows))


def collect_recent_history(
    totals_df: DataFrame,
    span: MonthSpan,
    windows: Sequence[int] = WINDOWS,
    keys: Sequence[str] = PRODUCT_KEYS,
) -> DataFrame:
    """Collect the recent months required by ``compute_features_from_history``.

    The result has one row per series and one array column per measure.
    """
    # A short panel's history is padded with one leading 0, matching its first month's lag.
    max_age = min(max(windows, default=1) - 1, span.n_months)
    age = calendar_months_between(F.col("month"), F.lit(span.last))
    entries = F.collect_list(F.when(age <= max_age, F.struct(age, F.struct(*MEASURES))))

    def build_history_array(measure: str) -> Column:
        def get_value(months_ago: Column) -> Column:
            return F.coalesce(
                F.try_element_at("by_age", months_ago)[measure], F.lit(0.0)
            )

        return F.transform(
            F.sequence(F.lit(max_age), F.lit(0), F.lit(-1)), get_value
        ).alias(measure)

    return (
        repartition_by_keys(totals_df, *keys)
        .groupBy(*keys)
        .agg(F.map_from_entries(entries).alias("by_age"))
        .select(*keys, *[build_history_array(measure) for measure in MEASURES])
    )


def compute_features_from_history(
    history: Mapping[str, np.ndarray], month: date, windows: Sequence[int] = WINDOWS
) -> dict[str, np.ndarray]:
    """Compute the features for ``month`` with NumPy inside a task, for recursive forecasting.

    ``history`` maps each measure to a matrix with a row per prior month and a column per series.
    """
    angle = np.full(history[LABEL].shape[1], month.month * 2 * np.pi / 12)
    features = dict(zip(_SEASONAL_FEATURES, (np.sin(angle), np.cos(angle))))
    for measure in _MEASURES:
        past_values = history[measure.column]
        features[measure.lag] = past_values[-1]
        for stat, size in product(measure.statistics, windows):
            features[measure.rolling(stat, size)] = _ARRAY_STATISTICS[stat](
                past_values[-size:], axis=0
            )
    return {
        name: np.where(abs(values) <= FLOAT_TOLERANCE, 0.0, values)
        for name, values in features.items()
    }


def _add_history_features(
    panel_df: DataFrame,
    measures: Sequence[_Measure],
    windows: Sequence[int],
    keys: Sequence[str],
) -> DataFrame:
    if any(size < 1 for size in windows) or len(set(windows)) < len(windows):
        raise ValueError(
            f"Windows must be distinct numbers of months from 1 up, not {windows}."
        )
    series_window = Window.partitionBy(*keys).orderBy("month")
    lag_exprs = {
        m.lag: F.lag(F.col(m.column).cast("double"), 1, 0.0).over(series_window)
        for m in measures
    }
    rolling_exprs = {
        m.rolling(stat, size): _WINDOW_STATISTICS[stat](m.lag).over(
            series_window.rowsBetween(1 - size, 0)
        )
        for m in measures
        for size in windows
        for stat in m.statistics
    }
    snapped_exprs = {name: snap_to_zero(F.col(name)) for name in rolling_exprs}
    return (
        panel_df.withColumns(lag_exprs)
        .withColumns(rolling_exprs)
        .withColumns(snapped_exprs)
    )
