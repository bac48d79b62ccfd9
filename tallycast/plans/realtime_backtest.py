"""Point-in-time backtesting, using only the data published as of each forecast.

Models are trained and tested on the final history, but production inputs may be late or not yet
revised. Comparing hindsight and point-in-time forecasts measures the resulting loss of accuracy.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.metrics import mae, mape, rmse
from tallycast.functions.months import shift_month
from tallycast.models.store import load_model
from tallycast.operators.indicators import TARGET, require_observation_columns
from tallycast.operators.lags import (
    LAG_FEATURES,
    ROW_KEYS,
    has_all_lags,
    build_training_rows,
)
from tallycast.operators.releases import add_point_in_time_lags
from tallycast.sources.csv_files import write_csv
from tallycast.sources.tables import replace_table


def run_point_in_time_backtest(
    history: DataFrame,
    releases: DataFrame,
    model_path: str,
    output_dir: str,
    first_month: date,
    last_month: date = date.max,
    releases_from: date | None = None,
) -> DataFrame:
    """Forecast the given months from both the final history and point-in-time data.

    ``releases_from`` is the first observation date covered by the releases and defaults to the
    month before ``first_month``; earlier history is treated as known. Overwrites
    ``published_lags``, ``metrics_by_month`` and the returned ``forecasts`` in ``output_dir``.
    """
    require_observation_columns(history)
    model = load_model(history.sparkSession, model_path, LAG_FEATURES)
    rows = build_training_rows(history).filter(
        F.col("date").between(first_month, last_month)
    )
    rows = model.predict(rows, "hindsight_sales").select(
        *ROW_KEYS, TARGET, "hindsight_sales"
    )
    predates_releases = F.col("observation_date") < (
        releases_from or shift_month(first_month, -1)
    )
    published_lags = add_point_in_time_lags(
        rows, history.filter(predates_releases), releases
    )
    published_lags = replace_table(published_lags, f"{output_dir}/published_lags")

    scored = model.predict(published_lags.filter(has_all_lags()), "realtime_sales")
    combined = scored.unionByName(
        published_lags.filter(~has_all_lags()), allowMissingColumns=True
    )
    combined = combined.select(*rows.columns, "realtime_sales", "carried_lags")
    forecasts = replace_table(combined, f"{output_dir}/forecasts")
    metrics = [
        metric(F.col(TARGET), F.col(f"{kind}_sales")).alias(f"{kind}_{metric.__name__}")
        for kind in ("hindsight", "realtime")
        for metric in (mae, rmse, mape)
    ]
    by_month = (
        forecasts.dropna()
        .groupBy("date")
        .agg(F.count("*").alias("n_markets"), *metrics)
    )
    write_csv(by_month, f"{output_dir}/metrics_by_month", ["date"])
    return forecasts
