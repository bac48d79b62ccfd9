"""Build the retail training set from the lag features that correlate strongly with sales."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.models.moments import Moments
from tallycast.operators.correlations import STRONG_CORRELATION
from tallycast.operators.indicators import TARGET, merged_indicators
from tallycast.operators.lags import (
    ROW_KEYS,
    Lag,
    add_lags,
    audit_lags,
    resolve_lags,
    has_all_lags,
)
from tallycast.session import create_local_dataframe
from tallycast.sources.csv_files import write_csv
from tallycast.sources.tables import replace_table
from tallycast.storage.filesystem import write_json
from tallycast.storage.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSet:
    """The complete rows with the target and one column for each of the selected ``features``."""

    rows: DataFrame
    features: list[str]


def build_training_set(
    history: DataFrame,
    output_dir: str,
    lag_periods: Mapping[str, Sequence[int]] | None = None,
    threshold: float = STRONG_CORRELATION,
) -> TrainingSet:
    """Write ``training_set``, the ranked ``correlations`` and a ``summary.json``.

    A lag is kept if its correlation with sales over all markets exceeds ``threshold`` in size.
    """
    spark = history.sparkSession
    lags = resolve_lags(lag_periods)
    lagged = materialize(add_lags(merged_indicators(history), lags), "lagged")
    _check_for_leakage(lagged, lags)
    complete_rows = lagged.filter(has_all_lags(lags))

    moments = Moments.of(complete_rows, [TARGET, *[lag.name for lag in lags]])
    valid_columns = moments.varying if TARGET in moments.varying else []
    correlations = dict(zip(moments.columns[1:], moments.correlation[0, 1:].tolist()))
    features = sorted(name for name, r in correlations.items() if abs(r) > threshold)
    ranked = sorted(correlations.items(), key=lambda item: (-abs(item[1]), item[0]))
    recommendations = [
        (
            position,
            name,
            r if name in valid_columns else None,
            "keep" if name in features else "drop",
        )
        for position, (name, r) in enumerate(ranked, 1)
    ]
    schema = "position int, feature string, r double, recommendation string"
    write_csv(
        create_local_dataframe(spark, recommendations, schema).coalesce(1),
        f"{output_dir}/correlations",
    )

    rows = complete_rows.select(*ROW_KEYS, TARGET, *features)
    rows = replace_table(rows, f"{output_dir}/training_set")
    n_dropped = lagged.count() - moments.n_rows
    summary = {
        "rows": moments.n_rows,
        "dropped_incomplete_rows": n_dropped,
        "features": features,
    }
    write_json(spark, f"{output_dir}/summary.json", summary)
    logger.info("Built the training set in %s: %s", output_dir, summary)
    return TrainingSet(rows, features)


def _check_for_leakage(lagged: DataFrame, lags: Sequence[Lag]) -> None:
    failed_checks = audit_lags(lagged, {lag.name: lag for lag in lags}).filter(
        ~F.col("passed")
    )
    if leaking_features := failed_checks.agg(F.collect_set("feature")).first()[0]:
        raise ValueError(
            f"{sorted(leaking_features)} do not hold the values of the months they claim."
        )
