"""Train the demand model on a prepared train panel and evaluate it on the test panel."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallycast.functions.months import shift_month
from tallycast.models.demand import DemandFit, fit_demand_model, predict_demand
from tallycast.models.store import save_model
from tallycast.operators.accuracy import accuracy_by, overall_accuracy
from tallycast.operators.demand_features import (
    LABEL,
    WINDOWS,
    add_model_features,
    feature_names,
)
from tallycast.operators.splits import TimeSplit, distinct_months
from tallycast.plans.prepare_demand import PANEL_ORDER, panel_schema
from tallycast.session import map_concurrently
from tallycast.sources.csv_files import read_csv, write_csv
from tallycast.storage.filesystem import write_json
from tallycast.storage.workspace import materialize

logger = logging.getLogger(__name__)

PREDICTIONS_FOLDER = "predictions_test"


@dataclass(frozen=True)
class Evaluation:
    """Test predictions, plus a record of the model used, why it was selected and its metrics."""

    predictions: DataFrame
    record: dict


def train_demand(
    spark: SparkSession,
    train_csv: str,
    test_csv: str,
    output_dir: str,
    windows: Sequence[int] = WINDOWS,
    multiline: bool | None = None,
) -> Evaluation:
    """Fit the model, forecast each test month one step ahead, and write the results.

    Overwrites ``model`` and the outputs of ``write_evaluation`` in ``output_dir``.
    Set ``multiline`` to specify whether IDs contain line breaks and skip auto-detection.
    """
    # Read counts as doubles: other tools write them as floats (e.g. 2.0) in a gap-filled panel.
    schema = panel_schema(windows, counts="double")
    train, test = map_concurrently(
        lambda path: materialize(read_csv(spark, path, schema, multiline), "panel"),
        [train_csv, test_csv],
    )
    split = _infer_contiguous_split(train, test)
    features = feature_names(windows)
    # Compute features on the union of both splits so early test months have their lag history.
    rows = add_model_features(train.unionByName(test), windows)
    train, test = split.parts(
        materialize(rows.select(*PANEL_ORDER, LABEL, *features), "features")
    )
    fitted = fit_demand_model(train, features)
    save_model(
        spark, fitted.model, f"{output_dir}/model", importances=fitted.fit.importances
    )
    return write_evaluation(fitted, test, output_dir)


def write_evaluation(
    fitted: DemandFit, test: DataFrame, output_dir: str, label: str = LABEL
) -> Evaluation:
    """Write ``predictions_test``, ``metrics_by_month`` and ``metrics_overall.json``."""
    predictions = materialize(predict_demand(fitted.model, test, label), "predictions")
    # Keep each product's rows in one file so reports sum them in a deterministic order.
    ordered = predictions.repartitionByRange("product_id").sortWithinPartitions(
        *PANEL_ORDER
    )
    write_csv(ordered, f"{output_dir}/{PREDICTIONS_FOLDER}")
    write_csv(
        accuracy_by(predictions, "month"), f"{output_dir}/metrics_by_month", ["month"]
    )
    record = {
        "model": fitted.model.loss,
        "reason": fitted.reason,
        "negative_labels": fitted.negative_labels,
        "n_trees": fitted.model.n_trees,
        "train_rows": fitted.train_rows,
        "train_months": fitted.train_months,
        **overall_accuracy(predictions).first().asDict(),
    }
    write_json(test.sparkSession, f"{output_dir}/metrics_overall.json", record)
    logger.info("Evaluated the %s model in %s: %s", label, output_dir, record)
    return Evaluation(predictions, record)


def _infer_contiguous_split(train: DataFrame, test: DataFrame) -> TimeSplit:
    """Infer the split, rejecting overlaps (duplicate rows) and gaps (lags would skip months)."""
    train_months = distinct_months(train)
    test_months = distinct_months(test)
    if not train_months or not test_months:
        raise ValueError("Both the train and the test panel need rows.")
    train_end = train_months[-1]
    test_start = test_months[0]
    if test_start != shift_month(train_end, 1):
        reason = "overlap" if test_start <= train_end else "leave a gap"
        raise ValueError(
            f"The panels {reason}: train ends {train_end}, test starts {test_start}."
        )
    return TimeSplit(train_end, test_start)
