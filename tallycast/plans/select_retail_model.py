"""Select a retail model by time-series cross-validation and evaluate it on the test months."""

import logging
from collections.abc import Mapping
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.metrics import meets_target, retail_metrics
from tallycast.models.retail import (
    PREDICTED,
    RECIPES,
    Recipe,
    fit_retail_model,
    predict_sales,
    sales_rmse,
)
from tallycast.models.store import save_model
from tallycast.operators.indicators import TARGET
from tallycast.operators.lags import build_training_rows
from tallycast.operators.monitoring import compute_residual_statistics
from tallycast.operators.splits import (
    N_FOLDS,
    RETAIL_SPLIT,
    Fold,
    TimeSplit,
    build_expanding_folds,
)
from tallycast.session import map_concurrently, create_local_dataframe
from tallycast.sources.csv_files import write_csv
from tallycast.storage.filesystem import write_json
from tallycast.storage.workspace import materialize

logger = logging.getLogger(__name__)

CANDIDATES = {name: RECIPES[name] for name in ("naive", "linear", "forest", "boosting")}

_RESULT_SCHEMA = (
    "model string, train_rows bigint, test_rows bigint, cv_rmse double, selected boolean, "
    "mae double, rmse double, mape double, r2 double"
)


def select_retail_model(
    history: DataFrame,
    output_dir: str,
    candidates: Mapping[str, Recipe] = CANDIDATES,
    split: TimeSplit = RETAIL_SPLIT,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Return each candidate's cross-validated RMSE, plus test metrics for the best candidate.

    Writes ``fold_rmse``, the refitted best ``model`` and ``predictions_test`` to ``output_dir``,
    plus a ``summary.json`` with residual statistics and whether the accuracy targets are met.
    """
    spark = history.sparkSession
    train, test = split.parts(
        materialize(build_training_rows(history), "training-rows")
    )
    scores = _cross_validate(
        train, candidates, build_expanding_folds(train, "date", n_folds)
    )
    fold_table = create_local_dataframe(
        spark, scores, "model string, fold int, rmse double"
    )
    write_csv(fold_table.coalesce(1), f"{output_dir}/fold_rmse")
    cv_rmse = {
        name: fmean(row[2] for row in scores if row[0] == name) for name in candidates
    }
    best_name = min(candidates, key=lambda name: (cv_rmse[name], name))

    model = fit_retail_model(candidates[best_name], train)
    predictions = materialize(predict_sales(model, test), "predictions")
    row_counts = {
        "train_rows": train.count(),
        "test_rows": write_csv(predictions, f"{output_dir}/predictions_test"),
    }
    summary = {
        "model": best_name,
        "cv_rmse": cv_rmse[best_name],
        **row_counts,
        **_compute_test_metrics(predictions),
    }
    save_model(spark, model, f"{output_dir}/model", metrics=summary)
    write_json(spark, f"{output_dir}/summary.json", summary)
    logger.info("Selected a retail model in %s: %s", output_dir, summary)

    rows = [
        {**(summary if name == best_name else row_counts), "model": name}
        | {"cv_rmse": cv_rmse[name], "selected": name == best_name}
        for name in candidates
    ]
    return create_local_dataframe(spark, rows, _RESULT_SCHEMA)


def _cross_validate(
    train: DataFrame, candidates: Mapping[str, Recipe], folds: list[Fold]
) -> list[tuple[str, int, float]]:
    def evaluate_fold(trial: tuple[str, Fold]) -> tuple[str, int, float]:
        name, fold = trial
        fold_train, validation = fold.parts(train)
        (rmse,) = sales_rmse(
            [fit_retail_model(candidates[name], fold_train)], validation
        )
        return name, fold.number, rmse

    return map_concurrently(evaluate_fold, product(sorted(candidates), folds))


def _compute_test_metrics(predictions: DataFrame) -> dict:
    actual, forecast = F.col(TARGET), F.col(PREDICTED)
    metrics = predictions.agg(*retail_metrics(actual, forecast))
    metrics = metrics.withColumn(
        "meets_target", meets_target(F.col("r2"), F.col("mape"))
    )
    residual_stats = compute_residual_statistics(
        predictions.withColumn("residual", actual - forecast)
    )
    return metrics.first().asDict() | residual_stats.drop("n_rows").first().asDict()
