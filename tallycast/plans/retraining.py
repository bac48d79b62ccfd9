"""Quarterly retraining of the retail model, with promotion and rollback.

A model directory stores the promoted models under ``versions``, plus a ``registry.json`` that
tracks the retained versions and every run. The registry is replaced atomically after all other
writes, so an interrupted run leaves the deployed model unchanged.
"""

import logging
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.months import shift_month
from tallycast.models.retail import Recipe, fit_retail_model, sales_rmse
from tallycast.models.store import load_model, save_model
from tallycast.operators.lags import LAG_FEATURES, build_training_rows
from tallycast.operators.monitoring import DEGRADED_RMSE_RATIO
from tallycast.operators.splits import TimeSplit
from tallycast.storage import filesystem
from tallycast.storage.workspace import materialize, scratch_scope

logger = logging.getLogger(__name__)

# Older promoted versions are listed as "retired" in the registry, for a retention job to delete.
VERSIONS_KEPT = 3
RUN_SCHEMA = (
    "version int, quarter_start date, train_rows bigint, valid_rows bigint, naive_rmse double, "
    "candidate_rmse double, current_rmse double, promoted boolean, deployed_version int"
)


@dataclass(frozen=True)
class RetrainingRun:
    """Validation metrics, promotion decision and resulting deployed version for one quarter."""

    version: int
    quarter_start: date
    train_rows: int
    valid_rows: int
    naive_rmse: float
    candidate_rmse: float
    current_rmse: float | None
    promoted: bool
    deployed_version: int


@scratch_scope()
def retrain_quarter(
    history: DataFrame, quarter_start: date, model_dir: str, recipe: Recipe = "linear"
) -> RetrainingRun:
    """Fit a candidate on the months before the quarter and validate it on the quarter.

    The candidate is promoted if its RMSE is lower than the deployed model's, or if that model has
    degraded since its own promotion. Rerunning a completed quarter just returns its stored record.
    """
    spark = history.sparkSession
    if quarter_start.day != 1 or quarter_start.month not in (1, 4, 7, 10):
        raise ValueError(f"{quarter_start} is not the first day of a quarter.")
    registry = _read_registry(spark, model_dir)
    if completed_run := registry["runs"].get(str(quarter_start)):
        return RetrainingRun(**completed_run | {"quarter_start": quarter_start})
    if str(quarter_start) < max(registry["runs"], default=""):
        raise ValueError(f"A later quarter than {quarter_start} has already been run.")

    rows = build_training_rows(history).filter(
        F.col("date") < shift_month(quarter_start, 3)
    )
    split = TimeSplit(shift_month(quarter_start, -1), quarter_start, "date")
    train, validation = split.parts(materialize(rows, "training-rows"))
    row_counts = train.count(), validation.count()
    if not row_counts[1]:
        raise ValueError(
            f"There are no complete rows in the quarter from {quarter_start}."
        )

    candidate = fit_retail_model(recipe, train)
    deployed_entries = registry["kept"][-1:]
    current_models = [
        load_model(spark, _version_path(model_dir, entry), LAG_FEATURES)
        for entry in deployed_entries
    ]
    naive_rmse, candidate_rmse, *current_rmse = sales_rmse(
        [fit_retail_model("naive", train), candidate, *current_models], validation
    )
    promoted = all(
        candidate_rmse < rmse or rmse > DEGRADED_RMSE_RATIO * entry["rmse"]
        for entry, rmse in zip(deployed_entries, current_rmse)
    )
    version = len(registry["runs"]) + 1
    rmse_scores = naive_rmse, candidate_rmse, next(iter(current_rmse), None)
    deployed_version = version if promoted else deployed_entries[0]["version"]
    run = RetrainingRun(
        version, quarter_start, *row_counts, *rmse_scores, promoted, deployed_version
    )

    if promoted:
        entry = {"version": version, "trained_on": date.today(), "rmse": candidate_rmse}
        save_model(
            spark,
            candidate,
            _version_path(model_dir, entry),
            **entry,
            metrics=asdict(run),
        )
        registry["kept"].append(entry)
        registry["retired"] += registry["kept"][:-VERSIONS_KEPT]
        del registry["kept"][:-VERSIONS_KEPT]
    registry["runs"][str(quarter_start)] = asdict(run)
    filesystem.write_json(spark, _registry_path(model_dir), registry)
    logger.info("Finished retraining: %s", run)
    return run


def deployed_model_path(spark: SparkSession, model_dir: str) -> str:
    """Return the directory of the currently deployed model."""
    retained_entries = _read_registry(spark, model_dir)["kept"]
    if not retained_entries:
        raise FileNotFoundError(
            f"No model has been promoted in {model_dir}; train one first."
        )
    return _version_path(model_dir, retained_entries[-1])


def roll_back(spark: SparkSession, model_dir: str) -> int:
    """Retire the deployed model, restore the previous one and return the restored version."""
    registry = _read_registry(spark, model_dir)
    if len(registry["kept"]) < 2:
        raise ValueError(f"{model_dir} keeps no earlier version to roll back to.")
    registry["retired"].append(registry["kept"].pop())
    filesystem.write_json(spark, _registry_path(model_dir), registry)
    return registry["kept"][-1]["version"]


def _read_registry(spark: SparkSession, model_dir: str) -> dict:
    if not filesystem.exists(spark, _registry_path(model_dir)):
        return {"kept": [], "retired": [], "runs": {}}
    return filesystem.read_json(spark, _registry_path(model_dir))


def _registry_path(model_dir: str) -> str:
    return f"{model_dir}/registry.json"


def _version_path(model_dir: str, entry: dict) -> str:
    return f"{model_dir}/versions/{entry['version']}"
