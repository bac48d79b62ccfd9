"""Gradient-boosted trees trained on all rows of a DataFrame.

MLlib's ``GBTRegressor`` supports neither Poisson loss nor a leaf limit. This implementation bins
features once and builds partial histograms on the executors. A single task merges the histograms,
whose size is independent of the row count, and selects the splits. Only the splits are collected.
Each tree is fitted to the residuals of all previous trees, using one pass per level.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.models.binning import Binning
from tallycast.models.blocks import Blocks
from tallycast.models.growth import GrowingTree, TreeLimits, compute_feature_importances
from tallycast.models.histograms import (
    BinnedRows,
    HistogramPass,
    LeafQuery,
    RecentTrees,
    build_binned_blocks,
    compute_quantization_step,
    with_trees,
)
from tallycast.models.losses import LOSSES, Loss
from tallycast.models.trees import BoostedTrees, Tree

logger = logging.getLogger(__name__)

# Tasks apply recent trees on the fly; cached margins are updated after this many trees.
TREES_PER_UPDATE = 8
TREES_PER_RESTART = 8 * TREES_PER_UPDATE


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    Each tree samples ``feature_share`` of the features and ``row_share`` of the rows. Rows are
    resampled every ``resample_every`` trees. If ``patience`` is set, training stops early once that
    many consecutive trees fail to improve the loss by more than ``min_progress``; ``keep_best``
    then drops those trees. Validation loss is monitored if available, otherwise training loss.

    If ``holdout_share`` is set and no validation data is given, an auxiliary model trained without
    the holdout drives early stopping. The final model is trained on all rows in the same passes.
    """

    loss: str
    max_trees: int
    learning_rate: float
    max_depth: int | None = None
    max_leaves: int | None = None
    min_leaf_rows: int = 1
    feature_share: float = 1.0
    row_share: float = 1.0
    resample_every: int = 1
    patience: int | None = None
    min_progress: float = 0.0
    keep_best: bool = False
    holdout_share: float = 0.0
    max_bins: int = 255
    seed: int = 42

    def __post_init__(self) -> None:
        if self.loss not in LOSSES:
            raise ValueError(
                f"The loss must be one of {list(LOSSES)}, not {self.loss!r}."
            )
        rates = self.learning_rate, self.row_share, self.feature_share
        if not all(0 < rate <= 1 for rate in rates):
            raise ValueError(
                "The learning rate and the shares must be above 0 and at most 1."
            )

    @property
    def limits(self) -> TreeLimits:
        """The size limits applied to each tree."""
        return TreeLimits(self.max_depth, self.max_leaves, self.min_leaf_rows)


@dataclass(frozen=True)
class BoostingFit:
    """A fitted model, its monitored mean loss after 0, 1, ... trees, and gain-based importances."""

    model: BoostedTrees
    losses: list[float]
    importances: dict[str, float]


def fit_boosted_trees(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    key_cols: Sequence[str],
    settings: BoostingSettings,
    validation: DataFrame | None = None,
) -> BoostingFit:
    """Fit a model on all ``train`` rows, using ``validation`` only for early stopping.

    The inputs are scanned several times, so materialize them if they are expensive to compute. Rows
    are sampled by a hash of ``key_cols``; the model is independent of row order and partitioning.
    """
    n_rows, label_min, label_mean, label_abs_sum = train.agg(
        F.count("*"), F.min(label), F.avg(label), F.sum(F.abs(label))
    ).first()
    if not n_rows:
        raise ValueError("There are no training rows.")
    if settings.loss == "poisson" and (label_min < 0 or label_abs_sum == 0):
        raise ValueError(
            f"Poisson loss needs {label} to be non-negative and not always 0."
        )

    binning = Binning.fit(train, features, settings.max_bins)
    loss = LOSSES[settings.loss]
    base_margin = loss.initial_margin(label_mean)
    use_holdout = validation is None and settings.holdout_share > 0
    flagged_df = _mark_validation_rows(train, validation, key_cols, settings)
    is_validation = F.col("_validates")
    row_hash = (
        F.xxhash64(F.lit(settings.seed), *key_cols) if settings.row_share < 1 else None
    )
    # Every task returns a result on every pass, so base the task count on the rows actually stored.
    # Identical rows are deduplicated unless row sampling is enabled.
    distinct_count = F.approx_count_distinct(
        F.xxhash64(*features, label, is_validation)
    )
    stored_count = distinct_count if row_hash is None else F.count("*")
    n_validation, n_stored = flagged_df.agg(
        F.count_if(is_validation), stored_count
    ).first()
    base_margins = [base_margin] * (1 + use_holdout)
    histogram_pass = HistogramPass(
        loss,
        compute_quantization_step(label_abs_sum),
        binning.n_bins,
        settings.row_share,
        n_validation > 0,
    )
    with build_binned_blocks(
        flagged_df, n_stored, binning, label, base_margins, row_hash, is_validation
    ) as blocks:
        booster = _Booster(
            blocks, histogram_pass, settings, len(features), len(base_margins)
        )
        n_trees = booster.run(n_validation or n_rows)
    logger.info("Fitted %d %s trees on %d rows", n_trees, settings.loss, n_rows)

    trees = [binning.restore(tree) for tree in booster.models[-1][:n_trees]]
    importances = compute_feature_importances(
        features, zip((tree.feature for tree in trees), booster.gains)
    )
    model = BoostedTrees(
        tuple(features),
        settings.loss,
        (Tree.constant(base_margin), *trees),
        asdict(settings),
    )
    return BoostingFit(model, booster.losses, importances)


@dataclass(frozen=True)
class _SplitSearch:
    """Selects the next level of splits for each growing tree from the histograms of one pass."""

    loss: Loss
    limits: TreeLimits
    learning_rate: float

    def __call__(
        self, state: dict | None, sums: list[np.ndarray], queries: Sequence[LeafQuery]
    ) -> tuple[dict, list[LeafQuery]]:
        """Return the updated search state and the next queries for unfinished trees.

        The state holds the ``loss`` before this boosting round and two dicts keyed by model:
        ``growing`` (states of unfinished trees) and ``grown`` (nodes and gains of finished trees).
        """
        state = state or {"loss": float(sums[-1]), "growing": {}, "grown": {}}
        growing = {}
        grown = dict(state["grown"])
        next_queries = []
        for query, histograms in zip(queries, sums):
            tree = GrowingTree(np.array(query["features"]), self.loss, self.limits)
            if state["growing"]:
                tree.resume(state["growing"][query["model"]])
            tree.explore(histograms)
            if tree.open_leaves:
                growing[query["model"]] = tree.state
                next_queries.append(
                    query | {"shape": vars(tree.shape), "leaves": tree.open_leaves}
                )
            else:
                fitted_tree, gains = tree.finish(self.learning_rate)
                grown[query["model"]] = vars(fitted_tree), gains
        return state | {"growing": growing, "grown": grown}, next_queries


class _Booster:
    """Runs the boosting loop, adding one tree per model each round. Thresholds are bin indices."""

    def __init__(
        self,
        blocks: Blocks[BinnedRows],
        histogram_pass: HistogramPass,
        settings: BoostingSettings,
        n_features: int,
        n_models: int,
    ):
        self.models: list[list[Tree]] = [[] for _ in range(n_models)]
        self.gains: list[np.ndarray] = []
        self.losses: list[float] = []
        self._blocks = blocks
        self._template = histogram_pass
        self._settings = settings
        self._search = _SplitSearch(
            histogram_pass.loss, settings.limits, settings.learning_rate
        )
        self._n_features = n_features
        self._n_trees = 0
        self._n_cached = 0

    def run(self, n_eval_rows: int) -> int:
        """Train until a stopping criterion is met and return the number of trees to keep."""
        settings, best_iteration = self._settings, 0
        while True:
            total_loss, grown = self._grow()
            self.losses.append(total_loss / n_eval_rows)
            if self.losses[-1] < self.losses[best_iteration] - settings.min_progress:
                best_iteration = self._n_trees
            if (
                self._n_trees == settings.max_trees
                or self._n_trees - best_iteration == settings.patience
            ):
                return best_iteration if settings.keep_best else self._n_trees
            self._add_grown(grown)

    def _plant(self) -> list[LeafQuery]:
        settings = self._settings
        n_sampled = max(1, round(settings.feature_share * self._n_features))
        rng = np.random.default_rng([settings.seed, self._n_trees])
        features = np.sort(rng.permutation(self._n_features)[:n_sampled]).tolist()
        root = vars(Tree.constant(0.0))
        sample_id = self._n_trees // settings.resample_every
        return [
            LeafQuery(
                model=model_idx,
                shape=root,
                leaves=[0],
                features=features,
                draw=sample_id,
            )
            for model_idx in range(len(self.models))
        ]

    def _grow(self) -> tuple[float, dict[int, tuple]]:
        """Return the current total loss and, below ``max_trees``, each model's next tree and gains."""
        recent_trees = self._trees_from(self._n_cached)
        if self._n_trees == self._settings.max_trees:
            (total_loss,) = self._blocks.total(self._template, [], recent_trees, True)
            return float(total_loss), {}
        queries = self._plant()
        build_histograms = self._template.level
        while queries:
            queries, state = self._blocks.conclude(
                build_histograms, self._search, queries, recent_trees
            )
        self._blocks.forget()
        return state["loss"], state["grown"]

    def _add_grown(self, grown: dict[int, tuple]) -> None:
        for model_idx, model in enumerate(self.models):
            fields, gains = grown[model_idx]
            model.append(Tree(**fields))
        self.gains.append(gains)
        self._n_trees += 1
        if self._n_trees % TREES_PER_UPDATE:
            return
        if self._n_trees % TREES_PER_RESTART:
            self._blocks.update(
                partial(with_trees, trees=self._trees_from(self._n_cached))
            )
        else:
            self._blocks.restart(partial(with_trees, trees=self._trees_from(0)))
        self._n_cached = self._n_trees

    def _trees_from(self, start: int) -> RecentTrees:
        return [[vars(tree) for tree in model[start:]] for model in self.models]


def _mark_validation_rows(
    train: DataFrame,
    validation: DataFrame | None,
    key_cols: Sequence[str],
    settings: BoostingSettings,
) -> DataFrame:
    if validation is not None:
        flagged_df = validation.withColumn("_validates", F.lit(True))
        return train.withColumn("_validates", F.lit(False)).unionByName(flagged_df)
    normalized_hash = F.hash(F.lit(settings.seed), *key_cols) / 2.0**32 + 0.5
    return train.withColumn("_validates", normalized_hash < settings.holdout_share)
