"""Tests for boosted trees and random forests, using brute-force references and held-out data."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallycast.models import blocks, boosting, forest
from tallycast.models.binning import Binning
from tallycast.models.boosting import BoostingSettings, fit_boosted_trees
from tallycast.models.crowns import SplitRule, traverse_tree
from tallycast.models.forest import ForestSettings, fit_forest, predict_tree
from tallycast.models.growth import GrowingTree, TreeLimits
from tallycast.models.histograms import HistogramPass, LeafQuery
from tallycast.models.losses import LOSSES
from tallycast.models.store import load_model, save_and_verify
from tallycast.models.trees import LEAF, Tree
from tallycast.session import cores_per_job, map_concurrently
from tests.usage import max_task_result_bytes, peak_shuffle_bytes

FEATURES = ["step", "slope", "noise", "constant"]


def _generate_sample(n_rows: int, seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    step = rng.integers(0, 10, n_rows) * 1.0
    slope = rng.uniform(-1, 1, n_rows)
    mean = np.exp(np.where(step > 6, 3.0, 1.0) + slope)
    columns = {
        "step": step,
        "slope": slope,
        "noise": rng.normal(size=n_rows),
        "constant": 0.0,
    }
    counts = rng.poisson(mean) * 1.0
    return pd.DataFrame({"id": range(n_rows), **columns, "mean": mean, "y": counts})


TRAIN = _generate_sample(3_000, 1)
TEST = _generate_sample(1_000, 2)
MATRIX = TRAIN[FEATURES].to_numpy().T
LABEL = TRAIN.y.to_numpy()


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(TRAIN).cache()


@pytest.fixture(scope="module")
def held_out(spark):
    return spark.createDataFrame(TEST).cache()


def _random_rows(spark, n_rows: int):
    columns = {name: F.rand(seed) for seed, name in enumerate(FEATURES)}
    df = spark.range(0, n_rows, 1, 1).withColumns(columns)
    return df.withColumn("y", sum(map(F.col, FEATURES)))


def _fit_boosted_model(train, validation=None, **settings):
    return fit_boosted_trees(
        train, FEATURES, "y", ["id"], BoostingSettings(**settings), validation
    )


def _relative_error(model, held_out) -> float:
    predictions = model.predict(held_out, "forecast").toPandas()
    return float((predictions.forecast / predictions["mean"] - 1).abs().median())


def _compute_histograms(
    histogram_pass: HistogramPass, bins, label, tree: Tree, leaves, features
) -> np.ndarray:
    block = {
        "bins": bins,
        "label": label,
        "margins": label[None] * 0.0,
        "row_hash": bins[0],
    }
    query = LeafQuery(
        model=0, shape=vars(tree), leaves=leaves, features=features, draw=0
    )
    return histogram_pass(
        {**block, "n_train": len(label)}, [query], [[]], wants_loss=False
    )[0]


def _best_first_leaf_rows(
    bins: np.ndarray, label: np.ndarray, limits: TreeLimits
) -> set[frozenset]:
    """Grow a best-first tree by exhaustive split search and return each leaf's row indices."""

    def squared_error(rows):
        return label[rows].var() * len(rows)

    leaves = [(0, np.arange(len(label)))]
    while len(leaves) < (limits.max_leaves or np.inf):
        candidates = [
            (
                squared_error(rows) - squared_error(left) - squared_error(right),
                index,
                depth + 1,
                left,
                right,
            )
            for index, (depth, rows) in enumerate(leaves)
            if depth < (limits.max_depth or np.inf)
            for values in bins[:, rows]
            for left, right in [
                (rows[values <= threshold], rows[values > threshold])
                for threshold in range(7)
            ]
            if min(len(left), len(right)) >= limits.min_leaf_rows
        ]
        if not candidates:
            break
        _, index, depth, left, right = max(
            candidates, key=lambda candidate: candidate[0]
        )
        leaves[index : index + 1] = [(depth, left), (depth, right)]
    return {frozenset(rows) for _, rows in leaves}


@pytest.mark.parametrize(
    "limits", [TreeLimits(3), TreeLimits(None, 9), TreeLimits(4, 12, 20)]
)
def test_level_wise_growth_matches_best_first_tree(limits):
    rng = np.random.default_rng(3)
    bins = rng.integers(8, size=(3, 400), dtype=np.uint8)
    label = np.exp(bins[0] / 2) + bins[1] * 1.5 + rng.normal(size=400)
    histogram_pass = HistogramPass(LOSSES["squared"], 2.0**-30, n_bins=8)
    tree = GrowingTree(np.arange(3), histogram_pass.loss, limits)
    while tree.open_leaves:
        tree.explore(
            _compute_histograms(
                histogram_pass, bins, label, tree.shape, tree.open_leaves, [0, 1, 2]
            )
        )
    leaf_ids = tree.shape.route(bins, tree.shape.leaves)
    leaf_rows = {
        frozenset(np.flatnonzero(leaf_ids == leaf_id)) for leaf_id in set(leaf_ids)
    }
    assert leaf_rows == _best_first_leaf_rows(bins, label, limits)


@pytest.mark.parametrize("n_rows", [0, 60, 5_000])
def test_histograms_include_only_rows_in_requested_leaves(n_rows):
    rng = np.random.default_rng(4)
    bins = rng.integers(4, size=(3, n_rows), dtype=np.uint8)
    label = rng.poisson(3, n_rows)
    histogram_pass = HistogramPass(LOSSES["squared"], 1.0, n_bins=4)
    stumps = [
        Tree([feature, LEAF, LEAF], [threshold], [1], [2])
        for feature, threshold in np.ndindex(3, 2)
    ]
    for stump_index, stump in enumerate(stumps):
        leaves = [2, 1][: 1 + stump_index % 2]
        features = [2, stump_index % 2]
        actual = _compute_histograms(
            histogram_pass, bins, label, stump, leaves, features
        )
        expected = np.zeros_like(actual)
        for row, leaf_id in enumerate(stump.route(bins, leaves)):
            for index, feature in enumerate(features if leaf_id >= 0 else []):
                expected[leaf_id, :, index, bins[feature, row]] += 1, label[row]
        assert np.array_equal(actual, expected)


def test_each_tree_matches_sequential_reference_booster(spark, monkeypatch):
    monkeypatch.setattr(boosting, "TREES_PER_UPDATE", 2)
    monkeypatch.setattr(boosting, "TREES_PER_RESTART", 4)
    rng = np.random.default_rng(6)
    matrix = rng.integers(8, size=(4, 400)) * 1.0
    label = np.exp(matrix[0] / 3) + matrix[1] * matrix[2] / 4 + rng.normal(size=400)
    pdf = pd.DataFrame(matrix.T, columns=FEATURES).assign(id=range(400), y=label)
    df = spark.createDataFrame(pdf)
    limits = {"max_depth": 3, "max_leaves": 6, "min_leaf_rows": 10}
    model = _fit_boosted_model(
        df, loss="squared", max_trees=8, learning_rate=0.5, **limits
    ).model
    residual = label - label.mean()
    for tree in model.trees[1:]:
        expected_update = np.zeros(400)
        for leaf_rows in map(
            list, _best_first_leaf_rows(matrix, residual, TreeLimits(**limits))
        ):
            expected_update[leaf_rows] = 0.5 * residual[leaf_rows].mean()
        assert tree.predict(matrix) == pytest.approx(expected_update, abs=1e-8)
        residual = residual - expected_update


def test_concurrent_fits_share_the_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        map_concurrently(lambda _: cores_per_job(spark), range(4))
        == [(cores + 1) // 2] * 4
    )
    assert cores_per_job(spark) == cores


def test_binning_is_robust_to_feature_offsets_and_outliers(spark):
    values = np.arange(400.0)
    matrix = np.array(
        [values, values + 1e6, np.append(-1e9, values[1:] + 1e6), values * 1e-12]
    )
    df = spark.createDataFrame(pd.DataFrame(matrix.T, columns=FEATURES))
    binning = Binning.fit(df, FEATURES, 255)
    baseline, shifted, with_outlier, scaled = binning.apply(matrix)
    assert (
        np.array_equal(baseline, shifted)
        and len(set(baseline)) == len(set(scaled)) == 255
    )
    assert len(set(with_outlier)) == 255


def test_row_subsamples_match_requested_fraction_and_vary_by_draw():
    hashes = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    histogram_pass = HistogramPass(LOSSES["squared"], 1.0, n_bins=2, row_share=0.8)
    sizes = [histogram_pass.sample(hashes, draw).sum() for draw in range(4)]
    assert sizes == pytest.approx([16_000] * 4, rel=0.02) and len(set(sizes)) == 4


@pytest.mark.parametrize(("loss", "rate"), [("poisson", 0.1), ("squared", 0.01)])
def test_leaf_values_are_exact_given_all_earlier_trees(train, loss, rate):
    result = _fit_boosted_model(
        train,
        loss=loss,
        max_trees=42,
        learning_rate=rate,
        max_depth=3,
        min_leaf_rows=20,
    )
    margin = result.model.trees[0].predict(MATRIX)
    assert LOSSES[loss].forecast(margin) == pytest.approx(LABEL.mean())
    losses = [LOSSES[loss].values(LABEL, margin).mean()]
    for tree in result.model.trees[1:]:
        leaf_ids = tree.route(MATRIX, tree.leaves)
        sizes = np.bincount(leaf_ids)
        label_sums = np.bincount(leaf_ids, LABEL)
        forecast_sums = np.bincount(leaf_ids, LOSSES[loss].forecast(margin))
        optimal = (
            np.log(label_sums / forecast_sums)
            if loss == "poisson"
            else (label_sums - forecast_sums) / sizes
        )
        assert np.take(tree.value, tree.leaves) == pytest.approx(
            rate * optimal, abs=1e-9
        )
        assert sizes.min() >= 20 and len(sizes) <= 8
        margin = margin + tree.predict(MATRIX)
        losses.append(LOSSES[loss].values(LABEL, margin).mean())
    assert result.model.n_trees == 42
    assert result.losses == pytest.approx(losses) and np.all(np.diff(losses) < 0)
    curve = result.model.learning_curve(train, "y").orderBy("n_trees").collect()
    assert [row.loss for row in curve] == pytest.approx(losses)


def test_early_stopping_keeps_best_iteration_and_learns_signal(
    train, held_out, tmp_path
):
    settings = {
        "loss": "poisson",
        "max_trees": 80,
        "learning_rate": 0.3,
        "max_leaves": 6,
    }
    result = _fit_boosted_model(train, held_out, patience=3, keep_best=True, **settings)
    assert result.model.n_trees == np.argmin(result.losses) == len(result.losses) - 4
    assert result.model.max_leaves == 6
    assert _relative_error(result.model, held_out) < 0.08
    assert sum(result.importances.values()) == pytest.approx(1)
    assert (
        result.importances["step"]
        > result.importances["slope"]
        > 10 * result.importances["noise"]
    )
    assert result.importances["constant"] == 0
    save_and_verify(result.model, str(tmp_path), held_out)


def test_boosting_is_independent_of_partitioning_and_merge_order(train, monkeypatch):
    settings = {
        "loss": "squared",
        "max_trees": 12,
        "learning_rate": 0.01,
        "max_depth": 4,
    }
    settings |= {"row_share": 0.8, "feature_share": 0.5, "resample_every": 5}
    baseline = _fit_boosted_model(train, **settings).model
    monkeypatch.setattr(blocks, "MAX_ROWS_PER_TASK", 400)
    monkeypatch.setattr(blocks, "MAX_FAN_IN", 3)
    repartitioned = _fit_boosted_model(
        train.orderBy("noise").repartition(3), **settings
    ).model
    assert baseline.trees == repartitioned.trees
    assert all(len(set(tree.feature) - {LEAF}) <= 2 for tree in baseline.trees)


def test_boosting_recovers_from_eviction_of_all_cached_blocks(
    spark, train, monkeypatch
):
    settings = {
        "loss": "squared",
        "max_trees": 50,
        "learning_rate": 0.01,
        "max_depth": 2,
    }
    monkeypatch.setattr(boosting, "TREES_PER_RESTART", 24)
    baseline = _fit_boosted_model(train, **settings).model
    original_total = blocks.Blocks.total

    def evict_then_total(self, *args):
        for cached in self._versions:
            cached.unpersist(blocking=True)
        return original_total(self, *args)

    monkeypatch.setattr(blocks.Blocks, "total", evict_then_total)
    assert _fit_boosted_model(train, **settings).model.trees == baseline.trees


def test_large_fit_task_result_size_stays_bounded_across_trees(spark, monkeypatch):
    def fit():
        df = _random_rows(spark, 120_000)
        _fit_boosted_model(
            df, loss="poisson", max_trees=3, learning_rate=0.08, max_depth=2
        )

    monkeypatch.setattr(boosting, "TREES_PER_UPDATE", 1)
    monkeypatch.setattr(boosting, "TREES_PER_RESTART", 2)
    assert max_task_result_bytes(spark, fit, "blocks.py") < 12_000


@pytest.mark.parametrize("n_passes", [2, 8])
def test_chained_passes_match_unchained_fit_despite_cache_eviction(
    train, monkeypatch, n_passes
):
    settings = {
        "loss": "squared",
        "max_trees": 4,
        "learning_rate": 0.5,
        "max_leaves": 7,
    }
    original_conclude = blocks.Blocks.conclude

    def evict_then_conclude(self, *args):
        self._n_expected_passes = n_passes
        for cached in self._versions:
            cached.unpersist(blocking=True)
        return original_conclude(self, *args)

    with monkeypatch.context() as unchained_patch:
        unchained_patch.setattr(blocks, "MAX_ROWS_FOR_ONE_STAGE", 0)
        expected = _fit_boosted_model(train, **settings)
    monkeypatch.setattr(boosting, "TREES_PER_UPDATE", 1)
    monkeypatch.setattr(boosting, "TREES_PER_RESTART", 2)
    monkeypatch.setattr(blocks.Blocks, "conclude", evict_then_conclude)
    actual = _fit_boosted_model(train, **settings)
    assert (actual.model, actual.importances) == (expected.model, expected.importances)
    assert actual.losses == pytest.approx(expected.losses, rel=1e-12)


def test_empty_partition_does_not_block_chained_passes(spark, monkeypatch):
    def sum_block(block, multipliers):
        return [np.array(block.sum() * multipliers[0])]

    def update_state(state, sums, multipliers):
        return [*(state or []), int(sums[0])], multipliers[1:]

    with blocks.Blocks(
        spark.range(7, 8), 1, lambda table: table["id"].to_numpy()
    ) as row_blocks:
        monkeypatch.setattr(row_blocks, "_n_expected_passes", 3)
        assert row_blocks.conclude(sum_block, update_state, [1, 2, 3]) == (
            [],
            [7, 14, 21],
        )


def test_small_poisson_fit_task_result_size_stays_bounded_across_trees(
    spark, monkeypatch
):
    def fit():
        df = _random_rows(spark, 5_000)
        _fit_boosted_model(
            df, loss="poisson", max_trees=4, learning_rate=0.08, max_depth=3
        )

    monkeypatch.setattr(boosting, "TREES_PER_UPDATE", 1)
    monkeypatch.setattr(boosting, "TREES_PER_RESTART", 2)
    assert max_task_result_bytes(spark, fit, "blocks.py") < 12_000


@pytest.mark.parametrize("label", ["y - 1", "0d"])
def test_poisson_loss_rejects_negative_or_all_zero_labels(train, label):
    with pytest.raises(ValueError, match="Poisson loss needs"):
        df = train.selectExpr("id", *FEATURES, f"{label} AS y")
        _fit_boosted_model(
            df, loss="poisson", max_trees=1, learning_rate=0.1, max_depth=1
        )


def test_forest_splits_are_optimal_for_bootstrap_sample_and_feature_subset(train):
    df = train.where("id < 200").withColumn("hash", F.xxhash64("id"))
    settings = ForestSettings(n_trees=6, max_depth=4)
    model = fit_forest(df, FEATURES, "mean", ["id"], settings)
    matrix = MATRIX[:, :200]
    label = TRAIN["mean"].to_numpy()[:200]
    rule = SplitRule(settings.limits, 4, settings.seed)
    hashes = df.orderBy("id").toPandas().hash
    thresholds = Binning.fit(df, FEATURES, settings.max_bins).thresholds

    def check_subtree(tree_index, nodes, weight, node_id, rows):
        def squared_error(rows):
            return (
                weight[rows]
                @ (label[rows] - np.average(label[rows], weights=weight[rows])) ** 2
            )

        _, feature, _, value = nodes[node_id]
        if feature == LEAF:
            assert value == pytest.approx(np.average(label[rows], weights=weight[rows]))
            return
        (feature_subset,) = rule.tried(tree_index, np.array([node_id]))
        masks = [
            matrix[index, rows] <= threshold
            for index in feature_subset
            for threshold in thresholds[index]
        ]
        valid_masks = [mask for mask in masks if 2 <= mask.sum() <= len(rows) - 2]
        left = matrix[feature, rows] <= value
        min_error = min(
            squared_error(rows[mask]) + squared_error(rows[~mask])
            for mask in valid_masks
        )
        assert len(rows) >= 5 and squared_error(rows[left]) + squared_error(
            rows[~left]
        ) == pytest.approx(min_error)
        check_subtree(tree_index, nodes, weight, 2 * node_id, rows[left])
        check_subtree(tree_index, nodes, weight, 2 * node_id + 1, rows[~left])

    for tree_index, tree in enumerate(model.trees):
        weight = rule.bootstrap(tree_index, hashes.to_numpy())
        check_subtree(
            tree_index, dict(zip(tree["node"], tree)), weight, 1, np.flatnonzero(weight)
        )
    assert max(map(_depth, model.trees)) == 4


def test_bootstrap_samples_and_feature_subsets_are_independent():
    rule = SplitRule(TreeLimits(15), n_features=33, seed=42)
    hashes = np.random.default_rng(0).integers(2**63, size=50_000)
    first_weights = rule.bootstrap(0, hashes)
    second_weights = rule.bootstrap(1, hashes)
    weight_stats = [
        first_weights.mean(),
        first_weights.var(),
        (first_weights == 0).mean(),
    ]
    assert weight_stats == pytest.approx([1, 1, 1 / np.e], abs=0.02)
    assert abs(np.corrcoef(first_weights, second_weights)[0, 1]) < 0.02
    feature_subsets = rule.tried(0, np.arange(1, 11_001))
    assert np.bincount(feature_subsets.ravel()) == pytest.approx([2_000] * 33, rel=0.1)
    assert len({frozenset(features) for features in feature_subsets}) > 10_800


def test_forest_generalizes_and_is_reproducible(spark, train, held_out, tmp_path):
    settings = ForestSettings(n_trees=30, max_depth=9, min_leaf_rows=10)
    model = fit_forest(train, FEATURES, "y", ["id"], settings)
    assert len(model.trees) == 30 and max(map(_depth, model.trees)) == 9
    assert (
        len({tuple(tree[["feature", "number"]][:3].tolist()) for tree in model.trees})
        > 25
    )
    assert _relative_error(model, held_out) < 0.12
    assert max(model.importances, key=model.importances.get) == "step"
    repartitioned = fit_forest(
        train.orderBy("noise").repartition(3), FEATURES, "y", ["id"], settings
    )
    assert all(np.array_equal(*pair) for pair in zip(model.trees, repartitioned.trees))
    save_and_verify(model, str(tmp_path), held_out)
    with pytest.raises(ValueError, match="unknown features.*slope"):
        load_model(spark, str(tmp_path), ["step"])


def test_forest_is_independent_of_per_task_row_limit(train, monkeypatch):
    settings = ForestSettings(n_trees=5, max_depth=4)
    expected = fit_forest(train, FEATURES, "y", ["id"], settings).trees
    for max_rows in (400, 0):
        monkeypatch.setattr(forest, "MAX_ROWS_PER_CROWN", max_rows)
        actual = fit_forest(train, FEATURES, "y", ["id"], settings).trees
        assert all(np.array_equal(*pair) for pair in zip(actual, expected, strict=True))


def test_forest_does_not_retain_shuffle_data_for_every_tree(spark):
    n_rows = 1_000_000
    settings = ForestSettings(n_trees=40, max_depth=2)
    df = _random_rows(spark, n_rows)
    peak_bytes = peak_shuffle_bytes(
        spark, lambda: fit_forest(df, FEATURES, "y", ["id"], settings)
    )
    assert 0 < peak_bytes < 150 * n_rows


def test_forest_is_independent_of_batch_sizes(train, monkeypatch):
    settings = ForestSettings(n_trees=9, max_depth=8)
    expected = fit_forest(train, FEATURES, "y", ["id"], settings).trees
    for name, size in {
        "ROWS_PER_WAVE": 0,
        "NODES_PER_PASS": 7,
        "MAX_ROWS_PER_CROWN": 700,
    }.items():
        monkeypatch.setattr(forest, name, size)
    actual = fit_forest(train, FEATURES, "y", ["id"], settings).trees
    assert all(np.array_equal(*pair) for pair in zip(actual, expected, strict=True))


def test_unsplittable_rows_share_one_leaf_with_exact_mean(train, monkeypatch):
    monkeypatch.setattr(forest, "MAX_ROWS_PER_CROWN", 100)
    settings = ForestSettings(n_trees=1, max_depth=12)
    (tree,) = fit_forest(train, ["step"], "y", ["id"], settings).trees
    hashes = train.orderBy("id").select(F.xxhash64("id")).toArrow()[0].to_numpy()
    weight = SplitRule(settings.limits, 1, 42).bootstrap(0, hashes)
    step = MATRIX[0].astype(int)
    exact_means = np.bincount(step, weight * LABEL) / np.bincount(step, weight)
    assert len(set(traverse_tree(tree, MATRIX[:1]))) == 10
    assert predict_tree(tree, MATRIX[:1]) == pytest.approx(exact_means[step])


def _depth(tree: np.ndarray) -> int:
    return int(tree["node"].max()).bit_length() - 1
