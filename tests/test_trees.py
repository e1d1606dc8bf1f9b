"""Gradient-boosted trees recover synthetic signals and respect their hyperparameters."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pytest import approx

from yardwatt.models import load
from yardwatt.models.trees import BoostingParams, _left_sums, boost, predict

BOOSTING_CONFIG = BoostingParams(trees=80, learning_rate=0.1, max_leaves=7, max_depth=4)
SINGLE_STUMP_CONFIG = BoostingParams(
    trees=1, learning_rate=1.0, max_leaves=2, max_depth=1
)
ROWS = 2000
EVERYONE = np.ones(ROWS)
NOBODY = np.zeros(ROWS, bool)


@pytest.fixture
def random():
    return np.random.default_rng(0)


@pytest.fixture
def inputs(random):
    return random.uniform(0, 1, (ROWS, 3)).astype(np.float32)


def test_stump_split_matches_exhaustive_search(random):
    inputs = random.integers(0, 12, (ROWS, 3)).astype(np.float32)
    labels = inputs @ [1.0, 1.1, 0.9] + random.normal(0, 5, ROWS)

    def compute_squared_error(feature, threshold):
        left_mask = inputs[:, feature] <= threshold
        return sum(labels[mask].var() * mask.sum() for mask in (left_mask, ~left_mask))

    error, feature, threshold = min(
        (compute_squared_error(f, t), f, t) for f in range(3) for t in range(11)
    )
    trees, _ = boost(inputs, labels, EVERYONE, NOBODY, SINGLE_STUMP_CONFIG)
    assert (trees[1].feature[0], trees[1].threshold[0]) == (feature, threshold)
    assert trees[1].gain[0] == approx(labels.var() * ROWS - error)
    assert ((labels - predict(trees, inputs)) ** 2).sum() == approx(error)


@pytest.mark.parametrize("quantile", [0.5, 0.9])
def test_quantile_loss_achieves_holdout_coverage_at_megawatt_scale(
    random, inputs, quantile
):
    labels, holdout_labels = (
        1e6 * (inputs[:, 0] + random.exponential(0.1, ROWS)) for _ in range(2)
    )
    trees, _ = boost(
        inputs, labels, EVERYONE, NOBODY, replace(BOOSTING_CONFIG, quantile=quantile)
    )
    predictions = predict(trees, inputs)
    assert (holdout_labels <= predictions).mean() == approx(quantile, abs=0.04)
    assert np.corrcoef(predictions, inputs[:, 0])[0, 1] > 0.95


def test_sample_weights_shift_predicted_median(inputs):
    labels = np.where(np.arange(ROWS) < 0.6 * ROWS, 1.0, 2.0)
    median_params = replace(BOOSTING_CONFIG, trees=0, quantile=0.5)
    assert predict(
        boost(inputs, labels, EVERYONE, NOBODY, median_params)[0], inputs[:1]
    ) == [1.0]
    assert predict(
        boost(inputs, labels, labels, NOBODY, median_params)[0], inputs[:1]
    ) == [2.0]


@pytest.mark.parametrize("share_on", [0.3, 0.7])
def test_median_regression_fits_binary_load(share_on):
    is_on = np.arange(ROWS) < share_on * ROWS
    inputs = is_on[:, None].astype(np.float32)
    labels = 1000.0 * is_on
    trees, _ = boost(
        inputs, labels, EVERYONE, NOBODY, replace(BOOSTING_CONFIG, quantile=0.5)
    )
    assert predict(trees, inputs) == approx(labels, abs=1)


@pytest.mark.parametrize("label_when_missing", [0.0, 10.0])
def test_learns_split_direction_for_missing_values(random, label_when_missing):
    inputs = random.choice([0, 1, np.nan], (ROWS, 1)).astype(np.float32)
    labels = np.nan_to_num(10.0 * inputs[:, 0], nan=label_when_missing).astype(float)
    trees, _ = boost(inputs, labels, EVERYONE, NOBODY, SINGLE_STUMP_CONFIG)
    assert predict(trees, inputs) == approx(labels)


def test_respects_tree_count_and_leaf_limits(random, inputs):
    trees, _ = boost(
        inputs, random.normal(size=ROWS), EVERYONE, NOBODY, BOOSTING_CONFIG
    )
    assert len(trees) == 1 + BOOSTING_CONFIG.trees
    assert max((tree.left == 0).sum() for tree in trees) == BOOSTING_CONFIG.max_leaves
    for tree in trees:
        _, leaf_sizes = np.unique(predict([tree], inputs), return_counts=True)
        assert leaf_sizes.min() >= BOOSTING_CONFIG.min_leaf_weight


def test_main_model_trees_are_limited_only_by_max_leaves(random, inputs):
    params = replace(load.MAIN_PARAMS, trees=9)
    trees, _ = boost(inputs, random.normal(size=ROWS), EVERYONE, NOBODY, params)
    assert {(tree.left == 0).sum() for tree in trees[1:]} == {
        load.MAIN_PARAMS.max_leaves
    }


def test_upper_quantile_model_tracks_load_on_short_series(inputs):
    _, upper_spec = load.build_point_and_upper_specs([], load.MAIN_PARAMS)
    train_inputs = inputs[:150]
    labels = 1000.0 * inputs[:150, 0]
    trees, _ = boost(
        train_inputs,
        labels.astype(float),
        EVERYONE[:150],
        NOBODY[:150],
        upper_spec.settings,
    )
    assert np.corrcoef(predict(trees, train_inputs), labels)[0, 1] > 0.9


def test_validation_rows_are_used_only_for_early_stopping(random, inputs):
    labels = inputs[:, 0] + random.normal(0, 0.5, ROWS)
    is_validation = np.arange(ROWS) >= 1500
    params = replace(BOOSTING_CONFIG, trees=500, patience=10, row_fraction=0.8)
    trees, errors = boost(inputs, labels, 1.0 - is_validation, is_validation, params)
    assert len(errors) == len(trees) == np.argmin(errors) + 11 < 500
    residuals = labels[is_validation] - predict(trees, inputs[is_validation])
    assert errors[-1] == approx(np.sqrt(np.mean(residuals**2)))
    fixed_round_params = replace(params, trees=len(trees) - 1)
    train_only_trees, _ = boost(
        inputs[:1500], labels[:1500], EVERYONE[:1500], NOBODY[:1500], fixed_round_params
    )
    assert predict(train_only_trees, inputs) == approx(predict(trees, inputs))


@pytest.mark.parametrize("quantile", [None, 0.9])
def test_fit_on_single_row_with_missing_features_predicts_its_label(quantile):
    nan_inputs = np.full((1, 2), np.nan, np.float32)
    params = replace(BOOSTING_CONFIG, quantile=quantile, row_fraction=0.5)
    trees, _ = boost(nan_inputs, np.array([7.0]), EVERYONE[:1], NOBODY[:1], params)
    assert predict(trees, np.ones((1, 2), np.float32)) == [7.0]


@pytest.mark.parametrize("rows", [0, 1, 30, ROWS])
def test_prediction_is_vectorized_and_matches_per_tree_traversal(random, inputs, rows):
    class LookupCountingArray(np.ndarray):
        lookups = 0

        def __getitem__(self, index):
            LookupCountingArray.lookups += 1
            return np.asarray(self)[index]

    def get_leaf_value(tree, row):
        node = 0
        while tree.left[node]:
            value = row[tree.feature[node]]
            go_right = (
                not tree.missing_left[node]
                if np.isnan(value)
                else value > tree.threshold[node]
            )
            node = tree.left[node] + go_right
        return tree.value[node]

    inputs[::7, 0] = np.nan
    trees, _ = boost(
        inputs, random.normal(size=ROWS), EVERYONE, NOBODY, BOOSTING_CONFIG
    )
    expected = [
        np.cumsum([get_leaf_value(tree, row) for tree in trees])[-1]
        for row in inputs[:rows]
    ]
    assert predict(trees, inputs[:rows].view(LookupCountingArray)).tolist() == expected
    assert LookupCountingArray.lookups < len(trees)


def test_skips_histograms_for_leaves_with_insufficient_weight_to_split(inputs):
    params = replace(
        BOOSTING_CONFIG, trees=1, min_leaf_weight=0.35 * ROWS, min_leaf_share=1.0
    )
    with mock.patch(
        "yardwatt.models.trees._left_sums", wraps=_left_sums
    ) as histogram_spy:
        trees, _ = boost(inputs, inputs[:, 0].astype(float), EVERYONE, NOBODY, params)
    assert trees[1].left.tolist() == [1, 0, 0]
    assert histogram_spy.call_count == 1
