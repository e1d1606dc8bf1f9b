"""NumPy gradient-boosted trees, fitted to one terminal's hourly data inside a Spark task.

MLlib's boosting has no quantile loss, and its absolute loss keeps leaf values at the scale of the
gradient, so it converges very slowly on loads in watts. This follows Friedman, "Greedy Function
Approximation" (2001): fit a tree to the gradient, then set each leaf to its loss-minimising value.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace
from operator import itemgetter
from typing import NamedTuple

import numpy as np

# Split gains below this threshold are floating-point noise.
_MIN_GAIN = 1e-9

# Approximate number of (tree, row) pairs per batch during prediction.
_TRAVERSAL_BATCH_SIZE = 16_000


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters.

    Setting ``quantile`` selects quantile loss (0.5 is absolute error) instead of squared error.
    Without ``max_depth``, only ``max_leaves`` limits the shape of a tree. The minimum leaf weight
    is ``min_leaf_weight`` or, for a short series, ``min_leaf_share`` of the total weight. Splits
    are evaluated at ``bins`` quantiles of each feature.
    """

    trees: int
    learning_rate: float
    max_leaves: int
    max_depth: int | None = None
    quantile: float | None = None
    min_leaf_weight: float = 20.0
    min_leaf_share: float = 0.125
    row_fraction: float = 1.0
    patience: int | None = None
    bins: int = 32
    seed: int = 42


class Tree(NamedTuple):
    """A tree as per-node arrays. ``left`` is 0 for a leaf; the right child is at ``left + 1``."""

    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    value: np.ndarray


SCORING_FIELDS = tuple(name for name in Tree._fields if name != "gain")


class _SplitCandidates(NamedTuple):
    """Candidate splits, in groups of ``bins`` ascending thresholds on one feature.

    ``row_bins`` holds, for each row and group, the first candidate that sends the row left.
    """

    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    row_bins: np.ndarray


def _compute_bin_thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """Return thresholds at a feature's distinct values or quantiles, padded with float32 max."""
    bin_edges = np.unique(values)[:-1]
    if len(bin_edges) > bins - 2:
        bin_edges = np.quantile(values, np.linspace(0, 1, bins)[1:-1], method="lower")
    return np.pad(
        bin_edges, (0, bins - len(bin_edges)), constant_values=np.finfo(np.float32).max
    )


def _build_split_candidates(
    features: np.ndarray, train_mask: np.ndarray, bins: int
) -> _SplitCandidates:
    """Bin each feature and build its candidate splits.

    Missing values are tried on both sides of a split if the training data has any. Otherwise they
    are imputed with the median.
    """
    feature = []
    threshold = []
    missing_left = []
    row_bins = []
    for index, column in enumerate(features.T):
        missing_mask = np.isnan(column)
        train_values = column[train_mask & ~missing_mask]
        bin_edges = _compute_bin_thresholds(train_values, bins)
        for fill_value in (
            (-np.inf, np.inf)
            if missing_mask[train_mask].any()
            else (np.median(train_values),)
        ):
            imputed = np.where(missing_mask, fill_value, column)
            row_bins.append(len(feature) + np.searchsorted(bin_edges[:-1], imputed))
            feature.extend([index] * bins)
            threshold.extend(bin_edges)
            missing_left.extend(fill_value <= bin_edges)
    return _SplitCandidates(
        np.array(feature),
        np.array(threshold),
        np.array(missing_left),
        np.column_stack(row_bins),
    )


def _left_sums(
    cells: np.ndarray, nodes: int, pull: np.ndarray, bins: int
) -> np.ndarray:
    """Sum ``pull`` over the rows sent left, for each node and candidate split.

    ``pull`` holds each row's weighted gradient (real part) and weight (imaginary part). ``cells``
    holds each row's bin indices, offset by node into a flattened histogram.
    """
    num_groups = cells.shape[1]
    histogram = np.zeros(nodes * num_groups * bins, complex)
    np.add.at(histogram, cells.ravel(), pull.repeat(num_groups))
    return histogram.reshape(-1, bins).cumsum(axis=1).reshape(nodes, -1)


def _find_best_splits(
    left_sums: np.ndarray, min_weight: float
) -> list[tuple[float, int, int]]:
    """Return (gain, node, candidate) for each node's best split, if any, by descending gain.

    The gain is the reduction in the squared error of the gradient.
    """
    gradient = left_sums.real
    weight = left_sums.imag.copy()
    total_gradient = gradient[:, -1:]
    total_weight = weight[:, -1:]
    weight_product = total_weight - weight
    weight_product *= weight
    # The product of the child weights is below this bound exactly when one is under min_weight.
    below_min_weight = weight_product < min_weight * np.maximum(
        total_weight - min_weight, min_weight
    )
    np.putmask(weight_product, below_min_weight, np.inf)
    gain = weight * (total_gradient / total_weight)
    gain -= gradient
    gain *= gain
    gain /= weight_product
    best_candidates = enumerate(gain.argmax(axis=1).tolist())
    splits = [
        (gain.item(node, candidate) * weight.item(node, -1), node, candidate)
        for node, candidate in best_candidates
    ]
    return sorted(
        [s for s in splits if s[0] > _MIN_GAIN], key=itemgetter(0), reverse=True
    )


def _compute_child_sums(
    parent_sums: np.ndarray,
    smaller_children: Sequence[int],
    node_ids: np.ndarray,
    row_bins: np.ndarray,
    pull: np.ndarray,
) -> np.ndarray:
    """Return ``_left_sums`` for each parent's smaller child by weight, followed by their siblings.

    The siblings' sums are derived by histogram subtraction.
    """
    num_parents, num_candidates = parent_sums.shape
    node_offsets = np.full(smaller_children[-1] + 2, -1)
    node_offsets[smaller_children] = np.arange(
        0, num_parents * num_candidates, num_candidates
    )
    row_offsets = node_offsets.take(node_ids, mode="clip")
    row_idx = (row_offsets >= 0).nonzero()[0]
    cells = row_bins.take(row_idx, axis=0)
    cells += row_offsets.take(row_idx)[:, None]
    child_sums = _left_sums(
        cells, num_parents, pull.take(row_idx), num_candidates // row_bins.shape[1]
    )
    return np.concatenate([child_sums, parent_sums - child_sums])


def _grow_tree(
    candidates: _SplitCandidates,
    gradient: np.ndarray,
    weight: np.ndarray,
    params: BoostingParams,
) -> tuple[Tree, np.ndarray]:
    """Grow a tree level by level and return it with each row's leaf index.

    Rows with zero weight do not affect the splits.
    """
    row_bins = candidates.row_bins
    max_nodes = 2 * params.max_leaves - 1
    (split, left, group), gain = np.zeros((3, max_nodes), int), np.zeros(max_nodes)
    # An unsplit node sends all rows left and points to itself, so its rows stay in place.
    next_node = np.arange(max_nodes)
    bin_threshold = np.full(max_nodes, len(candidates.feature))
    row_start = np.arange(0, row_bins.size, row_bins.shape[1])
    node_ids = np.zeros(len(weight), int)
    num_nodes = 1
    min_split_weight = 2 * params.min_leaf_weight
    # With the weight as the imaginary part, one histogram sums both gradient and weight.
    gradient_stats = weight * (gradient + 1j)
    left_sums = _left_sums(row_bins, num_nodes, gradient_stats, params.bins)
    active_nodes = [0]
    levels = itertools.count(1) if left_sums.item(-1).imag >= min_split_weight else ()
    for depth in levels:
        best_splits = _find_best_splits(left_sums, params.min_leaf_weight)[
            : (max_nodes - num_nodes) // 2
        ]
        parents, smaller_children, splittable = [], [], {}
        for split_gain, active_idx, candidate in best_splits:
            parent = active_nodes[active_idx]
            split[parent] = bin_threshold[parent] = candidate
            left[parent] = next_node[parent] = num_nodes
            gain[parent], group[parent] = split_gain, candidate // params.bins
            left_weight = left_sums.item(active_idx, candidate).imag
            child_weights = (
                left_weight,
                left_sums.item(active_idx, -1).imag - left_weight,
            )
            smaller_side = child_weights[0] > child_weights[1]
            if child_weights[not smaller_side] >= min_split_weight:
                for side in (0, 1):
                    if child_weights[side] >= min_split_weight:
                        splittable[num_nodes + side] = (
                            len(parents),
                            side != smaller_side,
                        )
                parents.append(active_idx)
                smaller_children.append(num_nodes + smaller_side)
            num_nodes += 2
        node_ids = next_node.take(node_ids) + (
            row_bins.take(row_start + group.take(node_ids))
            > bin_threshold.take(node_ids)
        )
        if depth == params.max_depth or num_nodes == max_nodes or not splittable:
            break
        left_sums = _compute_child_sums(
            left_sums.take(parents, axis=0),
            smaller_children,
            node_ids,
            row_bins,
            gradient_stats,
        )
        left_sums = left_sums.take(
            [
                parent_idx + is_larger * len(parents)
                for parent_idx, is_larger in splittable.values()
            ],
            axis=0,
        )
        active_nodes = list(splittable)
    split_idx = split[:num_nodes]
    split_rules = (
        candidates.feature[split_idx],
        candidates.threshold[split_idx],
        candidates.missing_left[split_idx],
    )
    return (
        Tree(
            *split_rules, left[:num_nodes], gain[:num_nodes], value=np.zeros(num_nodes)
        ),
        node_ids,
    )


def _gradient(residual: np.ndarray, quantile: float | None) -> np.ndarray:
    """Return the negative gradient of the loss for each row, or 0 where the residual is 0."""
    if quantile is None:
        return residual
    return quantile * (residual > 0) - (1 - quantile) * (residual < 0)


def _leaf_values(
    leaf_ids: np.ndarray,
    nodes: int,
    residual: np.ndarray,
    weight: np.ndarray,
    quantile: float | None,
) -> np.ndarray:
    """Compute the weighted mean or weighted quantile of the residuals in each leaf."""
    leaf_weights = np.bincount(leaf_ids, weight, nodes)
    if quantile is None or not leaf_weights.any():
        return np.bincount(leaf_ids, weight * residual, nodes) / np.where(
            leaf_weights > 0, leaf_weights, 1
        )
    order = weight.nonzero()[0]
    order = order[residual[order].argsort()]
    order = order[
        leaf_ids[order].astype(np.min_scalar_type(nodes)).argsort(kind="stable")
    ]
    quantile_idx = (
        weight[order]
        .cumsum()
        .searchsorted(leaf_weights.cumsum() - (1 - quantile) * leaf_weights)
    )
    return np.where(
        leaf_weights > 0, residual[order.take(quantile_idx, mode="clip")], 0.0
    )


def boost(
    features: np.ndarray,
    label: np.ndarray,
    weight: np.ndarray,
    validation_mask: np.ndarray,
    params: BoostingParams,
) -> tuple[list[Tree], list[float]]:
    """Fit boosted trees to the rows with positive weight. The first tree is a constant baseline.

    If ``patience`` is set, also return the validation RMSE after each tree, and stop early after
    that many trees without improvement.
    """
    relative_min_weight = params.min_leaf_share * weight.sum()
    params = replace(
        params, min_leaf_weight=min(params.min_leaf_weight, relative_min_weight)
    )
    candidates = _build_split_candidates(features, weight > 0, params.bins)
    rng = np.random.default_rng(params.seed)
    baseline = _leaf_values(
        np.zeros(len(label), int), 1, label, weight, params.quantile
    )
    trees = [
        Tree(
            *(np.zeros(1, dtype) for dtype in (int, np.float32, bool, int, float)),
            baseline,
        )
    ]
    residual, rmse_history = label - baseline, []
    while True:
        if params.patience is not None and validation_mask.any():
            rmse_history.append(float(np.sqrt(np.mean(residual[validation_mask] ** 2))))
            if (
                len(rmse_history) - 1 - rmse_history.index(min(rmse_history))
                >= params.patience
            ):
                return trees, rmse_history
        if len(trees) > params.trees:
            return trees, rmse_history
        subsample_weight = weight.copy()
        if params.row_fraction < 1:
            subsample_weight[weight > 0] *= (
                rng.random(np.count_nonzero(weight)) < params.row_fraction
            )
        tree, leaf_ids = _grow_tree(
            candidates, _gradient(residual, params.quantile), subsample_weight, params
        )
        leaf_values = _leaf_values(
            leaf_ids, len(tree.left), residual, subsample_weight, params.quantile
        )
        trees.append(tree._replace(value=params.learning_rate * leaf_values))
        residual -= trees[-1].value[leaf_ids]


def _predict_per_tree(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the leaf value for each tree and row, using a vectorized level-by-level traversal."""
    feature, threshold, missing_left, left, value = (
        np.concatenate([getattr(tree, name) for tree in trees])
        for name in SCORING_FIELDS
    )
    root_ids = np.cumsum([0, *(len(tree.left) for tree in trees[:-1])]).repeat(
        len(features)
    )
    node_ids = root_ids.copy()
    active_idx = left[root_ids].nonzero()[0]
    while len(active_idx):
        active_nodes = node_ids[active_idx]
        feature_values = features[active_idx % len(features), feature[active_nodes]]
        go_right = (feature_values > threshold[active_nodes]) | (
            np.isnan(feature_values) & ~missing_left[active_nodes]
        )
        node_ids[active_idx] = child_ids = (
            root_ids[active_idx] + left[active_nodes] + go_right
        )
        active_idx = active_idx[left[child_ids] > 0]
    return value[node_ids].reshape(len(trees), len(features))


def predict(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Predict each row by summing its leaf values across all trees."""
    predictions = np.zeros(len(features))
    trees_per_batch = 1 + _TRAVERSAL_BATCH_SIZE // max(len(features), 1)
    for start in range(0, len(trees), trees_per_batch):
        for leaf_values in _predict_per_tree(
            trees[start : start + trees_per_batch], features
        ):
            predictions += leaf_values
    return predictions
