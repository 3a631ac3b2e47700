"""A binary decision tree classifier (CART with Gini impurity) for small datasets, with vectorized prediction."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class SplitNode(NamedTuple):
    """An internal node. Each child is either another split or a leaf holding the predicted class."""

    feature: int
    threshold: float
    at_most: SplitNode | bool
    above: SplitNode | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_samples_leaf: int
) -> SplitNode | bool:
    """Fit a tree by splitting greedily until a node is pure, too deep or too small. Empty input returns False."""
    majority_class = bool(2 * labels.sum() > len(labels))
    if (
        max_depth == 0
        or len(labels) < 2 * min_samples_leaf
        or labels.all()
        or not labels.any()
    ):
        return majority_class
    order = np.argsort(features, axis=0, kind="stable")
    sorted_values = np.take_along_axis(features, order, axis=0)
    n_left = np.arange(1, len(labels))[:, None]
    n_right = len(labels) - n_left
    left_positives = np.cumsum(labels[order], axis=0)[:-1]
    right_positives = labels.sum() - left_positives
    impurity = left_positives * (1 - left_positives / n_left) + right_positives * (
        1 - right_positives / n_right
    )
    impurity[
        (sorted_values[:-1] == sorted_values[1:])
        | (np.minimum(n_left, n_right) < min_samples_leaf)
    ] = np.inf
    row, feature = np.unravel_index(np.argmin(impurity), impurity.shape)
    if np.isinf(impurity[row, feature]):
        return majority_class

    threshold = float(sorted_values[row : row + 2, feature].mean())
    is_left = features[:, feature] <= threshold
    left, right = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
        for mask in (is_left, ~is_left)
    )
    return left if left == right else SplitNode(int(feature), threshold, left, right)


def classify(tree: SplitNode | bool, features: np.ndarray) -> np.ndarray:
    """Predict the class of each row."""
    if isinstance(tree, bool) or not len(features):
        return np.full(len(features), tree is True)
    is_left = features[:, tree.feature] <= tree.threshold
    classes = np.empty(len(features), bool)
    classes[is_left], classes[~is_left] = classify(
        tree.at_most, features[is_left]
    ), classify(tree.above, features[~is_left])
    return classes
