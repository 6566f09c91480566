"""A binary classification tree, grown by Gini impurity on a small table and applied inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """Rows whose ``feature`` is at most ``threshold`` go to ``low``, and the others to ``high``."""

    feature: int
    threshold: float
    low: Tree
    high: Tree


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int = 8, min_leaf: int = 2
) -> Tree:
    """A tree for boolean ``labels``. A leaf is its majority, true on a tie; equal splits go to the
    first feature.
    """
    majority = bool(2 * labels.sum() >= len(labels))
    least, best = _impurity(labels) - 1e-9, None
    for feature, column in enumerate(features.T if max_depth else ()):
        values = np.unique(column)
        for threshold in (values[:-1] + values[1:]) / 2:
            low = column <= threshold
            impurity = _impurity(labels[low]) + _impurity(labels[~low])
            if impurity < least and min_leaf <= low.sum() <= len(low) - min_leaf:
                least = impurity - 1e-9
                best = (feature, float(threshold))
    if best is None:
        return majority
    low = features[:, best[0]] <= best[1]
    sides = [
        fit_tree(features[side], labels[side], max_depth - 1, min_leaf)
        for side in (low, ~low)
    ]
    return sides[0] if sides[0] == sides[1] else Split(*best, *sides)


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    """The label of each row."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    labels = np.empty(len(features), bool)
    low = features[:, tree.feature] <= tree.threshold
    labels[low], labels[~low] = predict(tree.low, features[low]), predict(
        tree.high, features[~low]
    )
    return labels


def _impurity(labels: np.ndarray) -> float:
    """Gini impurity, weighted by the number of rows."""
    positive = int(labels.sum())
    return 2 * positive * (len(labels) - positive) / max(len(labels), 1)
