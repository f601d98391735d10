"""Small gradient-boosted trees for a few numeric features."""

from __future__ import annotations

import numpy as np

#: (feature, threshold, tree if the feature is at most that, tree if above) or a leaf's value.
Tree = tuple | float


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int) -> Tree:
    """The tree whose leaves lower the loss most, split by split."""
    total, weight = slope.sum(), curve.sum() + 1
    best = (1e-6, None)
    for f in range(x.shape[1]) if depth else ():
        for at in np.unique(x[:, f])[:-1]:
            low = x[:, f] <= at
            s, w = slope[low].sum(), curve[low].sum() + 1
            gain = s * s / w + (total - s) ** 2 / (weight - w + 1) - total * total / weight
            if gain > best[0]:
                best = (gain, (f, float(at), low))
    if best[1] is None:
        return float(total / weight)
    f, at, low = best[1]
    return f, at, _grow(x[low], slope[low], curve[low], depth - 1), _grow(x[~low], slope[~low], curve[~low], depth - 1)


def _leaf(tree: Tree, row: tuple) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def predict(trees: list[Tree], row: tuple, rate: float = 0.3) -> float:
    """The probability of the positive class."""
    return float(1 / (1 + np.exp(-rate * sum(_leaf(tree, row) for tree in trees))))


def fit(x: np.ndarray, y: np.ndarray, times: np.ndarray, trees: int = 30, depth: int = 2, rate: float = 0.3) -> list[Tree]:
    """Boosted trees for labels 0 and 1, each fitted to the slope of the logistic loss. ``times``
    says how often each row occurs."""
    grown: list[Tree] = []
    score = np.zeros(len(y))
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        tree = _grow(x, times * (y - p), times * p * (1 - p), depth)
        grown.append(tree)
        score += rate * np.array([_leaf(tree, row) for row in x])
    return grown
