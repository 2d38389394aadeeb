"""Regression trees of one series, small enough to be grown inside a task.

All trees of a forest grow together, one level at a time, from histograms of binned
features.  Bins, gains and pruning follow Spark ML's tree regressors, so boosted trees,
which draw nothing at random, are the same as theirs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """Nodes in arrays, the root first.  A node's right child follows its left one."""

    depth: int
    importance: np.ndarray  # summed gain of each feature
    feature: np.ndarray  # -1 in a leaf
    value: np.ndarray  # the highest value that goes left, or a leaf's prediction
    left: np.ndarray


def split_points(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Thresholds that cut ``values`` into at most ``max_bins`` bins of about equal size."""
    max_bins = min(max_bins, len(values))
    distinct, counts = np.unique(values, return_counts=True)
    between = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return between
    points, size = [], len(values) / max_bins
    target, reached = size, np.cumsum(counts).tolist()
    for i, (before, after) in enumerate(zip(reached, reached[1:])):
        if abs(before - target) < abs(after - target):
            points.append(between[i])
            target += size
    return np.array(points)


def _variance(n: np.ndarray, total: np.ndarray, squares: np.ndarray) -> np.ndarray:
    return (squares - total * total / n) / n


def grow(x: np.ndarray, y: np.ndarray, times: np.ndarray, depth: int, max_bins: int, tried: int, rng) -> list[Tree]:
    """One tree for each row of ``times``, which says how often the tree sees each example.

    Each node tries ``tried`` features drawn at random.
    """
    points = [split_points(column, max_bins) for column in x.T]
    bins = np.stack([np.searchsorted(p, column) for p, column in zip(points, x.T)], axis=1)
    width = 1 + max(len(p) for p in points)
    cuts = np.zeros((len(points), width))
    for f, p in enumerate(points):
        cuts[f, : len(p)] = p

    at, rows = np.nonzero(times)
    n = times[at, rows].astype(float)
    sums = np.stack([n, n * y[rows], n * y[rows] * y[rows]])
    tree, first, levels = np.arange(len(times)), 0, []
    while True:
        size = len(tree)
        count, total, squares = (np.bincount(at, s, size) for s in sums)
        leaf = total / count
        gain, feature, cut = np.zeros(size), np.full(size, -1), np.zeros(size, int)
        if len(levels) < depth:
            impurity = _variance(count, total, squares)
            chosen = np.argsort(rng.random((size, x.shape[1])), axis=1)[:, :tried] if tried < x.shape[1] else np.arange(tried)
            for candidate in np.broadcast_to(np.sort(chosen), (size, tried)).T:
                cell = at * width + bins[rows, candidate[at]]
                low = [np.bincount(cell, s, size * width).reshape(size, width).cumsum(axis=1)[:, :-1] for s in sums]
                high = [s[:, None] - part for s, part in zip((count, total, squares), low)]
                with np.errstate(divide="ignore", invalid="ignore"):
                    inside = low[0] / count[:, None] * _variance(*low) + high[0] / count[:, None] * _variance(*high)
                gains = np.where((low[0] > 0) & (high[0] > 0), impurity[:, None] - inside, -1.0)
                if gains.shape[1]:
                    best = gains.argmax(axis=1)
                    most = gains[np.arange(size), best]
                    better = most > gain
                    gain, feature, cut = np.where(better, most, gain), np.where(better, candidate, feature), np.where(better, best, cut)
        split = feature >= 0
        left = np.where(split, first + size + 2 * (np.cumsum(split) - 1), -1)
        levels.append((tree, feature, np.where(split, cuts[feature, cut], leaf), left, gain * count, leaf))
        if not split.any():
            break
        stays = split[at]
        at, rows, sums = at[stays], rows[stays], sums[:, stays]
        at = left[at] - first - size + (bins[rows, feature[at]] > cut[at])
        tree, first = np.repeat(tree[split], 2), first + size
    return _separate(levels, len(times), x.shape[1])


def _separate(levels: list[tuple], trees: int, features: int) -> list[Tree]:
    """The single trees, in which leaves of one parent that predict the same are merged into it."""
    tree, feature, value, left, gain, leaf = (np.concatenate(column) for column in zip(*levels))
    level = np.repeat(np.arange(len(levels)), [len(part[0]) for part in levels])
    for depth in range(len(levels) - 2, -1, -1):
        inner = np.flatnonzero((level == depth) & (feature >= 0))
        a, b = left[inner], left[inner] + 1
        same = (feature[a] < 0) & (feature[b] < 0) & (value[a] == value[b])
        merged = inner[same]
        feature[merged], value[merged] = -1, value[a[same]]
    used = level == 0
    for depth in range(len(levels) - 1):
        inner = np.flatnonzero((level == depth) & (feature >= 0) & used)
        used[left[inner]] = used[left[inner] + 1] = True
    made = []
    for t in range(trees):
        mine = np.flatnonzero(used & (tree == t))
        inner = feature[mine] >= 0
        importance = np.bincount(feature[mine][inner], gain[mine][inner], features)
        children = np.where(inner, np.searchsorted(mine, left[mine]), -1)
        made.append(Tree(int(level[mine].max()), importance, feature[mine], value[mine], children))
    return made


def predict(tree: Tree, x: np.ndarray) -> np.ndarray:
    """The tree's prediction for each row of ``x``."""
    at, every = np.zeros(len(x), int), np.arange(len(x))
    while (inner := tree.feature[at] >= 0).any():
        at = np.where(inner, tree.left[at] + (x[every, tree.feature[at]] > tree.value[at]), at)
    return tree.value[at]


def grow_forest(x: np.ndarray, y: np.ndarray, trees: int, depth: int, max_bins: int, tried: int, rng) -> list[tuple[float, Tree]]:
    """Trees of equal weight, each grown from examples drawn with replacement."""
    times = rng.poisson(1.0, (trees, len(y)))
    times[times.sum(axis=1) == 0] = 1
    return [(1.0, tree) for tree in grow(x, y, times, depth, max_bins, tried, rng)]


def boost(x: np.ndarray, y: np.ndarray, rounds: int, step: float, depth: int, max_bins: int) -> list[tuple[float, Tree]]:
    """Trees with their weights, each fitted to what those before it leave of the squared error."""
    made, left_over, predicted = [], y, np.zeros(len(y))
    for weight in [1.0] + [step] * (rounds - 1):
        (tree,) = grow(x, left_over, np.ones((1, len(y)), int), depth, max_bins, x.shape[1], None)
        made.append((weight, tree))
        predicted = predicted + weight * predict(tree, x)
        left_over = 2 * (y - predicted)
    return made
