"""Squared-loss boosted regression trees for several training sets in one pass.

The models of a cross-validation differ only in the rows they may see, so they
grow together: each tree level needs one sum of histograms, with a cell for
every model, node, feature and value bin.  Residuals are summed as whole
numbers, and rows are drawn by a hash of their key, so the trees are the same
however the rows are spread over tasks.

A tree is complete: node ``i`` has the children ``2i + 1`` and ``2i + 2``.  A
node without a useful split sends every row to the left.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Adds (or takes the minimum or maximum of) one array over all tasks.
Combine = Callable[[np.ndarray, np.ufunc], np.ndarray]
RESIDUAL_BITS = 32  # residuals are rounded to this many bits below the largest absolute label


def leaves(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Leaf number of every row of ``x`` in one tree."""
    node = np.zeros(len(x), dtype=np.int64)
    rows = np.arange(len(x))
    while node.size and node[0] < len(feature):
        node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
    return node - len(feature)


def split_nodes(feature: list, threshold: list, value: list, cover: list) -> dict[str, list]:
    """A complete tree as linked nodes, without those that send every row to the left."""
    out = {k: [] for k in ("left", "right", "feature", "threshold", "value", "cover")}

    def add(node: int) -> int:
        while node < len(feature) and threshold[node] == np.inf:
            node = 2 * node + 1
        place, leaf = len(out["left"]), node - len(feature)
        row = (-1, -1, -1, 0.0, value[leaf], max(cover[leaf], 1)) if leaf >= 0 else (0, 0, feature[node], threshold[node], 0.0, 0)
        for column, v in zip(out.values(), row):
            column.append(v)
        if leaf < 0:
            out["left"][place], out["right"][place] = add(2 * node + 1), add(2 * node + 2)
            out["cover"][place] = sum(out["cover"][out[side][place]] for side in ("left", "right"))
        return place

    add(0)
    return out


def uniform(key: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """A number in [0, 1) for each key, another one in every tree."""
    with np.errstate(over="ignore"):
        z = key.astype(np.uint64) + np.uint64(seed * 1_000_003 + tree + 1) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
        z ^= z >> np.uint64(31)
    return (z >> np.uint64(11)) / 2.0 ** 53


def drawn(key: np.ndarray, tree: int, seed: int, share: float) -> np.ndarray:
    """Whether each row takes part in a tree: true for about ``share`` of the keys."""
    return uniform(key, tree, seed) < share


def best_splits(hist: np.ndarray, low: np.ndarray, high: np.ndarray):
    """The split of every node that lowers the squared error most.

    ``hist`` holds row counts and residual sums by (model, node, feature, bin);
    ``low`` and ``high`` are the extreme values in each model's bins.  The threshold lies
    midway between the nearest values on both sides; ties go to the first
    feature and value.  Returns feature, threshold and the (count, sum) of both sides.
    """
    left = hist.cumsum(axis=-1)
    whole = left[..., -1:]
    right = whole - left
    filled = (left[0] > 0) & (right[0] > 0)
    gap = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gain = np.where(filled, gap ** 2 * left[0] * right[0] / np.maximum(whole[0], 1), 0.0)
    flat = gain.reshape(*gain.shape[:2], -1)
    best = flat.argmax(axis=-1)
    splits = np.take_along_axis(flat, best[..., None], -1)[..., 0] > 0
    feature, bin_ = np.divmod(best, hist.shape[-1])
    m, w = np.indices(best.shape)
    following = (hist[0][m, w, feature] > 0) & (np.arange(hist.shape[-1]) > bin_[..., None])
    below, above = high[m, feature, bin_], low[m, feature, following.argmax(axis=-1)]
    with np.errstate(invalid="ignore"):
        middle = below + (above - below) / 2
    threshold = np.where(splits, np.where(middle < above, middle, below), np.inf)
    sides = np.stack([left[:, m, w, feature, bin_], right[:, m, w, feature, bin_]], axis=-1)
    unsplit = np.stack([whole[:, :, :, 0, 0], np.zeros_like(whole[:, :, :, 0, 0])], axis=-1)
    return np.where(splits, feature, 0), threshold, np.where(splits[..., None], sides, unsplit)


def grow(x: np.ndarray, y: np.ndarray, key: np.ndarray, member: np.ndarray, cuts: list[list[np.ndarray]],
         earlier: list[list[tuple]], n_trees: int, params: dict, combine: Combine) -> list[tuple]:
    """The next ``n_trees`` trees of each model, as (model, tree, base, feature, threshold, value, cover).

    ``x[m]`` holds the rows as model ``m`` sees them, ``member[m]`` marks those it learns from,
    ``cuts[m][f]`` are the upper bounds of feature ``f``'s bins and ``earlier[m]`` the trees grown
    so far.  Nothing in a model depends on rows that it doesn't learn from.  A model
    predicts ``base``, its mean label, plus the ``value`` of the row's leaf in every tree;
    ``cover`` counts the drawn rows in each leaf.
    """
    n_models, n_features, depth = len(member), x.shape[2], params["max_depth"]
    n_bins = max(len(c) for of_model in cuts for c in of_model)
    bins = np.zeros(x.shape, dtype=np.int64)
    low, high = np.full((n_models, n_features, n_bins), np.inf), np.full((n_models, n_features, n_bins), -np.inf)
    for m, f in np.ndindex(n_models, n_features):
        bins[m, :, f] = np.minimum(np.searchsorted(cuts[m][f], x[m, :, f]), len(cuts[m][f]) - 1)
        np.minimum.at(low[m, f], bins[m, member[m], f], x[m, member[m], f])
        np.maximum.at(high[m, f], bins[m, member[m], f], x[m, member[m], f])
    low, high = combine(low, np.minimum), combine(high, np.maximum)
    largest = combine(np.array([np.abs(y[m]).max(initial=0.0) for m in member]), np.maximum)
    scale = np.exp2(RESIDUAL_BITS - np.ceil(np.log2(np.where(largest > 0, largest, 1.0))))

    sums = combine(np.array([[m.sum(), np.rint(y[m] * s).astype(np.int64).sum()] for m, s in zip(member, scale)], dtype=np.int64), np.add)
    base = sums[:, 1] / np.maximum(sums[:, 0], 1) / scale
    predicted = np.repeat(base[:, None], len(y), axis=1)
    for m, trees in enumerate(earlier):
        for feature, threshold, value in trees:
            predicted[m] += value[leaves(x[m], feature, threshold)]

    grown = []
    models = np.arange(n_models)[:, None]
    first = len(earlier[0])
    for tree in range(first, first + n_trees):
        model, row = np.nonzero(member & drawn(key, tree, params["seed"], params["subsample"]))
        residual = np.rint((y[row] - predicted[model, row]) * scale[model])
        weights = np.repeat(residual, n_features)
        place = np.arange(n_features) * n_bins + bins[model, row]
        node = np.zeros(predicted.shape, dtype=np.int64)
        features, thresholds = [], []
        for level in range(depth):
            shape = (n_models, 2 ** level, n_features, n_bins)
            cell = ((model * 2 ** level + node[model, row]) * n_features * n_bins)[:, None] + place
            size = int(np.prod(shape))
            hist = np.stack([np.bincount(cell.ravel(), minlength=size),
                             np.bincount(cell.ravel(), weights, size).astype(np.int64)])
            feature, threshold, sides = best_splits(combine(hist, np.add).reshape(2, *shape), low, high)
            node = 2 * node + (x[models, np.arange(len(y)), feature[models, node]] > threshold[models, node])
            features.append(feature)
            thresholds.append(threshold)
        count, total = sides.reshape(2, n_models, -1)
        value = params["learning_rate"] * total / np.maximum(count, 1) / scale[:, None]
        predicted += value[models, node]
        feature, threshold = np.concatenate(features, axis=1), np.concatenate(thresholds, axis=1)
        grown += [(m, tree, float(base[m]), feature[m].tolist(), threshold[m].tolist(), value[m].tolist(), count[m].tolist())
                  for m in range(n_models)]
    return grown
