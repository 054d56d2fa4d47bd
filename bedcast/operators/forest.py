"""A compact regression forest in NumPy, for fitting one small forest per series inside a task.

Trees are grown level by level on binned features: at each level one weighted ``bincount`` over
(node, feature, bin) gives the candidate splits of the open nodes of many trees at once, so a
forest of depth ``d`` costs ``d`` vectorised passes. Bootstrap row weights give each tree its own
sample; every feature is considered at every split.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_BINS = 16
#: Rows of all trees that grow at the same time; few enough for a processor's cache.
GROUP_ROWS = 100_000


@dataclass
class Forest:
    edges: list[np.ndarray]  # per feature: ascending bin edges
    feature: np.ndarray  # (trees, nodes) split feature, -1 for a leaf
    threshold: np.ndarray  # (trees, nodes) rows with bin <= threshold go left
    value: np.ndarray  # (trees, nodes) node mean
    depth: int


def _bin_edges(X: np.ndarray, max_bins: int) -> list[np.ndarray]:
    return [np.unique(qs) for qs in np.quantile(X, np.linspace(0, 1, max_bins + 1)[1:-1], axis=0).T]


def _binned(X: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, X[:, j], side="right") for j, e in enumerate(edges)], axis=1)


def _telling(Xb: np.ndarray, bins: list[int]) -> np.ndarray:
    """The features with a split that no earlier feature has; the others would never be chosen."""
    seen: set[bytes] = {np.zeros(len(Xb), dtype=bool).tobytes()}
    telling = []
    for j, nb in enumerate(bins):
        right = Xb[:, j] > np.arange(nb - 1)[:, None]
        splits = {side.tobytes() for side in right ^ right[:, :1]}
        if not splits <= seen:
            telling.append(j)
            seen |= splits
    return np.array(telling, dtype=np.int64)


def _sums_left(bin_of: np.ndarray, first: np.ndarray, at: np.ndarray, row: np.ndarray, weights: tuple[np.ndarray, ...],
               totals: tuple[np.ndarray, ...], n_bins: int) -> list[np.ndarray]:
    """For each of the ``weights``, its sums up to and with every bin (columns) in every node (lines).

    The bins of all features stand side by side, those of a feature from its number in ``first`` on.
    """
    cell = bin_of.take(row, axis=1)
    cell += at * n_bins
    cell = cell.ravel()
    out = []
    for w, total in zip(weights, totals):
        sums = np.bincount(cell, weights=np.tile(w, len(first)), minlength=len(total) * n_bins).reshape(-1, n_bins)
        sums[:, first[1:]] -= total[:, None]  # each feature starts from 0 again
        out.append(np.cumsum(sums, axis=1, out=sums))
    return out


def _grow(trees: np.ndarray, boot: np.ndarray, Xb: np.ndarray, y: np.ndarray, feature: np.ndarray, threshold: np.ndarray,
          value: np.ndarray, max_depth: int, min_leaf: float, bins: list[int]) -> None:
    """Grow the numbered trees from their row weights ``boot``, into their rows of the three node tables.

    The open nodes of a level are numbered from 0 over all trees; ``at`` is the number of the node that a row is in.
    Only the lighter child of a split is summed from its rows. The other one has what is left of its parent's sums.
    """
    used = _telling(Xb, bins)
    sizes = np.array(bins)[used]
    n, n_bins, first = len(Xb), int(sizes.sum()), np.cumsum(sizes) - sizes
    split_feature = np.repeat(used, sizes)
    split_bin = np.arange(n_bins) - np.repeat(first, sizes)
    bin_of = np.ascontiguousarray(Xb[:, used].T) + first[:, None]
    right_of = (Xb.T[split_feature] > split_bin[:, None]).ravel()  # for each split, the rows that go right
    node_tree, node = trees, np.zeros(len(trees), dtype=np.int64)
    at, row = np.nonzero(boot)
    w = boot[at, row]
    wy = w * y[row]
    cnt, tot = np.bincount(at, weights=w), np.bincount(at, weights=wy)
    value[node_tree, node] = tot / cnt
    # A node lighter than two leaves is a leaf.
    if not n_bins or not max_depth or n < 2 * min_leaf:
        return
    lw, ly = _sums_left(bin_of, first, at, row, (w, wy), (cnt, tot), n_bins)
    for level in range(1, max_depth + 1):
        rw, ry = cnt[:, None] - lw, tot[:, None] - ly
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = ly * ly
            gain /= lw
            ry *= ry
            ry /= rw
        gain += ry
        np.copyto(gain, -np.inf, where=np.minimum(lw, rw, out=rw) < min_leaf)
        best = gain.argmax(axis=1)
        most = gain[np.arange(len(best)), best]
        split = np.flatnonzero(np.isfinite(most) & (most > tot * tot / cnt + 1e-9))
        best, node_tree, node = best[split], node_tree[split], node[split]
        feature[node_tree, node], threshold[node_tree, node] = split_feature[best], split_bin[best]
        # Line 0 has the left children, line 1 the right ones.
        l_cnt, l_tot = lw[split, best], ly[split, best]
        cnt, tot = np.stack([l_cnt, cnt[split] - l_cnt]), np.stack([l_tot, tot[split] - l_tot])
        node = 2 * node + [[1], [2]]
        value[node_tree, node] = tot / cnt
        heavy = (cnt[1] >= cnt[0]).astype(np.int64)
        going = np.flatnonzero(np.maximum(cnt[0], cnt[1]) >= 2 * min_leaf)
        if level == max_depth or not len(going):
            break
        # The heavier children are the next level's first nodes; the lighter ones that are no leaves follow.
        heavy, parent, k = heavy[going], split[going], len(going)
        large = np.flatnonzero(cnt[1 - heavy, going] >= 2 * min_leaf)
        side, child = np.concatenate([heavy, 1 - heavy[large]]), np.concatenate([going, going[large]])
        number = np.full(2 * len(lw), -1)  # of each node's left and right child
        number[2 * parent + heavy] = np.arange(k)
        number[2 * parent + 1 - heavy] = k + np.arange(k)
        goes = np.zeros(len(lw), dtype=np.int64)
        goes[split] = best * n
        at = number[2 * at + right_of[goes[at] + row]]
        light = np.flatnonzero(at >= k)
        totals = cnt[1 - heavy, going], tot[1 - heavy, going]
        sums = _sums_left(bin_of, first, at[light] - k, row[light], (w[light], wy[light]), totals, n_bins)
        lw, ly = (np.concatenate([whole[parent] - part, part[large]]) for whole, part in zip((lw, ly), sums))
        number = np.full(2 * k + 1, -1)
        number[:k] = np.arange(k)
        number[k + large] = k + np.arange(len(large))
        at = number[at]
        kept = np.flatnonzero(at >= 0)
        at, row, w, wy = at[kept], row[kept], w[kept], wy[kept]
        node_tree, node, cnt, tot = node_tree[child], node[side, child], cnt[side, child], tot[side, child]


def fit_forest(X: np.ndarray, y: np.ndarray, n_trees: int = 100, max_depth: int = 10, seed: int = 42,
               min_leaf: float = 1.0, max_bins: int = MAX_BINS) -> Forest:
    """Fit ``n_trees`` bootstrap regression trees of depth at most ``max_depth`` (squared loss).

    Trees grow together in groups: a row of tree ``t`` is the pair (t, row), and each level's open nodes of every
    tree are histogrammed in one pass. A group has about ``GROUP_ROWS`` such pairs, which take some 50 MB.
    """
    X = np.asarray(X, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    n = len(X)
    edges = _bin_edges(X, max_bins)
    Xb = _binned(X, edges)
    n_nodes = 2 ** (max_depth + 1) - 1
    feature = np.full((n_trees, n_nodes), -1, dtype=np.int64)
    threshold = np.zeros((n_trees, n_nodes), dtype=np.int64)
    value = np.zeros((n_trees, n_nodes), dtype=np.float64)
    rng = np.random.default_rng(seed)
    group = max(1, GROUP_ROWS // n)
    for first in range(0, n_trees, group):
        trees = np.arange(first, min(first + group, n_trees))
        drawn = rng.integers(0, n, (len(trees), n)) + n * np.arange(len(trees))[:, None]
        boot = np.bincount(drawn.ravel(), minlength=drawn.size).reshape(drawn.shape).astype(np.float64)
        _grow(trees, boot, Xb, y, feature, threshold, value, max_depth, min_leaf, [len(e) + 1 for e in edges])
    return Forest(edges, feature, threshold, value, max_depth)


def predict_forest(model: Forest, X: np.ndarray) -> np.ndarray:
    """Mean prediction of all trees."""
    Xb = _binned(np.asarray(X, dtype=np.float64), model.edges)
    n, (n_trees, n_nodes) = len(Xb), model.feature.shape
    out = np.zeros(n)
    # For every feature and bin, the rows that go right there; a last line, for leaves, has none.
    bins = max(map(len, model.edges), default=0) + 1
    right_of = np.append(Xb.T[:, None, :] > np.arange(bins)[:, None], np.zeros(n, dtype=bool))
    inner = model.feature >= 0
    split = np.where(inner, model.feature * bins + model.threshold, len(model.edges) * bins).ravel() * n
    # The left child; a leaf leads to itself.
    number = np.arange(n_nodes)
    left = (np.where(inner, 2 * number + 1, number) + n_nodes * np.arange(n_trees)[:, None]).ravel()
    value = model.value.ravel()
    depth = int(np.log2(np.flatnonzero(inner.any(axis=0))[-1] + 1)) + 1 if inner.any() else 0
    group = max(1, GROUP_ROWS // max(n, 1))
    for start in range(0, n_trees, group):
        node = np.repeat(np.arange(start, min(start + group, n_trees)) * n_nodes, n)
        row = np.tile(np.arange(n), len(node) // max(n, 1))
        for _ in range(depth):
            node = left[node] + right_of[split[node] + row]
        for leaf_values in value[node].reshape(-1, n):
            out += leaf_values
    return out / n_trees
