"""The regression forest on small made-up data."""

from __future__ import annotations

import numpy as np

from bedcast.operators.forest import _binned, fit_forest, predict_forest


def test_trees_agree_with_a_walk_from_root_to_leaf():
    rng = np.random.default_rng(0)
    X = np.stack([rng.integers(0, 30, 300), rng.integers(0, 2, 300), np.full(300, 7)], axis=1).astype(float)
    y = X[:, 0] + 20 * X[:, 1] + rng.integers(0, 3, 300)
    model = fit_forest(X, y, n_trees=8, max_depth=6, min_leaf=5.0)
    walked = []
    for x in _binned(X, model.edges):
        leaves = []
        for feature, threshold, value in zip(model.feature, model.threshold, model.value):
            node = 0
            while feature[node] >= 0:
                node = 2 * node + 1 + int(x[feature[node]] > threshold[node])
            leaves.append(value[node])
        walked.append(np.mean(leaves))
    assert np.allclose(predict_forest(model, X), walked)
    assert np.abs(np.array(walked) - y).mean() < 2
    assert not (model.feature == 2).any()  # a constant splits nothing


def test_light_nodes_are_leaves():
    X, y = np.arange(9.0)[:, None], np.arange(9.0)
    model = fit_forest(X, y, n_trees=5, min_leaf=5.0)  # nine rows cannot fill two leaves
    assert (model.feature == -1).all()


def _grown_by_hand(Xb: np.ndarray, y: np.ndarray, w: np.ndarray, depth: int, min_leaf: float, node: int = 0) -> dict[int, tuple]:
    """Split feature, bin and mean of each node of one tree, every split tried on its own."""
    mean = (w * y).sum() / w.sum()
    found, most = None, (w * y).sum() ** 2 / w.sum() + 1e-9
    for j in range(Xb.shape[1]) if depth else ():
        for t in range(Xb[:, j].max()):
            left, right = w * (Xb[:, j] <= t), w * (Xb[:, j] > t)
            if min(left.sum(), right.sum()) >= min_leaf:
                gain = (left * y).sum() * (left * y).sum() / left.sum() + (right * y).sum() * (right * y).sum() / right.sum()
                if gain > most:
                    found, most = (j, t), gain
    if not found:
        return {node: (-1, 0, mean)}
    right = Xb[:, found[0]] > found[1]
    return ({node: (*found, mean)} | _grown_by_hand(Xb, y, w * ~right, depth - 1, min_leaf, 2 * node + 1)
            | _grown_by_hand(Xb, y, w * right, depth - 1, min_leaf, 2 * node + 2))


def _made_up_nights() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(3)
    weekday = np.arange(240) % 7
    X = np.stack([rng.integers(0, 40, 240), weekday, weekday >= 5, np.full(240, 9), rng.integers(0, 3, 240)], axis=1).astype(float)
    return X, np.floor(X[:, 0] / 3) + 4 * (weekday == 5) + rng.integers(0, 4, 240)


def test_every_node_takes_the_best_split():
    X, y = _made_up_nights()
    model = fit_forest(X, y, n_trees=3, max_depth=5, min_leaf=4.0)
    rng = np.random.default_rng(42)
    for feature, threshold, value in zip(model.feature, model.threshold, model.value):
        w = np.bincount(rng.integers(0, len(y), len(y)), minlength=len(y)).astype(float)
        for node, (f, t, mean) in _grown_by_hand(_binned(X, model.edges), y, w, 5, 4.0).items():
            assert (feature[node], threshold[node], value[node]) == (f, t, mean)


def test_rows_are_summed_for_one_child_of_a_split(monkeypatch):
    X, y = _made_up_nights()
    summed = []
    bincount = np.bincount
    monkeypatch.setattr(np, "bincount", lambda x, *args, **kwargs: summed.append(len(x)) or bincount(x, *args, **kwargs))
    fit_forest(X, y, n_trees=20, max_depth=6, min_leaf=2.0)
    rows = 20 * len(y) * 0.64  # a bootstrap sample holds 63 % of the rows
    # Weights and weighted values of the three features that matter: all rows once, then half of them at most on five levels.
    assert sum(summed) < 2 * 3 * rows * (1 + 5 / 2) + 4 * 20 * len(y)
