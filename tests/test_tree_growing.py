"""Forests grown from sparse counts against Spark's own classifier and brute force."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from tixforest.operators import forest, tree_growing
from tixforest.operators.forest import ForestSettings, fit_forest, needs_sparse_counts, predict
from tixforest.operators.tree_growing import Routes, best_split, counted, thresholds

SETTINGS = ForestSettings(num_trees=12, max_depth=4, max_bins=32)


def _gini(labels: np.ndarray) -> float:
    return 1 - sum(np.mean(labels == c) ** 2 for c in set(labels.tolist())) if len(labels) else 0.0


@pytest.mark.parametrize("categorical", [False, True])
def test_best_split_equals_brute_force(categorical):
    rng = np.random.default_rng(3)
    for _ in range(20):
        labels, bins = rng.integers(0, 6, 60), rng.integers(0, 4, 60)
        cells = [np.unique(half, return_counts=True) for half in np.split(labels * 8 + bins, 2)]
        gain, goes_left, classes, counts, left = best_split(cells, 8, categorical)
        ways = [c for n in (1, 2, 3) for c in combinations(range(4), n)] if categorical else [range(n) for n in (1, 2, 3)]

        def gain_of(is_left):
            share = is_left.mean()
            return _gini(labels) - share * _gini(labels[is_left]) - (1 - share) * _gini(labels[~is_left])

        assert gain == pytest.approx(max(gain_of(np.isin(bins, list(w))) for w in ways))
        assert gain == pytest.approx(gain_of(goes_left[bins]))
        assert [(labels == c).sum() for c in classes] == counts.tolist()
        assert [((labels == c) & goes_left[bins]).sum() for c in classes] == left.tolist()


def test_cut_points():
    assert thresholds(np.array([1.0, 1.0, 2.0, 4.0]), 4).tolist() == [1.5, 3.0]
    assert thresholds(np.arange(100.0), 4).tolist() == [24.5, 49.5, 74.5]
    assert thresholds(np.array([5.0]), 4).tolist() == []


@pytest.mark.parametrize("at_once", [1, 10**6])
def test_cells_of_open_nodes_equal_brute_force(monkeypatch, at_once):
    monkeypatch.setattr(tree_growing, "CELLS_AT_ONCE", at_once)
    rng = np.random.default_rng(4)
    labels, bins = rng.integers(0, 3, 500).astype(np.int32), rng.integers(0, 4, (3, 500)).astype(np.uint8)
    low = np.array([True, True, False, False])
    # The right child of the root is split again; of its children, 6 is a leaf.
    routes = Routes.of_tree({1: (0, low), 3: (2, low)}, {2: np.array([1, 2]), 7: np.array([0, 1])}, 4)
    rows = [rng.integers(0, 500, 400) for _ in range(3)]
    found, counts = counted((routes.cells(labels, bins, own, 2, 4, 12) for own in rows), 48)
    expected = np.zeros(48, int)
    for i in np.concatenate(rows):
        node = 0 if bins[0, i] < 2 else 1 if bins[2, i] >= 2 else None
        for j, slot in enumerate([(1, 2), (0, 1)][node] if node is not None else ()):
            expected[(node * 2 + j) * 12 + labels[i] * 4 + bins[slot, i]] += 1
    assert found.tolist() == np.flatnonzero(expected).tolist()
    assert counts.tolist() == expected[expected > 0].tolist()


def test_many_classes_or_rows_need_sparse_counts():
    assert [needs_sparse_counts(ForestSettings(), c, n) for c, n in ((80, 1000), (2753, 1000), (80, 10**7))] == [False, True, True]


def test_classes_that_cannot_win_change_no_prediction(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(i, float(min(a * 2 + b, int(rng.integers(0, 200)))), [float(a), float(b), float(c)])
            for i, (a, b, c) in enumerate(zip(*(rng.integers(0, n, 3000).tolist() for n in (100, 3, 50))))]
    examples = spark.createDataFrame(rows, "key int, label double, features array<double>")
    fitted = fit_forest(examples, SETTINGS)
    expected = {r["key"]: r for r in predict(fitted, examples).collect()}
    monkeypatch.setattr(forest, "MAX_SUMMED_CLASSES", 0)
    found = predict(fitted, examples)
    assert found.columns == predict(fitted.model, examples).columns
    for row in found.collect():
        assert row["predicted_label"] == expected[row["key"]]["predicted_label"]
        assert row["prediction"] == expected[row["key"]]["prediction"]
        assert row["confidence"] == pytest.approx(expected[row["key"]]["confidence"])
