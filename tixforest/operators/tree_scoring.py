"""Score examples with a forest of many classes.

Spark's model adds up the shares of every class over all trees for every row. Most classes can't win: here the
frequent classes are added up first, next to the highest share that any other class has in each leaf. Only where
those shares together reach the best frequent class are all classes of the row's leaves added up. The
prediction is the same either way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from tixforest.session import fresh_dir

FREQUENT = 64


@dataclass
class LeafShares:
    """All trees' nodes in one numbering. Leaves are their own children, and have the share of each class."""

    roots: np.ndarray
    depth: int
    slot: np.ndarray
    threshold: np.ndarray
    left_values: dict[int, np.ndarray]
    children: np.ndarray
    frequent: np.ndarray
    classes: list[np.ndarray]
    shares: list[np.ndarray]

    def winners(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with the highest sum of shares for each row, the first of equal ones, and its mean share."""
        rows = np.arange(len(features))
        leaves = np.empty((len(self.roots), len(rows)), np.int64)
        sums = np.zeros((len(rows), self.frequent.shape[1]))
        for tree, root in enumerate(self.roots):
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                value = features[rows, self.slot[node]]
                goes_left = value <= self.threshold[node]
                for by_value, values in self.left_values.items():
                    here = node == by_value
                    goes_left[here] = np.isin(value[here], values)
                node = self.children[node, 1 - goes_left.astype(int)]
            leaves[tree] = node
            sums += self.frequent[node]
        best = sums[:, :-1].argmax(axis=1)
        total = sums[rows, best]
        for i in np.flatnonzero(total <= sums[:, -1] + 1e-9):
            own = leaves[:, i]
            every = np.bincount(np.concatenate([self.classes[n] for n in own]), np.concatenate([self.shares[n] for n in own]))
            best[i] = every.argmax()
            total[i] = every[best[i]]
        return best, total / len(self.roots)


def leaf_shares(forest: RandomForestClassificationModel, spark) -> LeafShares:
    """The forest's nodes, read from its stored form."""
    path = fresh_dir(spark, "scored-forest")
    forest.save(path)

    def occurring(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.flatnonzero(x) for x in batch["stats"]]
            yield batch.drop(columns="stats").assign(
                classes=[x.astype(np.int32).tobytes() for x in found],
                shares=[(s[x] / s.sum()).tobytes() for s, x in zip(batch["stats"], found)])

    nodes = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID tree", "nodeData.id", "nodeData.leftChild l", "nodeData.rightChild r", "nodeData.split.featureIndex slot",
        "nodeData.split.leftCategoriesOrThreshold cut", "nodeData.split.numCategories n_values", "nodeData.impurityStats stats")
    rows = nodes.mapInPandas(occurring, (
        "tree int, id int, l int, r int, slot int, cut array<double>, n_values int, classes binary, shares binary")).collect()
    rows.sort(key=lambda r: (r["tree"], r["id"]))
    roots = np.array([i for i, r in enumerate(rows) if r["id"] == 0])
    first = [int(roots[r["tree"]]) for r in rows]
    inner = [r["l"] >= 0 for r in rows]
    classes = [np.frombuffer(r["classes"], np.int32) for r in rows]
    shares = [np.frombuffer(r["shares"]) for r in rows]
    frequent = np.zeros((len(rows), FREQUENT + 1))
    for i, (c, s) in enumerate(zip(classes, shares)):
        known = c < FREQUENT
        frequent[i, c[known]] = s[known]
        frequent[i, -1] = s[~known].max(initial=0.0)
    return LeafShares(
        roots, max(t.depth for t in forest.trees),
        np.array([r["slot"] if x else 0 for r, x in zip(rows, inner)]),
        np.array([r["cut"][0] if x and r["n_values"] < 0 else np.inf for r, x in zip(rows, inner)]),
        {i: np.array(r["cut"]) for i, r in enumerate(rows) if inner[i] and r["n_values"] >= 0},
        np.array([(f + r["l"], f + r["r"]) if x else (i, i) for i, (f, r, x) in enumerate(zip(first, rows, inner))]),
        frequent, classes, shares)


def winning_class(forest: RandomForestClassificationModel, spark):
    """A function of a column of feature arrays that gives ``prediction`` and ``confidence``."""
    known = spark.sparkContext.broadcast(leaf_shares(forest, spark))

    @F.pandas_udf("prediction double, confidence double")
    def score(features: pd.Series) -> pd.DataFrame:
        if features.empty:
            return pd.DataFrame({"prediction": [], "confidence": []}, dtype=float)
        best, share = known.value.winners(np.stack(features))
        return pd.DataFrame({"prediction": best.astype(float), "confidence": share})

    return score
