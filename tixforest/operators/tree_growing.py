"""Grow a random forest from sparse class counts, for many classes or many rows.

``RandomForestClassifier`` sends a count for every class and bin of every node from each partition,
zeros included, and keeps a weight per tree beside each row. With thousands of classes nearly all of
those counts are zero. Here a task sends only the counts that occur, and rows are packed into a few
bytes each. The forest follows the same rules: Poisson bootstrap, bins from a sample, a random
set of features per node, the split with the highest gini gain, and sibling leaves that predict the same
class merged. It is returned as Spark ML's own model.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tixforest.session import fresh_dir

# Rows that one task holds at a time, some 100 bytes each.
MAX_ROWS_PER_TASK = 4_000_000
# Of these, so many are looked at together, as their bins fit into a processor's cache and their numbers into two bytes.
ROWS_AT_ONCE = 1 << 16
CELLS_AT_ONCE = 1 << 19
# Splits are chosen in tasks of about so many nodes.
NODES_PER_TASK = 16


@dataclass
class Node:
    """Class counts of a node and, once it is split, the slot, the bins that go left and the gain."""

    classes: np.ndarray
    counts: np.ndarray
    slot: int = -1
    goes_left: np.ndarray | None = None
    gain: float = -1.0

    @property
    def impurity(self) -> float:
        return 1.0 - float(((self.counts / self.counts.sum()) ** 2).sum())

    @property
    def prediction(self) -> float:
        return float(self.classes[np.argmax(self.counts)])


def thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Cut points between a sample's distinct values: all of them if they fit into ``max_bins``,
    else those that leave about equally many rows in each bin."""
    found, counts = np.unique(values, return_counts=True)
    middles = (found[:-1] + found[1:]) / 2
    if len(middles) < max_bins:
        return middles
    stride, cuts = len(values) / max_bins, []
    up_to, target = np.cumsum(counts), len(values) / max_bins
    for i in range(1, len(found)):
        if abs(up_to[i - 1] - target) < abs(up_to[i] - target):
            cuts.append(middles[i - 1])
            target += stride
    return np.array(cuts)


def packed_rows(indexed: DataFrame, cuts: dict[int, np.ndarray], width: int) -> DataFrame:
    """One row per partition with its labels and bins as bytes. A slot without ``cuts`` is categorical."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, bins = [], []
        for batch in batches:
            labels.append(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int32))
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            bins.append(np.stack([
                np.searchsorted(cuts[i], values[:, i]) if i in cuts else values[:, i] for i in range(width)
            ]).astype(np.uint8))
        if labels:
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "labels": pa.array([np.concatenate(labels).tobytes()], pa.binary()),
                "bins": pa.array([np.concatenate(bins, axis=1).tobytes()], pa.binary()),
            })

    return indexed.mapInArrow(pack, "block int, labels binary, bins binary")


def counted(parts: Iterator[np.ndarray], n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells of all parts in rising order and how often each occurs. Cells are held only until
    there are about as many of them as counts."""
    totals, waiting, n_waiting = None, [], 0
    for part in parts:
        waiting.append(part)
        n_waiting += len(part)
        if n_waiting > max(n_cells, CELLS_AT_ONCE):
            own = np.bincount(np.concatenate(waiting), minlength=n_cells)
            totals, waiting, n_waiting = own if totals is None else totals + own, [], 0
    cells = np.concatenate(waiting) if waiting else np.zeros(0, np.int64)
    if totals is None and n_cells > 16 * len(cells):
        # Shorter numbers are sorted faster.
        found, counts = np.unique(cells.astype(np.int32) if n_cells < 2**31 else cells, return_counts=True)
    else:
        counts = np.bincount(cells, minlength=n_cells) + (0 if totals is None else totals)
        found = np.flatnonzero(counts)
        counts = counts[found]
    return found, counts.astype(np.int32)


@dataclass
class Routes:
    """Where the rows of one tree go. Nodes are numbered anew: split ones, then open ones, then one for all leaves."""

    n_split: int
    n_open: int
    slots: np.ndarray
    following: np.ndarray
    tried: np.ndarray

    @classmethod
    def of_tree(cls, splits: dict[int, tuple[int, np.ndarray]], open_nodes: dict[int, np.ndarray], n_bins: int) -> "Routes":
        """``splits`` has the slot of each split node and the bins that go left, ``open_nodes`` the slots to try."""
        number = {node: i for i, node in enumerate([*splits, *open_nodes])}
        leaf = len(number)
        following = np.repeat(np.arange(leaf + 1)[:, None], n_bins, axis=1)
        slots = np.zeros(leaf + 1, np.int64)
        for node, (slot, goes_left) in splits.items():
            slots[number[node]] = slot
            following[number[node]] = np.where(goes_left, number.get(2 * node, leaf), number.get(2 * node + 1, leaf))
        return cls(len(splits), len(open_nodes), slots, following.ravel(), np.array(list(open_nodes.values())).T)

    def cells(self, labels: np.ndarray, bins: np.ndarray, own: np.ndarray, steps: int, n_bins: int, n_cells: int) -> np.ndarray:
        """The cells that the rows ``own`` add to, ``n_cells`` for each open node and slot to try."""
        n_rows, flat = len(labels), bins.ravel()

        def bin_in(slots: np.ndarray, node: np.ndarray) -> np.ndarray:
            return flat.take((slots * n_rows).take(node, mode="clip") + own, mode="clip")

        node = np.zeros(len(own), np.int64)
        for _ in range(steps):
            node = self.following.take(node * n_bins + bin_in(self.slots, node), mode="clip")
        node -= self.n_split
        if self.n_open + self.n_split < len(self.slots) and (node == self.n_open).any():
            growing = np.flatnonzero(node < self.n_open)
            own, node = own.take(growing), node.take(growing)
        first = node * (len(self.tried) * n_cells) + labels.take(own, mode="clip") * np.int64(n_bins)
        return np.concatenate([first + bin_in(slots, node) + i * n_cells for i, slots in enumerate(self.tried)])


def best_split(parts: list[tuple[np.ndarray, np.ndarray]], n_bins: int, categorical: bool):
    """``gain, goes_left, classes, counts, left counts`` of the best split of one slot, from the counts
    of its cells (class times ``n_bins`` plus bin). Without any split, the gain is 0."""
    cells, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([p[1] for p in parts]))
    classes, of_class = np.unique(cells // n_bins, return_inverse=True)
    bins = cells % n_bins
    totals = np.bincount(of_class, counts)
    n, squares = totals.sum(), (totals**2).sum()
    present = np.unique(bins)
    if categorical:
        # The last value stays right, so that each way to part the values is tried once.
        ways = [c for size in range(1, len(present)) for c in combinations(present[:-1], size)]
        left = [np.bincount(of_class, counts * np.isin(bins, way), len(classes)) for way in ways]
        n_left = np.array([x.sum() for x in left])
        left_squares = np.array([(x**2).sum() for x in left])
        right_squares = np.array([((totals - x) ** 2).sum() for x in left])
    else:
        # Cells are sorted by class and bin: what a class has left of a cut grows cell by cell, and so do the squares.
        ways = [range(b + 1) for b in present[:-1]]
        up_to = np.cumsum(counts) - (np.cumsum(totals) - totals)[of_class]

        def by_cut(amounts: np.ndarray) -> np.ndarray:
            return np.cumsum(np.bincount(bins, amounts, n_bins))[present[:-1]]

        n_left = by_cut(counts)
        left_squares = by_cut(up_to**2 - (up_to - counts) ** 2)
        right_squares = squares - 2 * by_cut(counts * totals[of_class]) + left_squares
    goes_left = np.zeros(n_bins, bool)
    if not ways:
        return 0.0, goes_left, classes, totals, np.zeros(len(classes))
    gains = (left_squares / n_left + right_squares / (n - n_left)) / n - squares / n**2
    best = int(np.argmax(gains))
    goes_left[list(ways[best])] = True
    return float(gains[best]), goes_left, classes, totals, np.bincount(of_class, counts * goes_left[bins], len(classes))


def grow_forest(indexed: DataFrame, classifier: RandomForestClassifier, n_rows: int, n_classes: int,
                categories: dict[int, int]) -> RandomForestClassificationModel:
    """Fit ``classifier`` on rows with its label and features columns. ``categories`` has the number of
    values of each categorical slot. The same rows in the same partitions give the same trees."""
    spark = indexed.sparkSession
    seed, depth, n_bins = classifier.getSeed() % 2**63, classifier.getMaxDepth(), classifier.getMaxBins()
    n_trees, rate = classifier.getNumTrees(), classifier.getSubsamplingRate()
    rows = indexed.select(F.col(classifier.getLabelCol()).cast("int"), vector_to_array(classifier.getFeaturesCol()).alias("features"))
    share = min(1.0, max(n_bins**2, 10_000) / n_rows)
    sample = np.array([r["features"] for r in (rows.sample(share, seed) if share < 1 else rows).select("features").collect()])
    width = sample.shape[1]
    n_tried = width if n_trees == 1 else math.ceil(math.sqrt(width))
    cuts = {i: thresholds(sample[:, i], n_bins) for i in range(width) if i not in categories}
    packed = packed_rows(rows, cuts, width).persist(StorageLevel.MEMORY_AND_DISK)
    blocks = packed.rdd
    blocks = blocks.coalesce(max(spark.sparkContext.defaultParallelism, -(-n_rows // MAX_ROWS_PER_TASK)))

    n_cells = n_classes * n_bins

    def counts_of(splits, open_nodes, level):
        """Cell counts of every open node and slot to try, from the rows of one task."""

        def count(given):
            blocks = [(r["block"], np.frombuffer(r["labels"], np.int32), np.frombuffer(r["bins"], np.uint8).reshape(width, -1))
                      for r in given]
            chunks = [(block, labels[i:i + ROWS_AT_ONCE], np.ascontiguousarray(bins[:, i:i + ROWS_AT_ONCE]))
                      for block, labels, bins in blocks for i in range(0, len(labels), ROWS_AT_ONCE)]
            for tree in range(n_trees) if chunks else ():
                tried = {node: np.random.default_rng([seed, tree, node, 1]).choice(width, n_tried, replace=False)
                         for node in sorted(open_nodes.value[tree])}
                if not tried:
                    continue
                routes = Routes.of_tree(splits.value[tree], tried, n_bins)
                draws = {block: np.random.default_rng([seed, tree, block]) for block, _, _ in blocks}

                def drawn_cells():
                    for block, labels, bins in chunks:
                        # As many rows as a Poisson draw says, each any row of the chunk: so every row has its own Poisson weight.
                        n_drawn = draws[block].poisson(rate * len(labels))
                        own = draws[block].integers(0, len(labels), n_drawn, np.uint16).astype(np.int64)
                        yield routes.cells(labels, bins, own, level, n_bins, n_cells)

                found, counts = counted(drawn_cells(), len(tried) * n_tried * n_cells)
                ends = np.searchsorted(found, np.arange(len(tried) * n_tried + 1) * n_cells)
                for i, (node, slots) in enumerate(tried.items()):
                    for j, slot in enumerate(slots.tolist(), i * n_tried):
                        part = slice(ends[j], ends[j + 1])
                        if part.start < part.stop:
                            yield (tree, node), (slot, (found[part] - j * n_cells).astype(np.int32), counts[part])

        return count

    def choose(given):
        """The best split of each node, from the counts of all tasks."""
        nodes = defaultdict(lambda: defaultdict(list))
        for node, (slot, cells, counts) in given:
            nodes[node][slot].append((cells, counts))
        for node, slots in nodes.items():
            found = [(slot, *best_split(parts, n_bins, slot in categories)) for slot, parts in sorted(slots.items())]
            yield node, max(found, key=lambda x: x[1])

    nodes: dict[tuple[int, int], Node] = {}
    open_nodes = {tree: {1} for tree in range(n_trees)}
    try:
        for level in range(max(depth, 1)):
            n_open = sum(map(len, open_nodes.values()))
            if not n_open:
                break
            known = {tree: {} for tree in range(n_trees)}
            for (tree, node), own in sorted(nodes.items()):
                if own.slot >= 0:
                    known[tree][node] = own.slot, own.goes_left
            splits = spark.sparkContext.broadcast(known)
            wanted = spark.sparkContext.broadcast(open_nodes)
            tasks = max(spark.sparkContext.defaultParallelism, -(-n_open // NODES_PER_TASK))
            counts = blocks.mapPartitions(counts_of(splits, wanted, level))
            chosen = counts.partitionBy(tasks, lambda key: key[0] + key[1] * n_trees).mapPartitions(choose).collect()
            open_nodes = {tree: set() for tree in range(n_trees)}
            for (tree, node), (slot, gain, goes_left, classes, totals, left) in chosen:
                own = nodes.setdefault((tree, node), Node(classes, totals))
                if gain <= 0 or depth == 0:
                    continue
                own.slot, own.goes_left, own.gain = slot, goes_left, gain
                for child, part in ((2 * node, left), (2 * node + 1, totals - left)):
                    nodes[tree, child] = Node(classes[part > 0], part[part > 0])
                    if level + 1 < depth and np.count_nonzero(part) > 1:
                        open_nodes[tree].add(child)
            splits.unpersist()
            wanted.unpersist()
    finally:
        packed.unpersist()
    return _as_model(indexed, classifier, nodes, n_classes, cuts, categories)


def _stored_nodes(tree: int, nodes: dict[tuple[int, int], Node], cuts: dict[int, np.ndarray], categories: dict[int, int]) -> list[tuple]:
    """The nodes of a tree in the order and with the fields in which Spark ML stores them."""

    def merge(node: int) -> None:
        own = nodes[tree, node]
        if own.slot >= 0:
            children = [nodes[tree, 2 * node], nodes[tree, 2 * node + 1]]
            merge(2 * node)
            merge(2 * node + 1)
            if all(c.slot < 0 for c in children) and children[0].prediction == children[1].prediction:
                own.slot, own.gain = -1, -1.0

    rows: list[tuple] = []

    def store(node: int) -> None:
        own, place = nodes[tree, node], len(rows)
        rows.append(())
        left = right = -1
        split: tuple = (-1, [], -1)
        if own.slot >= 0:
            left = len(rows)
            store(2 * node)
            right = len(rows)
            store(2 * node + 1)
            bins = np.flatnonzero(own.goes_left)
            if own.slot in categories:
                split = (own.slot, [float(b) for b in bins], categories[own.slot])
            else:
                split = (own.slot, [float(cuts[own.slot][bins[-1]])], -1)
        rows[place] = (tree, place, own.prediction, own.impurity, own.classes.tolist(), own.counts.tolist(),
                       int(own.counts.sum()), own.gain, left, right, split)

    merge(1)
    store(1)
    return rows


def _as_model(indexed: DataFrame, classifier: RandomForestClassifier, nodes: dict[tuple[int, int], Node], n_classes: int,
              cuts: dict[int, np.ndarray], categories: dict[int, int]) -> RandomForestClassificationModel:
    """The trees as a Spark ML model: that of a few rows is saved and read back with these nodes."""
    spark = indexed.sparkSession
    path = fresh_dir(spark, "grown-forest")
    classifier.fit(indexed.limit(max(categories.values(), default=0) + 2)).save(path)

    @F.pandas_udf("array<double>")
    def every_class(classes: pd.Series, counts: pd.Series) -> pd.Series:
        found = []
        for own, n in zip(classes, counts):
            found.append(np.zeros(n_classes))
            found[-1][own] = n
        return pd.Series(found)

    rows = [row for tree in range(classifier.getNumTrees()) for row in _stored_nodes(tree, nodes, cuts, categories)]
    table = spark.createDataFrame(rows, (
        "treeID int, id int, prediction double, impurity double, classes array<int>, counts array<double>, rawCount bigint, "
        "gain double, leftChild int, rightChild int, "
        "split struct<featureIndex:int,leftCategoriesOrThreshold:array<double>,numCategories:int>"))
    table = table.withColumn("impurityStats", every_class("classes", "counts"))
    fields = ("id", "prediction", "impurity", "impurityStats", "rawCount", "gain", "leftChild", "rightChild", "split")
    table.select("treeID", F.struct(*fields).alias("nodeData")).write.mode("overwrite").parquet(f"{path}/data")
    return RandomForestClassificationModel.load(path)
