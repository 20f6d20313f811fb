"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tixforest.session import ensure_checkpoint_dir

# Links that one task reduces at a time, to bound its memory.
TASK_LINKS = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: ``(node, component)``.

    ``links`` has the columns ``a`` and ``b``; order, repeats and self-links don't matter, and
    links with a null end are ignored. Each round points every node at its smallest neighbour
    and joins what had pointed at it to that neighbour, so long chains shorten geometrically;
    before that, links that lie in one partition are reduced to stars there.
    The rounds end when every node points straight at the root of its component. Sums and
    minima are combined before the shuffle, so a node with very many links is no bottleneck.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = _downward(links.where("a is not null and b is not null"))
    edges = edges.checkpoint()
    while True:
        edges = _contracted(edges)
        # Everything below a node is joined to the node's smallest neighbour.
        smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
        gathered = _downward(
            edges.join(smallest, "high")
            .select(F.col("low").alias("a"), F.col("least").alias("b"))
            .union(smallest.select(F.col("high").alias("a"), F.col("least").alias("b")))
        )
        # Links that end at a node with links of its own skip to that node's smallest neighbour.
        above = gathered.groupBy("high").agg(F.min("low").alias("root"))
        above = above.withColumnRenamed("high", "low")
        skipped = gathered.join(above, "low", "left").select(
            F.col("high").alias("a"), F.coalesce("root", "low").alias("b")
        )
        edges = _downward(
            skipped.union(above.select(F.col("low").alias("a"), F.col("root").alias("b")))
        ).checkpoint()
        unfinished = (
            edges.join(edges.select(F.col("low").alias("high")).distinct(), "high", "left_semi")
            .select("high")
            .union(edges.groupBy("high").count().where("count > 1").select("high"))
        )
        if unfinished.isEmpty():
            break
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _contracted(edges: DataFrame) -> DataFrame:
    """The links of each partition as stars around the smallest node of what they connect."""
    parts = max(1, edges.count() // TASK_LINKS)

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def root(node: int) -> int:
            while (up := above.get(node, node)) != node:
                above[node] = above.get(up, up)
                node = up
            return node

        for batch in batches:
            for high, low in zip(*(batch.column(c).to_pylist() for c in ("high", "low")), strict=True):
                high, low = root(high), root(low)
                above[max(high, low)] = min(high, low)
        nodes = [node for node in above if root(node) != node]
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array([root(n) for n in nodes], pa.int64())], ["high", "low"]
        )

    return edges.coalesce(parts).mapInArrow(stars, "high long, low long")


def _downward(links: DataFrame) -> DataFrame:
    return links.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    ).where("high <> low").distinct()
