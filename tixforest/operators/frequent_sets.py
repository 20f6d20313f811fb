"""Sets of column values that many rows have together.

Two passes over blocks of rows find them exactly. A set that is frequent among all rows is at least as
frequent in one of the blocks, so every task first names the sets that are frequent in its own block. The
second pass counts just these in all blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tixforest.operators.tree_growing import counted

# Small blocks would name many sets that are frequent only by chance, large ones take more memory.
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_BLOCK = 500_000
# Up to so many cells, each one's place is looked up in a table, else by binary search.
MAX_LISTED_CELLS = 1 << 20

# Chooses the cells to follow, given the columns so far, the cell of each row and the number of cells.
Choice = Callable[[tuple[int, ...], np.ndarray, int], np.ndarray]


def places(chosen: np.ndarray, cells: np.ndarray, n_cells: int) -> np.ndarray:
    """Where each of ``cells`` stands among ``chosen``, -1 if it doesn't."""
    if n_cells <= MAX_LISTED_CELLS:
        known = np.full(n_cells, -1)
        known[chosen] = np.arange(len(chosen))
        return known.take(cells)
    found = np.searchsorted(chosen, cells)
    return np.where(chosen.take(found, mode="clip") == cells, found, -1)


def counted_sets(ids: np.ndarray, sizes: list[int], choose: Choice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The chosen sets and how many rows of ``ids`` (one line per column, -1 for no value) have them. Sets
    grow column by column, and only rows with the shorter set are looked at for the longer one. A cell is the
    place of the shorter set times the column's size plus the new value."""

    def longer(columns: tuple[int, ...], rows: np.ndarray, place: np.ndarray, sets: np.ndarray):
        for c in range(columns[-1] + 1 if columns else 0, len(ids)):
            values = ids[c].take(rows)
            with_value = np.flatnonzero(values >= 0)
            cells = place.take(with_value) * sizes[c] + values.take(with_value)
            chosen = choose((*columns, c), cells, len(sets) * sizes[c])
            if not len(chosen):
                continue
            found = places(chosen, cells, len(sets) * sizes[c])
            own = np.flatnonzero(found >= 0)
            found = found.take(own)
            grown = sets[chosen // sizes[c]]
            grown[:, c] = chosen % sizes[c]
            yield grown, np.bincount(found, minlength=len(chosen))
            yield from longer((*columns, c), rows.take(with_value.take(own)), found, grown)

    n_rows = ids.shape[1]
    yield from longer((), np.arange(n_rows), np.zeros(n_rows, np.int64), np.full((1, len(ids)), -1))


def cells_of_sets(sets: np.ndarray, sizes: list[int]) -> dict[tuple[int, ...], np.ndarray]:
    """The cells of ``sets`` in rising order for each combination of columns. Every shorter set must be among them."""
    by_columns = defaultdict(list)
    for own in sets.tolist():
        columns = tuple(c for c, value in enumerate(own) if value >= 0)
        by_columns[columns].append(tuple(own[c] for c in columns))
    cells, places = {}, {(): {(): 0}}
    for columns in sorted(by_columns, key=len):
        before = places[columns[:-1]]
        found = sorted((before[own[:-1]] * sizes[columns[-1]] + own[-1], own) for own in by_columns[columns])
        cells[columns] = np.array([cell for cell, _ in found])
        places[columns] = {own: i for i, (_, own) in enumerate(found)}
    return cells


def frequent_sets(rows: DataFrame, n_rows: int, needed: int) -> DataFrame:
    """Every set of values that at least ``needed`` of the ``n_rows`` rows have, with their number ``n``.
    The columns hold ids from 0, and -1 for no value."""
    spark = rows.sparkSession
    blocks = rows.select(*[F.col(c).cast("int") for c in rows.columns]).coalesce(max(1, n_rows // MIN_ROWS_PER_TASK))
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)

    def count(choice: Callable[[int], Choice]) -> DataFrame:
        def count_block(batches: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            ids = np.concatenate(batches, axis=1)
            for sets, counts in counted_sets(ids, sizes, choice(ids.shape[1])):
                columns = [*(pa.array(x, pa.int32()) for x in sets.T), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "n"])

        def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting, n_waiting = [], 0
            for batch in batches:
                waiting.append(np.stack([column.to_numpy() for column in batch.columns]))
                n_waiting += batch.num_rows
                if n_waiting >= MAX_ROWS_PER_BLOCK:
                    yield from count_block(waiting)
                    waiting, n_waiting = [], 0
            if waiting:
                yield from count_block(waiting)

        return blocks.select(*names).mapInArrow(count_blocks, ", ".join([*(f"`{c}` int" for c in names), "n long"]))

    def often_in_block(n_own: int) -> Choice:
        # A little less than the exact share, which a double may exceed.
        limit = needed * n_own / n_rows * (1 - 1e-9)

        def choose(_, cells: np.ndarray, n_cells: int) -> np.ndarray:
            found, counts = counted([cells], n_cells)
            return found[counts >= limit]

        return choose

    try:
        largest = blocks.agg(*[F.max(c).alias(c) for c in rows.columns]).head().asDict()
        # Columns with few values are in the most frequent sets. Last in order, they have fewest columns to be grown by.
        names = sorted(rows.columns, key=lambda c: -(largest[c] or 0))
        sizes = [(largest[c] if largest[c] is not None else -1) + 1 for c in names]
        named = count(often_in_block).select(*names).distinct().collect()
        cells = spark.sparkContext.broadcast(cells_of_sets(np.array(named, int).reshape(-1, len(names)), sizes))
        nothing = np.zeros(0, int)
        totals = count(lambda _: lambda columns, *_: cells.value.get(columns, nothing)).groupBy(*names).agg(F.sum("n").alias("n"))
        return totals.where(F.col("n") >= needed).select(*rows.columns, "n").checkpoint()
    finally:
        blocks.unpersist()
