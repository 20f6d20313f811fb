"""Cutting a table into shards of nearly equal size along a key.

Splitters come from a sample in which large records are likelier than small ones, so that ranges
between quantiles hold equal amounts of data. Every range is then measured exactly, and ranges
that hold too much are divided further by splitters drawn from within. Neighbouring ranges fill
one shard after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tixforest.session import ensure_checkpoint_dir

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 20


def shard_records(records: DataFrame, shards: int = 8, ranges_per_shard: int = RANGES_PER_SHARD) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within it) to records.

    Records need ``key`` (long), ``id`` (long, unique) and ``size`` (at least 1); other columns
    are carried along. Shards follow the order of key and id, so records of equal key are
    neighbours and are only parted where a shard is full. A shard's total differs from the mean by
    about one range, which is 1/``ranges_per_shard`` of it, or by one record if that is larger.
    Columns called ``shard``, ``slot``, ``range``, ``at`` or ``first`` are not carried along. An
    empty table gives an empty result.
    """
    records = records.drop("shard", "slot", "range", "at", "first")
    ensure_checkpoint_dir(records.sparkSession)
    total = records.agg(F.sum("size")).first()[0] or 0
    limit = max(total / (shards * ranges_per_shard), 1)
    splitters = _splitters(records, limit)
    while True:
        ranged = _ranged(records, splitters)
        measured = ranged.groupBy("range").agg(F.sum("size").alias("size"), F.count("id").alias("n"))
        ranges = measured.orderBy("range").collect()  # their number follows from the shards alone
        overfull = [r.range for r in ranges if r.size > 2 * limit and r.n > 1]
        more = _splitters(ranged.where(F.col("range").isin(overfull)), limit / 2) if overfull else []
        if not set(more) - set(splitters):
            break
        splitters = sorted({*splitters, *more})
    return _filled(ranged, ranges, total / shards or 1, shards)


def _splitters(records: DataFrame, limit: float) -> list[tuple[int, int]]:
    """Keys about ``limit`` apart, from a sample weighted by size."""
    step = limit / SAMPLES_PER_RANGE
    drawn = records.where(F.rand(17) < F.col("size") / step).select(
        "key", "id", F.greatest("size", F.lit(step)).alias("weight")
    )
    sample = sorted((r.key, r.id, r.weight) for r in drawn.collect())
    reached = np.floor(np.cumsum([weight for *_, weight in sample]) / limit)
    return [sample[i][:2] for i in np.flatnonzero(np.diff(reached)) + 1]


def _ranged(records: DataFrame, splitters: list[tuple[int, int]]) -> DataFrame:
    """Add to each record the number of splitters up to its key and id."""
    cuts = np.array(splitters, np.int64).reshape(-1, 2)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, id_ = (batch.column(c).to_numpy() for c in ("key", "id"))
            is_cut = np.arange(len(cuts) + len(key)) < len(cuts)
            order = np.lexsort((~is_cut, np.concatenate([cuts[:, 1], id_]), np.concatenate([cuts[:, 0], key])))
            passed = np.empty(len(order), np.int32)
            passed[order] = np.cumsum(is_cut[order])
            names = [*batch.schema.names, "range"]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(passed[len(cuts) :])], names)

    records = records.drop("range")
    fields = ", ".join(f"`{name}` {kind}" for name, kind in records.dtypes)
    return records.mapInArrow(place, f"{fields}, range int")


def _filled(ranged: DataFrame, ranges: list, share: float, shards: int) -> DataFrame:
    """Give each range to the shard in which its middle falls, and number the records there."""
    rows, before, slots = [], 0, [0] * shards
    for r in ranges:
        shard = min(int((before + r.size / 2) / share), shards - 1)
        rows.append((r.range, shard, slots[shard]))
        before += r.size
        slots[shard] += r.n
    plan = ranged.sparkSession.createDataFrame(rows, "range int, shard int, first long")
    within = Window.partitionBy("range").orderBy("key", "id")
    return (
        ranged.withColumn("at", F.row_number().over(within))
        .join(F.broadcast(plan), "range")
        .withColumn("slot", F.col("first") + F.col("at") - 1)
        .drop("range", "at", "first")
    )
