"""Packing documents into training sequences of a fixed number of tokens.

Shortest-pack-first histogram packing: only the number of pieces of each length matters, so the
plan is made on a histogram with one entry per length. Lengths are placed from the longest to the
shortest, each into the emptiest pack with room, and equal packs are kept as one pattern with a
count. The patterns are then joined back to the pieces by each piece's rank among those of its
length. The plan's size depends on the sequence length, not on the number of documents.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tixforest.llm.byte_tokens import read_vocabulary, tokenizer_of
from tixforest.llm.words import pieces
from tixforest.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task int, place long"
_PACKED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer_json: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: which of its tokens lie where in which sequence.

    A document is its text's token ids followed by id 0; a null text is an empty one. It is cut
    into pieces of ``size`` tokens and a rest. ``start`` and ``length`` give the piece within the
    document, ``sequence_id`` and ``offset`` its place; offsets leave no gaps. ``ids_crc32`` is the
    checksum of the piece's ids as little-endian unsigned 32-bit numbers. Repeated ids or texts
    are packed like any others, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    vocabulary, added = read_vocabulary(tokenizer_json)
    cut = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _cut(batches, vocabulary, added, size), _PIECES
    ).checkpoint()
    counts = cut.groupBy("length", "task").agg(F.count("place").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).checkpoint()
    histogram = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()
    plan = placement(plan_packs({row.length: row.n for row in histogram}, size))
    ranked = cut.join(counts.drop("n"), ["length", "task"]).withColumn("rank", F.expr("before + place"))
    return ranked.mapInArrow(lambda batches: _place(batches, plan), _PACKED)


def plan_packs(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns ``(lengths in a pack, number of such packs)`` for pieces by length."""
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    fills: list[int] = []

    def keep(pattern: tuple[int, ...], count: int) -> None:
        fill = sum(pattern)
        if fill not in packs:
            packs[fill] = []
            heapq.heappush(fills, fill)
        packs[fill].append((pattern, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and fills and fills[0] + length <= size:
            pattern, count = packs[fills[0]].pop()
            if not packs[fills[0]]:
                del packs[heapq.heappop(fills)]
            used = min(left, count)
            if count > used:
                keep(pattern, count - used)
            keep((*pattern, length), used)
            left -= used
        # No pack has room: new ones take as many pieces of this length as fit.
        each = size // length
        if left >= each:
            keep((length,) * each, left // each)
        if left % each:
            keep((length,) * (left % each), 1)
    return [pack for fill in sorted(packs) for pack in packs[fill]]


def placement(patterns: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length, rows ``(first rank, first sequence, offset)`` of runs of equal places."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rank = taken.get(length, 0)
            runs.setdefault(length, []).append((rank, sequence, offset))
            taken[length] = rank + count
            offset += length
        sequence += count
    return {length: np.array(rows) for length, rows in runs.items()}


def _cut(
    batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int], added: dict[str, int], size: int
) -> Iterator[pa.RecordBatch]:
    tokenizer = tokenizer_of(vocabulary, added)
    task = TaskContext.get().partitionId()
    met = np.zeros(size + 1, np.int64)
    for batch in batches:
        for piece in pieces(batch.column("text")):
            ids, bounds = tokenizer.encode(piece)
            # Each document's end id goes behind its last token.
            ids = np.insert(ids, bounds[1:], END_OF_DOCUMENT)
            bounds = bounds + np.arange(len(bounds))
            tokens = np.diff(bounds)
            parts = -(-tokens // size)
            doc = np.repeat(np.arange(len(tokens)), parts)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * size
            length = np.minimum(tokens[doc] - start, size)
            at = bounds[:-1][doc] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
            order = np.argsort(length, kind="stable")
            kinds, firsts, counts = np.unique(length[order], return_index=True, return_counts=True)
            place = np.empty(len(doc), np.int64)
            place[order] = np.arange(len(doc)) + np.repeat(met[kinds] - firsts, counts)
            met[kinds] += counts
            doc_ids = batch.column("doc_id").take(pa.array(piece.first + doc))
            columns = [start, length, crc, tokens[doc]]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, *(pa.array(c, pa.int64()) for c in columns), pa.array(np.full(len(doc), task), pa.int32()),
                 pa.array(place)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "place"],
            )


def _place(batches: Iterator[pa.RecordBatch], plan: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    lengths = np.array(sorted(plan), np.int64)
    runs = np.concatenate([plan[x] for x in lengths]) if len(lengths) else np.zeros((0, 3), np.int64)
    # Ranks of all lengths on one line, so that one search serves a whole batch.
    step = int(runs[:, 0].max()) + (1 << 40) if len(runs) else 1
    line = np.repeat(np.arange(len(lengths)), [len(plan[x]) for x in lengths]) * step + runs[:, 0]
    for batch in batches:
        length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
        run = np.searchsorted(line, np.searchsorted(lengths, length) * step + rank, side="right") - 1
        columns = [batch.column(c) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(runs[run, 1] + rank - runs[run, 0]), pa.array(runs[run, 2])],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
        )
