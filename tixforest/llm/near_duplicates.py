"""Near-duplicate documents: MinHash signatures joined through a multi-index Hamming search.

Every document becomes the set of its distinct five-word shingles and a signature of 64 MinHash
values of 16 bits. Two documents whose sets overlap by 75% differ in about 16 of the 64 values.
The signature is cut into 16 chunks of four values; by the pigeonhole principle two signatures
that differ in at most 31 values have a chunk with at most one differing value. Leaving out each
value of each chunk in turn therefore gives 64 keys, of which such a pair shares at least one.
Candidates found through the keys are confirmed on their full shingle sets.

Documents with equal sets are joined first and searched once. Nothing in the search is capped:
keys shared by many documents are resolved by comparing blocks of documents instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tixforest.llm.components import connected_components
from tixforest.llm.words import LOWER, mixed, pieces, span_hashes, window_hashes, words
from tixforest.session import ensure_checkpoint_dir, fresh_dir

SHINGLE_WORDS = 5
VALUES = 64
CHUNK = 4
CHUNK_ERRORS = 1
# Pairs that share a key are compared in full unless their signatures differ in more values than this, which
# happens to one similar pair in 10^11.
MAX_DISTANCE = 41
SMALL_BUCKET = 24
BLOCK_SHINGLES = 200_000

_rng = np.random.default_rng(75)
_FACTORS = _rng.integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNATURES = "row_key long, id long, n_shingles long, set_high long, set_low long, signature binary"


def link_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         percent: int = 75) -> DataFrame:
    """``(id, n_shingles, component_id)`` per document.

    Words are runs without ASCII white space, with A-Z in lower case. Documents are linked when
    their sets of distinct five-word shingles have ``100 * intersection >= percent * union``;
    a text of one to four words counts as a single shingle. ``component_id`` is the smallest id
    reachable over links. Null texts and texts without words have no shingles and stand alone.
    Ids may be null or repeat; each row is a document of its own. ``percent`` may be 75 or more;
    the search is built for 75.
    """
    rows = store_with_row_keys(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")))
    return link_rows(rows, "id", "text", percent).select("id", "n_shingles", "component_id")


def store_with_row_keys(docs: DataFrame) -> DataFrame:
    """The rows with a unique ``row_key``, stored so that every later read finds the same keys."""
    stored = fresh_dir(docs.sparkSession, "keyed")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(stored)
    return docs.sparkSession.read.parquet(stored)


def link_rows(rows: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 75) -> DataFrame:
    """``(row_key, id, n_shingles, component_id, kept)`` per row of ``store_with_row_keys``.

    Like ``link_near_duplicates``; of each group exactly one row is ``kept``, one with the smallest
    id. A group's id is null only if all of its rows have none.
    """
    if percent < 75:
        raise ValueError("the signature search only guarantees similarities of 75% or more")
    ensure_checkpoint_dir(rows.sparkSession)
    texts = rows.select("row_key", F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = texts.mapInArrow(_signatures, _SIGNATURES).checkpoint()

    same_set = ["n_shingles", "set_high", "set_low"]
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_key"))
    sets = signed.where("n_shingles > 0").groupBy(*same_set).agg(
        first.alias("first"), F.min("signature").alias("signature")
    ).withColumn("first_row", F.col("first.row_key"))
    sets = sets.checkpoint()
    groups = connected_components(_candidate_links(sets)).withColumnsRenamed(
        {"node": "id", "component": "group"}
    )
    groups = groups.join(sets.select(F.col("first_row").alias("id"), "n_shingles"), "id")
    texts = texts.select(F.col("row_key").alias("id"), "text")
    links = _confirmed_links(texts, groups.checkpoint(), percent)
    components = connected_components(links).withColumnRenamed("node", "first_row")
    classes = sets.drop("signature").join(components, "first_row", "left").select(
        *same_set, "first", F.coalesce("component", "first_row").alias("class")
    ).checkpoint()
    kept = classes.groupBy("class").agg(F.min("first").alias("kept"))
    classes = classes.drop("first").join(kept, "class").drop("class")
    return signed.drop("signature").join(classes, same_set, "left").select(
        "row_key", "id", "n_shingles", F.when(F.col("kept").isNull(), F.col("id")).otherwise(F.col("kept.id")).alias("component_id"),
        F.coalesce(F.col("row_key") == F.col("kept.row_key"), F.lit(True)).alias("kept"),
    )


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes per text: the first text's position, all hashes, each one's start."""
    for piece in pieces(column):
        piece.data = LOWER[piece.data]
        starts, ends, firsts = words(piece)
        hashes, bounds = window_hashes(span_hashes(piece.data, starts, ends), firsts, SHINGLE_WORDS)
        parts = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        sizes = np.cumsum([0, *map(len, parts)])
        yield piece.first, np.concatenate(parts), sizes


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, ids = batch.column("row_key"), batch.column("id")
        for first, hashes, bounds in shingle_sets(batch.column("text")):
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            values = np.zeros((len(sizes), VALUES), np.uint16)
            checks = np.zeros((len(sizes), 2), np.uint64)
            if len(full):
                at = bounds[:-1][full]
                checks[full, 0] = np.add.reduceat(hashes, at)
                checks[full, 1] = np.add.reduceat(mixed(hashes ^ _FACTORS[0]), at)
                for k, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat(hashes * factor, at)
                    values[full, k] = mixed(least) >> np.uint64(48)
            yield pa.RecordBatch.from_arrays(
                [
                    keys.slice(first, len(sizes)),
                    ids.slice(first, len(sizes)),
                    pa.array(sizes, pa.int64()),
                    pa.array(checks[:, 0].view(np.int64)),
                    pa.array(checks[:, 1].view(np.int64)),
                    pa.array([row.tobytes() for row in values], pa.binary()),
                ],
                ["row_key", "id", "n_shingles", "set_high", "set_low", "signature"],
            )


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All keys of a signature: every chunk with each of its values left out in turn."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
        values = values.reshape(-1, VALUES).astype(np.uint64)
        chunks = values.reshape(len(values), -1, CHUNK)
        keys = []
        for gap in range(CHUNK):
            key = np.zeros(chunks.shape[:2], np.uint64)
            for k in range(CHUNK):
                if k != gap:
                    key = (key << np.uint64(16)) | chunks[:, :, k]
            place = np.arange(chunks.shape[1], dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(gap)
            keys.append(mixed(key ^ (place << np.uint64(48))))
        keys = np.concatenate(keys, axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("first_row").to_numpy(), VALUES)), pa.array(keys.ravel())],
            ["id", "key"],
        )


def _candidate_links(sets: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join every two sets whose signatures are near.

    Small buckets give their pairs, kept if the whole signatures are near. A large bucket is
    joined as a whole; that can only add comparisons later on, never lose one.
    """
    keys = sets.select("first_row", "signature").mapInArrow(_keys, "id long, key long")
    shared = keys.groupBy("key").agg(F.count("id").alias("n"), F.min("id").alias("least"))
    members = keys.join(shared.where("n > 1"), "key").checkpoint()

    large = members.where(F.col("n") > SMALL_BUCKET).select(
        F.col("id").alias("a"), F.col("least").alias("b")
    ).distinct()
    buckets = members.where(F.col("n") <= SMALL_BUCKET).groupBy("key").agg(
        F.array_sort(F.collect_list("id")).alias("ids")
    ).select("ids").distinct()
    pairs = (
        buckets.select("ids", F.posexplode("ids").alias("at", "a"))
        .select("a", F.explode(F.expr("slice(ids, at + 2, size(ids))")).alias("b"))
        .distinct()
    )
    signatures = sets.select(F.col("first_row").alias("a"), F.col("signature").alias("of_a"))
    near = (
        pairs.join(signatures, "a")
        .join(signatures.withColumnsRenamed({"a": "b", "of_a": "of_b"}), "b")
        .mapInArrow(_near_pairs, "a long, b long")
    )
    return near.union(large)


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, VALUES)
            for c in ("of_a", "of_b")
        )
        near = pa.array((a != b).sum(axis=1) <= MAX_DISTANCE)
        yield batch.select(["a", "b"]).filter(near)


def _confirmed_links(texts: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between documents of a group, confirmed on full sets: enough of them to connect
    whatever all true links connect.

    A group is dealt into blocks of bounded size. Each block is compared within itself and with
    the group's first document. Documents still apart from the largest part of their group are
    then compared with every block, so no link is missed and a group of true copies costs only
    as much as it has documents.
    """
    sizes = groups.groupBy("group").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    placed = (
        groups.join(sizes, "group")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .join(texts, "id")
        .mapInArrow(_with_sets, "id long, group long, blocks long, block long, shingles binary")
        .checkpoint()
    )
    firsts = _visitors(placed.where("id = group and blocks > 1"))
    inner = placed.withColumn("native", F.lit(True)).unionByName(firsts)
    inner = _compared(inner.withColumn("part", F.lit(None).cast("long")), percent).checkpoint()

    hot = placed.where("blocks > 1")
    parts = connected_components(
        inner.join(hot.select(F.col("id").alias("a")), "a", "left_semi")
    ).withColumnsRenamed({"node": "id", "component": "part"})
    hot = hot.join(parts, "id", "left").withColumn("part", F.coalesce("part", "id"))
    part_sizes = hot.groupBy("group", "part").agg(F.count("id").alias("n"))
    main = part_sizes.groupBy("group").agg(F.max_by("part", F.struct("n", "part")).alias("main"))
    apart = _visitors(hot.join(main, "group").where("part <> main").drop("main"))
    return inner.union(_compared(hot.withColumn("native", F.lit(True)).unionByName(apart), percent))


def _visitors(docs: DataFrame) -> DataFrame:
    """The documents once for every block of their group but their own."""
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: b != F.col("block"))
    return docs.withColumn("block", F.explode(others)).withColumn("native", F.lit(False))


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, hashes, bounds in shingle_sets(batch.column("text")):
            rows = batch.slice(first, len(bounds) - 1)
            sets = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ("id", "group", "blocks", "block")), pa.array(sets, pa.binary())],
                ["id", "group", "blocks", "block", "shingles"],
            )


def _compared(blocks: DataFrame, percent: int) -> DataFrame:
    """True links of each block's own documents with all documents there, as far as they join parts."""

    def links(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        order = np.argsort(ids)
        ids = ids[order]
        found = table.column("shingles").to_pylist()
        sets = [np.frombuffer(found[i], np.uint64) for i in order]
        sizes = np.array([len(x) for x in sets])
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        part = np.arange(len(ids))
        if table.column("part").null_count == 0:
            part = np.unique(table.column("part").to_numpy()[order], return_inverse=True)[1]
        a, b = [], []
        held = np.zeros(len(values), bool)
        for i in np.flatnonzero(table.column("native").to_numpy()[order]):
            other = part != part[i]
            if not other.any():
                break
            own = codes[bounds[i] : bounds[i + 1]]
            held[own] = True
            common = np.add.reduceat(held[codes].astype(np.int64), bounds[:-1])
            held[own] = False
            near = other & (100 * common >= percent * (sizes + sizes[i] - common))
            for j in np.flatnonzero(near):
                if part[j] != part[i]:
                    a.append(ids[i])
                    b.append(ids[j])
                    part[part == part[j]] = part[i]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return blocks.groupBy("group", "block").applyInArrow(links, "a long, b long")
