"""Scoring documents by prediction by partial matching over bytes, and by word frequencies.

The byte model is a trie of the contexts of up to five bytes that occur in the training documents.
A byte is predicted from its longest context; if it never followed there, the model escapes to
the next shorter one (escape method C: as often as new bytes appeared) and leaves out the bytes
that the longer context had already ruled out. What no context has seen is uniform.

The trie grows with the corpus, so no task holds it whole. Documents are dealt into blocks of
bounded text. Each block lists the distinct byte runs and words that it contains; the lists meet
in buckets by key, where counts are added up and every run's probability is worked out, and each
block gets back just the entries for its own texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tixforest.llm.words import LOWER, Piece, mixed, pieces, span_hashes, words
from tixforest.session import ensure_checkpoint_dir

BLOCK_BYTES = 24 << 20
ORDER = 5

# Bytes that never occur in UTF-8 stand for what lies before a text and for its end.
BEFORE, END = 0xFE, 0xFF
END_WORD = 1

WORDS, RUNS = 0, 1
_LISTS = "block int, bucket int, kind int, keys binary, counts binary"
_ENTRIES = "block int, kind int, keys binary, entries binary, n_words long, n_distinct long"
_SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def score_documents(docs: DataFrame, held_out_share: int = 10) -> DataFrame:
    """Log10 probabilities of every document, learnt from those that are not held out.

    A document is held out if the CRC-32 of its id as text is divisible by ``held_out_share``.
    A-Z count as lower case. ``score`` is the byte model's log10 probability of the text and its
    end. ``base_score`` adds up, over the words (runs without ASCII white space) and one end
    token, log10((c + 0.1) / (N + 0.1 * (V + 1))) with the token's count c among the N training
    tokens, V of them distinct; ``n_known`` counts the tokens with c > 0. A null text is an empty
    one. Repeated documents count each time, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil((size + 1) / BLOCK_BYTES)
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(
        doc_id.alias("doc_id"),
        "text",
        (F.crc32(doc_id.cast("string").cast("binary")) % held_out_share == 0).alias("held_out"),
        F.pmod(F.xxhash64(doc_id), F.lit(blocks)).cast("int").alias("block"),
    )
    lists = texts.groupBy("block").applyInArrow(lambda t: _listed(t, blocks), _LISTS).checkpoint()
    # At most 256 ** 3 rows, whatever the size of the corpus; UTF-8 leaves about three million.
    triples = lists.where(F.col("kind") == RUNS).mapInArrow(_byte_triples, "run long, n long")
    triples = triples.groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    short = _summed(triples.column("run").to_numpy(), triples.column("n").to_numpy())
    entries = lists.groupBy("bucket", "kind").applyInArrow(lambda t: _entries(t, short), _ENTRIES)
    entries = entries.checkpoint()
    totals = entries.agg(F.sum("n_words"), F.sum("n_distinct")).first()
    total, distinct = (x or 0 for x in totals)
    return (
        texts.groupBy("block")
        .cogroup(entries.groupBy("block"))
        .applyInArrow(lambda t, e: _scored(t, e, total, distinct), _SCORES)
    )


def _byte_runs(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and every text's end: it and the bytes of context before it, as one number; and
    the first number of each text."""
    size = np.diff(piece.bounds)
    bounds = piece.bounds + np.arange(len(piece.bounds)) * (ORDER + 1)
    data = np.full(bounds[-1], BEFORE, np.uint8)
    texts = np.repeat(np.arange(len(size)), size)
    data[np.arange(len(piece.data)) + (texts + 1) * (ORDER + 1) - 1] = piece.data
    data[bounds[1:] - 1] = END
    runs = np.zeros(len(data), np.int64)
    for back in range(ORDER, -1, -1):
        runs <<= 8
        runs[back:] |= data[: len(data) - back]
    keep = np.ones(len(data), bool)
    keep[(bounds[:-1, None] + np.arange(ORDER)).ravel()] = False
    return runs[keep], piece.bounds + np.arange(len(piece.bounds))


def _tokens(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token behind each text's words, and each text's first token."""
    starts, ends, firsts = words(piece)
    hashes = np.insert(span_hashes(piece.data, starts, ends), firsts[1:], END_WORD)
    return hashes.view(np.int64), firsts + np.arange(len(firsts))


def _lowered(column: pa.ChunkedArray) -> Iterator[Piece]:
    for piece in pieces(column):
        piece.data = LOWER[piece.data]
        yield piece


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, picked = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(picked, counts, len(distinct)).astype(np.int64)


def _listed(table: pa.Table, buckets: int) -> pa.Table:
    """All distinct words and byte runs of a block with their counts in training documents."""
    found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {WORDS: [], RUNS: []}
    training = ~table.column("held_out").to_numpy()
    for piece in _lowered(table.column("text")):
        for kind, listed in ((WORDS, _tokens), (RUNS, _byte_runs)):
            keys, firsts = listed(piece)
            learnt = np.repeat(training[piece.first : piece.last], np.diff(firsts))
            coded = pa.array(keys).dictionary_encode()
            picked = coded.indices.to_numpy()
            distinct = coded.dictionary.to_numpy()
            found[kind].append((distinct, np.bincount(picked[learnt], minlength=len(distinct))))
    block = table.column("block")[0].as_py()
    rows = []
    for kind, parts in found.items():
        keys, counts = _summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))
        bucket = _bucket(keys, kind, buckets)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if a < b:
                own = order[a:b]
                rows.append((block, i, kind, _packed_keys(keys[own]), _packed(counts[own].astype(np.int32))))
    return _table(rows, ["block", "bucket", "kind", "keys", "counts"])


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers in compressed form, with equal places of their bytes next to each other."""
    planes = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, dtype: type) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    width = np.dtype(dtype).itemsize
    planes = pa.decompress(packed[8:], n * width, "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(width, n).T.copy().view(dtype).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Keys in ascending order, stored as their differences."""
    return _packed(np.diff(keys, prepend=np.int64(0)))


def _unpacked_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(packed, np.int64))


def _bucket(keys: np.ndarray, kind: int, buckets: int) -> np.ndarray:
    """Byte runs meet by the last three bytes of context, so that all longer contexts are whole."""
    shared = (keys >> 8) & 0xFFFFFF if kind == RUNS else keys
    return (mixed(shared.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    kinds = {"keys": pa.binary(), "counts": pa.binary(), "entries": pa.binary(),
             "n_words": pa.int64(), "n_distinct": pa.int64()}
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.table({n: pa.array(list(c), kinds.get(n, pa.int32())) for n, c in zip(names, columns, strict=True)})


def _byte_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run of three bytes was learnt, also those that never were."""
    runs, totals = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for keys, counts in zip(*(batch.column(c).to_pylist() for c in ("keys", "counts")), strict=True):
            found = _summed(_unpacked_keys(keys) & 0xFFFFFF, _unpacked(counts, np.int32))
            runs, totals = _summed(np.concatenate([runs, found[0]]), np.concatenate([totals, found[1]]))
    yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(totals)], ["run", "n"])


def _entries(table: pa.Table, short: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """Add up a bucket's counts and return to each block its keys' counts or log10 probabilities."""
    kind = table.column("kind")[0].as_py()
    own = [_unpacked_keys(x) for x in table.column("keys").to_pylist()]
    counts = np.concatenate([_unpacked(x, np.int32) for x in table.column("counts").to_pylist()])
    keys, counts = _summed(np.concatenate(own), counts)
    values = (counts if kind == WORDS else byte_log10s(keys, counts, short)).astype(np.float32)
    totals = (int(counts.sum()), int((counts > 0).sum())) if kind == WORDS else (0, 0)
    rows = []
    for block, mine in zip(table.column("block").to_pylist(), own, strict=True):
        found = _packed(values[np.searchsorted(keys, mine)])
        rows.append((block, kind, _packed_keys(mine), found, *totals))
        totals = (0, 0)
    return _table(rows, ["block", "kind", "keys", "entries", "n_words", "n_distinct"])


def byte_log10s(runs: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Log10 probability of each run's last byte after the bytes before it.

    ``runs`` are distinct and complete for every context of three or more bytes that they end in;
    ``short`` holds all runs of three bytes in ascending order and their counts.
    """

    def level(order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All runs with a context of ``order`` bytes, their counts, and where each of ``runs`` is."""
        mask = (1 << 8 * (order + 1)) - 1
        if order < 3:
            grams, seen = _summed(short[0] & mask, short[1])
            return grams, seen, np.searchsorted(grams, runs & mask)
        grams, picked = np.unique(runs & mask, return_inverse=True)
        return grams, np.bincount(picked, counts, len(grams)).astype(np.int64), picked

    result = np.zeros(len(runs))
    open_ = np.ones(len(runs), bool)
    ruled_out = np.zeros(len(runs), np.int64)  # counts, one level below, of bytes ruled out above
    n_ruled_out = np.zeros(len(runs), np.int64)
    lower = level(ORDER)
    for order in range(ORDER, -1, -1):
        grams, seen, picked = lower
        contexts, at = np.unique(grams >> 8, return_inverse=True)
        total = np.bincount(at, seen, len(contexts)).astype(np.int64)
        kinds = np.bincount(at, seen > 0, len(contexts)).astype(np.int64)
        below = np.zeros(len(contexts), np.int64)
        if order:
            lower = level(order - 1)
            less = lower[1][np.searchsorted(lower[0], grams & ((1 << 8 * order) - 1))]
            below = np.bincount(at, np.where(seen > 0, less, 0), len(contexts)).astype(np.int64)
        context = at[picked]
        new = kinds[context] - n_ruled_out
        mass = total[context] - ruled_out + new
        here = open_ & (new > 0)
        known = here & (seen[picked] > 0)
        result[known] += np.log10(seen[picked][known] / mass[known])
        escaped = here & ~known
        result[escaped] += np.log10(new[escaped] / mass[escaped])
        open_ &= ~known
        ruled_out, n_ruled_out = below[context], kinds[context]
    return result - np.where(open_, np.log10(np.maximum(256 - n_ruled_out, 1)), 0)


def _scored(table: pa.Table, entries: pa.Table, total: int, distinct: int) -> pa.Table:
    known = {}
    for kind in (WORDS, RUNS):
        own = entries.filter(pc.equal(entries.column("kind"), kind))
        keys = np.concatenate([np.zeros(0, np.int64), *map(_unpacked_keys, own.column("keys").to_pylist())])
        values = np.concatenate(
            [np.zeros(0, np.float32), *(_unpacked(x, np.float32) for x in own.column("entries").to_pylist())]
        )
        order = np.argsort(keys)
        known[kind] = keys[order], values[order].astype(np.float64)
    sums = []
    for piece in _lowered(table.column("text")):
        row = []
        for kind, listed in ((WORDS, _tokens), (RUNS, _byte_runs)):
            keys, firsts = listed(piece)
            coded = pa.array(keys).dictionary_encode()
            found = known[kind][1][np.searchsorted(known[kind][0], coded.dictionary.to_numpy())]
            picked = coded.indices.to_numpy()
            if kind == WORDS:
                logs = np.log10((found + 0.1) / (total + 0.1 * (distinct + 1)))
                row += [np.diff(firsts), np.add.reduceat((found > 0)[picked].astype(np.int64), firsts[:-1]),
                        np.add.reduceat(logs[picked], firsts[:-1])]
            else:
                row.append(np.add.reduceat(found[picked], firsts[:-1]))
        sums.append(row)
    tokens, n_known, base, score = (
        (np.concatenate(x) for x in zip(*sums, strict=True)) if sums else [np.zeros(0, np.int64)] * 4
    )
    return pa.table({
        "doc_id": table.column("doc_id"),
        "held_out": table.column("held_out"),
        "n_tokens": pa.array(tokens, pa.int64()),
        "n_known": pa.array(n_known, pa.int64()),
        "train_tokens": pa.array(np.full(len(tokens), total, np.int64)),
        "base_score": pa.array(base, pa.float64()),
        "score": pa.array(score, pa.float64()),
    })
