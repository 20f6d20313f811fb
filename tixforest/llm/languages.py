"""Language identification with Bloom filters that answer for all languages at once.

Learning counts the runs of bytes within words, with their edges, in the texts of each language. A
language holds the runs that make up a fair share of its text. All languages share one table of
places: a run's hashes pick a few places, and each place has one bit per language. The bits that
all of a run's places have in common are the languages that hold it.

A text is given to the language that holds most of its runs, less those that the filter is expected
to claim by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tixforest.llm.words import LOWER, mixed, pieces

UNKNOWN = "und"
RUN_BYTES = (3, 4)
HASHES = 3
# A language holds a run that makes up this share of its runs, so at most 1 / MIN_SHARE of them, and that
# is no rarer than a tenth of what it is where it is commonest: stray foreign words don't count.
MIN_SHARE = 2e-5
MIN_OF_COMMONEST = 0.1
PLACES = 1 << 21

# Letters are those of ASCII and everything beyond it; all other bytes count as a space.
AS_LETTERS = np.where((np.arange(256) >= 0x80) | ((np.arange(256) | 32) - 97 < 26) & ((np.arange(256) | 32) >= 97), LOWER, 32)
AS_LETTERS = AS_LETTERS.astype(np.uint8)

_PENDING_KEYS = 1 << 21


@dataclass
class LanguageFilter:
    """``places`` has a row of 64-bit words per place, with one bit per language of ``names``."""

    names: list[str]
    places: np.ndarray
    mistakes: np.ndarray  # the chance that a language claims a run that it doesn't hold


def identify_languages(docs: DataFrame, held_out_part: int = 1, parts: int = 3) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``doc_id, text, lang``.

    A document is held out if the CRC-32 of its id as text leaves the remainder ``held_out_part`` when
    divided by ``parts``. The others teach, if they have a text and a language; a null id counts as
    held out. ``score`` is the share of the text's runs that the language holds, from 0 to 1. Texts
    that are null or have no letter are ``und`` with score 0, as are all if nothing was learnt. If
    languages are level, the one with more text to learn from is taken. Repeated rows count each.
    """
    remainder = F.crc32(F.col("doc_id").cast("long").cast("string").cast("binary")) % parts
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(remainder == held_out_part, F.lit(True)).alias("held_out"),
        F.col("text").cast("string").alias("text"),
        F.col("lang").cast("string").alias("lang"),
    )
    learnt = learn_languages(rows.where(~F.col("held_out") & F.col("lang").isNotNull()))
    texts = rows.select("doc_id", "held_out", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    return texts.mapInArrow(lambda b: _judged(b, learnt), "doc_id long, held_out boolean, lang_pred string, score double")


def learn_languages(texts: DataFrame) -> LanguageFilter:
    """A filter from ``text`` and ``lang``. The runs that reach the driver are limited by
    ``MIN_SHARE`` to a fixed number per language, however many texts there are."""
    names = sorted(r.lang for r in texts.select("lang").distinct().collect())
    counted = texts.select("lang", "text").mapInArrow(lambda b: _run_counts(b, names), "lang int, run long, n long")
    counts = counted.groupBy("lang", "run").agg(F.sum("n").alias("n")).checkpoint()
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    names = [(name, totals.get(i, 0), i) for i, name in enumerate(names)]
    names.sort(key=lambda x: (-x[1], x[0]))  # the first of level languages is taken
    if not totals:
        return LanguageFilter([], np.zeros((1, 0), np.uint64), np.zeros(0))
    of_lang = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, float(n))])
    shares = counts.select("lang", "run", (F.col("n") / of_lang[F.col("lang")]).alias("share"))
    shares = shares.where(F.col("share") >= MIN_SHARE)
    highest = shares.groupBy("run").agg(F.max("share").alias("highest"))
    held = shares.join(highest, "run").where(F.col("share") >= MIN_OF_COMMONEST * F.col("highest")).select("lang", "run")
    held = held.toArrow()
    langs, runs = held.column("lang").to_numpy(), held.column("run").to_numpy()
    places = np.zeros((PLACES, -(-len(names) // 64)), np.uint64)
    for bit, (_, _, lang) in enumerate(names):
        for at in run_places(runs[langs == lang]):
            places[at, bit // 64] |= np.uint64(1 << bit % 64)
    filled = np.array([(places[:, b // 64] >> np.uint64(b % 64) & np.uint64(1)).mean() for b in range(len(names))])
    return LanguageFilter([name for name, _, _ in names], places, filled**HASHES)


def run_places(runs: np.ndarray) -> list[np.ndarray]:
    """The places that each run's hashes pick."""
    first = mixed(runs.astype(np.uint64))
    return [(mixed(first + np.uint64(i)) % np.uint64(PLACES)).astype(np.int64) for i in range(HASHES)]


def byte_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs within words and the number of their text. A word's first and last byte also form runs
    with the space next to them. The length is part of a run's number."""
    sizes = np.diff(bounds)
    # A space before and behind every text, so that no run reaches into the next one.
    padded = np.full(len(data) + len(sizes) + 1, 32, np.uint8)
    texts = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(data)) + texts + 1
    padded[at] = AS_LETTERS[data]
    holder = np.zeros(len(padded), np.int32)
    holder[at] = texts
    letter = padded != 32
    runs, holders = [], []
    for length in RUN_BYTES:
        n = len(padded) - length + 1
        if n <= 0:
            continue
        inner = np.ones(n, bool)
        for i in range(1, length - 1):
            inner &= letter[i : i + n]
        first = np.flatnonzero(inner)
        run = np.full(len(first), length, np.int64)
        for i in range(length):
            run = run << 8 | padded[first + i]
        runs.append(run)
        holders.append(holder[first + 1])
    if not runs:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    return np.concatenate(runs), np.concatenate(holders)


def _run_counts(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """How often each run occurs in texts of each language, in parts of bounded size."""
    listed = pa.array(names, pa.string())
    pending: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for batch in batches:
        langs = pc.index_in(batch.column(0), listed).to_numpy(zero_copy_only=False).astype(np.int64)
        for piece in pieces(batch.column(1)):
            runs, texts = byte_runs(piece.data, piece.bounds)
            counted = pa.array(langs[piece.first : piece.last][texts] << 40 | runs).value_counts()
            pending.append((counted.field("values").to_numpy(), counted.field("counts").to_numpy()))
            size += len(counted)
            if size > _PENDING_KEYS:
                pending = [_summed(pending)]
                size = len(pending[0][0])
                if size > _PENDING_KEYS // 2:
                    yield _count_batch(*pending.pop())
                    size = 0
    if pending:
        yield _count_batch(*_summed(pending))


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    distinct, picked = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(picked, counts, len(distinct)).astype(np.int64)


def _count_batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    langs = (keys >> 40).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(langs), pa.array(keys & (1 << 40) - 1), pa.array(counts)], ["lang", "run", "n"])


def _judged(batches: Iterator[pa.RecordBatch], learnt: LanguageFilter) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column(2)
        best, score = np.zeros(len(column), np.int64), np.zeros(len(column))
        if learnt.names:
            for piece in pieces(column):
                part = slice(piece.first, piece.last)
                best[part], score[part] = judge_runs(*byte_runs(piece.data, piece.bounds), len(piece), learnt)
        judged = column.is_valid().to_numpy(zero_copy_only=False) & bool(learnt.names)
        names = np.array([*learnt.names, UNKNOWN], object)[np.where(judged, best, len(learnt.names))]
        arrays = [batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(np.where(judged, score, 0.0))]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "held_out", "lang_pred", "score"])


def judge_runs(runs: np.ndarray, texts: np.ndarray, n_texts: int, learnt: LanguageFilter) -> tuple[np.ndarray, np.ndarray]:
    """Each text's language, as a number, and the share of its runs that this language holds."""
    coded = pa.array(runs).dictionary_encode()
    first, *others = run_places(coded.dictionary.to_numpy())
    common = learnt.places[first]
    for at in others:
        common &= learnt.places[at]
    total = np.maximum(np.bincount(texts, minlength=n_texts), 1)
    best, score = np.zeros(n_texts, np.int64), np.full(n_texts, -1.0)
    of_run = coded.indices.to_numpy()
    for bit, mistaken in enumerate(learnt.mistakes):
        holds = (common[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)).astype(bool)
        claimed = np.bincount(texts[holds[of_run]], minlength=n_texts) / total
        share = np.clip((claimed - mistaken) / max(1 - mistaken, 1e-9), 0, 1)
        better = share > score
        best[better], score[better] = bit, share[better]
    return best, score
