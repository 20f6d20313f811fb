"""Ranked search without an inverted index: sketches bound every score, few are worked out.

Each document's terms fold into a sketch of fixed width: a term's hash picks a place, which keeps the
largest impact (how far the term saturates within the document) that falls there. Looking up a
query's terms in the sketch, times their weights, gives a score that the document can't exceed. A
query then scores documents exactly by falling bound, until no bound left reaches its worst hit.

A pass over the documents counts what the weights need, a second one searches. Each task keeps only
the best hits of its own part, so what is sorted in the end doesn't grow with the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tixforest.llm.words import LOWER, Piece, pieces, span_hashes, words

TOP = 50
PLACES = 2048
DOCUMENTS_PER_SKETCH = 2048
QUERY_BYTES = 16 << 20  # text of the queries that one search holds in every task
FIRST_SCORED = 64

# Terms are runs of ASCII letters and digits and of everything beyond ASCII.
BETWEEN_TERMS = np.ones(256, bool)
BETWEEN_TERMS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

NO_ID = np.iinfo(np.int64).max
_DOCUMENTS, _TERMS = -1, -2  # counts of the collection, beside those of single terms


@dataclass
class Queries:
    """The terms of all queries: ``terms`` are the distinct ones, sorted; each query has the positions
    of its own among them."""

    terms: np.ndarray
    positions: list[np.ndarray]


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` best documents of each item with a score above 0.

    Terms are compared with A-Z in lower case. With N documents that have a term, L terms in all, n in
    a document, and df documents that hold a term, its weight is floor(1000 ln((2N + 2) / (2df + 1)));
    found tf times, it adds weight * (10^9 tf div (1000 tf + 20m)) with m = 50 + 50nN div L. Equal
    scores are ranked by ``doc_id``, null last; rows that share a ``doc_id`` are ranked as documents of
    their own. Rows of ``items`` that share an ``item_id``, null included, are one item with the terms
    of all its texts. Null texts hold no terms; items without terms or hits have no rows.
    """
    texts = items.select("item_id", F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil((size + 1) / QUERY_BYTES)
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    found = [_search(docs, texts.where(part == i), top) for i in range(parts)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _search(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    spark = docs.sparkSession
    by_item: dict = {}
    for row in items.collect():
        by_item.setdefault(row.item_id, []).append(row.text)
    queries = query_terms(list(by_item.values()))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    counted = texts.select("text").mapInArrow(lambda b: _counts(b, queries.terms), "term long, n long")
    counts = {r.term: r.n for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents, terms = counts.pop(_DOCUMENTS, 0), counts.pop(_TERMS, 0)
    weights = np.array([term_weight(documents, counts.get(i, 0)) for i in range(len(queries.terms))], np.int64)

    hits = texts.mapInArrow(
        lambda b: _hits(b, queries, weights, documents, terms, top), "query int, doc_id long, score long"
    )
    best = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    # Every task reports hits for every query; a first round over parts keeps the second one small.
    in_part = Window.partitionBy("query", F.pmod(F.xxhash64("doc_id", "score"), F.lit(64))).orderBy(*best)
    hits = hits.withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= top)
    hits = hits.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*best)))
    named = spark.createDataFrame(list(enumerate(by_item)), f"query int, item_id {dict(items.dtypes)['item_id']}")
    return hits.where(F.col("rank") <= top).join(F.broadcast(named), "query").select("item_id", "rank", "doc_id", "score")


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _terms(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a piece's terms and each text's first one."""
    data = LOWER[piece.data]
    starts, ends, firsts = words(piece, BETWEEN_TERMS)
    return span_hashes(data, starts, ends), firsts


def query_terms(texts: list[list[str | None]]) -> Queries:
    own = []
    for parts in texts:
        hashes = [_terms(piece)[0] for piece in pieces(pa.array(parts, pa.string()))]
        own.append(np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes])))
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]))
    return Queries(terms, [np.searchsorted(terms, hashes) for hashes in own])


def _among(terms: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are among the sorted terms, and their positions there."""
    if not len(terms):
        return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return terms[at] == hashes, at


def _counts(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents with terms, all terms, and the documents that hold each of the queries' terms."""
    documents = total = 0
    holding = np.zeros(len(terms), np.int64)
    for batch in batches:
        for piece in pieces(batch.column(0)):
            hashes, firsts = _terms(piece)
            sizes = np.diff(firsts)
            documents += int((sizes > 0).sum())
            total += len(hashes)
            known, at = _among(terms, hashes)
            texts = np.repeat(np.arange(len(sizes)), sizes)[known]
            held = np.unique(texts * max(len(terms), 1) + at[known]) % max(len(terms), 1)
            holding += np.bincount(held, minlength=len(terms))
    found = np.flatnonzero(holding)
    keys, values = [_DOCUMENTS, _TERMS, *found.tolist()], [documents, total, *holding[found].tolist()]
    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(values, pa.int64())], ["term", "n"])


class Best:
    """The best hits of one query so far, by falling score and rising id."""

    def __init__(self, top: int) -> None:
        self.top = top
        self.scores = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        hit = scores > 0
        scores, ids = np.concatenate([self.scores, scores[hit]]), np.concatenate([self.ids, ids[hit]])
        order = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[order], ids[order]

    def may_enter(self, bounds: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether documents with these bounds could still be among the best."""
        if len(self.scores) < self.top:
            return bounds > 0
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (ids < self.ids[-1]))


def _hits(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, documents: int, terms: int,
          top: int) -> Iterator[pa.RecordBatch]:
    best = [Best(top) for _ in queries.positions]
    for batch in batches:
        ids = batch.column(0).fill_null(NO_ID).to_numpy()
        for piece in pieces(batch.column(1)):
            hashes, firsts = _terms(piece)
            own = ids[piece.first : piece.last]
            for first in range(0, len(piece), DOCUMENTS_PER_SKETCH):
                last = min(first + DOCUMENTS_PER_SKETCH, len(piece))
                part = Sketch(hashes[firsts[first] : firsts[last]], np.diff(firsts[first : last + 1]), documents, terms)
                part.search(own[first:last], queries, weights, best)
    sizes = [len(b.ids) for b in best]
    ids = np.concatenate([np.zeros(0, np.int64), *(b.ids for b in best)])
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(np.repeat(np.arange(len(best), dtype=np.int32), sizes)),
            pa.array(ids, mask=ids == NO_ID),
            pa.array(np.concatenate([np.zeros(0, np.int64), *(b.scores for b in best)])),
        ],
        ["query", "doc_id", "score"],
    )


class Sketch:
    """Impacts of some documents' terms, exactly and folded into ``PLACES`` maxima per document."""

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray, documents: int, terms: int) -> None:
        coded = pa.array(hashes).dictionary_encode()
        self.vocabulary = coded.dictionary.to_numpy()
        self.width = max(len(self.vocabulary), 1)
        texts = np.repeat(np.arange(len(sizes)), sizes)
        # One key per document and distinct term, sorted, and how often the term occurs there.
        self.keys, found = np.unique(texts * self.width + coded.indices.to_numpy(), return_counts=True)
        holder, term = np.divmod(self.keys, self.width)
        length = 50 + 50 * sizes * documents // max(terms, 1)
        self.impacts = 10**9 * found // (1000 * found + 20 * length[holder])
        self.maxima = np.zeros((PLACES, len(sizes)))
        if len(self.keys):
            places = (self.vocabulary % np.uint64(PLACES)).astype(np.int64)
            np.maximum.at(self.maxima, (places[term], holder), self.impacts)

    def search(self, ids: np.ndarray, queries: Queries, weights: np.ndarray, best: list[Best]) -> None:
        """Let the documents enter each query's best hits, highest bound first."""
        order = np.argsort(self.vocabulary)
        known, at = _among(self.vocabulary[order], queries.terms)
        codes = np.where(known, order[at] if len(order) else 0, -1)
        places = (queries.terms % np.uint64(PLACES)).astype(np.int64)
        for positions, hits in zip(queries.positions, best, strict=True):
            # Whole numbers below 2^53: sums of doubles are exact.
            bounds = weights[positions].astype(float) @ self.maxima[places[positions]]
            left = np.flatnonzero(hits.may_enter(bounds, ids))
            left = left[np.lexsort((ids[left], -bounds[left]))]
            present = positions[codes[positions] >= 0]
            step = FIRST_SCORED
            while len(left):
                scored, left = left[:step], left[step:]
                hits.add(self._scores(scored, codes[present], weights[present]), ids[scored])
                left = left[hits.may_enter(bounds[left], ids[left])]
                step *= 2

    def _scores(self, documents: np.ndarray, codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of the documents for a query with these terms."""
        if not len(codes):
            return np.zeros(len(documents), np.int64)
        wanted = documents[:, None] * self.width + codes
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return (np.where(self.keys[at] == wanted, self.impacts[at], 0) * weights).sum(axis=1)
