"""Ranked search against brute force, languages on held-out texts, whitening against exact sums."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tixforest.llm import ranked_search
from tixforest.llm.languages import identify_languages
from tixforest.llm.ranked_search import search_documents
from tixforest.llm.whitening import largest_components, whiten_vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs: list[tuple], items: dict, top: int) -> set[tuple]:
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counted)
    total = sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    found = set()
    for item, texts in items.items():
        scores = []
        for i, c in counted:
            m = 50 + 50 * c.total() * n_docs // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in {t for text in texts for t in terms(text)} if t in c
            )
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        found |= {(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:top], 1)}
    return found


@pytest.fixture(scope="module")
def texts():
    """Invented texts with copies, ties, odd characters and one very long text."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcé日XYZ09", k=rng.randint(1, 5))) for _ in range(400)]
    found = [" ".join(rng.choices(vocabulary, weights=range(400, 0, -1), k=rng.randint(1, 60))) for _ in range(400)]
    found += found[:1] * 90 + [None, "", " -- ", "it's_a-test{x}", ",".join(rng.choices(vocabulary, k=30000))]
    return found


def test_search_equals_brute_force(spark, texts):
    docs = list(enumerate(texts)) + [(3, texts[5]), (None, texts[0]), (None, "only here")]
    items = [(7, texts[0]), (8, texts[1]), (8, texts[2]), (None, "ONLY Here"), (9, None), (10, "--"), (11, texts[3] + " it s")]
    table = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], "doc_id long, text string, rank string, query int")
    found = search_documents(table.repartition(5), spark.createDataFrame(items, "item_id long, text string"), top=20).collect()
    merged: dict = {}
    for item, text in items:
        merged.setdefault(item, []).append(text)
    expected = ranked(docs, merged, 20)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_crowded_sketches_lose_no_hit(texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "PLACES", 4)
    monkeypatch.setattr(ranked_search, "FIRST_SCORED", 8)
    queries = ranked_search.query_terms([[texts[0]], [texts[1]]])
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    counts = {r["term"]: r["n"] for b in ranked_search._counts([batch.select(["text"])], queries.terms) for r in b.to_pylist()}
    n_docs, n_terms = counts.pop(-1), counts.pop(-2)
    weights = np.array([ranked_search.term_weight(n_docs, counts.get(i, 0)) for i in range(len(queries.terms))])
    found = [r for b in ranked_search._hits([batch], queries, weights, n_docs, n_terms, 20) for r in b.to_pylist()]
    expected = ranked(list(enumerate(texts)), {0: [texts[0]], 1: [texts[1]]}, 20)
    assert {(r["query"], r["doc_id"], r["score"]) for r in found} == {(item, i, score) for item, _, i, score in expected}


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert search_documents(docs, items).count() == 0
    assert search_documents(items.withColumnRenamed("item_id", "doc_id"), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_languages_of_held_out_texts(spark):
    # Invented languages that share an alphabet; one text in ten carries another language's label.
    rng = random.Random(5)
    syllables = {lang: ["".join(rng.choices("aeiourstnlé", k=rng.randint(2, 3))) for _ in range(25)] for lang in "pqr"}
    rows = []
    for i in range(600):
        lang = rng.choice("pqr")
        words = ["".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(15, 60))]
        rows.append((i, " ".join(words), lang if i % 10 else rng.choice("pqr"), lang, 0.5))
    odd = [(1000, None, "p", None, 0.0), (1001, "", "p", None, 0.0), (1002, "12 + 3!", None, None, 0.0), (None, "日本", None, "", 0.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, truth string, score double")
    found = {r.doc_id: r for r in identify_languages(docs.repartition(4)).collect()}
    assert len(found) == len(rows + odd)
    held_out = [r for r in rows if found[r[0]].held_out]
    assert 150 < len(held_out) < 250
    assert sum(found[i].lang_pred == truth for i, _, _, truth, _ in held_out) >= 0.97 * len(held_out)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (1000, 1001, 1002))
    assert found[None].lang_pred in set("pqr") and all(0 <= r.score <= 1 for r in found.values())


def test_languages_without_anything_to_learn(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert {(r.lang_pred, r.score) for r in identify_languages(docs).collect()} == {("und", 0.0)}
    assert identify_languages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("values", [[5.0] * 12 + [1.0] * 18, [0.0] * 20 + [3.0, 2.0], [2.0], [1e6, 1.0, 1e-6], [0.0] * 9])
def test_components_are_eigenvectors(values):
    rng = np.random.default_rng(2)
    turn, _ = np.linalg.qr(rng.normal(size=(len(values), len(values))))
    matrix = turn @ np.diag(values) @ turn.T
    found, axes = largest_components(matrix, 8)
    top = max(values) or 1.0
    assert np.allclose(found, sorted(values, reverse=True)[:8], atol=1e-13 * top, rtol=0)
    assert np.abs(matrix @ axes - axes * found).max() < 1e-13 * top
    assert np.abs(axes.T @ axes - np.eye(len(found))).max() < 1e-13


def test_whitening_of_odd_rows(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) * 0.1).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(0, vectors[0].tolist(), 2), (None, vectors[1].tolist(), 2)]
    bad = [(900, None, 1), (901, [], 1), (902, [float("nan")] * 12, 1), (903, [float("inf")] * 12, 1), (904, [None] * 12, 1), (905, [1.0], 1)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, component int").repartition(4)
    found = whiten_vectors(table).collect()
    assert len(found) == 8 * len(rows) and {r.n for r in found} == {len(rows)}
    whole = [[math.floor(1024 * c) + 100000 for c in v] for _, v, _ in rows]
    sums = [sum(column) for column in zip(*whole)]
    exact = {(i, sum((len(rows) * x - s) ** 2 for x, s in zip(v, sums))) for (i, _, _), v in zip(rows, whole)}
    assert {(r.vec_id, r.deviation) for r in found} == exact
    centred = np.array([[float(Fraction(len(rows) * x - s, len(rows))) for x, s in zip(v, sums)] for v in whole])
    values, axes = np.linalg.eigh(centred.T @ centred / len(rows))
    for r in found:
        if r.vec_id not in (None, 0):
            along = centred[r.vec_id] @ axes[:, -r.component] / math.sqrt(values[-r.component])
            assert abs(r.whitened) == pytest.approx(abs(along), abs=1e-9)
            assert r.explained == pytest.approx(values[-r.component] / values.sum())
    assert max(r.identity_error for r in found) < 1e-10


def test_whitening_of_nothing_and_of_equal_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten_vectors(spark.createDataFrame([(1, None)], schema)).count() == 0
    same = whiten_vectors(spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], schema)).collect()
    assert len(same) == 4 and {(r.whitened, r.deviation, r.explained) for r in same} == {(None, 0, 0.0)}
    # Entries so large that the squares exceed a long.
    far = whiten_vectors(spark.createDataFrame([(1, [1e9, 0.0]), (2, [-1e9, 1.0])], schema)).collect()
    assert {r.deviation for r in far} == {None}
