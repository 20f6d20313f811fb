"""The whole pipeline on odd rows whose columns are named like everything that its stages add."""

from __future__ import annotations

import collections
import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_documents import components, shingles
from tixforest.llm.lines import remove_shared_lines
from tixforest.llm.quality import judge_quality
from tixforest.llm.similar_vectors import link_similar_vectors

CLASHES = ("row_key", "row", "doc", "shared", "kept_lines", "removed_lines", "line", "sites", "kept", "id", "block")


def test_every_stage_on_odd_rows(spark, scratch_dir, monkeypatch):
    # Invented texts: near copies, a notice that twelve sources share, null and repeated ids.
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(500)]
    texts = ["\n".join(" ".join(rng.choices(vocabulary, k=12)) for _ in range(4)) + "\nshared notice  " for _ in range(24)]
    texts += [texts[0].replace(" ", "  ", 1), texts[1] + " end", None, "", "too short"]
    ids = [*range(20), None, None, 3, 3, *range(30, 35)]
    rows = [(i, t, f"site{n % 12}", 0, *[f"{c}{n}" for c in CLASHES]) for n, (i, t) in enumerate(zip(ids, texts, strict=True))]
    schema = "doc_id long, text string, source string, n_chars int, " + ", ".join(f"`{c}` string" for c in CLASHES)
    docs = spark.createDataFrame(rows, schema)
    docs.repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")

    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        def watched(spark, docs, folder, stage=stage, name=name):
            result = stage(spark, docs, folder)
            seen[name] = (docs.collect(), result.collect() if name != "packing" else None)
            return result
        monkeypatch.setattr(corpus_pipeline, "STAGES", [(n, watched if n == name else s) for n, s in corpus_pipeline.STAGES])
    stored = []
    monkeypatch.setattr(corpus_pipeline, "fresh_dir", lambda _, name: stored.append(f"{scratch_dir}/{name}{len(stored)}") or stored[-1])
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert [os.path.exists(folder) for folder in stored] == [False, False, False, True]

    given, readable = seen["quality rules"]
    assert sorted(r.row for r in readable) == sorted(r[5] for r in rows[:26]) and len(given) == len(rows)
    assert sum(r.kept for r in judge_quality(docs, labels).collect()) == 26
    _, cleaned = seen["line deduplication"]
    before = {r.row: r for r in readable}
    for r in cleaned:
        old = before[r.row].text.split("\n")
        assert r.text.split("\n") == [x for x in old if x.strip() != "shared notice"] and r.n_chars == len(r.text)
        assert all(r[c] == before[r.row][c] for c in ("doc_id", "source", *CLASHES))
    given, kept = seen["near-duplicate removal"]
    groups = components({i: shingles(r.text) for i, r in enumerate(given)})
    assert len(kept) == len(set(groups.values())) < len(given) == 26
    assert {given[i].row for i in groups} >= {r.row for r in kept} and kept[0].asDict().keys() == given[0].asDict().keys()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = collections.Counter((r.doc_id, len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1) for r in kept)
    assert collections.Counter((r.doc_id, r.doc_tokens) for r in packed if r.start == 0) == expected


def test_shared_lines_of_rows_without_id(spark):
    rows = [(None, f"own {i}\nsame", f"s{i}", i) for i in range(12)] + [(None, None, "s1", 12), (None, "same", None, 13)]
    found = remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string, removed_lines int")).collect()
    assert {r.text for r in found} == {*(f"own {i}" for i in range(12)), None, ""} and len(found) == 14
    assert sorted(r.removed_lines for r in found) == [0, *[1] * 13]


def test_vectors_of_different_lengths(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1), (3, [1.0], 1), (4, [2.0], 1), (5, None, 1), (6, [], 1), (7, [0.0, 1.0], 1), (8, [-1.0], 1)]
    found = link_similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {tuple(r) for r in found} == {(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 0, 5), (6, 0, 6), (7, 0, 7), (8, 0, 8)}
