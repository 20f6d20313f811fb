"""Text operators against brute force and the tokenizers' own libraries, on small and odd rows."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from tixforest.llm import language_model, near_duplicates, quality
from tixforest.llm.language_model import score_documents
from tixforest.llm.lines import remove_shared_lines
from tixforest.llm.near_duplicates import link_near_duplicates
from tixforest.llm.packing import pack_documents, plan_packs
from tixforest.llm.quality import judge_quality, keep_readable
from tixforest.llm.sharding import shard_records
from tixforest.llm.subwords import encode_documents

SCHEMA = "doc_id long, text string, source string, id string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sample_texts() -> list[str | None]:
    """Invented texts: near copies, repeats, nulls, odd white space, very long words and texts."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeéñ日", k=rng.randint(1, 9))) for _ in range(300)]
    base = [rng.choice(vocabulary) for _ in range(120)]
    texts: list[str | None] = [None, "", " \n\t ", "One two", "one TWO", "a b c d e", "x" * 5000, " ".join(base)]
    for changes in (1, 2, 3, 4, 6, 9, 12):
        copy = list(base)
        for _ in range(changes):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    texts += ["No break 　 space's  end ", "tabs\t\tand\r\n\r\nlines  ▁ mark", texts[-1], texts[-1]]
    texts.append("\n".join(" ".join(rng.choices(vocabulary, k=12)) for _ in range(2500)))
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(sample_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"site{i % 3}", "clash", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> frozenset:
    found = WORD.findall((text or "").translate(LOWER))
    if len(found) < 5:
        return frozenset([tuple(found)] if found else [])
    return frozenset(zip(*(found[i:] for i in range(5))))


def components(sets: dict[int, frozenset]) -> dict[int, int]:
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_brute_force(docs, texts, nothing, monkeypatch):
    sets = {i: shingles(t) for i, t in texts.items()}
    expected = {i: (len(sets[i]), c) for i, c in components(sets).items()}
    assert {r[0]: tuple(r[1:]) for r in link_near_duplicates(docs).collect()} == expected
    # The same through whole buckets and many blocks, as for very large groups of copies.
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 1)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 250)
    assert {r[0]: tuple(r[1:]) for r in link_near_duplicates(docs).collect()} == expected
    assert link_near_duplicates(nothing).count() == 0


def test_null_and_repeated_ids_are_documents_too(spark):
    # Invented texts: a pair of copies under one id, copies without an id, and different texts under one id.
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(5, one), (5, one), (None, two), (None, two), (7, two), (None, three), (8, four), (8, "few words"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert collections.Counter(map(tuple, kept)) == collections.Counter([rows[0], rows[4], *rows[5:]])
    assert {(r.id, r.component_id) for r in link_near_duplicates(docs).collect()} == {(5, 5), (None, 7), (7, 7), (None, None), (8, 8)}
    readable = keep_readable(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert collections.Counter(map(tuple, readable)) == collections.Counter(rows[:7])
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(docs, file).where("start = 0").collect()
    assert collections.Counter(r.doc_id for r in packed) == collections.Counter(i for i, _ in rows)


def test_packing_places_every_token_once(docs, texts, nothing):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    rows = pack_documents(docs, file).collect()
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        own = ids[r.doc_id][r.start : r.start + r.length]
        assert r.doc_tokens == len(ids[r.doc_id]) and r.length == len(own)
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in own))
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length))
    for runs in [*sequences.values(), *pieces.values()]:
        ends = list(itertools.accumulate((length for _, length in sorted(runs)), initial=0))
        assert [start for start, _ in sorted(runs)] == ends[:-1]
    assert max(sum(n for _, n in s) for s in sequences.values()) <= 1024 and set(pieces) == set(ids)
    assert pack_documents(nothing, file).count() == 0


def test_packing_knows_added_tokens(spark):
    # Invented texts with the vocabulary's own end mark, whole and broken.
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "x  <|endoftext|>\n y", "a <|endof", "text|> b"]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    for r in pack_documents(spark.createDataFrame(enumerate(texts), "doc_id long, text string").coalesce(1), file).collect():
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 0]
        assert (r.doc_tokens, r.ids_crc32) == (len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))


def test_packing_plan_uses_every_piece_and_little_padding():
    rng = random.Random(1)
    histogram = {length: rng.randint(0, 50) for length in range(1, 1025)}
    plan = plan_packs(histogram, 1024)
    used = collections.Counter()
    for pattern, count in plan:
        assert sum(pattern) <= 1024
        used.update({length: count * n for length, n in collections.Counter(pattern).items()})
    assert +used == +collections.Counter(histogram)
    assert sum(k * n for k, n in histogram.items()) > 0.97 * 1024 * sum(count for _, count in plan)


def test_subwords_equal_the_library(docs, texts, nothing):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    for r in encode_documents(docs, file).collect():
        ids = library.encode(texts[r.doc_id] or "", add_eos=True)
        assert r.ids == ids and r.n_tokens == len(ids) and r.decoded == library.decode(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()
    assert encode_documents(nothing, file).count() == 0


def test_scores_equal_a_trie_of_contexts(docs, texts, nothing, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 40_000)
    order, contexts, tokens = language_model.ORDER, collections.defaultdict(collections.Counter), collections.Counter()
    before = b"\xfe" * order
    data = {i: before + (t or "").translate(LOWER).encode() + b"\xff" for i, t in texts.items()}
    words = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    for i in (i for i in texts if not held_out[i]):
        tokens.update(words[i])
        for at in range(order, len(data[i])):
            for k in range(order + 1):
                contexts[data[i][at - k : at]][data[i][at]] += 1

    def log10(context: bytes, byte: int) -> float:
        ruled_out, total = set(), 0.0
        for k in range(order + 1):
            seen = contexts.get(context[k:], {})
            left = {b: n for b, n in seen.items() if b not in ruled_out}
            if left:
                mass = sum(left.values()) + len(left)
                if byte in left:
                    return total + math.log10(left[byte] / mass)
                total += math.log10(len(left) / mass)
                ruled_out |= set(seen)
        return total - math.log10(256 - len(ruled_out))

    assert sum(10 ** log10(b"aabcd", b) for b in range(256)) == pytest.approx(1)
    total = sum(tokens.values())
    for r in score_documents(docs).collect():
        text, own = data[r.doc_id], words[r.doc_id]
        base = sum(math.log10((tokens[w] + 0.1) / (total + 0.1 * (len(tokens) + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[r.doc_id], len(own), total)
        assert r.n_known == sum(tokens[w] > 0 for w in own) and r.base_score == pytest.approx(base, rel=1e-6)
        if len(text) < 10_000:
            score = sum(log10(text[i - order : i], text[i]) for i in range(order, len(text)))
            assert r.score == pytest.approx(score, rel=1e-5)
    assert score_documents(nothing).count() == 0


def test_quality_measures_and_held_out_accuracy(spark, small, docs, texts, nothing):
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    for r in judge_quality(docs, no_labels).collect():
        text = texts[r.doc_id] or ""
        found, covered = WORD.findall(text), set()
        windows = collections.Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
        for i in range(len(found) - 7):
            if windows[tuple(found[i : i + 8])] > 1:
                covered.update(range(i, i + 8))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert r.n_words == len(found) and r.word_chars == sum(map(len, found))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and r.n_repeat_words == len(covered)
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.kept == (not r.base_failed) == (len(found) >= 20 and 100 * len(covered) <= 30 * len(found))
    assert judge_quality(nothing, no_labels).count() == 0

    folder = small.replace("sf0.001", "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = judge_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels.where("doc_id % 2 = 0"))
    tested = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").where("n_words >= 20").collect()
    assert sum(r.kept == (r.quality == 1) for r in tested) > 0.95 * len(tested) > 50


def test_very_long_documents_fit_in_bounded_memory(spark, monkeypatch):
    # Invented documents: two labelled ones of very many lines, one of them twice.
    rows = [(1, "Some words that make a line.\n" * 30_000), (2, "# | $ 1 2 3\n" * 20_000), (2, "# | $ 1 2 3\n" * 20_000)]
    lengths = []
    monkeypatch.setattr(quality, "fit", lambda documents, _: lengths.extend(map(len, documents)))
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    assert lengths == [quality.TRAINING_LINES] * 2 and {r.n_words for r in judged} == {180_000, 120_000}


def test_lines_on_many_sites_go(spark, nothing):
    # Invented pages: one line on twelve sites, one on nine, one often but on a single site.
    rows = [(i, f"text {i}\n Shared by all \n\n" + "on nine\n" * (i < 9), f"s{i}") for i in range(12)]
    rows += [(100 + i, "only here", "s0") for i in range(30)] + [(200, None, "s1"), (201, "Shared by all", None)]
    cleaned = {r.doc_id: r for r in remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert cleaned[3].text == "text 3\n\non nine\n" and cleaned[11].text == "text 11\n\n" and cleaned[3].removed_lines == 1
    assert cleaned[100].text == "only here" and cleaned[200].text is None and cleaned[201].text == "" and len(cleaned) == len(rows)
    assert remove_shared_lines(nothing).count() == 0


def test_shards_are_even_and_gapless(spark):
    # A third of the rows share one key, and one record is large.
    rows = [(i, 7 if i % 3 == 0 else i * 7919 % 1000, 5000 if i == 50 else 1 + i % 90) for i in range(6000)]
    shards = collections.defaultdict(list)
    for r in shard_records(spark.createDataFrame(rows, "id long, key long, size long")).collect():
        shards[r.shard].append(r)
    sizes = [sum(r.size for r in shards[s]) for s in range(8)]
    assert max(sizes) - min(sizes) < 0.25 * sum(sizes) / 8 and sum(map(len, shards.values())) == len(rows)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())
    assert shard_records(spark.createDataFrame([], "id long, key long, size long")).count() == 0


def test_best_labels_equal_trying_all():
    rng = np.random.default_rng(2)
    scores, moves, firsts = rng.normal(size=14), rng.normal(size=(2, 2)), np.array([0, 6, 6, 7, 14])
    labels = quality.viterbi(scores, firsts, moves)

    def total(labelling: tuple[int, ...], own: np.ndarray) -> float:
        return sum(own[list(map(bool, labelling))]) + sum(moves[a, b] for a, b in itertools.pairwise(labelling))

    for a, b in itertools.pairwise(firsts):
        best = max(itertools.product((0, 1), repeat=b - a), key=lambda tried: total(tried, scores[a:b]))
        assert tuple(labels[a:b]) == best


def test_lines_of_mixed_documents_get_their_own_labels():
    # Invented features: content lines score high on one measure, boilerplate lines on another.
    rng = np.random.default_rng(3)

    def lines(good: bool, count: int) -> np.ndarray:
        features = np.zeros((count, quality.FEATURES), np.float32)
        features[:, 0] = 1
        features[:, 2 + good] = rng.random(count)
        return features

    kinds = [i % 4 > 0 for i in range(200)]
    model = quality.fit([lines(good, 1 + i % 20) for i, good in enumerate(kinds)], np.array(kinds).astype(int))
    mixed = np.concatenate([lines(True, 12), lines(False, 9), lines(True, 15)])
    labels = quality.viterbi(mixed @ model[: quality.FEATURES], np.array([0, 36]), model[quality.FEATURES :].reshape(2, 2))
    assert (labels == [1] * 12 + [0] * 9 + [1] * 15).mean() > 0.9
    assert quality.fit([lines(True, 5)], np.array([1])) is None and quality.fit([], np.array([])) is None
