"""Keeping documents whose lines read like running text.

A linear-chain conditional random field labels every line as content or boilerplate from simple
measures of the line and from its neighbours' labels, decoded with the Viterbi algorithm. A
document stays if most of its words are in content lines. Short and repetitive documents are
turned away by fixed rules before that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tixforest.llm.words import SPACES, Piece, pieces, span_hashes, window_hashes, words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
MIN_CONTENT_SHARE = 0.5
TRAINING_DOCS = 2000
# Lines that each document adds to the fit at most; documents are judged by all of their lines.
TRAINING_LINES = 500
EPOCHS = 150

_LINE_FEED = np.zeros(256, bool)
_LINE_FEED[0x0A] = True


def _bytes(characters: str) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(characters.encode())] = True
    return flags


_SYMBOLS = _bytes("#*$%&|<>")
_UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER = _bytes("abcdefghijklmnopqrstuvwxyz")
_DIGITS = _bytes("0123456789")
_MARKS = _bytes("!?=_~^{}[]\\/@+")
_STOPS = _bytes(".!?:;\"')")
_CHARACTERS = np.ones(256, bool)
_CHARACTERS[0x80:0xC0] = False  # continuation bytes

FEATURES = 12
_MEASURES = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, content_share double, kept boolean"
)
_MEASURES_NAMES = [field.split()[0] for field in _MEASURES.split(", ")]


def judge_quality(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Word and line measures of every document and whether to keep it.

    Words are runs without ASCII white space. ``base_failed``: fewer than 20 words, or over 30% of
    them in eight-word windows that occur twice or more. Otherwise ``kept`` says whether at least
    half of the words are in lines labelled as content. The labelling is fitted to at most
    ``training_docs`` documents with a ``quality`` in ``labels``, by the first 500 lines of each,
    and all lines are judged. Without documents of both kinds, only the fixed rules decide. A null
    text has no words. Ids may repeat; each row is judged by itself.
    """
    model = fit_to_labels(docs, labels, training_docs)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(lambda batches: _judged(batches, model), _MEASURES)


def keep_readable(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    model = fit_to_labels(docs, labels, training_docs)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                judged = pa.Table.from_batches(_judged(iter([batch]), model))
                yield batch.filter(judged.column("kept").combine_chunks())

    return docs.mapInArrow(kept, docs.schema)


def fit_to_labels(docs: DataFrame, labels: DataFrame, training_docs: int) -> np.ndarray | None:
    """The weights that ``fit`` finds for a sample of the labelled documents; rows that share an id
    count as one."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sample = (
        labels.where("quality is not null and doc_id is not null")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs)
    )
    examples = texts.join(F.broadcast(sample), "doc_id").mapInArrow(
        _examples, "doc_id long, quality int, features binary"
    ).groupBy("doc_id", "quality").agg(F.max("features").alias("features")).collect()
    return fit(
        [np.frombuffer(r.features, np.float32).reshape(-1, FEATURES) for r in examples],
        np.array([r.quality for r in examples]),
    )


def line_features(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all non-empty lines, each text's first line, and the words in each line."""
    starts, ends, firsts = words(piece, _LINE_FEED)
    word_starts, word_ends, _ = words(piece)
    data = piece.data

    def share_of(flags: np.ndarray, size: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags[data])])
        return (sums[ends] - sums[starts]) / size

    size = np.maximum(ends - starts, 1)
    at = np.searchsorted(word_starts, starts)
    n_words = np.searchsorted(word_starts, ends) - at
    hashes = span_hashes(data, word_starts, word_ends)
    echo = np.zeros(len(hashes) + 1)
    echo[2:] = np.cumsum(hashes[1:] == hashes[:-1]) if len(hashes) > 1 else 0
    repeated = (echo[at + n_words] - echo[at]) / np.maximum(n_words, 1)
    upper, lower = share_of(_UPPER, size), share_of(_LOWER, size)
    columns = [
        np.ones(len(starts)),
        np.log1p(n_words) / 4,
        share_of(_SYMBOLS, np.maximum(n_words, 1)),
        share_of(_MARKS, np.maximum(n_words, 1)),
        share_of(_DIGITS, size),
        upper / np.maximum(upper + lower, 1e-3),
        lower,
        np.minimum(size / np.maximum(n_words, 1) / 10, 3),
        repeated,
        _STOPS[data[ends - 1]] if len(ends) else np.zeros(0),
        n_words < 4,
        n_words == 0,
    ]
    return np.stack([np.asarray(c, np.float32) for c in columns], axis=1), firsts, n_words


def fit(documents: list[np.ndarray], quality: np.ndarray) -> np.ndarray | None:
    """Weights of the field: a row of feature weights for content, then the 2 x 2 transitions.

    The lines of a good document are content and those of a bad one boilerplate. Each training
    sequence joins a good and a bad document of similar rank in length, in either order, so that
    the field also learns what a change of label looks like. The mean log-likelihood of the label
    sequences is raised by gradient steps (Adam), with a small penalty.
    """
    kinds = [
        sorted((d for d, q in zip(documents, quality, strict=True) if len(d) and (q > 0) == good), key=len)
        for good in (False, True)
    ]
    if not all(kinds):
        return None
    count = max(map(len, kinds))
    joined = []
    for i in range(count):
        parts = [(kinds[k][i * len(kinds[k]) // count], k) for k in ((0, 1) if i % 2 else (1, 0))]
        joined.append((np.concatenate([d for d, _ in parts]), np.concatenate([np.full(len(d), k) for d, k in parts])))
    joined.sort(key=lambda sequence: -len(sequence[0]))
    lengths = np.array([len(features) for features, _ in joined])
    lines = np.zeros((lengths[0], count, FEATURES), np.float32)
    truth = np.zeros((lengths[0], count), int)
    seen = np.zeros((2, 2))
    for place, (features, labels) in enumerate(joined):
        lines[: len(labels), place], truth[: len(labels), place] = features, labels
        np.add.at(seen, (labels[:-1], labels[1:]), 1 / len(labels) / count)
    active = np.arange(lengths[0])[:, None] < lengths[None, :]
    # Sequences count alike, whatever their length.
    weight = 1 / lengths / count
    model, mean, square = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
    for epoch in range(1, EPOCHS + 1):
        scores = lines @ model[:FEATURES].astype(np.float32)
        content, moves = _marginals(scores.astype(float), model[FEATURES:].reshape(2, 2), lengths)
        wrong = (np.where(active, truth - content, 0) * weight).astype(np.float32)
        gradient = np.concatenate([
            np.einsum("td,tdf->f", wrong, lines), (seen - (moves * weight[:, None, None]).sum(0)).ravel()
        ]) - 1e-3 * model
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        model += 0.2 * (mean / (1 - 0.9**epoch)) / (np.sqrt(square / (1 - 0.99**epoch)) + 1e-8)
    return model


def _marginals(scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over documents sorted by falling length: each line's probability of being
    content, and each document's expected number of moves between labels."""
    factor = np.exp(moves)
    local = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=2)
    ahead = np.empty_like(local)
    ahead[0] = local[0] / local[0].sum(1, keepdims=True)
    alive = np.searchsorted(-lengths, -np.arange(1, len(scores) + 1), side="right")
    for t in range(1, len(scores)):
        n = alive[t]
        step = (ahead[t - 1, :n] @ factor) * local[t, :n]
        ahead[t, :n] = step / step.sum(1, keepdims=True)
    back = np.ones_like(local[0])
    content, moved = np.zeros_like(scores), np.zeros((len(lengths), 2, 2))
    for t in range(len(scores) - 1, -1, -1):
        n = alive[t]
        both = ahead[t, :n] * back[:n]
        content[t, :n] = both[:, 1] / both.sum(1)
        if t:
            after = local[t, :n] * back[:n]
            joint = ahead[t - 1, :n, :, None] * factor * after[:, None, :]
            moved[:n] += joint / joint.sum((1, 2), keepdims=True)
            earlier = after @ factor.T
            back[:n] = earlier / earlier.sum(1, keepdims=True)
    return content, moved


def viterbi(scores: np.ndarray, firsts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The likeliest labels (1: content) of the lines of several documents."""
    lengths = np.diff(firsts)
    order = np.argsort(-lengths, kind="stable")
    lengths, begin = lengths[order], firsts[:-1][order]
    labels = np.zeros(len(scores), np.int8)
    longest = int(lengths[0]) if len(lengths) else 0
    alive = np.searchsorted(-lengths, -np.arange(1, longest + 1), side="right")
    came_from = np.zeros((len(scores), 2), np.int8)
    best = np.zeros((len(lengths), 2))
    for t in range(longest):
        n = alive[t]
        if t:
            options = best[:n, :, None] + moves
            came_from[begin[:n] + t] = options.argmax(1)
            best[:n] = options.max(1)
        best[:n, 1] += scores[begin[:n] + t]
    label = best.argmax(1)
    for t in range(longest - 1, -1, -1):
        n = alive[t]
        at = begin[:n] + t
        labels[at] = label[:n]
        label[:n] = came_from[at, label[:n]]
    return labels


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch.column("text")):
            features, firsts, _ = line_features(piece)
            ends = np.minimum(firsts[1:], firsts[:-1] + TRAINING_LINES)
            rows = [features[a:b].tobytes() for a, b in zip(firsts[:-1], ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(piece.first, len(piece)) for c in ("doc_id", "quality")),
                 pa.array(rows, pa.binary())],
                ["doc_id", "quality", "features"],
            )


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _judged(batches: Iterator[pa.RecordBatch], model: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch.column("text")):
            starts, ends, firsts = words(piece)
            n_words = np.diff(firsts)
            n_repeated = _per_text(_in_repeated_windows(span_hashes(piece.data, starts, ends), firsts), firsts)
            features, line_firsts, line_words = line_features(piece)
            share = np.ones(len(piece))
            if model is not None:
                labels = viterbi(features @ model[:FEATURES], line_firsts, model[FEATURES:].reshape(2, 2))
                share = _per_text(line_words * labels, line_firsts) / np.maximum(n_words, 1)
            failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)
            measures = [
                n_words,
                _per_text(_CHARACTERS[piece.data] & ~SPACES[piece.data], piece.bounds),
                _per_text(_SYMBOLS[piece.data], piece.bounds),
                _per_text(_repeated_lines(piece, line_words), line_firsts),
                n_repeated,
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(piece.first, len(piece)), *(pa.array(m, pa.int64()) for m in measures),
                 pa.array(failed), pa.array(share), pa.array(~failed & (share >= MIN_CONTENT_SHARE))],
                _MEASURES_NAMES,
            )



def _in_repeated_windows(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of eight words found twice or more in its text."""
    windows, bounds = window_hashes(hashes, firsts, WINDOW_WORDS)
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    at = firsts[:-1][text] + np.arange(len(windows)) - bounds[:-1][text]
    twice = _seen_in_text(windows, text, any_copy=True) & (np.diff(firsts)[text] >= WINDOW_WORDS)
    change = np.bincount(at[twice], minlength=len(hashes) + WINDOW_WORDS + 1)
    change[WINDOW_WORDS:] = change[WINDOW_WORDS:] - change[:-WINDOW_WORDS]
    return np.cumsum(change)[: len(hashes)] > 0


def _repeated_lines(piece: Piece, line_words: np.ndarray) -> np.ndarray:
    """Whether each line has a word and equals an earlier line of its text."""
    starts, ends, firsts = words(piece, _LINE_FEED)
    text = np.repeat(np.arange(len(piece)), np.diff(firsts))
    return _seen_in_text(span_hashes(piece.data, starts, ends), text, any_copy=False) & (line_words > 0)


def _seen_in_text(values: np.ndarray, text: np.ndarray, any_copy: bool) -> np.ndarray:
    """Whether a value occurs earlier in the same text, or with ``any_copy`` earlier or later."""
    order = np.lexsort((values, text))
    same = (values[order][1:] == values[order][:-1]) & (text[order][1:] == text[order][:-1])
    seen = np.zeros(len(values), bool)
    seen[order[1:]] = same
    if any_copy:
        seen[order[:-1]] |= same
    return seen
