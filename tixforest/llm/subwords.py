"""Subword ids of whole texts under a merge-type (BPE) SentencePiece vocabulary, and back.

Instead of replaying merges over a text, the encoder fills a table with the last token of every
prefix. A prefix has exactly one: the token that ends there, found by an automaton over all
tokens, and is compatible with the last token of the prefix in front of it. Two tokens are
compatible if encoding their joined text gives the two again. The ids are then read off the table
backwards. Time grows with the text's length, also for long runs without white space.

No token joins a character with a space behind it, so a text is encoded span by span (spaces and
the characters behind them), each distinct span once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tixforest.llm.words import pieces, span_hashes, spans

SPACE_MARK = "▁"
# What a worker keeps between texts and tasks, to bound its memory.
KEPT_SPANS = 600_000
KEPT_PAIRS = 600_000

_ONLY_SPACE = np.zeros(256, bool)
_ONLY_SPACE[0x20] = True


def encode_documents(docs: DataFrame, model_file: str, with_ids: bool = True) -> DataFrame:
    """``doc_id``, ``n_tokens``, checksums and, if asked for, ``ids`` and the decoded text.

    The ids are those of the model's own encoder, with an end id and no sampling; a null text is
    an empty one and gives the end id alone. ``ids_sha256`` is the hash of the decimal ids joined
    by one space, ``decoded_sha256`` that of the text the ids decode to, in UTF-8. Rows with
    repeated ids or texts are encoded like any others.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if with_ids:
        schema += ", ids string, decoded string"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.replace("text", F.lit(SPACE_MARK), F.lit(" ")).alias("text"))
    encoded = rows.mapInArrow(lambda batches: _encode(batches, model, with_ids), schema)
    return encoded.withColumn("ids", F.split("ids", " ").cast("array<int>")) if with_ids else encoded


class PrefixEncoder:
    """Encodes and decodes spans of text with the tokens of a merge-type vocabulary."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = vocabulary.get_piece_size()
        self.end_id = vocabulary.eos_id()
        self.unknown_id = vocabulary.unk_id()
        self.texts = [vocabulary.id_to_piece(i) for i in range(count)]
        self.lengths = [len(text) for text in self.texts]
        self.bytes = {int(self.texts[i][3:5], 16): i for i in range(count) if vocabulary.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        special = {i for i in range(count) if vocabulary.is_control(i) or vocabulary.is_unknown(i)}
        self.rank = {
            text: (-vocabulary.get_score(i), i)
            for i, text in enumerate(self.texts)
            if i not in special and i not in self.byte_of
        }
        self.compatible: dict[int, bool] = {}
        #: By a span's hash: its ids in decimal, their number, and its decoded text if it differs.
        self.spans: dict[int, tuple[str, int, str | None]] = {}
        self.automaton = ahocorasick.Automaton()
        for text, (_, i) in self.rank.items():
            # A token that merging its own characters doesn't give never ends a prefix.
            if self.merge(text) == [text]:
                self.automaton.add_word(text, i)
        self.automaton.make_automaton()

    def merge(self, text: str) -> list[str]:
        """Replay the merges over a short text: always the best-ranked pair, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [self.rank.get(a + b) for a, b in zip(parts, parts[1:])]
            best = min((p[0], i) for i, p in enumerate(pairs) if p) if any(pairs) else None
            if best is None:
                break
            i = best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        if len(self.compatible) > KEPT_PAIRS:
            self.compatible.clear()
        texts = [self.texts[left], self.texts[right]]
        fit = self.compatible[left << 32 | right] = self.merge("".join(texts)) == texts
        return fit

    def encode(self, text: str) -> list[int]:
        """Ids of a span, its spaces written as the space mark."""
        # The last token of the prefix that ends at each character; -1 where no token ends, which
        # is a character outside the vocabulary. The extra entry stands for the empty prefix.
        last = [-1] * (len(text) + 1)
        known, lengths = self.compatible.get, self.lengths
        for end, token in self.automaton.iter(text):
            if last[end] < 0:
                before = last[end - lengths[token]]
                if before >= 0:
                    fit = known(before << 32 | token)
                    if not (self.fits(before, token) if fit is None else fit):
                        continue
                last[end] = token
        ids: list[int] = []
        at = len(text) - 1
        while at >= 0:
            token = last[at]
            if token >= 0:
                ids.append(token)
                at -= lengths[token]
            else:
                own = text[at].encode()
                ids.extend([self.bytes[b] for b in reversed(own)] if self.bytes else [self.unknown_id])
                at -= 1
        return ids[::-1]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, with bytes put together and the mark written as a space."""
        parts, run = [], bytearray()
        for i in ids:
            if i in self.byte_of:
                run.append(self.byte_of[i])
                continue
            if run:
                parts.append(run.decode(errors="replace"))
                run.clear()
            parts.append(self.texts[i])
        parts.append(run.decode(errors="replace"))
        return "".join(parts).replace(SPACE_MARK, " ")


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PrefixEncoder:
    """One encoder per worker, so that later tasks start with what it has learnt."""
    return PrefixEncoder(model)


def _encode(batches: Iterator[pa.RecordBatch], model: bytes, with_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(model)
    end = str(encoder.end_id)
    known = encoder.spans
    for batch in batches:
        for piece in pieces(batch.column("text")):
            starts, ends, firsts = spans(piece, _ONLY_SPACE)
            # A text's first span gets a space in front and so differs from the same span elsewhere.
            hashes = span_hashes(piece.data, starts, ends)
            opening = firsts[:-1][np.diff(firsts) > 0]
            hashes[opening] = ~hashes[opening]
            first = np.zeros(len(starts), bool)
            first[opening] = True
            distinct, at, picked = np.unique(hashes, return_index=True, return_inverse=True)
            if len(known) > KEPT_SPANS:
                known.clear()
            data = piece.data.tobytes()
            found = np.empty(len(distinct), object)
            for k, (h, i) in enumerate(zip(distinct.tolist(), at.tolist(), strict=True)):
                entry = known.get(h)
                if entry is None:
                    text = data[starts[i] : ends[i]].decode().replace(" ", SPACE_MARK)
                    text = SPACE_MARK + text if first[i] else text
                    ids = encoder.encode(text)
                    decoded = encoder.decode(ids)
                    same = decoded == text.replace(SPACE_MARK, " ")
                    entry = known[h] = (" ".join(map(str, ids)), len(ids), None if same else decoded)
                found[k] = entry
            counts = np.fromiter((x[1] for x in found), np.int64, len(found))[picked]
            texts = np.fromiter((x[0] for x in found), object, len(found))[picked]
            changed = np.fromiter((x[2] is not None for x in found), bool, len(found))[picked]
            totals = np.concatenate([[0], np.cumsum(counts)])[firsts]
            rows = []
            for n, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)):
                ids = " ".join([*texts[a:b].tolist(), end])
                decoded = data[piece.bounds[n] : piece.bounds[n + 1]].decode()
                if changed[a:b].any():
                    parts = [found[picked[k]][2] or data[starts[k] : ends[k]].decode() for k in range(a, b)]
                    decoded = "".join(parts).removeprefix(" " if found[picked[a]][2] else "")
                row = (hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
                rows.append((*row, ids, decoded) if with_ids else row)
            names = ["ids_sha256", "decoded_sha256", "ids", "decoded"][: 4 if with_ids else 2]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(piece.first, len(piece)),
                    pa.array(np.diff(totals) + 1),
                    *(pa.array(column, pa.string()) for column in zip(*rows, strict=True)),
                ],
                ["doc_id", "n_tokens", *names],
            )
