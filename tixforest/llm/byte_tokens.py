"""Token ids of whole texts under a byte-level BPE vocabulary, encoding each distinct span once.

The vocabulary's split rule never joins a character with white space behind it, so a text can be
encoded span by span, each of them white space followed by other characters. Most spans repeat,
so this is several times faster than encoding every text from end to end, with the same ids.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

from tixforest.llm.words import Piece, gather, span_hashes, spans

SPLIT_RULE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Spans that a worker keeps between texts and tasks, to bound its memory.
KEPT_SPANS = 600_000

# White space beyond ASCII (NEL, no-break space, ogham, U+2000 to U+200A, line and paragraph
# separators, narrow no-break space, medium and ideographic space) in UTF-8.
_WIDE_SPACE = re.compile(
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80"
)


def read_vocabulary(tokenizer_json: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings and ids of a byte-level BPE file whose ids follow the order of its merges, and
    its added tokens with their ids.

    The file writes each byte as a printable character: those of Latin-1 stand for themselves,
    the others are numbered from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    with open(tokenizer_json, encoding="utf-8") as file:
        content = json.load(file)
    added = {token["content"]: token["id"] for token in content["added_tokens"]}
    if any(token[rule] for token in content["added_tokens"] for rule in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens that depend on the text around them are not supported")
    vocabulary = content["model"]["vocab"].items()
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary if token not in added}, added


_tokenizers: dict[int, ByteTokenizer] = {}


def tokenizer_of(vocabulary: dict[bytes, int], added: dict[str, int]) -> ByteTokenizer:
    """One tokenizer per worker, so that later tasks start with the spans it has met."""
    key = hash((frozenset(vocabulary.items()), frozenset(added.items())))
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = ByteTokenizer(vocabulary, added)
    return _tokenizers[key]


class ByteTokenizer:
    """Encodes pieces of a text column; keeps the ids of spans it has met."""

    def __init__(self, vocabulary: dict[bytes, int], added: dict[str, int]):
        self.encoding = tiktoken.Encoding(
            "bytes", pat_str=SPLIT_RULE, mergeable_ranks=vocabulary, special_tokens=added
        )
        tokens = [re.escape(token.encode()) for token in added]
        self.apart = re.compile(b"|".join([_WIDE_SPACE.pattern, *tokens]))
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.lengths[i] = len(token)
        self.known: dict[int, bytes] = {}

    def encode(self, piece: Piece) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the piece's texts and each text's first id (with a last entry for the end)."""
        starts, ends, firsts = spans(piece)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(piece) + 1, np.int64)
        hashes, at, picked = np.unique(
            span_hashes(piece.data, starts, ends), return_index=True, return_inverse=True
        )
        found = self._ids(piece, hashes.tolist(), starts[at], ends[at])
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = gather(np.frombuffer(b"".join(found), np.uint32), np.cumsum(sizes) - sizes, sizes, picked)
        bounds = np.concatenate([[0], np.cumsum(sizes[picked])])[firsts]
        return self._with_whole_texts(piece, ids, bounds)

    def _ids(self, piece: Piece, hashes: list[int], starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        if len(self.known) > KEPT_SPANS:
            self.known.clear()
        new = [i for i, h in enumerate(hashes) if h not in self.known]
        data = piece.data.tobytes()
        texts = [data[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
        # Spans that begin with a space can be encoded in one call, as none joins its neighbours.
        joined = [k for k, t in enumerate(texts) if t[0] == 0x20 and not t.isspace()]
        text = b"".join(texts[k] for k in joined).decode()
        ids = self.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.uint32)
        closed = np.cumsum([len(texts[k]) for k in joined])
        cuts = np.searchsorted(np.cumsum(self.lengths[ids]), closed) + 1
        begun = 0
        for k, cut in zip(joined, cuts.tolist(), strict=True):
            self.known[hashes[new[k]]] = ids[begun:cut].tobytes()
            begun = cut
        for k in set(range(len(texts))).difference(joined):
            alone = self.encoding.encode_ordinary(texts[k].decode())
            self.known[hashes[new[k]]] = np.array(alone, np.uint32).tobytes()
        return [self.known[h] for h in hashes]

    def _with_whole_texts(self, piece: Piece, ids: np.ndarray, bounds: np.ndarray):
        """Texts with white space beyond ASCII or added tokens are encoded from end to end."""
        places = [m.start() for m in self.apart.finditer(piece.data.tobytes())]
        if not places:
            return ids, bounds
        parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        for i in np.unique(np.searchsorted(piece.bounds, places, side="right") - 1):
            parts[i] = np.array(self.encoding.encode(piece.text(i).decode(), allowed_special="all"), np.uint32)
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])
