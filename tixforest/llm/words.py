"""Words, spans and their hashes for whole Arrow columns of texts at once.

Texts are handled as UTF-8 bytes laid end to end, in pieces of a few megabytes, so that one
numpy call covers thousands of documents and memory stays flat. A single longer text is a piece
of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_POSITION_FACTORS = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


@dataclass
class Piece:
    """Texts ``first`` to ``last`` (exclusive) of a column, as one run of bytes."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[Piece]:
    """The texts of a string column in order; null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Piece(first, last, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def words(piece: Piece, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs free of separators, and each text's first run (with a last
    entry for the end)."""
    n = len(piece.data)
    inside = np.zeros(n + 2, bool)
    np.logical_not(separators[piece.data], out=inside[1:-1])
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = piece.bounds[(piece.bounds > 0) & (piece.bounds < n)]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, piece.bounds)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes about half of the output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes anywhere."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    shifted = (sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(data) + 1)[starts]
    return mixed(shifted + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows of ``width`` words within each text, and each text's first window.

    A text with fewer words, but at least one, has a single window of all its words.
    """
    counts = np.diff(firsts)
    windows = np.where(counts >= width, counts - width + 1, (counts > 0).astype(counts.dtype))
    bounds = np.concatenate([[0], np.cumsum(windows)])
    texts = np.repeat(np.arange(len(counts)), windows)
    at = firsts[:-1][texts] + np.arange(bounds[-1]) - bounds[:-1][texts]
    length = np.minimum(counts, width)[texts]
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    total = length.astype(np.uint64)
    for k in range(width):
        total = total + np.where(k < length, padded[at + k] * _POSITION_FACTORS[k], np.uint64(0))
    return mixed(total), bounds


def spans(piece: Piece, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``words``, but every byte belongs to a span: each one is a run of spaces with the run
    of other characters behind it."""
    n = len(piece.data)
    space = np.zeros(n + 1, bool)
    space[1:] = spaces[piece.data]
    opens = space[1:] & ~space[:-1]
    opens[piece.bounds[piece.bounds < n]] = True
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], n) if n else starts
    return starts, ends, np.searchsorted(starts, piece.bounds)


def gather(rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """The runs ``rows[starts[i] : starts[i] + lengths[i]]`` of the picked ``i``, end to end."""
    sizes = lengths[picked]
    before = np.cumsum(sizes) - sizes
    return rows[np.repeat(starts[picked] - before, sizes) + np.arange(sizes.sum())]
