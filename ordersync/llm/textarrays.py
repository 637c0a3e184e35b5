"""Vectorised views of text columns: bytes, words and hashes as numpy arrays.

The operators of this package read whole texts inside Arrow batches.  This
module cuts a column into pieces of bounded size and describes each piece with
flat arrays, so that no operator loops over the words of a text in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once.  A longer text is a piece of its own.
PIECE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


class Piece:
    """Some rows of a text column: one byte array and the rows' offsets in it.

    `start` is the first row's place in the batch; NULL texts are empty.
    """

    def __init__(self, start: int, data: np.ndarray, offsets: np.ndarray):
        self.start, self.data, self.offsets = start, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1


def pieces(column: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a string column into pieces of about `limit` bytes, rows kept whole."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield Piece(row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row])
        row = stop


def words(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    r"""Starts and ends of the words `[^\x20\x09-\x0D]+`, and each row's first word.

    The third array has one entry more than the piece has rows.
    """
    data = piece.data
    solid = np.zeros(len(data) + 2, np.int8)
    solid[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.diff(solid)
    inner = piece.offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    inner = np.unique(inner[(solid[inner] == 1) & (solid[inner + 1] == 1)])  # a word never spans two rows
    starts = np.flatnonzero(edge == 1)
    ends = np.flatnonzero(edge == -1)
    if len(inner):
        starts = np.sort(np.concatenate([starts, inner]))
        ends = np.sort(np.concatenate([ends, inner]))
    return starts, ends, np.searchsorted(starts, piece.offsets)


def _powers(base: int, count: int) -> np.ndarray:
    """The first `count` powers of `base`, modulo 2^64."""
    found = np.full(count, base & _MASK, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


#: Powers are products of one below `_STEP` and a multiple of it, so that no long table has to be kept.
_STEP = 1 << 12
_INVERSE = pow(_BASE, -1, 1 << 64)
_UP, _DOWN = _powers(_BASE, _STEP), _powers(_INVERSE, _STEP)


def _far(base: int, count: int) -> np.ndarray:
    return _powers(pow(base, _STEP, 1 << 64), count // _STEP + 1)


def rising(count: int) -> np.ndarray:
    """The first `count` powers of the hash base."""
    return np.multiply.outer(_far(_BASE, count), _UP).ravel()[:count]


def falling(at: np.ndarray) -> np.ndarray:
    """The powers `at` of the hash base's inverse."""
    return _far(_INVERSE, int(at.max(initial=0)))[at // _STEP] * _DOWN[at % _STEP]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatter 64-bit values over the whole range (a bijection for each seed)."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _byte_values(seed: int) -> np.ndarray:
    return mix(np.arange(256, dtype=np.uint64), seed + 1)


def prefix_sums(data: np.ndarray, seed: int = 0) -> np.ndarray:
    """Prefix sums of a positional hash; `span_hashes` reads spans off them."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(seed)[data] * rising(len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans: equal bytes get equal hashes wherever they lie."""
    return mix((sums[ends] - sums[starts]) * falling(starts) + (ends - starts).astype(np.uint64))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
