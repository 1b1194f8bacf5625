"""Vectorised hashing of words and word shingles straight from Arrow text buffers.

Texts of an Arrow batch lie back to back in one byte buffer. Words are found and hashed
there with a handful of numpy passes, in pieces of a few megabytes, so memory stays bounded
however long a batch or a document is (a piece always holds whole documents).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20
U64 = np.uint64
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a finaliser of two multiply-xorshift steps)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def lowercase_ascii() -> np.ndarray:
    """Byte table that lower-cases A-Z and keeps every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for runs of whole texts of about ``limit`` bytes; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def set_key(shingles: np.ndarray) -> bytes | None:
    """A key that sets of the same sorted hashes share; none for the empty set."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


class WordHasher:
    """Hashes of the white-space separated words of a piece, ASCII letters in lower case."""

    def __init__(self) -> None:
        self.letters = mix(np.arange(1, 257, dtype=U64) * U64(BASE))[lowercase_ascii()]
        self.up = self.down = np.ones(0, U64)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(hash, document index)`` of every word of the piece, in order."""
        if not len(data):
            return np.zeros(0, U64), np.zeros(0, np.int64)
        if len(self.up) <= len(data):
            self.up, self.down = _powers(BASE, len(data) + 1), _powers(pow(BASE, -1, 1 << 64), len(data) + 1)
        inside = ~SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True  # a text ends its last word, whatever follows in the buffer
        starts = np.flatnonzero(inside & (edge[:-1] | np.r_[True, ~inside[:-1]]))
        ends = np.flatnonzero(inside & (edge[1:] | np.r_[~inside[1:], True])) + 1
        sums = np.zeros(len(data) + 1, U64)
        np.cumsum(self.letters[data] * self.up[: len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(U64))
        return hashes, np.searchsorted(offsets, starts, "right") - 1

    def shingles(self, data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
        """Per text the sorted distinct hashes of its ``width``-word shingles.

        A text of fewer words, but not none, has its whole word sequence as its one shingle.
        """
        words, doc = self.words(data, offsets)
        n_docs = len(offsets) - 1
        counts = np.bincount(doc, minlength=n_docs)
        firsts = np.r_[0, np.cumsum(counts)]
        place = np.arange(len(words)) - firsts[doc]
        total = np.zeros(len(words), U64)
        factors = mix(np.arange(1, width + 1, dtype=U64)) | U64(1)
        for j in range(min(width, len(words))):
            same = doc[j:] == doc[: len(doc) - j]
            total[: len(words) - j] += np.where(same, words[j:] * factors[j], U64(0))
        starts = place <= np.maximum(counts[doc] - width, 0)
        hashes = mix(total)[starts]
        bounds = np.r_[0, np.cumsum(np.bincount(doc[starts], minlength=n_docs))]
        return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
