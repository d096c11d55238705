"""Words and rolling hashes of whole text columns as numpy arrays.

A block is a run of texts whose UTF-8 bytes lie back to back in one array, so
one numpy call serves thousands of texts.  Blocks are cut by bytes, which
keeps the memory of a task the same for short and for long texts.  Hashes are
64-bit polynomials over bytes; equal bytes give equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits (one to one)."""
    x = x ^ (x >> U(30))
    x = x * U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U(27))
    x = x * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


# A-Z are lower-cased; ASCII bytes other than letters and digits become 0 and end a word.
WORD_BYTES = np.arange(256, dtype=np.uint8)
WORD_BYTES[65:91] += 32
WORD_BYTES[:48] = WORD_BYTES[58:65] = WORD_BYTES[91:97] = WORD_BYTES[123:128] = 0

_BYTE_VALUES = mix(np.arange(1, 257, dtype=U) * U(0xD1342543DE82EF95))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, U)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            inverse = pow(_BASE, -1, 1 << 64)
            self.up, self.down = (np.full(size, b, U) for b in (_BASE, inverse))
            self.up[0] = self.down[0] = 1
            np.multiply.accumulate(self.up, out=self.up)
            np.multiply.accumulate(self.down, out=self.down)
        return self.up, self.down


_POWERS = _Powers()


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of texts; null counts as empty.

    A run holds at most ``limit`` bytes, or a single longer text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if n == 0:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer and data_buffer.size else np.empty(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(n, max(row + 1, end))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` derives the hash of any span in constant time."""
    up, _ = _POWERS.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end)."""
    _, down = _POWERS.get(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, start byte, hash) of every word: a run of letters, digits and non-ASCII characters.

    A-Z are lower-cased first; words never cross from one text into the next.
    """
    folded = WORD_BYTES[data]
    inside = folded != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = span_hashes(byte_sums(folded), starts, ends)
    return np.searchsorted(offsets, starts, "right") - 1, starts, hashes


def grams(owner: np.ndarray, hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(position of the first word, hash) of every run of ``k`` words within one text."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, U)
    total = np.zeros(n, U)
    for j in range(k):
        total = total * U(_BASE) + hashes[j : j + n]
    at = np.flatnonzero(owner[:n] == owner[k - 1 :])
    return at, mix(total[at])
