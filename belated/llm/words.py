"""Words of Arrow text columns as 64-bit hashes, found without a Python loop over words.

A word is hashed from its bytes with A-Z read as a-z, as a polynomial modulo
2^64 whose prefix sums give the hash of every word at once.  Long words could
be built to share such a hash, so they get a cryptographic one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

# Texts are taken in groups of about SLICE bytes, and hashed CHUNK bytes at a time.
SLICE, CHUNK = 2 << 20, 1 << 18
# Words of more bytes are long.
LONG = 255

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
EXACT = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
FOLDED = EXACT[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_UP = _DOWN = np.ones(1, np.uint64)

# Everything but white space; and letters, digits and all characters beyond ASCII.
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
ALPHANUMERIC = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])


@dataclass
class Words:
    """Words of consecutive texts: first[i]:first[i + 1] are those of text i, whose bytes are bounds[i]:bounds[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the text it belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 to n of the base and of its inverse, modulo 2^64."""
    global _UP, _DOWN
    if len(_UP) <= n:
        _UP, _DOWN = (np.full(n + 1, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 2**64)))
        for powers in (_UP, _DOWN):
            powers[0] = 1
            np.cumprod(powers, out=powers)
    return _UP, _DOWN


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the n + 1 bounds of its texts; a null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def hash_parts(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray = FOLDED) -> np.ndarray:
    """Hashes of the byte ranges start to end, which must be in order; codes=EXACT tells A from a."""
    out = np.empty(len(start), np.uint64)
    a = 0
    while a < len(start):
        b = max(a + 1, int(np.searchsorted(end, start[a] + CHUNK)))
        base = start[a]
        piece = codes[data[base:end[b - 1]]]
        up, down = _powers(max(len(piece), CHUNK))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * up[:len(piece)], out=total[1:])
        out[a:b] = (total[end[a:b] - base] - total[start[a:b] - base]) * down[start[a:b] - base]
        a = b
    out = mix(out)
    for k in np.flatnonzero(end - start > LONG):
        word = data[start[k]:end[k]].tobytes()
        out[k] = int.from_bytes(blake2b(word.lower() if codes is FOLDED else word, digest_size=8).digest(), "little")
    return out


def words_of(column: pa.Array, in_word: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """Words of texts lo to hi of the column, group after group of whole texts."""
    data, bounds = text_bytes(column)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + SLICE, side="right")) - 1)
        part, edges = data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo]
        inside = np.zeros(len(part) + 1, bool)
        inside[:-1] = in_word[part]
        begins = inside[:-1].copy()
        begins[1:] &= ~inside[:-2]
        inner = edges[:-1][edges[:-1] < len(part)]
        begins[inner] = inside[inner]
        ends = np.ones(len(part), bool)
        ends[:-1] = begins[1:] | ~inside[1:-1]
        ends &= inside[:-1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        yield lo, hi, Words(hash_parts(part, start, end), np.searchsorted(start, edges), start, end, part, edges)
        lo = hi


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of size words, one for each word that begins one."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    return mix(total)
