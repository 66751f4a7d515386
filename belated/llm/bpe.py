"""Byte-level BPE encoding and decoding with a given vocabulary.

A text is split into pre-tokens.  One that is in the vocabulary as a whole is
found through a minimal perfect hash; the others are merged byte by byte with
a heap of neighbouring pairs over a linked list.  Splitting and the hash
lookup work on whole arrays of characters.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from array import array
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from belated.llm.columns import add_columns
from belated.llm.words import EXACT, hash_parts, mix, text_bytes

# Characters with the Unicode property White_Space, as ranges with both ends.
WHITE_SPACE = [(9, 13), (32, 32), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A), (0x2028, 0x2029),
               (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000)]
SPACE, LETTER, NUMBER, OTHER = range(4)
# English endings that are pre-tokens of their own after an apostrophe.
ENDINGS_1, ENDINGS_2 = "stmd", ("re", "ve", "ll")
# A task remembers the last CACHED to 2 * CACHED merged pre-tokens, and splits SLICE bytes of text at once.
CACHED, SLICE = 250_000, 1 << 19


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: on each line a token in base64, and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@cache
def _kinds() -> np.ndarray:
    """For each code point, whether it is white space, a letter, a number or another character."""
    kinds = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER)
                      for c in range(0x110000)], np.uint8)
    for a, b in WHITE_SPACE:
        kinds[a:b + 1] = SPACE
    return kinds


def split(chars: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin in consecutive texts; first: where the texts that have characters begin.

    A pre-token is a run of letters, of numbers or of other characters, with
    one space before it if there is one.  The rest of a run of white space is
    one pre-token, but a last character that is no space stands alone unless
    the text ends there.
    """
    n, kind = len(chars), _kinds()[chars]
    opens = np.ones(n + 1, bool)
    opens[1:-1] = kind[1:] != kind[:-1]
    opens[first] = True
    text_starts = np.zeros(n + 1, bool)
    text_starts[first] = text_starts[n] = True
    run = np.flatnonzero(opens)
    start, end = run[:-1], run[1:]
    begins = opens.copy()
    blank = (kind[start] == SPACE) & ~text_starts[end]
    begins[end[blank] - 1] = True
    begins[end[blank & (chars[end - 1] == 32)]] = False
    quote = start[(end - start == 1) & (chars[start] == ord("'")) & begins[start] & ~text_starts[end]]
    padded = np.append(chars, [0, 0, 0])
    next_, after = padded[quote + 1], np.where(text_starts[np.minimum(quote + 2, n)], 0, padded[quote + 2])
    length = np.isin(next_, [ord(c) for c in ENDINGS_1]).astype(int)
    for a, b in ENDINGS_2:
        length[(next_ == ord(a)) & (after == ord(b))] = 2
    quote, length = quote[length > 0], length[length > 0]
    begins[quote + 1] = False
    begins[quote + 1 + length] = True
    return np.flatnonzero(begins[:-1])


class PerfectHash:
    """Maps n distinct 64-bit keys one to one to 0 to n - 1, by hash and displace."""

    def __init__(self, keys: np.ndarray):
        self.n, self.groups = len(keys), len(keys) // 4 + 1
        self.shift = np.zeros(self.groups, np.int64)
        group = (keys % np.uint64(self.groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        bounds = np.searchsorted(group[order], np.arange(self.groups + 1))
        free = np.ones(self.n, bool)
        sizes = np.diff(bounds)
        for g in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]:
            mine, tried = keys[order[bounds[g]:bounds[g + 1]]], 1
            while True:
                slots = self._slots(mine[None, :], np.arange(tried, tried + 64)[:, None])
                ordered = np.sort(slots, axis=1)
                fits = np.flatnonzero(free[slots].all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1))
                if len(fits):
                    break
                tried += 64
            self.shift[g] = tried + fits[0]
            free[slots[fits[0]]] = False
        single = np.flatnonzero(sizes == 1)  # these name one of the free places directly
        self.shift[single] = -np.flatnonzero(free)[:len(single)] - 1

    def _slots(self, keys: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return (mix(keys + shift.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.n)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        shift = self.shift[(keys % np.uint64(self.groups)).astype(np.int64)]
        return np.where(shift < 0, -shift - 1, self._slots(keys, shift))


class Tokenizer:
    """Encodes and decodes texts with the vocabulary ranks, whose ids also order the merges."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        tokens = list(ranks)
        ends = np.cumsum([len(t) for t in tokens])
        keys = hash_parts(np.frombuffer(b"".join(tokens), np.uint8), np.append(0, ends[:-1]), ends, EXACT)
        self.place = PerfectHash(keys)
        self.keys, self.ids = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.uint32)
        at = self.place(keys)
        self.keys[at], self.ids[at] = keys, list(ranks.values())
        self.merged: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of a pre-token: the pair of lowest rank is joined first, from the left."""
        ranks, n = self.ranks, len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        heap = [(rank, i, i + 1, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, a, b, c = heappop(heap)
            if after[a] != b or after[b] != c:
                continue  # one of the two has been joined with another part since
            after[a], after[b], before[c] = c, -1, a
            if a and (rank := ranks.get(piece[before[a]:c])) is not None:
                heappush(heap, (rank, before[a], a, c))
            if c < n and (rank := ranks.get(piece[a:after[c]])) is not None:
                heappush(heap, (rank, a, c, after[c]))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at:after[at]]])
            at = after[at]
        return ids

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """Token ids of each text of the column; a null is an empty text."""
        data, bounds = text_bytes(column)
        out, lo = [], 0
        while lo < len(column):
            hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + SLICE, side="right")) - 1)
            out += self._encode(data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo])
            lo = hi
        return out

    def _encode(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        if not len(data):
            return [np.zeros(0, np.uint32)] * (len(bounds) - 1)
        chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        lead = np.flatnonzero((data & 0xC0) != 0x80)  # where each character's bytes begin
        start = lead[split(chars, np.searchsorted(lead, np.unique(bounds[:-1][bounds[:-1] < len(data)])))]
        end = np.append(start[1:], len(data))
        keys = hash_parts(data, start, end, EXACT)
        slot = self.place(keys)
        ids, known = self.ids[slot], self.keys[slot] == keys
        missing = np.flatnonzero(~known)
        if len(self.merged) > CACHED:
            self.merged, self.older = {}, self.merged
        new, one, number = np.unique(keys[missing], return_index=True, return_inverse=True)
        parts = []
        for key, at in zip(new.tolist(), missing[one].tolist()):
            if (part := self.merged.get(key)) is None:
                part = self.older.get(key) or array("I", self.merge(data[start[at]:end[at]].tobytes())).tobytes()
                self.merged[key] = part
            parts.append(part)
        counts = np.ones(len(start), np.int64)
        sizes = np.array([len(p) // 4 for p in parts], np.int64)
        counts[missing] = sizes[number]
        ids = np.repeat(ids, counts)
        place = np.cumsum(counts) - counts
        if len(missing):
            every = np.frombuffer(b"".join(parts), np.uint32)
            within = np.arange(counts[missing].sum()) - np.repeat(np.cumsum(counts[missing]) - counts[missing],
                                                                  counts[missing])
            source = np.repeat((np.cumsum(sizes) - sizes)[number], counts[missing]) + within
            ids[np.repeat(place[missing], counts[missing]) + within] = every[source]
        edges = np.append(place, len(ids))[np.searchsorted(start, bounds)]
        return [ids[a:b] for a, b in zip(edges[:-1], edges[1:])]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _tokenizer(docs: DataFrame, path: str | None):
    """The tokenizer as a broadcast value; only the driver reads the rank file."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return docs.sparkSession.sparkContext.broadcast(Tokenizer(read_ranks(path)))


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """The columns of docs (keep: only these), n_tokens and token_ids.

    token_ids holds the ids as little-endian 32-bit integers one after the
    other, as training jobs read them.  A null or empty text has no tokens.
    tokenizer_path names a rank file with all 256 single bytes; it defaults to
    the multilingual one in the folder TOKENIZER_DIR.
    """
    tokenizer = _tokenizer(docs, tokenizer_path)

    def compute(column: pa.Array) -> list[pa.Array]:
        ids = tokenizer.value.encode(column)
        return [pa.array(map(len, ids), pa.int64()), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())]

    return add_columns(docs, text, StructType([
        StructField("n_tokens", LongType()), StructField("token_ids", BinaryType())]), compute, keep)


def decode_tokens(docs: DataFrame, tokenizer_path: str | None = None, token_ids: str = "token_ids",
                  keep: list[str] | None = None) -> DataFrame:
    """The columns of docs (keep: only these) and decoded, the UTF-8 bytes of the tokens; null has none."""
    tokenizer = _tokenizer(docs, tokenizer_path)

    def compute(column: pa.Array) -> list[pa.Array]:
        return [pa.array([tokenizer.value.decode(np.frombuffer(ids.as_py() or b"", "<u4")) for ids in column],
                         pa.binary())]

    return add_columns(docs, token_ids, StructType([StructField("decoded", BinaryType())]), compute, keep)
