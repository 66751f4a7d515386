"""Benchmark passages in training texts, found with suffix arrays of the training side.

Each task builds suffix arrays over groups of its documents: the positions of
their words, sorted by the words that follow.  Every suffix of every benchmark
item is looked up there by binary search.  Only the benchmark travels, in
blocks of bounded size; documents are neither shuffled nor gathered.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from belated.llm.columns import add_columns, stored
from belated.llm.words import ALPHANUMERIC, Words, words_of

WINDOW = 10
BLOCK_BYTES = 16 << 20

SPAN = StructType([StructField("start", LongType()), StructField("words", LongType())])
FIELDS = StructType([
    StructField("n_words", LongType()), StructField("n_hit", LongType()),
    StructField("longest_match", LongType()), StructField("hit_spans", ArrayType(SPAN)),
    StructField("item_ids", ArrayType(StringType())), StructField("contaminated", BooleanType())])


class Suffixes:
    """The distinct windows of a block of benchmark items, grouped by length."""

    def __init__(self, item_ids: list[str], texts: list[str | None], window: int):
        rows: dict[int, list] = {}
        hashes = [w.hashes[a:b] for _, _, w in words_of(pa.array(texts, pa.string()), ALPHANUMERIC)
                  for a, b in zip(w.first[:-1], w.first[1:])]
        self.vocabulary = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
        self.item_ids = np.array(item_ids, object)
        for item, words in enumerate(hashes):
            if size := min(window, len(words)):
                rows.setdefault(size, []).append((item, np.searchsorted(self.vocabulary, words) + 1))
        self.by_size = {size: self._windows(size, items) for size, items in rows.items()}

    @staticmethod
    def _windows(size: int, items: list) -> tuple:
        """Sorted distinct windows, which items each is in, and where in the items it stands."""
        every = np.concatenate([np.lib.stride_tricks.sliding_window_view(words, size) for _, words in items])
        owner = np.concatenate([np.full(len(words) - size + 1, item) for item, words in items])
        windows, number = np.unique(every, axis=0, return_inverse=True)
        number = number.reshape(-1)
        pairs = np.unique(np.stack([number, owner], axis=1), axis=0)
        bounds = np.searchsorted(pairs[:, 0], np.arange(len(windows) + 1))
        order = np.argsort(number, kind="stable")
        places = (np.arange(len(number)) + owner)[order]  # the last window of an item and the next one's first do not touch
        return windows, bounds, pairs[:, 1], places, np.searchsorted(number[order], np.arange(len(windows) + 1))


def _before(rows: np.ndarray, others: np.ndarray, ties: bool) -> np.ndarray:
    """Whether each row comes before the other in the order of words (ties: or equals it)."""
    differs = rows != others
    at = differs.argmax(axis=1)
    each = np.arange(len(rows))
    return np.where(differs[each, at], rows[each, at] < others[each, at], ties)


def _search(words: np.ndarray, array: np.ndarray, windows: np.ndarray, ties: bool) -> np.ndarray:
    """For each window, how many suffixes of the array come before it, by binary search."""
    low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(array))
    reach = np.arange(windows.shape[1])
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        less = _before(words[array[middle][:, None] + reach], windows[open_], ties)
        low[open_] = np.where(less, middle + 1, low[open_])
        high[open_] = np.where(less, high[open_], middle)
    return low


def _matches(words: Words, block: Suffixes) -> tuple[np.ndarray, np.ndarray, list, np.ndarray]:
    """Hit words, and per text the items found and the longest verbatim match."""
    texts, n = len(words.first) - 1, len(words.hashes)
    hit, found, longest = np.zeros(n + 1, np.int64), [[] for _ in range(texts)], np.zeros(texts, np.int64)
    if not n or not len(block.vocabulary):
        return hit[:n] > 0, np.zeros(n, np.int64), found, longest
    rank = np.searchsorted(block.vocabulary, words.hashes)
    known = block.vocabulary[np.minimum(rank, len(block.vocabulary) - 1)] == words.hashes
    rank = np.where(known, rank + 1, 0)
    text_of = words.text_of()
    last = words.first[1:][text_of]
    unknown = np.concatenate([[0], np.cumsum(~known)])
    for size, (windows, bounds, owners, places, starts) in block.by_size.items():
        # A suffix with a word that no item has cannot match, so the array leaves it out.
        place = np.arange(n - size + 1) if n >= size else np.zeros(0, np.int64)
        place = place[(place + size <= last[:len(place)]) & (unknown[size:][:len(place)] == unknown[:len(place)])]
        array = place[np.lexsort([rank[place + k] for k in reversed(range(size))])]
        low, high = _search(rank, array, windows, False), _search(rank, array, windows, True)
        counts = high - low
        window = np.repeat(np.arange(len(windows)), counts)
        at = array[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        np.add.at(hit, at, 1)
        np.add.at(hit, at + size, -1)
        for text, number in np.unique(np.stack([text_of[at], window], axis=1), axis=0):
            found[text].extend(owners[bounds[number]:bounds[number + 1]])
        # A match goes on where the next word begins the next window of the same item.
        counts = (starts[1:] - starts[:-1])[window]
        at = np.repeat(at, counts)
        place = places[np.repeat(starts[window] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        order = np.lexsort([at, place - at])
        at, shift = at[order], (place - at)[order]
        joined = (np.diff(at) == 1) & (np.diff(shift) == 0) & (np.diff(text_of[at]) == 0)
        begins = np.flatnonzero(np.concatenate([[True], ~joined])) if len(at) else at
        runs = np.diff(np.append(begins, len(at)))
        np.maximum.at(longest, text_of[at[begins]], runs + size - 1)
    return np.cumsum(hit)[:n] > 0, text_of, found, longest


def _spans(hit: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return [{"start": int(a), "words": int(b - a)} for a, b in zip(edges[::2], edges[1::2])]


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
                       keep: list[str] | None = None) -> DataFrame:
    """The columns of docs (keep: only these), and what each text shares with the benchmark.

    Words are runs of letters, digits and characters beyond ASCII, compared
    with A-Z as a-z.  An item matches where window of its words in a row occur
    in the text, or all of its words if it has fewer.  Added: n_words; n_hit,
    the words inside any match; longest_match, the words of the longest
    verbatim match; hit_spans, the first word and length of each matched
    stretch; item_ids, the items found, in string order; contaminated.

    A null or empty text has no words and no matches, as has an item without
    words.  Repeated rows stay and get the same answer.  A benchmark larger
    than block_bytes is searched block by block, with the documents written to
    the shared folder in between.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).alias("text")) \
        .where(F.col("item_id").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        block = docs.sparkSession.sparkContext.broadcast(
            Suffixes([r.item_id for r in rows], [r.text for r in rows], window))
        first = number == 0
        docs = _search_block(docs if first else stored(docs, "contamination"), text, block,
                             None if first else FIELDS, keep if number == blocks - 1 else None)
    return docs


def _search_block(docs: DataFrame, text: str, block, earlier: StructType | None, keep: list[str] | None) -> DataFrame:
    """One block of the benchmark against all texts, joined with the finds of earlier blocks."""
    def compute(column: pa.Array, before: list | None = None) -> list[pa.Array]:
        out = []
        for lo, hi, words in words_of(column, ALPHANUMERIC):
            hit, _, found, longest = _matches(words, block.value)
            for k, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                mine, ids, most = hit[a:b], set(block.value.item_ids[found[k]]), int(longest[k])
                if before:
                    old = before[lo + k]
                    for span in old["hit_spans"]:
                        mine[span["start"]:span["start"] + span["words"]] = True
                    ids, most = ids | set(old["item_ids"]), max(most, old["longest_match"])
                out.append((int(b - a), int(mine.sum()), most, _spans(mine), sorted(ids), bool(mine.any())))
        types = [pa.int64(), pa.int64(), pa.int64(),
                 pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64())])), pa.list_(pa.string()), pa.bool_()]
        return [pa.array(values, kind) for values, kind in zip(zip(*out), types)]

    return add_columns(docs, text, FIELDS, compute, keep, before=earlier and earlier.names)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """docs without the documents that share a passage with the benchmark; options as above."""
    return find_contamination(docs, benchmark, **options).where(~F.col("contaminated")).select(*docs.columns)
