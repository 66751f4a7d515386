"""Spelling variants: words of a corpus that are one edit apart, grouped under the more frequent form.

To find words one edit apart without comparing all pairs, letters are mapped
to a few symbols.  Such a reduced word has a small neighbourhood of reduced
words one edit away, which is written out in full (each edit from one of its
two sides) and joined with the reduced vocabulary.  An edit of the word is at
most one edit of its reduced form, so no pair is missed; the pairs found are
checked on the words themselves.  64-bit hashes stand for reduced words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from belated.llm.columns import BATCH_BYTES, add_columns, stored
from belated.session import ship_package

RUN = re.compile("[a-zÀ-ÿ]+")  # after A-Z have become a-z
SYMBOLS = 6
# One in so many runs of letters loses a letter.
MISSPELT = 97
# Distinct words that a task counts before it passes them on, and keys that it makes at a time.
HELD_WORDS, HELD_KEYS = 200_000, 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


def misspelt(doc_id: object, runs: Counter, one_in: int = MISSPELT) -> Iterator[tuple[str, int]]:
    """The runs of a document with their counts; one in one_in of them, by a checksum of id and run, lacks a letter."""
    start = None if doc_id is None else zlib.crc32(f"{doc_id}:".encode())
    for run, n in runs.items():
        if start is not None and (h := zlib.crc32(run.encode(), start)) % one_in == 0:
            run = run[:h % len(run)] + run[h % len(run) + 1:]
        yield run, n


def count_words(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shortest: int = 5,
                least: int = 3, one_in: int = MISSPELT) -> DataFrame:
    """Words of at least shortest letters that occur at least least times: the columns word and n.

    Words are runs of a-z, A-Z and U+00C0 to U+00FF, with A-Z read as a-z.  One
    in one_in pairs of document and run is misspelt on purpose, so that the
    variants of a word are known; a document without an id has none of these.
    A null text has no words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for i, page in zip(batch.column(0), batch.column(1)):
                runs = Counter(RUN.findall(_lower(page)))
                for word, n in misspelt(i.as_py(), runs, one_in):
                    if len(word) >= shortest:
                        counts[word] += n
                if len(counts) > HELD_WORDS:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    return docs.select(F.col(f"`{doc_id}`").alias("i"), F.col(f"`{text}`").alias("t")) \
        .mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _lower(page: pa.Scalar) -> str:
    """A text with A-Z as a-z; bytes.lower leaves all other letters alone."""
    return (page.as_py() or "").encode().lower().decode()


def reduced_keys(words: list[str], symbols: int, neighbours: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of reduced words, as (numbers of words, a row of hashes for each): the word's own, or its neighbours'.

    Of two words one edit apart, one has the other among its neighbours.
    These are the reduced word itself, and what it becomes when a symbol is
    deleted or gives way to a higher one; for insertions and lower symbols,
    the other word has this one.  The hashes of a row are sorted, and some
    occur twice.
    """
    size = np.array([len(w) for w in words], np.int64)
    for length in np.unique(size):
        at = np.flatnonzero(size == length)
        step = max(1, HELD_KEYS // ((symbols + 1) * int(length) + 1))
        for part in (at[k:k + step] for k in range(0, len(at), step)):
            letters = np.frombuffer("".join([words[k] for k in part]).encode("utf-32-le"), np.uint32)
            codes = (letters * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(symbols) + np.uint32(1)
            codes = codes.astype(np.uint64).reshape(len(part), length)
            power = np.full(length, _BASE, np.uint64)
            power[0] = 1
            power = np.cumprod(power)
            before = np.zeros((len(part), length + 1), np.uint64)
            np.cumsum(codes * power, axis=1, out=before[:, 1:])
            whole = before[:, -1:]
            if not neighbours:
                yield part, whole
                continue
            keys = [whole, before[:, :-1] + (whole - before[:, 1:]) * np.uint64(_BACK)]
            keys += [whole + (np.maximum(codes, np.uint64(c)) - codes) * power for c in range(2, symbols + 1)]
            yield part, np.sort(np.concatenate(keys, axis=1), axis=1)


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """All ordered pairs of words one edit apart: the columns word, n, near and near_n, with the counts of both.

    words has one row for each word, with its count n.  The rows of a word
    stand in one partition.
    """
    def own(column: pa.Array) -> list[pa.Array]:
        out = np.zeros(len(column), np.int64)
        for part, keys in reduced_keys(column.to_pylist(), symbols, False):
            out[part] = keys[:, 0].view(np.int64)
        return [pa.array(out)]

    def around(column: pa.Array) -> list[pa.Array]:
        out: list = [None] * len(column)
        for part, keys in reduced_keys(column.to_pylist(), symbols, True):
            new = np.ones(keys.shape, bool)
            new[:, 1:] = keys[:, 1:] != keys[:, :-1]
            for k, row, fresh in zip(part, keys.view(np.int64), new):
                out[k] = row[fresh]
        return [pa.array(out, pa.list_(pa.int64()))]

    keyed = stored(add_columns(words, "word", StructType([StructField("key", LongType())]), own), "keyed")
    # Neighbourhoods hold hashes only, so that a very long word does not stand in each of its many rows.
    reduced = keyed.groupBy("key").agg(F.min("word").alias("word"))
    wanted = add_columns(reduced, "word", StructType([StructField("keys", ArrayType(LongType()))]), around, ["key"])
    met = wanted.select("key", F.explode("keys").alias("near_key")) \
        .join(reduced.select(F.col("key").alias("near_key")), "near_key", "left_semi")
    near = keyed.select(F.col("key").alias("near_key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = met.join(keyed, "key").join(near, "near_key") \
        .where(((F.col("key") != F.col("near_key")) | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
    both = pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))))
    return both.repartition("word").dropDuplicates(["word", "near"])


def last_forms(forms: DataFrame) -> DataFrame:
    """For each word with a form, the root: the last form that following them leads to.

    Each round doubles the steps taken.  A form is at least twice as frequent
    as its word, so there are no circles and the rounds are few.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, symbols: int = SYMBOLS, times: int = 2) -> DataFrame:
    """One row for each word: word, form, root, n, n_near and form_n.

    words has one row for each word, with its count n.  The form of a word is
    the most frequent word one edit away (of equal ones the first in
    code-point order), if it occurs at least times as often as the word; else
    null, as is form_n, its count.  The root is where the forms lead to in the
    end, or the word itself.  n_near counts the words one edit away.
    """
    words = stored(words, "words")
    best = near_words(words, symbols).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    has_form = -F.col("best.less") >= times * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.near")).alias("form"),
        F.when(has_form, -F.col("best.less")).alias("form_n")), "forms")
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
