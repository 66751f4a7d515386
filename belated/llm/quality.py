"""Quality of documents, judged by boosted trees over statistics of their texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from belated.llm.boosting import BoostedTrees, fit_trees
from belated.llm.columns import add_columns
from belated.llm.words import NOT_SPACE, words_of

# At most this many labelled documents are used to fit the trees.
TRAINING_ROWS = 8192
THRESHOLD = 0.7

# Kinds of bytes that are counted; the rest of ASCII is punctuation of no special kind.
UPPER, LOWER, DIGIT, SPACE, LINE_END, SENTENCE, BRACKET, SYMBOL, BEYOND_ASCII, REST = range(10)
_KINDS = np.full(256, REST)
for _kind, _bytes in ((UPPER, range(65, 91)), (LOWER, range(97, 123)), (DIGIT, range(48, 58)), (SPACE, (9, 11, 12, 13, 32)),
                      (LINE_END, (10,)), (SENTENCE, b".,;:?!'\"-"), (BRACKET, b"()[]{}<>"), (SYMBOL, b"#$%&*+/=@\\^_`|~"),
                      (BEYOND_ASCII, range(128, 256))):
    _KINDS[list(_bytes)] = _kind


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of numbers for each text, from all of its bytes and words; an empty text has zeros.

    Logarithms of the numbers of bytes, words and lines; shares of each kind
    of byte; exclamation marks and capitals at word starts, by words; mean and
    spread of word lengths; shares of distinct words, of words that repeat the
    one before, and of the most frequent word.
    """
    out = []
    for _, _, w in words_of(column, NOT_SPACE):
        texts = len(w.first) - 1
        words = np.diff(w.first)
        text_of, size = w.text_of(), w.end - w.start
        kinds = np.zeros((texts, REST + 1))
        marks = np.zeros(texts)
        for k in np.flatnonzero(np.diff(w.bounds)):
            part = w.data[w.bounds[k]:w.bounds[k + 1]]
            kinds[k] = np.bincount(_KINDS[part], minlength=REST + 1)
            marks[k] = np.count_nonzero(part == ord("!"))
        order = np.lexsort([w.hashes, text_of])
        same_text = text_of[order][1:] == text_of[order][:-1]
        new = np.concatenate([[True], ~((w.hashes[order][1:] == w.hashes[order][:-1]) & same_text)]) if len(order) else []
        heads = np.flatnonzero(new)
        times, owner = np.diff(np.append(heads, len(order))), text_of[order][heads]
        most = np.zeros(texts)
        np.maximum.at(most, owner, times)
        repeats = np.flatnonzero((w.hashes[1:] == w.hashes[:-1]) & (text_of[1:] == text_of[:-1]))
        capitals = _KINDS[w.data[w.start]] == UPPER
        count = lambda at, weights=None: np.bincount(at, weights, texts)
        n, chars = np.maximum(words, 1), np.maximum(kinds.sum(1), 1)
        mean = count(text_of, size) / n
        out.append(np.column_stack([
            np.log1p(kinds.sum(1)), np.log1p(words), np.log1p(kinds[:, LINE_END]), kinds / chars[:, None], marks / n,
            count(text_of, capitals) / n, mean, np.sqrt(np.maximum(count(text_of, size**2.0) / n - mean**2, 0)),
            count(owner) / n, count(text_of[1:][repeats]) / n, most / n]))
    return np.concatenate(out) if out else np.zeros((0, 0))


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                label: str = "quality", training_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Trees fitted to at most training_rows labelled documents, chosen by a hash of their id.

    Only statistics of the texts are used.  Without any labelled document
    every score is one half.
    """
    sample = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()) \
        .select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("_label")) \
        .orderBy(F.xxhash64("_id"), "_id", "_label").limit(training_rows)
    chosen = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(sample), "_id")

    def compute(column: pa.Array) -> list[pa.Array]:
        return [pa.array(text_statistics(column).tolist(), pa.list_(pa.float64()))]

    rows = add_columns(chosen, "_text", StructType([StructField("_numbers", ArrayType(DoubleType()))]), compute,
                       ["_id", "_label"]).collect()
    if not rows:
        return BoostedTrees(0.0, np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)))
    rows.sort(key=lambda r: (r[0], r[1], r[2]))
    return fit_trees(np.array([r[2] for r in rows]), np.array([r[1] for r in rows]))


def score_quality(docs: DataFrame, trees: BoostedTrees, text: str = "text", threshold: float = THRESHOLD,
                  keep: list[str] | None = None) -> DataFrame:
    """The columns of docs (keep: only these), score and predicted, which is 1 from the threshold on.

    Null and empty texts get a score like all others.
    """
    def compute(column: pa.Array) -> list[pa.Array]:
        scores = trees.predict(text_statistics(column))
        return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

    return add_columns(docs, text, StructType([
        StructField("score", DoubleType()), StructField("predicted", IntegerType())]), compute, keep)
