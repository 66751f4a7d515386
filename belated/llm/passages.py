"""Passages that documents share, found from words that their content selects.

From every stretch of words one is selected by the least hash, so two texts
select the same words wherever they agree over such a stretch.  The words that
follow a selected one are its suffix.  All suffixes are sorted across the
cluster, in ranges that split even a suffix of a third of all documents, and
only neighbours are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from belated.llm.columns import add_columns, stored
from belated.llm.pairs import with_texts
from belated.llm.words import NOT_SPACE, Words, shingles, words_of

SUFFIX = StructType([StructField("head", LongType()), StructField("tail", LongType()), StructField("at", IntegerType())])
MATCH = StructType([StructField("doc_id", LongType()), StructField("other_id", LongType()),
                    StructField("start", LongType()), StructField("end", LongType())])


def _slide(values: np.ndarray, width: int, join: np.ufunc) -> np.ndarray:
    """join over each value and the width - 1 after it; fewer at the end."""
    out, reach = values.copy(), 1
    while reach < width:
        step = min(reach, width - reach)
        out[:-step] = join(out[:-step], out[step:])
        reach += step
    return out


def select(values: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """Where the least of any width consecutive values of a text stands; a shorter text has one window.

    Of more than four equal values close together, only some are selected, yet
    one from every window.
    """
    last = np.repeat(first[1:], np.diff(first))
    whole = np.arange(len(values)) + width <= last
    least = np.where(whole, _slide(values, width, np.minimum), np.uint64(0))
    # A value is the least of some window if it equals the largest minimum of the windows around it.
    chosen = (_slide(least[::-1], width, np.maximum)[::-1] == values) & (values > 0)
    for k in np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < width)):
        chosen[first[k] + np.argmin(values[first[k]:first[k + 1]])] = True
    at = np.flatnonzero(chosen)
    if len(at) < 2:
        return at
    opens = np.append(True, (values[at[1:]] != values[at[:-1]]) | (np.diff(at) >= width))
    start = np.maximum.accumulate(np.where(opens, np.arange(len(at)), 0))
    part = (at - at[start]) // (width // 2)
    return at[(np.arange(len(at)) - start < 4) | np.append(True, part[1:] != part[:-1])]


def suffixes(docs: DataFrame, choose: Callable[[Words], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]) -> DataFrame:
    """doc_id, at (a word), and head and tail, which order the words from there on, for all selected words.

    choose gives positions, heads and tails, once or several times for a group
    of texts; suffixes with one head are candidates for a match.
    """
    def compute(column: pa.Array) -> list[pa.Array]:
        counts, parts = [], []
        for _, _, w in words_of(column, NOT_SPACE):
            at, head, tail = (np.concatenate(x) for x in zip(*choose(w)))
            text = np.searchsorted(w.first, at, side="right") - 1
            order = np.argsort(text, kind="stable")
            counts.append(np.bincount(text, minlength=len(w.first) - 1))
            parts.append((head[order], tail[order], (at - w.first[text])[order]))
        head, tail, at = (np.concatenate(x) for x in zip(*parts))
        rows = pa.StructArray.from_arrays([pa.array(head.view(np.int64)), pa.array(tail.view(np.int64)),
                                           pa.array(at.astype(np.int32))], ["head", "tail", "at"])
        return [pa.ListArray.from_arrays(np.append(0, np.cumsum(np.concatenate(counts))).astype(np.int32), rows)]

    rows = add_columns(docs, "text", StructType([StructField("suffixes", ArrayType(SUFFIX))]), compute, ["doc_id"])
    return rows.select("doc_id", F.inline("suffixes"))


def neighbours(rows: DataFrame) -> DataFrame:
    """Pairs of documents, with the places (x in a, y in b) of neighbouring suffixes with the same head.

    Suffixes that agree in head and tail form a run, in order of document id,
    and have the run's first as their neighbour.
    """
    order = ["head", "tail", "doc_id", "at"]
    rows = stored(rows, "suffixes")
    spread = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    kind = StructType([StructField(n, t) for n, t in (
        ("edge", BooleanType()), ("head", LongType()), ("tail", LongType()), ("a", LongType()), ("x", IntegerType()),
        ("b", LongType()), ("y", IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin = None  # the first suffix of the last run of equal ones
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [np.asarray(batch.column(c)) for c in order]
            if begin is None:  # this partition's first suffix may continue the one before
                yield _rows(kind, True, *(x[:1] for x in rows), rows[2][:1], rows[3][:1])
            else:
                rows = [np.append(a, b) for a, b in zip(begin, rows)]
            head, tail, doc, at = rows
            opens = np.append(True, (head[1:] != head[:-1]) | (tail[1:] != tail[:-1]))
            run = np.maximum.accumulate(np.where(opens, np.arange(len(head)), 0))
            # A suffix meets the first of its run, and that one the first of the run before.
            other = np.where(opens, np.append(0, run[:-1]), run)
            same = np.flatnonzero((head == head[other]) & (doc != doc[other]))
            yield _rows(kind, False, head[same], tail[same], doc[other[same]], at[other[same]], doc[same], at[same])
            begin = [x[run[-1]:run[-1] + 1] for x in rows]
        if begin is not None:
            yield _rows(kind, True, *begin, *begin[2:])

    found = stored(spread.select(*order).mapInArrow(run, kind), "neighbours")
    # Two rows for each partition, so that one task can join what the ranges cut.
    cut = Window.partitionBy(F.lit(0)).orderBy("head", "tail", "a", "x")
    before = [F.lag(c).over(cut).alias(n) for c, n in (("head", "h"), ("a", "b"), ("x", "y"))]
    joined = found.where("edge").select("head", "a", "x", *before).where("head = h AND a <> b")
    return found.where("NOT edge").select("a", "x", "b", "y").union(joined.select("a", "x", "b", "y")) \
        .select(F.when(F.col("a") < F.col("b"), F.struct("a", "b", "x", "y")).otherwise(
            F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("y").alias("x"), F.col("x").alias("y"))).alias("p")) \
        .select("p.*").groupBy("a", "b").agg(F.sort_array(F.collect_set(F.struct("x", "y"))).alias("places"))


def _rows(kind: StructType, edge: bool, *columns: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array(np.full(len(columns[0]), edge)), *map(pa.array, columns)]
    return pa.RecordBatch.from_arrays(arrays, names=kind.names)


def matches(pairs: DataFrame, docs: DataFrame,
            compare: Callable[[np.ndarray, np.ndarray, np.ndarray], list[tuple[int, int, int]]]) -> DataFrame:
    """The matches that compare finds in the words of each pair, from both sides: doc_id, other_id, start, end.

    compare gets the word hashes of both texts and the places of a pair, and
    returns (start in a, start in b, number of words) for each match.
    """
    texts = with_texts(pairs, docs)

    def words(column: pa.Array) -> Iterator[np.ndarray]:
        for _, _, w in words_of(column, NOT_SPACE):
            yield from (w.hashes[a:b] for a, b in zip(w.first[:-1], w.first[1:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            places = batch.column("places")
            bounds, flat = np.asarray(places.offsets), places.values
            at = np.stack([np.asarray(flat.field("x")), np.asarray(flat.field("y"))], axis=1)
            for k, (one, two) in enumerate(zip(words(batch.column("text_a")), words(batch.column("text_b")))):
                a, b = batch.column("a")[k].as_py(), batch.column("b")[k].as_py()
                for x, y, n in compare(one, two, at[bounds[k]:bounds[k + 1]]):
                    out += [(a, b, int(x), int(x + n)), (b, a, int(y), int(y + n))]
            columns = zip(*out) if out else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=MATCH.names)

    return texts.select("a", "b", "places", "text_a", "text_b").mapInArrow(run, MATCH)


def _merged(spans: str) -> F.Column:
    """Sorted spans (start, end) with those that touch joined."""
    return F.expr(f"""
        aggregate(array_sort({spans}), cast(array() AS array<struct<start: bigint, end: bigint>>), (done, s) -> CASE
            WHEN size(done) > 0 AND done[size(done) - 1].end >= s.start
            THEN concat(slice(done, 1, size(done) - 1), array(named_struct(
                'start', done[size(done) - 1].start, 'end', greatest(done[size(done) - 1].end, s.end))))
            ELSE concat(done, array(s)) END)""")


def shared_spans(found: DataFrame) -> DataFrame:
    """For each document with a match: shared, the spans of words it has in common with others, and dropped.

    dropped are the spans that stand in a document with a smaller id, too.
    """
    span = F.struct("start", "end")
    each = found.groupBy("doc_id").agg(
        F.collect_set(span).alias("shared"), F.collect_set(F.when(F.col("other_id") < F.col("doc_id"), span)).alias("dropped"))
    words = "aggregate({}, 0L, (n, s) -> n + s.end - s.start)"
    return each.select("doc_id", _merged("shared").alias("shared"), _merged("dropped").alias("dropped")) \
        .select("doc_id", F.expr(words.format("shared")).alias("n_shared"),
                F.expr(words.format("dropped")).alias("n_dropped"), "shared", "dropped")


def drop_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """docs without the words in the dropped spans of their document, and the white space after these."""
    rows = docs.join(spans.select("doc_id", "dropped"), "doc_id", "left")

    def compute(column: pa.Array, before: list[dict]) -> list[pa.Array]:
        out = []
        for lo, _, w in words_of(column, NOT_SPACE):
            for k, (a, b) in enumerate(zip(w.first[:-1], w.first[1:])):
                kept, at, end = [], w.bounds[k], w.bounds[k + 1]
                for span in before[lo + k]["dropped"] or []:
                    kept.append(w.data[at:w.start[a + span["start"]]])
                    at = w.start[a + span["end"]] if a + span["end"] < b else end
                out.append(b"".join(x.tobytes() for x in [*kept, w.data[at:end]]).decode("utf-8"))
        return [pa.array(out, pa.string())]

    return add_columns(rows, "text", StructType([StructField("_kept", StringType())]), compute, before=["dropped"]) \
        .select(*[F.coalesce(F.when(F.col("dropped").isNull(), F.col("text")), F.when(F.col("text").isNotNull(), F.col("_kept"))).alias("text")
                  if c == "text" else F.col(c) for c in docs.columns])
