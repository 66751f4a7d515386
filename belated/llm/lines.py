"""Repeated lines of a corpus, exact or a few edits apart.

Two edits touch at most two segments of a line.  All others stay as they are:
those before the first edit and after the last one in their place, those in
between moved by at most one character.  Lines are therefore indexed by all but
two of their segments, within classes of similar length, and an edit distance
is computed for all lines that agree there.  Where many do, as lines made from
one template, shorter segments tell them apart first.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from belated.llm.columns import stored

MIN_CHARS = 20
EDITS = 2
# Lines of one class differ in length by less than this many characters; shorter lines have narrower classes and more
# segments, so that what two lines must have in common does not get too short.
CLASS_CHARS, SHORT_CLASS_CHARS, SHORT = 12, 4, 48
SEGMENTS, SHORT_SEGMENTS = 3, 4
# More lines than this are told apart by FINE_SEGMENTS before they are compared.
FREQUENT, FINE_SEGMENTS = 1000, 8
# No text has as many lines.
POSITIONS = 1 << 32


def _keys(line: Column, least: Column, segments: int) -> Column:
    """Hashes of all but two segments of a line, for each two, in a class of lines with least characters or more."""
    part = F.floor(least / segments).cast("int")
    keys = []
    for i, j in combinations(range(segments), 2):
        between, after = j - i - 1, segments - 1 - j
        for shift in (0, -1, 1) if between else (0,):
            same = [F.substring(line, F.lit(1), part * i)] if i else []
            same += [F.substring(line, part * (i + 1) + 1 + shift, part * between)] if between else []
            same += [F.substring(line, -part * after, part * after)] if after else []
            keys.append(F.xxhash64(F.lit(i), F.lit(j), F.lit(segments), least, *same))
    return F.array(*keys)


def _segments(line: Column, fine: bool = False) -> Column:
    """The keys of a line; one near the lower end of its length class has those of the class below, too."""
    def least(size: Column) -> Column:
        return (size - size % F.when(size < SHORT, SHORT_CLASS_CHARS).otherwise(CLASS_CHARS)).cast("int")

    def keys(least: Column) -> Column:
        return _keys(line, least, FINE_SEGMENTS) if fine else \
            F.when(least < SHORT, _keys(line, least, SHORT_SEGMENTS)).otherwise(_keys(line, least, SEGMENTS))

    size = F.char_length(line)
    own, below = least(size), least(size - EDITS)
    return F.when(own == below, keys(own)).otherwise(F.concat(keys(own), keys(below)))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line long enough to compare: its place, segments and, in two halves, its 128-bit digest.

    A place is one number that orders lines by document and position, which
    Spark sums up without sorting.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    size = F.char_length("line")
    return lines.where(size >= MIN_CHARS).select(
        (F.col("doc_id").cast("decimal(20,0)") * POSITIONS + F.col("position")).cast("decimal(38,0)").alias("place"),
        F.xxhash64("line").alias("digest"), F.xxhash64(F.lit("second"), "line").alias("second_digest"),
        _segments(F.col("line")).alias("segments"))


def _at(place: str) -> list[Column]:
    """The document and the position of a place."""
    position = F.pmod(F.col(place), F.lit(POSITIONS).cast("decimal(20,0)"))
    return [((F.col(place) - position) / POSITIONS).cast("bigint").alias("doc_id"), position.cast("int").alias("position")]


def _shared(keys: DataFrame) -> DataFrame:
    """The keys (place, segment) that several lines have, with n, their number."""
    groups = keys.groupBy("segment").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.count("*").alias("n"))
    return keys.join(groups.where("first < last").select("segment", "n"), "segment")


def _near_lines(firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """Places of lines within EDITS edits of an earlier one."""
    keys = stored(_shared(firsts.select("place", F.explode("segments").alias("segment"))), "keys")
    lines = stored(keys.select("place").distinct().select("place", *_at("place")).join(docs, "doc_id").select(
        "place", F.get(F.split("text", "\n", -1), F.col("position")).alias("line")), "lines")
    frequent = lines.join(keys.where(F.col("n") > FREQUENT).select("place").distinct(), "place", "left_semi")
    fine = _shared(frequent.select("place", F.explode(_segments(F.col("line"), fine=True)).alias("segment")))
    rows = stored(keys.where(F.col("n") <= FREQUENT).union(fine.select(*keys.columns)).select("segment", "place").distinct()
                  .join(lines, "place"), "lines")
    earlier = rows.select(F.col("segment").alias("key"), F.col("place").alias("other"), F.col("line").alias("other_line"))
    near = (F.col("segment") == F.col("key")) & (F.col("other") < F.col("place")) \
        & (F.levenshtein("line", "other_line", EDITS) >= 0)
    return rows.join(earlier, near, "left_semi").select("place").distinct()


def drop_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                        keep: list[str] | None = None) -> DataFrame:
    """doc_id, text, n_lines and n_dropped of every document, without repeated lines; before them the columns in keep.

    A line of at least MIN_CHARS characters goes if the same line, or one
    within EDITS edits of it, stands earlier, in order of document id and
    position.  Shorter lines stay, as they repeat by chance.  A null text stays
    null with 0 lines; a text whose lines all go becomes empty.  Ids must be
    whole numbers.  A row without one keeps its text, and others keep theirs
    whatever it says.  Rows with the same id count as one document and lose
    lines at the same positions.
    """
    kept = [c for c in keep or [] if c.lower() not in (doc_id.lower(), text.lower(), "n_lines", "n_dropped")]
    rows = docs.select(F.col(doc_id).cast("bigint").alias("_id"), F.col(text).alias("_text"),
                       F.struct(F.lit(0), *[F.col(f"`{c}`") for c in kept]).alias("_kept"))
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    lines = stored(_lines(docs), "lines")
    repeated = lines.groupBy("digest", "second_digest").agg(F.min("place").alias("stays"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")
    first = F.coalesce(F.col("place") == F.col("stays"), F.lit(True))
    lines = stored(lines.join(repeated, ["digest", "second_digest"], "left").select(
        "place", F.coalesce("stays", "place").alias("stays"), F.when(first, F.col("segments")).alias("segments")), "lines")
    near = _near_lines(lines.where("place = stays"), docs).select(F.col("place").alias("stays"))
    near = stored(near, "lines")
    dropped = lines.where("place <> stays").select("place").union(lines.join(near, "stays").select("place")).distinct() \
        .select(*_at("place")).groupBy("doc_id").agg(F.collect_list("position").alias("dropped"))
    lines = F.split("_text", "\n", -1)
    left = F.filter(lines, lambda _, i: ~F.array_contains("dropped", i))
    return rows.join(dropped, F.col("_id") == F.col("doc_id"), "left").select(
        *[F.col(f"_kept.`{c}`") for c in kept], F.col("_id").alias(doc_id),
        F.when(F.col("dropped").isNull(), F.col("_text")).otherwise(F.array_join(left, "\n")).alias(text),
        F.when(F.col("_text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).alias("n_dropped"))
