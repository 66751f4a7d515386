"""Documents that share most of their word shingles, joined into groups.

Documents with the same set of shingles are taken together first.  MinHash
bands then bring similar sets together.  Within a band, sets are compared with
its smallest and its largest id, which links nearly all relatives at the cost
of two comparisons each.  What is left are bands that still hold members of
different groups: there, a signature tree over the members finds every pair
that could be similar, and passes over nodes whose members are in one group
already.  Each pair found either way is decided on the exact sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from belated.llm.columns import add_columns, stored
from belated.llm.graph import components
from belated.llm.pairs import with_texts
from belated.llm.signature_tree import bitmap, build, candidate_pairs
from belated.llm.words import NOT_SPACE, mix, shingles, words_of

SHINGLE_WORDS = 4
SHARE = 0.85
# Two sets with 85 % in common meet in at least one band with a probability of 1 - 4e-7.
BANDS, BAND_ROWS = 20, 4
# Members of a band in one task, besides those outside its largest group.
TREE_MEMBERS = 4096

_FACTORS = np.random.default_rng(11).integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SKETCH = StructType([
    StructField("n_shingles", LongType()), StructField("set_digest", BinaryType()),
    StructField("bands", ArrayType(LongType())), StructField("bits", BinaryType())])


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer words has its whole sequence as one."""
    for _, _, w in words_of(column, NOT_SPACE):
        every = shingles(w.hashes, size)
        for a, b in zip(w.first[:-1], w.first[1:]):
            yield np.unique(every[a:b - size + 1] if b - a >= size else shingles(w.hashes[a:b], max(1, b - a)))


def _sketch(column: pa.Array) -> list[pa.Array]:
    rows = []
    for s in shingle_sets(column):
        if not len(s):
            rows.append((0, None, None, None))
            continue
        least = np.array([(s * factor).min() for factor in _FACTORS]).reshape(BANDS, BAND_ROWS)
        band = np.arange(BANDS, dtype=np.uint64)
        for k in range(BAND_ROWS):
            band = mix(band * np.uint64(3) + least[:, k])
        digest = np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).tobytes()
        rows.append((len(s), digest, band.astype(np.int64), bitmap(s)))
    types = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
    return [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]


def _links(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets have at least percent of their union in common."""
    texts = with_texts(pairs, docs)
    schema = StructType([texts.schema["a"], texts.schema["b"]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(both > 0 and 100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return texts.select("a", "b", "text_a", "text_b").mapInArrow(run, schema)


def _open_pairs(bands: DataFrame, groups: DataFrame, nodes: DataFrame, share: float) -> DataFrame:
    """Pairs of different groups that share a band and may be similar, found by signature trees."""
    members = bands.join(groups, bands.a == groups.node, "left") \
        .select("band", "a", F.coalesce("component", "a").alias("component"))
    sizes = members.groupBy("band", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("band").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("groups"),
        F.ceil(F.max("n") / TREE_MEMBERS).cast("int").alias("parts")).where("groups > 1")
    # The largest group of a band is dealt out over its parts; the others meet each part.
    part = F.when(F.col("component") == F.col("main"), F.array(F.pmod(F.xxhash64("a"), F.col("parts")).cast("int"))) \
        .otherwise(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = members.join(largest, "band").select("band", F.explode(part).alias("part"), "a", "component") \
        .join(nodes.select("a", "n_shingles", "bits"), "a")
    kind = dealt.schema["a"].dataType
    schema = StructType([StructField("a", kind), StructField("b", kind)])

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n_shingles", "ascending"), ("bits", "ascending")])
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(table.num_rows, -1)
        _, group = np.unique(np.array(table["component"]), return_inverse=True)
        found = [np.stack(p) for p in candidate_pairs(build(bits, np.array(table["n_shingles"]), group), share)]
        a, b = np.concatenate([*found, np.zeros((2, 0), np.int64)], axis=1)
        ids = table["a"]
        return pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})

    return dealt.groupBy("band", "part").applyInArrow(run, schema) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def similar_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = 85) -> DataFrame:
    """The id, n_shingles and component_id of every row of docs.

    Words are what white space separates, with A-Z read as a-z.  Two documents
    link when their sets of SHINGLE_WORDS-word shingles have percent of their
    union in common (at least 85, for which the bands are made); component_id
    is the smallest id that links lead to.  A null text or one without words
    has no shingles and links with nothing.  Rows with the same id count as
    one document.  A null id stays null, and so does its component_id unless
    other texts have the same shingles.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sets = stored(add_columns(docs, "text", SKETCH, _sketch, ["doc_id"]), "shingles")
    nodes = stored(sets.where("n_shingles > 0").groupBy("set_digest").agg(
        F.min("doc_id").alias("a"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        F.first("bits").alias("bits")), "sets")
    every = nodes.where("a IS NOT NULL").select("a", F.explode("bands").alias("band"))
    shared = every.groupBy("band").agg(F.min("a").alias("first"), F.max("a").alias("last")).where("first < last")
    bands = stored(every.join(shared, "band"), "bands")
    pairs = bands.select("a", F.explode(F.array("first", "last")).alias("b")).where("a <> b") \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = stored(_links(pairs, docs, percent), "links")
    groups = components(links)
    more = stored(_links(_open_pairs(bands, groups, nodes, percent / 100), docs, percent), "links")
    groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    named = nodes.select("set_digest", "a").join(groups, F.col("a") == F.col("node"), "left") \
        .select("set_digest", F.coalesce("component", "a").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "set_digest").join(named, "set_digest", "left").select(
        F.col("doc_id").alias(doc_id), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
