"""Leaked credentials in texts: a pattern finds candidates, a random forest drops false alarms.

The forest is fitted to labelled findings.  It judges a candidate by its
length, its characters and how their kinds alternate, the share of it that is
made of dictionary words, the path of the text and the words around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from belated.llm.columns import add_columns, stored

# 16 characters or more of the kinds that keys are made of, with a digit among them.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}+")
WORD = re.compile(r"[^\W\d_]+")
NEAR_CHARS, NEAR_WORDS = 60, 3
DICTIONARY_WORDS, NEIGHBOUR_WORDS = 5000, 32
TREES, DEPTH = 40, 6
# Parts of paths that hold examples and generated files.
HARMLESS_PATHS = {"doc", "docs", "example", "examples", "fixture", "fixtures", "lock", "mock", "sample", "samples",
                  "test", "tests", "vendor"}

FINDING = StructType([
    StructField("start", LongType()), StructField("candidate", StringType()),
    StructField("neighbours", ArrayType(StringType()))])


def find_candidates(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """A row for each candidate: the columns of docs (keep: only these), start, candidate and neighbours.

    start counts code points; neighbours are the nearest words before and the
    one after, in lower case.  Null and empty texts have no candidates.
    """
    def scan(page: str) -> Iterator[tuple]:
        for m in CANDIDATE.finditer(page):
            before = WORD.findall(page[max(0, m.start() - NEAR_CHARS):m.start()].lower())[-NEAR_WORDS:]
            yield m.start(), m[0], before + WORD.findall(page[m.end():m.end() + NEAR_CHARS].lower())[:1]

    kind = pa.list_(pa.struct([("start", pa.int64()), ("candidate", pa.string()), ("neighbours", pa.list_(pa.string()))]))

    def compute(column: pa.Array) -> list[pa.Array]:
        return [pa.array([[dict(zip(FINDING.names, f)) for f in scan(page.as_py() or "")] for page in column], kind)]

    rows = add_columns(docs, text, StructType([StructField("_found", ArrayType(FINDING))]), compute, keep)
    return rows.select(*[c for c in rows.columns if c not in ("_found", *FINDING.names)], F.inline("_found"))


@dataclass
class SecretModel:
    """A fitted forest with the words that its inputs refer to."""

    dictionary: frozenset[str]
    neighbours: list[str]
    forest: RandomForestClassificationModel | None = None

    def numbers(self, candidate: str, neighbours: list[str], path: str | None) -> list[float]:
        """The inputs of the forest for one candidate."""
        n = len(candidate)
        kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in candidate]
        counts = [candidate.count(c) / n for c in set(candidate)]
        known = sum(len(w) for w in WORD.findall(candidate.lower()) if len(w) > 2 and w in self.dictionary)
        harmless = bool(HARMLESS_PATHS & set(WORD.findall((path or "").lower())))
        return [float(x) for x in (
            n, -sum(p * log2(p) for p in counts), sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
            *(kinds.count(k) / n for k in "duls"), all(c in "0123456789abcdef" for c in candidate.lower()), known / n,
            harmless, *(w in neighbours for w in self.neighbours))]

    def prepare(self, findings: DataFrame, path: str | None) -> DataFrame:
        """findings with the vector _inputs."""
        schema = StructType([StructField("_numbers", ArrayType(DoubleType()))])
        rows = findings.withColumns({"_path": F.col(path) if path else F.lit(None).cast("string"), "_around": F.col("neighbours")})

        def compute(column: pa.Array, before: list[dict]) -> list[pa.Array]:
            return [pa.array([self.numbers(c.as_py(), b["_around"], b["_path"]) for c, b in zip(column, before)],
                             pa.list_(pa.float64()))]

        return add_columns(rows, "candidate", schema, compute, findings.columns, before=["_around", "_path"]) \
            .withColumn("_inputs", array_to_vector("_numbers")).drop("_numbers")


def fit_secret_model(labelled: DataFrame, text: str = "text", label: str = "label", path: str | None = None,
                     seed: int = 1) -> SecretModel:
    """A forest fitted to the candidates in labelled texts; label is 1 if a text's candidates are secrets, else 0.

    The dictionary holds the DICTIONARY_WORDS most frequent words of these
    texts; NEIGHBOUR_WORDS are those words around candidates whose counts
    differ most between the labels.  If only one label has candidates, all
    candidates get it; without any, none is a secret.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    words = labelled.select(F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word")).where("length(word) > 2") \
        .groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()
    findings = stored(find_candidates(labelled, text, [label, *([path] if path else [])]), "findings")
    near = findings.select(F.explode(F.array_distinct("neighbours")).alias("word"), F.col(label).alias("label")) \
        .groupBy("word").agg(F.sum(F.when(F.col("label") == 1, 1).otherwise(-1)).alias("n")) \
        .orderBy(F.desc(F.abs("n")), "word").limit(NEIGHBOUR_WORDS).collect()
    model = SecretModel(frozenset(r.word for r in words), [r.word for r in near])
    rows = model.prepare(findings, path).withColumn("_label", F.col(label).cast("double"))
    forest = RandomForestClassifier(featuresCol="_inputs", labelCol="_label", numTrees=TREES, maxDepth=DEPTH, seed=seed)
    return SecretModel(model.dictionary, model.neighbours, None if rows.isEmpty() else forest.fit(rows))


def find_secrets(docs: DataFrame, model: SecretModel, text: str = "text", path: str | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """All candidates in docs, with score, the probability of a secret, and is_secret."""
    findings = find_candidates(docs, text, keep if keep is None or path is None or path in keep else [*keep, path])
    rows = SecretModel(model.dictionary, model.neighbours).prepare(findings, path)
    # A forest that has only seen label 0 gives no probability of label 1.
    secret = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)) if model.forest else F.lit(0.0)
    scored = (model.forest.transform(rows) if model.forest else rows).withColumn("score", secret)
    return scored.select(*findings.columns, "score", (F.col("score") > 0.5).alias("is_secret"))
