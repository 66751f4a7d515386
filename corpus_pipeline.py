"""From raw documents to training tokens, stage by stage.

Each stage works on all that the one before it kept, and is written before the
next begins, so that a lost executor costs no finished stage.  Rows without an
id stay unless a stage rejects their own text; they are compared with no others
for repeated lines and similarity.  Rows with the same id count as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from belated.llm.bpe import decode_tokens, encode_texts
from belated.llm.columns import stored
from belated.llm.contamination import remove_contaminated
from belated.llm.jobs import read_table
from belated.llm.lines import drop_repeated_lines
from belated.llm.quality import fit_quality, score_quality
from belated.llm.similar import similar_documents


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    trees = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, trees).where("predicted = 1").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated lines; those of which nothing is left go."""
    return drop_repeated_lines(docs, keep=docs.columns).where("n_dropped = 0 OR length(trim(text)) > 0") \
        .withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each similarity group."""
    return docs.join(similar_documents(docs).where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti") \
        .select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    # Written in between, so that no task runs an encoding and a decoding worker at once.
    tokens = decode_tokens(stored(encode_texts(docs, keep=["doc_id", "text"]), "encoded"))
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.select("doc_id", "n_tokens", "token_ids", same.alias("restored"))


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_lines),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_benchmark_passages),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in data_dir."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
