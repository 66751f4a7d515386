"""Corpus jobs: functions of (spark, data_dir) over documents, pages, benchmark and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from belated.llm.bpe import decode_tokens, encode_texts
from belated.llm.columns import stored
from belated.llm.contamination import find_contamination
from belated.llm.exact import deduplicate
from belated.llm.filter_audit import FILTERS, audit_filters, failed_filters
from belated.llm.html import extract_text
from belated.llm.lines import drop_repeated_lines
from belated.llm.paragraphs import repeated_paragraphs
from belated.llm.personal import KINDS, find_personal_data, fit_span_model
from belated.llm.quality import fit_quality, score_quality
from belated.llm.similar import similar_documents
from belated.llm.suffix_array import repeated_passages
from belated.llm.variants import count_words, group_variants
from belated.session import run_dir, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document shares with benchmark items, with a digest of the items found."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                               keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        "contaminated", "longest_match", "hit_spans")


def repeated_paragraphs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share nearly equal paragraphs, with the spans to drop."""
    return repeated_paragraphs(read_table(spark, data_dir, "documents"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share long verbatim passages, with the spans to drop."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The similarity group of each document."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def tokenize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's tokens and of the text that they decode to."""
    # Written in between, so that no task runs an encoding and a decoding worker at once.
    encoded = stored(encode_texts(read_table(spark, data_dir, "documents"), keep=["doc_id"]), "encoded")
    return decode_tokens(encoded).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the equal documents stays, against a new index."""
    return deduplicate(read_table(spark, data_dir, "documents"), f"{run_dir(spark, 'digests')}/index")


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_text(read_table(spark, data_dir, "pages"), keep=["page_id", "url"])


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that stand in an earlier one."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document; a quarter of them, by a checksum of their id, is held out from fitting."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    trees = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs, trees, keep=["doc_id"]).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def spelling_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents, each with the more frequent word that it is a variant of."""
    return group_variants(count_words(read_table(spark, data_dir, "documents")))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts and a digest of what patterns find, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = find_personal_data(docs, fit_span_model(docs), keep=["doc_id"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s["plain"])
    return found.select(
        "doc_id", *[count(kind) for kind in KINDS],
        F.sha2(joined(plain).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes, for every language and every order of the filters."""
    groups = failed_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    audit = audit_filters(groups, FILTERS, counts=["documents", "good", "toxic"])
    return audit.select("part", "filter_order", "step", "kept", F.col("removed_documents").alias("removed"), "redundant",
                        "unique_fails", F.col("removed_good").alias("good_lost"),
                        F.col("removed_toxic").alias("toxic_lost"), "shapley")
