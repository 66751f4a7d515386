"""Exact duplicates of texts, against a persistent index of digests.

The index is a table of the digests seen so far, bucketed and sorted by
digest.  A batch of documents is reduced to one row per digest, those already
in the index go by a sort-merge anti-join, and the rest is appended.
"""

from __future__ import annotations

import hashlib
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from belated.llm.columns import stored

BUCKETS = 64


def open_index(spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = BUCKETS) -> str:
    """The name of the digest table at path, which is made if it does not exist.

    path must be in a folder that all executors share; an index keeps the
    number of buckets it was made with.
    """
    name = f"digests_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id {id_type}) USING parquet
        CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'""")
    return name


def deduplicate(docs: DataFrame, index_path: str, text: str = "text", doc_id: str = "doc_id",
                buckets: int = BUCKETS) -> DataFrame:
    """One row for each row of docs, and the batch's new texts added to the index.

    Texts are equal when they are identical after A-Z are read as a-z; null is
    empty.  Of equal texts the one with the largest id stays, unless the index
    has the text from an earlier batch.  Columns: the id, keep_id (the id that
    stays), group_size (rows of this batch with the text), kept, text_sha256.
    Rows that repeat both id and text count as one document that stays.
    Running a batch again, say after a failure, adds nothing and gives the
    same answer.
    """
    spark = docs.sparkSession
    normal = F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)
    rows = stored(docs.select(F.col(doc_id), F.unhex(F.sha2(normal.cast("binary"), 256)).alias("digest")), "digests")
    groups = rows.groupBy("digest").agg(F.max(doc_id).alias("keep_id"), F.count("*").alias("group_size"))
    index = open_index(spark, index_path, rows.schema[doc_id].dataType.simpleString(), buckets)
    groups.select("digest", "keep_id").join(spark.table(index), "digest", "left_anti") \
        .repartition(buckets, "digest").sortWithinPartitions("digest") \
        .write.format("parquet").mode("append").option("path", index_path) \
        .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index)
    # Written first, as Spark splits the rows of a frequent text only in a join of tables that it has not grouped by digest.
    answers = stored(groups.drop("keep_id").join(spark.table(index), "digest"), "answers")
    return rows.join(answers, "digest").select(
        doc_id, "keep_id", "group_size", F.col(doc_id).eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
