"""Texts for pairs of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_texts(pairs: DataFrame, docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """pairs of the ids a and b, with text_a and text_b.

    docs is shuffled once for both sides; a document in very many pairs meets
    them in several tasks, as Spark splits such a join.
    """
    def side(name: str) -> DataFrame:
        return docs.select(F.col(doc_id).alias(name), F.col(text).alias(f"text_{name}"))

    return pairs.join(side("a"), "a").join(side("b"), "b")
