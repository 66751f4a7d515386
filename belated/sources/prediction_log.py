"""Logged scores of served models, one row per (click, model) scoring event."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOGIT_COLS = ["logit", "tn_logit", "dp_logit", "rate_logit", "in_logit", "out_logit"]

PREDICTION_LOG_SCHEMA = T.StructType(
    [T.StructField("click_id", T.LongType(), False),
     T.StructField("model", T.StringType(), False),
     T.StructField("score_ts", T.LongType(), False)]
    + [T.StructField(c, T.DoubleType(), True) for c in LOGIT_COLS]
)


@dataclass
class CleanPredictions:
    predictions: DataFrame
    quarantine: DataFrame


def read_prediction_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PREDICTION_LOG_SCHEMA).parquet(path)


def distinct_predictions(log: DataFrame) -> DataFrame:
    """Identical rows count once (rows equal in click_id and model are copies).

    The rows are hash-partitioned by ``click_id`` first: that one shuffle
    serves both this de-duplication (clustered by a subset of its keys) and
    the later joins to clicks on ``click_id``.
    """
    return log.repartition("click_id").dropDuplicates(["click_id", "model"])


def clean_predictions(log: DataFrame, clicks: DataFrame) -> CleanPredictions:
    """Drop repeats and quarantine scores whose click is not a clean click.

    Logits of any size are kept.  The known-click check is a left semi join
    on ``click_id``; the quarantine is the matching anti join, with a reason.
    """
    preds = distinct_predictions(log)
    keys = clicks.select("click_id")
    kept = preds.join(keys, "click_id", "left_semi").select(*PREDICTION_LOG_SCHEMA.fieldNames())
    bad = (preds.join(keys, "click_id", "left_anti")
           .withColumn("reason", F.lit("unknown click")))
    return CleanPredictions(kept, bad)


def scored_rows(preds: DataFrame, samples: DataFrame, needed: list[str]) -> DataFrame:
    """Join sample rows to de-duplicated logged scores by click id, keeping
    rows whose needed logits are all present.  Both sides are keyed by
    ``click_id``."""
    cond = None
    for c in needed:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    p = preds.select("click_id", "model", *needed)
    if cond is not None:
        p = p.where(cond)
    return samples.join(p, "click_id", "inner")
