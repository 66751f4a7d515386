"""Loading the named tables of a data folder with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from belated.operators.features import distinct_encoded, encode_clicks, fit_minmax, impute_features
from belated.session import table_path
from belated.sources.click_log import clean_clicks, read_click_log, valid_rows
from belated.sources.model_store import read_model_params
from belated.sources.prediction_log import distinct_predictions, read_prediction_log

CLICK_FEED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType(), False),
    T.StructField("click_id", T.LongType(), False),
    T.StructField("user_id", T.LongType(), False),
    T.StructField("click_time", T.TimestampType(), False),
    T.StructField("arrival_time", T.TimestampType(), False),
    T.StructField("campaign", T.StringType(), True),
    T.StructField("num", T.ArrayType(T.DoubleType()), True),
    T.StructField("cat", T.ArrayType(T.StringType()), True),
])

CONVERSION_FEED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType(), False),
    T.StructField("click_id", T.LongType(), True),
    T.StructField("user_id", T.LongType(), False),
    T.StructField("conv_time", T.TimestampType(), False),
    T.StructField("arrival_time", T.TimestampType(), False),
])

PRESETS_SCHEMA = T.StructType([
    T.StructField("method", T.StringType(), False),
    T.StructField("policy", T.StringType(), True),
    T.StructField("loss", T.StringType(), True),
    T.StructField("model", T.StringType(), False),
    T.StructField("start_model", T.StringType(), False),
    T.StructField("scorer", T.StringType(), False),
    T.StructField("helpers", T.ArrayType(T.StringType()), False),
    T.StructField("obs_window_hours", T.DoubleType(), False),
    T.StructField("attr_window_days", T.DoubleType(), True),
    T.StructField("learning_rate", T.DoubleType(), False),
])


def clicks(spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """Clean clicks of the data folder's click log, with start <= click_ts < end.

    Raw rows are filtered first, so the scan skips other times; repeats of a
    click are copies, so this changes no result."""
    log = read_click_log(spark, table_path(data_dir, "click_log"))
    if start is not None:
        log = log.where(F.col("click_ts") >= start)
    if end is not None:
        log = log.where(F.col("click_ts") < end)
    return clean_clicks(log).clicks


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged scores with exact repeats removed."""
    return distinct_predictions(read_prediction_log(spark, table_path(data_dir, "prediction_log")))


def model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_model_params(spark, table_path(data_dir, "model_params"))


def presets(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PRESETS_SCHEMA).parquet(table_path(data_dir, "method_presets"))


def click_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CLICK_FEED_SCHEMA).parquet(table_path(data_dir, "click_feed"))


def conversion_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CONVERSION_FEED_SCHEMA).parquet(table_path(data_dir, "conversion_feed"))


def scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min and max of every imputed feature over the clean clicks (one row).

    Fitted on the kept raw rows: repeats of a click are copies and cannot
    move a min or max, so no deduplication shuffle is needed."""
    return fit_minmax(impute_features(valid_rows(read_click_log(spark, table_path(data_dir, "click_log")))))


def encoded_log(log: DataFrame, fitted: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The clean clicks of raw log rows with ``slots`` and ``cat_buckets``, scaled by ``fitted``.

    Repeats of a click are copies, so they are encoded too and dropped after
    it, when a row is a few whole numbers instead of seventeen features."""
    rows = valid_rows(log).withColumn("conv_ts", F.when(F.col("conv_ts") > 0, F.col("conv_ts")))
    return distinct_encoded(encode_clicks(rows, fitted, keep=keep or ["click_id", "click_ts", "conv_ts"]))


def encoded_clicks(spark: SparkSession, data_dir: str, keep: list[str] | None = None,
                   where: Column | str | None = None) -> DataFrame:
    """Clean clicks with ``slots`` and ``cat_buckets``, scaled over all clean clicks.

    ``where`` is a condition on ``click_ts`` and ``conv_ts`` as logged; other rows are not encoded."""
    log = read_click_log(spark, table_path(data_dir, "click_log"))
    return encoded_log(log if where is None else log.where(where), scaling(spark, data_dir), keep)


def with_label(df: DataFrame) -> DataFrame:
    """y = 1 if the click converted (conv_ts not NULL)."""
    return df.withColumn("label", F.when(F.col("conv_ts").isNotNull(), F.lit(1)).otherwise(F.lit(0)))
