"""The historical click log: one row per logged click, conversion joined.

Raw logs repeat some rows, use -1 or 0 for "no conversion" and hold a few
conversions stamped before their click.  ``clean_clicks`` turns them into one
row per click with a NULL conversion time when there is none, and sends the
impossible rows to a quarantine table instead of silently dropping them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from belated.session import run_dir

NUM_COLS = [f"num_{k}" for k in range(8)]
CAT_COLS = [f"cat_{k}" for k in range(9)]

CLICK_LOG_SCHEMA = T.StructType(
    [T.StructField("click_id", T.LongType(), False),
     T.StructField("click_ts", T.LongType(), False),
     T.StructField("conv_ts", T.LongType(), True)]
    + [T.StructField(c, T.DoubleType(), True) for c in NUM_COLS]
    + [T.StructField(c, T.StringType(), True) for c in CAT_COLS]
)

# Positional columns of the raw tab-separated log (no click id in the file).
TSV_SCHEMA = T.StructType(
    [T.StructField("click_ts", T.LongType(), True),
     T.StructField("conv_ts", T.LongType(), True)]
    + [T.StructField(c, T.DoubleType(), True) for c in NUM_COLS]
    + [T.StructField(c, T.StringType(), True) for c in CAT_COLS]
)


@dataclass
class CleanClicks:
    """Result of cleaning: the clicks, the quarantine and the counts."""

    clicks: DataFrame
    quarantine: DataFrame
    stats: DataFrame


def read_click_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a parquet click log with the explicit schema."""
    return spark.read.schema(CLICK_LOG_SCHEMA).parquet(path)


def read_click_log_tsv(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Read a headerless tab-separated click log (19 positional fields).

    Empty fields, numeric or categorical, are read as NULL, so
    ``impute_features`` treats both file forms alike.  The log has no click
    id, and equal lines are separate clicks, so each line is numbered and the
    numbered log is written once, to the new folder ``table`` (default: one
    under the shared folder).  Keep that table to keep the ids.
    """
    raw = (spark.read.schema(TSV_SCHEMA).option("sep", "\t").option("header", "false")
           .option("mode", "PERMISSIVE").csv(path))
    table = table or f"{run_dir(spark, 'click-log')}/numbered"
    raw.select(F.monotonically_increasing_id().alias("click_id"), *TSV_SCHEMA.fieldNames()).write.parquet(table)
    return read_click_log(spark, table)


def clean_clicks(log: DataFrame, all_columns: bool = False) -> CleanClicks:
    """One row per click with a clean conversion time.

    * Rows repeated with the same click id are exact copies and count once.
    * ``conv_ts`` of 0 or below, or NULL, means no conversion (NULL).
    * A positive ``conv_ts`` before ``click_ts`` is invalid: the row goes to
      the quarantine with a reason and is not output.
    * Everything else passes through unchanged.

    The deduplication is the one shuffle (by ``click_id``); later joins on
    ``click_id`` reuse that partitioning.  Rows are checked before it, so the
    quarantine shuffles only invalid rows, and the clicks only the columns
    that are read from them.  Set ``all_columns`` where the features are read
    too: repeats are then dropped by row number, with the same result.
    """
    conv = F.when(F.col("conv_ts") > 0, F.col("conv_ts"))
    valid = valid_rows(log)
    clicks = ((_first_rows(valid) if all_columns else valid.dropDuplicates(["click_id"]))
              .withColumn("conv_ts", conv)
              .select(*CLICK_LOG_SCHEMA.fieldNames()))
    quarantine = (log.where(_invalid()).dropDuplicates(["click_id"])
                  .withColumn("reason", F.lit("conversion before click")))
    stats = log.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("click_id").alias("clicks"),
        F.count_if(F.col("conv_ts").isNotNull() & (F.col("conv_ts") <= 0)).alias("sentinel_rows"),
        F.count_if(F.col("conv_ts").isNull()).alias("null_conv_rows"),
    ).withColumn("repeated_rows", F.col("rows") - F.col("clicks"))
    return CleanClicks(clicks, quarantine, stats)


def _first_rows(log: DataFrame) -> DataFrame:
    """One row per click, by row number.

    With texts in the rows this costs less than ``dropDuplicates``, which
    sorts them too and shuffles a flag with every column.  Without texts
    ``dropDuplicates`` need not sort and costs less.
    """
    same_click = Window.partitionBy("click_id").orderBy("click_id")
    return log.withColumn("_copy", F.row_number().over(same_click)).where(F.col("_copy") == 1).drop("_copy")


def _invalid():
    """A positive conversion time before the click: the row is quarantined."""
    return F.coalesce((F.col("conv_ts") > 0) & (F.col("conv_ts") < F.col("click_ts")), F.lit(False))


def valid_rows(log: DataFrame) -> DataFrame:
    """Raw log rows that ``clean_clicks`` keeps, repeats included.

    Rows equal in click id are copies, so an aggregate that ignores repeats
    (min and max of the features, for scaling) gives over these rows what it
    gives over the clean clicks, with a row filter in place of the
    deduplication shuffle.  ``conv_ts`` is left as logged.
    """
    return log.where(~_invalid())


def clean_click_log(spark: SparkSession, path: str) -> DataFrame:
    """Shortcut: read a parquet click log and return the clean clicks."""
    return clean_clicks(read_click_log(spark, path)).clicks
