"""Prepared samples stored as a table partitioned by sample day.

Writing replaces the whole table, so no day of an earlier version stays
behind; reading a day range prunes to those partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from belated.operators.symbols import DAY


def with_sample_day(samples: DataFrame, ts: str = "sample_ts") -> DataFrame:
    return samples.withColumn("sample_day", F.floor(F.col(ts) / F.lit(DAY)).cast("int"))


def write_samples(samples: DataFrame, path: str, ts: str = "sample_ts") -> None:
    (with_sample_day(samples, ts).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("sample_day").parquet(path))


def read_samples(spark: SparkSession, path: str, lo: int, hi: int) -> DataFrame:
    """Rows whose sample_day lies in [lo, hi]; only those partitions are read."""
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c != "sample_day"] + ["sample_day"]
    return (df.where((F.col("sample_day") >= lo) & (F.col("sample_day") <= hi))
            .select(*[F.col(c) for c in cols[:-1]], F.col("sample_day").cast("int")))
