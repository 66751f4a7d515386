"""Clicks and conversions of each hour, kept up to date by differences.

Every update looks only at clicks that something new was delivered for.  What
they counted for before is taken back and what they count for now is added, so
a late conversion changes the one hour of its click.  Updates are folders of
such differences, whose sums are the present state; an update that was cut off
has no mark of completion and is done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from belated.functions.expr import utc_floor
from belated.operators.attribution import attribute_window
from belated.operators.symbols import DAY, HOUR
from belated.session import folders, mark_done, path_exists
from belated.streaming.ingest import read_clicks, read_conversions

COUNTS = ["clicks", "conversions"]
CLICK_HOUR = "click_id bigint, window_start timestamp, clicks bigint, conversions bigint"
HOURS = "window_start timestamp, clicks bigint, conversions bigint"


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNTS])


def _updates(spark: SparkSession, path: str, part: str) -> list[str]:
    return [f"{path}/{run}/{part}" for run in folders(spark, path) if path_exists(spark, f"{path}/{run}/_DONE")]


def update_hour_counts(spark: SparkSession, feeds: str, click_schema, path: str, window_s: int = DAY) -> None:
    """Take what the tables ``feeds``/clicks and ``feeds``/conversions got since the last update into the counts at ``path``."""
    stored = [f"{feeds}/{feed}/rows/{epoch}" for feed in ("clicks", "conversions")
              for epoch in folders(spark, f"{feeds}/{feed}/rows")]
    before = _updates(spark, path, "clicks")
    seen = {r.folder for r in spark.read.parquet(*_updates(spark, path, "seen")).collect()} if before else set()
    new = [folder for folder in stored if folder not in seen]
    if not new:
        return
    changed = None
    if before:
        changed = spark.read.schema("click_id bigint").parquet(*new).where("click_id IS NOT NULL").distinct()
    labels, _ = attribute_window(read_clicks(spark, f"{feeds}/clicks", click_schema, changed),
                                 read_conversions(spark, f"{feeds}/conversions", changed), window_s)
    rows = labels.select("click_id", utc_floor("click_time", HOUR).alias("window_start"), F.lit(1).cast("bigint").alias("clicks"),
                         F.col("label").cast("bigint").alias("conversions"))
    if before:
        old = spark.read.schema(CLICK_HOUR).parquet(*before).join(changed, "click_id", "left_semi")
        rows = rows.unionByName(old.select("click_id", "window_start", *[(-F.col(c)).alias(c) for c in COUNTS]))
    run = f"{path}/run={len(before):06d}"
    _summed(rows, ["click_id", "window_start"]).where("clicks <> 0 OR conversions <> 0").write.mode("overwrite").parquet(f"{run}/clicks")
    _summed(spark.read.schema(CLICK_HOUR).parquet(f"{run}/clicks"), ["window_start"]) \
        .write.mode("overwrite").parquet(f"{run}/hours")
    spark.createDataFrame([(folder,) for folder in new], "folder string").write.mode("overwrite").parquet(f"{run}/seen")
    mark_done(spark, run)


def read_hour_counts(spark: SparkSession, path: str) -> DataFrame:
    """window_start, clicks and conversions of each hour with clicks."""
    updates = _updates(spark, path, "hours")
    rows = spark.read.schema(HOURS).parquet(*updates) if updates else spark.createDataFrame([], HOURS)
    return _summed(rows, ["window_start"]).where("clicks > 0")
