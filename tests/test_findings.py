"""Quarantine tables, whole-table writes and extreme delay rates."""

import pytest
from pyspark.sql import functions as F

from belated.operators.losses import loss_exponential_delay
from belated.plans import batch
from belated.sources.sample_store import read_samples, write_samples


def test_quarantine_and_counts_are_written(spark, sf0001, tmp_path):
    clicks = batch.read_click_log_job(spark, sf0001, str(tmp_path / "clicks"))
    bad = spark.read.parquet(str(tmp_path / "clicks/quarantine"))
    counts = spark.read.parquet(str(tmp_path / "clicks/counts")).first()
    assert bad.where("conv_ts >= click_ts OR reason IS NULL").count() == 0
    assert clicks.count() + bad.count() == counts.clicks and counts.repeated_rows == counts.rows - counts.clicks
    kept = batch.read_prediction_log_job(spark, sf0001, str(tmp_path / "scores"))
    unknown = spark.read.parquet(str(tmp_path / "scores/quarantine"))
    assert unknown.join(clicks, "click_id").count() == 0 and kept.join(clicks, "click_id", "left_anti").count() == 0


def test_writing_samples_again_leaves_no_earlier_day(spark, tmp_path):
    rows = spark.range(3).select("id", (F.col("id") * 86400).alias("sample_ts"))
    write_samples(rows, str(tmp_path / "s"))
    write_samples(rows.where("id = 1"), str(tmp_path / "s"))
    assert [r.id for r in read_samples(spark, str(tmp_path / "s"), 0, 9).collect()] == [1]


def test_delay_rate_that_underflows_counts(spark):
    rows = spark.createDataFrame([("m", 0.0, -1000.0, 1, 5.0), ("m", 0.0, 0.0, 1, 0.0)],
                                 "model string, logit double, rate_logit double, event int, duration double")
    # ln 2 + 1000 for the first row, ln 2 - ln(ln 2) for the second.
    assert loss_exponential_delay(rows, ["model"]).first().loss == pytest.approx((0.693147 + 1000 + 0.693147 + 0.366513) / 2)
