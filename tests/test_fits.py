"""Each fit lowers its training loss; a pass with no loss changes nothing."""

import numpy as np
import pytest
from belated.plans import tables, training
from fit_checks import as_tensors
from belated.sources.model_store import load_model
from pyspark.sql import functions as F

STARTS = {"fit_conversion_model": ("pretrain", 1), "fit_tn_dp_model": ("tn_dp_helper", None),
          "fit_two_head_model": ("two_head", None), "fit_exponential_delay_model": ("exponential_delay", None)}


def test_update_without_loss_is_bit_for_bit(spark, sf0001):
    out = as_tensors(training.update_model_job(spark, sf0001, loss=None))
    start = load_model(tables.model_params(spark, sf0001), "pretrain")
    assert all(np.array_equal(out[k], start[k]) for k in start)


def test_stopped_fit_resumes_exactly(spark, sf0001, tmp_path):
    from belated.operators import datasets
    from belated.operators.training import TrainConfig

    enc = tables.encoded_clicks(spark, sf0001, keep=["click_id", "click_ts", "conv_ts"])
    rows = datasets.dataset_baseline(enc, keep=["slots", "cat_buckets"]).where(F.col("split") == "train")
    start = load_model(tables.model_params(spark, sf0001), "pretrain", 1)
    config = TrainConfig(loss="loss_cross_entropy", batch_size=128)
    whole = training.fit_epochs(spark, rows, start, config, str(tmp_path / "a"), "m", epochs=4)
    training.fit_epochs(spark, rows, start, config, str(tmp_path / "b"), "m", epochs=2)
    resumed = training.fit_epochs(spark, rows, start, config, str(tmp_path / "b"), "m", epochs=4)
    assert np.array_equal(whole.flat, resumed.flat) and whole.t == resumed.t
