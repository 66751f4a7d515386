"""Experiments over several models and backtests."""

import math

import numpy as np
import pytest

from belated.functions.gradients import loss_and_grad
from belated.plans import batch, experiments, tables
from belated.sources.model_store import load_model


def test_readout_pairs_each_model_with_the_baseline(spark, sf0001):
    """Against a plain computation over the collected small tables."""
    labels = {r["click_id"]: int(r["conv_ts"] is not None) for r in tables.clicks(spark, sf0001).collect()}
    clip = lambda p: min(1.0, max(1e-20, p))
    sig = lambda x: 1 / (1 + math.exp(-x))
    scorers = {r["method"]: r["scorer"] for r in tables.presets(spark, sf0001).collect()}
    losses = {}
    for r in tables.predictions(spark, sf0001).collect():
        scorer, y = scorers.get(r["model"]), labels.get(r["click_id"])
        needed = ["in_logit", "out_logit"] if scorer == "score_two_head" else ["logit"]
        if scorer is None or y is None or any(r[c] is None for c in needed):
            continue
        p = sum(sig(r[c]) for c in needed)
        p = p / (1 - p + 1e-8) if scorer == "calibrate_fake_negative" else p
        losses[r["model"], r["click_id"]] = -(math.log(clip(p)) if y else math.log(clip(1 - p)))
    got = {r["model"]: r for r in batch.experiment_readout_job(spark, sf0001).collect()}
    assert got and "pretrain" not in got
    for model, r in got.items():
        pairs = [(losses["pretrain", c], x) for (m, c), x in losses.items() if m == model and ("pretrain", c) in losses]
        gains = [a - b for a, b in pairs]
        assert r["n"] == len(pairs) and r["gain"] == pytest.approx(np.mean(gains))
        assert r["gain_se"] == pytest.approx(np.std(gains, ddof=1) / math.sqrt(len(gains)))


def test_forms_of_the_label_corrected_loss():
    x, q, t = np.zeros((3, 1)), np.full(3, 0.25), np.full(3, 0.4)
    cols = {"label": np.array([1, 1, 0]), "resent": np.array([0, 1, 0]), "q": q, "t": t}

    def weights(name):  # at a logit of 0 the gradient of a row is (b - a) / 2 / 3
        return loss_and_grad(name, x, cols)[1][:, 0] * 6

    z = 0.25 / (0.25 + 1 - 0.5)
    helper, model = 0.4 * 1.25 - 0.6 * 0.25, (1 - z) * 1.25 - z * 0.25
    assert weights("loss_label_corrected") == pytest.approx([-2.25, -2.25, helper])
    assert weights("loss_label_corrected_typed") == pytest.approx([-1.25, -1.0, helper])
    assert weights("loss_label_corrected_by_model") == pytest.approx([-2.25, -2.25, model])
    assert weights("loss_label_corrected_typed_by_model") == pytest.approx([-1.25, -1.0, model])


def test_lookahead_changes_nothing_where_labels_are_known_at_once(spark, sf0001, tmp_path):
    r = experiments.lookahead_backtest_job(spark, sf0001, str(tmp_path / "w"), ["fake_negative_weighted"]).first()
    assert r["train_rows"] == r["known_train_rows"] > 0 and r["test_rows"] > 0
    assert r["cum_auc"] == r["known_cum_auc"] and r["cum_log_loss"] == r["known_cum_log_loss"]


def test_full_experiment_compares_with_the_start_and_the_true_labels(spark, sf0001, tmp_path, monkeypatch):
    work, encoded, encode = str(tmp_path / "w"), [], tables.encoded_log
    monkeypatch.setattr(tables, "encoded_log", lambda *args: encoded.append(args) or encode(*args))
    rows = experiments.full_experiment_job(spark, sf0001, work, ["pretrain", "oracle", "vanilla"]).collect()
    gaps = {r["method"]: r["gap_closed"] for r in rows}
    assert len(rows) == 3 and (gaps["oracle"] is None or (gaps["pretrain"], gaps["oracle"]) == (0, 1))
    fitted = load_model(spark.read.parquet(f"{work}/fits/pretrain/models"), "pretrain", experiments.EPOCHS)
    stored = load_model(tables.model_params(spark, sf0001), "pretrain")
    assert any(not np.array_equal(fitted[k], stored[k]) for k in stored)
    # Fits and backtests read the same encoded clicks.
    assert len(encoded) == 1
