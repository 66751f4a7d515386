"""Walk-forward backtests and preset checks."""

import numpy as np
from pyspark.sql import functions as F

from belated.operators import training
from belated.plans import backtest, tables


def test_backtest_resumes_to_identical_scores(spark, sf0001, tmp_path):
    work = str(tmp_path / "bt")
    first = backtest.run_backtest(spark, sf0001, "fake_negative_weighted", work, steps_per_block=240)
    a = sorted((r["step"], r["click_id"], r["s0"]) for r in first.collect())
    again = backtest.run_backtest(spark, sf0001, "fake_negative_weighted", work, steps_per_block=240)
    b = sorted((r["step"], r["click_id"], r["s0"]) for r in again.collect())
    assert a == b and len(a) > 0
    fresh = backtest.run_backtest(spark, sf0001, "fake_negative_weighted", str(tmp_path / "bt2"), steps_per_block=240)
    c = sorted((r["step"], r["click_id"], r["s0"]) for r in fresh.collect())
    assert np.allclose([x[2] for x in a], [x[2] for x in c], atol=1e-12)


def test_invalid_presets_are_reported(spark, sf0001):
    rows = {r["method"]: r for r in backtest.validate_presets_job(spark, sf0001).collect()}
    bad = [m for m, r in rows.items() if not r["valid"]]
    assert bad and all(rows[m]["reason"] for m in bad)
    assert all(r["reason"] is None for r in rows.values() if r["valid"])



def _deciles_by_hand(rows, bins=10):
    """Brute force: sort each day by (prob, click_id) and cut into equal-rank bins."""
    by_day = {}
    for r in rows:
        by_day.setdefault(r["day"], []).append(r)
    out = {}
    for day, rs in by_day.items():
        rs.sort(key=lambda r: (r["prob"], r["click_id"]))
        n = len(rs)
        for i, r in enumerate(rs):
            b = (i * bins) // n
            cell = out.setdefault((day, b), [0, 0.0, 0.0])
            cell[0] += 1
            cell[1] += r["prob"]
            cell[2] += r["label"]
    return {k: (c, p / c, y / c) for k, (c, p, y) in out.items()}


def test_backtest_calibration_matches_brute_force(spark, sf0001, tmp_path):
    presets, params = tables.presets(spark, sf0001), tables.model_params(spark, sf0001)
    for method in ("fake_negative_weighted", "fake_negative_calibrated", "two_head"):
        work = str(tmp_path / method)
        got = backtest.backtest_calibration_job(spark, sf0001, method, work).collect()
        # a second run over the same folder resumes from the written blocks: same scores
        scorer = backtest._preset(presets, params, method)["scorer"]
        rows = (backtest.run_backtest(spark, sf0001, method, work)
                .select(F.floor(F.col("step") / 24).alias("day"), "click_id", "label",
                        backtest.scorer_probability(scorer).alias("prob")).collect())
        want = _deciles_by_hand(rows)
        assert got and {(r["day"], r["bin"]) for r in got} == set(want)
        for r in got:
            n, p, y = want[(r["day"], r["bin"])]
            assert r["method"] == method and r["n"] == n
            assert abs(r["mean_prob"] - p) < 1e-12 and abs(r["observed_rate"] - y) < 1e-12
            assert abs(r["gap"] - (p - y)) < 1e-12


def test_presets_backtested_side_by_side_equal_one_at_a_time(spark, sf0001):
    chosen = ["fake_negative_weighted", "two_head", "vanilla"]
    side = backtest.compare_methods_job(spark, sf0001, parallel=3, methods=chosen).collect()
    alone = backtest.compare_methods_job(spark, sf0001, parallel=1, methods=chosen).collect()
    assert sorted(r["method"] for r in side) == sorted(chosen)
    assert sorted(tuple(r) for r in side) == sorted(tuple(r) for r in alone)


def test_compare_calibration_equals_each_preset_alone(spark, sf0001):
    chosen = ["fake_negative_calibrated", "vanilla"]
    together = backtest.compare_calibration_job(spark, sf0001, parallel=2, methods=chosen).collect()
    alone = [r for m in chosen for r in backtest.backtest_calibration_job(spark, sf0001, m).collect()]
    key = lambda r: (r["method"], r["day"], r["bin"])
    assert sorted(map(key, together)) == sorted(map(key, alone)) and together
    by_key = {key(r): r for r in alone}
    for r in together:
        a = by_key[key(r)]
        # float sums may be added in another order by another plan
        assert r["n"] == a["n"]
        assert all(abs(r[c] - a[c]) < 1e-12 for c in ("mean_prob", "observed_rate", "gap"))


def test_methods_share_the_layout_of_test_clicks(spark, sf0001, tmp_path, monkeypatch):
    """Test clicks are sorted and packed once for all methods, and each method scores as it does alone."""
    laid, pack = [], training.packed
    monkeypatch.setattr(training, "packed", lambda rows: laid.append(rows.where("role = 0").count()) or pack(rows))
    work = str(tmp_path / "shared")
    presets = backtest.valid_presets(spark, sf0001, ["vanilla", "oracle"])
    backtest.shared_clicks(spark, sf0001, presets, work)
    together = {p["method"]: backtest.run_backtest(spark, sf0001, p["method"], f"{work}/{p['method']}", shared=work) for p in presets}
    assert len(laid) == 3 and sum(n > 0 for n in laid) == 1
    alone = backtest.run_backtest(spark, sf0001, "vanilla", str(tmp_path / "alone"))
    found, expected = ({r["click_id"]: r["s0"] for r in scores.collect()} for scores in (together["vanilla"], alone))
    assert found.keys() == expected.keys() and all(abs(found[c] - expected[c]) < 1e-9 for c in found)
