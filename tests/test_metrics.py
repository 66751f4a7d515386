"""Exact areas and log losses on fixed rows, edge cases and bucketed ranks."""

import math
import random

import pytest
from pyspark.sql import functions as F

from belated.operators import metrics, slicing

ROWS = [(0.9, 1), (0.9, 0), (0.7, 1), (0.4, 0), (0.4, 1), (0.1, 0)]


def _df(spark, rows, key="m"):
    return spark.createDataFrame([(key, p, y) for p, y in rows], "model string, prob double, label int")


@pytest.mark.parametrize("ranges", [None, 2, 6])
def test_fixture_areas(spark, ranges):
    r = metrics.curve_metrics(_df(spark, ROWS), ["model"], "prob", ranges=ranges).first()
    assert r["auc"] == pytest.approx(0.666667, abs=1e-6)
    assert r["pr_auc"] == pytest.approx(0.655556, abs=1e-6)
    assert (r["n"], r["positives"]) == (6, 3)


def test_fixture_log_loss(spark):
    r = metrics.log_loss_from_prob(_df(spark, ROWS), ["model"], F.col("prob")).first()
    assert r["log_loss"] == pytest.approx(0.716183, abs=1e-6)


def test_one_class_and_ties_and_nulls(spark):
    one = metrics.curve_metrics(_df(spark, [(0.2, 1), (0.4, 1)]), ["model"], "prob").first()
    assert one["auc"] is None and one["pr_auc"] is None
    tied = metrics.curve_metrics(_df(spark, [(0.5, 1), (0.5, 0), (0.5, 0)]), ["model"], "prob").first()
    assert tied["auc"] == pytest.approx(0.5)
    assert tied["pr_auc"] == pytest.approx((1 + 1 / 3) / 2)
    with_null = spark.createDataFrame([("m", None, 1), ("m", 0.3, 0), ("m", 0.6, 1)],
                                      "model string, prob double, label int")
    r = metrics.curve_metrics(with_null, ["model"], "prob").first()
    assert r["n"] == 2 and r["auc"] == pytest.approx(1.0)


def test_extreme_logits_are_finite(spark):
    df = spark.createDataFrame([("m", 1000.0, 1), ("m", -1000.0, 0), ("m", 1000.0, 0), ("m", -1000.0, 1)],
                               "model string, logit double, label int")
    r = metrics.log_loss_from_logits(df, ["model"]).first()
    assert r["log_loss"] == pytest.approx(500.0)
    r = metrics.curve_metrics(df, ["model"], "logit", log_loss_of_logit=True).first()
    assert r["log_loss"] == pytest.approx(500.0) and r["auc"] == pytest.approx(0.5)


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    total = sum((1.0 if p > q else 0.5 if p == q else 0.0) for p in pos for q in neg)
    return total / (len(pos) * len(neg))


def _brute_pr(rows):
    P = sum(y for _, y in rows)
    pts, area, prev = [], 0.0, (0.0, 1.0)
    for t in sorted({s for s, _ in rows}, reverse=True):
        tp = sum(1 for s, y in rows if s >= t and y == 1)
        fp = sum(1 for s, y in rows if s >= t and y == 0)
        cur = (tp / P, tp / (tp + fp))
        area += (cur[0] - prev[0]) * (cur[1] + prev[1]) / 2
        prev = cur
    return area


def test_bucketed_areas_equal_brute_force(spark):
    rnd = random.Random(11)
    data = [("a" if i % 3 else "b", round(rnd.random(), 2), int(rnd.random() < 0.35)) for i in range(1500)]
    df = spark.createDataFrame(data, "model string, prob double, label int")
    got = {r["model"]: r for r in metrics.curve_metrics(df, ["model"], "prob", ranges=7).collect()}
    for key in ("a", "b"):
        rows = [(p, y) for k, p, y in data if k == key]
        assert got[key]["auc"] == pytest.approx(_brute_auc(rows), abs=1e-12)
        assert got[key]["pr_auc"] == pytest.approx(_brute_pr(rows), abs=1e-12)


def test_running_weighted_mean_skips_undefined(spark):
    df = spark.createDataFrame([("m", 1, 10, 0.5), ("m", 2, 5, None), ("m", 3, 10, 0.8)],
                               "model string, hour bigint, n bigint, auc double")
    out = {r["hour"]: r["cum_auc"] for r in metrics.running_weighted_mean(df, ["model"], "hour", ["auc"]).collect()}
    assert out[2] == pytest.approx(0.5 * 10 / (1e-8 + 10))
    assert out[3] == pytest.approx((5 + 8) / (1e-8 + 20))


def test_distributed_rank_equals_row_number(spark):
    rnd = random.Random(5)
    data = [(i, rnd.randrange(4), rnd.randrange(50)) for i in range(700)]
    df = spark.createDataFrame(data, "id bigint, part int, ts int")
    ranked = slicing.distributed_rank(df, ["part"], ["ts", "id"], ranges=7)
    got = {r["id"]: r["rank"] for r in ranked.collect()}
    for part in range(4):
        rows = sorted((ts, i) for i, p, ts in data if p == part)
        for k, (_, i) in enumerate(rows, start=1):
            assert got[i] == k


def test_seeded_shuffle_is_a_stable_permutation(spark):
    df = spark.createDataFrame([(i, "train") for i in range(300)], "click_id bigint, split string")
    a = {r["click_id"]: r["position"] for r in slicing.seeded_shuffle(df, ["click_id", "split"], 0).collect()}
    b = {r["click_id"]: r["position"]
         for r in slicing.seeded_shuffle(df.repartition(7), ["click_id", "split"], 0).collect()}
    c = {r["click_id"]: r["position"] for r in slicing.seeded_shuffle(df, ["click_id", "split"], 1).collect()}
    assert sorted(a.values()) == list(range(300))
    assert a == b and a != c
    assert not math.isnan(sum(a.values()))


def test_many_small_ranges_stay_exact(spark):
    """Tiny ranges (as a huge group would get) give the same exact answers."""
    rnd = random.Random(21)
    data = [("a", round(rnd.random(), 3), int(rnd.random() < 0.3)) for _ in range(900)]
    df = spark.createDataFrame(data, "model string, prob double, label int")
    r = metrics.curve_metrics(df, ["model"], "prob", ranges=7).first()
    rows = [(p, y) for _, p, y in data]
    assert r["auc"] == pytest.approx(_brute_auc(rows), abs=1e-12)
    assert r["pr_auc"] == pytest.approx(_brute_pr(rows), abs=1e-12)
    ids = spark.createDataFrame([(i, (i * 7919) % 1000) for i in range(1000)], "id bigint, ts int")
    ranked = slicing.distributed_rank(ids, [], ["ts", "id"], ranges=7)
    got = {row["id"]: row["rank"] for row in ranked.collect()}
    want = {i: k for k, (_, i) in enumerate(sorted(((i * 7919) % 1000, i) for i in range(1000)), start=1)}
    assert got == want


def test_seeded_shuffle_within_groups(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(90)], "click_id bigint, slice_id int")
    out = slicing.seeded_shuffle(df, ["click_id"], 3, within=["slice_id"]).collect()
    for g in range(3):
        assert sorted(r["position"] for r in out if r["slice_id"] == g) == list(range(30))


def test_null_is_a_group_like_any_other(spark):
    data = [(None if i % 2 else "a", float(i % 7), int(i % 3 == 0), i) for i in range(60)]
    df = spark.createDataFrame(data, "model string, prob double, label int, click_id long")
    got = {r["model"]: r["auc"] for r in metrics.curve_metrics(df, ["model"], "prob", ranges=7).collect()}
    assert got == {k: pytest.approx(_brute_auc([(p, y) for m, p, y, _ in data if m == k])) for k in (None, "a")}
    ranked = slicing.distributed_rank(df, ["model"], ["prob", "click_id"], ranges=7)
    assert sorted(r["rank"] for r in ranked.where("model IS NULL").collect()) == list(range(1, 31))
    shuffled = slicing.seeded_shuffle(df, ["click_id"], within=["model"])
    assert sorted(r["position"] for r in shuffled.where("model IS NULL").collect()) == list(range(30))
    assert "collect_list" not in shuffled._jdf.queryExecution().toString()


def test_ranges_spread_one_large_group(spark):
    rows = spark.range(4000).selectExpr("1 AS key", "id % 500 AS time", "id")
    sizes = [x["count"] for x in slicing.in_ranges(rows, ["key", "time", "id"], 8).groupBy("_bucket").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1000
