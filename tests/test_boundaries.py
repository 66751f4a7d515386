"""Boundary clicks: d = 0, C, C + 1, W, v = T and beyond, for every policy.

Times are seconds with C = 3600, W = 86400 and T = 172800.  Each expected
cell lists a click's rows as sample_ts:label followed by the policy's flags.
"""

import pytest
from pyspark.sql import functions as F

from belated.operators import datasets, labels, samples

C, W, T = 3600, 86400, 172800
CLICKS = [(1, 100, None), (2, 200, 800), (3, 300, 3900), (4, 400, 4001), (5, 500, 86900),
          (6, 600, 100000), (7, 700, 700), (8, 160000, 172800), (9, 165000, 180000), (10, 172000, 173000)]

EXPECTED = {
    "samples_window_only": "100:0|200:1|300:1|400:0|500:0|600:0|700:1|160000:0|165000:0|172000:1",
    "samples_fake_negative": "100:0|200:0 800:1|300:0 3900:1|400:0 4001:1|500:0|600:0|700:0 700:1|"
                             "160000:0 172800:1|165000:0 180000:1|172000:0 173000:1",
    "samples_elapsed": "100:0|200:1|300:1|400:0 4001:1|500:0|600:0|700:1|160000:0 172800:1|"
                       "165000:0 180000:1|172000:1",
    "samples_elapsed_flagged": "100:000|200:101|300:101|400:010 4001:100|500:000|600:000|700:101|"
                               "160000:010 172800:100|165000:010 180000:100|172000:101",
    "samples_elapsed_true_label": "100:0|200:1|300:1|400:1 4001:1|500:0|600:0|700:1|160000:1 172800:1|"
                                  "165000:1 180000:1|172000:1",
    "samples_two_head": "100:001|200:101|300:101|400:001 4001:110|500:001|600:001|700:101|"
                        "160000:001 172800:110|165000:001 180000:110|172000:101",
    "samples_duplicate_all": "100:0 86500:0|200:1 800:1|300:1 3900:1|400:0 4001:1|500:0 86900:0|"
                             "600:0 87000:0|700:1 700:1|160000:0 172800:1|165000:0 180000:1|172000:1 173000:1",
    "samples_duplicate_at_conversion": "100:0 100:0|800:1 800:1|3900:1 3900:1|400:0 4001:1|500:0 86900:0|"
                                       "600:0 100000:0|700:1 700:1|160000:0 172800:1|165000:0 180000:1|"
                                       "173000:1 173000:1",
    "samples_duplicate_at_click": "100:0 100:0|200:1 200:1|300:1 300:1|400:0 400:1|500:0 500:0|600:0 600:0|"
                                  "700:1 700:1|160000:0 160000:1|165000:0 165000:1|172000:1 172000:1",
    "samples_wait_and_confirm": "3700:0 86500:0|3800:1|3900:1|4000:0 4001:1|4100:0 86900:1|"
                                "4200:0 100000:1 87000:0|4300:1|163600:0 172800:1|168600:0 180000:1|175600:1",
    "samples_move_delayed": "100:0|200:0|300:0|4001:1|86900:0|100000:0|700:0|172800:1|180000:1|172000:0",
    "samples_horizon": "100:000|200:101|300:101|400:110|500:110|600:000 100000:110|700:101|160000:110|"
                       "165000:110|172000:101",
}
FLAGS = {"samples_elapsed_flagged": ["is_fake_negative", "is_immediate"],
         "samples_two_head": ["out_label", "in_mask"], "samples_horizon": ["delayed", "is_immediate"]}


@pytest.fixture(scope="module")
def clicks(spark):
    return spark.createDataFrame(CLICKS, "click_id bigint, click_ts bigint, conv_ts bigint")


def _render(df, flags):
    rows = df.orderBy("click_id", "emission").collect()
    per = {}
    for r in rows:
        cell = f"{r['sample_ts']}:{r['label']}" + "".join(str(r[f]) for f in flags)
        per.setdefault(r["click_id"], []).append(cell)
    return "|".join(" ".join(per[i]) for i in range(1, 11))


@pytest.mark.parametrize("policy", sorted(EXPECTED))
def test_policy_rows(clicks, policy):
    fn = samples.POLICIES[policy]
    df = fn(clicks, C) if policy == "samples_horizon" else fn(clicks, C, W)
    assert _render(df, FLAGS.get(policy, [])) == EXPECTED[policy]


# When the label of each row is known, for clicks 1 (never converts), 2 (early), 4 (late) and 6 (after W).
AVAILABLE = {
    "samples_window_only": "3700|800|4000|4200",
    "samples_fake_negative": "100|200 800|400 4001|600",
    "samples_elapsed": "3700|800|4000 4001|4200",
    "samples_elapsed_flagged": "3700|800|4000 4001|4200",
    "samples_elapsed_true_label": "86500|800|4001 4001|87000",
    "samples_two_head": "3700|800|4000 4001|4200",
    "samples_duplicate_all": "3700 86500|800 800|4000 4001|4200 87000",
    "samples_duplicate_at_conversion": "3700 86500|800 800|4000 4001|4200 100000",
    "samples_duplicate_at_click": "3700 86500|800 800|4000 4001|4200 87000",
    "samples_wait_and_confirm": "3700 86500|3800|4000 4001|4200 100000 87000",
    "samples_move_delayed": "86500|86600|4001|100000",
    "samples_horizon": "86500|800|4001|87000 100000",
}


@pytest.mark.parametrize("policy", sorted(AVAILABLE))
def test_when_labels_are_known(clicks, policy):
    fn = samples.POLICIES[policy]

    def rows(df):
        return (fn(df, C, available=True) if policy == "samples_horizon" else fn(df, C, W, available=True)).collect()

    found = sorted((r["click_id"], r["emission"], r["available_ts"]) for r in rows(clicks))
    assert "|".join(" ".join(str(t) for c, _, t in found if c == i) for i in (1, 2, 4, 6)) == AVAILABLE[policy]
    if policy in ("samples_duplicate_at_conversion", "samples_move_delayed"):
        return  # their sample times look ahead themselves
    for time in (800, 3900, 4001, 90000, 172800):
        past = clicks.withColumn("conv_ts", F.when(F.col("conv_ts") <= time, F.col("conv_ts")))
        known = lambda found: {(r["click_id"], r["emission"], r["sample_ts"], r["label"]) for r in found
                               if r["available_ts"] <= time}
        assert known(rows(clicks)) <= known(rows(past))


def test_policy_row_counts(clicks):
    counts = {p: samples.POLICIES[p](clicks, C, W).count() for p in EXPECTED if p != "samples_horizon"}
    assert counts["samples_fake_negative"] == 17 and counts["samples_duplicate_all"] == 20
    assert counts["samples_wait_and_confirm"] == 17 and counts["samples_elapsed"] == 13


def _col(df, *cols):
    rows = {r["click_id"]: "".join(str(r[c]) for c in cols) for r in df.collect()}
    return [rows.get(i, "dropped") for i in range(1, 11)]


def test_snapshot_and_survival_targets(clicks):
    snap = labels.snapshot_labels(clicks, snapshot=T, obs_window=C)
    assert _col(snap, "label", "delayed") == ["00", "10", "10", "11", "11", "11", "10", "11", "01", "00"]
    surv = datasets.dataset_survival(clicks, snapshot=T).where(F.col("split") == "train")
    got = {r["click_id"]: int(r["duration"]) for r in surv.collect()}
    assert [got[i] for i in range(1, 11)] == [172700, 600, 3600, 3601, 86400, 99400, 0, 12800, 15000, 1000]


def test_helper_targets(clicks):
    def train(df):
        return df.where(F.col("split") == "train")
    assert _col(train(datasets.dataset_tn_dp(clicks, snapshot=T, obs_window=C)), "tn", "dp", "pos") == \
        ["100", "001", "001", "011", "011", "011", "001", "011", "011", "001"]
    assert _col(train(datasets.dataset_tn_dp_censored(clicks, snapshot=T, obs_window=C)), "tn", "dp", "pos") == \
        ["100", "001", "001", "011", "011", "011", "001", "001", "101", "101"]
    assert _col(train(datasets.dataset_tn_dp_attributed(clicks, snapshot=T, obs_window=C, attr_window=W)),
                "tn", "dp", "pos") == ["100", "001", "001", "011", "000", "100", "001", "000", "100", "100"]
    assert _col(train(datasets.dataset_two_head(clicks, snapshot=T, obs_window=C)), "in_label") == \
        ["0", "1", "1", "0", "0", "0", "1", "0", "0", "0"]
    assert _col(train(datasets.dataset_delay_attributed(clicks, snapshot=T, obs_window=C, attr_window=W)),
                "dp") == ["dropped", "0", "0", "1", "0", "0", "0", "1", "1", "0"]
