"""Round trips of the model and sample tables and of the raw TSV log."""

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from belated.operators.features import (CAT_BUCKETS, NUM_BUCKETS, SCALED_COLS, bucketize, encode_clicks, fit_minmax, hash_bucket,
                                        impute_features)
from belated.operators.samples import samples_fake_negative
from belated.plans import tables
from belated.plans.batch import sample_availability_job
from belated.sources.click_log import CLICK_LOG_SCHEMA, clean_clicks, read_click_log, read_click_log_tsv
from belated.sources.model_store import copy_model, load_model, read_store
from belated.sources.sample_store import read_samples, write_samples


def test_model_copy_is_bit_for_bit(spark, sf0001, tmp_path):
    params = tables.model_params(spark, sf0001)
    out = copy_model(spark, params, "pretrain", "pretrain_copy", str(tmp_path / "m"))
    src = load_model(params, "pretrain")
    dst = load_model(out, "pretrain_copy")
    assert set(src) == set(dst)
    for k in src:
        assert src[k].shape == dst[k].shape and np.array_equal(src[k], dst[k])
    assert {r["version"] for r in out.collect()} == {6}
    for r in out.collect():
        assert int(np.prod(r["shape"])) == len(r["vals"])
    # writing again replaces the version instead of duplicating it
    copy_model(spark, params, "pretrain", "pretrain_copy", str(tmp_path / "m"))
    assert read_store(spark, str(tmp_path / "m")).count() == len(src)


def test_sample_table_overwrite_is_idempotent(spark, sf0001, tmp_path):
    rows = samples_fake_negative(tables.clicks(spark, sf0001))
    path = str(tmp_path / "s")
    write_samples(rows, path)
    write_samples(rows, path)
    back = read_samples(spark, path, 30, 44)
    expected = rows.where((F.floor(F.col("sample_ts") / 86400) >= 30) & (F.floor(F.col("sample_ts") / 86400) <= 44))
    assert back.count() == expected.count()
    assert back.drop("sample_day").exceptAll(expected).count() == 0


def test_tsv_log_reads_and_cleans(spark, tmp_path):
    # Made-up log lines for the test: empty fields, a constant column, a zero
    # conversion time and a conversion before its click.
    lines = [
        "100\t-1\t1.5\t\t3\t4\t5\t6\t7\t8\tab\t\tc\td\te\tf\tg\th\ti",
        "200\t0\t2.5\t1\t3\t4\t5\t6\t7\t8\tab\tx\tc\td\te\tf\tg\th\ti",
        "300\t250\t3.5\t2\t3\t4\t5\t6\t7\t8\tab\tx\tc\td\te\tf\tg\th\ti",
        "400\t900\t4.5\t3\t3\t4\t5\t6\t7\t8\tab\tx\tc\td\te\tf\tg\th\ti",
    ]
    path = tmp_path / "log.tsv"
    path.write_text("\n".join(lines) + "\n")
    raw = read_click_log_tsv(spark, str(path))
    cleaned = clean_clicks(raw)
    got = sorted((r["click_ts"], r["conv_ts"]) for r in cleaned.clicks.collect())
    assert got == [(100, None), (200, None), (400, 900)]
    assert cleaned.quarantine.count() == 1
    row = [r for r in cleaned.clicks.collect() if r["click_ts"] == 100][0]
    assert row["num_1"] is None and row["cat_1"] is None


def test_equal_log_lines_are_separate_clicks(spark, tmp_path):
    # Made-up log lines for the test; the second line is an exact copy.
    line = "100\t500\t1.5\t2\t3\t4\t5\t6\t7\t8\tab\tx\tc\td\te\tf\tg\th\ti"
    path = tmp_path / "log.tsv"
    path.write_text("\n".join([line, line, line.replace("100", "101", 1)]) + "\n")
    log = read_click_log_tsv(spark, str(path))
    assert sorted(log.collect()) == sorted(log.repartition(3).collect())
    assert clean_clicks(log).clicks.count() == 3


def made_up_log(spark, times):
    """A log made up for the test: a row for each (click_id, click_ts, conv_ts), with missing and odd features."""
    features = [None, float("nan"), -0.0, 3.0, None, 5.0, 6.0, 7.0, None, "", " A", "null", "b", None, "c", "d", "e"]
    return spark.createDataFrame([(*t, *features) for t in times], CLICK_LOG_SCHEMA)


def shuffled(df):
    """The part of a plan that comes before its one shuffle by click."""
    above, *below = re.split(r"Exchange hashpartitioning\(click_id", df._jdf.queryExecution().executedPlan().toString())
    assert len(below) == 1
    return below[0]


def test_quarantine_shuffles_only_invalid_rows(spark):
    log = made_up_log(spark, [(1, 50, 40), (1, 50, 40), (2, 50, 60), (2, 50, 60), (3, 50, None), (4, 50, 0), (5, 50, -1), (6, 50, 50), (7, 50, 1)])
    cleaned = clean_clicks(log.repartition(3))
    assert "Filter" in shuffled(cleaned.quarantine)
    rows = sorted(cleaned.quarantine.collect())
    assert [(r["click_id"], r["conv_ts"], r["reason"]) for r in rows] == [(k, v, "conversion before click") for k, v in ((1, 40), (7, 1))]
    assert rows[0]["num_0"] is None and rows[0]["cat_2"] == " A" and rows[0]["cat_5"] is None
    assert sorted((r["click_id"], r["conv_ts"]) for r in cleaned.clicks.collect()) == [(2, 60), (3, None), (4, None), (5, None), (6, 50)]
    assert cleaned.stats.first().asDict() == {"rows": 9, "clicks": 7, "sentinel_rows": 2, "null_conv_rows": 1, "repeated_rows": 2}
    none = clean_clicks(log.where("click_id < 0"))
    assert none.quarantine.count() == none.clicks.count() == 0


def test_clicks_shuffle_only_the_columns_that_are_read(spark):
    clicks = clean_clicks(made_up_log(spark, [(1, 50, 40), (2, 50, 60), (2, 50, 60), (3, 50, None)]).repartition(3)).clicks
    imputed = impute_features(clicks).drop("click_ts", "conv_ts")
    assert "first(cat_0" in shuffled(imputed) and "first(click_ts" not in shuffled(imputed)
    values = [-1.0, -1.0, -0.0, 3.0, -1.0, 5.0, 6.0, 7.0, "", "", " A", "null", "b", "", "c", "d", "e"]
    assert [list(r) for r in sorted(imputed.collect())] == [[2, *values], [3, *values]]
    hashed = hash_bucket(clicks)
    assert "first(cat_0" in shuffled(hashed) and not re.search(r"first\((click_ts|conv_ts|num_)", shuffled(hashed))
    buckets = [None if not text else int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % n for text, n in zip(values[8:], CAT_BUCKETS)]
    assert [list(r) for r in sorted(hashed.collect())] == [[2, *buckets], [3, *buckets]]


def test_whole_clicks_are_shuffled_without_repeats_and_flags(spark, sf0001):
    log = read_click_log(spark, f"{sf0001}/click_log.parquet").unionByName(made_up_log(spark, [(-1, 50, 60)] * 9 + [(-2, 50, 40), (-3, 50, None)]))
    clicks = clean_clicks(log, all_columns=True).clicks
    assert "WindowGroupLimit" in shuffled(clicks) and "first(" not in shuffled(clicks)
    want = clean_clicks(log).clicks
    assert clicks.schema == want.schema and clicks.count() == want.count()
    assert clicks.exceptAll(want).count() == 0


class _Conf(dict):
    def get(self, key, default=None):
        return dict.get(self, key, default)


class _JavaConf:
    def get(self, key, default):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self._jsc = type("J", (), {"sc": lambda _self: type("S", (), {"conf": lambda _s: _JavaConf()})()})()

    def getCheckpointDir(self):
        return "set"


class _Session:
    def __init__(self, master, conf):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(master)


def test_shared_dir_reads_the_session_setting():
    from belated.session import shared_dir
    fake = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://shared/ckpt/"})
    assert shared_dir(fake) == "hdfs://shared/ckpt"


def test_shared_dir_refuses_a_local_folder_on_a_cluster():
    from belated.session import shared_dir
    with pytest.raises(ValueError):
        shared_dir(_Session("yarn", {}))


def test_scaling_on_kept_raw_rows_equals_scaling_on_clean_clicks(spark, sf0001):
    odd = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "odd")
    folders = [sf0001] + [d for d in (os.path.join(os.environ["TEST_DATA_DIR"], "odd"), odd) if os.path.isdir(d)][:1]
    for folder in folders:
        got = tables.scaling(spark, folder).first().asDict()
        want = fit_minmax(impute_features(tables.clicks(spark, folder))).first().asDict()
        assert got == want


def test_load_versions_equals_loading_each_version(spark, sf0001):
    from belated.sources.model_store import load_versions
    params = tables.model_params(spark, sf0001)
    versions = sorted({r["version"] for r in params.where(F.col("model") == "pretrain").collect()})
    got = load_versions(params, "pretrain", versions)
    assert set(got) == set(versions)
    for v in versions:
        one = load_model(params, "pretrain", v)
        assert set(one) == set(got[v]) and all(np.array_equal(one[k], got[v][k]) for k in one)
    with pytest.raises(KeyError):
        load_versions(params, "pretrain", [max(versions) + 1])


def _log(spark, folder):
    """A small log with copies, missing values, early and missing conversions."""
    rows = []
    for i in range(40):
        conv = [None, -1, 0, 1000 * i + 50, 5][i % 5]
        nums = [None if (i + k) % 7 == 0 else float("nan") if (i + k) % 11 == 0 else float(i * k % 13) for k in range(8)]
        cats = [None if (i + k) % 6 == 0 else "" if (i + k) % 9 == 0 else f"{i * k % 17:08x}" for k in range(9)]
        rows += [(i, 1000 * i, conv, *nums, *cats)] * (1 + (i % 4 == 0))
    spark.createDataFrame(rows, CLICK_LOG_SCHEMA).write.parquet(f"{folder}/click_log.parquet")
    return str(folder)


def test_repeats_are_dropped_after_encoding_without_a_sort(spark, tmp_path):
    """The encoded log equals the encoded clean clicks, and its texts need not be sorted to drop repeats."""
    log = _log(spark, tmp_path)
    found = tables.encoded_clicks(spark, log)
    plain = encode_clicks(tables.clicks(spark, log), tables.scaling(spark, log), keep=["click_id", "click_ts", "conv_ts"])
    assert sorted(map(repr, found.collect())) == sorted(map(repr, plain.collect())) and found.count() > 30
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_encoding_can_be_limited_to_some_log_rows(spark, tmp_path):
    log = _log(spark, tmp_path)
    whole = tables.encoded_clicks(spark, log).where("conv_ts IS NOT NULL AND click_ts < 30000")
    part = tables.encoded_clicks(spark, log, where="conv_ts > 0 AND click_ts < 30000")
    assert sorted(map(repr, part.collect())) == sorted(map(repr, whole.collect())) and whole.count()


def test_generated_encoding_is_short_enough_to_be_compiled(spark, tmp_path):
    """The JVM leaves methods of over 8,000 bytes uncompiled, which makes them many times slower."""
    log = read_click_log(spark, f"{_log(spark, tmp_path)}/click_log.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the code of adaptive plans is not known before they run
    try:
        plan = encode_clicks(log)._jdf.queryExecution()
        code = plan.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000


def test_values_on_a_cut_open_its_bucket(spark):
    """Every cut point and the doubles next to it, against a plain count of the cuts up to each value."""
    n = max(NUM_BUCKETS)
    cuts = np.arange(n - 1) / (n - 1)
    values = np.concatenate([cuts, np.nextafter(cuts, -1), np.nextafter(cuts, 2), [-3.0, 1.0, 7.0, 1e300, -1e300]]).tolist()
    rows = spark.createDataFrame([(i, *[x] * 8) for i, x in enumerate(values)], ["click_id", *SCALED_COLS])
    for r in bucketize(rows).collect():
        x = values[r["click_id"]]
        assert [r[f"b_{k}"] for k in range(8)] == [sum(x >= j / (m - 1) for j in range(m - 1)) for m in NUM_BUCKETS]


def test_availability_drops_repeats_once(spark, tmp_path):
    found = sample_availability_job(spark, _log(spark, tmp_path))
    assert found.count() > 8 * 30
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
