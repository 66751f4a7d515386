"""Walk-forward backtests of method presets.

A method is a sample policy, a loss, a start model, frozen helper models and
a scoring rule (a row of ``method_presets``).  For hours h = 720..1438 the
model is updated on the policy's samples of hour h, then scores the clicks
of hour h + 1 against their true label.  Hourly metrics and their running
row-weighted means form the report.

Samples and test clicks are laid out once (a table in the job folder, which
cuts lineage).  Every sample of an hour has changed the model before the next
hour is scored (see :mod:`belated.operators.training`).  Scores, the model
after each hour and the optimiser's state are written to the job folder, and a
restarted job goes on from there.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from belated.functions.expr import sigmoid
from belated.operators import labels, metrics, reports, samples
from belated.operators.features import FEATURES, packed_features
from belated.operators.metrics import calibrate_fake_negative
from belated.operators.scoring import helper_columns
from belated.operators.symbols import DAY, HOUR, Symbols, as_int
from belated.operators.training import TrainConfig, check_heads, lay_out, prepare_rows, walk_forward
from belated.plans import tables
from belated.session import path_exists, run_dir, table_path
from belated.sources.click_log import read_click_log
from belated.sources.model_store import load_model

log = logging.getLogger(__name__)

FIRST_STEP, LAST_STEP = 720, 1438
# Most model updates in one hour; hours with more rows than that many mini-batches take larger ones.
UPDATES = 16
KNOWN_POLICIES = sorted(list(samples.POLICIES) + ["attribute_labels", "survival_labels"])
KNOWN_LOSSES = sorted(["loss_cross_entropy", "loss_fake_negative_weighted", "loss_fake_negative_corrected",
                       "loss_elapsed_weighted", "loss_label_corrected", "loss_duplicate_weighted",
                       "loss_duplicate_corrected", "loss_real_negative_weighted", "loss_exponential_delay",
                       "loss_tn_dp", "loss_delay_probability", "loss_two_head_pretrain",
                       "loss_two_head_corrected"])
TWO_HEAD_SCORER = "score_two_head"


def validate_presets(presets: DataFrame, model_params: DataFrame) -> DataFrame:
    """valid and reason per preset: unknown policy or loss, start model or a
    helper missing from the stored models, or W * 24 <= C hours."""
    names = model_params.select("model").distinct().agg(F.collect_set("model").alias("_models"))
    p = presets.crossJoin(F.broadcast(names))
    pol, loss = F.col("policy"), F.col("loss")
    checks = [
        F.when(pol.isNotNull() & ~pol.isin(KNOWN_POLICIES), F.concat(F.lit("unknown policy "), pol)),
        F.when(loss.isNotNull() & ~loss.isin(KNOWN_LOSSES), F.concat(F.lit("unknown loss "), loss)),
        F.when(~F.array_contains("_models", F.col("start_model")),
               F.concat(F.lit("start model "), F.col("start_model"), F.lit(" not stored"))),
        F.when(F.size(F.array_except("helpers", "_models")) > 0,
               F.concat(F.lit("helper not stored: "), F.array_join(F.array_except("helpers", "_models"), ", "))),
        F.when(F.col("attr_window_days").isNotNull()
               & (F.col("attr_window_days") * 24 <= F.col("obs_window_hours")),
               F.lit("attribution window not longer than observation window")),
    ]
    reasons = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return p.select("method", (F.size(reasons) == 0).alias("valid"),
                    F.when(F.size(reasons) == 0, F.lit(None).cast("string"))
                    .otherwise(F.array_join(reasons, "; ")).alias("reason"))


def validate_presets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each preset checked against known policies, losses, stored models and windows."""
    return validate_presets(tables.presets(spark, data_dir), tables.model_params(spark, data_dir))


def policy_samples(enc: DataFrame, policy: str | None, obs_window: float, attr_window: float | None,
                   keep: list[str], available: bool = False) -> DataFrame:
    """Training rows of a policy with the columns its loss reads."""
    s = Symbols(obs_window, attr_window)
    if policy == "attribute_labels":
        return enc.select("click_id", *keep, F.lit(1).alias("emission"), s.c.alias("sample_ts"),
                          as_int(s.y).alias("label"))
    if policy == "survival_labels":
        return labels.survival_labels(enc).join(enc.select("click_id", *keep), "click_id") \
            .withColumn("emission", F.lit(1))
    if policy == "samples_horizon":
        return samples.samples_horizon(enc, obs_window, keep=keep, available=available)
    return samples.POLICIES[policy](enc, obs_window, attr_window, keep=keep, available=available)


# Policies whose rows can be stamped later than both click and conversion:
# the largest fixed offset after the click, as a multiple of (C, W).
POLICY_LAG = {"samples_duplicate_all": "W", "samples_wait_and_confirm": "W"}


def range_filter(lo_s: int, hi_s: int, lag_s: float):
    """Clicks that can give samples stamped in [lo, hi): c < hi and
    (c >= lo - lag or v >= lo).  Written on raw columns so the scan can use
    it; applied before de-duplication, which is exact because repeated rows
    are copies."""
    c, v = F.col("click_ts"), F.col("conv_ts")
    # In a filter a NULL v counts as false, so the disjunction needs no coalesce
    # and stays a pushable parquet predicate.
    return (c < F.lit(hi_s)) & ((c >= F.lit(lo_s - int(lag_s))) | (v >= F.lit(lo_s)))


def sample_lag(preset: dict, known: bool = False) -> float:
    """How long after both click and conversion a preset's samples can be taken, in seconds; known: once their label is known."""
    windows = {"C": float(preset["obs_window_hours"]) * HOUR, "W": float(preset["attr_window_days"] or 0) * DAY}
    return max(windows.values()) if known else windows.get(POLICY_LAG.get(preset["policy"], ""), 0)


def encoded_range(spark: SparkSession, data_dir: str, lag: float) -> DataFrame:
    """Encoded clicks that can give samples or test rows of the backtest hours."""
    log = read_click_log(spark, table_path(data_dir, "click_log"))
    in_range = log.where(range_filter(FIRST_STEP * HOUR, (LAST_STEP + 2) * HOUR, lag))
    return tables.encoded_log(in_range, tables.scaling(spark, data_dir))


def shared_clicks(spark: SparkSession, data_dir: str, presets: list | None, work: str, known: bool = False) -> DataFrame:
    """The clicks that backtests of all these presets need, encoded once and written to ``work/clicks``.

    None: all clicks of the log, for fits as well as backtests.  Every method is tested on the same clicks, so these
    are laid out once, too, in ``work/tests``."""
    path = f"{work}/clicks"
    if not path_exists(spark, path + "/_SUCCESS"):
        needed = tables.encoded_clicks(spark, data_dir) if presets is None else \
            encoded_range(spark, data_dir, max((sample_lag(p, known) for p in presets), default=0))
        needed.write.mode("overwrite").parquet(path)
    clicks = spark.read.parquet(path)
    _tests(spark, clicks, work)
    return clicks


def _tests(spark: SparkSession, clicks: DataFrame, work: str) -> DataFrame:
    """Packs of the test clicks of all hours, in ``work/tests``."""
    test = clicks.withColumn("_step", F.floor(F.col("click_ts") / F.lit(HOUR))).where(F.col("_step").between(FIRST_STEP + 1, LAST_STEP + 1))
    return lay_out(spark, prepare_rows(test, "test", "_step", ["click_ts", "click_id"], TrainConfig(loss=None)), f"{work}/tests")


def _preset(presets: DataFrame, model_params: DataFrame, method: str) -> dict:
    row = presets.where(F.col("method") == method).first()
    if row is None:
        raise KeyError(f"no preset named {method!r}")
    check = validate_presets(presets.where(F.col("method") == method), model_params).first()
    if not check["valid"]:
        raise ValueError(f"preset {method} is invalid: {check['reason']}")
    return row.asDict()


# The two-head method as a fixed configuration (no preset table needed).
TWO_HEAD_METHOD = {"method": "two_head", "policy": "samples_two_head", "loss": "loss_two_head_corrected",
                   "model": "two_head", "start_model": "two_head", "scorer": TWO_HEAD_SCORER, "helpers": [],
                   "obs_window_hours": 1.0, "attr_window_days": 1.0, "learning_rate": 1e-3}


def run_backtest(spark: SparkSession, data_dir: str, method: str | dict, work: str | None = None,
                 steps_per_block: int = TrainConfig.steps_per_block, train_by: str = "sample_ts",
                 models: dict | None = None, shared: str | None = None) -> DataFrame:
    """Walk-forward scores of one method - a preset name or a preset row as a
    dict: rows (step, click_id, s0, s1, label, in_label) for every test click
    of hours 721..1439, written under ``work``.

    ``train_by="available_ts"`` trains on each sample only in the hour in which
    its label is known.  ``models`` holds tensors to use in place of the stored
    models of these names.  ``shared`` is the folder of :func:`shared_clicks`,
    to encode the log and lay out the test clicks once for several methods.
    """
    known = train_by == "available_ts"
    models = models or {}
    params = tables.model_params(spark, data_dir)
    preset = dict(method) if isinstance(method, dict) else _preset(tables.presets(spark, data_dir), params, method)
    work = work or run_dir(spark, f"backtest-{preset['method']}")
    obs = float(preset["obs_window_hours"]) * HOUR
    attr = None if preset["attr_window_days"] is None else float(preset["attr_window_days"]) * DAY
    start = models.get(preset["start_model"]) or load_model(params, preset["start_model"])
    check_heads(preset["loss"], start)
    config = TrainConfig(loss=preset["loss"], lr=float(preset["learning_rate"]), steps_per_block=steps_per_block,
                         updates=UPDATES)
    enc = shared_clicks(spark, data_dir, [preset], shared or work, known)
    helpers = {h: models.get(h) or load_model(params, h) for h in preset["helpers"]}
    helper_cols = helper_columns(helpers)
    enc_h = enc.select("click_id", "click_ts", "conv_ts", *packed_features(), *helper_cols)
    keep = list(FEATURES) + [c for c in ("t", "q", "r") if c in enc_h.columns]
    step = F.floor(F.col(train_by) / F.lit(HOUR))
    train = (policy_samples(enc_h, preset["policy"], obs, attr, keep, known) if preset["loss"]
             else enc_h.limit(0).select("click_id", *keep, F.lit(1).alias("emission"),
                                        F.col("click_ts").alias("sample_ts"), F.col("click_ts").alias("available_ts")))
    train = train.withColumn("resent", as_int(F.col("emission") > 1)).withColumn("_step", step).where((F.col("_step") >= FIRST_STEP) & (F.col("_step") <= LAST_STEP))
    rows = prepare_rows(train, "train", "_step", ["sample_ts", "emission", "click_id"], config)
    scores = walk_forward(spark, rows, start, config, work, _tests(spark, enc, shared or work))
    truth = enc.select("click_id", as_int(Symbols().conv).alias("label"),
                       as_int(Symbols(HOUR, None).early).alias("in_label"))
    return scores.select("step", "click_id", "s0", "s1").join(truth, "click_id")


def scorer_probability(scorer: str) -> Column:
    """The predicted conversion probability of walk-forward scores under a
    preset's scorer: sigmoid of the logit, the fake-negative calibration of
    it, or the sum p_in + p_out of a two-head model."""
    if scorer == TWO_HEAD_SCORER:
        return sigmoid(F.col("s0")) + sigmoid(F.col("s1"))
    if scorer == "calibrate_fake_negative":
        return calibrate_fake_negative(F.col("s0"))
    return sigmoid(F.col("s0"))


def hourly_report(scores: DataFrame, scorer: str) -> DataFrame:
    """Per test hour: n, auc, pr_auc (and auc_in for two heads), log loss and
    cumulative weighted means."""
    rows = scores.withColumnRenamed("step", "hour")
    if scorer == TWO_HEAD_SCORER:
        rows = rows.withColumn("p_sum", scorer_probability(scorer))
        curve = metrics.curve_metrics(rows, ["hour"], "p_sum")
        inw = metrics.curve_metrics(rows, ["hour"], "s0", label="in_label") \
            .select("hour", F.col("auc").alias("auc_in"))
        ll = metrics.log_loss_from_prob(rows, ["hour"], F.col("p_sum")).select("hour", "log_loss")
        out = curve.join(inw, "hour").join(ll, "hour")
    else:
        curve = metrics.curve_metrics(rows, ["hour"], "s0", log_loss_of_logit=True)
        if scorer == "calibrate_fake_negative":
            ll = metrics.log_loss_from_prob(rows, ["hour"], scorer_probability(scorer)).select("hour", "log_loss")
            curve = curve.drop("log_loss").join(ll, "hour")
        out = curve
    out = out.withColumn("_g", F.lit(1))
    out = metrics.running_weighted_mean(out, ["_g"], "hour", ["auc", "pr_auc", "log_loss"]).drop("_g")
    return out


def backtest_calibration_job(spark: SparkSession, data_dir: str, method: str = "fake_negative_weighted",
                             work: str | None = None, shared: str | None = None) -> DataFrame:
    """Per test day and score decile of one preset's walk-forward scores:
    rows, mean predicted probability, observed conversion rate and their gap.

    Fake negatives bias a learner towards under-predicting; this shows how
    much of that bias a correction removes, and whether it drifts as the
    walk-forward goes on.  Deciles are exact rank bins of the probability
    within each day (distributed ranks, no one-task window).
    """
    params = tables.model_params(spark, data_dir)
    preset = _preset(tables.presets(spark, data_dir), params, method)
    scores = run_backtest(spark, data_dir, method, work, shared=shared)
    rows = scores.select(F.floor(F.col("step") / F.lit(24)).cast("bigint").alias("day"), "click_id", "label",
                         scorer_probability(preset["scorer"]).alias("prob"))
    report = reports.calibration_by_decile(rows, ["day"], prob="prob")
    return report.select(F.lit(method).alias("method"), "day", "bin", "n", "mean_prob", "observed_rate", "gap")


def backtest_job(spark: SparkSession, data_dir: str, method: str = "fake_negative_weighted",
                 work: str | None = None) -> DataFrame:
    """Walk-forward report of one single-head preset; the same ``work`` folder resumes a stopped run."""
    params = tables.model_params(spark, data_dir)
    preset = _preset(tables.presets(spark, data_dir), params, method)
    report = hourly_report(run_backtest(spark, data_dir, method, work), preset["scorer"])
    return report.select(F.lit(method).alias("method"), "hour", "n", "auc", "pr_auc", "log_loss",
                         "cum_auc", "cum_pr_auc", "cum_log_loss")


def backtest_two_head_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Walk-forward report of the two-head method (two-head samples with C = 1
    hour and W = 1 day, the corrected two-head loss, start model two_head):
    areas of p_in + p_out, ROC area of the in-window head, clipped log loss of
    the sum."""
    report = hourly_report(run_backtest(spark, data_dir, TWO_HEAD_METHOD, work), TWO_HEAD_SCORER)
    return report.select("hour", "n", "auc", "pr_auc", "auc_in", "log_loss", "cum_auc", "cum_pr_auc")


def final_metrics(report: DataFrame) -> DataFrame:
    """One row: the test rows of an hourly report and its last running means."""
    last = Window.orderBy(F.col("hour").desc())
    return (report.withColumn("_r", F.row_number().over(last))
             .groupBy().agg(F.sum("n").alias("test_rows"),
                            F.max(F.when(F.col("_r") == 1, F.col("cum_auc"))).alias("cum_auc"),
                            F.max(F.when(F.col("_r") == 1, F.col("cum_pr_auc"))).alias("cum_pr_auc"),
                            F.max(F.when(F.col("_r") == 1, F.col("cum_log_loss"))).alias("cum_log_loss"))
            .withColumn("test_rows", F.coalesce("test_rows", F.lit(0)).cast("bigint")))


def _final_row(spark: SparkSession, data_dir: str, row, work: str) -> DataFrame:
    """Backtest one preset (eager: the walk-forward blocks run and are written)
    and return its one-row summary (lazy) over the written scores."""
    scores = run_backtest(spark, data_dir, row["method"], f"{work}/{row['method']}", shared=work)
    final = final_metrics(hourly_report(scores, row["scorer"]))
    return final.select(F.lit(row["method"]).alias("method"),
                        F.lit(LAST_STEP - FIRST_STEP + 1).cast("bigint").alias("hours"),
                        F.col("test_rows").cast("bigint"), "cum_auc", "cum_pr_auc", "cum_log_loss")


def valid_presets(spark: SparkSession, data_dir: str, methods: list[str] | None) -> list:
    """Rows of the valid presets (all, or the named ones), by method name;
    invalid ones are logged and skipped."""
    presets = tables.presets(spark, data_dir)
    if methods is not None:
        presets = presets.where(F.col("method").isin(list(methods)))
    checked = validate_presets(presets, tables.model_params(spark, data_dir)).join(presets, "method").collect()
    valid = []
    for row in sorted(checked, key=lambda r: r["method"]):
        if row["valid"]:
            valid.append(row)
        else:
            log.warning("skipping preset %s: %s", row["method"], row["reason"])
    return valid


def side_by_side(rows: list, run, parallel: int) -> list:
    """``run(row)`` for every preset row, up to ``parallel`` at once from
    driver threads.  Presets are independent, and a block of small hours is one
    task, so running several keeps the executors busy instead of
    idling behind one preset's sequential blocks."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(rows)))) as pool:
        return list(pool.map(run, rows))


def compare_methods_job(spark: SparkSession, data_dir: str, parallel: int = 4,
                        methods: list[str] | None = None) -> DataFrame:
    """Backtest every valid preset (or the named ``methods``) over the same
    hours and rank by final cumulative ROC area (rank 1 = highest; ties share
    the lower rank).  Up to ``parallel`` presets run side by side; each writes
    to its own folder, and its scores do not depend on what runs beside it.
    """
    valid = valid_presets(spark, data_dir, methods)
    for row in valid:
        if row["method"] == "gated_two_head":
            log.warning("gated_two_head runs without gates, as the linear model that it starts from")
    work = run_dir(spark, "compare")
    shared_clicks(spark, data_dir, valid, work)
    results = side_by_side(valid, lambda r: _final_row(spark, data_dir, r, work), parallel)
    table = results[0]
    for r in results[1:]:
        table = table.unionByName(r)
    table.write.mode("overwrite").parquet(f"{work}/results")
    table = spark.read.parquet(f"{work}/results")
    return table.withColumn("auc_rank", F.rank().over(Window.orderBy(F.col("cum_auc").desc_nulls_last()))
                            .cast("int"))


def compare_calibration_job(spark: SparkSession, data_dir: str, parallel: int = 4,
                            methods: list[str] | None = None) -> DataFrame:
    """``backtest_calibration`` for every valid preset (or the named
    ``methods``), side by side: per method, test day and probability decile,
    the mean predicted probability against the observed conversion rate, so
    the corrections can be compared on how much fake-negative bias each
    removes over time."""
    valid = valid_presets(spark, data_dir, methods)
    work = run_dir(spark, "calibration")
    shared_clicks(spark, data_dir, valid, work)
    parts = side_by_side(valid, lambda r: backtest_calibration_job(spark, data_dir, r["method"],
                                                                     f"{work}/{r['method']}", work), parallel)
    table = parts[0]
    for r in parts[1:]:
        table = table.unionByName(r)
    return table
